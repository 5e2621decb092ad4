"""The service's raw tables, stored as one Parquet table each under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "book_dump", "rating_dump", "rating_log", "accounts", "recommendations",
    "signup_requests", "login_attempts", "score_submissions", "score_forms",
    "reader_factors", "book_factors",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))
