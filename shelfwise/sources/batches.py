"""Tables to which jobs and streams add rows batch by batch.

Each batch has a folder of its own, ``<part>/batch_id=<n>``, which a rerun of that batch
replaces. So no batch counts twice, and all of them together are read as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def batch_path(sink_dir: str, part: str, batch_id: int) -> str:
    return f"{sink_dir}/{part}/batch_id={batch_id}"


def read_batches(spark: SparkSession, sink_dir: str, part: str, schema: str,
                 before: int | None = None, fmt: str = "parquet") -> DataFrame:
    """All batches of ``part`` (with a ``batch_id`` column), optionally only those
    before batch ``before``; empty when nothing was written yet."""
    path = f"{sink_dir}/{part}"
    try:
        df = spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
            return spark.createDataFrame([], f"{schema}, batch_id int")
        raise
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df
