"""Where jobs write: folders under the session's shared checkpoint folder.

Outputs of a job over one set of input tables live in a folder named after the
job and a digest of the input folder, so a rerun over the same inputs replaces
its earlier output, while runs over other inputs never collide. Snapshots get a
fresh folder each time, so a table is never overwritten while it is being read.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import shared_dir


def output_dir(spark: SparkSession, base: str, job: str) -> str:
    digest = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/shelfwise/{job}/{digest}"


def new_snapshot_dir(spark: SparkSession, base: str, table: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_dir(spark, base, table)}/snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from storage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
