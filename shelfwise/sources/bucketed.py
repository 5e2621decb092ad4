"""Tables stored in buckets by a join key, so that jobs join and group them by it without a shuffle.

Spark keeps the layout of such tables in the session's catalog only. Here the number of
buckets is part of the folder's name, and a session that opens a table registers it anew.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession


def _name(path: str) -> str:
    return f"bucketed_{hashlib.sha1(path.encode('utf-8')).hexdigest()[:20]}"


def save_bucketed(table: DataFrame, folder: str, key: str, buckets: int) -> str:
    """Store ``table`` below ``folder`` in ``buckets`` by ``key``; returns the path to open. Each bucket is
    one sorted file."""
    path = f"{folder}/{key}-{buckets}"
    (table.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(_name(path)))
    return path


def open_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``save_bucketed`` stored at ``path``, in this or another session."""
    name = _name(path)
    if not spark.catalog.tableExists(name):
        key, buckets = re.fullmatch(r"(\w+)-(\d+)", path.rsplit("/", 1)[1]).groups()
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in spark.read.parquet(path).schema)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                  f"INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)
