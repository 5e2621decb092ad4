"""Catalog dump parsing, dense IDs and ISBN index on small dumps."""

from pyspark.sql import functions as F

from shelfwise.operators import catalog as cat
from shelfwise.operators.numbering import block_width_for, number_rows

# Made-up catalog dump lines (as stored: line_no, decoded text).
DUMP = [
    (0, "-- not an insert"),
    (1, "INSERT INTO `BX-Books` VALUES ('0000000011','Café Days','A. Núñez',2002,'North','1s','1m','1l');"),
    (2, "INSERT INTO `BX-Books` VALUES ('000000002X','It\\'s Salt, Pepper','B. O\\'Neil',0,'South','2s','2m','2l');"),
    (3, "INSERT INTO `BX-Books` VALUES ('0000000011','Café Nights','A. Núñez',2003,'North','3s','3m','3l');"),
    (4, "INSERT INTO `BX-Books` VALUES ('0000000044','No Author',1999,'East','4s','4m','4l');"),
    (5, "INSERT INTO `BX-Books` VALUES ('0000000055','After','C. Lee',2001,'West','5s','5m','5l');"),
    (6, "insert into book values (1, 'a', 'b', 'c', 'd');"),
    (7, "INSERT INTO `BX-Books` VALUES ('0000000066','Back \\\\ slash \\\"q\\\"','',1990,'P','6s','6m','6l');"),
    (8, "INSERT INTO `BX-Books` VALUES ('0000000077','Quoted year','D',' 1990','P','7s','7m','7l');"),
    (9, "INSERT INTO `BX-Books` VALUES ('0000000088','Nine','E',1990,'P','x','8s','8m','8l');"),
]


def test_build_catalog_small_dump(spark):
    dump = spark.createDataFrame(DUMP, "line_no bigint, value string")
    books = cat.build_catalog(dump).orderBy("book_id").collect()
    assert [tuple(r) for r in books] == [
        (1, "0000000011", "Café Days", "A. Núñez", "1m"),
        (2, "000000002X", "It's Salt, Pepper", "B. O'Neil", "2m"),
        (3, "0000000011", "Café Nights", "A. Núñez", "3m"),
        (4, "0000000055", "After", "C. Lee", "5m"),
        (5, "0000000066", 'Back \\ slash "q"', "", "6m"),
    ]


def test_catalog_rejects_keep_line_and_text(spark):
    dump = spark.createDataFrame(DUMP, "line_no bigint, value string")
    rejects = sorted(tuple(r) for r in cat.catalog_rejects(dump).collect())
    assert [r[0] for r in rejects] == [4, 8, 9]
    assert rejects[0][1] == DUMP[4][1]


def test_isbn_index_takes_newest_line(spark):
    dump = spark.createDataFrame(DUMP, "line_no bigint, value string")
    index = dict(tuple(r) for r in cat.isbn_index(cat.build_catalog(dump)).collect())
    assert index["0000000011"] == 3 and index["000000002X"] == 2


def test_numbering_across_blocks_matches_global_order(spark):
    rows = spark.range(0, 5000).select(F.col("id").alias("k")).where(F.col("k") % 7 != 3)
    numbered = number_rows(rows, "k", "n", first=10, block_width=64)
    got = sorted((r.k, r.n) for r in numbered.collect())
    assert got == [(k, i + 10) for i, k in enumerate(sorted(r.k for r in rows.collect()))]


def test_long_titles_parse(spark):
    title = "x" * 20000 + "\\'" + "y" * 5000
    line = f"INSERT INTO `BX-Books` VALUES ('1','{title}','A',1,'P','s','m','l');"
    dump = spark.createDataFrame([(0, line)], "line_no bigint, value string")
    (row,) = cat.build_catalog(dump).collect()
    assert row.title == "x" * 20000 + "'" + "y" * 5000


def test_numbering_sparse_keys_with_sized_blocks(spark):
    keys = [7 * 10**12 + i * 999_983 for i in range(3000)]
    rows = spark.createDataFrame([(k,) for k in keys], "k long")
    width = block_width_for(rows, "k", rows_per_block=256)
    assert width > 1
    got = sorted((r.k, r.n) for r in number_rows(rows, "k", "n", block_width=width).collect())
    assert got == [(k, i + 1) for i, k in enumerate(sorted(keys))]


def test_rows_are_numbered_in_several_tasks(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        numbered = number_rows(spark.range(600_000).withColumnRenamed("id", "k"), "k", "n")
        tasks = numbered.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.count_if(F.col("n") != F.col("k") + 1).alias("wrong")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(task["rows"] for task in tasks) == 600_000 and not any(task["wrong"] for task in tasks)
    assert len(tasks) > 1
