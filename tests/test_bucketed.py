"""Tables stored by user: the same rows, joined without a shuffle."""

import pytest
from shelfwise.sources.bucketed import open_bucketed, save_bucketed
from tests.conftest import normalized


def test_a_table_opens_in_a_session_that_did_not_store_it(spark, tmp_path):
    table = spark.createDataFrame([(i % 7, f"it's {i}") for i in range(50)], "user_id int, note string")
    path = save_bucketed(table, str(tmp_path / "o'brien"), "user_id", 4)
    other = spark.newSession()
    (name,) = [t.name for t in spark.catalog.listTables() if spark.table(t.name).columns == ["user_id", "note"]]
    spark.sql(f"DROP TABLE {name}")  # external, so its files stay
    found = open_bucketed(other, path)
    assert normalized(found.collect()) == normalized(table.collect())
    assert "Exchange" not in found.groupBy("user_id").count()._jdf.queryExecution().executedPlan().toString()
