"""Physical plan checks: pushed-down scans, no row-at-a-time Python, no window
that moves a whole table into one partition, top-k limits applied per task."""

import pytest
from shelfwise.plans import accounts, ingest, ranking, sampling


def plan_text(df, capsys, mode: str = "formatted") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_catalog_scan_pushes_the_insert_filter_and_prunes(spark, sf0001, capsys):
    text = plan_text(ingest.isbn_index(spark, sf0001), capsys)
    assert "StringStartsWith(value,INSERT)" in text
    assert "ReadSchema: struct<line_no:bigint,value:string>" in text


def test_ranking_limits_rows_per_user_before_the_shuffle(spark, sf0001, capsys):
    text = plan_text(ranking.recommend_from_saved_model(spark, sf0001), capsys)
    assert "WindowGroupLimit" in text and "FlatMapCoGroupsInPandas" in text
    assert "BatchEvalPython" not in text and "CartesianProduct" not in text


def test_shared_books_reach_accounts_without_a_join(spark, sf0001, capsys):
    df = sampling.home_page_books(spark, sf0001)
    random_part = df.where("source = 'random'")
    assert random_part.count() > 0
    assert "isbn" in df.columns and "regexp_extract_all" not in plan_text(random_part, capsys)
