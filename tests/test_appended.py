"""Accounts and scores that jobs add: each once, and read by later jobs where the session says so."""

import json

import pytest

from shelfwise.operators.sampling import unrated_ranges
from shelfwise.plans import accounts, ingest, inputs


@pytest.fixture()
def appended(spark):
    spark.conf.set(inputs.APPENDED, "true")
    yield
    spark.conf.unset(inputs.APPENDED)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Small tables made up for the test: one new user signs up, signs in and scores two books."""
    base = str(tmp_path_factory.mktemp("tables"))
    rows = {
        "accounts": ([(278859, "Ann", "c1")], "user_id bigint, user_name string, credential string"),
        "signup_requests": ([(1, "Bo", "c2"), (2, "ann ", "c3")], "request_id bigint, user_name string, credential string"),
        "login_attempts": ([(1, json.dumps({"userName": "bo", "password": "c2"}))], "attempt_id bigint, payload string"),
        "score_submissions": ([(7, None, "BO", "[[5,8],[6,x]]"), (7, None, "BO", "[[5,8],[6,x]]"), (8, 278859, None, "[[5,2]]")],
                              "submission_id bigint, user_id bigint, user_name string, payload string"),
        "rating_log": ([("278859;1;7.0",)], "value string")}
    late = {"signup_requests": "requested_at", "login_attempts": "attempted_at", "score_submissions": "submitted_at"}
    for name, (data, schema) in rows.items():
        table = spark.createDataFrame(data, schema)
        if name in late:
            table = table.selectExpr("*", f"timestamp '2024-01-01' AS {late[name]}")
        table.write.parquet(f"{base}/{name}.parquet")
    return base


def test_jobs_read_the_given_tables_by_default(spark, tables):
    assert accounts.list_users(spark, tables).count() == 1
    assert ingest.read_rating_log(spark, tables).count() == 1


def test_unrated_ranges_by_hand(spark):
    users = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,)], "user_id int")
    seen = spark.createDataFrame([(1, 1), (1, 3), (1, 3), (1, 4), (2, 99), (3, 6), (4, 1), (4, 2), (4, 3), (4, 4), (4, 5), (4, 6), (9, 2)],
                                 "user_id int, book_id int")
    assert sorted(map(tuple, unrated_ranges(users, 6, seen).collect())) == [(1, 2, 2), (1, 5, 6), (2, 1, 6), (3, 1, 5)]
    assert unrated_ranges(users, 0, seen).count() == 0
