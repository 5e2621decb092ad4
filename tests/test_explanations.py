"""Reasons for recommendations and adjusted ratings against plain linear algebra."""

import numpy as np
import pytest
from shelfwise.operators.offsets import rating_offsets

RATINGS = "user_id int, book_id int, rating float"


def test_offsets_solve_the_penalised_least_squares(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(u, b, float(rng.integers(1, 11))) for u in range(30) for b in range(20) if u == 0 or b == 0 or rng.random() < 0.3]
    rows += rows[:25]
    table = np.zeros((len(rows) + 50, 50))
    for i, (u, b, _) in enumerate(rows):
        table[i, u] = table[i, 30 + b] = 1
    table[len(rows):] = np.sqrt(5) * np.eye(50)
    mean = np.mean([r for _, _, r in rows])
    offsets = np.linalg.lstsq(table, np.array([r - mean for _, _, r in rows] + [0] * 50))[0]
    got = rating_offsets(spark.createDataFrame(rows, RATINGS), str(tmp_path / "steps")).collect()
    assert len(got) == 50
    for r in got:
        own = [x[2] for x in rows if x[r.side == "book"] == r.id]
        assert (r.ratings, r.plain) == (len(own), pytest.approx(np.mean(own)))
        assert r.adjusted == pytest.approx(mean + offsets[r.id + 30 * (r.side == "book")], abs=1e-5)


def test_offsets_of_no_ratings(spark, tmp_path):
    assert rating_offsets(spark.createDataFrame([], RATINGS), str(tmp_path / "steps")).count() == 0
