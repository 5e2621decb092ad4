"""The spelling model of words, on words made up for the tests."""

import random

import numpy as np
import pytest

from shelfwise.llm import language_model


@pytest.mark.parametrize("held", [0, 1, 40])
def test_words_are_spelled_alike_whatever_tasks_hold(spark, held):
    """Byte sequences that no task holds count as much as those that all hold."""
    chance = random.Random(3)
    words = sorted({"".join(chance.choices("aabbcdeé", k=chance.randint(1, 9))) for _ in range(300)})
    table = spark.createDataFrame([(bytearray(w, "utf-8"), 1 + i % 4) for i, w in enumerate(words)], "word binary, tables long")

    def spelled(**settings):
        rows = language_model.fit_spelling(table, **settings).add_to(table).collect()
        return {bytes(row.word): row.spelled for row in rows}

    whole, few = spelled(), spelled(held=held)
    assert len(whole) == len(few) == len(words) and 0 < sum(whole.values()) < 1
    assert np.allclose([whole[w] for w in whole], [few[w] for w in whole], rtol=1e-6, atol=0)
