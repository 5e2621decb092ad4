"""Numbers of tables drawn in restaurants, against exact means."""

import math

import numpy as np
import pytest

from shelfwise.llm import seating


def exact_mean(customers, others, parent, discount, strength):
    """From the weights of all numbers of tables, built up customer by customer."""
    weights = {1: (strength + discount * others) * parent}
    for seated in range(1, customers):
        more = {}
        for t, weight in weights.items():
            more[t] = more.get(t, 0) + weight * (seated - discount * t)
            more[t + 1] = more.get(t + 1, 0) + weight * (strength + discount * (others + t)) * parent
        scale = math.fsum(more.values())
        weights = {t: w / scale for t, w in more.items()}
    return math.fsum(t * w for t, w in weights.items()) / math.fsum(weights.values())


@pytest.mark.parametrize("customers, others, parent", [
    (1, 5, 0.1), (2, 0, 0.5), (7, 30, 0.05), (100, 2000, 0.02), (400, 10, 0.001), (700, 2000, 0.02), (900, 40, 0.3),
    (1500, 100_000, 0.01), (1500, 50, 0.0001)])
def test_mean_number_of_tables_is_exact(customers, others, parent):
    drawn = seating.seat(np.full(4000, customers), np.full(4000, others), np.full(4000, parent), 0.7, 1.0, np.random.default_rng(1))
    wanted = exact_mean(customers, others, parent, 0.7, 1.0)
    assert drawn.min() >= 1 and drawn.max() <= customers
    assert drawn.mean() == pytest.approx(wanted, rel=0.02, abs=0.5 if customers > seating.EXACT else 0.05)


def test_dishes_are_seated_by_their_own_counts():
    customers = np.array([0, 3, 1, 600, 3, 0])
    drawn = seating.seat(customers, np.zeros(6, int), np.full(6, 0.2), 0.5, 1.0, np.random.default_rng(2))
    assert (drawn <= customers).all() and (drawn[customers > 0] >= 1).all() and (drawn[customers == 0] == 0).all()
    assert len(seating.seat(np.zeros(0, int), np.zeros(0, int), np.zeros(0), 0.5, 1.0, np.random.default_rng(2))) == 0
