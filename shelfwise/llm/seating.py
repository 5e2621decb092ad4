"""Seating customers in the restaurants of the language model."""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Customers of a dish up to which its number of tables is drawn from the exact distribution.
EXACT = 512


@cache
def _arrangements(discount: float) -> np.ndarray:
    """log weight of all ways to seat c customers (row) at t tables (column), up to EXACT."""
    weights = np.full((EXACT + 1, EXACT + 1), -np.inf)
    weights[1, 1] = 0
    for c in range(1, EXACT):
        join = weights[c, 1:c + 1] + np.log(c - discount * np.arange(1, c + 1))
        weights[c + 1, 1:c + 1] = np.logaddexp(join, weights[c, :c])
        weights[c + 1, c + 1] = 0
    return weights


def seat(customers: np.ndarray, others: np.ndarray, parent: np.ndarray, discount: float, strength: float,
         random: np.random.Generator) -> np.ndarray:
    """Draw each dish's number of tables, given its customers and all other tables (a Gibbs step).

    ``others`` counts the restaurant's tables with other dishes, ``parent`` is the parent's
    probability of the dish. t tables weigh as much as all ways to seat the customers at them.
    Dishes with more than EXACT customers get a normal draw around the most likely number. Its mean
    is within 5% of the exact one, or 25% for discounts of 0.9, where tables are few beside customers.
    """
    tables = np.minimum(customers, 1)
    order = np.argsort(customers, kind="stable")
    sizes, first = np.unique(customers[order], return_index=True)
    for c, same in zip(sizes.tolist(), np.split(order, first[1:])):
        if not 1 < c <= EXACT:
            continue
        ways, before = _arrangements(discount)[c, 1:c + 1], np.arange(c)
        for at in np.array_split(same, -(-len(same) * c // (1 << 20))):
            opened = np.log((strength + discount * (others[at][:, None] + before)) * parent[at][:, None])
            weights = ways + np.cumsum(opened, axis=1)
            chance = np.cumsum(np.exp(weights - weights.max(1, keepdims=True)), axis=1)
            tables[at] = 1 + (chance < random.random(len(at))[:, None] * chance[:, -1:]).sum(1)
    many = np.flatnonzero(customers > EXACT)
    if len(many):
        mode, spread = _likely_tables(customers[many], others[many] + strength / discount, parent[many], discount)
        drawn = np.rint(mode + spread * random.standard_normal(len(many)))
        tables[many] = np.clip(drawn, 1, customers[many])
    return tables


def _likely_tables(customers: np.ndarray, others: np.ndarray, parent: np.ndarray, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """The most likely numbers of tables of many customers and their standard deviations, from the
    saddle point of the arrangements' generating function (1 - (1 - x)^discount)^t."""
    def saddle(log_left: np.ndarray) -> tuple[np.ndarray, ...]:
        """By log(1 - x): the t whose saddle point that is, its function there, and log of its width."""
        left, filled = np.exp(log_left), -np.expm1(discount * log_left)
        pull = discount * -np.expm1(log_left) * np.exp((discount - 1) * log_left) / filled
        return customers / pull, filled, np.log(1 + (1 - discount) * (1 - left) / left - pull) / 2

    def at(log_left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """t, and how fast the log weight grows with t there."""
        t, filled, _ = saddle(log_left)
        (below, _, wide), (above, _, narrow) = saddle(log_left * 1.001), saddle(log_left * 0.999)
        return t, np.log(filled * parent * (others + t - 0.5) / (t + 0.5)) + (wide - narrow) / (above - below)

    low, high = np.full(len(customers), -100.0), np.full(len(customers), -1e-4)
    for _ in range(60):
        middle = (low + high) / 2
        growing = at(middle)[1] > 0
        low, high = np.where(growing, middle, low), np.where(growing, high, middle)
    (t, slope), (t_next, slope_next) = at(low * 1.01), at(low * 0.99)
    return at(low)[0], np.sqrt(np.maximum(t_next - t, 0) / np.maximum(slope - slope_next, 1e-12))


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """The rows of ``counted`` with the highest ``n``: as many as fit in ``most``, equal counts together."""
    level = F.floor(8 * F.log2("n")).alias("level")
    least, total = 1 << 62, 0
    for row in counted.groupBy(level).agg(F.count("*").alias("rows"), F.min("n").alias("least")).orderBy(F.desc("level")).collect():
        total += row["rows"]
        if total > most:
            break
        least = row["least"]
    return counted.filter(F.col("n") >= least)
