"""Judging text quality with a small convolutional network over bytes.

Learned filters run over every byte of a text, each marked if it repeats what
stood shortly before. Their mean response in each overlapping chunk feeds a hidden
layer, whose strongest response over all chunks of the document gives one
probability. The network is trained on a bounded sample of labelled texts and
scores whole documents of any length in bounded memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that a filter sees; bytes of half a chunk (chunks overlap by half); bytes filtered at once.
WIDTH, HALF, SLICE = 5, 128, 1 << 15
#: A byte is a repeat if it and the three before it also stand up to so many bytes earlier.
REACH = 32


@dataclass
class Network:
    """``filters`` by offset, symbol (a byte, plus 256 for a repeat) and filter; the other
    weights connect filters, hidden units and output."""
    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @staticmethod
    def new(seed: int, filters: int = 8, hidden: int = 12) -> Network:
        random = np.random.default_rng(seed)
        return Network(*(np.asarray(x, np.float32) for x in (
            random.normal(0, 0.3, (WIDTH, 512, filters)), np.zeros(filters), random.normal(0, 0.7, (filters, hidden)),
            np.full(hidden, 0.1), random.normal(0, 0.5, hidden), np.zeros(1))))

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.hidden, self.hidden_bias, self.out, self.out_bias]


def _layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, each padded with REACH zero bytes at least to whole half-chunks,
    so that no text sees another, and the number of half-chunks by text."""
    halves = np.array([-(-(len(t) + REACH) // HALF) for t in texts])
    data = b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, halves.tolist()))
    return np.frombuffer(data + b"\0" * WIDTH, np.uint8), halves


def _symbols(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """The bytes from start to end, plus 256 where they repeat what stands within REACH before."""
    first = max(0, start - REACH - 3)
    some = data[first:end].astype(np.uint32)
    four = some.copy()
    for back in (1, 2, 3):
        four[back:] |= some[:-back] << np.uint32(8 * back)
    repeat = np.zeros(len(four), bool)
    for lag in range(2, REACH + 1):
        repeat[lag:] |= four[lag:] == four[:-lag]
    return (some + 256 * repeat)[start - first:].astype(np.intp)


def _responses(net: Network, symbols: np.ndarray) -> np.ndarray:
    size = len(symbols) - WIDTH
    out = net.filters[0].take(symbols[:size], axis=0)
    for offset in range(1, WIDTH):
        out += net.filters[offset].take(symbols[offset:offset + size], axis=0)
    out += net.bias
    np.maximum(out, 0, out=out)
    out[symbols[:size] % 256 == 0] = 0
    return out


def _chunks(sums: np.ndarray, filled: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean responses by chunk, a chunk being a half and the next one of the same text, if any;
    also whether there is a next one, and the bytes by chunk."""
    joined = np.ones(len(sums), bool)
    joined[np.cumsum(halves) - 1] = False
    after = np.zeros_like(sums)
    after[:-1] = sums[1:]
    count = filled + np.append(filled[1:], 0) * joined
    count = np.maximum(count, 1)[:, None].astype(np.float32)
    return (sums + after * joined[:, None]) / count, joined, count


def probabilities(net: Network, texts: list[bytes]) -> np.ndarray:
    """The probability of label 1 by text; an empty text counts as one of no responses."""
    data, halves = _layout(texts)
    size = len(data) - WIDTH
    sums = np.concatenate([
        _responses(net, _symbols(data, at, min(at + SLICE, size) + WIDTH)).reshape(-1, HALF, len(net.bias)).sum(1)
        for at in range(0, size, SLICE)])
    filled = (data[:size].reshape(-1, HALF) != 0).sum(1)
    means, _, _ = _chunks(sums, filled, halves)
    units = np.maximum(means @ net.hidden + net.hidden_bias, 0)
    strongest = np.maximum.reduceat(units, np.cumsum(halves) - halves)
    return _logistic(strongest @ net.out + net.out_bias[0])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(float), -500, 500)))


def train(texts: list[bytes], labels: list[int], seed: int = 1, epochs: int = 6, batch: int = 16,
          rate: float = 0.01) -> Network:
    """Fit a network by Adam on the logistic loss; the same input gives the same network."""
    net, random = Network.new(seed), np.random.default_rng(seed)
    first = [np.zeros_like(w) for w in net.weights()]
    second = [np.zeros_like(w) for w in net.weights()]
    target, step = np.asarray(labels, np.float32), 0
    total = epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for some in np.array_split(order, max(1, -(-len(order) // batch))) if len(order) else []:
            step += 1
            pace = rate * (1 - step / (total + 1))
            for w, g, m, v in zip(net.weights(), _gradients(net, [texts[i] for i in some], target[some]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return net


def _gradients(net: Network, texts: list[bytes], target: np.ndarray) -> list[np.ndarray]:
    data, halves = _layout(texts)
    size = len(data) - WIDTH
    symbols = _symbols(data, 0, len(data))
    responses = _responses(net, symbols)
    filled = (data[:size].reshape(-1, HALF) != 0).sum(1)
    means, joined, count = _chunks(responses.reshape(-1, HALF, len(net.bias)).sum(1), filled, halves)
    units = np.maximum(means @ net.hidden + net.hidden_bias, 0)
    starts = np.cumsum(halves) - halves
    strongest = np.maximum.reduceat(units, starts)
    error = ((_logistic(strongest @ net.out + net.out_bias[0]) - target) / len(texts)).astype(np.float32)
    # Only a document's strongest chunk for a unit passes the error on.
    place = np.stack([s + units[s:s + n].argmax(0) for s, n in zip(starts, halves)])
    unit_error = np.zeros_like(units)
    np.add.at(unit_error, (place, np.arange(units.shape[1])), error[:, None] * net.out * (strongest > 0))
    mean_error = unit_error @ net.hidden.T / count
    sum_error = mean_error.copy()
    sum_error[1:] += mean_error[:-1] * joined[:-1, None]
    response_error = np.repeat(sum_error, HALF, axis=0) * (responses > 0)
    at = np.flatnonzero(response_error.any(1))
    response_error = response_error[at]
    filters = np.stack([np.stack([np.bincount(symbols[at + offset], response_error[:, f], 512)
                                  for f in range(len(net.bias))], 1) for offset in range(WIDTH)]).astype(np.float32)
    return [filters, response_error.sum(0), means.T @ unit_error, unit_error.sum(0), error @ strongest,
            np.array([error.sum()], np.float32)]


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label",
                sample: int = 2000, longest: int = 32_768, seed: int = 1) -> Network:
    """Train on the texts of ``sample`` labels at most, drawn by a hash of their key, less those of
    over ``longest`` bytes; both bounds keep the sample in the driver's memory."""
    drawn = (labels.select(key, F.col(label).cast("int").alias("label")).dropna()
             .orderBy(F.xxhash64(key, F.lit(seed)), key, "label").limit(sample))
    rows = (docs.select(key, F.col(text).cast("binary").alias("text")).filter(F.octet_length("text") <= longest)
            .join(F.broadcast(drawn), key).select("text", "label").collect())
    rows.sort()
    return train([bytes(r["text"]) for r in rows], [r["label"] for r in rows], seed)


def quality_score(net: Network, text: str | Column) -> Column:
    """The network's probability of label 1 for a text column; null counts as empty."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        texts = [t or b"" for t in column.to_pylist()]
        return pa.array(probabilities(net, texts) if texts else [], pa.float64())
    return score.asNondeterministic()((F.col(text) if isinstance(text, str) else text).cast("binary"))
