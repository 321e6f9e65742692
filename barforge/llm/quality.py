"""Document quality by gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics and stored as flat arrays
of complete binary trees, so that a batch of documents walks all trees with
a few numpy operations per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows used for training; the model needs no more, and they fit on one machine.
MAX_TRAINING_ROWS = 20_000

BINS, DEPTH, TREES, RATE, PENALTY, LEAST_WEIGHT = 32, 4, 80, 0.12, 2.0, 1.0
SIGNS = ["!", "|", "#", "$", "%", "&", "*", ".,", ";:?'\"()-", "0123456789", "\n", " \t"]
STATISTICS = len(SIGNS) + 12


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text: size, shares of kinds of characters, and how much repeats."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    bytes_of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    words, lines = text.split(), text.split("\n")
    count = max(1, len(words))
    distinct = len(set(words))
    upper, lower = int(bytes_of[65:91].sum()), int(bytes_of[97:123].sum())
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    return [
        *(sum(int(bytes_of[ord(c)]) for c in signs) / size for signs in SIGNS),
        np.log1p(len(data)), np.log1p(len(words)), upper / size, upper / max(1, upper + lower), lower / size,
        int(bytes_of[128:].sum()) / size, float(lengths.mean()), float(lengths.std()), distinct / count,
        distinct / count**0.8, len(set(lines)) / len(lines), np.log1p(len(data) / len(lines)),
    ]


@dataclass
class Trees:
    """Complete trees: inner node ``i`` of a row has children ``2i+1`` and ``2i+2``; ``leaf`` holds the last level."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the label for each row of statistics."""
        total = np.full(len(rows), self.base)
        if len(self.feature) and len(rows):
            tree, row = np.arange(len(self.feature))[None, :], np.arange(len(rows))[:, None]
            node = np.zeros((len(rows), len(self.feature)), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.limit[tree, node])
            total += self.leaf[tree, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for a 0/1 label; without both labels, a constant score."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**DEPTH - 1
    if len(np.unique(labels)) < 2:
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], side="left") for f in range(rows.shape[1])], axis=1)
    offsets = np.arange(rows.shape[1]) * BINS
    total = np.full(len(labels), base)
    feature, limit, leaf = (np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)))
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = chance - labels, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            cell = ((node - first)[:, None] * rows.shape[1] * BINS + offsets + binned).ravel()
            shape = (width, rows.shape[1], BINS)
            g = np.bincount(cell, np.repeat(slope, rows.shape[1]), np.prod(shape)).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(curve, rows.shape[1]), np.prod(shape)).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + PENALTY) + (all_g - g) ** 2 / (all_h - h + PENALTY) - all_g**2 / (all_h + PENALTY)
            gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
            best = gain[:, :, :-1].reshape(width, -1)
            choice = best.argmax(axis=1)
            found = best[np.arange(width), choice] > 1e-6
            f, b = np.divmod(choice, BINS - 1)
            feature[tree, first : first + width] = f
            limit[tree, first : first + width] = np.where(found, edges[b, f], np.inf)
            at = node - first
            node = 2 * node + 1 + ((binned[np.arange(len(labels)), f[at]] > b[at]) & found[at])
        last = node - inner
        sums = np.bincount(last, slope, inner + 1), np.bincount(last, curve, inner + 1)
        leaf[tree] = -RATE * sums[0] / (sums[1] + PENALTY)
        total += leaf[tree, last]
    return Trees(base, feature, limit, leaf)


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"label": batch["label"], "numbers": [statistics(t) for t in batch["text"]]})


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Fit on documents with a ``label`` of 0 or 1 in ``labels (doc_id, label)``.

    At most ``max_rows`` labels are used, chosen by a hash of their
    ``doc_id``.  Rows with NULL ids or labels teach nothing.
    """
    chosen = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    found = rows.mapInPandas(_measured, "label int, numbers array<double>").toPandas()
    numbers = np.array(found["numbers"].tolist(), np.float64).reshape(len(found), STATISTICS)
    order = np.lexsort((*numbers.T, found["label"].to_numpy()))  # the same sums in any order of rows
    return fit(numbers[order], found["label"].to_numpy(np.float64)[order])


def score(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id, score`` for each row; NULL counts as empty text, and repeated rows are scored alike."""

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.array([statistics(t) for t in texts], np.float64).reshape(len(texts), STATISTICS)))

    return docs.select("doc_id", chance("text").alias("score"))
