"""Toxicity by a classifier chain over words and word beginnings.

The categories are predicted one after another by linear models.  Each model
also sees the probabilities of the categories before it.  During training
these are out-of-fold predictions, so that a later model learns how reliable
they are on unseen text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.steps import kept

MAX_TRAINING_ROWS = 10_000  # labelled documents used for training
MAX_TERMS = 1_000
FOLDS = 5
BEGINNING = 5  # letters; catches compounds and inflected forms
STEPS, RATE, PENALTY = 150, 0.5, 2e-3

_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> set[str]:
    """The distinct words of a whole text, and the beginnings of longer ones marked by a hyphen."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:BEGINNING] + "-" for w in words if len(w) > BEGINNING}


@dataclass
class Chain:
    """One row of ``weights`` per category: a bias, one weight per term, then one per earlier category."""

    categories: list[str]
    places: dict[str, int]
    weights: np.ndarray

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probabilities by text and category."""
        vocabulary = self.places.keys()
        found = [[self.places[t] for t in terms(text) & vocabulary] for text in texts]
        row, column = _cells(found)
        chances = np.zeros((len(found), len(self.categories)))
        for k, weights in enumerate(self.weights):
            chances[:, k] = _chance(weights, row, column, chances[:, :k], len(self.places))
        return chances


def _cells(found: list) -> tuple[np.ndarray, np.ndarray]:
    sizes = [len(x) for x in found]
    column = np.concatenate([np.asarray(x, np.int64) for x in found]) if sum(sizes) else np.zeros(0, np.int64)
    return np.repeat(np.arange(len(found)), sizes), column


def _chance(weights: np.ndarray, row: np.ndarray, column: np.ndarray, earlier: np.ndarray, size: int) -> np.ndarray:
    total = weights[0] + np.bincount(row, weights[1 + column], len(earlier)) + earlier @ weights[1 + size : 1 + size + earlier.shape[1]]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit_link(row, column, earlier, label, use, size) -> np.ndarray:
    """Logistic regression on the rows in ``use``, by gradient steps scaled per weight."""
    weights, scale = np.zeros(1 + size + earlier.shape[1]), np.full(1 + size + earlier.shape[1], 1e-8)
    share = (label[use].sum() + 1) / (use.sum() + 2)
    weights[0] = np.log(share / (1 - share))
    many = max(1, use.sum())
    for _ in range(STEPS):
        error = (_chance(weights, row, column, earlier, size) - label) * use / many
        slope = np.concatenate([[error.sum()], np.bincount(column, error[row], size), error @ earlier]) + PENALTY / 10 * np.r_[0, weights[1:]]
        scale += slope**2
        weights -= RATE * slope / np.sqrt(scale)
    return weights


def fit_chain(found: list, labels: np.ndarray, categories: list[str], vocabulary: list[str]) -> Chain:
    """Train the links in order; ``found`` lists the term numbers of each document."""
    row, column = _cells(found)
    folds = np.arange(len(found)) % FOLDS
    earlier, links = np.zeros((len(found), 0)), []
    width = 1 + len(vocabulary) + len(categories) - 1
    for k in range(len(categories)):
        label = labels[:, k]
        unseen = np.zeros(len(found))
        for fold in range(FOLDS):
            weights = _fit_link(row, column, earlier, label, folds != fold, len(vocabulary))
            unseen[folds == fold] = _chance(weights, row, column, earlier, len(vocabulary))[folds == fold]
        weights = _fit_link(row, column, earlier, label, np.ones(len(found), bool), len(vocabulary))
        links.append(np.pad(weights, (0, width - len(weights))))
        earlier = np.column_stack([earlier, unseen])
    return Chain(categories, {t: i for i, t in enumerate(vocabulary)}, np.array(links))


def choose_terms(rows: DataFrame, label: str) -> list[str]:
    """Terms that mark the label most clearly, at most ``MAX_TERMS``.

    Counted over all given rows.  A term is scored by how far its documents
    exceed the usual share of the label, in standard deviations.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [(t, int(y)) for text, y in zip(batch["text"], batch["y"], strict=True) for t in terms(text)]
            yield pd.DataFrame(pairs, columns=["term", "y"])

    totals = rows.agg(F.count("*").alias("n"), F.sum(label).alias("hits")).first()
    if totals["hits"] in (None, 0, totals["n"]):  # a label that all or no rows have marks no terms
        return []
    share = totals["hits"] / totals["n"]
    counts = rows.select("text", F.col(label).alias("y")).mapInPandas(split, "term string, y int").groupBy("term")
    counts = counts.agg(F.count("*").alias("n"), F.sum("y").alias("hits")).where("hits >= 3")
    excess = (F.col("hits") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    best = counts.withColumn("excess", excess).where("excess > 4").orderBy(F.desc("excess"), "term").limit(MAX_TERMS)
    return [r["term"] for r in best.select("term").collect()]


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, list[str]], max_rows: int = MAX_TRAINING_ROWS) -> Chain:
    """Fit a chain that ends in category ``toxic``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  It marks no finer
    categories, so a toxic document belongs to each of ``categories`` of
    which it contains a seed word.  At most ``max_rows`` labels are used,
    chosen by a hash of their ``doc_id``; NULL ids and labels teach nothing.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    rows = kept(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"))
    names = [*categories, "toxic"]
    vocabulary = choose_terms(rows, "toxic")
    places = {t: i for i, t in enumerate(vocabulary)}
    seeds = [set(words) for words in categories.values()]

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, toxic in zip(batch["doc_id"], batch["text"], batch["toxic"], strict=True):
                own = terms(text)
                marks = [float(toxic and bool(own & words)) for words in seeds]
                out.append((doc_id, sorted(places[t] for t in own & places.keys()), [*marks, float(toxic)]))
            yield pd.DataFrame(out, columns=["doc_id", "found", "marks"])

    known = rows.mapInPandas(mark, "doc_id long, found array<int>, marks array<double>").toPandas().sort_values("doc_id", kind="stable")
    marks = np.array(known["marks"].tolist(), np.float64).reshape(len(known), len(names))
    return fit_chain(known["found"].tolist(), marks, names, vocabulary)


def score(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """``docs`` with column ``toxicity``: an array with the probability of each category, ``toxic`` last.

    NULL counts as empty text; repeated rows and NULL ids are scored like any other row.
    """

    @F.pandas_udf("array<double>")
    def chances(texts: pd.Series) -> pd.Series:
        return pd.Series(list(chain.score(texts)))

    return docs.withColumn("toxicity", chances(F.col(text)))
