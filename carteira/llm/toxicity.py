"""Toxicity categories predicted by a classifier chain.

A chain has one linear model per category, in a fixed order. Each model sees the
words of a text and the probabilities that the models before it gave, so a
category can build on earlier ones. To learn how far to trust those, a model is
trained with out-of-fold probabilities: each text's come from models that have
not seen it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.text import hashes, utf8, words

FEATURES = 1 << 18
PUNCTUATION = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Leading bytes of a word that stand for its inflected and compound forms.
STEMS = (5, 7)
FOLDS, STEPS, PENALTY = 3, 40, 1e-4
#: Texts' worth of doubt about each word.
PRIOR = 10
#: Evidence below this is left out; in a long text it would add up.
LEAST = 1.5


def features(text: bytes) -> np.ndarray:
    """Numbers of the distinct words and word stems of a text."""
    found = set(words(text.translate(PUNCTUATION)))
    stems = {word[:n] + b"-" for n in STEMS for word in found if len(word) > n}
    return np.unique(hashes(found | stems) % np.uint64(FEATURES)).astype(np.int32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Texts:
    """Feature numbers of many texts, one after the other."""

    def __init__(self, rows: list[np.ndarray]):
        self.rows = rows
        self.columns = np.concatenate([np.zeros(0, np.int32), *rows])
        self.owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])

    def of(self, chosen: np.ndarray) -> Texts:
        return Texts([self.rows[i] for i in chosen])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.columns], len(self.rows))


def evidence(texts: Texts, wanted: np.ndarray) -> np.ndarray:
    """How much more often each feature occurs in wanted texts, as a logarithm that few texts can't move far."""
    share = min(max(wanted.mean(), 1e-3), 1 - 1e-3) if len(wanted) else 0.5
    among = np.bincount(texts.columns, wanted[texts.owner], FEATURES)
    every = np.bincount(texts.columns, minlength=FEATURES)
    found = np.log((among + PRIOR * share) / (every - among + PRIOR * (1 - share))) - np.log(share / (1 - share))
    return np.where(np.abs(found) < LEAST, 0, found)


def fit_linear(texts: Texts, earlier: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression: weights of the words, then of the earlier probabilities and the constant.

    The evidence for each word scales its input, so the fit starts with the words that tell most.
    """
    scale = evidence(texts, wanted)
    dense = np.column_stack([earlier, np.ones(len(wanted))])
    weights, more = np.zeros(FEATURES), np.zeros(dense.shape[1])
    seen, seen_more = np.full(FEATURES, 1e-8), np.full(len(more), 1e-8)
    even = np.where(wanted, 0.5 / max(1, wanted.sum()), 0.5 / max(1, (~wanted).sum()))
    for _ in range(STEPS):
        error = (sigmoid(texts.sums(weights * scale) + dense @ more) - wanted) * even
        slope = np.bincount(texts.columns, error[texts.owner], FEATURES) * scale + PENALTY * weights
        slope_more = error @ dense
        seen += slope**2
        seen_more += slope_more**2
        weights -= 0.1 * slope / np.sqrt(seen)
        more -= 0.3 * slope_more / np.sqrt(seen_more)
    return weights * scale, more


@dataclass
class Chain:
    """A fitted chain: per category the weights of the words and those of what came before."""

    categories: list[str]
    weights: np.ndarray
    more: list[np.ndarray]

    def probabilities(self, found: np.ndarray) -> list[float]:
        sums, out = self.weights[found].sum(axis=0), []
        for own, more in zip(sums, self.more):
            out.append(float(sigmoid(own + np.array([*out, 1.0]) @ more)))
        return out


def fit_chain(rows: list[np.ndarray], labels: np.ndarray, categories: list[str]) -> Chain:
    """Fit one model per column of ``labels`` (true or false), in order."""
    texts, folds = Texts(rows), np.arange(len(rows)) % FOLDS
    earlier, fitted = np.zeros((len(rows), 0)), []
    for wanted in labels.T:
        fitted.append(fit_linear(texts, earlier, wanted))
        if len(fitted) < labels.shape[1]:
            own = np.zeros(len(rows))
            for fold in range(FOLDS):
                learn, rest = np.flatnonzero(folds != fold), np.flatnonzero(folds == fold)
                weights, more = fit_linear(texts.of(learn), earlier[learn], wanted[learn])
                own[rest] = sigmoid(texts.of(rest).sums(weights) + np.column_stack([earlier[rest], np.ones(len(rest))]) @ more)
            earlier = np.column_stack([earlier, own])
    return Chain(categories, np.column_stack([w for w, _ in fitted]).astype(np.float32), [m for _, m in fitted])


def learn_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = 6000) -> Chain:
    """Fit a chain on up to ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column for each category, in the order
    of ``categories``. The rows used are chosen by a hash of the id, so they are
    the same in every run. Labels that are null count as 0; documents without
    text have no words.
    """
    flags = [F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(f"label_{i}") for i, c in enumerate(categories)]
    chosen = (labels.filter(F.col("doc_id").isNotNull()).select("doc_id", *flags).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    @F.arrow_udf("array<int>")
    def numbers(texts: pa.Array) -> pa.Array:
        return pa.array([features(text) for text in utf8(texts)], pa.list_(pa.int32()))

    # At most ``sample`` ids and flags are sent to every task.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", numbers("text").alias("found"), *(f"label_{i}" for i in range(len(categories))))
             .orderBy("doc_id").toArrow())
    wanted = np.column_stack([found.column(i + 2).to_numpy() for i in range(len(categories))]) > 0
    rows = [row.values.to_numpy() for row in found.column(1)]
    return fit_chain(rows, wanted, categories)


def category_probabilities(text: str | Column, chain: Chain) -> Column:
    """Array with the probability of each category of the chain, for whole texts."""
    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([chain.probabilities(features(text)) for text in utf8(texts)], pa.list_(pa.float64()))

    return of(text)
