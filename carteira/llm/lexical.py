"""Ranks all documents for a set of short items by the terms they share.

Few of a corpus' terms occur in the items, so each document is reduced to those.
A tile of items has a small vocabulary of its own: the weights of its terms in each
item form one dense matrix, their impacts in a run of documents another, and the
scores are the product of the two. All numbers are whole, and each product's sums
stay below 2^53, where 64-bit floating point is exact. Every task keeps the best
documents per item only, with ties to smaller ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from carteira.llm.text import utf8

#: ASCII letters and digits and all other characters beyond ASCII belong to terms; A-Z become a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
#: The highest value of an impact, and the parameters of how it grows with a term's occurrences.
IMPACT, GROWTH, LENGTH = 1_000_000_000, 1000, 20
#: A weight is below 1000 * ln(2^65) < 2^16 and an impact at most 10^6 < 2^20, so 2^16 terms stay below 2^52.
TILE_ITEMS, TILE_TERMS = 64, 1 << 16
#: Items and characters of items sent to the tasks at a time, and documents scored at a time.
ROUND_ITEMS, ROUND_CHARS, BLOCK_DOCS = 20_000, 20_000_000, 1024


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return text.translate(TERM_BYTES).split()


class Vocabulary:
    """Numbers the distinct terms of some items."""

    def __init__(self, items: list[Row]):
        self.items = [r.item_id for r in items]
        found = [sorted(set(terms((r.text or "").encode()))) for r in items]
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*found)))}
        self.terms = [np.array([self.numbers[t] for t in own], np.int64) for own in found]

    def occurrences(self, texts: Iterator[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        """For blocks of texts: number of terms per text, then text, term and count of each vocabulary term."""
        lengths, found = [], []

        def block():
            at = np.repeat(np.arange(len(found)), [len(f) for f in found])
            keys, counts = np.unique(at * len(self.numbers) + np.concatenate(found), return_counts=True)
            return np.array(lengths), *np.divmod(keys, max(1, len(self.numbers))), counts

        for text in texts:
            own = terms(text)
            numbers = np.fromiter(map(self.numbers.get, own, repeat(-1)), np.int64, len(own))
            lengths.append(len(own))
            found.append(numbers[numbers >= 0])
            if len(found) == BLOCK_DOCS:
                yield block()
                lengths, found = [], []
        if found:
            yield block()


def corpus_counts(docs: DataFrame, vocabulary: Vocabulary) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each vocabulary term."""
    size = len(vocabulary.numbers)

    def task(batches):
        # The two last places hold the number of documents and of terms.
        counts = np.zeros(size + 2, np.int64)
        for lengths, _, found, _ in vocabulary.occurrences(text for b in batches for text in utf8(b.column(0))):
            counts[:size] += np.bincount(found, minlength=size)
            counts[size:] += (lengths > 0).sum(), lengths.sum()
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["place", "number"])

    found = np.zeros(size + 2, np.int64)
    for row in (docs.select("text").mapInArrow(task, "place long, number long")
                .groupBy("place").agg(F.sum("number").alias("number")).collect()):
        found[row.place] = row.number
    return int(found[size]), int(found[size + 1]), found[:size]


class Tile:
    """The weights of a few items' terms as a dense matrix, in slices of the tile's own vocabulary."""

    def __init__(self, first: int, item_terms: list[np.ndarray], weights: np.ndarray):
        self.first, self.size = first, len(item_terms)
        own = np.unique(np.concatenate(item_terms))
        self.slices = []
        for start in range(0, len(own), TILE_TERMS):
            part = own[start:start + TILE_TERMS]
            matrix = np.zeros((self.size, len(part)))
            for row, numbers in enumerate(item_terms):
                numbers = np.intersect1d(numbers, part)
                matrix[row, np.searchsorted(part, numbers)] = weights[numbers]
            self.slices.append((part, matrix))

    def scores(self, docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Whole-number scores, one row per item and one column per document."""
        total = np.zeros((self.size, docs), np.int64)
        for part, matrix in self.slices:
            place = np.minimum(np.searchsorted(part, term), len(part) - 1)
            own = part[place] == term
            dense = np.zeros((len(part), docs))
            dense[place[own], doc[own]] = impact[own]
            total += (matrix @ dense).astype(np.int64)
        return total


class Best:
    """The ``k`` highest scores per item so far, ties to smaller document ids."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.scores, self.ids = ([np.empty(0, np.int64)] * items for _ in range(2))

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        # Scores equal to the least one stay in, since their ids may be smaller.
        good = scores >= self.least[first:first + len(scores), None]
        for row in np.flatnonzero(good.any(axis=1)):
            item, new = first + row, good[row]
            own, own_ids = np.append(self.scores[item], scores[row, new]), np.append(self.ids[item], ids[new])
            best = np.lexsort((own_ids, -own))[:self.k]
            self.scores[item], self.ids[item] = own[best], own_ids[best]
            if len(best) == self.k:
                self.least[item] = own[best[-1]]


def ranked(docs: DataFrame, vocabulary: Vocabulary, k: int) -> DataFrame:
    """The best ``k`` documents of each task: ``item`` (its place in the vocabulary), ``doc_id``, ``score``."""
    documents, all_terms, holding = corpus_counts(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])

    def task(batches):
        tiles = [Tile(i, vocabulary.terms[i:i + TILE_ITEMS], weights)
                 for i in range(0, len(vocabulary.items), TILE_ITEMS)]
        best = Best(len(vocabulary.items), k)
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            ids, start = batch.column(0).to_numpy(), 0
            for lengths, doc, term, count in vocabulary.occurrences(utf8(batch.column(1))):
                # Python's whole numbers, as a long text's product can exceed 64 bits.
                shares = np.array([50 + 50 * n * documents // max(1, all_terms) for n in lengths.tolist()])
                impact = IMPACT * count // (GROWTH * count + LENGTH * shares[doc])
                for tile in tiles:
                    best.add(tile.first, tile.scores(len(lengths), doc, term, impact), ids[start:start + len(lengths)])
                start += len(lengths)
        items = np.repeat(np.arange(len(best.ids)), [len(i) for i in best.ids])
        yield pa.RecordBatch.from_arrays([pa.array(items), *(pa.array(np.concatenate(c)) for c in (best.ids, best.scores))],
                                         names=["item", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``;
    other columns are ignored. Only scores above 0 count, so an item without terms, or
    whose terms occur nowhere, has no rows. Equal scores are ranked by ``doc_id``.
    Repeated documents are ranked one by one. Documents without an id are counted in
    the corpus but not ranked. Of items that repeat an id, or have none, the smallest
    text counts. Items are sent to the tasks in rounds of a fixed size.
    """
    spark, schema = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    items = items.groupBy("item_id").agg(F.min("text").alias("text"))
    size = items.agg(F.count("*").alias("items"), F.sum(F.length("text")).alias("chars")).first()
    rounds = max(1, math.ceil(size.items / ROUND_ITEMS), math.ceil((size.chars or 0) / ROUND_CHARS))
    found = spark.createDataFrame([], f"item_id {schema}, doc_id long, score long")
    for number in range(rounds):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == number).collect()
        vocabulary = Vocabulary(own)
        if vocabulary.numbers:
            names = spark.createDataFrame(list(enumerate(vocabulary.items)), f"item long, item_id {schema}")
            found = found.unionByName(ranked(docs, vocabulary, k).join(names, "item").drop("item"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
