"""Exact search for the vectors with the highest inner product, with KD-trees.

The queries are written to the shared work folder once. Every task keeps its own part
of the vectors, reads the queries block by block and returns the best rows of each, so
neither table is copied for the other one: what moves between machines grows with the
vectors and with a few rows per query and part.

A part's tree halves its rows at the median of the component that varies most, down to
leaves, and knows the tight box around each leaf. A box bounds the inner product of a
query with anything inside, so only the queries that can still find a better row there
are multiplied with a leaf, all at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.llm.storage import read_batches
from carteira.session import work_dir

LEAF_ROWS, BLOCK_QUERIES = 1024, 1024
#: Rows that a task searches at a time, and components if the vectors are long.
SHARD_ROWS, SHARD_VALUES = 1 << 18, 1 << 24
#: Number types for inner products, and how long vectors may be for exact results between two of them.
KINDS = ((np.float32, 2.0**12), (np.float64, 2.0**26), (np.int64, np.inf))


def usable(vector: str) -> Column:
    """Whether a vector has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite


def in_steps(vector: str, steps: int) -> Column:
    """Components as whole numbers: ``floor(steps * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long"))


def alike(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of one length and kind of number: (kind, places in ``column``, matrix)."""
    lengths = pc.list_value_length(column).to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        matrix = column.take(pa.array(places)).flatten().to_numpy().reshape(len(places), length)
        largest = np.maximum(matrix.max(axis=1, initial=0).astype(float), -matrix.min(axis=1, initial=0).astype(float))
        kinds = np.searchsorted([limit for _, limit in KINDS], largest * np.sqrt(length), side="right")
        for kind in np.unique(kinds):
            yield int(kind), places[kinds == kind], matrix[kinds == kind].astype(KINDS[kind][0])


class Tree:
    """The leaves of a KD-tree over ``vectors``: runs of rows in order of their ids, each with its box."""

    def __init__(self, kind: int, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray | None):
        order, self.runs, boxes, open_runs = np.argsort(ids), [], [], [(0, len(ids))]
        while open_runs:
            start, end = open_runs.pop()
            rows = vectors[order[start:end]]
            low, high = rows.min(axis=0), rows.max(axis=0)
            if end - start > LEAF_ROWS and (high > low).any():
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(rows[:, (high - low).argmax()], middle)]
                open_runs += [(start, start + middle), (start + middle, end)]
                continue
            order[start:end] = order[start:end][np.argsort(ids[order[start:end]])]
            for first in range(start, end, LEAF_ROWS):
                self.runs.append((first, min(first + LEAF_ROWS, end)))
                boxes.append((low, high))
        self.kind, self.ids, self.vectors = kind, ids[order], vectors[order]
        self.labels = None if labels is None else labels[order]
        self.low, self.high = (np.array(side).T for side in zip(*boxes))

    def search(self, kind: int, queries: np.ndarray, own: np.ndarray, k: int, labels: np.ndarray | None = None,
               same: bool | None = None, least: np.ndarray | None = None, most: np.ndarray | None = None):
        """(query numbers, ids, scores) of the best ``k`` rows of each query, ties to smaller ids.

        A query's own id is left out. With ``labels``, only rows of the query's label count, or only
        the others; with ``least`` and ``most``, only scores from the one to the other.
        """
        number = KINDS[max(kind, self.kind)][0]
        queries, whole = queries.astype(number, copy=False), number is np.int64
        nothing = np.iinfo(number).min + 1 if whole else -np.inf
        scores, ids = np.full((len(queries), k), nothing, number), np.zeros((len(queries), k), np.int64)
        kth = scores[:, 0].copy() if least is None else least.astype(number)
        most = None if most is None else most.astype(number)
        if whole:  # Sums can wrap around, so boxes say nothing.
            bounds = np.full((len(queries), len(self.runs)), np.inf)
        else:
            bounds = (np.maximum(queries, 0) @ self.high.astype(number, copy=False)
                      + np.minimum(queries, 0) @ self.low.astype(number, copy=False))
        for leaf in np.argsort(-bounds.max(axis=0, initial=nothing), kind="stable"):
            near = np.flatnonzero(bounds[:, leaf] >= kth)
            if not len(near):
                continue
            run = slice(*self.runs[leaf])
            found = queries[near] @ self.vectors[run].T.astype(number, copy=False)
            good = found >= kth[near, None]
            if most is not None:
                good &= found <= most[near, None]
            if labels is not None:
                good &= (np.equal if same else np.not_equal)(labels[near, None], self.labels[run])
            if np.count_nonzero(good) > 4 * k * len(near):
                good &= highest(np.where(good, found, nothing), k + 1)
            at, row = np.divmod(np.flatnonzero(good), good.shape[1])
            new = self.ids[run][row] != own[near[at]]
            at, row = at[new], row[new]
            if not len(at):
                continue
            # The new rows and those found before, best first within each query.
            changed = near[np.unique(at)]
            all_at = np.append(near[at], np.repeat(changed, k))
            all_scores = np.append(found[at, row], scores[changed])
            all_ids = np.append(self.ids[run][row], ids[changed])
            order = np.lexsort((all_ids, -all_scores, all_at))
            place = np.arange(len(order)) - np.searchsorted(all_at[order], all_at[order])
            order, place = order[place < k], place[place < k]
            scores[all_at[order], place], ids[all_at[order], place] = all_scores[order], all_ids[order]
            kth[changed] = np.maximum(kth[changed], scores[changed, -1])
        at, place = np.nonzero(scores > nothing)
        return at, ids[at, place], scores[at, place].astype(np.int64)


def highest(values: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest values of each row, the first ones among equals, and at most ``k`` more."""
    if values.shape[1] <= k:
        return np.ones(values.shape, bool)
    kth = np.partition(values, -k, axis=1)[:, -k, None]
    equal = values == kth
    return (values > kth) | (equal & (np.cumsum(equal, axis=1) <= k))


def joined(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of a task in shards of about ``rows``, fewer if their vectors are long."""
    held, count, values = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), rows):
            held.append(batch.slice(start, rows))
            count, values = count + len(held[-1]), values + len(held[-1]["vector"].flatten())
            if count >= rows or values >= SHARD_VALUES:
                yield pa.Table.from_batches(held).combine_chunks()
                held, count, values = [], 0, 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def search(vectors: DataFrame, queries: DataFrame, k: int, same_label: bool | None = None,
           shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The best ``k`` rows of each shard of ``vectors`` for each query, with ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, ``queries`` has ``vector`` and ``own_id``, the row that is
    left out. With ``same_label`` both have ``label``, and only rows of the same label count, or only those
    of others. Queries with ``least`` and ``most`` take only scores from the one to the other. Their
    remaining columns, of type long, are returned with each row.
    """
    keys = [c for c in queries.columns if c not in ("vector", "label", "least", "most")]
    limits = [c for c in ("least", "most") if c in queries.columns]
    folder = work_dir(queries.sparkSession, "vector-queries")
    queries.write.parquet(folder)

    def task(batches):
        for shard in joined(batches, shard_rows):
            ids, known, codes = shard["vec_id"].to_numpy(), None, None
            if same_label is not None:
                known = pc.unique(shard["label"])
                codes = pc.index_in(shard["label"], known).to_numpy()
            trees = [(matrix.shape[1], Tree(kind, ids[at], matrix, None if codes is None else codes[at]))
                     for kind, at, matrix in alike(shard["vector"].chunk(0))]
            for block in read_batches(folder, BLOCK_QUERIES):
                own, labels = block["own_id"].to_numpy(), None
                if known is not None:
                    labels = pc.fill_null(pc.index_in(block["label"], known), -1).to_numpy()
                for kind, at, queries in alike(block["vector"]):
                    for tree in (tree for length, tree in trees if length == queries.shape[1]):
                        query, found, scores = tree.search(
                            kind, queries, own[at], k, None if labels is None else labels[at], same_label,
                            *(block[c].to_numpy()[at] for c in limits))
                        returned = block.select(keys).take(pa.array(at[query]))
                        yield pa.RecordBatch.from_arrays([*returned.columns, pa.array(found), pa.array(scores)],
                                                         names=[*keys, "vec_id", "score"])

    return vectors.mapInArrow(task, ", ".join(f"{c} long" for c in [*keys, "vec_id", "score"]))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query with all ``vectors`` but its own.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer partners has fewer rows. Vectors are
    compared with those of the same length only. Rows without an id take no
    part; of rows that repeat an id, the smallest vector counts. Scores are
    64-bit integers and wrap around like them.
    """
    once = lambda df: (df.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
                       .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    found = (search(once(vectors), once(queries).withColumnRenamed("vec_id", "own_id"), k)
             .withColumnRenamed("own_id", "query_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
