"""Benchmark items hidden in training documents, by size-partitioned MinHash containment search.

A short item inside a long document is a small part of the document's word
shingles, so their MinHash signatures hardly ever agree. Items are therefore
partitioned by size, in powers of two, and each size class has its own
signatures of the documents: one for every window of two adjacent blocks, a
block being as long as the longest item of the class. A copied passage lies
whole inside one window and makes up a good part of it, so the smallest hash
under one of the permutations agrees with all but certainty.

Documents are read once. Bit maps, made from the items, tell each task which
signature values and shingles can matter, and only these leave the task. Candidates meet their items in an equality join and count only if the
exact share of the item's shingles found in the whole document is high enough.

An item of fewer words than a shingle is a passage by itself: all its words in a
row have to occur in the document.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.text import hashes, mix, utf8, words
from carteira.session import materialize

WIDTH = 5
#: Hash permutations: multiplications by odd numbers.
PERMUTATIONS = mix(np.arange(1, 49, dtype=np.uint64)) | np.uint64(1)
#: Bits in a map of wanted values: 32 for each value, 2 MB at least; and items searched at a time, for 64 MB at most.
MAP_BITS, VALUE_BITS, ROUND_ITEMS = 1 << 24, 32, 300_000
#: Shingles handled at once.
BLOCK = 1 << 19


def shingles(text: bytes, width: int = WIDTH) -> np.ndarray:
    """Hashes of the ``width``-word shingles in order; none for fewer words."""
    own = hashes(words(text))
    count = max(0, len(own) - width + 1)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + own[i:i + count]
    return mix(out)


def tagged(smallest: np.ndarray, permutation: int, size_class: int) -> np.ndarray:
    return mix(smallest + np.uint64(permutation << 8 | size_class))


def item_table(items: DataFrame, width: int) -> DataFrame:
    """``item_id``, ``size_class``, distinct ``shingles`` and signature ``keys`` of each item."""
    def task(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                own = np.unique(shingles(text, width))
                if len(own):
                    size = int(len(own) - 1).bit_length()
                    keys = [tagged((own * p).min()[None], i, size)[0] for i, p in enumerate(PERMUTATIONS)]
                    rows.append((item, size, own.view(np.int64), np.array(keys, np.uint64).view(np.int64)))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.int32()),
                 *(pa.array(c, pa.list_(pa.int64())) for c in columns[2:])],
                names=["item_id", "size_class", "shingles", "keys"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(
        task, f"item_id {kind}, size_class int, shingles array<long>, keys array<long>")


def bit_map(items: DataFrame, column: str) -> np.ndarray:
    """Bit map of the values in an array column, a power of two in size."""
    values = items.agg(F.sum(F.size(column))).first()[0] or 0
    size = max(MAP_BITS, 1 << (VALUE_BITS * values).bit_length())
    places = items.select(F.explode(column).alias("value")).select(F.pmod("value", F.lit(size)).alias("place"))
    found = (places.groupBy(F.expr("place div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow())
    out = np.zeros(size // 64, np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def wanted(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = values & np.uint64(64 * len(bits) - 1)
    return bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def signature_hits(own: np.ndarray, lengths: np.ndarray, classes: list[int], bits: np.ndarray):
    """(document number, signature value) of wanted values; ``own`` has the documents' shingles in turn."""
    for i, permutation in enumerate(PERMUTATIONS):
        smallest, sizes, reached = own * permutation, lengths, 0
        for size in classes:
            counts = -(-sizes // (1 << size - reached))
            doc = np.repeat(np.arange(len(sizes)), counts)
            within = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = np.repeat(np.cumsum(sizes) - sizes, counts) + (within << size - reached)
            smallest = np.minimum.reduceat(smallest, starts)
            window = smallest.copy()
            same = doc[1:] == doc[:-1]
            window[:-1][same] = np.minimum(smallest[:-1], smallest[1:])[same]
            keys = tagged(window, i, size)
            hit = wanted(keys, bits)
            yield doc[hit], keys[hit]
            sizes, reached = counts, size


def short_passages(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Pairs as of :func:`contaminated` for items of exactly ``width`` words, with containment 1."""
    passages = materialize(item_table(items, width).filter(F.size("shingles") == 1)
                           .select("item_id", "shingles"), "short-benchmark-items")
    bits = docs.sparkSession.sparkContext.broadcast(bit_map(passages, "shingles"))

    @F.arrow_udf("array<long>")
    def possible(texts: pa.Array) -> pa.Array:
        found = (shingles(text, width) for text in utf8(texts))
        return pa.array([np.unique(own[wanted(own, bits.value)]).view(np.int64) for own in found], pa.list_(pa.int64()))

    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(possible("text")).alias("passage"))
    return (found.join(passages.select("item_id", F.col("shingles")[0].alias("passage")), "passage")
            .select("doc_id", "text_hash", "item_id", F.lit(1.0).alias("containment")).distinct())


def contaminated(docs: DataFrame, items: DataFrame, width: int = WIDTH, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it has at least that share of the word shingles.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``. Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text),
    ``item_id`` and ``containment``, one row per distinct text of a document.
    Items of fewer than ``width`` words count as found where all their words occur
    in a row; null texts and items without words are in no pair. Many items are
    searched in several rounds over the documents.
    """
    lengths = items.select(F.size(F.expr(r"filter(split(text, '[ \\t-\\r]+'), w -> w != '')")).alias("n"), "*")
    short = [r[0] for r in lengths.filter((F.col("n") > 0) & (F.col("n") < width)).select("n").distinct().collect()]
    long = lengths.filter(F.col("n") >= width).drop("n")
    rounds = max(1, -(-long.count() // ROUND_ITEMS))
    return reduce(DataFrame.unionByName, [
        *(long_passages(docs, long.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number), width, containment)
          for number in range(rounds)),
        *(short_passages(docs, lengths.filter(F.col("n") == n).drop("n"), n) for n in sorted(short))])


def long_passages(docs: DataFrame, items: DataFrame, width: int, containment: float) -> DataFrame:
    """Pairs as of :func:`contaminated` for items of at least ``width`` words."""
    table = materialize(item_table(items, width), "benchmark-items")
    classes = sorted(r[0] for r in table.select("size_class").distinct().collect())
    context = docs.sparkSession.sparkContext
    maps = context.broadcast((bit_map(table, "keys"), bit_map(table, "shingles")))

    def blocks(batches):
        rows, total = [], 0
        for batch in batches:
            for doc, text_hash, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                            utf8(batch.column(2))):
                own = shingles(text, width)
                if len(own):
                    rows.append((doc, text_hash, own))
                    total += len(own)
                if total >= BLOCK:
                    yield rows
                    rows, total = [], 0
        if rows:
            yield rows

    def task(batches):
        key_map, shingle_map = maps.value
        longs = pa.list_(pa.int64())
        types = [pa.int64(), id_type, pa.int64(), longs, longs]
        number = TaskContext.get().partitionId() << 40
        for rows in blocks(batches):
            own = np.concatenate([r[2] for r in rows])
            found: dict[int, set] = {}
            for docs_hit, keys in signature_hits(own, np.array([len(r[2]) for r in rows]), classes, key_map):
                for doc, key in zip(docs_hit.tolist(), keys.view(np.int64).tolist()):
                    found.setdefault(doc, set()).add(key)
            out = []
            for at, keys in found.items():
                doc, text_hash, own = rows[at]
                out.append((number, doc, text_hash, list(keys),
                            np.unique(own[wanted(own, shingle_map)]).view(np.int64)))
                number += 1
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, type_) for column, type_ in zip(zip(*out), types)],
                    names=["row", "doc_id", "text_hash", "keys", "shingles"])

    kind = docs.schema["doc_id"].dataType
    id_type = docs.select("doc_id").limit(0).toArrow().schema.field(0).type
    hits = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
            task, f"row long, doc_id {kind.simpleString()}, text_hash long, keys array<long>, shingles array<long>"),
        "signature-hits")
    pairs = (hits.select("row", F.explode("keys").alias("key"))
             .join(table.select("item_id", F.explode("keys").alias("key")), "key")
             .select("row", "item_id").distinct())
    share = (F.size(F.array_intersect("found", "shingles")) / F.size("shingles")).alias("containment")
    return (pairs.join(table.select("item_id", "shingles"), "item_id")
            .join(hits.select("row", "doc_id", "text_hash", F.col("shingles").alias("found")), "row")
            .select("doc_id", "text_hash", "item_id", share)
            .filter(F.col("containment") >= containment).distinct())


def decontaminate(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    found = contaminated(docs, items).select("text_hash").distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti")
