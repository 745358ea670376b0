"""Near duplicates by SimHash fingerprints, found through deletion-variant signatures.

A fingerprint is the bitwise majority vote of the hashes of a document's word
shingles. Two of them link when they differ in at most three bits. Cut into two
halves, one half then differs by one bit at most; so each half is indexed under
its 32 variants with one bit wiped out, and linked fingerprints meet under at
least one equal variant, where their full distance is checked.

Repeated fingerprints are merged first. Fingerprints under one variant are
linked to a spanning forest, never listed as pairs: a search starts from one of
them, takes all it reaches out of the rest, and goes on from those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.components import connected_components
from carteira.llm.text import utf8, words
from carteira.session import materialize

SEED = 42
HALF = 32
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: bytes, width: int = 3) -> int:
    """Majority vote of the 64-bit hashes of the ``width``-word shingles, as a signed integer.

    Fewer words make one shingle; without words the fingerprint is zero.
    """
    found = words(text)
    if not found:
        return 0
    joined, width = b" ".join(found), min(width, len(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(found) - width + 1]
    digest = xxhash.xxh64_intdigest
    votes, total = np.zeros(64, np.int64), len(starts)
    for at in range(0, total, BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at + width - 1:at + width - 1 + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (signed 64-bit) of every row; a null text has no words."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, width) for text in utf8(texts)], pa.int64())

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), of("text").alias("fingerprint"))


def forest(values: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join the values into the same groups as all links of up to ``bits`` bits do."""
    links, rest = [], values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            near = np.bitwise_count(rest ^ value) <= bits
            if near.any():
                links += [(int(value), int(other)) for other in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def linked(batches, bits: int):
    """Links among the fingerprints of each variant; the rows come sorted by variant."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(keys, values):
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        twos = starts[sizes == 2]
        a, b = values[twos], values[twos + 1]
        near = np.bitwise_count(a ^ b) <= bits
        more = [link for start, size in zip(starts[sizes > 2], sizes[sizes > 2])
                for link in forest(values[start:start + size], bits)]
        more = np.array(more, np.uint64).reshape(-1, 2)
        ends = (np.concatenate([x[near], y]).view(np.int64) for x, y in ((a, more[:, 0]), (b, more[:, 1])))
        return pa.RecordBatch.from_arrays([pa.array(end) for end in ends], schema=schema)

    held: list = []  # rows of the last variant so far, which may go on in the next batch
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
        if held[-1][0][-1] != held[0][0][0]:
            keys, values = (np.concatenate(x) for x in zip(*held))
            last = int(np.searchsorted(keys, keys[-1]))
            yield links(keys[:last], values[:last])
            held = [(keys[last:], values[last:])]
    if held:
        yield links(*(np.concatenate(x) for x in zip(*held)))


def near_duplicates(docs: DataFrame, width: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``bits`` (up to 3) differing bits, the row's own included; it is null only
    if no row of the component has an id. Texts without words, null ones
    included, share the fingerprint zero and are linked like any other. Also
    returned: ``text_hash`` and ``component``, which tells components without ids apart.
    """
    if not 0 <= bits <= 3:
        raise ValueError("fingerprints of two halves link at 0 to 3 differing bits")
    prints = materialize(fingerprints(docs, width), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                           "distinct-fingerprints")
    halves = [F.shiftrightunsigned("fingerprint", HALF * half).bitwiseAND((1 << HALF) - 1) for half in (0, 1)]
    variants = F.array(*(half.bitwiseAND(~(1 << bit)) + ((HALF * side + bit) << HALF)
                         for side, half in enumerate(halves) for bit in range(HALF)))
    edges = (distinct.select(F.explode(variants).alias("variant"), "fingerprint")
             .repartition("variant").sortWithinPartitions("variant")
             .mapInArrow(lambda batches: linked(batches, bits), "a long, b long"))
    groups = connected_components(edges, "a", "b")
    of_group = (distinct.join(groups, distinct["fingerprint"] == groups["node"])
                .groupBy("component").agg(F.min("first_id").alias("group_id")))
    named = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
             .join(of_group, "component", "left")
             .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"),
                     F.coalesce("group_id", "first_id").alias("component_id")))
    return (prints.join(materialize(named, "fingerprint-groups"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id", "component", "text_hash"))


def first_of_each_group(docs: DataFrame, width: int = 3, bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest id, then text hash.

    Rows without an id come last in their group. Different texts that share an id are
    judged one by one; of rows equal in id and text, one stays.
    """
    groups = near_duplicates(docs, width, bits)
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("f"))
    rows = groups.groupBy("doc_id", "text_hash").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    chosen = materialize(first.select(F.col("f.doc_id").alias("kept_id"), F.col("f.text_hash").alias("kept_hash"))
                         .join(rows, F.col("kept_id").eqNullSafe(F.col("doc_id")) & (F.col("kept_hash") == F.col("text_hash")))
                         .select("kept_id", "kept_hash", "repeated"), "first-documents")

    def kept(repeated: bool) -> DataFrame:
        wanted = chosen.filter(F.col("repeated") == repeated)
        return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["kept_id"])
                         & (F.xxhash64(docs["text"]) == wanted["kept_hash"]), "left_semi")

    # Only rows that repeat have to be brought together with their texts.
    return kept(False).unionByName(kept(True).dropDuplicates(["doc_id", "text"]))
