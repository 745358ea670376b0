"""Harmonic packing of documents into training sequences of a fixed capacity.

A piece of ``n`` tokens belongs to class ``k = capacity // n``: ``k`` pieces of
this class always fit into one sequence. Every task fills the sequences of each
class with exactly ``k`` pieces, without looking at other classes or tasks, so
packing needs no shuffle. Pieces that would leave much of their share empty are
cut to the exact share of the next class first; the rest is cut in the same way.
Sequences still open at the end of a task are joined and cut to full ones, so a
task pads one sequence at most by more than the tolerance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from carteira.llm.tokens import encoder

#: Sequence numbers a task may use.
PER_TASK = 1 << 40
BLOCK_ROWS = 5_000


def classed_pieces(tokens: int, capacity: int, tolerance: float) -> Iterator[tuple[int, int, int]]:
    """(start, length, class) of the pieces of a document."""
    start = 0
    while start < tokens:
        length = min(tokens - start, capacity)
        k = capacity // length
        if capacity // k - length > tolerance * (capacity // k):
            k += 1
            length = capacity // k
        yield start, length, k
        start += length


def joined(pieces: list, capacity: int) -> Iterator[list]:
    """Fill sequences with the pieces one after the other, cut where a sequence is full."""
    sequence, room = [], capacity
    for doc, start, ids, tokens in pieces:
        while ids:
            part, ids = ids[:4 * room], ids[4 * room:]
            sequence.append((doc, start, part, tokens))
            start, room = start + len(part) // 4, room - len(part) // 4
            if not room:
                yield sequence
                sequence, room = [], capacity
    if sequence:
        yield sequence


def sequences(documents: Iterator[tuple], capacity: int, tolerance: float) -> Iterator[list]:
    """Sequences, each a list of pieces, from (document id, ids as bytes)."""
    open_ = defaultdict(list)
    for doc, ids in documents:
        tokens = len(ids) // 4
        for start, length, k in classed_pieces(tokens, capacity, tolerance):
            open_[k].append((doc, start, ids[4 * start:4 * (start + length)], tokens))
            if len(open_[k]) == k:
                yield open_.pop(k)
    yield from joined([piece for k in sorted(open_) for piece in open_[k]], capacity)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, tolerance: float = 0.02) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens; one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every
    document ends with token 0, so a null or empty text is that one token.
    Repeated rows and rows without an id are packed like any other. Returns
    ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids``
    (little-endian unsigned 32-bit integers).
    """
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind)] + [
        T.StructField(name, T.LongType())
        for name in ("start", "length", "doc_tokens", "sequence_id", "offset")
    ] + [T.StructField("ids", T.BinaryType())])

    def task(batches):
        encode, number = encoder(tokenizer).encode, TaskContext.get().partitionId() * PER_TASK
        types: list = []

        def documents():
            for batch in batches:
                types[:] = [batch.schema.field(0).type]
                for doc, text in zip(batch.column(0), batch.column(1)):
                    yield doc.as_py(), encode(text.as_py())

        def block(rows):
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(next(columns), types[0]), *(pa.array(next(columns), pa.int64()) for _ in range(5)),
                 pa.array(next(columns), pa.binary())], names=schema.names)

        rows = []
        for sequence in sequences(documents(), capacity, tolerance):
            offset = 0
            for doc, start, ids, tokens in sequence:
                length = len(ids) // 4
                rows.append((doc, start, length, tokens, number, offset, ids))
                offset += length
            number += 1
            if len(rows) >= BLOCK_ROWS:
                yield block(rows)
                rows = []
        if rows:
            yield block(rows)

    return docs.select("doc_id", "text").mapInArrow(task, schema)
