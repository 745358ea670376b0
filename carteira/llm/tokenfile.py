"""Token-id files with one compressed frame per document.

A file holds, in this order: 8 bytes ``TOKIDS01``; the SHA-256 of the shared
zstandard dictionary (32 bytes); one frame per document with its ids as
little-endian unsigned 32-bit integers; the index, one row of four signed
64-bit integers per document (document id, 1 if there is an id else 0, end of
its frame, number of ids); and the number of documents as such an integer. A
reader that wants one document reads its index row and its frame only. The
dictionary, which lies beside the files under its hash, makes short documents
compress as if they followed others.

Files are written and read by the tasks in a folder that all machines share.
"""

from __future__ import annotations

import hashlib
import itertools
import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.storage import located
from carteira.llm.tokens import encoder

MAGIC = b"TOKIDS01"
HEAD = len(MAGIC) + 32
INDEX = np.dtype([("doc_id", "<i8"), ("named", "<i8"), ("end", "<i8"), ("tokens", "<i8")])
BLOCK_BYTES = 4 << 20


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary for frames like the samples; with too few to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def loaded(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_file(uri: str, documents, dictionary: bytes) -> tuple[int, int]:
    """Write (document id, ids as bytes) pairs to one file; returns their and their ids' number."""
    compress = zstandard.ZstdCompressor(level=3, dict_data=loaded(dictionary), write_content_size=True).compress
    system, path = located(uri)
    index, end = [], HEAD
    with system.open_output_stream(path) as out:
        out.write(MAGIC + hashlib.sha256(dictionary).digest())
        for doc, ids in documents:
            frame = compress(ids)
            end += len(frame)
            out.write(frame)
            index.append((doc or 0, doc is not None, end, len(ids) // 4))
        rows = np.array(index, INDEX)
        out.write(rows.tobytes() + len(index).to_bytes(8, "little"))
    return len(index), int(rows["tokens"].sum())


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, uri: str, dictionary: bytes):
        system, path = located(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        head = self.file.read_at(HEAD, 0)
        if head != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError(f"{uri} is no token-id file of this dictionary")
        count = int.from_bytes(self.file.read_at(8, size - 8), "little")
        at = size - 8 - count * INDEX.itemsize
        self.index = np.frombuffer(self.file.read_at(count * INDEX.itemsize, at), INDEX)
        self.starts = np.concatenate([[HEAD], self.index["end"][:-1]]).astype(np.int64)
        self.decompress = zstandard.ZstdDecompressor(dict_data=loaded(dictionary)).decompress

    def ids(self, at: int) -> bytes:
        """The ids of the document in row ``at`` of the index."""
        start = int(self.starts[at])
        return self.decompress(self.file.read_at(int(self.index["end"][at]) - start, start))

    def blocks(self):
        """(first row, ids of the rows) for runs of documents, each run read at once."""
        run = (self.index["end"] - HEAD) // BLOCK_BYTES
        for rows in np.split(np.arange(len(run)), np.flatnonzero(np.diff(run)) + 1):
            if len(rows):
                begin, end = int(self.starts[rows[0]]), int(self.index["end"][rows[-1]])
                data = memoryview(self.file.read_at(end - begin, begin))
                yield rows[0], [self.decompress(data[self.starts[i] - begin:self.index["end"][i] - begin])
                                for i in rows]


def sample_ids(docs: DataFrame, tokenizer: str, number: int, longest: int) -> list[bytes]:
    """The first ids (up to ``longest``) of about ``number`` documents from all over the table."""
    def task(batches):
        encode = encoder(tokenizer).encode
        for batch in batches:
            found = [encode(text.as_py())[:4 * longest] for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["ids"])

    share = number / max(1, docs.count())
    chosen = docs.sample(share, seed=0) if share < 1 else docs
    chosen = chosen.select(F.substring("text", 1, 8 * longest).alias("text")).limit(2 * number)
    return [bytes(r.ids) for r in chosen.mapInArrow(task, "ids binary").collect()]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, sample_docs: int = 2000,
                      dictionary_bytes: int = 64 << 10) -> list[dict]:
    """Encode all documents and write them to ``folder`` in ascending ``doc_id`` order.

    Every document ends with id 0, so a null or empty text is that one id. Rows
    of equal ids are ordered by a hash of their text; a null id comes first. The
    dictionary is trained on up to 4096 ids each of about ``sample_docs``
    documents from all over the table. Returns what the files hold, in order:
    ``path``, ``docs``, ``tokens`` and the dictionary's path. A task that is run
    again writes a new file, and only the files returned count.
    """
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(sample_ids(docs, tokenizer, sample_docs, 4096), dictionary_bytes)
    kept = f"{folder}/dictionary-{hashlib.sha256(dictionary).hexdigest()[:16]}"
    system, path = located(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(located(kept)[1]) as out:
        out.write(dictionary)

    def task(batches):
        encode = encoder(tokenizer).encode
        rows = ((doc.as_py(), encode(text.as_py())) for batch in batches
                for doc, text in zip(batch.column(0), batch.column(1)))
        first = next(rows, None)
        if first is not None:
            part = TaskContext.get().partitionId()
            path = f"{folder}/{part:06d}-{uuid.uuid4().hex[:12]}.tokids"
            count, tokens = write_file(path, itertools.chain([first], rows), dictionary)
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "docs": [count], "tokens": [tokens]})

    # The planner samples these keys on Spark's driver, so they hold a hash instead of the text.
    order = [F.col("doc_id").asc_nulls_first(), F.col("text_hash")]
    files = (docs.withColumn("text_hash", F.xxhash64("text")).repartitionByRange(*order)
             .sortWithinPartitions(*order).select("doc_id", "text")
             .mapInArrow(task, "part long, path string, docs long, tokens long").collect())
    return [{**f.asDict(), "dictionary": kept} for f in sorted(files, key=lambda f: f.part)]


def read_token_files(spark, files: list[dict]) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    if not files:
        return spark.createDataFrame([], schema)
    before = itertools.accumulate((f["tokens"] for f in files), initial=0)
    listed = spark.createDataFrame([(f["path"], f["dictionary"], b) for f, b in zip(files, before)],
                                   "path string, dictionary string, before long")

    def task(batches):
        for path, dictionary, before in (r.values() for b in batches for r in b.to_pylist()):
            system, at = located(dictionary)
            with system.open_input_stream(at) as data:
                file = TokenFile(path, data.read())
            starts = before + np.cumsum(file.index["tokens"]) - file.index["tokens"]
            for first, ids in file.blocks():
                rows = slice(first, first + len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.index["doc_id"][rows], mask=file.index["named"][rows] == 0),
                     pa.array(starts[rows]), pa.array(file.index["tokens"][rows]), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return listed.mapInArrow(task, schema)
