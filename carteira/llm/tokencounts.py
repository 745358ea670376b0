"""Exact token counts of every prefix of a text, by dynamic programming.

The last token of a prefix's encoding is the one token that ends there and stays
whole beside the token before it. So the count of a prefix is that of the shorter
prefix before its last token, plus one, and one pass over a text counts them all.
With these counts, questions like "how much of the text fits into 4096 tokens?"
need no further encoding.

Works with SentencePiece BPE models that keep texts as they are, put a space
before them and have no token with a space after another character. There each
space after another character begins a part of its own, and most parts of a corpus
are repeats, which a worker looks up.

Counts are stored as steps: one signed byte per character, by which the count
changes when the text grows by this character. It falls where a longer token
takes the place of several shorter ones.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from carteira.llm.tokens import Recent

SPACE = "▁"
#: A character that no token but its own bytes holds, so nothing joins across it.
WALL = "\n"
#: Spaces and what follows them up to the next ones.
PART = re.compile(rf"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PrefixCounter:
    """Steps of the token count along texts, for a SentencePiece BPE model file."""

    def __init__(self, model: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.known, self.longest = set(pieces), max(map(len, pieces))
        odd = "a  ﬁ　b "
        if self.library.normalize(odd) != SPACE + odd.replace(" ", SPACE) or any(
                SPACE in piece.lstrip(SPACE) or len(piece) > 1 and WALL in piece for piece in pieces):
            raise ValueError(f"{model} changes texts or joins words, so prefixes can't be counted one by one")
        self.whole = functools.lru_cache(1 << 20)(self.stay_whole)
        self.parts = Recent(self.part)
        self.later = Recent(lambda word: self.part(SPACE + word))

    def stay_whole(self, first: str, second: str) -> bool:
        """Whether two tokens side by side are encoded as these two (``first`` may be empty)."""
        found = self.library.encode(WALL + first + second, out_type=str)
        return found[2:] == [first, second][not first:]

    def part(self, part: str) -> bytes:
        """Steps of a part with spaces written as in the model."""
        counts, last, steps = [0], [""], []
        for end in range(1, len(part) + 1):
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                token = part[start:end]
                if token in self.known and self.whole(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
            else:
                # Not in the vocabulary: one token for each of its bytes.
                counts.append(counts[-1] + len(part[end - 1].encode()))
                last.append("")
            steps.append((counts[-1] - counts[-2]) % 256)
        return bytes(steps)

    def steps(self, text: str) -> bytes:
        """One signed byte per character of ``text``; the first ``n`` sum to the count of that prefix."""
        if not text:
            return b""
        first, *lines = text.split(WALL)
        if not first:
            # The space put before the text stands alone, as a token that the line end brings along.
            return b"\x02" + self.lines(lines)
        found = self.line(SPACE + first)
        # That space is no character of the text, so its step joins the next one.
        found = bytes([(found[0] + found[1]) % 256]) + found[2:]
        return found + b"\x01" + self.lines(lines) if lines else found

    def lines(self, lines: list[str]) -> bytes:
        return b"\x01".join(map(self.line, lines))

    def line(self, line: str) -> bytes:
        if SPACE in line[1:] or "  " in line or line.startswith(SPACE + " "):
            return b"".join(map(self.parts.__getitem__, PART.findall(line.replace(" ", SPACE))))
        first, *rest = line.split(" ")
        return b"".join([self.parts[first], *map(self.later.__getitem__, rest)])


@functools.cache
def counter(model: str) -> PrefixCounter:
    """The worker's counter for a model file."""
    return PrefixCounter(model)


def prefix_counts(steps: bytes) -> np.ndarray:
    """Token counts of all prefixes, from the empty one to the whole text."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])


def longest_within(counts: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens (0 if even the empty one has more)."""
    return int(np.flatnonzero(counts <= budget)[-1]) if budget >= 0 else 0


def count_tokens(docs: DataFrame, model: str, budget: int, keep_steps: bool = False) -> DataFrame:
    """Token count of every text, and how much of it fits into ``budget`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per row of ``docs``, repeated ones included: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``fitting_chars``, the characters of the longest prefix with at
    most ``budget`` tokens. A null text counts as an empty one, which has no
    tokens. With ``keep_steps`` also ``steps``, from which ``prefix_counts``
    restores the count at every prefix.
    """
    names = ("n_bytes", "n_tokens", "fitting_chars")
    fields = [T.StructField("doc_id", docs.schema["doc_id"].dataType), *(T.StructField(n, T.LongType()) for n in names)]
    fields += [T.StructField("steps", T.BinaryType())] * keep_steps

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps_of = counter(model).steps
        for batch in batches:
            rows, kept = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                steps = steps_of(text)
                total = int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))
                # A prefix can have more tokens than the whole text, but never more than one per byte.
                size = len(text.encode())
                fitting = len(text) if total <= budget else longest_within(prefix_counts(steps), budget)
                rows.append((size, total, fitting))
                if keep_steps:
                    kept.append(steps)
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns), *[pa.array(kept, pa.binary())] * keep_steps],
                names=[f.name for f in fields])

    return docs.select("doc_id", "text").mapInArrow(task, T.StructType(fields))
