"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of three letters in a
row binds (multiplies) theirs, permuted by position, and a text is the bundle
(sum) of the vectors of all its letter trigrams. The bundle of all training
texts of a language is its prototype, and a text is in the language whose
prototype has the highest cosine with it.

Letters are told apart by 6-bit symbols, so there are at most 2**18 trigrams and
a text reduces to their counts before any vector is touched. Letters outside
a-z share the symbols that a-z leaves free.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
SYMBOLS = 64
UNKNOWN = "und"
#: Characters handled at once.
BLOCK = 1 << 20


class Trigrams:
    """Symbols of letters and vectors of trigrams, made when first needed."""

    def __init__(self, seed: int = 7):
        code = np.arange(0x110000)
        letter = np.fromiter((chr(c).isalpha() for c in code), bool, len(code))
        self.symbol = np.where(letter, 27 + code % (SYMBOLS - 27), 0).astype(np.uint32)
        self.symbol[ord("a"):ord("z") + 1] = np.arange(1, 27)
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
        self.placed = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]
        self.known = np.zeros(SYMBOLS**3, bool)
        self.vectors = np.empty((SYMBOLS**3, DIMENSIONS), np.int8)

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Trigrams of the text and how often each occurs; what is between letters counts as one space."""
        parts, held = [], np.zeros(1, np.uint32)
        for at in range(0, len(text), BLOCK):
            block = text[at:at + BLOCK].lower()
            own = self.symbol[np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)]
            own = np.concatenate([held, own])
            own = own[np.concatenate([[True], (own[1:] != 0) | (own[:-1] != 0)])]
            parts.append(own[:-2] << 12 | own[1:-1] << 6 | own[2:])
            held = own[-2:]
        if len(held) == 2 and held[1]:  # a text ends like a word, so a single letter has a trigram too
            parts.append(held[:1] << 12 | held[1:] << 6)
        if not parts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.unique(np.concatenate(parts), return_counts=True)

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the trigrams' vectors, each times its count."""
        new = trigrams[~self.known[trigrams]]
        if len(new):
            first, second, third = self.placed
            self.vectors[new] = first[new >> 12] * second[new >> 6 & 63] * third[new & 63]
            self.known[new] = True
        return counts.astype(np.float32) @ self.vectors[trigrams].astype(np.float32)


@functools.cache
def trigrams() -> Trigrams:
    """The worker's trigram vectors."""
    return Trigrams()


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of each ``lang``, from the ``text`` of all ``docs`` with a language.

    Tasks send one vector per language; the sums, one per language, are the
    result. Texts without letters add nothing, nor do those labelled ``und``.
    """
    def task(batches):
        space, totals = trigrams(), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes, counts = space.counts(text.as_py() or "")
                if len(codes):
                    np.add.at(totals.setdefault(lang, np.zeros(SYMBOLS**3, np.int64)), codes, counts)
            if len(totals) > SYMBOLS:
                yield summed(space, totals)
                totals = {}
        if totals:
            yield summed(space, totals)

    def summed(space, totals):
        vectors = []
        for counts in totals.values():
            codes = np.flatnonzero(counts)
            vectors.append(space.bundle(codes, counts[codes]).astype(np.float64))
        return pa.RecordBatch.from_arrays([pa.array(totals), pa.array(vectors, pa.list_(pa.float64()))],
                                          names=["lang", "vector"])

    parts = docs.filter(F.col("lang") != UNKNOWN).select("lang", "text").mapInArrow(
        task, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    found: dict[str, np.ndarray] = {}
    for row in sums.collect():
        found.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["pos"]] = row["value"]
    return {lang: found[lang] / (np.linalg.norm(found[lang]) or 1.0) for lang in sorted(found)}


def language_of(text: str | Column, profiles: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang``, the closest profile, and ``score``, its cosine (0 to 1).

    A text without letters (null, empty) is ``und`` with score 0; without profiles, every text is.
    """
    langs, matrix = list(profiles), np.array(list(profiles.values())).reshape(-1, DIMENSIONS)

    @F.arrow_udf("struct<lang: string, score: double>")
    def of(texts: pa.Array) -> pa.Array:
        space, names, scores = trigrams(), [], []
        for text in texts:
            codes, counts = space.counts(text.as_py() or "")
            vector = space.bundle(codes, counts)
            length = np.linalg.norm(vector)
            cosines = matrix @ vector / length if length and langs else np.zeros(0)
            best = int(cosines.argmax()) if len(cosines) else None
            names.append(UNKNOWN if best is None else langs[best])
            scores.append(0.0 if best is None else float(min(1.0, max(0.0, cosines[best]))))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang", "score"])

    return of(text)


#: A text of so many different words resembles its own language by far more than this cosine.
VARIED_WORDS, LEAST_COSINE = 40, 0.1


def in_language(text: str, profiles: dict[str, np.ndarray], languages: list[str] | None = None) -> Column:
    """Whether a text is in one of the ``languages`` (by default, all that have a profile).

    A text without letters isn't, nor is one of many different words that resembles no
    profile, like random letters or a language without a profile. A text of few words,
    often repeated or not, is taken for the closest one. Without profiles, all texts
    with letters pass.
    """
    if not profiles:
        return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = language_of(text, profiles)
    few = F.size(F.array_distinct(F.split(text, r"\s+"))) < VARIED_WORDS
    # One expression, not two joined by AND: a filter would compare the text with the profiles for each.
    return F.when(found["lang"].isin(languages or list(profiles)), (found["score"] >= LEAST_COSINE) | few).otherwise(False)
