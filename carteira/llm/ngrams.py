"""Interpolated modified Kneser-Ney model of two or three words in a row, for scoring texts.

Spark counts over the whole training corpus, and the model is stored as sorted
arrays that scoring tasks map into memory, so it can be larger than any
machine's memory. Words are cut into shards by their hash:

1. A shard holds its words' hashes in order, with counts. A word's number is its
   place among all words.
2. Tasks number the words of the corpus and count pairs. Pairs are stored by their
   first word, in order, so that a pair has a number too.
3. Triples are counted and stored in the same way, by the number of their first two
   words. Shards hold equal ranges of pairs, so a frequent word's triples are spread.
4. What is stored of one length tells how many different words stand before each
   entry of the next shorter length; these sums go to the shard of that entry.

Counts are added up inside each task first, and travel as compressed arrays.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.storage import located, map_array, save_array
from carteira.llm.text import hashes, utf8, words
from carteira.session import work_dir

#: White space, so no words: what follows the last word, and what stands before the first.
END, BEGIN = (hashes([mark])[0] for mark in (b"\n", b"\t"))
#: Tokens handled at once when counting and when scoring.
COUNTED, SCORED = 1 << 22, 1 << 19
#: Entries merged at once.
MERGED = 1 << 22
#: Columns of sums on their way to a shard; a note says where a task stored its part.
NOTED = ["shard", "keys", "counts", "note"]


def tokens(text: bytes) -> np.ndarray:
    """Hashes of a text's words, then the end."""
    return np.append(hashes(words(text)), END)


def token_blocks(texts, size: int):
    """(hashes of all tokens, tokens per text) for runs of texts."""
    held, total = [], 0
    for text in texts:
        held.append(tokens(text))
        total += len(held[-1])
        if total >= size:
            yield np.concatenate(held), np.array([len(t) for t in held])
            held, total = [], 0
    if held:
        yield np.concatenate(held), np.array([len(t) for t in held])


def packed(values: np.ndarray) -> bytes:
    """Compress whole numbers; the bytes of equal weight are put together, as high ones are mostly zero."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def parts(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and their counts, cut at the bounds: one row per shard that has any."""
    cuts = np.append(np.searchsorted(keys, bounds), len(keys))
    rows = [(s, packed(np.diff(keys[a:b], prepend=keys.dtype.type(0))), packed(counts[a:b]))
            for s, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if a < b]
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                      names=["shard", "keys", "counts"])


def merged(batches):
    """(shard, keys, summed counts) of each shard from rows of :func:`parts`, sorted by shard."""
    shard, held, size = None, [], 0
    for batch in batches:
        for own, keys, counts in zip(*(batch.column(i) for i in range(3))):
            if held and own.as_py() != shard:
                yield shard, *added(*map(np.concatenate, zip(*held)))
                held, size = [], 0
            shard = own.as_py()
            held.append((np.cumsum(unpacked(keys.as_py()), dtype=np.uint64), unpacked(counts.as_py())))
            size += len(held[-1][0])
            if size >= MERGED + 2 * len(held[0][0]):
                held = [added(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
    if held:
        yield shard, *added(*map(np.concatenate, zip(*held)))


def frequencies(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3, 4."""
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


def discounts(found) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more."""
    n1, n2, n3, n4 = (max(1, n) for n in found)
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3],
                                   [0.1, 0.1, 0.1], [1.0, 2.0, 3.0])])


def width(largest: int) -> str:
    """Type that holds whole numbers up to ``largest``."""
    return "<u4" if largest < 1 << 32 else "<u8"


def save_small(path: str, values: np.ndarray) -> None:
    """Store whole numbers in a byte each; those from 255 on stand in a list of their own."""
    large = np.flatnonzero(values >= 255)
    save_array(f"{path}.small", np.minimum(values, 255).astype(np.uint8))
    save_array(f"{path}.large", np.concatenate([large, values[large].astype(np.int64)]))


class Small:
    """Numbers stored by :func:`save_small`."""

    def __init__(self, path: str):
        self.small = map_array(f"{path}.small", np.uint8)
        self.places, self.large = map_array(f"{path}.large", np.int64).reshape(2, -1)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        found = self.small[places].astype(np.int64)
        high = found == 255
        found[high] = self.large[np.searchsorted(self.places, places[high])]
        return found


@dataclass
class Words:
    """Where each shard's words lie, and how many there are."""

    bounds: np.ndarray
    paths: list[str]
    follows: dict[int, str] = field(default_factory=dict)
    frequencies: np.ndarray = field(default_factory=lambda: np.zeros(5, np.int64))


@dataclass
class Level:
    """Where each shard's pairs or triples lie.

    ``bounds``: number of a shard's first context (what stands before the last
    word), then the number of contexts. ``numbers``: the same for its entries.
    """

    bounds: np.ndarray
    numbers: np.ndarray
    paths: dict[int, str]
    counts: dict[int, str]
    frequencies: dict[int, list[int]]

    def discounts(self) -> np.ndarray:
        return discounts(np.sum([[0] * 4, *self.frequencies.values()], axis=0))


@dataclass
class Model:
    """What scoring needs beside the arrays."""

    words: Words
    train_tokens: int
    vocabulary: int
    levels: list[Level] = field(default_factory=list)

    def total(self) -> int:
        return int(self.words.bounds[-1])


def by_range(numbers: np.ndarray, bounds: np.ndarray):
    """(range, rows in it, places in the range, ascending); negative numbers are in none."""
    order = np.argsort(numbers)
    ordered = numbers[order]
    cuts = np.searchsorted(ordered, bounds)
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[part], cuts[part + 1])
        yield part, order[own], ordered[own] - bounds[part]


def place_of(wanted: np.ndarray, values: np.ndarray, low: np.ndarray, end: np.ndarray, total: int) -> np.ndarray:
    """Place of each wanted word number between its two bounds, where ``values`` ascend; -1 if it isn't there.

    Words are numbered in the order of their hashes, so the numbers in any list are spread evenly up to
    ``total``, and a place estimated from the number is close.
    """
    out = np.full(len(wanted), -1)
    rows = np.flatnonzero((low < end) & (wanted >= 0))
    search = (rows, wanted[rows], low[rows].astype(np.int64), end[rows].astype(np.int64),
              np.zeros(len(rows)), np.full(len(rows), float(total)))
    while len(search[0]):
        rows, want, low, high, least, most = search
        middle = np.minimum(low + ((high - low) * ((want - least) / (most - least))).astype(np.int64), high - 1)
        value = values[middle].astype(np.int64)
        hit, less = value == want, value < want
        out[rows[hit]] = middle[hit]
        low, least = np.where(less, middle + 1, low), np.where(less, value + 1, least)
        high, most = np.where(less, high, middle), np.where(less, most, value)
        left = np.flatnonzero(~hit & (low < high))
        search = tuple(column[left] for column in (rows, want, low, high, least, most))
    return out


class Vocabulary:
    """The words' arrays; a shard is mapped into memory when it is first needed."""

    def __init__(self, model: Model):
        self.words, shards = model.words, len(model.words.paths)
        self.low = np.arange(shards, dtype=np.uint64) << np.uint64(64 - (shards - 1).bit_length())
        self.hashes = cache(lambda s: map_array(f"{self.words.paths[s]}.hashes", "<u8"))
        self.counts = cache(lambda s: Small(f"{self.words.paths[s]}.counts"))
        self.follows = cache(lambda s: Small(self.words.follows[s]))

    def find(self, distinct: np.ndarray):
        """(shard, rows of ``distinct`` it has, their places in it) for sorted hashes."""
        cuts = np.append(np.searchsorted(distinct, self.low), len(distinct))
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            if self.words.paths[shard]:
                rows, own = np.arange(cuts[shard], cuts[shard + 1]), self.hashes(shard)
                places = np.minimum(np.searchsorted(own, distinct[rows]), len(own) - 1)
                hit = own[places] == distinct[rows]
                yield shard, rows[hit], places[hit]

    def numbers(self, distinct: np.ndarray) -> np.ndarray:
        """Numbers of words from their sorted hashes; -1 for an unknown one."""
        out = np.full(len(distinct), -1)
        for shard, rows, places in self.find(distinct):
            out[rows] = self.words.bounds[shard] + places
        return out


class Entries:
    """The arrays of a level; a shard is mapped into memory when it is first needed."""

    def __init__(self, model: Model, level: Level):
        self.level, self.total = level, model.total()
        self.ends = cache(lambda s: map_array(f"{level.paths[s]}.ends", width(level.numbers[s + 1] - level.numbers[s])))
        self.words = cache(lambda s: map_array(f"{level.paths[s]}.words", width(model.total())))
        self.counts = cache(lambda s: Small(f"{level.counts[s]}.counts"))
        self.totals = cache(lambda s: Small(f"{level.counts[s]}.totals"))

    def found(self, contexts: np.ndarray, words: np.ndarray):
        """(shard, rows whose context it has, places of the contexts, places of the words' entries or -1)."""
        for shard, rows, own in by_range(contexts, self.level.bounds):
            if shard in self.level.paths:
                ends = self.ends(shard)
                yield shard, rows, own, place_of(words[rows], self.words(shard), ends[own], ends[own + 1], self.total)

    def numbers(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Number of each word's entry after its context, or -1."""
        out = np.full(len(words), -1)
        for shard, rows, _, places in self.found(contexts, words):
            out[rows] = np.where(places >= 0, self.level.numbers[shard] + places, -1)
        return out

    def chances(self, contexts: np.ndarray, words: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Numbers of the entries; brings each word's ``chance`` up to date with what follows its context."""
        out, off = np.full(len(words), -1), self.level.discounts()
        for shard, rows, own, places in self.found(contexts, words):
            hit = np.flatnonzero(places >= 0)
            out[rows[hit]] = self.level.numbers[shard] + places[hit]
            times = self.counts(shard)[places[hit]]
            taken = np.zeros(len(rows))
            taken[hit] = times - off[np.minimum(times, 3)]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            totals = self.totals(shard)[own[starts, None] * 4 + np.arange(4)]
            # A context that nothing follows keeps the chance as it is.
            rest = np.where(totals[:, 0] > 0, totals[:, 1:] @ off[1:], 1.0)
            each = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(own)))
            chance[rows] = (taken + rest[each] * chance[rows]) / np.maximum(totals[:, 0], 1)[each]
        return out

    def last_words(self, numbers: np.ndarray) -> np.ndarray:
        out = np.empty(len(numbers), np.int64)
        for shard, rows, own in by_range(numbers, self.level.numbers):
            out[rows] = self.words(shard)[own]
        return out


def shifted(values: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """For each token the value of the one before it in its text; ``first`` where there is none."""
    before = np.concatenate([[first], values[:-1]])
    before[np.cumsum(lengths) - lengths] = first
    return before


def count_words(docs: DataFrame, folder: str, shards: int) -> Model:
    """Count and store the words of all texts."""
    shift = np.uint64(64 - (shards - 1).bit_length())

    def count(batches):
        texts = (text for batch in batches for text in utf8(batch.column(0)))
        for found, _ in token_blocks(texts, COUNTED):
            distinct, counts = np.unique(found, return_counts=True)
            distinct, counts = np.append(distinct, BEGIN), np.append(counts, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array((distinct >> shift).astype(np.int64)), pa.array(distinct.view(np.int64)), pa.array(counts)],
                names=["shard", "word", "n"])

    def store(batches):
        for shard, own in by_shard(batches):
            path = f"{folder}/words-{shard}-{uuid4().hex[:8]}"
            save_array(f"{path}.hashes", own[0].view(np.uint64))
            save_small(f"{path}.counts", own[1])
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "size": len(own[0]),
                                               "tokens": int(own[1].sum()), "known": int((own[1] > 0).sum())}])

    def by_shard(batches):
        shard, held = None, []
        for batch in batches:
            ids, *columns = (batch.column(i).to_numpy() for i in range(3))
            for start, end in zip(starts := np.flatnonzero(np.diff(ids, prepend=-1)), [*starts[1:], len(ids)]):
                if held and ids[start] != shard:
                    yield shard, [np.concatenate(c) for c in zip(*held)]
                    held = []
                shard = int(ids[start])
                held.append([c[start:end] for c in columns])
        if held:
            yield shard, [np.concatenate(c) for c in zip(*held)]

    stored = (docs.select("text").mapInArrow(count, "shard long, word long, n long")
              .repartition("shard").groupBy("shard", "word").agg(F.sum("n").alias("n"))
              .sortWithinPartitions("shard", "word")
              .mapInArrow(store, "shard long, path string, size long, tokens long, known long").collect())
    sizes, paths = np.zeros(shards, np.int64), [""] * shards
    for row in stored:
        sizes[row.shard], paths[row.shard] = row["size"], row.path
    return Model(Words(np.concatenate([[0], np.cumsum(sizes)]), paths),
                 sum(r.tokens for r in stored), sum(r.known for r in stored))


def save_counts(path: str, contexts: np.ndarray, size: int, counts: np.ndarray) -> list[int]:
    """Store the counts of a shard's entries and what smoothing needs about their contexts."""
    totals = np.zeros((size, 4), np.int64)
    totals[:, 0] = np.bincount(contexts, counts, size)
    for n in (1, 2, 3):
        totals[:, n] = np.bincount(contexts[np.minimum(counts, 3) == n], minlength=size)
    save_small(f"{path}.counts", counts)
    save_small(f"{path}.totals", totals.ravel())
    return frequencies(counts)


def add_level(docs: DataFrame, folder: str, model: Model) -> None:
    """Count and store the pairs, or the triples if the model has pairs, and complete the level below."""
    shorter = model.levels[-1] if model.levels else None
    total, shards = model.total(), len(model.words.paths)
    below = shorter.numbers if shorter else model.words.bounds
    bounds = np.arange(shards + 1) * int(below[-1]) // shards if shorter else below
    if int(bounds[-1]) * total >= 1 << 64:
        raise ValueError(f"{bounds[-1]} contexts and {total} words are too many to number their combinations")
    wide, firsts = np.uint64(total), bounds.astype(np.uint64)

    def count(batches):
        vocabulary = Vocabulary(model)
        pairs = Entries(model, shorter) if shorter else None
        begin = vocabulary.numbers(np.array([BEGIN]))[0]
        texts = (text for batch in batches for text in utf8(batch.column(0)))
        for found, lengths in token_blocks(texts, COUNTED):
            distinct, places = np.unique(found, return_inverse=True)
            words = vocabulary.numbers(distinct)[places]
            contexts = shifted(words, lengths, begin)
            if pairs:
                contexts = shifted(pairs.numbers(contexts, words), lengths, -1)
                words, contexts = words[contexts >= 0], contexts[contexts >= 0]
            keys = contexts.astype(np.uint64) * wide + words.astype(np.uint64)
            yield parts(*np.unique(keys, return_counts=True), firsts[:-1] * wide)

    def store(batches):
        pairs = Entries(model, shorter) if shorter else None
        for shard, keys, counts in merged(batches):
            path = f"{folder}/level-{shard}-{uuid4().hex[:8]}"
            contexts, words = (keys // wide).astype(np.int64), (keys % wide).astype(np.int64)
            own, size = contexts - bounds[shard], int(bounds[shard + 1] - bounds[shard])
            ends = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=size))])
            save_array(f"{path}.ends", ends.astype(width(len(keys))))
            save_array(f"{path}.words", words.astype(width(total)))
            note = {"shard": shard, "path": path, "size": len(keys),
                    "frequencies": save_counts(path, own, size, counts.astype(np.int64))}
            shorter_entries = pairs.numbers(pairs.last_words(contexts), words) if pairs else words
            out = parts(*np.unique(shorter_entries.astype(np.uint64), return_counts=True), below[:-1].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.nulls(len(out), pa.string())], names=NOTED)
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()),
                                              pa.array([json.dumps(note)])], names=NOTED)

    def complete(batches):
        notes = []

        def counted():
            for batch in batches:
                notes.extend(batch.column(3).drop_null().to_pylist())
                yield batch.filter(pc.is_valid(batch.column(1)))

        begin = Vocabulary(model).numbers(np.array([BEGIN]))[0]
        pairs = Entries(model, shorter) if shorter else None
        for shard, numbers, counts in merged(counted()):
            path = f"{folder}/before-{shard}-{uuid4().hex[:8]}"
            before = np.zeros(int(below[shard + 1] - below[shard]), np.int64)
            before[numbers.astype(np.int64) - below[shard]] = counts
            if pairs:
                own = np.diff(pairs.ends(shard).astype(np.int64))
                contexts = np.repeat(np.arange(len(own)), own)
                first = np.flatnonzero(contexts == begin - shorter.bounds[shard])
                before[first] = pairs.counts(shard)[first]
                found = save_counts(path, contexts, len(own), before)
            else:
                save_small(path, before)
                found = [*frequencies(before), int((before > 2).sum())]
            notes.append(json.dumps({"below": shard, "path": path, "frequencies": found}))
        yield pa.RecordBatch.from_arrays([pa.array(notes, pa.string())], names=["note"])

    rows = "shard long, keys binary, counts binary"
    notes = [json.loads(row.note) for row in (
        docs.select("text").mapInArrow(count, rows)
        .repartition("shard").sortWithinPartitions("shard").mapInArrow(store, f"{rows}, note string")
        .repartition("shard").sortWithinPartitions("shard").mapInArrow(complete, "note string").collect())]
    stored = {n["shard"]: n for n in notes if "shard" in n}
    sizes = [stored[s]["size"] if s in stored else 0 for s in range(shards)]
    paths = {s: n["path"] for s, n in stored.items()}
    for note in (n for n in notes if "below" in n):
        if shorter:
            shorter.counts[note["below"]] = note["path"]
            shorter.frequencies[note["below"]] = note["frequencies"]
        else:
            model.words.follows[note["below"]] = note["path"]
            model.words.frequencies += note["frequencies"]
    model.levels.append(Level(bounds, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), paths, dict(paths),
                              {s: n["frequencies"] for s, n in stored.items()}))


def train(docs: DataFrame, order: int = 3) -> Model:
    """Count all ``text`` of ``docs`` (null: empty) and store the model in the shared work folder.

    ``order`` is the number of words in a row that are counted, 2 or 3. There are
    about as many shards as shuffle partitions, so both grow with the corpus.
    """
    if order not in (2, 3):
        raise ValueError("order must be 2 or 3")
    spark = docs.sparkSession
    folder = work_dir(spark, "ngrams")
    located(folder)[0].create_dir(located(folder)[1], recursive=True)
    shards = 1 << (max(2, int(spark.conf.get("spark.sql.shuffle.partitions"))) - 1).bit_length()
    model = count_words(docs, folder, shards)
    for _ in range(order - 1):
        add_level(docs, folder, model)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log probability of every text: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    A text's tokens are its words and one end; ``n_known`` of them occur in the
    training texts. ``score`` is the model's log10 probability of all tokens,
    ``base_score`` that of single words with 0.1 added to every count. Null
    texts are empty.
    """
    def task(batches):
        vocabulary, levels = Vocabulary(model), [Entries(model, level) for level in model.levels]
        for batch in batches:
            results = []
            for found, lengths in token_blocks(utf8(batch.column(1)), SCORED):
                results.append(scored(model, vocabulary, levels, found, lengths))
            columns = [np.concatenate(c) for c in zip(*results)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        task, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def scored(model: Model, vocabulary: Vocabulary, levels: list[Entries], found: np.ndarray,
           lengths: np.ndarray) -> list[np.ndarray]:
    """Tokens, known tokens, base score and score of each text of a block."""
    distinct, places = np.unique(found, return_inverse=True)
    numbers, counts, follows = np.full(len(distinct), -1), *np.zeros((2, len(distinct)), np.int64)
    for shard, rows, at in vocabulary.find(distinct):
        numbers[rows] = model.words.bounds[shard] + at
        counts[rows] = vocabulary.counts(shard)[at]
        if shard in model.words.follows:
            follows[rows] = vocabulary.follows(shard)[at]
    base = np.log10((counts + 0.1) / (model.train_tokens + 0.1 * (model.vocabulary + 1)))

    chance = np.full(len(distinct), 1 / (model.vocabulary + 1))
    if pairs := int(model.levels[0].numbers[-1]):
        one, two, *_, more = model.words.frequencies
        off = discounts(model.words.frequencies[:4])
        chance = (follows - off[np.minimum(follows, 3)] + off[1:] @ [one, two, more] * chance) / pairs
    chance, words = chance[places], numbers[places]

    contexts = shifted(words, lengths, vocabulary.numbers(np.array([BEGIN]))[0])
    for entries in levels:
        contexts = shifted(entries.chances(contexts, words, chance), lengths, -1)
    starts = np.cumsum(lengths) - lengths
    return [lengths, np.add.reduceat((counts[places] > 0).astype(np.int64), starts),
            np.add.reduceat(base[places], starts), np.add.reduceat(np.log10(chance), starts)]
