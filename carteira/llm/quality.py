"""Text quality from the bytes of a text, with a small convolutional network in numpy.

Every byte has a learned code, and learned filters look at eight bytes at a
time. The text is cut into chunks of 256 bytes that overlap by half and cover
all of it; a chunk keeps the highest response of each filter. One logistic model
combines the mean, the highest and the lowest of these over all chunks. So one
odd passage counts, and so does a chunk in which filters find nothing new, as
when a word is repeated over and over.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.text import utf8

#: Bytes of half a filter and of half a chunk; length of a byte's code; number of filters.
STEP, HALF, CODE, FILTERS = 4, 128, 8, 24
ROWS = HALF // STEP
#: Half chunks handled at once, in a whole number of chunks.
BLOCK = 1 << 12
ROUNDS, BATCH, RATE = 12, 16, 0.01


@dataclass
class Network:
    codes: np.ndarray  # 256 x CODE
    filters: np.ndarray  # CODE * STEP x 2 * FILTERS: first halves, then second halves
    weights: np.ndarray  # 3 * FILTERS + 1

    @classmethod
    def random(cls, seed: int = 5) -> Network:
        rng = np.random.default_rng(seed)
        return cls(*(rng.normal(0, scale, size).astype(np.float32) for scale, size in (
            (0.5, (256, CODE)), (0.2, (CODE * STEP, 2 * FILTERS)), (0.1, 3 * FILTERS + 1))))

    def responses(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the bytes in steps, and each filter's response at each step."""
        coded = self.codes[text].reshape(-1, STEP * CODE)
        both = coded @ self.filters
        both[:-1, :FILTERS] += both[1:, FILTERS:]
        return coded, both[:, :FILTERS]

    def chunks(self, text: bytes) -> np.ndarray:
        """Highest response of each filter in each chunk."""
        halves = []
        size = max(2, -(-len(text) // HALF)) * HALF
        for at in range(0, size, BLOCK * HALF):
            own = padded(text[at:at + BLOCK * HALF + STEP], min(BLOCK * HALF, size - at) + STEP)
            halves.append(self.responses(own)[1][:-1].reshape(-1, ROWS, FILTERS).max(axis=1))
        halves = np.concatenate(halves)
        return np.maximum(halves[:-1], halves[1:])

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(combined(self.chunks(text)) @ self.weights, -30, 30))))


def padded(text: bytes, size: int) -> np.ndarray:
    return np.frombuffer(text.ljust(size, b"\0"), np.uint8)


def combined(chunks: np.ndarray) -> np.ndarray:
    return np.concatenate([chunks.mean(axis=0), chunks.max(axis=0), chunks.min(axis=0), [1.0]])


def slopes(network: Network, text: bytes, wanted: float, weight: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How the loss on one text changes with codes, filters and weights."""
    halves, every = max(2, -(-len(text) // HALF)), np.arange(FILTERS)
    data = padded(text, halves * HALF + STEP)
    coded, found = network.responses(data)
    found = found[:-1].reshape(halves, ROWS, FILTERS)
    at = found.argmax(axis=1) + np.arange(halves)[:, None] * ROWS
    best = found.max(axis=1)
    chunks = np.maximum(best[:-1], best[1:])
    at = np.where(best[:-1] >= best[1:], at[:-1], at[1:])
    inputs = combined(chunks)
    error = weight * (1 / (1 + np.exp(-np.clip(inputs @ network.weights, -30, 30))) - wanted)
    mean, high, low = error * network.weights[:-1].reshape(3, FILTERS)
    slope = np.repeat(mean[None] / len(chunks), len(chunks), axis=0)
    slope[chunks.argmax(axis=0), every] += high
    slope[chunks.argmin(axis=0), every] += low

    filters, codes = np.empty_like(network.filters), np.zeros_like(network.codes)
    bytes_ = data.reshape(-1, STEP)
    for half in (0, 1):
        own = slice(half * FILTERS, (half + 1) * FILTERS)
        filters[:, own] = np.einsum("cfd,cf->df", coded[at + half], slope)
        back = (slope[:, :, None] * network.filters[:, own].T).reshape(-1, CODE)
        target = bytes_[at + half].reshape(-1)
        for i in range(CODE):
            codes[:, i] += np.bincount(target, back[:, i], 256)
    return codes, filters, error * inputs


def train(texts: list[bytes], labels: np.ndarray, seed: int = 5) -> Network:
    """Fit a network to texts with labels 0 or 1 by stochastic descent; both labels weigh the same."""
    network, rng = Network.random(seed), np.random.default_rng(seed)
    shares = np.bincount(labels, minlength=2) / max(1, len(labels))
    values = [network.codes, network.filters, network.weights]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    step, steps = 0, ROUNDS * -(-len(texts) // BATCH)
    for _ in range(ROUNDS):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            step += 1
            own = [slopes(network, texts[i], labels[i], 0.5 / shares[labels[i]]) for i in order[start:start + BATCH]]
            for value, m, v, slope in zip(values, first, second, map(sum, zip(*own))):
                slope = slope / BATCH
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                value -= (RATE * (1 - step / (steps + 1)) * m / (1 - 0.9**step)
                          / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> Network:
    """Fit a network on up to ``sample`` documents that have a ``quality`` of 0 or 1.

    The rows used are chosen by a hash of the id, so they are the same in every run.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
              .select("doc_id", F.col("quality").cast("int").alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` ids and labels are sent to every task.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "text", "label").orderBy("doc_id", "text").toArrow())
    return train(list(utf8(found.column(1).combine_chunks())), found.column(2).to_numpy().astype(np.int64))


def quality_score(text: str | Column, network: Network) -> Column:
    """Chance (0 to 1) that a whole text is of good quality; a null text is empty."""
    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([network.score(text) for text in utf8(texts)], pa.float64())

    return of(text)
