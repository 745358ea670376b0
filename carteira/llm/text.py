"""Word handling shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, one at a time; null is empty."""
    for text in texts.cast(pa.binary()):
        yield text.as_py() or b""


def words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and all else as it is."""
    return text.lower().split()


def hashes(items) -> np.ndarray:
    """Unsigned 64-bit hashes of byte strings."""
    return np.fromiter(map(xxhash.xxh64_intdigest, items), np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly (the finishing step of a 64-bit hash)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))
