"""Files in the folder that all machines share, written and read by tasks."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location in Spark's notation."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def save_array(uri: str, array: np.ndarray) -> None:
    system, path = located(uri)
    with system.open_output_stream(path) as out:
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")


def map_array(uri: str, dtype) -> np.ndarray:
    """A saved array, memory-mapped; one that lies elsewhere is copied to an unnamed local file first."""
    system, path = located(uri)
    if system.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.asarray(np.memmap(path, dtype, "r"))
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as data:
        while block := data.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.asarray(np.memmap(copy, dtype, "r"))


def read_batches(uri: str, rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of a Parquet table that Spark wrote to the folder ``uri``, up to ``rows`` at a time."""
    system, path = located(uri)
    for file in sorted(system.get_file_info(fs.FileSelector(path)), key=lambda file: file.path):
        if file.path.endswith(".parquet"):
            with system.open_input_file(file.path) as data:
                yield from pq.ParquetFile(data).iter_batches(rows)
