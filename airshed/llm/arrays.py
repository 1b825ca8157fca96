"""Helpers for operators that work on Arrow batches with numpy inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airshed.sources.storage import new_run_dir

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: short lineage that survives lost executors."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column without copying; a null text is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into slices whose texts in ``column`` take about ``size`` bytes, or one row if that is longer."""
    _, offsets = utf8_view(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(batches: Iterator[pa.RecordBatch], keys: int = 1) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """(values of the first ``keys`` columns, rows) for stretches of rows that are equal in them."""
    for batch in batches:
        columns = [batch.column(k) for k in range(keys)]
        changes = [np.asarray(pc.not_equal(c.slice(1), c.slice(0, len(c) - 1))) for c in columns] if batch.num_rows else []
        edges = [0, *(np.flatnonzero(np.any(changes, axis=0)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            yield tuple(c[low].as_py() for c in columns), batch.slice(low, high - low)


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, which the batches are sorted by."""
    held, value = [], None
    for key, rows in runs(batches):
        if held and key != value:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        held.append(rows)
        value = key
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
