"""Helpers for processing text columns in Arrow batches, and shared array utilities."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    make_mapper: Callable[[], Callable[[bytes], Any]], return_type: str, text: Column
) -> Column:
    """Apply a function to the UTF-8 bytes of each text using an Arrow UDF.

    ``make_mapper`` builds the function once per task, and ``return_type`` is the function's return
    type as a DDL string.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for texts in _iter_releasing_memory(batches):
            yield pa.array([mapper(value.as_py()) for value in texts], arrow_type)

    return map_texts_udf(to_utf8_bytes(text))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in filter(len, _iter_releasing_memory(batches)):
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        split_points = np.flatnonzero(np.diff(cumulative_bytes // target_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Python workers are reused across tasks. Arrow and NumPy would otherwise each retain their peak
    allocation, and neither can reuse memory held by the other.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_releasing_memory(batches: Iterable) -> Iterator:
    for batch in batches:
        release_memory()
        yield batch


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's concatenated bytes, and its value offsets."""
    large_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[large_array.offset :][
        : len(large_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log-odds to a probability, using the tanh form to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
