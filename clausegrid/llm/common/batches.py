"""Utilities for processing text in NumPy in chunks of a few megabytes, and for working with ragged arrays.

A ragged array is a flat values array plus `bounds` offsets: group i is values[bounds[i]:bounds[i + 1]].
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

MeasureFn = Callable[[pa.Array], dict[str, object]]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each chunk has under `max_bytes` of `text`, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        starts = np.flatnonzero(run_starts(sizes_to_bounds(sizes)[:-1] // max_bytes))
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def measure_texts(
    text: Column,
    make_measure_fn: Callable[[], MeasureFn],
    schema_ddl: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct of metrics for a non-null text column using an Arrow UDF.

    `make_measure_fn` is called once per task and returns the function applied to each chunk.
    """
    result_type = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(result_type))

    def measure_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure_fn = make_measure_fn()
        for chunk in iter_chunks(
            (pa.record_batch({"text": texts}) for texts in batches), max_bytes
        ):
            metrics = measure_fn(chunk["text"])
            columns = [
                pa.array(metrics[field.name], field.type) for field in arrow_fields
            ]
            yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    return F.arrow_udf(measure_batches, result_type)(text)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each group. For boolean input, count the true values."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty_groups = np.flatnonzero(np.diff(bounds))
    sums[non_empty_groups] = np.add.reduceat(
        values, bounds[non_empty_groups], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def equals_neighbor(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal an adjacent value."""
    is_run_start = run_starts(sorted_values)
    return ~(is_run_start & np.roll(is_run_start, -1))


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    sort_indices = np.argsort(values)
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[sort_indices] = equals_neighbor(values[sort_indices])
    return is_duplicate


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one element per group, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary(
    strings: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a non-null Arrow string or binary array to a ragged array (values, bounds)."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
