"""Executor-side conversions between Arrow record batches and NumPy arrays."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DoubleType, StructField, StructType


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group of consecutive rows with equal, non-null ``keys``."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        is_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that consecutive rows with equal ``keys`` stay in the same batch."""
    pending = []
    for next_batch in batches:
        batch = pa.concat_batches([*pending, next_batch])
        last_start = find_group_starts(batch, keys)[-1]
        if last_start:
            yield batch[:last_start]
        pending = [batch[last_start:]]
    yield from pending


def to_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric columns to an array of shape (n_columns, n_rows), with nulls as NaN."""
    return np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns], dtype=float
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a 2D array to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def from_list_array(list_array: pa.ListArray) -> np.ndarray:
    """Convert the output of ``to_list_array`` back to a 2D array."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def append_columns(
    batch: pa.RecordBatch,
    columns: Sequence[str],
    row_indices: np.ndarray,
    new_columns: Mapping,
) -> pa.RecordBatch:
    """Select columns and rows from ``batch`` and append ``new_columns``, with their NaNs as null."""
    selected_columns = {name: batch[name].take(row_indices) for name in columns}
    return pa.record_batch(
        selected_columns
        | {
            name: pa.array(values, from_pandas=True)
            for name, values in new_columns.items()
        }
    )


def append_double_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return ``schema`` with a double field appended for each name."""
    return StructType([*schema, *(StructField(name, DoubleType()) for name in names)])
