"""Pack many small records into each row to reduce shuffle overhead.

One Spark row per n-gram would cost several times the size of the n-gram itself. A packed row holds
all the records that one input chunk sends to one partition (``lane``), as one binary value per
column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from daybook.llm.words import find_run_bounds, mix64


def packed_schema(*columns: str) -> str:
    """Return the DDL schema for packed rows with the given columns."""
    return ", ".join(["lane long", *(f"{column} binary" for column in columns)])


def hash_partition(values: np.ndarray, n_lanes: int) -> np.ndarray:
    """Hash each 64-bit value to a partition id, spreading even patterned values uniformly."""
    return (mix64(values.view(np.uint64)) % np.uint64(n_lanes)).view(np.int64)


def pack(partition_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per non-empty partition, preserving their order within each row."""
    downcast_ids = partition_ids.astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    )
    sort_indices = np.argsort(downcast_ids, kind="stable")
    bounds = find_run_bounds(downcast_ids[sort_indices])
    packed_columns = {
        "lane": pa.array(downcast_ids[sort_indices[bounds[:-1]]], pa.int64())
    }
    for name, values in columns.items():
        offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
        buffers = [None, offsets, pa.py_buffer(values[sort_indices])]
        packed_columns[name] = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, buffers
        )
    return pa.record_batch(packed_columns)


def unpack(packed_table: pa.Table, column: str, dtype: type = np.int64) -> np.ndarray:
    """Unpack one binary column from all packed rows into a flat NumPy array."""
    return np.frombuffer(b"".join(packed_table[column].to_pylist()), dtype)
