"""Helpers for processing Arrow record batches and converting to and from flat NumPy arrays."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to rows with large values while keeping off-heap memory usage low.

    Spark's batches of up to 64 MB are copied several times during transfer to Python, so this sets
    a smaller size unless one is already configured. The setting stays on the session because it
    must still apply when the plan executes.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # The Python worker is reused and would otherwise retain memory that other stages need.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def compute_task_count(spark: SparkSession, total_size: int, max_task_size: int) -> int:
    """Return the smallest task count that covers the input and is a multiple of the core count.

    The count is kept low because each task incurs Python startup overhead.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * max(math.ceil(total_size / (parallelism * max_task_size)), 1)


def split_batches(
    batches: Batches, column: str, max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about ``max_bytes`` of a string column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def group_batches_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by an integer key column into one batch per key."""
    pending, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise([*find_run_starts(keys), len(batch)]):
            if pending and keys[start] != current_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, stop - start))
            current_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_binary_array``. Offsets are in elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_bool_array(column: pa.Array) -> np.ndarray:
    """Convert a non-null Arrow boolean column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def get_dictionary_values(encoded: pa.DictionaryArray) -> list[bytes]:
    """Return the dictionary of an encoded binary array. Much faster than ``to_pylist``."""
    return encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
