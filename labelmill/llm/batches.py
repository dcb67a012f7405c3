"""Utilities for running NumPy code on executors over size-bounded Arrow batches of text."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelmill.llm.documents import with_struct_fields

#: Target bytes of text per slice, chosen so that working arrays fit in the CPU cache. A longer text is not split.
SLICE_BYTES = 1 << 20
#: Size of the Arrow batches sent to Python, unless configured on the session. Spark's default is 16 times larger.
ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

#: A function that consumes all batches of a partition and yields dicts mapping column names to values.
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[dict]]


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition and return the resulting rows."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _apply_batch_function(func, batches, arrow_schema), schema
    )


def with_arrow_columns(
    docs: DataFrame, input_cols: list[Column], func: BatchFunction, schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes for each row. Only ``input_cols`` are serialized to Python."""
    _limit_arrow_batch_size(docs.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in _apply_batch_function(
            func, map(pa.RecordBatch.from_struct_array, structs), arrow_schema
        ):
            yield result.to_struct_array()

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again in filters on its result.
    return with_struct_fields(
        docs,
        F.arrow_udf(compute_columns, schema).asNondeterministic()(
            F.struct(*input_cols)
        ),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of data in ``column``, which must not contain nulls."""
    for batch in batches:
        # Count one extra byte per row so that slices of empty texts are bounded too.
        lengths = pc.binary_length(batch[column]).to_numpy() + 1
        offsets = np.cumsum(lengths) - lengths
        for start, stop in itertools.pairwise(
            [*find_run_starts(offsets // target_bytes), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its offsets, which end with the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offsets without copying. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _apply_batch_function(
    func: BatchFunction, batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    yield from (pa.record_batch(columns, schema) for columns in func(batches))
    # Spark keeps idle Python workers alive, so release unused memory or they would retain their peak allocation.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
