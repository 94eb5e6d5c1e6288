"""Helpers for operators that process Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the rest of the session, unless a limit is already set.

    The JVM and the Python worker each hold multiple copies of a batch, and Spark's default allows
    batches of up to 64 MB.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Return a getter that lazily computes and caches ``factory(*args)`` in each Python worker.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
            del cache["arguments"]
        return cache["built"]

    return get_or_create


def slice_by_size(values: pa.Array, target_size: int) -> Iterator[slice]:
    """Return row slices of a string or list array, each about ``target_size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.unique(
        (np.cumsum(lengths) - lengths) // target_size, return_index=True
    )[1].tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array with one list per input array."""
    values = np.concatenate(rows).view(dtype) if rows else np.empty(0, dtype)
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
