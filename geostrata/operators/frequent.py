"""Find candidate frequent values (heavy hitters) without shuffling the rare ones."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BATCHES_PER_CHUNK = 100


def frequency_lower_bounds(df: DataFrame, relative_error: float) -> DataFrame:
    """Return ``field_name``, ``field_value`` and ``at_least`` for the string columns of ``df``.

    Each task emits only values that make up more than ``relative_error`` of a chunk of its rows,
    and these partial counts are summed by value. The true count therefore exceeds ``at_least``
    (0 for unlisted values) by at most ``relative_error`` times the row count. Nulls are ignored.
    """

    def count_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk_batches := list(islice(batches, _BATCHES_PER_CHUNK)):
            chunk = pa.Table.from_batches(chunk_batches)
            for name in chunk.column_names:
                values, counts = pc.value_counts(chunk[name].drop_null()).flatten()
                names = pa.repeat(name, len(values))
                value_counts = pa.record_batch(
                    {"field_name": names, "field_value": values, "n": counts}
                )
                yield value_counts.filter(
                    pc.greater(counts, relative_error * len(chunk))
                )

    partial_counts = df.mapInArrow(
        count_frequent_values, "field_name string, field_value string, n long"
    )
    return partial_counts.groupBy("field_name", "field_value").agg(
        F.sum("n").alias("at_least")
    )
