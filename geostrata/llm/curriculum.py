"""Source mixing with weights that vary during training, implemented entirely in native Spark.

Training runs from position 0 to 1, and a schedule gives each source a piecewise linear weight over
that range. The integral of the weight sets the source's share of the token budget, and the
cumulative integral gives the number of tokens to consume by any position. Each source's documents
are concatenated in a seeded random order, once per epoch. Each copy is placed at the position where
the cumulative token target reaches its midpoint.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from geostrata.functions.binding import let
from geostrata.llm.expressions import word_count
from geostrata.llm.offsets import add_offsets, compute_bucket_offsets, hash_bucket
from geostrata.operators.joins import Lookup


def build_round_robin_schedule(
    docs: DataFrame, curves: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``curves`` round-robin to the sources, sorted by code point with nulls last.

    Each curve lists two or more weights at evenly spaced positions.
    """
    index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    choices = array(*(lit([float(weight) for weight in curve]) for curve in curves))
    assigned = (
        docs.select("source")
        .distinct()
        .withColumn("curve", choices[index % len(curves)])
    )
    knots = assigned.select("*", posexplode("curve").alias("knot", "weight"))
    return knots.selectExpr("source", "knot / (size(curve) - 1) AS position", "weight")


@dataclass(frozen=True)
class Curriculum:
    """Determines how often and when each document appears in training.

    A null source is treated like any other. Sources with no scheduled weight contribute no tokens,
    nor do null or empty texts. Documents are never split, so a source misses its target by at most
    half a document. Duplicate rows count as separate documents. Other columns are passed through
    regardless of their names, and empty input produces empty output. The result depends on the rows
    and the seed, not on partitioning.

    Attributes:
        schedule: Knots (``source``, ``position``, ``weight``). Weights are linearly interpolated
            between a source's knots and zero outside them; negative weights are clamped to zero.
        budget: The token budget, as a multiple of the corpus size.
        max_epochs: Caps a source's target at this multiple of its size. The excess is redistributed
            to the other sources by weight.
        seed: The random seed for document order within each source.
    """

    schedule: DataFrame
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive"
            )

    def plan(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Return the sampling plan, with one row per document.

        Each row has the input row as the struct ``doc``, its ``size`` (word count by default), its
        source's ``source_size`` and ``target``, the tokens ``taken`` from it and the ``positions``
        of its copies.
        """
        size = word_count() if size is None else coalesce(size.cast("long"), lit(0))
        # The content hash distinguishes rows with duplicate or null IDs.
        content_hash = xxhash64("text" if "text" in docs.columns else size)
        sort_key = xxhash64(lit(self.seed), "doc_id", content_hash)
        keyed_df = docs.select(
            struct("*").alias("doc"),
            struct("source").alias("stream"),
            size.alias("size"),
            sort_key.alias("draw"),
            content_hash.alias("tie_break"),
            hash_bucket(docs.sparkSession, sort_key).alias("bucket"),
        )
        offsets = compute_bucket_offsets(keyed_df, "stream", col("size"))
        sizes = offsets.rows.groupBy("stream").agg(
            F.sum("bucket_amount").alias("source_size")
        )
        sources = Lookup.build(self._targets(sizes), "stream")

        with_offsets = add_offsets(
            keyed_df, offsets, col("size"), ("draw", "tie_break")
        )
        with_targets = sources.join(with_offsets, spread_by=("draw", "offset"))
        return with_targets.withColumn("positions", self._positions()).selectExpr(
            "doc",
            "size",
            "source_size",
            "target",
            "size * size(positions) AS taken",
            "positions",
        )

    def arrange(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Return one row per sampled copy, range-partitioned and sorted in training order."""
        copies = self.plan(docs, size).select(
            "doc", explode("positions").alias("position")
        )
        return copies.orderBy("position", "doc.source", "doc.doc_id").select("doc.*")

    def _targets(self, sizes: DataFrame) -> DataFrame:
        """Add each source's ``target`` and schedule to ``sizes``, which has one row per source.

        Uses water-filling: sources saturate in order of cap per unit weight. Assuming the first k
        are saturated gives a candidate level of tokens per unit weight for the rest, and the actual
        level is the maximum over all k.
        """
        sources = sizes.join(
            _integrate_schedule(self.schedule), "stream", "left"
        ).fillna({"area": 0.0})
        token_cap = col("source_size") * float(self.max_epochs)
        window = Window.orderBy(
            try_divide(token_cap, "area").asc_nulls_last(), "stream"
        )
        all_rows = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)

        def get_remaining(total: Column, used: Column) -> Column:
            return F.sum(total).over(all_rows) - coalesce(
                F.sum(used).over(preceding), lit(0)
            )

        remaining_tokens = get_remaining(
            col("source_size") * float(self.budget), token_cap
        )
        level = try_divide(remaining_tokens, get_remaining(col("area"), col("area")))
        levels = sources.withColumn(
            "level", when(col("area") > 0, level).otherwise(0.0)
        )
        target = least(token_cap, F.max("level").over(all_rows) * col("area"))
        return levels.withColumn("target", target).drop("level")

    def _positions(self) -> Column:
        epochs = sequence(lit(0), lit(math.ceil(self.max_epochs) - 1))
        midpoint = col("offset") + col("size") / 2
        offsets = transform(epochs, lambda epoch: epoch * col("source_size") + midpoint)
        sampled = F.filter(
            offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
        )
        return transform(
            sampled,
            lambda offset: _invert_cumulative_weight(
                offset / col("target") * col("area")
            ),
        )


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's weight integral (``area``) and ``segments`` with cumulative areas."""
    knots = schedule.where("position IS NOT NULL").select(
        struct("source").alias("stream"),
        col("position").cast("double").alias("start"),
        greatest(col("weight").cast("double"), lit(0.0)).alias("weight"),
    )
    window = Window.partitionBy("stream").orderBy("start", "weight")
    intervals = knots.withColumns(
        {
            "width": lead("start").over(window) - col("start"),
            "rise": lead("weight").over(window) - col("weight"),
        }
    ).where("width > 0")
    area = expr("(weight + rise / 2) * width")
    preceding_area = F.sum(area).over(window.rowsBetween(Window.unboundedPreceding, -1))
    segments = intervals.withColumn("before", coalesce(preceding_area, lit(0.0)))
    segment = expr("struct(start, before, weight, rise / width AS slope)")
    return segments.groupBy("stream").agg(
        F.max(col("before") + area).alias("area"),
        sort_array(collect_list(segment)).alias("segments"),
    )


def _invert_cumulative_weight(area: Column) -> Column:
    """Return the position where the cumulative integral of ``segments`` reaches ``area``."""

    def solve(segment: Column) -> Column:
        # Solve weight * t + slope * t^2 / 2 = delta, in a form that allows a slope of zero.
        delta = area - segment["before"]
        weight = segment["weight"]
        end_weight = sqrt(
            greatest(weight * weight + 2 * segment["slope"] * delta, lit(0.0))
        )
        return segment["start"] + coalesce(
            try_divide(2 * delta, weight + end_weight), lit(0.0)
        )

    started_segments = F.filter("segments", lambda segment: segment["before"] < area)
    return let(element_at(started_segments, -1), solve)
