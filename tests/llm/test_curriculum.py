"""Test source targets against iterative redistribution and positions against the schedule integral."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_no_python_udf_or_rdd,
    make_corpus,
    make_edge_case_corpus,
    stored,
    split_words,
)
from pyspark.sql.functions import col, explode, lit, spark_partition_id
from samples import make_dataframe, values
from support import settings

from geostrata.llm import queries
from geostrata.llm.curriculum import Curriculum

KNOT_SCHEMA = "source string, position double, weight double"


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        allocations = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_its_target(
    spark, tmp_path, either_join
):
    rng = random.Random(16)
    source_weights = {
        "a": 30,
        "B": 1,
        "b": 2,
        "": 9,
        "é": 5,
        "Ａ": 20,
        "🌳": 3,
        None: 30,
    }
    sources = rng.choices(
        list(source_weights), list(source_weights.values()), k=1500
    ) + ["silent"]
    lengths = [rng.randrange(40) for _ in sources[1:]] + [0]
    rows = [(i, "w " * lengths[i], "en", source) for i, source in enumerate(sources)]
    mix = queries.curriculum_mix(
        spark, stored(make_corpus(spark, rows), tmp_path)
    ).collect()

    sizes, sampled_sizes = defaultdict(int), Counter()
    for source, length in zip(sources, lengths):
        sizes[source] += length
    targets = compute_redistributed_targets(sizes)
    for row in mix:
        source = sources[row.doc_id]
        assert (row.size, row.source_size) == (lengths[row.doc_id], sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    assert len(mix) == len(rows) and all(
        abs(sampled_sizes[s] - targets[s]) <= 20 for s in targets
    )
    first_positions = [row.positions[0] for row in mix if row.positions]
    assert (
        first_positions == sorted(first_positions)
        and 0 < first_positions[0] < first_positions[-1] < 1
    )


def test_source_proportions_match_schedule_in_each_training_interval(spark):
    knots = {
        "falling": [(0, 3), (1, 0)],
        "late": [(0.5, 2), (1, 2)],
        "paused": [(0, 1), (0.25, 0), (0.75, 0), (1, 4)],
    }
    schedule = make_dataframe(
        spark, [(name, *knot) for name in knots for knot in knots[name]], KNOT_SCHEMA
    )
    source = explode(lit([*knots, "unscheduled"])).alias("source")
    docs = spark.range(2000).select(col("id").alias("doc_id"), source)
    curriculum = Curriculum(schedule, budget=3125 / 8000)
    positions_df = curriculum.plan(docs, lit(1)).select(
        explode("positions"), "doc.source"
    )
    scheduled_rows = values(positions_df)

    for start in (0, 0.25, 0.5, 0.75):
        source_counts = Counter(
            name
            for position, name in scheduled_rows
            if start <= position < start + 0.25
        )
        for name, source_knots in knots.items():
            assert (
                abs(
                    source_counts.pop(name, 0)
                    - 250 * np.interp(start + 0.125, *zip(*source_knots), left=0)
                )
                <= 1
            )
        assert not source_counts
    ordered_rows = curriculum.arrange(docs.repartition(7), lit(1)).collect()
    assert [row.source for row in ordered_rows] == [name for _, name in scheduled_rows]


def test_large_source_avoids_skew_and_plan_is_independent_of_partition_count(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a' AS source", "'w w' AS text"
    )
    expected = values(
        queries.build_default_curriculum(docs).plan(docs), "doc.doc_id", "positions"
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_conf):
        plan = queries.build_default_curriculum(docs).plan(docs)
        actual = values(
            plan.select("doc.doc_id", "positions", spark_partition_id().alias("task"))
        )
    assert [row[:2] for row in actual] == expected
    assert max(Counter(row[2] for row in actual).values()) < 20_000 / 10


def test_null_ids_do_not_cause_partition_skew(spark):
    docs = spark.range(6000).selectExpr(
        "bigint(NULL) doc_id", "'a' source", "'w ' || id AS text"
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_conf):
        plan = queries.build_default_curriculum(docs).plan(docs)
        plan_rows = values(plan.select(spark_partition_id().alias("task"), "taken"))
    assert (
        max(Counter(partition_id for partition_id, _ in plan_rows).values()) < 6000 / 10
    )
    assert sum(sampled_size for _, sampled_size in plan_rows) == 1.5 * 2 * 6000


def test_edge_case_rows_are_unmodified_and_sampled_at_most_twice(spark):
    docs = make_edge_case_corpus(spark)
    curriculum = Curriculum(queries.build_default_curriculum(docs).schedule, budget=5)
    assert curriculum.plan(docs).count() == len(EDGE_CASE_ROWS)
    ordered_df = curriculum.arrange(docs)
    assert ordered_df.dtypes == docs.dtypes
    rows_with_words = [
        row + CLASHING_COLUMNS for row in EDGE_CASE_ROWS if split_words(row[1])
    ]
    assert Counter(map(tuple, ordered_df.collect())) == Counter(rows_with_words * 2)


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_input_returns_no_rows(spark, texts):
    docs = make_corpus(spark, texts)
    assert queries.build_default_curriculum(docs).arrange(docs).collect() == []


def test_mixing_uses_no_python_udf_or_rdd(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS[:8])
    assert_no_python_udf_or_rdd(
        lambda: queries.build_default_curriculum(docs).arrange(docs)
    )
