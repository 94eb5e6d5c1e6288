"""Tests that lookup joins match plain joins, broadcast only small tables and handle key skew."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id
from samples import make_dataframe, values
from support import get_physical_plan, settings

from geostrata.operators.joins import (
    BROADCAST_LIMIT_KEY,
    REUSE_PARTITIONING_CONF,
    Lookup,
)
from geostrata.sources.layout import with_file_key


@pytest.fixture
def facts(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN concat('k', id % 500) END AS key"
    return spark.range(6000).selectExpr("id AS event_id", key_expr)


@pytest.fixture
def names(spark):
    rows = [("hot", "x"), (None, "y"), *((f"k{n}", str(n)) for n in range(0, 500, 2))]
    return make_dataframe(spark, rows, "key string, name string")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(facts, names, how, either_join):
    joined_df = Lookup.scan(names, "key").join(facts, how)
    assert values(joined_df) == values(
        facts.join(names, "key", how), *joined_df.columns
    )


def test_broadcast_depends_on_measured_lookup_size(spark, facts):
    wide_df = spark.range(10).selectExpr(
        "string(id) key", "array(struct(repeat('x', 1000))) texts"
    )
    lookup = Lookup.build(wide_df, "key")
    assert 10_000 < lookup.size_bytes < 12_000
    assert "SortMergeJoin" not in get_physical_plan(lookup.join(facts))
    with settings(spark, {BROADCAST_LIMIT_KEY: "10000"}):
        assert "SortMergeJoin" in get_physical_plan(lookup.join(facts))
        assert "SortMergeJoin" not in get_physical_plan(lookup.select().join(facts))


def test_large_lookup_is_broadcast_after_filtering_to_matching_keys(spark, facts):
    lookup_df = spark.range(490, 5000).selectExpr(
        "concat('k', id) AS key", "string(id) AS name"
    )
    with settings(spark, {BROADCAST_LIMIT_KEY: "10000"}):
        joined_df = Lookup.scan(lookup_df, "key").narrowed_to(facts).join(facts)
        assert "SortMergeJoin" not in get_physical_plan(joined_df)
    assert values(joined_df) == values(
        facts.join(lookup_df, "key", "left"), *joined_df.columns
    )


def test_join_in_groups_keeps_small_partition_in_one_task(
    spark, facts, names, no_broadcast
):
    skewed_df = facts.selectExpr("*", "if(event_id % 20 = 0, NULL, 'large') AS place")
    keyed_df = with_file_key(skewed_df, ["place"], "event_id", rows_per_file=500)
    with settings(
        spark,
        REUSE_PARTITIONING_CONF
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        joined_df = Lookup.scan(names, "key").join_in_groups(keyed_df, "_file")
        task_counts_df = (
            joined_df.select("place", spark_partition_id())
            .distinct()
            .groupBy("place")
            .count()
        )
        (_, small_partition_tasks), (_, large_partition_tasks) = values(task_counts_df)
        assert small_partition_tasks == 1 and large_partition_tasks > 2
        assert values(joined_df) == values(
            keyed_df.join(names, "key", "left"), *joined_df.columns
        )


def test_join_distributes_hot_and_null_keys_across_tasks(spark, facts, names):
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, {BROADCAST_LIMIT_KEY: "-1"} | shuffle_conf):
        joined_df = Lookup.scan(names, "key").join(facts)
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 6000 / 6


def test_streaming_join_splits_hot_key_across_tasks(
    spark, facts, names, tmp_path, no_broadcast
):
    source, sink, checkpoint = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    facts.repartition(8).write.parquet(source)
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.files.minPartitionNum": "8",
    }
    with settings(spark, skew_join_conf):
        stream_df = spark.readStream.schema(facts.schema).parquet(source)
        writer = (
            Lookup.scan(names, "key")
            .join(stream_df)
            .writeStream.trigger(availableNow=True)
        )
        writer.start(sink, "parquet", checkpointLocation=checkpoint).awaitTermination()
    rows_per_file_df = (
        spark.read.parquet(sink).where("key = 'hot'").groupBy(input_file_name()).count()
    )
    row_counts = [count for _, count in rows_per_file_df.collect()]
    assert sum(row_counts) == 2000 and max(row_counts) <= 1000
