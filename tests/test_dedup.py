"""Tests for event deduplication: tie-breaking and avoiding skew from heavily repeated IDs."""

import re

from pyspark.sql.functions import spark_partition_id
from samples import OUT_OF_TOWN, make_event, make_dataframe, values
from support import get_physical_plan, settings

from geostrata import schemas
from geostrata.operators.dedup import (
    clean_events,
    deduplicate_within_batches,
    chunked_except_all,
)


def test_dedup_breaks_ties_with_nulls_last(spark):
    duplicates = [
        make_event("e", device_type=None),
        make_event("e", device_type="z", event_ts=None),
        make_event("e", device_type="z"),
        make_event("e", device_type="a", lag=2),
        make_event("e", device_type="invalid", lag=0, where=OUT_OF_TOWN),
    ]
    for rows in (duplicates, duplicates[::-1]):
        deduped_df = clean_events(make_dataframe(spark, rows, schemas.EVENT))
        assert [row.asDict() for row in deduped_df.collect()] == [duplicates[2]]


def test_clean_events_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, odd_dir
):
    plan = get_physical_plan(
        clean_events(spark.read.parquet(f"{odd_dir}/bronze_events.parquet"))
    )
    operators = re.findall(r"^\(\d+\) (Exchange|WindowGroupLimit)", plan, re.MULTILINE)
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]
    assert re.search(
        r"PushedFilters: .*IsNotNull\(event_id\).*LessThanOrEqual\(latitude", plan
    )


def test_chunked_except_all_distributes_duplicates_across_partitions(spark):
    left_df = spark.range(9000).selectExpr("if(id < 3, id, NULL) AS key")
    right_df = make_dataframe(spark, [(0,), (0,), (None,), (7,)], "key long")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        diff_df = chunked_except_all(left_df, right_df, chunk=100).withColumn(
            "task", spark_partition_id()
        )
        assert values(diff_df, "key") == values(left_df.exceptAll(right_df))
        assert max(values(diff_df.groupBy("task").count(), "count")) < (3000,)


def test_deduplicate_within_batches_drops_duplicates_per_partition(spark):
    df = spark.range(0, 600, 1, 2).selectExpr(
        "id", "id % 2 AS a", "nullif(id % 3, 0) AS b"
    )
    expected_ids = [*range(6), *range(300, 306)]
    assert values(deduplicate_within_batches(df, "a", "b"), "id") == [
        (row_id,) for row_id in expected_ids
    ]
