"""Tests for the batch jobs on handcrafted rows: output, reports, unaffected data and reruns."""

from datetime import date

import pytest
from pyspark.sql.functions import col, explode, length, lit, sequence, sha2
from samples import (
    BARRIOS,
    EAST,
    IN_EAST,
    IN_RIVER,
    IN_UNNAMED,
    ON_BORDER,
    OUT_OF_TOWN,
    USERS,
    WEST,
    to_topic_records,
    make_bronze_dataframe,
    make_event,
    make_dataframe,
    polygon,
    ring,
    values,
)
from support import (
    list_data_files,
    fail_first_calls,
    get_physical_plan,
    read_rows_on_disk,
    settings,
    get_shuffle_write_bytes,
)

from geostrata import schemas
from geostrata.functions.plane import BoundingBox
from geostrata.operators.joins import BROADCAST_LIMIT_KEY, Lookup
from geostrata.operators.locate import AreaIndex
from geostrata.operators.validation import REJECTED_GEO, REJECTED_SCHEMA, EventValidator
from geostrata.plans import bronze, gold, hourly, silver, silver_updates
from geostrata.sources.lake import GOLD_TABLES, Lake
from geostrata.sources.table import Table

EVENTS = [
    make_event("night", at="2025-12-01 23:15"),
    make_event("night", at="2025-12-01 23:15"),
    make_event("night", at="2025-12-02 09:00", where=IN_EAST),
    make_event("weekend", "young", "2025-12-06 16:00", IN_EAST),
    make_event("twice", "both", "2025-12-06 05:59:59", IN_EAST),
    make_event("border", "stranger", where=ON_BORDER),
    make_event("unnamed", "nameless", where=IN_UNNAMED),
    make_event("", "", event_ts=None),
    make_event(None),
    make_event(None),
    make_event("no place", where=(None, 0.0)),
    make_event("away", where=OUT_OF_TOWN),
]


@pytest.fixture
def built(spark, lake, enrich):
    silver.build_silver(make_bronze_dataframe(spark, EVENTS), lake, enrich)
    return lake


def read_gold_tables(lake):
    return {name: values(lake.gold(name).read()) for name in GOLD_TABLES}


def test_silver_rebuild_reconciles_row_counts_and_quarantines_once(
    spark, built, enrich
):
    report = silver.build_silver(
        make_bronze_dataframe(spark, [*EVENTS, make_event(None)]), built, enrich
    )
    assert report == silver.SilverReport(
        read=13,
        valid=9,
        invalid=4,
        geo_valid=8,
        geo_invalid=1,
        deduped=6,
        duplicates=2,
        no_user=3,
        no_barrio=2,
    )
    assert built.quarantine(REJECTED_SCHEMA).read().count() == 4
    assert values(built.quarantine(REJECTED_GEO).read(), "event_id") == [("away",)]
    assert values(
        built.silver.read(), "event_id", "fecha", "barrio", "comuna", "segmento"
    ) == [
        ("", None, WEST, "01", None),
        ("border", date(2025, 12, 1), None, None, None),
        ("night", date(2025, 12, 1), WEST, "01", "Premium"),
        ("twice", date(2025, 12, 6), EAST, None, "Premium"),
        ("unnamed", date(2025, 12, 1), None, "3", "premium"),
        ("weekend", date(2025, 12, 6), EAST, None, "Básico"),
    ]


def test_required_fields_and_bounding_box_are_configurable(spark, lake):
    validator = EventValidator(
        required=("user_id",), box=BoundingBox(-32, -31, -65, -64)
    )
    counts = silver.quarantine(make_bronze_dataframe(spark, EVENTS), lake, validator)
    assert counts == silver.RouteCounts(
        read=12, valid=12, invalid=0, geo_valid=1, geo_invalid=11
    )
    assert lake.quarantine(REJECTED_SCHEMA).read().isEmpty()


def test_date_range_filter_prunes_partitions(built):
    filtered_df = silver.filter_located_between(
        built.silver.read(), "2025-12-01", "2025-12-05"
    )
    assert values(filtered_df, "event_id") == [("night",)]
    (partition_filters,) = (
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if "PartitionFilters" in line
    )
    assert "fecha" in partition_filters and "barrio" in partition_filters


def test_gold_recommendations_respect_min_events(built):
    recommendations = built.gold("campaign_recommendations")
    assert gold.build_gold(built) == gold.GoldReport(silver_rows=6, recommendations=3)
    assert values(
        recommendations.read(), "barrio", "franja_horaria", "campana_recomendada"
    ) == [
        (WEST, "23", "Productos de inversión"),
        (EAST, "5", "Productos de inversión"),
        (EAST, "Saturday", "Beneficios en consumo"),
    ]
    gold.build_gold(built, min_events=2)
    assert values(recommendations.read(), "franja_horaria") == [("Saturday",)]


def test_gold_publish_returns_diff_and_recovers_from_failure(
    built, silver_of, monkeypatch
):
    old_df = silver_of(
        [make_event("a", at="2025-12-01 23:00"), make_event("b", at="2025-12-02 12:00")]
    )
    new_df = silver_of(
        [
            make_event("b", at="2025-12-02 12:00"),
            make_event("c", "both", "2025-12-02 12:00"),
        ]
    )
    assert set(values(gold.publish_gold_with_diff(old_df, built), "outcome")) == {
        ("added",)
    }
    initial_snapshot = read_gold_tables(built)

    diff_df = gold.publish_gold_with_diff(new_df, built)
    assert values(diff_df, "table_name", "outcome", "old_eventos", "new_eventos") == [
        ("campaign_recommendations", "removed", None, None),
        ("metrics_by_age_weekday", "added", None, 1),
        ("metrics_by_age_weekday", "removed", 1, None),
        ("metrics_by_barrio", "changed", 1, 2),
        ("metrics_by_barrio", "removed", 1, None),
        ("metrics_by_segment_hour", "changed", 1, 2),
        ("metrics_by_segment_hour", "removed", 1, None),
    ]

    fail_first_calls(
        monkeypatch,
        Table,
        "_save",
        when=lambda table, *_: table.path.endswith("weekday"),
    )
    with pytest.raises(OSError):
        gold.publish_gold_with_diff(old_df, built)
    gold.publish_gold_with_diff(old_df, built)
    assert read_gold_tables(built) == initial_snapshot
    expected_row_count = (
        gold.read_gold_snapshot(built).count() + built.hourly_activity.read().count()
    )
    assert len(read_rows_on_disk(f"{built.root}/gold")) == expected_row_count


def test_find_candidate_partitions_reads_only_event_id(spark, built, either_join):
    id_lookup = Lookup.scan(
        make_dataframe(spark, [("weekend",), ("new",)], "event_id string"), "event_id"
    )
    partitions_df = silver_updates.find_candidate_partitions(built.silver, id_lookup)
    read_schemas = [
        line
        for line in get_physical_plan(partitions_df).splitlines()
        if "ReadSchema" in line
    ]
    assert read_schemas == ["ReadSchema: struct<event_id:string>"]
    assert values(partitions_df) == [(date(2025, 12, 6), EAST)]


def test_merge_shuffles_only_hashes_of_existing_events(spark, lake, enrich):
    def make_batch(first_id, last_id, day):
        template_df = make_bronze_dataframe(
            spark, [make_event("", at=f"2025-12-{day:02} 12:00")]
        )
        numbered_df = template_df.withColumn(
            "event_id", explode(sequence(lit(first_id), lit(last_id)))
        )
        return numbered_df.withColumn(
            "event_id", sha2(col("event_id").cast("string"), 512)
        )

    lake.silver.replace(enrich(make_batch(1, 20_000, day=1)))
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with settings(
        spark,
        {BROADCAST_LIMIT_KEY: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        merged_df = silver_updates.merge_increment(
            make_batch(19_901, 20_200, day=2), lake, enrich
        )
        assert values(merged_df.groupBy("outcome").count()) == [
            ("inserted", 200),
            ("kept", 20_000),
        ]
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 20_000 * 128 / 2


def test_merge_handles_event_id_hash_collisions(
    spark, built, enrich, monkeypatch, no_broadcast
):
    def with_colliding_hash(events_df):
        return events_df.withColumn(silver_updates._ID_HASH, length("event_id") % 2)

    monkeypatch.setattr(silver_updates, "_hashed", with_colliding_hash)
    incoming_events = [
        make_event("weekend", at="2025-12-05 10:00"),
        make_event("twice", at="2025-12-07 10:00"),
        make_event("new", kafka_timestamp=None),
    ]
    expected_outcomes = {
        event_id: "kept" for (event_id,) in values(built.silver.read(), "event_id")
    }
    expected_outcomes |= {"weekend": "replaced", "new": "inserted"}
    merged_df = silver_updates.merge_increment(
        make_bronze_dataframe(spark, incoming_events), built, enrich
    )
    assert values(merged_df, "event_id", "outcome") == sorted(expected_outcomes.items())


def test_incremental_merge_and_refresh_match_full_rebuild(
    spark, built, enrich, tmp_path
):
    gold.build_gold(built)
    tables = (built.silver, built.gold("metrics_by_barrio"))
    unaffected_files = [
        {path for path in list_data_files(t.path) if "2025-12-06" in path}
        for t in tables
    ]
    incoming_events = [
        make_event("night", at="2025-11-30 10:00", where=IN_RIVER),
        make_event("weekend", at="2025-12-07 10:00"),
        make_event("new", at="2025-12-03 02:00"),
        make_event("lost", where=OUT_OF_TOWN),
    ]

    merged_df = silver_updates.merge_increment(
        make_bronze_dataframe(spark, incoming_events), built, enrich
    )
    changed_df = merged_df.where("outcome != 'kept'")
    assert values(changed_df, "event_id", "outcome") == [
        ("new", "inserted"),
        ("night", "replaced"),
    ]
    assert values(built.quarantine(REJECTED_GEO).read(), "event_id") == [
        ("away",),
        ("lost",),
    ]
    gold.refresh_gold(built)

    rebuilt_lake = Lake(spark, str(tmp_path / "rebuilt"))
    silver.build_silver(
        make_bronze_dataframe(spark, EVENTS + incoming_events), rebuilt_lake, enrich
    )
    gold.build_gold(rebuilt_lake)
    assert values(built.silver.read()) == values(rebuilt_lake.silver.read())
    assert len(read_rows_on_disk(built.root)) == len(
        read_rows_on_disk(rebuilt_lake.root)
    )
    assert read_gold_tables(built) == read_gold_tables(rebuilt_lake)
    assert all(
        paths and paths <= list_data_files(t.path)
        for t, paths in zip(tables, unaffected_files)
    )

    files_before_rerun = list_data_files(built.silver.path)
    silver_updates.merge_increment(
        make_bronze_dataframe(spark, incoming_events), built, enrich
    )
    assert list_data_files(built.silver.path) == files_before_rerun
    assert built.quarantine(REJECTED_GEO).read().count() == 2


def test_refresh_users_updates_existing_events_idempotently(spark, built, either_join):
    renamed_user = ("young", "Otro nombre", *USERS[1][2:])
    users_df = make_dataframe(
        spark,
        [USERS[0], renamed_user, ("both",), ("stranger", *USERS[0][1:])],
        schemas.USER,
    )

    changed_df = silver_updates.refresh_users(built.silver, users_df)
    assert values(changed_df, "event_id") == [("border",), ("twice",), ("weekend",)]
    assert values(silver_updates.filter_retargeted_events(changed_df), "event_id") == [
        ("border",),
        ("twice",),
    ]
    silver_rows = values(built.silver.read(), *schemas.USER.names)
    assert len(silver_rows) == 6 and set(values(users_df)) <= set(silver_rows)
    assert silver_updates.refresh_users(built.silver, users_df).isEmpty()


def test_boundary_update_relocates_affected_events_exactly_once(spark, built):
    revised_barrios = [
        (0, "Centro", "9", polygon(ring(-58.46, -34.65, -58.44, -34.6))),
        *BARRIOS[1:],
    ]
    unaffected_files = {
        path for path in list_data_files(built.silver.path) if "2025-12-06" in path
    }

    area_index = AreaIndex.build(
        make_dataframe(spark, revised_barrios, schemas.FEATURE)
    )
    relocated_rows = values(
        silver_updates.relocate(built.silver, area_index), "event_id", "old.barrio"
    )
    assert relocated_rows == [("", WEST), ("border", None), ("night", WEST)]
    assert [
        barrio for _, barrio in values(built.silver.read(), "event_id", "barrio")
    ] == ([None, "Centro", None, EAST, None, EAST])
    assert unaffected_files <= list_data_files(built.silver.path)
    assert spark.read.parquet(built.silver.path).count() == 6


def test_in_place_compaction_rewrites_only_partitions_with_duplicates(spark, lake):
    nan_event = make_event("nan", where=(float("nan"), 1.0), event_ts=None)
    lake.bronze.append(make_bronze_dataframe(spark, [*EVENTS, nan_event, nan_event]))
    unaffected_files = {
        path for path in list_data_files(lake.bronze.path) if "day=6" in path
    }

    stats_df = bronze.compact(lake.bronze.read(), lake.bronze).where(
        "rows_before != rows_after"
    )
    counts = values(stats_df, "hour", "rows_before", "rows_after")
    assert counts == [(None, 3, 2), (12, 6, 5), (23, 2, 1)]
    compacted_files = list_data_files(lake.bronze.path)
    assert unaffected_files <= compacted_files
    bronze.compact(lake.bronze.read(), lake.bronze)
    assert list_data_files(lake.bronze.path) == compacted_files


def test_compaction_limits_file_count_per_hourly_partition(spark, lake):
    for run in range(4):
        same_hour_events = [make_event(f"{run} {i}") for i in range(50)]
        lake.bronze.append(
            make_bronze_dataframe(
                spark, [*same_hour_events, make_event(f"lone {run}", event_ts=None)]
            )
        )
    rows_before = values(lake.bronze.read())

    bronze.compact(lake.bronze.read(), lake.bronze, rows_per_file=70)
    large_partition_files = [
        path for path in list_data_files(lake.bronze.path) if "hour=12" in path
    ]
    assert (
        1 < len(large_partition_files) <= 3
        and len(list_data_files(lake.bronze.path)) == len(large_partition_files) + 1
    )
    assert values(lake.bronze.read()) == rows_before


def test_hourly_job_retries_once_and_can_be_rerun_after_failure(
    spark, lake, enrich, monkeypatch
):
    records_df = make_dataframe(spark, to_topic_records(EVENTS), schemas.TOPIC_RECORD)
    failures = fail_first_calls(monkeypatch, hourly, "build_silver", times=3)
    with pytest.raises(OSError):
        hourly.run_hourly(records_df, lake, enrich)
    assert len(failures) == 2 and not lake.gold("metrics_by_barrio").exists()

    report = hourly.run_hourly(records_df, lake, enrich)
    assert (report.landed, report.silver.read, report.silver.deduped) == (12, 24, 6)
    assert report.gold == gold.GoldReport(silver_rows=6, recommendations=3)
