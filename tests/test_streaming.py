"""Tests for streaming jobs under restarts, late data and mid-batch failures."""

import threading
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from samples import (
    EAST,
    IN_EAST,
    IN_RIVER,
    OUT_OF_TOWN,
    WEST,
    make_arrow_table,
    to_topic_records,
    december_time,
    make_event,
    make_dataframe,
    values,
)
from support import list_data_files, fail_first_calls, settings

from geostrata import schemas
from geostrata.operators.validation import REJECTED_GEO, ROUTES
from geostrata.plans.hourly import run_hourly
from geostrata.sources.lake import GOLD_TABLES
from geostrata.sources.table import Table
from geostrata.streaming import cleaning, ingest, lateness, layers, tracking
from geostrata.streaming.runner import run_available_now


@pytest.fixture
def feed(spark, lake, tmp_path):
    """``feed(job, rows, ...)`` appends rows to the source and starts a new run of the job."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def run_job(job, rows, *args, schema=schemas.EVENT):
        if rows:
            filename = f"{len(list(source_dir.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(rows, schema), source_dir / filename)
        stream_df = spark.readStream.schema(schema).parquet(str(source_dir))
        return run_available_now(job(stream_df, lake, *args))

    return run_job


def test_each_record_is_ingested_exactly_once(feed, lake):
    duplicate_events = [make_event("e"), make_event("e")]
    # The second batch holds a synthetic payload that is deliberately invalid UTF-8.
    for rows in (
        to_topic_records(duplicate_events),
        [(0, 2, december_time("13:00"), b"\xff")],
        [],
    ):
        feed(ingest.land_records, rows, schema=schemas.TOPIC_RECORD)
    bronze_rows = values(lake.bronze.read(), "kafka_offset", "event_id", "hour")
    assert bronze_rows == [(0, "e", 12), (1, "e", 12), (2, None, None)]


def test_failure_between_route_writes_creates_no_duplicates(feed, lake, monkeypatch):
    rows = [
        make_event("a"),
        make_event("a"),
        make_event(None),
        make_event("b", where=OUT_OF_TOWN),
    ]
    fail_first_calls(
        monkeypatch, Table, "replace", when=lambda table, *_: REJECTED_GEO in table.path
    )
    with pytest.raises(StreamingQueryException):
        feed(cleaning.route_events, rows)
    feed(cleaning.route_events, [make_event("c")])

    assert [cleaning.routed_table(lake, route).read().count() for route in ROUTES] == [
        3,
        1,
        1,
    ]
    counts_df = cleaning.route_counts_table(lake).read()
    assert values(counts_df, "batch_id", *ROUTES) == [(0, 2, 1, 1), (1, 1, 0, 0)]


def test_deduplication_state_survives_restarts_until_it_expires(feed, lake):
    batches = [
        [make_event("a"), make_event("a"), make_event("b", where=OUT_OF_TOWN)],
        [
            make_event("a", lag=3600),
            make_event("b", event_ts=None),
            make_event("c", at=december_time("12:00", day=9)),
        ],
        [make_event("a", at=december_time("13:00", day=9))],
    ]
    for rows in batches:
        feed(cleaning.drop_replays, rows, timedelta(days=2))
    assert values(cleaning.unique_table(lake).read(), "event_id", "event_ts") == [
        ("a", december_time("12:00")),
        ("a", december_time("13:00", day=9)),
        ("b", None),
        ("c", december_time("12:00", day=9)),
    ]


def test_hot_key_is_deduplicated_before_shuffle_with_many_partitions(spark, feed, lake):
    def count_duplicates_reaching_state() -> int:
        query = feed(
            cleaning.drop_replays, [make_event("stuck")] * 500, timedelta(days=2)
        )
        (batch,) = (
            progress for progress in query.recentProgress if progress.numInputRows
        )
        return batch.stateOperators[0].customMetrics["numDroppedDuplicateRows"]

    assert count_duplicates_reaching_state() == 499
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert count_duplicates_reaching_state() == 1
    assert values(cleaning.unique_table(lake).read(), "event_id") == [("stuck",)]


def test_enrichment_keeps_duplicates_and_resumes_after_restart(
    feed, lake, enrich, either_join
):
    feed(
        cleaning.enrich_events,
        [make_event("a"), make_event("a"), make_event(None)],
        enrich,
    )
    feed(cleaning.enrich_events, [make_event("b", "stranger", where=IN_RIVER)], enrich)
    enriched = values(
        cleaning.enriched_table(lake).read(), "event_id", "segmento", "barrio"
    )
    assert enriched == [
        ("a", "Premium", WEST),
        ("a", "Premium", WEST),
        ("b", None, None),
    ]


def test_late_replacement_clears_old_date_partition_despite_failure(
    feed, lake, enrich, monkeypatch
):
    table = lake.gold("metrics_by_barrio")
    first_batch = [
        make_event("moves", at=december_time("12:00", day=2)),
        make_event("stays", at=december_time("12:00", day=3)),
    ]
    feed(layers.refresh_barrio_metrics, first_batch, enrich.areas)
    unaffected_files = {
        path for path in list_data_files(table.path) if "2025-12-03" in path
    }

    fail_first_calls(monkeypatch, layers, "refresh_barrio_days")
    with pytest.raises(StreamingQueryException):
        feed(
            layers.refresh_barrio_metrics,
            [make_event("moves", where=IN_EAST), first_batch[1]],
            enrich.areas,
        )
    feed(layers.refresh_barrio_metrics, [], enrich.areas)

    assert values(table.read()) == [
        (date(2025, 12, 1), EAST, None, 1, 1),
        (date(2025, 12, 3), WEST, "01", 1, 1),
    ]
    assert lake.spark.read.parquet(table.path).count() == 2
    files_before_rerun = list_data_files(table.path)
    feed(layers.refresh_barrio_metrics, [], enrich.areas)
    assert (
        unaffected_files
        and unaffected_files <= files_before_rerun == list_data_files(table.path)
    )


def test_recommendations_reflect_new_records_after_failure(
    feed, lake, enrich, monkeypatch
):
    def run_pipeline(records):
        feed(layers.refresh_all_layers, records, enrich, schema=schemas.TOPIC_RECORD)
        return values(
            lake.gold("campaign_recommendations").read(), "barrio", "franja_horaria"
        )

    assert run_pipeline(
        to_topic_records([make_event("e", at=december_time("23:00", day=2))])
    ) == [(WEST, "23")]
    earlier_duplicate = make_event("e", at=december_time("04:00"), where=IN_EAST)
    fail_first_calls(monkeypatch, layers, "refresh_gold")
    with pytest.raises(StreamingQueryException):
        run_pipeline(
            to_topic_records(
                [earlier_duplicate, make_event("away", where=OUT_OF_TOWN)],
                first_offset=1,
            )
        )
    assert run_pipeline([]) == [(EAST, "4")]

    assert values(lake.bronze.read(), "kafka_offset") == [(0,), (1,), (2,)]
    assert values(lake.quarantine(REJECTED_GEO).read(), "event_id") == [("away",)]
    assert values(lake.gold("metrics_by_age_weekday").read()) == [
        ("Adulto", "Monday", EAST, 1)
    ]


def test_bronze_write_does_not_block_gold_and_completes_on_restart(
    feed, lake, enrich, monkeypatch
):
    gold_refreshed = threading.Event()
    original_refresh_gold = layers.refresh_gold

    def run_pipeline(records):
        feed(layers.refresh_all_layers, records, enrich, schema=schemas.TOPIC_RECORD)

    def refresh_and_signal(*args, **kwargs):
        original_refresh_gold(*args, **kwargs)
        gold_refreshed.set()

    monkeypatch.setattr(layers, "refresh_gold", refresh_and_signal)
    fail_first_calls(
        monkeypatch, layers, "land_batch", when=lambda *_: gold_refreshed.wait(180)
    )
    with pytest.raises(StreamingQueryException):
        run_pipeline(to_topic_records([make_event("e", at=december_time("23:00"))]))
    run_pipeline([])
    for table in lake.bronze, lake.silver:
        assert values(table.read(), "event_id") == [("e",)]
    assert values(lake.gold("metrics_by_barrio").read(), "total_eventos") == [(1,)]


def test_lake_stays_consistent_when_switching_between_batch_and_streaming(
    spark, feed, lake, enrich
):
    def snapshot_tables():
        tables = lake.bronze, lake.quarantine(REJECTED_GEO), lake.silver
        return [
            values(table.read()) for table in (*tables, *map(lake.gold, GOLD_TABLES))
        ]

    rows = [
        make_event("a"),
        make_event("away", where=OUT_OF_TOWN),
        make_event("b", at=december_time("23:00", day=2)),
    ]
    run_hourly(
        make_dataframe(spark, to_topic_records(rows[:2]), schemas.TOPIC_RECORD),
        lake,
        enrich,
    )
    feed(
        layers.refresh_all_layers,
        to_topic_records(rows),
        enrich,
        schema=schemas.TOPIC_RECORD,
    )
    streaming_snapshot = snapshot_tables()
    assert [len(table) for table in streaming_snapshot] == [3, 1, 2, 2, 2, 2, 1]
    run_hourly(make_dataframe(spark, [], schemas.TOPIC_RECORD), lake, enrich)
    assert snapshot_tables() == streaming_snapshot


def test_position_tracking_ignores_stale_and_future_dated_events(feed, lake, enrich):
    feed(
        tracking.track_positions,
        [make_event("now"), make_event("gone", "young")],
        enrich.areas,
    )
    second_batch = [
        make_event("older", at=december_time("11:00"), where=IN_EAST, lag=9000),
        make_event("ahead", at=december_time("20:00"), where=IN_EAST, lag=-1),
        make_event("newer", "young", december_time("13:00"), IN_RIVER),
    ]
    feed(tracking.track_positions, second_batch, enrich.areas)
    positions = values(
        tracking.positions_table(lake).read(), "user_id", "event_id", "barrio"
    )
    assert positions == [("premium", "now", WEST), ("young", "newer", None)]


def test_rule_fires_once_per_day_on_earliest_event(feed, lake, enrich):
    feed(
        tracking.fire_triggers,
        [make_event("late", "both", december_time("23:00", day=6))],
        enrich,
    )
    feed(
        tracking.fire_triggers,
        [make_event("noon", "both", december_time("12:00", day=6), lag=10**6)],
        enrich,
    )
    triggers = values(
        tracking.triggers_table(lake).read(), "segmento_objetivo", "event_id"
    )
    assert triggers == [("Joven", "noon"), ("Premium", "late")]


@pytest.mark.parametrize("cut", [0, 2, 3])
def test_late_event_detection_is_independent_of_batch_boundaries(feed, lake, cut):
    def make_arrival(event_id, event_ts, arrival_ts):
        return make_event(event_id, at=event_ts, kafka_timestamp=arrival_ts)

    rows = [
        make_arrival(
            "newest", december_time("12:00", day=3), december_time("12:00:01", day=3)
        ),
        make_arrival(
            "fast clock",
            december_time("12:00", day=9),
            december_time("12:00:02", day=3),
        ),
        make_arrival(
            "same minute", december_time("09:00"), december_time("12:00:59", day=3)
        ),
        make_arrival(
            "on the limit", december_time("12:00", day=2), december_time("18:00", day=3)
        ),
        make_arrival(
            "late", december_time("11:59:58", day=2), december_time("18:00", day=3)
        ),
    ]
    feed(lateness.split_late, rows[:cut])
    feed(lateness.split_late, rows[cut:])
    late_df = lateness.late_events_table(lake).read()
    assert values(late_df, "event_id", "seconds_late") == [("late", 2.0)]
    assert lateness.on_time_table(lake).read().count() == 4
