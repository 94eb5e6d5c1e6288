"""Tests for data quality audits against hand-computed results."""

from datetime import date

import pytest
from samples import (
    BARRIOS,
    IN_EAST,
    IN_RIVER,
    IN_WEST,
    OUT_OF_TOWN,
    USERS,
    WEST,
    to_topic_records,
    december_time,
    make_bronze_dataframe,
    make_event,
    make_dataframe,
    polygon,
    ring,
    values,
)

from geostrata import schemas
from geostrata.operators.locate import AreaIndex
from geostrata.plans import quality, topic_audit
from geostrata.plans.bronze import latest_events

ROWS = [
    *[make_event("re-read")] * 2,
    make_event("resent"),
    make_event("resent", lag=60),
    make_event("conflict"),
    make_event("conflict", where=IN_EAST),
    make_event("stranger", "Premium", december_time("13:00"), IN_RIVER, lag=-5),
    make_event("no time", timestamp="ayer", event_ts=None, app_version="2.0"),
    make_event(
        "away",
        where=OUT_OF_TOWN,
        timestamp="2025-12-01T12:00:00-03:00",
        app_version="2.0",
    ),
    make_event(None, timestamp=None, event_ts=None, app_version="2.0"),
]


@pytest.fixture
def bronze(spark):
    return make_bronze_dataframe(spark, ROWS)


def test_stage_funnel_accounts_for_every_row(bronze, enrich):
    assert dict(values(quality.compute_stage_funnel(bronze, enrich))) == {
        "read": 10,
        "valid": 9,
        "invalid": 1,
        "geo_valid": 8,
        "geo_invalid": 1,
        "deduped": 5,
        "duplicates": 3,
        "no_user": 1,
        "no_barrio": 1,
    }


def test_duplicate_audit_counts_distinct_arrival_times_and_versions(bronze):
    first_arrival = december_time("12:00:01")
    assert values(quality.audit_duplicate_events(bronze)) == [
        ("conflict", 2, 1, 2, first_arrival, first_arrival),
        ("re-read", 2, 1, 1, first_arrival, first_arrival),
        ("resent", 2, 2, 1, first_arrival, december_time("12:01")),
    ]


def test_rejects_and_timestamp_errors_are_grouped_by_app_version(bronze):
    assert values(quality.count_rejects_by_sender(bronze)) == [
        (date(2025, 12, 1), "iOS", "1.0", 7, 0, 0, 0, 0.0),
        (date(2025, 12, 1), "iOS", "2.0", 3, 1, 1, 1, 2 / 3),
    ]
    assert values(quality.audit_event_timestamps(bronze)) == [
        ("1.0", "Z", 7, 0, 1),
        ("2.0", "-03:00", 1, 1, 1),
        ("2.0", "missing", 1, 0, 0),
        ("2.0", "unreadable", 1, 0, 0),
    ]


def test_reports_latest_events_and_unmatched_users(spark, bronze):
    latest_rows = values(
        latest_events(bronze, count=2), "place", "event_id", "bronze_rows"
    )
    assert latest_rows == [(1, "stranger", 10), (2, "resent", 10)]
    unmatched_df = quality.find_unmatched_users(
        bronze, make_dataframe(spark, USERS, schemas.USER)
    )
    assert values(unmatched_df) == [
        ("Premium", 1, december_time("13:00"), december_time("13:00"))
    ]


def test_reconciliation_treats_resent_event_as_distinct_message(spark, bronze):
    topic_records = to_topic_records(
        [
            make_event("re-read"),
            make_event("resent", lag=30),
            make_event("new", at=december_time("12:00", 2)),
        ]
    )
    reconciled_df = topic_audit.reconcile(
        make_dataframe(spark, topic_records, schemas.TOPIC_RECORD), bronze
    )
    assert values(reconciled_df) == [
        (date(2025, 12, 1), 1, 1, 6),
        (date(2025, 12, 2), 0, 1, 0),
    ]


def test_recovers_positions_only_for_events_missing_from_silver(spark, enrich):
    latitude, longitude = IN_WEST
    rows = [
        make_event("swapped", where=(longitude, latitude)),
        make_event("swapped", where=(-latitude, longitude), lag=9),
        make_event("unsigned", where=(-latitude, -longitude)),
        make_event("also valid", where=(longitude, latitude)),
        make_event("also valid", lag=9),
        make_event("away", where=OUT_OF_TOWN),
        make_event("no user", None, where=(longitude, latitude)),
    ]
    recovered_df = quality.recover_positions(
        make_bronze_dataframe(spark, rows), enrich.areas
    )
    assert values(
        recovered_df, "event_id", "repair", "latitude", "longitude", "barrio"
    ) == [
        ("swapped", "swapped", *IN_WEST, WEST),
        ("unsigned", "sign", *IN_WEST, WEST),
    ]


def test_events_in_overlapping_features_are_assigned_to_first_feature(spark):
    overlapping_feature = (
        7,
        "Tapado",
        None,
        polygon(ring(-58.48, -34.63, -58.46, -34.54)),
    )
    area_index = AreaIndex.build(
        make_dataframe(spark, [*BARRIOS, overlapping_feature], schemas.FEATURE)
    )
    events_df = make_bronze_dataframe(
        spark, [make_event("a"), make_event("b"), make_event("c", where=IN_RIVER)]
    )
    assert values(quality.find_map_conflicts(events_df, area_index)) == [
        (0, WEST, 7, "Tapado", 2, 1)
    ]
