"""Tests for campaign and geofence analyses against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import lit
from samples import (
    IN_EAST,
    IN_RIVER,
    WEST,
    december_time,
    make_event,
    make_dataframe,
    polygon,
    ring,
    values,
)

from geostrata import schemas
from geostrata.plans import campaigns, geofences, uplift


@pytest.fixture
def events(silver_of):
    return silver_of(
        [
            make_event("a", "premium", december_time("23:00")),
            make_event("b", "premium", december_time("23:30", day=2)),
            make_event("c", "premium", december_time("05:00", day=3), IN_EAST),
            make_event("d", "both", december_time("23:00", day=6)),
            make_event("e", "both", december_time("12:00", day=7), IN_EAST),
            make_event("f", "young", december_time("12:00", day=6), IN_RIVER),
            make_event("g", "young", december_time("12:00", day=8)),
        ]
    )


def test_next_slot_date_is_strictly_after_run_date(spark, events):
    scheduled_df = campaigns.next_slot_dates(
        campaigns.build_recommendations(events), lit(date(2025, 12, 6))
    )
    day_by_slot = {
        slot: next_date.day
        for slot, next_date in values(scheduled_df, "franja_horaria", "next_date")
    }
    assert day_by_slot == {"23": 7, "5": 7, "Saturday": 13, "Sunday": 7}


def test_threshold_sweep_counts_slots_at_or_above_threshold(events):
    assert values(campaigns.threshold_sweep(events, thresholds=(1, 3))) == [
        ("Joven", 1, 2, 2, 2),
        ("Joven", 3, 0, 0, 0),
        ("Premium", 1, 2, 2, 4),
        ("Premium", 3, 1, 1, 3),
    ]


def test_backtest_confirms_slots_with_activity_in_holdout_window(events):
    backtest_df = campaigns.backtest(
        events, date(2025, 12, 6), thresholds=(1, 2, 3), days=1
    )
    assert values(backtest_df) == [
        *(("Joven", threshold, 0, 0, 0, 1) for threshold in (1, 2, 3)),
        ("Premium", 1, 2, 1, 1, 1),
        ("Premium", 2, 1, 1, 1, 1),
        ("Premium", 3, 0, 0, 0, 1),
    ]


def test_rule_table_matches_exact_strings_and_deduplicates_slots(
    spark, events, either_join
):
    rules = [
        (1, "segment_hour", "Premium", ["23", "23", "05"], None),
        (2, "segment_hour", "Premium", ["5", "23"], 3),
        (3, "age_weekday", "Joven", ["Monday", "sunday"], 1),
        (4, "segment_hour", "PREMIUM", ["23"], 1),
        (5, "unknown", "Premium", ["23"], 1),
    ]
    matched_df = campaigns.evaluate_rule_table(
        events, make_dataframe(spark, rules, schemas.CAMPAIGN_RULE)
    )
    actual = values(matched_df, "rule_id", "barrio", "franja_horaria", "total_eventos")
    assert actual == [(1, WEST, "23", 3), (2, WEST, "23", 3), (3, WEST, "Monday", 1)]


def test_send_list_selects_most_visited_barrio_per_user(events):
    assert values(campaigns.build_send_list(events)) == [
        ("Joven", "both", WEST, "Saturday", 1, 2),
        ("Premium", "both", WEST, "23", 1, 1),
        ("Premium", "premium", WEST, "23", 2, 3),
    ]


def test_geofences_with_identical_geometry_are_counted_separately(
    spark, events, either_join
):
    cafe_polygon = polygon(ring(-58.471, -34.621, -58.469, -34.619))
    geofences_df = make_dataframe(
        spark,
        [(1, "Café", cafe_polygon), (2, None, cafe_polygon), (3, "None", None)],
        schemas.GEOFENCE,
    )
    assert values(geofences.compute_footfall(events, geofences_df)) == [
        (1, "Café", 4, 3, 2, 1),
        (2, None, 4, 3, 2, 1),
        (3, "None", 0, 0, 0, 0),
    ]
    expected_catchment = [(None, 1, 1 / 3), (WEST, 2, 2 / 3)]
    assert values(geofences.compute_catchment(events, geofences_df)) == [
        (fence_id, *row) for fence_id in (1, 2) for row in expected_catchment
    ]
    visits_df = geofences.count_daily_visits(
        events.where("user_id = 'premium'"), geofences_df
    )
    assert values(visits_df) == [("premium", date(2025, 12, day), 2) for day in (1, 2)]


def test_uplift_compares_recipients_to_activity_matched_controls(spark):
    users = [
        (user_id, None, None, None, None, "A")
        for user_id in ("r1", "r2", "c1", "c2", "quiet")
    ]
    users.append(("alone", None, None, None, None, "B"))
    visits = {
        "r1": {3: 1, 10: 9, 17: 4},
        "r2": {9: 1},
        "c1": {2: 9, 9: 1, 11: 2, 18: 9},
        "c2": {5: 1},
    }
    sends = [
        ("r1", 1, 10),
        ("r1", 1, 12),
        ("r2", 1, 28),
        ("alone", 1, 10),
        ("stranger", 1, 10),
    ]
    sends += [("alone", 2, 10), ("quiet", 3, 28), ("c1", None, 10)]
    daily_visits = [
        (user, date(2025, 12, day), n)
        for user in visits
        for day, n in visits[user].items()
    ]
    deliveries = [
        (0, user, rule, december_time("12:00", day)) for user, rule, day in sends
    ]
    uplift_df = uplift.compute_campaign_uplift(
        make_dataframe(spark, daily_visits, "user_id string, fecha date, visits long"),
        make_dataframe(spark, users, schemas.USER),
        make_dataframe(spark, deliveries, schemas.CAMPAIGN_DELIVERY),
    )
    # r1 has 4 visits versus 2 and 0 for its controls c1 and c2; r2 and its three controls have none.
    assert values(uplift_df) == [
        (1, 3, 2, 2.0, 0.5, 4.0),
        (2, 1, 0, None, None, None),
        (3, 1, 1, 0.0, 0.0, None),
    ]
