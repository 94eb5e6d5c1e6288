"""Tests for activity, audience and mobility analyses against hand-computed results."""

from datetime import date

import pytest
from samples import (
    EAST,
    IN_EAST,
    IN_RIVER,
    IN_WEST,
    WEST,
    december_time,
    make_event,
    values,
)

from geostrata.plans import activity, audiences, metrics, mobility, places


def december(day: int) -> date:
    return date(2025, 12, day)


@pytest.fixture
def pings(silver_of):
    """Return a factory for silver events from (user, time, position) tuples, with IDs from 0."""
    return lambda *rows: silver_of(
        [make_event(str(i), *row) for i, row in enumerate(rows)]
    )


@pytest.fixture
def week(pings):
    return pings(
        ("premium", december_time("01:00"), IN_WEST),
        ("premium", december_time("01:30"), IN_WEST),
        ("both", december_time("12:00"), IN_WEST),
        ("premium", december_time("12:00", day=2), IN_EAST),
        ("young", december_time("12:00", day=6), IN_EAST),
        ("young", december_time("13:00", day=6), IN_RIVER),
    )


def test_rollup_counts_distinct_users_at_each_level(week):
    assert values(activity.dashboard_rollup(week)) == [
        ("barrio", None, EAST, None, 2, 2),
        ("barrio", "01", WEST, None, 3, 2),
        ("city", None, None, None, 5, 3),
        ("comuna", None, None, None, 2, 2),
        ("comuna", "01", None, None, 3, 2),
        ("day", None, EAST, december(2), 1, 1),
        ("day", None, EAST, december(6), 1, 1),
        ("day", "01", WEST, december(1), 3, 2),
    ]


def test_hourly_activity_converts_utc_to_local_date_and_hour(week):
    assert values(activity.activity_by_local_hour(week))[:2] == [
        (date(2025, 11, 30), 22, WEST, "Sunday", 2, 1),
        (december(1), 9, WEST, "Monday", 1, 1),
    ]


def test_heatmap_includes_events_without_barrio(week):
    assert values(activity.heatmap(week, zoom_levels=(1, 10))) == [
        (1, -35, -59, 6, 3, 2),
        (10, -347, -585, 5, 3, 2),
        (10, -346, -585, 1, 1, 0),
    ]


def test_peak_hours_and_hourly_activity_profile(week):
    assert values(activity.peak_hours(week, count=1)) == [
        (WEST, "Premium", 1, 1, 2, 2 / 3),
        (EAST, "Básico", 1, 12, 1, 1.0),
        (EAST, "Premium", 1, 12, 1, 1.0),
    ]
    assert values(activity.hourly_activity_profile(week.where("event_id != '0'"))) == [
        ("Básico", True, 12, 1, 1.0),
        ("Básico", True, 13, 1, 1.0),
        ("Premium", False, 1, 1, 0.5),
        ("Premium", False, 12, 2, 1.0),
    ]


def test_busiest_days_break_ties_by_date(week):
    busiest_df = metrics.get_busiest_days(metrics.aggregate_by_barrio(week), count=2)
    assert values(busiest_df) == [
        (1, december(1), WEST, "01", 3, 2),
        (2, december(2), EAST, None, 1, 1),
    ]


def test_segment_lift_compares_barrio_share_to_citywide_share(week):
    assert values(audiences.segment_lift(week)) == [
        (WEST, "Premium", 2, 1.0, 1 / 0.75),
        (EAST, "Básico", 1, 0.5, 0.5 / 0.25),
        (EAST, "Premium", 1, 0.5, 0.5 / 0.75),
    ]


def test_audience_overlap_and_frequent_itemsets_count_shared_users(week):
    assert values(audiences.audience_overlap(week)) == [(WEST, EAST, 2, 2, 1, 1 / 3)]
    assert values(audiences.frequent_itemsets(week, min_users=1)) == [
        ([WEST, EAST], 2, 1, 1 / 3)
    ]
    assert values(audiences.frequent_itemsets(week, min_users=2)) == []


def test_z_scores_use_trailing_baseline_including_days_without_events(pings):
    daily_counts = {1: 2, 3: 4, 4: 8}
    events_df = pings(
        *(
            ("premium", december_time("12:00", day))
            for day, n in daily_counts.items()
            for _ in range(n)
        )
    )
    z_scores_df = activity.daily_z_scores(
        events_df, december(1), december(8), baseline_days=3
    )
    actual = values(
        z_scores_df, "fecha", "total_eventos", "baseline_mean", "baseline_sd", "z_score"
    )
    assert actual[:2] == [
        (december(4), 8, 2.0, 2.0, 3.0),
        (december(5), 0, 4.0, 4.0, -1.0),
    ]
    assert actual[4:] == [(december(8), 0, 0.0, 0.0, None)]


def test_rolling_active_users_uses_seven_day_window_and_counts_new_users_once(pings):
    visits = [
        ("premium", 1),
        ("premium", 1),
        ("young", 7),
        ("young", 8),
        ("premium", 14),
    ]
    events_df = pings(*((user, december_time("12:00", day)) for user, day in visits))
    rolling_df = audiences.rolling_active_users(events_df)
    assert values(rolling_df, "fecha", "users_1d", "users_7d", "new_users") == [
        (december(1), 1, 1, 1),
        (december(7), 1, 2, 1),
        (december(8), 1, 1, 0),
        (december(14), 1, 2, 0),
    ]


def test_retention_uses_calendar_weeks_and_excludes_clock_skewed_events(pings):
    events_df = pings(
        ("premium", december_time("00:00")),
        ("both", december_time("23:59", day=7)),
        ("both", december_time("00:00", day=15)),
        ("young", december_time("12:00", day=8)),
        ("premium", december_time("12:00", day=8), IN_WEST, -1),
        ("young", december_time("12:00"), IN_WEST, 8 * 86_400),
    )
    assert values(audiences.weekly_retention(events_df)) == [
        (december(1), "Premium", 0, 2, 2, 1.0),
        (december(1), "Premium", 2, 1, 2, 0.5),
        (december(8), "Básico", 0, 1, 1, 1.0),
    ]


def test_home_barrio_is_ranked_by_night_count_then_event_count_then_name(pings):
    events_df = pings(
        *[("premium", december_time("23:00"), IN_WEST)] * 3,
        *(("premium", december_time("05:00", day), IN_EAST) for day in (2, 3)),
        ("premium", december_time("17:59"), IN_WEST),
        *(
            ("young", december_time("22:00"), position)
            for position in (IN_WEST, IN_EAST, IN_EAST)
        ),
        ("young", december_time("12:00", day=6), IN_WEST),
        *(
            ("both", december_time("22:00"), position)
            for position in (IN_WEST, IN_EAST)
        ),
        ("nameless", december_time("18:00"), IN_WEST),
    )
    expected = [(WEST, None, 1), (EAST, None, 1), (EAST, WEST, 1)]
    assert values(mobility.build_commuting_matrix(events_df)) == expected


def test_flows_impossible_jumps_and_user_profile_for_single_trip(pings):
    # The two positions are 0.05 degrees of longitude apart, which is 4575 metres.
    times = ("05:00", "05:10", "05:11", "09:00")
    trip_df = pings(
        *(
            ("both", december_time(t), position)
            for t, position in zip(times, (IN_WEST, IN_EAST) * 2)
        )
    )
    expected_flows = [(WEST, EAST, 5, 1, 1, 600.0), (EAST, WEST, 5, 1, 1, 60.0)]
    assert values(mobility.compute_barrio_flows(trip_df)) == expected_flows
    (jump,) = values(mobility.find_impossible_jumps(trip_df))
    assert jump == pytest.approx(("2", "both", "1", 4575, 60, 76.25))
    (profile,) = values(mobility.build_user_profiles(trip_df))
    assert profile == pytest.approx(
        ("both", 4, 1, 0.75, 0, 3 * 4575, -34.62, -58.445, 4575 / 2)
    )


def test_adjacent_cells_merge_into_one_place_and_one_hotspot(pings):
    origin = (-34.6205, -58.4705)
    adjacent = (-34.6195, -58.4695)
    distant = (-34.6205, -58.4205)
    recurring_visits = [
        ("both", december_time("12:00", day), position)
        for day in (1, 2)
        for position in (origin, adjacent)
    ]
    one_off_visits = [
        ("young", december_time("12:00"), position)
        for position in (origin, adjacent, distant)
    ]
    events_df = pings(*recurring_visits, *one_off_visits)
    (place,) = values(places.find_recurring_places(events_df))
    assert place == pytest.approx(("both", -34621, -58471, 2, 4, 2, -34.62, -58.47))
    assert values(places.hotspot_regions(events_df, factor=1)) == [
        (-34621, -58471, 2, -34621, -58471, 2, 6),
        (-34620, -58470, 2, -34621, -58471, 2, 6),
    ]
