"""The ML queries recover patterns planted in small tables despite duplicate and invalid rows.

All users and events in these tests are synthetic.
"""

import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from samples import OUT_OF_TOWN, make_arrow_table, make_event, polygon, ring, values

from geostrata.queries import learned
from geostrata.queries.inputs import TABLES

# Ten adjacent neighbourhoods, named "0" to "9".
STRIP_WEST_LONGITUDES = [(-5850 + no) / 100 for no in range(10)]
STRIPS = [
    (no, str(no), None, polygon(ring(west, -34.65, west + 0.01, -34.6)))
    for no, west in enumerate(STRIP_WEST_LONGITUDES)
]
FIRST_MONDAY = datetime(2025, 12, 1)


def make_ping(user_id: str, day: int, hour: float, strip: int, **fields) -> dict:
    event_ts = FIRST_MONDAY + timedelta(day, hours=hour)
    location = (-34.62, STRIP_WEST_LONGITUDES[strip] + 0.005)
    return make_event(
        f"{user_id} {event_ts} {strip}", user_id, event_ts, location, **fields
    )


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on ``rows`` plus duplicate, redelivered and invalid copies of a subset."""

    def run_query(query, rows: list[dict], users: list[dict] = ()):
        redelivery = {"kafka_timestamp": datetime(2026, 2, 1), "longitude": -58.405}
        overrides = [
            {},
            redelivery,
            {"user_id": None},
            {"event_id": None},
            {"latitude": math.nan},
        ]
        overrides.append({"event_id": "away", "latitude": OUT_OF_TOWN[0]})
        dirty_rows = [row | override for row in rows[::7] for override in overrides]
        tables = {
            "bronze_events": dirty_rows + rows,
            "app_users": list(users),
            "barrios": STRIPS,
        }
        for name, table in tables.items():
            pq.write_table(
                make_arrow_table(table, TABLES[name]), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def test_finds_one_centre_per_event_cluster(run):
    rows = [
        make_ping("", day, 12, strip) for strip in range(10) for day in range(strip + 1)
    ]
    centres_df = run(
        learned.activity_centres, [*rows, make_ping("untimed", 0, 0, 9, event_ts=None)]
    )
    sizes = [*range(1, 10), 11]
    assert values(centres_df, "n_events", "longitude", "all_events") == [
        (size, pytest.approx(west + 0.005), 56)
        for size, west in zip(sizes, STRIP_WEST_LONGITUDES)
    ]


def test_users_with_the_same_activity_pattern_share_a_cluster(run):
    patterns = {
        "night": (0, 23),
        "morning": (0, 6),
        "noon": (0, 12),
        "dusk": (0, 21),
        "": (5, 17),
    }
    rows = [
        make_ping(name + suffix, day + 7 * week, hour, 0)
        for name, (day, hour) in patterns.items()
        for suffix in ("", " too")
        for week in range(10)
    ]
    rows += [make_ping("rare", day, 3, 0) for day in range(9)] + [
        make_ping("rare", 9, 3, 0, event_ts=None)
    ]
    clusters = dict(
        values(run(learned.user_habit_clusters, rows), "user_id", "cluster_no")
    )
    assert len(clusters) == 10 and {clusters[name] for name in patterns} == {
        1,
        2,
        3,
        4,
        5,
    }
    assert all(clusters[name] == clusters[f"{name} too"] for name in patterns)


def test_predicts_segments_of_held_out_and_unlabelled_users_from_habits(run):
    habits = {"Premium": (23, 0), "Estándar": (13, 4), "Básico": (7, 9)}
    signup_dates = [date(2024, 1, 1)] * 6 + [date(2025, 1, 1), None]
    rows = [make_ping("untimed", 0, 0, 0, event_ts=None, device_type=None)]
    users, expected = [], {}
    for segment, (hour, strip) in habits.items():
        for i, split in enumerate(["train"] * 6 + ["test", "test", "unlabelled"]):
            rows += [
                make_ping(f"{segment} {i}", day, hour, strip) for day in range(i + 1)
            ]
            expected[f"{segment} {i}"] = [split, segment]
        for i, day in enumerate(signup_dates):
            users.append(
                {"user_id": f"{segment} {i}", "segmento": segment, "fecha_alta": day}
            )

    predictions_df = run(learned.segment_prediction, rows, users)
    actual = {
        user_id: rest
        for user_id, *rest in values(predictions_df, "user_id", "split", "predicted")
    }
    assert actual.pop("untimed")[1] in habits and actual == expected


def test_next_barrio_uses_user_history_and_falls_back_to_popularity(run):
    offices = {"a": 1, "b": 1, "c": 2, "": 3}
    rows = [
        make_ping(user_id, day, hour, strip)
        for user_id, office in offices.items()
        for day in range(25, 31)
        for hour, strip in ((8, 0), (9, office))
    ]
    rows += [
        make_ping("new", 29, 8, 0),
        make_ping("new", 29, 9, 1),
        make_ping("c", 29, 0, 7, event_ts=None),
    ]
    transitions = values(
        run(learned.next_barrio_prediction, rows), "next_barrio", "predicted_barrio"
    )
    assert len(transitions) == 4 * 5 + 1 and all(
        actual == predicted for actual, predicted in transitions
    )


def test_forecast_captures_weekly_seasonality_and_ignores_holiday_outlier(run):
    def baseline_count(day: int, strip: int) -> int:
        return (strip + 1) * (4 if day % 7 >= 5 else 8)

    holiday = 24
    rows = [
        make_ping(f"u{i}", day, 12, strip)
        for day in range(35)
        for strip in (0, 1)
        for i in range(baseline_count(day, strip) * (3 if day == holiday else 1))
    ]
    rows += [
        make_ping("u0", 0, 0, 2, event_ts=datetime(1970, 1, 1)),
        make_ping("u0", 30, 0, 3),
    ]
    forecasts = values(
        run(learned.barrio_demand_forecast, rows), "barrio", "total_eventos", "forecast"
    )
    assert [barrio for barrio, *_ in forecasts] == sorted("012" * 7)
    assert [forecast for *_, forecast in forecasts] == pytest.approx(
        [actual for _, actual, _ in forecasts]
    )


def test_recommendations_rank_user_preference_above_popularity(run):
    preferences = {"many": (30, (0, 1, 2)), "few": (25, (5, 6, 7))}
    rows = [
        make_ping(f"{group} {i}", 0, strip, strip)
        for group, (size, strips) in preferences.items()
        for i in range(size)
        for strip in strips
    ]
    rows += [
        make_ping("", 0, 0, 5),
        make_ping("", 0, 1, 6),
        make_ping("", 25, 0, 9),
        make_ping("late", 25, 0, 5),
    ]
    rows += [make_ping("everywhere", 0, strip, strip) for strip in (0, 1, 2, 5, 6)]
    actual = values(run(learned.barrio_recommendations, rows))
    assert actual[0] == ("", 1, "7") and not {"9", "late"} & {
        value for row in actual for value in row
    }
    assert [row for row in actual if row[0] == "everywhere"] == [("everywhere", 1, "7")]
