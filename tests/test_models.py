"""Tests that the models outperform their baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr
from samples import (
    BARRIOS,
    EAST,
    IN_EAST,
    IN_WEST,
    USERS,
    WEST,
    make_event,
    make_dataframe,
    values,
)
from support import connect_duckdb, data_dir

from geostrata import schemas
from geostrata.models import (
    centres,
    demand,
    next_barrio,
    recommendations,
    segments,
    spoofing,
)
from geostrata.queries import learned
from geostrata.queries.inputs import Inputs
from geostrata.queries.statements import with_shared_views
from geostrata.session import materialize

METRES_PER_DEGREE = np.array([111_200, 91_500])


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir("sf0.1"))


@pytest.fixture(scope="module")
def events(inputs):
    return materialize(inputs.events_on_map())


@pytest.fixture(scope="module")
def exact(inputs):
    with connect_duckdb(inputs.data_dir) as connection:
        connection.execute(
            f"CREATE TABLE pings AS {with_shared_views('FROM barrio_steps')}"
        )
        yield lambda sql: connection.sql(with_shared_views(sql)).fetchall()


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_activity_centres_match_cluster_means_and_beat_grid_baseline(
    spark, inputs, exact
):
    centre_rows = values(learned.activity_centres(spark, inputs.data_dir))
    coords = np.array(exact("SELECT latitude, longitude FROM events"))
    points = coords * METRES_PER_DEGREE
    centroids = np.array([row[1:3] for row in centre_rows]) * METRES_PER_DEGREE
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)

    assert [(centre_id, n, total) for centre_id, _, _, n, total in centre_rows] == [
        (i + 1, (labels == i).sum(), len(points)) for i in range(12)
    ]
    for i, centroid in enumerate(centroids):
        assert np.linalg.norm(points[labels == i].mean(axis=0) - centroid) <= 200
    grid_labels = np.minimum(
        (coords - [-34.7, -58.53]) // [0.17 / 3, 0.18 / 4], [2, 3]
    ) @ [4, 1]
    assert squared_distances.min(axis=1).sum() < compute_inertia(points, grid_labels)


@pytest.mark.parametrize("positions", [1, 5, 40])
def test_near_duplicate_points_yield_max_distinct_centres(spark, positions):
    rows = [(-34.6 + n % 7 * 1e-6, -58.4 + n // 7 * 1e-6) for n in range(positions)] * 3
    centres_df = centres.find_activity_centres(
        make_dataframe(spark, rows, "latitude double, longitude double")
    )
    assert (
        len(set(values(centres_df, "latitude", "longitude")))
        == centres_df.count()
        == min(positions, 12)
    )
    assert min(values(centres_df, "n_events")) >= (3,)


def test_habit_clusters_meet_explained_variance_threshold(spark, inputs, exact):
    actual = values(learned.user_habit_clusters(spark, inputs.data_dir))
    expected = exact("""
        SELECT user_id, avg((hora_del_dia NOT BETWEEN 6 AND 21)::INT),
            avg((hora_del_dia // 6 = 1)::INT), avg((hora_del_dia // 6 = 2)::INT),
            avg((hora_del_dia BETWEEN 18 AND 21)::INT), avg((isodow(fecha) >= 6)::INT)
        FROM events GROUP BY user_id HAVING count(event_ts) >= 10 ORDER BY user_id
    """)
    features = np.array([row[1:6] for row in actual])
    labels = np.array([row[6] for row in actual])
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert features == pytest.approx(np.array([row[1:] for row in expected]))
    assert set(labels) == {1, 2, 3, 4, 5}
    assert compute_inertia(features, labels) <= 0.6 * compute_inertia(
        features, 0 * labels
    )


def test_segment_model_beats_baseline_without_label_leakage(inputs, events, tmp_path):
    users_df = inputs.table("app_users")
    result = segments.predict_segments(
        events, users_df, str(tmp_path / "a"), "2025-01-01"
    )
    test_rows = values(
        result.predictions.where("split = 'test'"), "segmento", "predicted"
    )
    assert result.model == pytest.approx(
        np.mean([label == prediction for label, prediction in test_rows])
    )
    assert result.cases > 1000 and result.model > result.baseline + 0.05

    masked_label = expr("if(fecha_alta < '2025-01-01', segmento, 'Básico')")
    masked_users_df = users_df.withColumn("segmento", masked_label)
    masked_result = segments.predict_segments(
        events, masked_users_df, str(tmp_path / "b"), "2025-01-01"
    )
    saved_model_predictions_df = segments.score(
        segments.build_user_features(events), str(tmp_path / "a")
    )
    prediction_cols = ("user_id", "predicted")
    assert values(masked_result.predictions, *prediction_cols) == values(
        saved_model_predictions_df, *prediction_cols
    )


@pytest.mark.parametrize(
    ("train_before", "guess"), [("2020-01-01", None), ("2025-01-01", "Premium")]
)
def test_segment_model_handles_zero_or_one_training_user(
    spark, tmp_path, train_before, guess
):
    rows = [
        make_event("a"),
        make_event("b", "stranger", event_ts=None, device_type=None),
        make_event("c", "both"),
    ]
    events_df = make_dataframe(spark, rows, schemas.EVENT)
    users_df = make_dataframe(spark, USERS, schemas.USER)
    result = segments.predict_segments(
        events_df, users_df, str(tmp_path / "model"), train_before
    )
    assert values(result.predictions, "predicted") == [(guess,)] * 3


def test_next_barrio_beats_most_frequent_destination_baseline(inputs, events, exact):
    result = next_barrio.predict_next_barrio(
        events, inputs.table("barrios"), "2025-12-29"
    )
    predictions = values(result.predictions)
    transitions_sql = "FROM pings WHERE previous_barrio != barrio"
    test_transitions = exact(f"""
        SELECT previous_event_id, user_id, previous_barrio, barrio {transitions_sql}
        AND previous_ts >= '2025-12-29'
    """)
    top_destinations = exact(f"""
        SELECT DISTINCT ON (previous_barrio) previous_barrio, barrio {transitions_sql}
        AND event_ts < '2025-12-29' GROUP BY previous_barrio, barrio ORDER BY count(*) DESC, barrio
    """)
    assert [row[:4] for row in predictions] == sorted(test_transitions)
    assert all(row[4] not in (None, row[2]) for row in predictions)
    assert result.baseline == pytest.approx(
        np.mean([row[2:4] in top_destinations for row in predictions])
    )
    assert np.mean([row[3] == row[4] for row in predictions]) > result.baseline + 0.1


def test_next_barrio_predicts_without_training_data(spark, enrich):
    rows = [
        make_event("a", where=IN_WEST),
        make_event("b", at="2025-12-02 12:00", where=IN_EAST),
    ]
    events_df = enrich(make_dataframe(spark, rows, schemas.EVENT))
    barrios_df = make_dataframe(spark, BARRIOS, schemas.FEATURE)
    result = next_barrio.predict_next_barrio(events_df, barrios_df, "2025-01-01")
    (prediction,) = result.predictions.collect()
    assert (prediction.barrio, prediction.next_barrio) == (WEST, EAST)
    assert prediction.predicted_barrio in {EAST, "Sin forma"}


def test_forecast_beats_seasonal_naive_baseline_without_leakage(events, exact):
    start_date = date(2025, 12, 29)
    predictions = values(demand.forecast_week(events, start_date).predictions)
    counts = Counter(exact("SELECT barrio, fecha FROM pings"))
    barrios = sorted({barrio for barrio, day in counts if day < start_date})
    days = [start_date + timedelta(days=offset) for offset in range(7)]
    assert [row[:4] for row in predictions] == [
        (barrio, day, counts[barrio, day], counts[barrio, day - timedelta(days=7)])
        for barrio in barrios
        for day in days
    ]
    actuals, last_week, forecast = np.array([row[2:] for row in predictions]).T
    assert (
        forecast.min() >= 0
        and abs(forecast - actuals).sum() < 0.9 * abs(last_week - actuals).sum()
    )

    train_only_forecast_df = demand.forecast_week(
        events.where(col("fecha") < start_date), start_date
    ).predictions
    assert [row[4] for row in values(train_only_forecast_df)] == pytest.approx(forecast)


def test_forecast_uses_older_history_but_ignores_outlier_dates(silver_of):
    history_timestamps = [
        datetime(2025, 10, 1) + timedelta(days=offset) for offset in range(56)
    ] * 5
    timestamps = history_timestamps + [datetime(1970, 1, 1)] * 400
    events_df = silver_of(
        [make_event(str(i), at=timestamp) for i, timestamp in enumerate(timestamps)]
    )
    forecast_df = demand.forecast_week(events_df, date(2025, 12, 29)).predictions
    assert [value for (value,) in values(forecast_df, "forecast")] == pytest.approx(
        [5] * 7
    )


def test_recommendations_exclude_visited_barrios_and_meet_popularity_baseline(
    events, exact
):
    visited = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(list)
    visits = exact(
        "SELECT user_id, barrio, min(fecha) < '2025-12-22' FROM pings GROUP BY ALL"
    )
    for user, barrio, is_train in visits:
        (visited if is_train else held_out)[user].add(barrio)
    result = recommendations.recommend_barrios(events, "2025-12-22")
    for user, rank, barrio in values(result.predictions):
        recommended[user].append(barrio)
        assert rank == len(recommended[user])

    catalogue = set().union(*visited.values())
    assert set(recommended) <= set(visited)
    for user, seen in visited.items():
        assert len(set(recommended[user]) & (catalogue - seen)) == min(
            3, len(catalogue - seen)
        )
    test_users = held_out.keys() & visited.keys()
    hits = [bool(held_out[user] & set(recommended[user])) for user in test_users]
    assert result.model == pytest.approx(np.mean(hits))
    assert result.cases > 1000 and result.model >= result.baseline


def test_synthetic_spoofed_accounts_are_flagged_with_expected_signal(spark):
    rng = random.Random(1)
    start = datetime(2025, 12, 1)
    rows = []

    def add_event(user, minutes, base_location=IN_WEST, jitter=0.001, **fields):
        location = tuple(
            coord + rng.uniform(-jitter, jitter) for coord in base_location
        )
        timestamp = start + timedelta(minutes=minutes)
        rows.append(make_event(str(len(rows)), user, timestamp, location, **fields))

    for step in range(120):
        add_event("robot", 300 * step)
        add_event("parked", rng.uniform(0, 40_000), jitter=0)
        add_event(
            "shared", step // 3 * 1000 + step % 3 / 60, (IN_WEST, IN_EAST)[step % 2]
        )
        for user_index in range(10):
            add_event(f"person {user_index + step % 3 * 10}", rng.uniform(0, 40_000))

    flagged_df = spoofing.score_accounts(
        make_dataframe(spark, rows, schemas.EVENT)
    ).where("suspicious")
    assert values(flagged_df, "user_id", "main_signal") == [
        ("parked", "frozen_rate"),
        ("robot", "regularity"),
        ("shared", "jump_rate"),
    ]


def test_shared_guest_account_is_flagged_and_overall_flag_rate_is_low(spark, inputs):
    scores_df = learned.spoofed_account_scores(spark, inputs.data_dir)
    flags_by_user = dict(values(scores_df, "user_id", "suspicious"))
    assert flags_by_user["USR_00001"] and sum(flags_by_user.values()) < 0.03 * len(
        flags_by_user
    )
