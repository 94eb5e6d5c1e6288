"""Sliced sequence operators match a single sort per user, regardless of slice boundaries."""

import random
from datetime import datetime, timedelta
from itertools import groupby
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from samples import make_dataframe, values
from support import settings

from geostrata.operators import sequences
from geostrata.operators.sequences import stays, with_previous_event

PING_SCHEMA = "user_id string, event_ts timestamp_ntz, event_id string, place string"
SESSION_GAP = timedelta(minutes=30)


@pytest.fixture(scope="module")
def pings():
    """Pings with tied and pre-1970 timestamps, and gaps at, just over and far over the session gap."""
    rng, rows = random.Random(11), []
    gaps = [
        timedelta(0),
        timedelta(seconds=7),
        SESSION_GAP,
        SESSION_GAP + timedelta(microseconds=1),
        99 * SESSION_GAP,
    ]
    for user_id, count in {"shared": 300, "": 40, "once": 1}.items():
        event_ts = datetime(1969, 12, 31, 22)
        for _ in range(count):
            event_ts += rng.choices(gaps, [3, 6, 3, 1, 0.3])[0]
            rows.append((user_id, event_ts, f"{rng.random()}", rng.choice("aaaab")))
    return sorted(rows)


def create_pings_with_null_timestamp(spark, pings):
    return make_dataframe(
        spark, [*pings[::-1], ("shared", None, "untimed", "a")], PING_SCHEMA
    )


@pytest.mark.parametrize("slices", [None, 32, 400])
def test_pairs_each_event_with_previous_event(spark, pings, slices):
    expected = []
    for _, user_pings in groupby(pings, key=lambda ping: ping[0]):
        previous = None
        for _, event_ts, event_id, _ in user_pings:
            gap = previous and (event_ts - previous[1]).total_seconds()
            expected.append((event_id, previous and previous[0], gap))
            previous = event_id, event_ts
    paired_df = with_previous_event(
        create_pings_with_null_timestamp(spark, pings), "place", slices=slices
    )
    assert values(paired_df, "event_id", "previous.event_id", "gap_seconds") == sorted(
        expected
    )


@pytest.mark.parametrize("slices", [None, 32, 400])
def test_stays_are_numbered_across_slices(spark, pings, slices):
    expected = []
    for user_id, user_pings in groupby(pings, key=lambda ping: ping[0]):
        user_stays = []
        for _, event_ts, _, place in user_pings:
            if (
                not user_stays
                or user_stays[-1][0] != place
                or event_ts - user_stays[-1][1][-1] > SESSION_GAP
            ):
                user_stays.append((place, []))
            user_stays[-1][1].append(event_ts)
        for stay_no, (place, timestamps) in enumerate(user_stays, 1):
            expected.append(
                (
                    user_id,
                    stay_no,
                    place,
                    timestamps[0],
                    timestamps[-1],
                    len(timestamps),
                )
            )
    stays_df = stays(
        create_pings_with_null_timestamp(spark, pings),
        "place",
        SESSION_GAP.total_seconds(),
        slices,
    )
    assert values(stays_df) == expected


@pytest.mark.parametrize("tasks", [32, 320])
def test_skewed_key_is_balanced_with_two_extra_rows_per_task(
    spark, no_broadcast, monkeypatch, tasks
):
    events_df = spark.range(40_000).selectExpr(
        "'shared' AS user_id",
        "timestamp_ntz '1970-01-01' AS event_ts",
        "string(id) AS event_id",
    )
    lent_events_spy = Mock(wraps=sequences.lent_events)
    monkeypatch.setattr(sequences, "lent_events", lent_events_spy)
    fixed_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(tasks),
    }
    with settings(spark, fixed_partition_conf):
        by_partition = with_previous_event(events_df).groupBy(spark_partition_id())
        pair_counts = [
            count for _, count in by_partition.agg(F.count("previous")).collect()
        ]
    assert sum(pair_counts) == 40_000 - 1 and max(pair_counts) < 2 * 40_000 / tasks
    assert lent_events_spy(*lent_events_spy.call_args.args).count() == 2 * (tasks - 1)
