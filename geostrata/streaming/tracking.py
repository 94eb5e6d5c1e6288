"""Streaming upserts into per-user tables: last known positions and campaign triggers.

Both jobs keep the maximum or minimum row per key. The target table is the only state, and the
upserts are idempotent and independent of row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from geostrata.operators.locate import AreaIndex
from geostrata.operators.ranking import max_row_per_key, min_row_per_key
from geostrata.operators.validation import CITY_VALIDATOR, EventValidator
from geostrata.plans.campaigns import STANDING_RULES, Rule, match_rules
from geostrata.plans.silver import Enrichment
from geostrata.schemas import DATE, DOUBLE, INT, TEXT, TIME, schema
from geostrata.sources.lake import Lake
from geostrata.sources.partitions import hash_bucket
from geostrata.sources.table import Table
from geostrata.streaming.runner import for_each_batch

_PING_COLUMNS = ("event_ts", "event_id", "latitude", "longitude")


def positions_table(lake: Lake) -> Table:
    """Return the table of each user's last known position and neighbourhood."""
    table_schema = schema(
        user_id=TEXT,
        event_id=TEXT,
        event_ts=TIME,
        latitude=DOUBLE,
        longitude=DOUBLE,
        barrio=TEXT,
        bucket=INT,
    )
    return lake.table("live/last_positions", table_schema, "bucket")


def track_positions(
    events: DataFrame,
    lake: Lake,
    areas: AreaIndex,
    buckets: int = 16,
    validation: EventValidator = CITY_VALIDATOR,
) -> DataStreamWriter:
    """Upsert each user's latest position. ``buckets`` must not change once the table exists.

    Events timestamped after their own arrival are ignored; otherwise a clock running ahead would
    block further updates for that user.
    """

    def get_latest_per_user(df: DataFrame, *extra_columns: str) -> DataFrame:
        latest_df = max_row_per_key(df, ["user_id"], [*_PING_COLUMNS, *extra_columns])
        return latest_df.withColumn("bucket", hash_bucket("user_id", buckets))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = areas.locate(get_latest_per_user(batch_df))
        positions_table(lake).upsert(
            updates_df, lambda df: get_latest_per_user(df, "barrio")
        )

    valid_df = validation.accepted(events).where("event_ts <= kafka_timestamp")
    pings_df = valid_df.select("user_id", *_PING_COLUMNS)
    return for_each_batch(pings_df, upsert_batch, lake.checkpoint("track_positions"))


def triggers_table(lake: Lake) -> Table:
    """Return the table holding the earliest event per user, campaign rule and day."""
    table_schema = schema(
        user_id=TEXT,
        segmento_objetivo=TEXT,
        fecha=DATE,
        triggered_at=TIME,
        event_id=TEXT,
        barrio=TEXT,
    )
    return lake.table("live/campaign_triggers", table_schema, "fecha")


def fire_triggers(
    events: DataFrame,
    lake: Lake,
    enrich: Enrichment,
    rules: Sequence[Rule] = STANDING_RULES,
    validation: EventValidator = CITY_VALIDATOR,
) -> DataStreamWriter:
    """Fire each of ``rules`` at most once per user and day.

    A late-arriving event with an earlier event time replaces the stored trigger.
    """

    def get_earliest_triggers(df: DataFrame) -> DataFrame:
        key_columns = ["user_id", "segmento_objetivo", "fecha"]
        return min_row_per_key(df, key_columns, ["triggered_at", "event_id", "barrio"])

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        matches_df = match_rules(enrich(batch_df), rules).withColumnRenamed(
            "event_ts", "triggered_at"
        )
        triggers_table(lake).upsert(
            get_earliest_triggers(matches_df), get_earliest_triggers
        )

    pings_df = validation.accepted(events).select("user_id", *_PING_COLUMNS)
    return for_each_batch(pings_df, upsert_batch, lake.checkpoint("fire_triggers"))
