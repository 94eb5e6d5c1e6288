"""Queries that build and maintain the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from geostrata import schemas
from geostrata.operators.dedup import clean_events
from geostrata.operators.locate import AreaIndex
from geostrata.operators.validation import REJECTED_GEO, REJECTED_SCHEMA
from geostrata.plans import (
    bronze,
    erasure,
    gold,
    inspection,
    metrics,
    silver,
    silver_updates,
)
from geostrata.plans.hourly import run_hourly
from geostrata.plans.users import get_latest_users
from geostrata.queries.inputs import Inputs
from geostrata.sources.geojson import explode_features, parse_collections
from geostrata.sources.lake import Lake
from geostrata.sources.partitions import Partitions
from geostrata.sources.topic import decode
from geostrata.sources.user_csv import parse_exports

_TOPIC_POSITION_COLUMNS = schemas.TOPIC_POSITION.names


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Kafka records into bronze rows with partition and offset, without writing them."""
    return decode(Inputs(spark, data_dir).table("topic_records"))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic into an empty bronze table and return the stored rows."""
    table = Lake.scratch(spark).bronze
    bronze.ingest(Inputs(spark, data_dir).table("topic_records"), table)
    return table.read().drop(*_TOPIC_POSITION_COLUMNS)


def bronze_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze without exact duplicates and return hourly row counts before and after."""
    return bronze.compact(Inputs(spark, data_dir).bronze(), Lake.scratch(spark).bronze)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated events that feed silver, before enrichment."""
    return Inputs(spark, data_dir).events().select(*schemas.EVENT.names)


def point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map feature containing each event, distinguishing features that share a name."""
    located_df = Inputs(spark, data_dir).events_on_map()
    return located_df.select(
        "event_id", "latitude", "longitude", "feature_no", "barrio", "comuna"
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and its two quarantine tables from bronze and return the silver table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    silver.build_silver(inputs.bronze(), lake, inputs.enrichment)
    return lake.silver.read()


def silver_rejected_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze rows and return those missing a required field."""
    lake = Lake.scratch(spark)
    silver.quarantine(Inputs(spark, data_dir).bronze(), lake)
    return lake.quarantine(REJECTED_SCHEMA).read().drop(*_TOPIC_POSITION_COLUMNS)


def silver_rejected_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze rows and return those that are complete but outside the city."""
    lake = Lake.scratch(spark)
    silver.quarantine(Inputs(spark, data_dir).bronze(), lake)
    return lake.quarantine(REJECTED_GEO).read().drop(*_TOPIC_POSITION_COLUMNS)


def silver_date_range_scan(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2025-12-26",
    last_date: str = "2026-01-01",
) -> DataFrame:
    """Write silver and read the located events in a date range, using partition pruning."""
    silver_df = Inputs(spark, data_dir).lake_with_silver().silver.read()
    return silver.filter_located_between(silver_df, first_date, last_date).select(
        "event_id", "user_id", "event_ts", "fecha", "barrio", "comuna", "segmento"
    )


def silver_merge_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into an existing silver table and return each event with its outcome."""
    inputs = Inputs(spark, data_dir)
    incoming_df = decode(inputs.table("topic_records"))
    merged_df = silver_updates.merge_increment(
        incoming_df, inputs.lake_with_silver(), inputs.enrichment
    )
    return merged_df.select(
        "event_id",
        "outcome",
        "user_id",
        "kafka_timestamp",
        "event_ts",
        "fecha",
        "segmento",
        "barrio",
        "comuna",
    )


def silver_user_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the user exports to silver and return the events whose targeting columns changed."""
    inputs = Inputs(spark, data_dir)
    users = get_latest_users(
        parse_exports(inputs.table("user_csv_lines")).where("accepted")
    )
    changed_df = silver_updates.refresh_users(inputs.lake_with_silver().silver, users)
    return silver_updates.filter_retargeted_events(changed_df).select(
        "event_id", "user_id", "fecha", "barrio", "segmento", "rango_etario"
    )


def boundary_change_backfill(
    spark: SparkSession, data_dir: str, file_name: str = "barrios_revised.geojson"
) -> DataFrame:
    """Backfill stored events with revised neighbourhood boundaries and return those reassigned.

    If the file is missing or unreadable, the current boundaries apply and no event is reassigned.
    """
    inputs = Inputs(spark, data_dir)
    events = inputs.events_on_map().drop("feature_no", "hora_del_dia", "dia_semana")
    table = Lake.scratch(spark).table(
        "silver/located_events", events.schema, "fecha", "barrio"
    )
    table.replace(events)

    geojson_df = inputs.table("geojson_files").where(col("file_name") == file_name)
    collections_df = parse_collections(geojson_df)
    is_readable = not collections_df.where("features IS NOT NULL").isEmpty()
    area_index = (
        AreaIndex.build(explode_features(collections_df))
        if is_readable
        else inputs.areas
    )
    return silver_updates.relocate(table, area_index).selectExpr(
        "event_id",
        "fecha",
        "old.barrio AS old_barrio",
        "old.comuna AS old_comuna",
        "barrio AS new_barrio",
        "comuna AS new_comuna",
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from a stored silver table and return the union of the four gold tables."""
    lake = Inputs(spark, data_dir).lake_with_silver()
    gold.build_gold(lake)
    return gold.read_gold_snapshot(lake)


def gold_publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold from bronze, republish with the topic records added, and return the diff."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    gold.publish_gold(inputs.enrichment(clean_events(inputs.bronze())), lake)
    combined_df = inputs.bronze().unionByName(decode(inputs.table("topic_records")))
    changes = gold.publish_gold_with_diff(
        inputs.enrichment(clean_events(combined_df)), lake
    )
    inspection.show_busiest(lake)
    return changes


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, apply the erasure requests, and return the counts before and after."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.bronze.append(inputs.bronze())
    silver.build_silver(inputs.bronze(), lake, inputs.enrichment)
    gold.build_gold(lake)
    counts_before = erasure.snapshot_counts(lake)
    erasure.erase_users(inputs.table("erasure_requests"), lake, inputs.enrichment)
    return erasure.compare_count_snapshots(counts_before, erasure.snapshot_counts(lake))


def metrics_by_barrio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return event and distinct user counts per day and neighbourhood."""
    table = Lake.scratch(spark).gold("metrics_by_barrio")
    table.replace(metrics.aggregate_by_barrio(Inputs(spark, data_dir).events_on_map()))
    return table.read()


def metrics_by_segment_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return event counts per segment, hour of day and neighbourhood."""
    table = Lake.scratch(spark).gold("metrics_by_segment_hour")
    table.replace(
        metrics.aggregate_by_segment_hour(
            Inputs(spark, data_dir).events_on_map("segmento")
        )
    )
    return table.read()


def metrics_by_age_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return event counts per age band, weekday and neighbourhood."""
    table = Lake.scratch(spark).gold("metrics_by_age_weekday")
    table.replace(
        metrics.aggregate_by_age_weekday(
            Inputs(spark, data_dir).events_on_map("rango_etario")
        )
    )
    return table.read()


def gold_refresh_touched_dates(
    spark: SparkSession, data_dir: str, new_since: str = "2026-01-04 00:00:00"
) -> DataFrame:
    """Write daily metrics as of a cutoff, then refresh only the dates affected by new events."""
    lake = Lake.scratch(spark)
    located_df = metrics.filter_located(Inputs(spark, data_dir).events_on_map()).select(
        "fecha", "barrio", "comuna", "user_id", "kafka_timestamp"
    )
    events = lake.publish("silver/located_events", located_df, "fecha")
    is_new = col("kafka_timestamp") >= lit(new_since).cast("timestamp_ntz")
    table = lake.gold("metrics_by_barrio")
    table.replace(metrics.aggregate_by_barrio(events.where(~is_new)))

    affected_partitions = Partitions.of(events.where(is_new), table.partition_by)
    gold.refresh_barrio_days(table, events, affected_partitions)
    return table.read().withColumn("refreshed", expr(affected_partitions.condition()))


def hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on top of the existing bronze events and return the daily metrics."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.bronze.append(inputs.bronze())
    run_hourly(inputs.table("topic_records"), lake, inputs.enrichment)
    return lake.gold("metrics_by_barrio").read()
