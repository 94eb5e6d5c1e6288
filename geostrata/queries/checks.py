"""Data quality checks and audits for the Kafka topic, lake layers and input GeoJSON files."""

from pyspark.sql import DataFrame, SparkSession

from geostrata.plans import bronze, gold, inspection, polygons, quality, topic_audit
from geostrata.queries.inputs import Inputs
from geostrata.session import materialize_as_table
from geostrata.sources.lake import Lake


def topic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print sample messages and return record count, missing offsets and bytes per partition."""
    records = Inputs(spark, data_dir).table("topic_records")
    topic_audit.show_payloads(records)
    return topic_audit.summarize_partitions(records)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed payload fields and JSON types, and whether each field is in the schema."""
    return topic_audit.profile_payload_fields(
        Inputs(spark, data_dir).table("topic_records")
    )


def topic_bronze_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per arrival date that are in the topic only, in bronze only, or in both."""
    inputs = Inputs(spark, data_dir)
    return topic_audit.reconcile(inputs.table("topic_records"), inputs.bronze())


def bronze_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent bronze events and the total row count."""
    return bronze.latest_events(Inputs(spark, data_dir).bronze())


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass or fail each stage between bronze and silver."""
    inputs = Inputs(spark, data_dir)
    return quality.compute_stage_funnel(inputs.bronze(), inputs.enrichment)


def app_version_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejects by arrival date, device type and app version to trace bad data sources."""
    return quality.count_rejects_by_sender(Inputs(spark, data_dir).bronze())


def event_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamp formats and counts of unparseable or future timestamps per app version."""
    return quality.audit_event_timestamps(Inputs(spark, data_dir).bronze())


def replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicates removed per event id: re-reads, resends and conflicting versions."""
    return quality.audit_duplicate_events(Inputs(spark, data_dir).bronze())


def unmatched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user ids that appear in events but are missing from the register."""
    inputs = Inputs(spark, data_dir)
    return quality.find_unmatched_users(inputs.events(), inputs.table("app_users"))


def barrio_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events inside one neighbourhood but assigned to an overlapping one listed earlier."""
    inputs = Inputs(spark, data_dir)
    return quality.find_map_conflicts(inputs.events(), inputs.areas)


def unlocated_nearest_barrio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlocated events with their nearest neighbourhood and the distance to it."""
    inputs = Inputs(spark, data_dir)
    return quality.find_nearest_barrio_for_unlocated(
        inputs.events_on_map(), inputs.table("barrios")
    )


def rejected_geo_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and locate out-of-bounds events with swapped coordinates or missing signs."""
    inputs = Inputs(spark, data_dir)
    return quality.recover_positions(inputs.bronze(), inputs.areas)


def silver_barrio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, print its schema and sample rows, and return event counts per neighbourhood."""
    return inspection.check_silver(Inputs(spark, data_dir).lake_with_silver())


def event_sample_by_barrio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten events per neighbourhood."""
    inputs = Inputs(spark, data_dir)
    sample = inspection.sample_by_barrio(inputs.events_on_map())
    enriched = inputs.users("nombre", "segmento").join(sample, spread_by=())
    return enriched.select(
        "event_id", "latitude", "longitude", "barrio", "comuna", "nombre", "segmento"
    )


def night_or_weekend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that are candidates for campaign rules based on event time alone."""
    events = Inputs(spark, data_dir).events_on_map("segmento", "rango_etario")
    return inspection.rule_candidates(events)


def gold_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, print sample rows, and return the row and column counts of each table."""
    events = Inputs(spark, data_dir).events_on_map("segmento", "rango_etario")
    lake = Lake.scratch(spark)
    gold.publish_gold(events, lake)
    return inspection.check_gold(lake)


def gold_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold and reconcile each activity table with silver event counts per neighbourhood."""
    events = Inputs(spark, data_dir).events_on_map("segmento", "rango_etario")
    silver = materialize_as_table(events)
    lake = Lake.scratch(spark)
    gold.publish_gold(silver, lake)
    return inspection.reconcile_gold(silver, lake)


def geojson_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature count, geometry types and names in each input GeoJSON file."""
    return polygons.profile_files(Inputs(spark, data_dir).table("geojson_files"))


def geojson_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features of all parseable GeoJSON files and return their counts and bounds."""
    files = Inputs(spark, data_dir).table("geojson_files")
    return polygons.describe_features(polygons.load_files(files, Lake.scratch(spark)))
