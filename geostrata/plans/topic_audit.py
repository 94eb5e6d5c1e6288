"""Kafka topic audits: partition statistics, payload profiling and reconciliation with bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    map_entries,
    struct,
    transform,
)

from geostrata import schemas
from geostrata.functions.documents import json_type, parse_json_object, decode_utf8
from geostrata.functions.temporal import calendar_date
from geostrata.sources.topic import decode


def show_payloads(records: DataFrame, count: int = 5) -> None:
    """Print a few raw messages."""
    records.select(make_valid_utf8("value").alias("payload")).show(count, truncate=300)


def summarize_partitions(records: DataFrame) -> DataFrame:
    """Return record count, offset range, offset gaps, empty messages and bytes per partition."""
    payload_size = coalesce(length("value"), lit(0))
    totals = records.groupBy("kafka_partition").agg(
        F.count("*").alias("records"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        count_if(payload_size == 0).alias("empty_values"),
        F.sum(payload_size).alias("payload_bytes"),
        F.min("kafka_timestamp").alias("first_arrival"),
        F.max("kafka_timestamp").alias("last_arrival"),
    )
    return totals.join(_count_offset_runs(records), "kafka_partition").selectExpr(
        "kafka_partition",
        "records",
        "first_offset",
        "last_offset",
        "last_offset - first_offset + 1 - records AS missing_offsets",
        "runs - 1 AS gaps",
        "empty_values",
        "payload_bytes",
        "first_arrival",
        "last_arrival",
    )


def _count_offset_runs(records: DataFrame) -> DataFrame:
    """Count the ``runs`` of consecutive offsets per partition without sorting.

    Offsets are packed into a bitmap, 32 per word, and a run starts at each set bit whose preceding
    bit is clear. A word's last offset also sets a carry bit (bit 0) in the next word, so runs can
    span word boundaries.
    """
    bitmap_expr = """
        inline(array(
            struct(word, shiftleft(2L, bit) AS bits),
            if(bit = 31, struct(word + 1 AS word, 1L AS bits), NULL)))
    """
    return (
        records.selectExpr(
            "kafka_partition",
            "shiftright(kafka_offset, 5) AS word",
            "int(kafka_offset & 31) AS bit",
        )
        .selectExpr("kafka_partition", bitmap_expr)
        .where("word IS NOT NULL")
        .groupBy("kafka_partition", "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("kafka_partition")
        .agg(expr("sum(bit_count(shiftright(bits, 1) & ~bits)) AS runs"))
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Profile top-level payload fields by JSON type, flagging those in the bronze schema."""
    fields = parse_json_object(decode_utf8("value"), "map<string, variant>")
    field_types = transform(
        map_entries(fields),
        lambda field: struct(
            field["key"].alias("field_name"),
            json_type(field["value"]).alias("json_type"),
        ),
    )
    return (
        records.select("kafka_timestamp", inline(array_distinct(field_types)))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(schemas.MESSAGE.names))
    )


def reconcile(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count messages per arrival date that are in the topic only, in bronze only, or in both.

    Messages are keyed by ``event_id`` and arrival time, so a resend counts as a separate message.
    """
    message_key = ("event_id", "kafka_timestamp")
    combined = (
        decode(records)
        .selectExpr(*message_key, "true AS in_topic")
        .unionByName(bronze.selectExpr(*message_key, "false AS in_topic"))
    )
    return (
        combined.where("event_id IS NOT NULL")
        .groupBy(*message_key)
        .agg(
            expr("bool_or(in_topic) AS in_topic"),
            expr("bool_or(NOT in_topic) AS in_bronze"),
        )
        .groupBy(calendar_date("kafka_timestamp").alias("arrival_date"))
        .agg(
            expr("count_if(in_topic AND in_bronze) AS in_both"),
            expr("count_if(NOT in_bronze) AS topic_only"),
            expr("count_if(NOT in_topic) AS bronze_only"),
        )
    )
