"""Read event records from a Kafka topic and decode their JSON messages.

The two readers require Spark's Kafka connector on the classpath. The other functions work on any
batch or streaming DataFrame of topic records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    lit,
    regexp_replace,
    struct,
    when,
)

from geostrata import schemas
from geostrata.functions.binding import let
from geostrata.functions.documents import json_number, parse_json_object, decode_utf8
from geostrata.functions.temporal import (
    event_hour_columns,
    from_instant,
    parse_iso_timestamp,
)
from geostrata.session import get_shuffle_partitions

_NUMERIC_FIELDS = [
    field.name for field in schemas.MESSAGE if field.dataType == schemas.DOUBLE
]
_STRING_FIELDS = [name for name in schemas.MESSAGE.names if name not in _NUMERIC_FIELDS]

_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_NUMBER_IN_STRING_FIELD = (
    rf'("(?:{"|".join(_STRING_FIELDS)})"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])'
)


def read_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Read all records currently in the topic as one bounded batch."""
    options = _build_kafka_options(spark, servers, topic) | options
    return from_kafka(spark.read.format("kafka").options(**options).load())


def stream_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Read the topic as a stream. Use ``maxOffsetsPerTrigger`` to limit the micro-batch size."""
    options = _build_kafka_options(spark, servers, topic) | options
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def _build_kafka_options(
    spark: SparkSession, servers: str, topic: str
) -> dict[str, str]:
    """Build source options that split the few, skewed topic partitions across tasks by size."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "minPartitions": str(get_shuffle_partitions(spark)),
    }


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    return kafka_df.select(
        col("partition").cast("long").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        from_instant("timestamp").alias("kafka_timestamp"),
        "value",
    )


def decode(records: DataFrame) -> DataFrame:
    """Decode each record into one bronze row, keeping its partition and offset.

    Malformed messages never fail the job: anything other than a single UTF-8 JSON object yields
    null fields. A coordinate that is not a JSON number becomes null without affecting other
    fields, as does ``event_ts`` if ``timestamp`` is not valid ISO-8601.
    """
    # Use a generator so each message is parsed once, however many filters reference its fields.
    parsed_df = records.select(
        "*", inline_outer(array(_parse_message(decode_utf8("value"))))
    )
    numeric_columns = {name: json_number(col(name)) for name in _NUMERIC_FIELDS}
    return (
        parsed_df.withColumns(
            numeric_columns | {"event_ts": parse_iso_timestamp("timestamp")}
        )
        .withColumns(event_hour_columns())
        .select(*schemas.BRONZE.names)
    )


def _parse_message(text: Column) -> Column:
    """Parse the declared fields. Coordinates are variants to distinguish NaN from "NaN"."""

    def parse(message: Column, strings: list[str], numbers: list[str]) -> Column:
        fields = [f"`{name}`: string" for name in strings] + [
            f"{name}: variant" for name in numbers
        ]
        return parse_json_object(message, f"struct<{', '.join(fields)}>")

    def parse_with_fallback(message: Column) -> Column:
        # A variant cannot hold an object with duplicate keys; that must not null the other fields.
        def parse_numbers_separately(strings: Column) -> Column:
            numbers = (
                parse(message, [], [name])[name].alias(name) for name in _NUMERIC_FIELDS
            )
            all_fields = struct(
                *(strings[name].alias(name) for name in _STRING_FIELDS), *numbers
            )
            return when(strings.isNotNull(), all_fields)

        parsed = parse(message, _STRING_FIELDS, _NUMERIC_FIELDS)
        return coalesce(
            parsed, let(parse(message, _STRING_FIELDS, []), parse_numbers_separately)
        )

    # Quote bare numbers in string fields first, or Spark would convert 4.10 to "4.1".
    return let(
        regexp_replace(text, _NUMBER_IN_STRING_FIELD, '$1"$2"'), parse_with_fallback
    )


def as_bronze(events: DataFrame) -> DataFrame:
    """Convert already decoded events to bronze rows with a null Kafka partition and offset."""
    null_position = dict.fromkeys(schemas.TOPIC_POSITION.names, lit(None).cast("long"))
    return events.withColumns(null_position | event_hour_columns()).select(
        *schemas.BRONZE.names
    )
