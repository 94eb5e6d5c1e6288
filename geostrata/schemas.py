"""Explicit schemas for the inputs and the lake's core tables.

Schemas are never inferred: inference costs a pass over the data and lets one malformed file change
a type. Every timestamp is a ``timestamp_ntz`` in UTC, so results do not depend on the session time
zone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, all nullable."""
    field_types = {
        field.name: field.dataType for base in base_schemas for field in base
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def empty_dataframe(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in columns
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


TOPIC_POSITION = schema(kafka_partition=LONG, kafka_offset=LONG)
TOPIC_RECORD = schema(TOPIC_POSITION, kafka_timestamp=TIME, value=BinaryType())

MESSAGE = schema(
    event_id=TEXT,
    user_id=TEXT,
    timestamp=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    device_type=TEXT,
    app_version=TEXT,
)
EVENT = schema(MESSAGE, kafka_timestamp=TIME, event_ts=TIME)
EVENT_HOUR = schema(year=INT, month=INT, day=INT, hour=INT)
BRONZE = schema(TOPIC_POSITION, EVENT, EVENT_HOUR)

USER_ATTRIBUTES = schema(
    nombre=TEXT,
    edad=INT,
    rango_etario=TEXT,
    genero=TEXT,
    segmento=TEXT,
    fecha_alta=DATE,
    provincia=TEXT,
)
USER = schema(schema(user_id=TEXT), USER_ATTRIBUTES)
EXPORT_VERSION = schema(exported_at=TIME, export_id=LONG, line_no=LONG)
EXPORT_LINE = schema(EXPORT_VERSION, csv_line=TEXT)

FEATURE = schema(feature_no=LONG, nombre=TEXT, comuna=TEXT, geometry=TEXT)
GEOFENCE = schema(fence_id=LONG, nombre=TEXT, geometry=TEXT)
GEOJSON_FILE = schema(file_name=TEXT, file_text=TEXT)

CAMPAIGN_RULE = schema(
    rule_id=LONG,
    metrica=TEXT,
    objetivo=TEXT,
    franjas=ArrayType(TEXT),
    min_eventos=LONG,
    campana=TEXT,
    justificacion=TEXT,
)
CAMPAIGN_DELIVERY = schema(delivery_id=LONG, user_id=TEXT, rule_id=LONG, sent_at=TIME)
ERASURE_REQUEST = schema(request_id=LONG, user_id=TEXT, requested_at=TIME)

CALENDAR = schema(fecha=DATE, hora_del_dia=INT, dia_semana=TEXT)
SILVER = schema(EVENT, EVENT_HOUR, CALENDAR, USER_ATTRIBUTES, barrio=TEXT, comuna=TEXT)

METRICS_BY_BARRIO = schema(
    fecha=DATE, barrio=TEXT, comuna=TEXT, total_eventos=LONG, usuarios_unicos=LONG
)
HOURLY_ACTIVITY = schema(
    CALENDAR, barrio=TEXT, segmento=TEXT, rango_etario=TEXT, total_eventos=LONG
)
METRICS_BY_SEGMENT_HOUR = schema(
    segmento=TEXT, hora_del_dia=INT, barrio=TEXT, total_eventos=LONG
)
METRICS_BY_AGE_WEEKDAY = schema(
    rango_etario=TEXT, dia_semana=TEXT, barrio=TEXT, total_eventos=LONG
)
CAMPAIGN_RECOMMENDATIONS = schema(
    barrio=TEXT,
    segmento_objetivo=TEXT,
    franja_horaria=TEXT,
    campana_recomendada=TEXT,
    justificacion=TEXT,
)
