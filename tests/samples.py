"""Builders for small test inputs. All users, locations and messages are synthetic."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geostrata import schemas
from geostrata.sources.topic import as_bronze


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in schema order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list, schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from dicts or from tuples in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = (tuple(row) for row in df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def ring(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multi_polygon(*polygons: list) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def feature_collection(rows: list[tuple]) -> str:
    """Serialise polygon table rows as a GeoJSON FeatureCollection."""
    features = [
        {
            "properties": {"nombre": name, "comuna": comuna},
            "geometry": geom and json.loads(geom),
        }
        for _, name, comuna, geom in rows
    ]
    return json.dumps({"features": features, "type": "FeatureCollection"}, indent=1)


WEST, EAST = "Oeste", "Ñandú/Sur, d'Este"
BARRIOS = [
    (0, WEST, "01", polygon(ring(-58.5, -34.65, -58.45, -34.6))),
    (1, EAST, None, polygon(ring(-58.45, -34.65, -58.4, -34.6))),
    (2, None, "3", polygon(ring(-58.39, -34.65, -58.37, -34.6))),
    (3, "Sin forma", "4", None),
]
IN_WEST = (-34.62, -58.47)
IN_EAST = (-34.62, -58.42)
ON_BORDER = (-34.62, -58.45)
IN_UNNAMED = (-34.62, -58.38)
IN_RIVER = (-34.55, -58.47)
OUT_OF_TOWN = (-31.4, -64.2)

USERS = [
    (
        "premium",
        "Ana, de Prueba",
        40,
        "Adulto",
        "Femenino",
        "Premium",
        date(2024, 1, 5),
        "Norte",
    ),
    (
        "young",
        "Beto de Prueba",
        22,
        "Joven",
        "Masculino",
        "Básico",
        date(2025, 3, 9),
        "Sur",
    ),
    ("both", "Cris de Prueba", 30, "Joven", None, "Premium", None, None),
    ("nameless", None, None, None, None, "premium", None, None),
]


def december_time(time_of_day: str, day: int = 1) -> datetime:
    """Return a datetime in December 2025. Day 1 is a Monday."""
    return datetime.fromisoformat(f"2025-12-{day:02} {time_of_day}")


def make_event(
    event_id,
    user_id="premium",
    at="2025-12-01 12:00",
    where=IN_WEST,
    lag=1.0,
    **overrides,
):
    """Build an ingested event row.

    The event time is ``at`` (a Monday by default) and the Kafka timestamp is ``lag`` seconds later.
    """
    event_time = datetime.fromisoformat(at) if isinstance(at, str) else at
    return {
        "event_id": event_id,
        "user_id": user_id,
        "timestamp": event_time.isoformat() + "Z",
        "latitude": where[0],
        "longitude": where[1],
        "device_type": "iOS",
        "app_version": "1.0",
        "kafka_timestamp": event_time + timedelta(seconds=lag),
        "event_ts": event_time,
    } | overrides


def make_bronze_dataframe(spark: SparkSession, events: list[dict]) -> DataFrame:
    return as_bronze(make_dataframe(spark, events, schemas.EVENT))


def to_topic_records(events: list[dict], first_offset: int = 0) -> list[tuple]:
    """Build the Kafka topic records that produce ``events`` when ingested."""
    messages = ({name: row[name] for name in schemas.MESSAGE.names} for row in events)
    return [
        (0, first_offset + index, row["kafka_timestamp"], json.dumps(message).encode())
        for index, (row, message) in enumerate(zip(events, messages))
    ]
