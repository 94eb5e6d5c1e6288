"""Parse GeoJSON feature collections into rows, numbered in file order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    inline_outer,
    transform,
    when,
)

from geostrata import schemas
from geostrata.functions.documents import parse_json_object

# Features and geometries are first read as strings, so a malformed one does not affect the others.
_COLLECTION_SCHEMA = "struct<type: string, features: array<string>>"
_FEATURE_SCHEMA = "properties struct<nombre: string, comuna: string>, geometry string"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at ``path`` into one row with ``file_name`` and ``file_text``."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.selectExpr("_metadata.file_name", "value AS file_text")


def parse_collections(files_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and a ``features`` array, null unless the collection is complete."""
    collection = parse_json_object(col("file_text"), _COLLECTION_SCHEMA)
    features = transform(
        "features", lambda feature: from_json(feature, _FEATURE_SCHEMA)
    )
    return files_df.select("file_name", inline_outer(array(collection))).select(
        "file_name",
        when(col("type") == "FeatureCollection", features).alias("features"),
    )


def explode_features(collections_df: DataFrame) -> DataFrame:
    """Explode the collections into one row per feature.

    The columns are ``file_name``, ``feature_no``, ``nombre``, ``comuna`` and ``geometry``.
    """
    return collections_df.selectExpr(
        "file_name", "posexplode(features) AS (position, feature)"
    ).selectExpr(
        "file_name",
        "bigint(position) AS feature_no",
        "feature.properties.*",
        "feature.geometry",
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the features of one GeoJSON file.

    Raises ``ValueError`` unless ``path`` holds exactly one complete FeatureCollection, because an
    invalid map would leave every event unmatched.
    """
    collections_df = parse_collections(read_files(spark, path))
    if tuple(collections_df.agg(count("*"), count("features")).first()) != (1, 1):
        raise ValueError(
            f"{path} is not exactly one complete GeoJSON FeatureCollection"
        )
    return explode_features(collections_df).select(*schemas.FEATURE.names)
