"""Profile incoming GeoJSON files and load them into a polygon table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from geostrata.functions.geometry import extract_polygons, parse_geometry
from geostrata.sources.geojson import explode_features, parse_collections
from geostrata.sources.lake import Lake

log = logging.getLogger(__name__)


def profile_files(files: DataFrame) -> DataFrame:
    """Report each file's readability, feature count, geometry types and sorted feature names."""
    types_expr = (
        "transform(features, feature -> get_json_object(feature.geometry, '$.type'))"
    )
    return parse_collections(files).selectExpr(
        "file_name",
        "features IS NOT NULL AS readable",
        "bigint(array_size(features)) AS n_features",
        f"sort_array(array_distinct(array_compact({types_expr}))) AS geometry_types",
        "sort_array(array_compact(features.properties.nombre)) AS names",
    )


def load_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Store every feature with its full rings in ``members``, and return the stored table.

    One file's rows can be passed directly to ``AreaIndex.build``. Unreadable files do not fail
    the job; they are listed in ``polygons/unreadable_files``.
    """
    collections = parse_collections(files)
    unreadable = collections.where("features IS NULL").select("file_name")
    unreadable_table = lake.table("polygons/unreadable_files", unreadable.schema)
    if unreadable_count := unreadable_table.replace(unreadable)["rows"]:
        log.warning(
            "%d polygon files are unreadable; see %s",
            unreadable_count,
            unreadable_table.path,
        )

    features = (
        explode_features(collections)
        .withColumn("parsed", parse_geometry("geometry"))
        .withColumns(
            {"geometry_type": col("parsed.type"), "members": extract_polygons("parsed")}
        )
    )
    return lake.publish("polygons/features", features.drop("parsed"))


def describe_features(features: DataFrame) -> DataFrame:
    """Compute the polygon, hole and edge counts and the bounding box of each loaded feature."""
    longitudes = "transform(flatten(flatten(members)), p -> p[0])"
    latitudes = "transform(flatten(flatten(members)), p -> p[1])"
    return features.selectExpr(
        "file_name",
        "feature_no",
        "nombre",
        "comuna",
        "geometry_type",
        "size(members) AS n_polygons",
        "aggregate(members, 0, (n, rings) -> n + greatest(size(rings) - 1, 0)) AS n_holes",
        "aggregate(flatten(members), 0, (n, ring) -> n + greatest(size(ring) - 1, 0)) AS n_edges",
        f"array_min({longitudes}) AS min_lon",
        f"array_max({longitudes}) AS max_lon",
        f"array_min({latitudes}) AS min_lat",
        f"array_max({latitudes}) AS max_lat",
    )
