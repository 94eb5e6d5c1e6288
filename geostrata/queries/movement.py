"""Queries for user mobility and the places inferred from it."""

from pyspark.sql import DataFrame, SparkSession

from geostrata.plans import mobility, places
from geostrata.queries.inputs import Inputs


def barrio_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the origin-destination matrix of moves between neighbourhoods, by hour."""
    return mobility.compute_barrio_flows(Inputs(spark, data_dir).events_on_map())


def barrio_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events into neighbourhood visits with arrival, departure and dwell time."""
    return mobility.barrio_visits(Inputs(spark, data_dir).events_on_map())


def home_work_barrios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per pair of home and work neighbourhoods."""
    return mobility.build_commuting_matrix(Inputs(spark, data_dir).events_on_map())


def user_mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity, night and weekend shares, distance travelled and range."""
    return mobility.build_user_profiles(Inputs(spark, data_dir).events())


def impossible_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive events of a user that imply an impossible travel speed."""
    return mobility.find_impossible_jumps(Inputs(spark, data_dir).events())


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of unusually popular grid cells."""
    return places.hotspot_regions(Inputs(spark, data_dir).events())


def user_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the places that each user visits repeatedly."""
    return places.find_recurring_places(Inputs(spark, data_dir).events())


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank grid cells by their PageRank in the movement graph."""
    return places.compute_cell_pagerank(Inputs(spark, data_dir).events())


def mobility_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect mobility communities: catchment areas within which users mostly move."""
    return places.detect_mobility_communities(Inputs(spark, data_dir).events())
