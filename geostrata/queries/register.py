"""Queries on the user register and its exports."""

from pyspark.sql import DataFrame, SparkSession

from geostrata import schemas
from geostrata.plans import metrics, users
from geostrata.queries.inputs import Inputs
from geostrata.sources.lake import Lake


def users_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lists of Premium users and young users, with the size of each list."""
    return users.build_audience_lists(Inputs(spark, data_dir).table("app_users"))


def age_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's stored age band with the band derived from their age."""
    return users.audit_age_bands(Inputs(spark, data_dir).table("app_users"))


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of registered users who send events, per province and segment."""
    inputs = Inputs(spark, data_dir)
    return users.compute_register_coverage(inputs.table("app_users"), inputs.events())


def users_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load export lines as typed users or quarantine them; return each line's validation result."""
    lines = users.load_exports(
        Inputs(spark, data_dir).table("user_csv_lines"), Lake.scratch(spark)
    )
    return lines.select("export_id", "line_no", "accepted", *schemas.USER.names)


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the register, upsert the exports into it, and return each user with their outcome."""
    inputs = Inputs(spark, data_dir)
    register = users.UserRegister(Lake.scratch(spark))
    register.create(inputs.table("app_users"))
    register.upsert(inputs.table("user_csv_lines"))
    return users.compare_users(inputs.table("app_users"), register.read())


def users_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's segment history with effective dates."""
    inputs = Inputs(spark, data_dir)
    return users.update_segment_history(
        inputs.table("app_users"), inputs.table("user_csv_lines"), Lake.scratch(spark)
    )


def metrics_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour, neighbourhood and user segment as of the event time."""
    inputs = Inputs(spark, data_dir)
    observations = users.extract_segment_observations(inputs.table("user_csv_lines"))
    history = users.build_segment_history(inputs.table("app_users"), observations)
    events = metrics.filter_located(
        metrics.filter_with_event_time(inputs.events_on_map())
    )
    return metrics.aggregate_by_segment_hour(users.with_segment_as_of(events, history))
