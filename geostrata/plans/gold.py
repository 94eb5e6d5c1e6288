"""The gold layer: full rebuilds from silver and incremental refreshes of changed dates."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from geostrata.plans import campaigns, metrics
from geostrata.plans.campaigns import STANDING_RULES, Rule
from geostrata.plans.silver_updates import get_pending_dates
from geostrata.session import run_concurrently, materialize, materialize_with_metrics
from geostrata.sources.lake import GOLD_TABLES, Lake
from geostrata.sources.partitions import Partitions
from geostrata.sources.table import Table

log = logging.getLogger(__name__)

# Composite key that uniquely identifies a row across all published tables.
ROW_KEY = (
    "table_name",
    "barrio",
    "fecha",
    "comuna",
    "segmento",
    "hora_del_dia",
    "rango_etario",
    "dia_semana",
    "segmento_objetivo",
    "franja_horaria",
)


@dataclass(frozen=True)
class GoldReport:
    """Counts of the silver rows read and the recommendations published by a rebuild."""

    silver_rows: int
    recommendations: int


def build_gold(
    lake: Lake, rules: Sequence[Rule] = STANDING_RULES, min_events: int = 1
) -> GoldReport:
    """Rebuild all gold tables from the stored silver table."""
    report = publish_gold(lake.silver.read_settled(), lake, rules, min_events)
    get_pending_dates(lake.silver).clear()
    return report


def publish_gold(
    silver: DataFrame,
    lake: Lake,
    rules: Sequence[Rule] = STANDING_RULES,
    min_events: int = 1,
) -> GoldReport:
    """Overwrite all gold tables using a single scan of the enriched events."""
    summary, stats = materialize_with_metrics(
        metrics.build_daily_summary(silver),
        events=expr("coalesce(sum(if(counts_users, total_eventos, 0)), 0)"),
    )
    daily_counts, hourly_counts = _split_summary(summary)
    run_concurrently(
        lake.spark,
        lambda: lake.gold("metrics_by_barrio").replace(daily_counts),
        lambda: lake.hourly_activity.replace(hourly_counts),
    )
    report = GoldReport(
        stats["events"], _publish_totals(lake, hourly_counts, rules, min_events)
    )
    log.info("rebuilt gold: %s", report)
    return report


def read_gold_snapshot(lake: Lake) -> DataFrame:
    """Union the published tables as ``ROW_KEY`` plus two counts, with nulls for missing columns."""
    tables = (
        lake.gold(name).read_for_update().withColumn("table_name", lit(name))
        for name in GOLD_TABLES
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return combined.select(*ROW_KEY, "total_eventos", "usuarios_unicos")


def publish_gold_with_diff(
    silver: DataFrame,
    lake: Lake,
    rules: Sequence[Rule] = STANDING_RULES,
    min_events: int = 1,
) -> DataFrame:
    """Run :func:`publish_gold` and return the rows that it added, removed or changed."""
    old_snapshot = materialize(
        read_gold_snapshot(lake).withColumn("is_new", lit(False))
    )
    publish_gold(silver, lake, rules, min_events)
    change_type = "if(count(*) = 2, 'changed', if(bool_or(is_new), 'added', 'removed'))"
    return (
        old_snapshot.union(read_gold_snapshot(lake).withColumn("is_new", lit(True)))
        .groupBy(*ROW_KEY)
        .agg(
            expr(change_type).alias("outcome"),
            expr("max(total_eventos) FILTER (WHERE NOT is_new) AS old_eventos"),
            expr("max(total_eventos) FILTER (WHERE is_new) AS new_eventos"),
            expr("max(usuarios_unicos) FILTER (WHERE NOT is_new) AS old_usuarios"),
            expr("max(usuarios_unicos) FILTER (WHERE is_new) AS new_usuarios"),
        )
        .where(
            "outcome != 'changed' OR old_eventos != new_eventos OR old_usuarios != new_usuarios"
        )
    )


def refresh_gold(
    lake: Lake, rules: Sequence[Rule] = STANDING_RULES, min_events: int = 1
) -> None:
    """Incrementally refresh all gold tables, reading only the silver dates that have changed.

    The all-time tables are aggregated from the stored hourly counts, not from the events.
    """
    pending = get_pending_dates(lake.silver)
    if not lake.gold("campaign_recommendations").exists():
        build_gold(lake, rules, min_events)
    elif dates := pending.read():
        changed = lake.silver.read_settled().where(dates.condition())
        daily_counts, hourly_counts = _split_summary(
            materialize(metrics.build_daily_summary(metrics.filter_located(changed)))
        )
        run_concurrently(
            lake.spark,
            lambda: lake.gold("metrics_by_barrio").replace_partitions(
                dates, daily_counts
            ),
            lambda: lake.hourly_activity.replace_partitions(dates, hourly_counts),
        )
        _publish_totals(lake, lake.hourly_activity.read(), rules, min_events)
        pending.clear()
        log.info("refreshed %d dates of gold", len(dates))


def refresh_barrio_days(
    metrics_by_barrio: Table, events: DataFrame, dates: Partitions
) -> None:
    """Recompute ``dates`` from all ``events``, old and new, as distinct counts are not additive."""
    if dates or not metrics_by_barrio.exists():
        daily_counts = metrics.aggregate_by_barrio(events.where(dates.condition()))
        metrics_by_barrio.replace_partitions(dates, daily_counts)
    log.info("refreshed %d dates of %s", len(dates), metrics_by_barrio.path)


def publish_recommendations(
    lake: Lake,
    activity: DataFrame,
    rules: Sequence[Rule] = STANDING_RULES,
    min_events: int = 1,
) -> int:
    """Overwrite the recommendations table and return its row count."""
    recommendations = campaigns.build_recommendations(activity, rules, min_events)
    row_count = lake.gold("campaign_recommendations").replace(recommendations)["rows"]
    log.info("published %d campaign recommendations", row_count)
    return row_count


def _split_summary(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the summary into daily neighbourhood rows and hourly activity rows."""
    located = metrics.filter_located(summary)
    return located.where("counts_users"), located.where("NOT counts_users")


def _publish_totals(
    lake: Lake, hourly_counts: DataFrame, rules: Sequence[Rule], min_events: int
) -> int:
    recommendation_count, *_ = run_concurrently(
        lake.spark,
        lambda: publish_recommendations(lake, hourly_counts, rules, min_events),
        lambda: lake.gold("metrics_by_segment_hour").replace(
            metrics.aggregate_by_segment_hour(hourly_counts)
        ),
        lambda: lake.gold("metrics_by_age_weekday").replace(
            metrics.aggregate_by_age_weekday(hourly_counts)
        ),
    )
    return recommendation_count
