"""Campaign rules and the recommendations, schedules and send lists derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from geostrata import schemas
from geostrata.functions.temporal import NIGHT_HOURS, WEEKDAYS, WEEKEND
from geostrata.operators.joins import Lookup
from geostrata.plans.metrics import event_total, filter_located

# Metrics available to rules, each mapped to its (audience column, time slot column).
METRICS = {
    "segment_hour": ("segmento", "hora_del_dia"),
    "age_weekday": ("rango_etario", "dia_semana"),
}

SWEEP_THRESHOLDS = (1, 3, 10, 30, 100, 1000, 10000)


@dataclass(frozen=True)
class Rule:
    """A rule that recommends ``campaign`` where the ``target`` audience is active in ``slots``."""

    metric: str
    target: str
    slots: tuple[int | str, ...]
    campaign: str
    reason: str

    def matches(self) -> Column:
        """Check whether a row matches the rule's audience and one of its time slots."""
        audience_col, slot_col = METRICS[self.metric]
        return (col(audience_col) == self.target) & col(slot_col).isin(*self.slots)

    def recommendation(self) -> Column:
        """Build the recommendation struct for a matching row."""
        _, slot_col = METRICS[self.metric]
        return struct(
            lit(self.target).alias("segmento_objetivo"),
            col(slot_col).cast("string").alias("franja_horaria"),
            lit(self.campaign).alias("campana_recomendada"),
            lit(self.reason).alias("justificacion"),
        )


# The two default rules, with their published campaign and reason text.
PREMIUM_AT_NIGHT = Rule(
    metric="segment_hour",
    target="Premium",
    slots=NIGHT_HOURS,
    campaign="Productos de inversión",
    reason="Alta actividad Premium en horario nocturno",
)
YOUNG_AT_WEEKENDS = Rule(
    metric="age_weekday",
    target="Joven",
    slots=WEEKEND,
    campaign="Beneficios en consumo",
    reason="Alta actividad de jóvenes en fin de semana",
)
STANDING_RULES = (PREMIUM_AT_NIGHT, YOUNG_AT_WEEKENDS)


def match_rules(
    activity: DataFrame, rules: Sequence[Rule] = STANDING_RULES
) -> DataFrame:
    """Return each located row once per matching rule, with that rule's recommendation columns."""
    conditions = [rule.matches() for rule in rules]
    recommendations = (
        when(condition, rule.recommendation())
        for condition, rule in zip(conditions, rules)
    )
    return (
        filter_located(activity)
        .where(reduce(or_, conditions))
        .select("*", inline(array(*recommendations)))
        .where("segmento_objetivo IS NOT NULL")
    )


def count_events_by_rule_slot(
    activity: DataFrame, rules: Sequence[Rule] = STANDING_RULES
) -> DataFrame:
    """Count the events that support each candidate recommendation."""
    grouped = match_rules(activity, rules).groupBy(
        *schemas.CAMPAIGN_RECOMMENDATIONS.names
    )
    return grouped.agg(event_total(activity))


def build_recommendations(
    activity: DataFrame, rules: Sequence[Rule] = STANDING_RULES, min_events: int = 1
) -> DataFrame:
    """Return one row per rule, neighbourhood and slot with at least ``min_events`` events."""
    slot_counts = count_events_by_rule_slot(activity, rules)
    return slot_counts.where(col("total_eventos") >= min_events).drop("total_eventos")


def next_slot_dates(recommendations: DataFrame, run_date: Column) -> DataFrame:
    """Return the first date after ``run_date`` on which each recommendation's slot occurs."""
    slot = col("franja_horaria")
    next_date = when(slot.isin(*WEEKDAYS), expr("next_day(run_date, franja_horaria)"))
    return recommendations.select(
        "barrio", "segmento_objetivo", slot, run_date.alias("run_date")
    ).withColumn("next_date", next_date.otherwise(date_add("run_date", 1)))


def threshold_sweep(
    activity: DataFrame,
    rules: Sequence[Rule] = STANDING_RULES,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Count the recommendations, neighbourhoods and events retained at each threshold, per rule."""
    targets = explode(lit([rule.target for rule in rules])).alias("segmento_objetivo")
    rule_placeholders = activity.sparkSession.range(0, 1, numPartitions=1).select(
        targets
    )
    meets_threshold = col("total_eventos") >= col("min_events")
    return (
        count_events_by_rule_slot(activity, rules)
        .unionByName(rule_placeholders, allowMissingColumns=True)
        .withColumn("min_events", explode(lit(sorted(set(thresholds)))))
        .groupBy("segmento_objetivo", "min_events")
        .agg(
            count_if(meets_threshold).alias("recommendations"),
            count_distinct(when(meets_threshold, col("barrio"))).alias("n_barrios"),
            F.sum(when(meets_threshold, col("total_eventos")).otherwise(0)).alias(
                "total_eventos"
            ),
        )
    )


def backtest(
    activity: DataFrame,
    holdout_start: date,
    rules: Sequence[Rule] = STANDING_RULES,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
    days: int = 7,
) -> DataFrame:
    """Evaluate each threshold's recommendations against a holdout period of ``days`` days.

    Recommendations are built from activity before ``holdout_start`` and count as ``confirmed`` if
    their audience is active in the same slot during the holdout. ``later_events`` is the rule's
    holdout event count, and ``events_reached`` counts those that fall in a recommended slot.
    """
    day_offset = datediff("fecha", lit(holdout_start))
    slot_keys = ("segmento_objetivo", "barrio", "franja_horaria")
    return (
        match_rules(activity.where(day_offset < days), rules)
        .groupBy(*slot_keys, (day_offset >= 0).alias("is_later"))
        .agg(event_total(activity))
        .groupBy(*slot_keys)
        .agg(
            expr("sum(if(is_later, 0, total_eventos)) AS earlier"),
            expr("sum(if(is_later, total_eventos, 0)) AS later"),
        )
        .withColumn("min_events", explode(lit(sorted(set(thresholds)))))
        .groupBy("segmento_objetivo", "min_events")
        .agg(
            expr("count_if(earlier >= min_events) AS recommendations"),
            expr("count_if(earlier >= min_events AND later > 0) AS confirmed"),
            expr("sum(if(earlier >= min_events, later, 0)) AS events_reached"),
            expr("sum(later) AS later_events"),
        )
    )


def evaluate_rule_table(activity: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Build recommendations from a rule table, each with its ``rule_id`` and event count.

    Events are aggregated once per metric before the join, so extra rules add no extra scans.
    Unknown metrics and nulls match nothing; a null threshold defaults to 1.
    """
    metric_structs_sql = ", ".join(
        f"struct('{metric}' AS metrica, {audience_col} AS objetivo, string({slot_col}) AS franja_horaria)"
        for metric, (audience_col, slot_col) in METRICS.items()
    )
    join_keys = ("metrica", "objetivo", "franja_horaria")
    counts = (
        filter_located(activity)
        .selectExpr("*", f"inline(array({metric_structs_sql}))")
        .groupBy(*join_keys, "barrio")
        .agg(event_total(activity))
    )
    rule_slots = rule_table.withColumn(
        "franja_horaria", explode(array_distinct("franjas"))
    )
    meets_threshold = expr("total_eventos >= coalesce(min_eventos, 1)")
    matches = Lookup.scan(rule_slots.drop("franjas"), *join_keys).join(
        counts, "inner", meets_threshold, ["barrio"]
    )
    return matches.selectExpr(
        "rule_id",
        "barrio",
        "franja_horaria",
        "objetivo AS segmento_objetivo",
        "campana AS campana_recomendada",
        "justificacion",
        "total_eventos",
    )


def build_send_list(
    events: DataFrame, rules: Sequence[Rule] = STANDING_RULES
) -> DataFrame:
    """Return the users matched by each rule, with their most frequent neighbourhood and slot."""
    top_slot = expr(
        "min(struct(-count AS rank, barrio, franja_horaria, count AS slot_events))"
    )
    return (
        match_rules(events, rules)
        .groupBy("segmento_objetivo", "user_id", "barrio", "franja_horaria")
        .count()
        .groupBy("segmento_objetivo", "user_id")
        .agg(top_slot.alias("favourite"), F.sum("count").alias("total_eventos"))
        .select("segmento_objetivo", "user_id", "favourite.*", "total_eventos")
        .drop("rank")
    )
