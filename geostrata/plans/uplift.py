"""Campaign uplift: visits by recipients compared with a matched control group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    explode,
    expr,
    lit,
    struct,
    try_divide,
)

from geostrata.operators.joins import Lookup
from geostrata.session import materialize

_CELL_KEY = ["stratum", "day", "before"]


def compute_campaign_uplift(
    visits: DataFrame, users: DataFrame, deliveries: DataFrame, days: int = 7
) -> DataFrame:
    """Compare mean recipient and control visits per rule in the ``days`` after first delivery.

    ``visits`` holds the ``visits`` count per ``user_id`` and ``fecha``. A recipient's controls are
    users who never received the rule and match on segment, age band and visit count in the
    preceding ``days``. Controls are never enumerated: their totals are derived by subtracting the
    rule's recipients from the totals for all matching users.
    """
    user_strata = users.select(
        "user_id", struct("segmento", "rango_etario").alias("stratum")
    )
    first_deliveries = deliveries.dropna().groupBy("rule_id", "user_id")
    first_deliveries = first_deliveries.agg(F.min("sent_at").cast("date").alias("day"))
    recipients = materialize(first_deliveries.join(user_strata, "user_id"))
    visit_windows = materialize(
        _windows(visits, recipients.select("day").distinct(), days)
    )

    cells = (
        recipients.join(visit_windows, ["user_id", "day"], "left")
        .fillna(0, ["before", "after"])
        .groupBy("rule_id", *_CELL_KEY)
        .agg(count("*").alias("recipients"), F.sum("after").alias("own_visits"))
    )
    matched_filter = "FILTER (WHERE controls > 0)"
    matched_count = f"sum(recipients) {matched_filter}"
    return (
        _with_controls(cells, user_strata, recipients, visit_windows)
        .groupBy("rule_id")
        .agg(
            expr("sum(recipients) AS n_recipients"),
            expr(f"coalesce({matched_count}, 0) AS n_matched"),
            expr(
                f"sum(own_visits) {matched_filter} / {matched_count} AS recipient_visits"
            ),
            expr(
                f"sum(recipients * try_divide(visits, controls)) / {matched_count} AS control_visits"
            ),
        )
        .withColumn("uplift_ratio", try_divide("recipient_visits", "control_visits"))
    )


def _windows(visits: DataFrame, delivery_dates: DataFrame, days: int) -> DataFrame:
    """Sum visits per user ``before`` and ``after`` each delivery date, omitting users with none."""
    offsets = explode(lit([offset for offset in range(-days, days + 1) if offset]))
    exploded = visits.withColumn("offset", offsets).withColumn(
        "day", date_add("fecha", "offset")
    )
    return (
        Lookup.build(delivery_dates, "day")
        .join(exploded, "left_semi", spread_by=["user_id"])
        .groupBy("user_id", "day")
        .agg(
            expr("sum(if(offset > 0, visits, 0)) AS before"),
            expr("sum(if(offset < 0, visits, 0)) AS after"),
        )
    )


def _with_controls(
    cells: DataFrame,
    user_strata: DataFrame,
    recipients: DataFrame,
    visit_windows: DataFrame,
) -> DataFrame:
    """Add the number of ``controls`` and their total ``visits`` to each matching cell.

    An audience is either all users (null ``rule_id``) or one rule's recipients. Members count
    towards the ``before = 0`` cell by default. Those with a row in ``visit_windows`` are subtracted
    from that cell and added to the cell for their actual prior visit count.
    """
    members = user_strata.unionByName(recipients.drop("day"), allowMissingColumns=True)
    members = members.select("user_id", "stratum", struct("rule_id").alias("audience"))
    stratum_sizes = members.groupBy("audience", "stratum").agg(
        count("*").alias("members")
    )
    deltas_expr = "stack(2, before, 1, after, 0L, -1, 0L) AS (before, moved, after)"
    cell_deltas = (
        members.join(visit_windows, "user_id")
        .selectExpr("audience", "stratum", "day", deltas_expr)
        .groupBy("audience", *_CELL_KEY)
        .agg(F.sum("moved").alias("moved"), F.sum("after").alias("after"))
    )
    all_users = "named_struct('rule_id', bigint(NULL))"
    return (
        cells.selectExpr(
            "*", f"stack(2, {all_users}, 1, struct(rule_id), -1) AS (audience, sign)"
        )
        .join(stratum_sizes, ["audience", "stratum"])
        .join(cell_deltas, ["audience", *_CELL_KEY], "left")
        .fillna(0, ["moved", "after"])
        .groupBy(*cells.columns)
        .agg(
            expr("sum(sign * (moved + if(before = 0, members, 0))) AS controls"),
            expr("sum(sign * after) AS visits"),
        )
    )
