"""Evaluate a model on held-out data while materializing its predictions."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

from geostrata.session import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions and the mean model and baseline scores over ``cases`` held-out rows."""

    predictions: DataFrame
    cases: int
    model: float | None
    baseline: float | None


def evaluate(
    df: DataFrame, metric_name: str, model: Column, baseline: Column
) -> EvaluationResult:
    """Materialize ``df`` and log the mean ``model`` and ``baseline`` scores.

    Both are per-row scores and must be null for rows outside the held-out set.
    """
    predictions, metrics = materialize_with_metrics(
        df,
        cases=count(model),
        model=avg(model.cast("double")),
        baseline=avg(baseline.cast("double")),
    )
    log.info("%s: %s", metric_name, metrics)
    return EvaluationResult(predictions, **metrics)
