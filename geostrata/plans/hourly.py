"""The hourly pipeline: Kafka topic to bronze to silver to gold."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from geostrata.plans.bronze import ingest
from geostrata.plans.gold import GoldReport, build_gold
from geostrata.plans.silver import Enrichment, SilverReport, build_silver
from geostrata.sources.lake import Lake

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class HourlyReport:
    """Metrics from the bronze, silver and gold stages."""

    landed: int
    silver: SilverReport
    gold: GoldReport


def run_hourly(
    records: DataFrame,
    lake: Lake,
    enrich: Enrichment,
    min_events: int = 1,
    retry_delay_seconds: float = 0,
) -> HourlyReport:
    """Run the three stages in order, each reading the stored output of the previous one.

    A failed stage is retried once; if it fails again, no downstream stage runs. Rerunning is always
    safe: silver deduplicates records ingested twice, and silver and gold are fully overwritten.
    """

    def run_with_retry(stage_name: str, stage_fn: Callable[[], Result]) -> Result:
        try:
            return stage_fn()
        except Exception:
            log.exception("the %s stage failed and is tried once more", stage_name)
        time.sleep(retry_delay_seconds)
        return stage_fn()

    return HourlyReport(
        run_with_retry("bronze", lambda: ingest(records, lake.bronze)),
        run_with_retry(
            "silver", lambda: build_silver(lake.bronze.read_settled(), lake, enrich)
        ),
        run_with_retry("gold", lambda: build_gold(lake, min_events=min_events)),
    )
