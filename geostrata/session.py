"""Helpers for the Spark session, its shared working directory and reliable checkpoints."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_LOOP_ROWS_PER_TASK = 200_000
_MAX_CONCURRENT_ACTIONS = 16

# Number of active ``preferring`` blocks per (session, config key).
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()


def build_session(app_name: str = "geostrata") -> SparkSession:
    """Get or create the CLI session; master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="geostrata-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate ``aggregates`` over them in the same pass."""
    observed_df, observation = attach_observation(rows, **aggregates)
    return materialize(observed_df), observation.get


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so the optimizer gets accurate size statistics.

    A checkpoint from :func:`materialize` keeps the plan's size estimate, which grows without bound
    in iterative self-joins.
    """
    path = new_work_dir(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def attach_observation(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach ``aggregates`` to ``rows`` as observed metrics, available after an action has run."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metric_exprs), observation


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so small jobs do not leave the cluster idle.

    Results are returned in input order. An exception is raised only after all actions finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def preferring(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the SQL settings in ``values`` that are not already set on the session.

    Settings are reference-counted across threads: the first block to enter sets a value and the
    last to exit unsets it.
    """
    with _ref_counts_lock:
        unset_keys = [key for key in values if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, values[key])
        acquired_keys = [
            key for key in values if key in unset_keys or _ref_counts[spark, key]
        ]
        _ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in acquired_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def create_loop_session(spark: SparkSession, rows: int) -> SparkSession:
    """Clone the session for an iterative job that repeatedly shuffles a known number of ``rows``.

    Adaptive query execution is disabled, as it would replan after every shuffle for the same sizes.
    """
    num_partitions = min(get_shuffle_partitions(spark), 2 + rows // _LOOP_ROWS_PER_TASK)
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        # The builder may have added application-level settings, which a session cannot modify.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def bind_to_session(session: SparkSession, rows: DataFrame) -> DataFrame:
    """Return ``rows`` as a DataFrame bound to another session in the same application."""
    view_name = f"handed_over_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
