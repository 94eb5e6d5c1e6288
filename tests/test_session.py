"""Tests for intermediate storage locations and isolation of the caller's session config."""

import time
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from geostrata.session import (
    CHECKPOINT_DIR,
    run_concurrently,
    bind_to_session,
    create_loop_session,
    materialize,
    preferring,
    get_shared_dir,
)
from geostrata.sources.lake import Lake


def test_checkpoints_and_scratch_lakes_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialize(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert Path(Lake.scratch(spark).root).parent == checkpoint_dir


def test_cluster_never_falls_back_to_local_directory():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_shared_dir(cluster_session)


def test_caller_config_overrides_preferences_and_is_restored_after_failure(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    max_records_key = "spark.sql.files.maxRecordsPerFile"
    original_conf = spark.conf.getAll
    with preferring(spark, {partitions_key: "99", max_records_key: "5"}):
        assert (spark.conf.get(partitions_key), spark.conf.get(max_records_key)) == (
            original_conf[partitions_key],
            "5",
        )
    with pytest.raises(OSError), preferring(spark, {max_records_key: "5"}):
        raise OSError("stopped on purpose")
    assert spark.conf.getAll == original_conf


def test_preferred_config_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with preferring(spark, {key: "5"}):
            stack.enter_context(preferring(spark, {key: "5"}))
        assert spark.conf.get(key, None) == "5"
    assert spark.conf.get(key, None) is None


def test_loop_session_has_isolated_config(spark):
    aqe_key = "spark.sql.adaptive.enabled"
    timezone_key = "spark.sql.session.timeZone"
    loop_session = create_loop_session(spark, rows=10)
    assert (loop_session.conf.get(aqe_key), loop_session.conf.get(timezone_key)) == (
        "false",
        spark.conf.get(timezone_key),
    )
    doubled_df = materialize(
        bind_to_session(loop_session, spark.range(3)).selectExpr("2 * id AS id")
    )
    assert (
        doubled_df.sparkSession is loop_session
        and SparkSession.active().conf.get(aqe_key) == "true"
    )
    assert sorted(row.id for row in bind_to_session(spark, doubled_df).collect()) == [
        0,
        2,
        4,
    ]


def test_failure_waits_for_concurrent_actions_so_retries_are_safe(spark):
    results = []

    def slow_action():
        time.sleep(0.3)
        results.append(spark.range(2).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert results == [2]
