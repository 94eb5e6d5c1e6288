"""Tests that user erasure matches a full rebuild and removes the user's data from every file."""

import pyarrow.parquet as pq
import pytest
from samples import (
    IN_EAST,
    OUT_OF_TOWN,
    december_time,
    make_bronze_dataframe,
    make_event,
    make_dataframe,
    values,
)
from support import (
    list_data_files,
    fail_first_calls,
    get_physical_plan,
    read_rows_on_disk,
)

from geostrata import schemas
from geostrata.operators.validation import REJECT_ROUTES
from geostrata.plans import erasure, gold, silver
from geostrata.sources import files
from geostrata.sources.lake import GOLD_TABLES, Lake
from geostrata.sources.partitions import Partitions
from geostrata.sources.table import Table

ERASED_USER_EVENTS = [
    make_event("night", "both", december_time("23:00")),
    make_event("contested", "both", december_time("12:00", day=2)),
    make_event("away", "both", december_time("12:00", day=2), OUT_OF_TOWN),
    make_event(None, "both", december_time("12:00", day=3)),
]
OTHER_USER_EVENTS = [
    make_event("contested", "young", december_time("12:00", day=6), IN_EAST),
    make_event("same hour", "Both", december_time("12:30", day=2)),
    make_event("untouched", "premium", december_time("12:00", day=9)),
    make_event("anonymous", None, december_time("12:00", day=3)),
]


def build_lake(spark, root_dir, events, enrich):
    lake = Lake(spark, str(root_dir))
    lake.bronze.append(make_bronze_dataframe(spark, events))
    silver.build_silver(lake.bronze.read(), lake, enrich)
    gold.build_gold(lake)
    return lake


def read_lake_contents(lake):
    tables = (
        lake.bronze,
        *map(lake.quarantine, REJECT_ROUTES),
        lake.silver,
        *map(lake.gold, GOLD_TABLES),
    )
    return [values(lake.spark.read.parquet(table.path)) for table in tables]


@pytest.fixture(scope="module")
def rebuilt(spark, enrich, tmp_path_factory):
    return read_lake_contents(
        build_lake(spark, tmp_path_factory.mktemp("rebuilt"), OTHER_USER_EVENTS, enrich)
    )


@pytest.mark.parametrize(
    "stop_in", ["rejected_geo", "silver/events", "gold/metrics_by_barrio"]
)
def test_erasure_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, enrich, rebuilt, monkeypatch, stop_in
):
    lake = build_lake(spark, tmp_path, ERASED_USER_EVENTS + OTHER_USER_EVENTS, enrich)
    unaffected_files = {
        path
        for path in list_data_files(lake.root)
        if "day=9" in path or "2025-12-09" in path
    }
    requests_df = make_dataframe(
        spark, [(1, "both"), (2, "both"), (3, None), (4, "")], schemas.ERASURE_REQUEST
    )

    fail_first_calls(
        monkeypatch, Table, "_save", when=lambda table, *_: table.path.endswith(stop_in)
    )
    with pytest.raises(OSError):
        erasure.erase_users(requests_df, lake, enrich)
    erasure.erase_users(requests_df, lake, enrich)

    assert read_lake_contents(lake) == rebuilt
    assert all(row.get("user_id") != "both" for row in read_rows_on_disk(lake.root))
    files_before_rerun = list_data_files(lake.root)
    erasure.erase_users(requests_df, lake, enrich)
    assert len(
        unaffected_files
    ) == 4 and unaffected_files <= files_before_rerun == list_data_files(lake.root)


def test_erasure_rewrites_remaining_rows_with_zstd_and_no_shuffle(
    spark, lake, enrich, monkeypatch
):
    build_lake(spark, lake.root, ERASED_USER_EVENTS + OTHER_USER_EVENTS, enrich)
    original_arranged, plans = Table._arranged, {}

    def capture_plan(table, df):
        plans[table.path] = get_physical_plan(original_arranged(table, df))
        return original_arranged(table, df)

    monkeypatch.setattr(Table, "_arranged", capture_plan)
    erasure.erase_users(
        make_dataframe(spark, [(1, "both")], schemas.ERASURE_REQUEST), lake, enrich
    )
    for table in lake.bronze, lake.silver:
        assert "Exchange" not in plans[table.path]
        footers = [
            pq.read_metadata(f"{table.path}/{path}")
            for path in list_data_files(table.path)
        ]
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"}


def test_erasure_with_broadcast_disabled(spark, lake, enrich, rebuilt, no_broadcast):
    build_lake(spark, lake.root, ERASED_USER_EVENTS + OTHER_USER_EVENTS, enrich)
    erasure.erase_users(
        make_dataframe(spark, [(1, "both")], schemas.ERASURE_REQUEST), lake, enrich
    )
    assert read_lake_contents(lake) == rebuilt


def test_erasure_removes_rows_staged_by_failed_job(
    spark, lake, enrich, silver_of, monkeypatch
):
    build_lake(spark, lake.root, OTHER_USER_EVENTS, enrich)
    contents_before = read_lake_contents(lake)
    for table, new_df in (
        lake.bronze,
        make_bronze_dataframe(spark, ERASED_USER_EVENTS),
    ), (lake.silver, silver_of(ERASED_USER_EVENTS)):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            fail_first_calls(patch, files, "write_text")
            table.rewrite(
                Partitions.of(new_df, table.partition_by),
                lambda _, new_df=new_df: new_df,
            )
    assert sum(
        row.get("user_id") == "both" for row in read_rows_on_disk(lake.root)
    ) == 2 * len(ERASED_USER_EVENTS)

    erasure.erase_users(
        make_dataframe(spark, [(1, "both")], schemas.ERASURE_REQUEST), lake, enrich
    )
    assert all(row.get("user_id") != "both" for row in read_rows_on_disk(lake.root))
    assert read_lake_contents(lake) == contents_before
