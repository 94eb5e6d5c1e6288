"""End-to-end CLI tests, from input files to published tables."""

import csv

import pyarrow.parquet as pq
import pytest
from samples import (
    BARRIOS,
    USERS,
    WEST,
    make_arrow_table,
    to_topic_records,
    make_event,
    feature_collection,
    values,
)
from support import data_dir

from geostrata import schemas
from geostrata.cli import main


@pytest.fixture
def options(lake, tmp_path):
    (tmp_path / "topic").mkdir()
    records = to_topic_records(
        [make_event("a", at="2025-12-01 23:15"), make_event("a", at="2025-12-01 23:15")]
    )
    pq.write_table(
        make_arrow_table(records, schemas.TOPIC_RECORD),
        tmp_path / "topic" / "0.parquet",
    )
    (tmp_path / "barrios.geojson").write_text(feature_collection(BARRIOS))
    with open(tmp_path / "users.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([schemas.USER.names, *USERS])
    return {
        "lake": ["--lake", lake.root],
        "topic": ["--records", f"{tmp_path}/topic"],
        "lookups": [
            "--users",
            f"{tmp_path}/users.csv",
            "--barrios",
            f"{tmp_path}/barrios.geojson",
        ],
    }


def read_recommendations(lake):
    return values(
        lake.gold("campaign_recommendations").read(), "barrio", "franja_horaria"
    )


def test_each_stage_runs_as_separate_command(lake, options, capsys):
    main(["bronze", *options["lake"], *options["topic"]])
    main(["compact", *options["lake"]])
    main(["silver", *options["lake"], *options["lookups"]])
    main(["gold", *options["lake"]])
    assert lake.bronze.read().count() == 1 and read_recommendations(lake) == [
        (WEST, "23")
    ]

    checks = {
        "check bronze": "bronze_rows",
        "check silver": USERS[0][1],
        "check rejects": "rejected_schema: kafka_partition",
        "check candidates": "|a       |Premium",
        "check gold": "n_rows",
        "check gold --tables hourly_activity": "|hourly_activity|1 ",
        "check totals": "true",
        "busiest": "|Adulto      |Monday",
    }
    for command, expected_output in checks.items():
        main([*command.split(), *options["lake"]])
        assert expected_output in capsys.readouterr().out
    main(["check-topic", *options["topic"]])
    assert "missing_offsets" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["hourly", "incremental"])
def test_one_command_runs_all_layers(lake, options, command):
    main([command, *options["lake"], *options["topic"], *options["lookups"]])
    assert read_recommendations(lake) == [(WEST, "23")]


def test_barrio_and_user_updates_propagate_to_gold(lake, options, tmp_path):
    main(["hourly", *options["lake"], *options["topic"], *options["lookups"]])
    (tmp_path / "revised.geojson").write_text(
        feature_collection(BARRIOS).replace(WEST, "Poniente")
    )
    main(["relocate", *options["lake"], "--barrios", f"{tmp_path}/revised.geojson"])
    assert read_recommendations(lake) == [("Poniente", "23")]

    (tmp_path / "revised.csv").write_text(
        ",".join(schemas.USER.names) + "\npremium,,,,,,,"
    )
    main(["refresh-users", *options["lake"], "--users", f"{tmp_path}/revised.csv"])
    assert read_recommendations(lake) == []


def test_erasure_propagates_to_gold(lake, options, tmp_path):
    main(["hourly", *options["lake"], *options["topic"], *options["lookups"]])
    pq.write_table(
        make_arrow_table([(1, "premium")], schemas.ERASURE_REQUEST), tmp_path / "asked"
    )
    main(
        [
            "erase",
            *options["lake"],
            *options["lookups"],
            "--requests",
            f"{tmp_path}/asked",
        ]
    )
    assert read_recommendations(lake) == [] and lake.bronze.read().isEmpty()


def test_query_writes_result_to_parquet(spark, tmp_path):
    main(
        [
            "query",
            "age_band_audit",
            "--data",
            data_dir("sf0.001"),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "derived_band" in spark.read.parquet(f"{tmp_path}/out").columns
