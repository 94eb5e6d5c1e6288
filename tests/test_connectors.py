"""Tests for Kafka and Delta connector configuration. Uses mocks; no connector is loaded."""

from collections import ChainMap
from datetime import date
from unittest.mock import Mock

import pytest
from samples import make_dataframe, values

from geostrata import schemas
from geostrata.sources.lake import Lake
from geostrata.sources.partitions import Partitions
from geostrata.sources.topic import read_topic, stream_topic

DAYS = [(date(2025, 12, 1), "a"), (date(2025, 12, 2), "b"), (None, "c")]


def make_fluent_mock() -> Mock:
    """Return a mock reader or writer whose builder methods can be chained."""
    mock = Mock()
    for method in (mock.format, mock.mode, mock.options, mock.partitionBy):
        method.return_value = mock
    return mock


def get_recorded_options(mock: Mock) -> dict[str, str]:
    return dict(ChainMap(*(call.kwargs for call in mock.options.call_args_list)))


@pytest.fixture
def writers(spark, monkeypatch):
    """Record the mock writers created by ``DataFrame.write``. ``save`` collects rows without writing."""
    created_writers = []

    def mock_write(df):
        created_writers.append(writer := make_fluent_mock())
        writer.save.side_effect = lambda _: writer.configure_mock(rows=df.collect())
        return writer

    monkeypatch.setattr(type(spark.range(0)), "write", property(mock_write))
    return created_writers


@pytest.mark.parametrize(
    ("read", "reader"), [(read_topic, "read"), (stream_topic, "readStream")]
)
def test_kafka_reader_sets_earliest_offsets_and_min_partitions(
    spark, monkeypatch, read, reader
):
    mock_reader = make_fluent_mock()
    mock_reader.load.return_value = make_dataframe(
        spark, [], "partition int, offset long, timestamp timestamp, value binary"
    )
    monkeypatch.setattr(type(spark), reader, mock_reader)
    records_df = read(spark, "broker.invalid:9092", "pings", failOnDataLoss="false")

    assert records_df.columns == schemas.TOPIC_RECORD.names
    mock_reader.format.assert_called_once_with("kafka")
    assert get_recorded_options(mock_reader) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "pings",
        "startingOffsets": "earliest",
        "minPartitions": "8",
        "failOnDataLoss": "false",
    }


def test_delta_replace_overwrites_data_and_schema_in_one_write(
    spark, tmp_path, writers
):
    table = Lake(spark, str(tmp_path), "delta").gold("metrics_by_barrio")
    (tmp_path / "gold" / "metrics_by_barrio").mkdir(parents=True)
    assert table.replace(make_dataframe(spark, DAYS, table.schema)) == {"rows": 3}

    (writer,) = writers
    writer.format.assert_called_once_with("delta")
    writer.mode.assert_called_once_with("overwrite")
    writer.partitionBy.assert_called_once_with("fecha")
    writer.save.assert_called_once_with(table.path)
    assert get_recorded_options(writer) == {
        "overwriteSchema": "true",
        "partitionOverwriteMode": "static",
    }


def test_delta_rewrite_replaces_only_affected_partitions(
    spark, tmp_path, writers, monkeypatch
):
    table = Lake(spark, str(tmp_path), "delta").gold("metrics_by_barrio")
    (tmp_path / "gold" / "metrics_by_barrio").mkdir(parents=True)
    existing_df = make_dataframe(spark, DAYS, table.schema)
    mock_reader = make_fluent_mock()
    mock_reader.load.return_value = existing_df
    monkeypatch.setattr(type(spark), "read", mock_reader)
    affected_partitions = Partitions.of(
        existing_df.where("barrio != 'b'"), table.partition_by
    )
    table.rewrite(affected_partitions, lambda df: df.where("barrio = 'c'"))

    (writer,) = writers
    mock_reader.load.assert_called_once_with(table.path, "delta")
    assert [row.barrio for row in writer.rows] == ["c"]
    assert values(
        existing_df.where(get_recorded_options(writer)["replaceWhere"]), "barrio"
    ) == [("a",), ("c",)]
