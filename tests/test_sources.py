"""Tests for parsing Kafka messages, CSV lines and GeoJSON. The malformed inputs are synthetic."""

import csv
import io
import json
import math
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import expr
from samples import (
    BARRIOS,
    feature_collection,
    make_dataframe,
    multi_polygon,
    ring,
    values,
)

from geostrata import schemas
from geostrata.functions import temporal
from geostrata.plans import polygons, topic_audit
from geostrata.plans.users import load_register, rejected_register_lines_table
from geostrata.sources.geojson import read_features
from geostrata.sources.topic import decode, from_kafka
from geostrata.sources.user_csv import parse_lines

ARRIVAL_TIME = datetime(2026, 1, 5, 10)


def records(spark, payloads):
    rows = [
        (0, offset, ARRIVAL_TIME, payload) for offset, payload in enumerate(payloads)
    ]
    return make_dataframe(spark, rows, schemas.TOPIC_RECORD)


def test_decode_returns_null_fields_unless_payload_is_one_json_object(spark):
    payloads = [
        None,
        b"",
        b"null",
        b"heartbeat",
        b'[{"event_id": "e"}]',
        b'{"event_id": "e", "latitude": "x", "user_i',
        b'{"event_id": "e"} trailing',
        b'{"event_id": "e"}, {"event_id": "f"}',
        b"{'event_id': 'e'}",
        b'{"event_id":"a","latitude":-34.6}], "x":[1',
        b'{"event_id":"a"}, {}], "x":[1',
        b'{"event_id":"b"}],"end_of_envelope":true} junk',
        b'{"event_id": "e", "user_id": 017}',
        b'{"event_id": "e", "user_id": "\xff"}',
    ]
    decoded_df = decode(records(spark, payloads))
    assert values(decoded_df, *schemas.EVENT.names) == [
        (None,) * 7 + (ARRIVAL_TIME, None)
    ] * len(payloads)


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads = [
        b'{"event_id": " e ", "user_id": 17, "latitude": "-34.6", "longitude": -58}',
        b'{"extra": {"event_id": "in"}, "Latitude": 1.5, "longitude": -58.123456, "user_id": ""}',
        b'{"latitude": "NaN", "longitude": [1], "event_id": "\\u00f1"}',
        b'\n{"latitude": NaN, "longitude": true}\n',
    ]
    decoded_df = decode(records(spark, payloads))
    *rows, last_row = values(
        decoded_df, "kafka_offset", "event_id", "user_id", "latitude", "longitude"
    )
    assert rows == [
        (0, " e ", "17", None, -58.0),
        (1, None, "", None, -58.123456),
        (2, "ñ", None, None, None),
    ]
    assert math.isnan(last_row[3]) and last_row[4] is None


def test_invalid_coordinates_are_null_and_numeric_text_is_preserved(spark):
    payloads = [
        b'{"event_id":"d","latitude":{"a":1,"a":2},"longitude":-58.4,"app_version":4.10}',
        b'{"event_id":"e","latitude":Infinity,"longitude":-58.4,"app_version":12345678.0}',
        b'{"event_id":"f","latitude":-34,"longitude":-Infinity,"app_version" : -0e+1 }',
        b'{"event_id":"g","longitude":[{"a":1,"a":2}],"app_version":"\\"user_id\\":1.0,"}',
    ]
    decoded_df = decode(records(spark, payloads))
    assert values(decoded_df, "event_id", "latitude", "longitude", "app_version") == [
        ("d", None, -58.4, "4.10"),
        ("e", None, -58.4, "12345678.0"),
        ("f", -34.0, None, "-0e+1"),
        ("g", None, None, '"user_id":1.0,'),
    ]


def test_decode_matches_python_json_on_corrupted_payloads(spark):
    valid_json = r'{"event_id": "añ\"é", "x": [{"y": null}, 1], "latitude": -34.6, "user_id": "u"}'
    encoded = valid_json.encode()
    payloads = [
        corrupted
        for pos in range(len(encoded) + 1)
        for corrupted in (
            encoded[:pos],
            encoded[pos:],
            encoded[:pos] + encoded[pos + 1 :],
            *(
                encoded[:pos] + extra + encoded[pos:]
                for extra in (b'"', b",", b"}", b"]", b"\\", b"\n")
            ),
        )
    ] + [
        encoded + b",null]",
        encoded + b",null] trailing",
        b'{"latitude": {"a": 1, "a": 2}}',
    ]

    def parse_with_python(payload):
        try:
            message = json.loads(payload.decode())
            latitude = message.get("latitude")
        except (ValueError, AttributeError):
            return None, None, None
        numeric_latitude = latitude if isinstance(latitude, (int, float)) else None
        return message.get("event_id"), numeric_latitude, message.get("user_id")

    decoded_df = decode(records(spark, payloads))
    actual = values(decoded_df, "kafka_offset", "event_id", "latitude", "user_id")
    assert {payloads[offset]: tuple(row) for offset, *row in actual} == {
        p: parse_with_python(p) for p in payloads
    }


def test_event_timestamps_are_parsed_as_iso_8601_in_utc(spark):
    expected = {
        "2025-12-01T10:15:00Z": datetime(2025, 12, 1, 10, 15),
        "2025-12-01 10:15:00": datetime(2025, 12, 1, 10, 15),
        "2025-12-31T22:30:00.25-03:00": datetime(2026, 1, 1, 1, 30, 0, 250_000),
        "2025-12-01T10:15:00.123456789+0530": datetime(2025, 12, 1, 4, 45, 0, 123_456),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "1969-12-31T23:59:59.999999Z": datetime(1969, 12, 31, 23, 59, 59, 999_999),
    } | dict.fromkeys(
        [
            "2025-11-31T10:15:00Z",
            "2025-12-01T25:00:00",
            "2025-12-01",
            "2025",
            "10:15:00",
            "now",
            "",
        ]
    )
    input_df = make_dataframe(spark, [(text,) for text in expected], "text string")
    assert (
        dict(values(input_df.withColumn("read", temporal.parse_iso_timestamp("text"))))
        == expected
    )


def test_timestamp_arithmetic_ignores_session_daylight_saving(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2025, 11, 2, 1, 30),
        datetime(1969, 7, 20),
    ]
    result_df = make_dataframe(
        spark, [(ts,) for ts in timestamps], "time timestamp_ntz"
    ).select(
        "time",
        temporal.from_instant(temporal.to_instant("time")).alias("back"),
        temporal.seconds_between(expr("time - INTERVAL 5 HOURS"), "time").alias(
            "seconds"
        ),
        temporal.weekday_name("time").alias("weekday"),
    )
    assert values(result_df) == [
        (ts, ts, 18_000.0, "Sunday") for ts in sorted(timestamps)
    ]


def test_converts_kafka_connector_rows_to_topic_records(spark):
    rows = [("t", 3, 9, ARRIVAL_TIME.replace(tzinfo=UTC), b"{}")]
    schema = (
        "topic string, partition int, offset long, timestamp timestamp, value binary"
    )
    kafka_df = make_dataframe(spark, rows, schema)
    assert from_kafka(kafka_df).dtypes == records(spark, []).dtypes
    assert values(from_kafka(kafka_df)) == [(3, 9, ARRIVAL_TIME, b"{}")]


def test_offset_gaps_are_counted_across_word_boundaries(spark):
    partition_offsets = {
        0: [*range(5, 70), 95, 96, 128, 10**12],
        1: [31, 33, 63, 64],
        2: [7],
    }
    rows = [
        (part, offset, ARRIVAL_TIME, b"")
        for part, offsets in partition_offsets.items()
        for offset in offsets
    ]
    summary_df = topic_audit.summarize_partitions(
        make_dataframe(spark, rows, schemas.TOPIC_RECORD)
    )
    assert values(summary_df, "kafka_partition", "gaps", "missing_offsets") == [
        (0, 3, 10**12 - 4 - 69),
        (1, 2, 30),
        (2, 0, 0),
    ]


def test_payload_profile_reports_only_top_level_field_types(spark):
    message = b'{"l\\u0061titude": NaN, "a": "1", "b": null, "c": {"d": 1}, "e": [], "f": false}'
    profile_df = topic_audit.profile_payload_fields(records(spark, [message, b"[1]"]))
    assert values(profile_df, "field_name", "json_type", "declared") == [
        ("a", "string", False),
        ("b", "null", False),
        ("c", "object", False),
        ("e", "array", False),
        ("f", "boolean", False),
        ("latitude", "number", True),
    ]


def test_csv_lines_are_rejected_unless_they_match_the_schema(spark):
    valid_cases = {
        'u1,"Prueba, ""Ana""",-3,,,Premium ,2024-02-29,""': (
            ("u1", 'Prueba, "Ana"', -3, None, None, "Premium ", date(2024, 2, 29), None)
        ),
        "#u2, back\\slash,,,,,,": ("#u2", " back\\slash") + (None,) * 6,
        " ,null,,,,,,": (" ", "null") + (None,) * 6,
    }
    invalid_lines = [
        ",".join(schemas.USER.names),
        " ",
        "u,n,30,,,,",
        "u,n,30,,,,,,",
        ",n,30,,,,,",
        "u,n, 30,,,,,",
        "u,n,41.5,,,,,",
        "u,n,2147483648,,,,,",
        "u,n,30,,,,2023-02-29,",
        "u,n,30,,,,2023-2-1,",
        'u,"never closed,30,,,,,',
    ]
    parsed_df = parse_lines(
        make_dataframe(
            spark,
            [(line,) for line in [*valid_cases, *invalid_lines]],
            "csv_line string",
        )
    )
    assert {line: tuple(rest) for line, *rest in parsed_df.collect()} == {
        line: (True, *fields) for line, fields in valid_cases.items()
    } | dict.fromkeys(invalid_lines, (False,) + (None,) * 8)


def test_load_register_deduplicates_users_keeping_last_line(lake, tmp_path):
    lines = [
        ",".join(schemas.USER.names),
        "u1,z,50,,,,,",
        "broken",
        "u2,b,,,,,,",
        "u1,a,20,,,,,",
    ]
    (tmp_path / "users.csv").write_text("\r\n".join(lines))
    users_df = load_register(str(tmp_path / "users.csv"), lake)
    assert values(users_df, "user_id", "nombre", "edad") == [
        ("u1", "a", 20),
        ("u2", "b", None),
    ]


def test_every_register_line_is_loaded_or_quarantined_once_and_counted(
    lake, tmp_path, caplog
):
    invalid_lines = ["u2,b,31.0,,,Premium,,", "u3,c,31,,,Premium,01/02/2024,"]
    lines = [
        ",".join(schemas.USER.names),
        "u1,a,31,,,Premium,2024-02-01,",
        "",
        *invalid_lines,
    ]
    (tmp_path / "users.csv").write_text("\n".join(lines))
    for _ in range(2):
        assert values(load_register(str(tmp_path / "users.csv"), lake), "user_id") == [
            ("u1",)
        ]
    assert values(rejected_register_lines_table(lake).read(), "csv_line") == [
        *zip(invalid_lines)
    ]
    assert "loaded 1 register lines and quarantined 2" in caplog.text


def test_load_register_maps_columns_by_header(lake, tmp_path):
    lines = [",".join(["note", *schemas.USER.names[::-1]]), "x,Sur,,Premium,,,20,a,u1"]
    (tmp_path / "users.csv").write_text("\n".join(lines))
    users_df = load_register(str(tmp_path / "users.csv"), lake)
    assert values(users_df) == [("u1", "a", 20, None, None, "Premium", None, "Sur")]

    (tmp_path / "other.csv").write_text("\n".join(lines).replace("edad", "age"))
    with pytest.raises(ValueError, match="lacks edad"):
        load_register(str(tmp_path / "other.csv"), lake)


def test_csv_special_characters_round_trip(spark):
    names = ["".join(chars) for chars in product('a", \\', repeat=3)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows((name, name, 1, *[None] * 4, name) for name in names)
    lines_df = make_dataframe(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "csv_line string"
    )
    actual = values(parse_lines(lines_df), "user_id", "nombre", "provincia")
    assert actual == [(name,) * 3 for name in sorted(names)]


def test_read_features_preserves_order_and_rejects_truncated_files(spark, tmp_path):
    (tmp_path / "whole.geojson").write_text(feature_collection(BARRIOS))
    (tmp_path / "cut.geojson").write_text(feature_collection(BARRIOS)[:-5])
    features_df = read_features(spark, str(tmp_path / "whole.geojson"))
    assert values(features_df, "feature_no", "nombre", "comuna") == [
        row[:3] for row in BARRIOS
    ]
    with pytest.raises(ValueError, match="FeatureCollection"):
        read_features(spark, str(tmp_path / "cut.geojson"))


def test_polygon_load_reports_unreadable_files(spark, lake):
    ring_3d = [[x, y, 12.5] for x, y in ring(5, 6, 7, 8)]
    geometry = multi_polygon([ring(0, 0, 4, 4), ring(1, 1, 2, 2)], [ring_3d])
    files = [
        ("mixed", feature_collection([(0, "a", 2.0, geometry), (1, None, 2, None)])),
        ("other type", json.dumps({"type": "Feature", "features": []})),
        ("no array", json.dumps({"type": "FeatureCollection", "features": {}})),
    ]
    features_df = polygons.load_files(
        make_dataframe(spark, files, schemas.GEOJSON_FILE), lake
    )
    assert values(polygons.describe_features(features_df)) == [
        ("mixed", 0, "a", "2.0", "MultiPolygon", 2, 1, 12, 0.0, 7.0, 0.0, 8.0),
        ("mixed", 1, None, "2", None, 0, 0, 0, None, None, None, None),
    ]
    unreadable_df = spark.read.parquet(f"{lake.root}/polygons/unreadable_files")
    assert values(unreadable_df) == [("no array",), ("other type",)]
