"""Tests for the user register and its history with out-of-order, duplicate or malformed exports."""

from datetime import datetime

import pytest
from samples import USERS, make_dataframe, values

from geostrata import schemas
from geostrata.plans import users

FIRST, SECOND, THIRD = (datetime(2025, 12, day) for day in (5, 12, 19))


def make_export_rows(export_id, exported_at, *lines):
    numbered_lines = enumerate([",".join(schemas.USER.names), *lines], 1)
    return [(exported_at, export_id, line_no, line) for line_no, line in numbered_lines]


# Synthetic exports; one line is deliberately truncated.
EXPORTS = [
    make_export_rows(
        1,
        FIRST,
        "premium,,,,,Estándar,,",
        "premium,,,,,Básico,,",
        "new,,,,,,,",
        "cut,short",
    ),
    make_export_rows(2, SECOND, "premium,,,,,Básico,,", "", "new,,,,,,,"),
    make_export_rows(3, THIRD, "premium,,,,,Premium,,", "new,,,,,Básico,,"),
]


@pytest.fixture
def register(spark):
    return make_dataframe(spark, USERS[:2], schemas.USER)


def test_upsert_is_idempotent_and_order_independent(spark, lake, register):
    user_register = users.UserRegister(lake, buckets=3)
    user_register.create(register)
    for export_index in (2, 0, 0):
        user_register.upsert(
            make_dataframe(spark, EXPORTS[export_index], schemas.EXPORT_LINE)
        )

    comparison_df = users.compare_users(register, user_register.read())
    assert values(comparison_df, "user_id", "edad", "segmento", "outcome") == [
        ("new", None, "Básico", "inserted"),
        ("premium", None, "Premium", "updated"),
        ("young", 22, "Básico", "unchanged"),
    ]
    quarantined_df = spark.read.parquet(f"{lake.root}/users/rejected_lines")
    assert values(quarantined_df, "line_no", "csv_line") == [(5, "cut,short")]


def test_history_adds_a_version_only_when_segment_changes(spark, lake, register):
    for export_index in (2, 0, 1, 0):
        lines_df = make_dataframe(spark, EXPORTS[export_index], schemas.EXPORT_LINE)
        history_df = users.update_segment_history(register, lines_df, lake)
    assert values(history_df) == [
        ("new", 1, None, FIRST, THIRD, False),
        ("new", 2, "Básico", THIRD, None, True),
        ("premium", 1, "Premium", None, FIRST, False),
        ("premium", 2, "Básico", FIRST, THIRD, False),
        ("premium", 3, "Premium", THIRD, None, True),
        ("young", 1, "Básico", None, None, True),
    ]


def test_as_of_join_treats_export_timestamp_as_inclusive(spark, register, either_join):
    observations_df = users.extract_segment_observations(
        make_dataframe(spark, sum(EXPORTS, []), schemas.EXPORT_LINE)
    )
    rows = [
        ("a", "premium", datetime(2025, 12, 4, 23, 59, 59, 999_999)),
        ("b", "premium", FIRST),
        ("c", "premium", THIRD),
        ("d", "new", datetime(2025, 12, 1)),
        ("e", "stranger", THIRD),
    ]
    events_df = make_dataframe(
        spark, rows, "event_id string, user_id string, event_ts timestamp_ntz"
    )
    joined_df = users.with_segment_as_of(
        events_df, users.build_segment_history(register, observations_df)
    )
    segments = [segment for _, segment in values(joined_df, "event_id", "segmento")]
    assert segments == ["Premium", "Básico", "Premium", None, None]


def test_age_bands_change_after_30_and_55(spark):
    rows = [{"user_id": str(age), "edad": age} for age in (None, -4, 30, 31, 55, 56)]
    audit_df = users.audit_age_bands(make_dataframe(spark, rows, schemas.USER))
    assert values(audit_df, "edad", "derived_band", "differs") == [
        (None, None, False),
        (-4, "Joven", True),
        (30, "Joven", True),
        (31, "Adulto", True),
        (55, "Adulto", True),
        (56, "Senior", True),
    ]


def test_audiences_are_configurable(register):
    audiences = {"south": ("provincia", "Sur"), "nobody": ("genero", "?")}
    assert values(users.build_audience_lists(register, audiences)) == [
        ("south", "young", 1)
    ]
