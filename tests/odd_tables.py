"""Generate small input tables with a high proportion of edge cases.

All users, locations and messages are synthetic, and malformed records are intentional.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from samples import (
    BARRIOS,
    IN_EAST,
    IN_WEST,
    USERS,
    make_arrow_table,
    make_event,
    feature_collection,
    multi_polygon,
    polygon,
    ring,
)

from geostrata import schemas
from geostrata.queries.inputs import TABLES

FEATURES = [
    *BARRIOS,
    (
        4,
        "",
        "",
        polygon(
            ring(-58.52, -34.69, -58.46, -34.66), ring(-58.5, -34.68, -58.48, -34.67)
        ),
    ),
    (5, "Oeste", "01", polygon(ring(-58.44, -34.69, -58.41, -34.66)[::-1])),
    (6, "Oeste", "2", polygon(ring(-58.4, -34.72, -58.3, -34.66))),
    (-1, "100% = \\ 🌳", "3", polygon(ring(-58.47, -34.61, -58.43, -34.57))),
    (9, "Roto", "3", '{"type": "Polygon", "coordinates": [[[-58.5'),
    (10, "Punto", "3", '{"type": "Point", "coordinates": [-58.4, -34.55]}'),
]
IN_TWO_FEATURES = (-34.605, -58.46)

REGISTER = [
    *USERS,
    ("", "Sin id", -1, "Joven", "", "Premium", date(1500, 1, 1), ""),
    (
        "silent",
        "Dani de Prueba",
        131,
        "Senior",
        None,
        "Estándar",
        date(2024, 6, 1),
        "Norte",
    ),
    *(
        (
            f"u{i}",
            "N",
            18 + 3 * i,
            ("Joven", "Adulto")[i % 2],
            None,
            segment,
            signup_date,
            "Sur",
        )
        for i, segment in enumerate(["Premium", "Estándar", "Básico", "Premium "] * 4)
        for signup_date in [date(2024 + i // 10, 1, 1)]
    ),
]

RULES = [
    (1, "segment_hour", "Premium", ["23", "23", "03", "0", None], None, "a", None),
    (2, "segment_hour", "Premium", ["23", "23", "03", "0", None], None, "a", None),
    (3, "age_weekday", "Joven", ["Sunday", "monday"], 3, None, "b"),
    (4, "age_weekday", "Adulto", ["Friday"], -5, "c", "c"),
    (5, "segment_hour", None, ["12"], 1, "d", "d"),
    (6, "other", "Joven", ["Sunday"], 1, "e", "e"),
    (7, "age_weekday", "Joven", [], 1, "f", "f"),
    (8, None, None, None, None, None, None),
]

EDGE_CASE_POSITIONS = [
    (-34.7, -58.53),
    (-34.53, -58.35),
    (-34.529999, -58.4),
    (-58.47, -34.62),
    (34.62, -58.42),
    (0.0, 999.0),
    (math.nan, -58.4),
    (-34.6, -math.inf),
]
EDGE_CASE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(1582, 10, 10),
    datetime(2999, 1, 1),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe",
    b"null",
    b"[{}]",
    b"{}",
    b'{"event_id": "cut',
    b"ping",
]


def write(output_dir: Path) -> str:
    """Write each input table to ``output_dir`` as Parquet and return the directory path."""
    for name, rows in _generate_tables().items():
        pq.write_table(
            make_arrow_table(rows, TABLES[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables() -> dict[str, list]:
    rng = random.Random(7)
    bronze_events = _generate_events(
        rng, "e", datetime(2025, 12, 14), days=22, count=700
    )
    new_events = _generate_events(rng, "t", datetime(2026, 1, 4), days=2, count=90)
    backdated = [
        row | {"kafka_timestamp": datetime(2025, 12, 1)} for row in new_events[:20]
    ]
    conflicting = [
        row | {"event_id": existing["event_id"]}
        for row, existing in zip(backdated, bronze_events)
    ]
    revised_features = [
        (0, "Nuevo", 2, polygon(ring(-58.5, -34.65, -58.43, -34.62))),
        *FEATURES[1:6],
    ]
    return {
        "bronze_events": bronze_events,
        "topic_records": _generate_topic_records(
            rng, new_events + conflicting + bronze_events[-20:]
        ),
        "app_users": REGISTER,
        "user_csv_lines": _generate_export_lines(rng),
        "barrios": FEATURES,
        "geojson_files": [
            ("barrios_revised.geojson", feature_collection(revised_features)),
            ("none.geojson", feature_collection([])),
            ("cut.geojson", feature_collection(revised_features)[:-30]),
            ("bare.geojson", '{"type": "FeatureCollection", "features": [{}, null]}'),
            ("", ""),
        ],
        "geofences": _generate_fences(rng),
        "campaign_rules": RULES,
        "campaign_deliveries": _generate_deliveries(rng),
        "erasure_requests": list(
            enumerate(["both", "both", "", None, "U3", " u1", "never seen"])
        ),
    }


def _random_lattice_point(rng: random.Random) -> tuple[float, float]:
    """Return a random grid point. Polygon edges share the grid, so many points lie on a boundary."""
    return rng.randrange(-3470, -3455) / 100, rng.randrange(-5853, -5835) / 100


def _generate_events(
    rng: random.Random, prefix: str, start: datetime, days: int, count: int
) -> list:
    """Generate bursts of events, plus corrupted and duplicate rows.

    Keys are skewed: about a third of the events belong to one user, and many share one event ID.
    """
    user_ids = [user_id for user_id, *_ in REGISTER if user_id != "silent"] + [
        "Both",
        " u1",
    ]
    locations_by_user = {
        user_id: [_random_lattice_point(rng) for _ in range(4)] for user_id in user_ids
    }
    shared_locations = [IN_WEST, IN_EAST, IN_TWO_FEATURES]
    rows = []
    while len(rows) < count:
        user_id = "both" if rng.random() < 1 / 3 else rng.choice(user_ids)
        event_time = start + timedelta(hours=rng.randrange(24 * days))
        for _ in range(rng.randint(1, 6)):
            event_time += timedelta(
                seconds=rng.choice([0, 0.5, 900, 1800, 1800.000001, 7200])
            )
            latitude, longitude = rng.choice(
                locations_by_user[user_id] + shared_locations
            )
            position = latitude + rng.choice([0, 0, 0.0011]), longitude
            lag = rng.choice([0, 1.5, 1.5, 1.5, 86_400, 86_401, 604_801, -1])
            rows.append(
                make_event(f"{prefix}{len(rows)}", user_id, event_time, position, lag)
            )
    corrupted_rows = [
        row | _random_corrupt_fields(rng) for row in rng.sample(rows, count // 2)
    ]
    rows += corrupted_rows + rng.sample(corrupted_rows + rows, count // 4)
    rng.shuffle(rows)
    return rows


def _random_corrupt_fields(rng: random.Random) -> dict:
    latitude, longitude = rng.choice(EDGE_CASE_POSITIONS)
    id_override = {"event_id": f"damaged {rng.randrange(200)}"}
    return rng.choice(
        [
            {rng.choice([*schemas.MESSAGE.names, "event_ts"]): None},
            dict.fromkeys([*schemas.MESSAGE.names, "event_ts"]),
            {"event_id": rng.choice(["", "stuck"])},
            {"device_type": "ios ", "app_version": ""},
            dict(zip(["latitude", "longitude"], _random_lattice_point(rng))),
            id_override | {"latitude": latitude, "longitude": longitude},
            id_override | {"timestamp": "ayer", "event_ts": None},
            id_override | {"event_ts": rng.choice(EDGE_CASE_TIMES)},
        ]
    )


def _generate_topic_records(rng: random.Random, events: list[dict]) -> list[tuple]:
    schema_drift = [{}] * 9 + [
        {"user_id": 7},
        {"latitude": "-34.62"},
        {"Extra": {"a": [1]}, "": True},
    ]
    records = []
    for offset, row in enumerate(events):
        message = {name: row[name] for name in schemas.MESSAGE.names} | rng.choice(
            schema_drift
        )
        payload = (
            json.dumps(message).encode()
            if offset % 9
            else rng.choice(MALFORMED_PAYLOADS)
        )
        records.append(
            (rng.choice([0, 0, 0, 5]), offset, row["kafka_timestamp"], payload)
        )
    return records


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    header = ",".join(schemas.USER.names)
    invalid_lines = [
        "",
        " ",
        header,
        "u1,short",
        "u2,,x,,,,,",
        "u3,,,,,,2025-02-30,",
        ",,,,,,,",
    ]
    rows = []
    for export_id, day in enumerate([28, 18, 18, 22]):
        buffer = io.StringIO()
        for user_id in rng.choices(["new", *(row[0] for row in REGISTER)], k=12):
            csv.writer(buffer).writerow([user_id, *rng.choice(REGISTER)[1:]])
        lines = [header, *buffer.getvalue().splitlines(), *rng.sample(invalid_lines, 4)]
        numbered_lines = enumerate(lines, 1)
        rows += [(datetime(2025, 12, day), export_id, *line) for line in numbered_lines]
    return rows


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    recipients = [row[0] for row in REGISTER] + ["both"] * 9 + ["Both", None]
    times = [
        datetime(2025, 12, 20),
        datetime(2025, 12, 24, 23, 59, 59),
        *EDGE_CASE_TIMES,
        None,
    ]
    column_choices = (recipients, [1, 1, 1, 2, 3, 99, None], times[:2] * 4 + times)
    return [
        (delivery_id, *map(rng.choice, column_choices)) for delivery_id in range(50)
    ]


def _generate_fences(rng: random.Random) -> list[tuple]:
    def random_ring() -> list:
        south, west = _random_lattice_point(rng)
        return ring(west, south, west + rng.choice([0.01, 0.025]), south + 0.025)

    geometries = [polygon(random_ring()) for _ in range(14)] + [
        geom for *_, geom in FEATURES[3:]
    ]
    geometries += [
        *geometries[:3],
        geometries[0],
        multi_polygon([random_ring()], [random_ring()], [random_ring()]),
    ]
    return [
        (i - 3, rng.choice([None, "", "Café"]), geom)
        for i, geom in enumerate(geometries)
    ]
