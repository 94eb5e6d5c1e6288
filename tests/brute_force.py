"""Brute-force reference geometry in exact rational arithmetic, for testing the Spark operators."""

import json
import math
from fractions import Fraction
from itertools import pairwise, product


def parse_polygons(geometry: str | None) -> list:
    geojson = json.loads(geometry) if geometry else {"type": None}
    if geojson["type"] == "Polygon":
        return [geojson["coordinates"]]
    return geojson["coordinates"] if geojson["type"] == "MultiPolygon" else []


def get_edges(geometry: str | None) -> list:
    return [
        edge
        for rings in parse_polygons(geometry)
        for ring in rings
        for edge in pairwise(ring)
    ]


def _cross_product(a, b, c) -> Fraction:
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _is_on_edge(point, a, b) -> bool:
    in_bbox = all(
        min(a[axis], b[axis]) <= point[axis] <= max(a[axis], b[axis]) for axis in (0, 1)
    )
    return in_bbox and _cross_product(a, b, point) == 0


def _ring_contains(ring, point) -> bool:
    up_crossings = sum(
        a[1] <= point[1] < b[1] and _cross_product(a, b, point) > 0
        for a, b in pairwise(ring)
    )
    down_crossings = sum(
        b[1] <= point[1] < a[1] and _cross_product(a, b, point) < 0
        for a, b in pairwise(ring)
    )
    return up_crossings != down_crossings


def strictly_contains(geometry: str | None, point) -> bool:
    return any(
        _ring_contains(exterior, point)
        and not any(_ring_contains(hole, point) for hole in holes)
        and not any(
            _is_on_edge(point, *edge)
            for ring in (exterior, *holes)
            for edge in pairwise(ring)
        )
        for exterior, *holes in parse_polygons(geometry)
    )


def intersects(left: str | None, right: str | None) -> bool:
    for (a, b), (c, d) in product(get_edges(left), get_edges(right)):
        edges_cross = (
            _cross_product(a, b, c) * _cross_product(a, b, d) < 0
            and _cross_product(c, d, a) * _cross_product(c, d, b) < 0
        )
        if edges_cross or _is_on_edge(a, c, d) or _is_on_edge(c, a, b):
            return True
    return any(
        strictly_contains(outer, vertex)
        for outer, inner in ((left, right), (right, left))
        for vertex, _ in get_edges(inner)
    )


def metres_to_border(geometry: str, point) -> float:
    def project_to_metres(position) -> complex:
        return complex(
            (position[0] - point[0]) * 91_500, (position[1] - point[1]) * 111_200
        )

    def distance_to_edge(a: complex, b: complex) -> float:
        projection = -a / (b - a) if a != b else math.inf
        return (
            abs(projection.imag) * abs(b - a)
            if 0 < projection.real < 1
            else min(abs(a), abs(b))
        )

    return min(
        distance_to_edge(project_to_metres(a), project_to_metres(b))
        for a, b in get_edges(geometry)
    )
