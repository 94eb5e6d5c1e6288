"""Planar polygon geometry on nested arrays.

A geometry consists of *polygons*, each a list of rings of ``[x, y]`` positions with the outer ring
first. *Edges* are structs ``(x1, y1, x2, y2)``; x is longitude and y is latitude. The formulas are
written in SQL for readability, so the functions take column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, col, expr

from geostrata.functions.documents import parse_json_object
from geostrata.functions.plane import METRES_PER_DEGREE_LAT, METRES_PER_DEGREE_LON


def parse_geometry(json_col: str) -> Column:
    """Parse a GeoJSON geometry into a struct of ``type`` and raw JSON ``coordinates``."""
    return parse_json_object(col(json_col), "struct<type: string, coordinates: string>")


def extract_polygons(geometry: str) -> Column:
    """Extract polygons from a parsed Polygon or MultiPolygon; empty if malformed or unsupported."""
    return expr(f"""
        flatten(filter(
            array(from_json(
                CASE {geometry}.type
                    WHEN 'Polygon' THEN concat('[', {geometry}.coordinates, ']')
                    WHEN 'MultiPolygon' THEN {geometry}.coordinates
                END,
                'array<array<array<array<double>>>>')),
            members -> forall(
                flatten(flatten(members)),
                p -> abs(get(p, 0)) + abs(get(p, 1)) < double('Infinity'))))
    """)


def extract_edges(rings: str) -> Column:
    """Return the edges of all ``rings``, closing any open ring."""
    return expr(f"""
        flatten(transform({rings}, ring -> transform(ring, (p, i) -> named_struct(
            'x1', p[0],
            'y1', p[1],
            'x2', ring[(i + 1) % size(ring)][0],
            'y2', ring[(i + 1) % size(ring)][1]))))
    """)


def collapse_edge_runs_sql(edges: str) -> str:
    """Build SQL that collapses each contiguous run of ``edges`` into one start-to-end edge.

    This preserves crossing parity: a ray cast from west of a run crosses it an odd number of times
    if and only if it crosses the collapsed edge.
    """
    starts = f"filter({edges}, (e, i) -> NOT e.y1 <=> get({edges}, i - 1).y2)"
    ends = f"filter({edges}, (e, i) -> NOT e.y2 <=> get({edges}, i + 1).y1)"
    return f"zip_with({starts}, {ends}, (a, b) -> struct(a.x1, a.y1, b.x2, b.y2))"


def bounding_box(edges: str) -> dict[str, Column]:
    """Compute the bounding box of closed rings from their edges."""
    return {
        "min_lon": array_min(f"{edges}.x1"),
        "max_lon": array_max(f"{edges}.x1"),
        "min_lat": array_min(f"{edges}.y1"),
        "max_lat": array_max(f"{edges}.y1"),
    }


def area_km2(polygons: str) -> Column:
    """Compute the total area of ``polygons``, excluding holes, regardless of winding order.

    The shoelace formula is applied relative to each ring's first vertex to avoid catastrophic
    cancellation.
    """
    square_degrees = expr(f"""
        aggregate(
            flatten(transform({polygons}, rings -> transform(rings, (ring, ring_no) ->
                if(ring_no = 0, 0.5D, -0.5D) * abs(aggregate(
                    transform(ring, (p, i) ->
                        (p[0] - ring[0][0])
                        * (ring[(i + 1) % size(ring)][1] - ring[pmod(i - 1, size(ring))][1])),
                    0D, (total, term) -> total + term))))),
            0D, (total, ring_area) -> total + ring_area)
    """)
    return square_degrees * (METRES_PER_DEGREE_LAT * METRES_PER_DEGREE_LON / 1e6)


def _orientation_sql(edge: str, x: str, y: str) -> str:
    """Build SQL that is positive for a point left of the edge, negative right, 0 if collinear."""
    return (
        f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)"
        f" - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"
    )


def _ray_cast_sql(edges: str, x: str, y: str) -> str:
    """Build ray casting SQL that returns -1 inside, 0 on the boundary and 1 outside.

    The sign flips at each edge crossed by a ray cast east from the point.
    """
    orientation = _orientation_sql("e", x, y)
    return f"""
        aggregate({edges}, 1, (state, e) -> CASE
            WHEN {y} < least(e.y1, e.y2) OR {y} > greatest(e.y1, e.y2)
                OR {x} > greatest(e.x1, e.x2) THEN state
            WHEN {x} >= least(e.x1, e.x2) AND {orientation} = 0 THEN 0
            WHEN (e.y1 > {y}) != (e.y2 > {y}) AND ({orientation} > 0) = (e.y2 > e.y1) THEN -state
            ELSE state END)
    """


def strictly_inside_sql(edges: str, x: str, y: str) -> str:
    """Build a point-in-polygon SQL predicate that excludes boundaries and holes."""
    return f"({_ray_cast_sql(edges, x, y)} < 0)"


def covers_any_point(edges: str, points: str) -> Column:
    """Check whether any ``[x, y]`` point is inside the polygon or on its boundary."""
    return expr(f"exists({points}, p -> {_ray_cast_sql(edges, 'p[0]', 'p[1]')} <= 0)")


def edges_intersect(edges_a: str, edges_b: str) -> Column:
    """Check whether any edge in ``edges_a`` crosses or touches an edge in ``edges_b``."""
    return expr(f"""
        exists({edges_a}, a -> exists({edges_b}, b ->
            least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
            AND least(a.y1, a.y2) <= greatest(b.y1, b.y2)
            AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
            AND sign({_orientation_sql("a", "b.x1", "b.y1")}) * sign({_orientation_sql("a", "b.x2", "b.y2")}) <= 0
            AND sign({_orientation_sql("b", "a.x1", "a.y1")}) * sign({_orientation_sql("b", "a.x2", "a.y2")}) <= 0))
    """)


def edge_distance_m_sql(edge: str, x: str, y: str) -> str:
    """Build SQL for the planar distance in metres from a point to the closest point on an edge."""
    dx = f"(({edge}.x2 - {edge}.x1) * {METRES_PER_DEGREE_LON}D)"
    dy = f"(({edge}.y2 - {edge}.y1) * {METRES_PER_DEGREE_LAT}D)"
    px = f"(({x} - {edge}.x1) * {METRES_PER_DEGREE_LON}D)"
    py = f"(({y} - {edge}.y1) * {METRES_PER_DEGREE_LAT}D)"
    projection = f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"
    clamped = f"least(1D, greatest(0D, {projection}))"
    offset_x = f"({px} - {clamped} * {dx})"
    offset_y = f"({py} - {clamped} * {dy})"
    return f"sqrt({offset_x} * {offset_x} + {offset_y} * {offset_y})"
