"""Planar geometry in metres.

A point is a pair of expressions, and a bounding box is a pair of points: its min and max corners. All
distances use the same formula, in which every operation is monotonic, so the box distance bounds hold
exactly in floating point and need no tolerance.
"""

from kerbwatt.functions.numeric import double

Point = tuple[str, str]
Box = tuple[Point, Point]

POSITION: Point = ("x_m", "y_m")
HAS_POSITION = "x_m IS NOT NULL AND y_m IS NOT NULL"


def cell(coordinate: str, size_m: float) -> str:
    """Return the grid cell index of a coordinate. Negative coordinates are also rounded down."""
    return f"floor(({coordinate}) / {double(size_m)})"


def distance(a: Point, b: Point) -> str:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(*(f"({p} - {q})" for p, q in zip(a, b)))


def min_box_distance(a: Box, b: Box) -> str:
    """Return the minimum distance between any point in box ``a`` and any point in box ``b``."""
    return _euclidean_norm(
        *(f"greatest(0D, {a[0][i]} - {b[1][i]}, {b[0][i]} - {a[1][i]})" for i in (0, 1))
    )


def max_box_distance(a: Box, b: Box) -> str:
    """Return the maximum distance between any point in box ``a`` and any point in box ``b``."""
    return _euclidean_norm(
        *(f"greatest({a[1][i]} - {b[0][i]}, {b[1][i]} - {a[0][i]})" for i in (0, 1))
    )


def _euclidean_norm(dx: str, dy: str) -> str:
    return f"sqrt({dx} * {dx} + {dy} * {dy})"
