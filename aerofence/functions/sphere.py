"""Spherical geometry as native Spark column expressions.

Points are unit vectors ``(x, y, z)`` built from longitude/latitude in degrees. Polygon edges
are great-circle arcs. Everything here is a Spark expression (a ``Column`` or SQL text for
higher-order functions) evaluated inside the JVM: there is no Python evaluation per row.

Conventions
-----------
* Earth radius 6,371,010 m; statute miles = metres * 0.000621371.
* An edge from ``a`` to ``b`` carries its unit normal ``n = a x b / |a x b|``; the per-edge
  containment and distance tests built on these vectors are in
  ``aerofence.operators.geometry_index``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371010.0
MILES_PER_METRE = 0.000621371
MILES_PER_RADIAN = EARTH_RADIUS_M * MILES_PER_METRE


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """The unit vector of a point given in degrees."""
    lam = F.radians(lon)
    phi = F.radians(lat)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def dot(a, b) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def cross(a, b):
    return (
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    )


def norm(a) -> Column:
    return F.sqrt(a[0] * a[0] + a[1] * a[1] + a[2] * a[2])


def angle_between(p, v) -> Column:
    """Central angle in radians between two unit vectors, accurate for small angles."""
    return F.atan2(norm(cross(p, v)), dot(p, v))


def miles(angle: Column) -> Column:
    """Statute miles of a central angle, rounded half up to 0.1 mile (metres first, then
    miles, in that order of multiplication)."""
    return F.round(angle * F.lit(EARTH_RADIUS_M) * F.lit(MILES_PER_METRE), 1)


def reach_radians(max_miles: float) -> float:
    """Angular reach that covers every distance rounding to at most ``max_miles``."""
    return (max_miles + 0.05) / MILES_PER_RADIAN * (1 + 1e-9) + 1e-12


def course_vector(lon: Column, lat: Column, heading: Column) -> tuple[Column, Column, Column]:
    """The unit vector in which a great circle leaves a point, ``heading`` degrees from true north.

    The point at angle t along it is ``cos(t) p + sin(t) d`` for the point's vector p and this one, d."""
    lam, phi, course = F.radians(lon), F.radians(lat), F.radians(heading)
    north, east = F.cos(course), F.sin(course)
    return (-north * F.sin(phi) * F.cos(lam) - east * F.sin(lam), -north * F.sin(phi) * F.sin(lam) + east * F.cos(lam),
            north * F.cos(phi))


def point_distance_miles(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance between two points in statute miles, rounded half up to 0.1."""
    return miles(angle_between(unit_vector(lon1, lat1), unit_vector(lon2, lat2)))
