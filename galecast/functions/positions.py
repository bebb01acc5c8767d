"""Positions on the globe: distances in miles, and the cells that let near positions meet in a join.

A position is its unit vector from the Earth's centre. Cells are cubes around
those vectors, so neither the poles nor the date line needs care.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def has_position(latitude="latitude", longitude="longitude") -> Column:
    """Whether both coordinates are there and finite."""
    limit = F.lit(float("inf"))
    return F.coalesce((F.abs(latitude) < limit) & (F.abs(longitude) < limit), F.lit(False))


def position(latitude="latitude", longitude="longitude") -> Column:
    """Unit vector (x, y, z) of a latitude and longitude in degrees."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def miles_between(a: Column, b: Column) -> Column:
    """Great-circle distance of two positions, rounded to three decimals."""
    squares = [(a[c] - b[c]) * (a[c] - b[c]) for c in "xyz"]
    half_chord = F.sqrt(squares[0] + squares[1] + squares[2]) / 2
    return F.round(F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_MILES), 3)


def cube(place: Column, miles: float, shift=(0, 0, 0)) -> Column:
    """The cube with edges of ``miles`` that holds a position, moved by whole cubes."""
    return F.struct(*[(F.floor(place[c] * (EARTH_RADIUS_MILES / miles)) + s).cast("int").alias(c)
                      for c, s in zip("xyz", shift)])
