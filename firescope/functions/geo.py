"""Projections and distances as column expressions.

The same formulas also run on NumPy arrays (``backend=NUMPY``) so small local
checks can use them without Spark.

Projection: NAD83 / MTM zone 8 is a transverse Mercator on the GRS80 ellipsoid
with central meridian -73.5 degrees, scale 0.9999, false easting 304800 m and
false northing 0.  It is computed with the Krüger n-series (4th order), accurate
to well under a millimetre inside a zone.  NAD83 is treated as WGS84.

Distance: Lambert's formula for the ellipsoid (WGS84) on top of the great-circle
angle between reduced latitudes; relative error is about 1e-5 or better.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class _SparkOps:
    sin, cos, tan = staticmethod(F.sin), staticmethod(F.cos), staticmethod(F.tan)
    atan, asin, sqrt = staticmethod(F.atan), staticmethod(F.asin), staticmethod(F.sqrt)
    sinh, cosh, atanh = staticmethod(F.sinh), staticmethod(F.cosh), staticmethod(F.atanh)
    atan2 = staticmethod(lambda y, x: F.atan2(y, x))
    lit = staticmethod(F.lit)


class _NumpyOps:
    sin, cos, tan, atan, asin, sqrt = np.sin, np.cos, np.tan, np.arctan, np.arcsin, np.sqrt
    sinh, cosh, atanh = np.sinh, np.cosh, np.arctanh
    atan2 = staticmethod(np.arctan2)
    lit = staticmethod(lambda v: v)


SPARK = _SparkOps()
NUMPY = _NumpyOps()


class TransverseMercator:
    """A transverse Mercator projection given by ellipsoid and zone constants."""

    def __init__(self, a: float, inv_f: float, lon0_deg: float, k0: float,
                 false_easting: float, false_northing: float = 0.0):
        f = 1.0 / inv_f
        n = f / (2.0 - f)
        self.k0, self.e0, self.n0 = k0, false_easting, false_northing
        self.lon0 = math.radians(lon0_deg)
        self.big_a = a / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0)
        self.two_sqrt_n = 2.0 * math.sqrt(n) / (1.0 + n)
        self.alpha = [
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
            61 * n**3 / 240 - 103 * n**4 / 140,
            49561 * n**4 / 161280,
        ]
        self.beta = [
            n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
            n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
            17 * n**3 / 480 - 37 * n**4 / 840,
            4397 * n**4 / 161280,
        ]
        self.delta = [
            2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
            7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
            56 * n**3 / 15 - 136 * n**4 / 35,
            4279 * n**4 / 630,
        ]

    def forward(self, lon_deg, lat_deg, ops=SPARK):
        """(longitude, latitude) in degrees to (x, y) in metres."""
        lat = lat_deg * math.pi / 180.0
        dlon = lon_deg * math.pi / 180.0 - self.lon0
        sin_lat = ops.sin(lat)
        t = ops.sinh(ops.atanh(sin_lat) - self.two_sqrt_n * ops.atanh(self.two_sqrt_n * sin_lat))
        xi_p = ops.atan2(t, ops.cos(dlon))
        eta_p = ops.atanh(ops.sin(dlon) / ops.sqrt(t * t + 1.0))
        xi, eta = xi_p, eta_p
        for j, a_j in enumerate(self.alpha, start=1):
            xi = xi + a_j * ops.sin(2 * j * xi_p) * ops.cosh(2 * j * eta_p)
            eta = eta + a_j * ops.cos(2 * j * xi_p) * ops.sinh(2 * j * eta_p)
        scale = self.k0 * self.big_a
        return self.e0 + scale * eta, self.n0 + scale * xi

    def inverse(self, x, y, ops=SPARK):
        """(x, y) in metres to (longitude, latitude) in degrees."""
        scale = self.k0 * self.big_a
        xi = (y - self.n0) / scale
        eta = (x - self.e0) / scale
        xi_p, eta_p = xi, eta
        for j, b_j in enumerate(self.beta, start=1):
            xi_p = xi_p - b_j * ops.sin(2 * j * xi) * ops.cosh(2 * j * eta)
            eta_p = eta_p - b_j * ops.cos(2 * j * xi) * ops.sinh(2 * j * eta)
        chi = ops.asin(ops.sin(xi_p) / ops.cosh(eta_p))
        lat = chi
        for j, d_j in enumerate(self.delta, start=1):
            lat = lat + d_j * ops.sin(2 * j * chi)
        lon = self.lon0 + ops.atan(ops.sinh(eta_p) / ops.cos(xi_p))
        return lon * (180.0 / math.pi), lat * (180.0 / math.pi)


# NAD83 / MTM zone 8: GRS80 ellipsoid (a = 6378137 m, 1/f = 298.257222101),
# central meridian -73.5, scale 0.9999, false easting 304800 m.
MTM8 = TransverseMercator(6378137.0, 298.257222101, -73.5, 0.9999, 304800.0, 0.0)

# WGS84 ellipsoid: semi-major axis in metres and inverse flattening.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
METRES_PER_MILE = 1609.344


def lonlat_to_mtm8(lon: Column, lat: Column) -> tuple[Column, Column]:
    return MTM8.forward(lon, lat, SPARK)


def mtm8_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    return MTM8.inverse(x, y, SPARK)


def reproject_point_struct(p: Column, inverse: bool = True) -> Column:
    """A struct<x,y> vertex converted between MTM8 metres and degrees."""
    if inverse:
        lon, lat = MTM8.inverse(p["x"], p["y"], SPARK)
        return F.struct(lon.alias("x"), lat.alias("y"))
    x, y = MTM8.forward(p["x"], p["y"], SPARK)
    return F.struct(x.alias("x"), y.alias("y"))


def geodesic_metres(lat1, lon1, lat2, lon2, ops=SPARK):
    """Distance on the WGS84 ellipsoid by Lambert's formula.  Zero for equal
    points."""
    f = 1.0 / WGS84_INV_F
    rad = math.pi / 180.0
    b1 = ops.atan((1.0 - f) * ops.tan(lat1 * rad))
    b2 = ops.atan((1.0 - f) * ops.tan(lat2 * rad))
    dlon = (lon2 - lon1) * rad
    hav = (ops.sin((b2 - b1) / 2.0) ** 2
           + ops.cos(b1) * ops.cos(b2) * ops.sin(dlon / 2.0) ** 2)
    if ops is SPARK:
        hav = F.least(F.greatest(hav, F.lit(0.0)), F.lit(1.0))
    else:
        hav = np.clip(hav, 0.0, 1.0)
    sigma = 2.0 * ops.asin(ops.sqrt(hav))
    p = (b1 + b2) / 2.0
    q = (b2 - b1) / 2.0
    cos_half = ops.cos(sigma / 2.0) ** 2
    sin_half = ops.sin(sigma / 2.0) ** 2
    big_x = (sigma - ops.sin(sigma)) * ops.sin(p) ** 2 * ops.cos(q) ** 2
    big_y = (sigma + ops.sin(sigma)) * ops.cos(p) ** 2 * ops.sin(q) ** 2
    if ops is SPARK:
        corr = F.when(sin_half > 0, big_x / cos_half + big_y / sin_half).otherwise(F.lit(0.0))
        return F.when(sigma > 0, WGS84_A * (sigma - f / 2.0 * corr)).otherwise(F.lit(0.0))
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = np.where(sin_half > 0, big_x / cos_half + big_y / sin_half, 0.0)
        return np.where(sigma > 0, WGS84_A * (sigma - f / 2.0 * corr), 0.0)


def geodesic_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    return geodesic_metres(lat1, lon1, lat2, lon2, SPARK) / METRES_PER_MILE


# Eight compass points, clockwise from north, each covering 45 degrees.
COMPASS_POINTS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def initial_bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial bearing in degrees [0, 360) from point 1 to point 2 (sphere)."""
    rad = math.pi / 180.0
    p1, p2 = lat1 * rad, lat2 * rad
    dl = (lon2 - lon1) * rad
    y = F.sin(dl) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    deg = F.degrees(F.atan2(y, x))
    return F.pmod(deg + F.lit(360.0), F.lit(360.0))


def compass_label(bearing: Column) -> Column:
    """Eight-point compass label of a bearing in degrees."""
    idx = F.pmod(F.floor((bearing + F.lit(22.5)) / F.lit(45.0)), F.lit(8)).cast("int")
    return F.element_at(F.array(*[F.lit(p) for p in COMPASS_POINTS]), idx + 1)


def point_to_geojson(lon: Column, lat: Column) -> Column:
    """A GeoJSON Point as text; null if a coordinate is."""
    return F.when(lon.isNotNull() & lat.isNotNull(), F.to_json(F.struct(
        F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates"))))


def point_from_geojson(col: Column) -> Column:
    """struct<x,y> from the text of a GeoJSON Point, or of its position
    '[longitude, latitude]' alone; null when it does not parse."""
    point = F.from_json(col, "type string, coordinates array<double>")
    arr = F.coalesce(F.when(point["type"] == "Point", point["coordinates"]), F.from_json(col, "array<double>"))
    return F.when(F.size(arr) >= 2, F.struct(F.get(arr, 0).alias("x"), F.get(arr, 1).alias("y")))
