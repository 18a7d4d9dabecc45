"""Coordinate column expressions: planar feet to degrees, ZIP text, map tiles.

The archive's planar coordinates are eastings and northings in US survey feet
of a Lambert conformal conic projection with two standard parallels on the
GRS80 ellipsoid (Snyder, Map Projections: A Working Manual, 1987, ch. 15).
The projection constants are derived here from those parameters and enter the
plan as literals, so the inverse runs as plain column arithmetic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT = 1200.0 / 3937.0  # metres per US survey foot


@dataclass(frozen=True)
class LambertConic:
    """A two-parallel Lambert conformal conic projection on an ellipsoid."""

    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float
    false_northing: float

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    def constants(self) -> tuple[float, float, float]:
        """(n, a*F, rho0) of the projection."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1**n)
        af = self.a * big_f
        return n, af, af * t0**n

    def forward(self, lng: float, lat: float) -> tuple[float, float]:
        """Degrees to projected metres (used by tests to build inputs)."""
        n, af, rho0 = self.constants()
        rho = af * self._t(math.radians(lat)) ** n
        theta = n * math.radians(lng - self.lon0)
        return self.false_easting + rho * math.sin(theta), self.false_northing + rho0 - rho * math.cos(theta)


# California zone 5: parallels 34 deg 02 min and 35 deg 28 min, origin 33.5 N 118 W,
# false origin 2,000,000 m by 500,000 m, GRS80.
CA_ZONE_5 = LambertConic(
    a=6378137.0,
    inv_f=298.257222101,
    lat1=34.0 + 2.0 / 60.0,
    lat2=35.0 + 28.0 / 60.0,
    lat0=33.5,
    lon0=-118.0,
    false_easting=2000000.0,
    false_northing=500000.0,
)


def inverse_parts(x_feet: Column, y_feet: Column, proj: LambertConic = CA_ZONE_5) -> tuple[Column, Column]:
    """(theta, chi): polar angle on the cone and conformal latitude, in radians."""
    n, af, rho0 = proj.constants()
    x = x_feet * US_SURVEY_FOOT - proj.false_easting
    y = F.lit(rho0) - (y_feet * US_SURVEY_FOOT - proj.false_northing)
    sign = 1.0 if n > 0 else -1.0
    theta = F.atan2(x * sign, y * sign)
    t = F.pow(F.sqrt(x * x + y * y) / af, 1.0 / n)
    chi = F.lit(math.pi / 2) - 2 * F.atan(t)
    return theta, chi


def lnglat_from_parts(theta: Column, chi: Column, proj: LambertConic = CA_ZONE_5) -> tuple[Column, Column]:
    """Degrees from (theta, chi): latitude by the conformal-latitude series.

    The four-term series (Snyder eq. 3-5) is accurate to about 1e-10 degrees
    on this ellipsoid, far below the survey precision of the input.
    """
    n, _, _ = proj.constants()
    e2 = proj.e**2
    e4, e6, e8 = e2**2, e2**3, e2**4
    c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    c6 = 7 * e6 / 120 + 81 * e8 / 1120
    c8 = 4279 * e8 / 161280
    phi = chi + c2 * F.sin(2 * chi) + c4 * F.sin(4 * chi) + c6 * F.sin(6 * chi) + c8 * F.sin(8 * chi)
    return F.degrees(theta / n) + proj.lon0, F.degrees(phi)


def plane_to_lnglat(x_feet: Column, y_feet: Column, proj: LambertConic = CA_ZONE_5) -> Column:
    """Inverse projection of planar feet to struct<lng, lat> in degrees; NULL if an input is."""
    theta, chi = inverse_parts(x_feet, y_feet, proj)
    lng, lat = lnglat_from_parts(theta, chi, proj)
    ok = x_feet.isNotNull() & y_feet.isNotNull()
    return F.struct(F.when(ok, lng).alias("lng"), F.when(ok, lat).alias("lat"))


def normalize_zip(c: Column) -> Column:
    """ZIP text read as a number: first five digits of its integer part, if above 0."""
    num = c.try_cast("double")
    whole = F.when(num > 0, num).try_cast("long")
    return F.substring(whole.cast("string"), 1, 5)


def web_mercator_tile(lng: Column, lat: Column, zoom: int = 12) -> Column:
    """struct<tile_x, tile_y> of the Web Mercator tile holding the point."""
    size = float(2**zoom)
    p = F.radians(lat)
    tx = F.floor((lng + 180.0) / 360.0 * size)
    ty = F.floor((1.0 - F.ln(F.tan(p) + 1.0 / F.cos(p)) / math.pi) / 2.0 * size)
    return F.struct(tx.cast("long").alias("tile_x"), ty.cast("long").alias("tile_y"))
