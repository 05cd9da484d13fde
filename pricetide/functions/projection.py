"""Lambert conformal conic projection (two standard parallels) as column math.

Formulas follow Snyder, *Map Projections: A Working Manual* (USGS Professional
Paper 1395, 1987), chapter 15. Constants of the cone are computed once on the
driver; each row evaluates only t(phi), rho and theta.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LambertConformalConic:
    semi_major: float
    inverse_flattening: float
    parallel_1: float  # degrees
    parallel_2: float  # degrees
    origin_lat: float  # degrees
    origin_lon: float  # degrees
    false_easting: float = 0.0
    false_northing: float = 0.0

    @property
    def _e(self) -> float:
        f = 1.0 / self.inverse_flattening
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self._e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self._e
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    def cone(self) -> tuple[float, float, float]:
        """(n, a*F, rho0) of the projection."""
        p1, p2, p0 = (math.radians(v) for v in (self.parallel_1, self.parallel_2, self.origin_lat))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        a_f = self.semi_major * m1 / (n * t1 ** n)
        return n, a_f, a_f * t0 ** n

    def columns(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Planar (x, y) in metres for longitude/latitude columns in degrees."""
        n, a_f, rho0 = self.cone()
        e = self._e
        phi = F.radians(lat)
        es = F.lit(e) * F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(e / 2))
        rho = F.lit(a_f) * F.pow(t, F.lit(n))
        theta = F.lit(n) * (F.radians(lon) - F.lit(math.radians(self.origin_lon)))
        x = F.lit(self.false_easting) + rho * F.sin(theta)
        y = F.lit(self.false_northing + rho0) - rho * F.cos(theta)
        valid = lon.isNotNull() & lat.isNotNull()
        return F.when(valid, x), F.when(valid, y)


# EPSG:3347, Statistics Canada Lambert: GRS80 ellipsoid, standard parallels 49N
# and 77N, origin 63.390675N 91°52'W, false easting 6,200,000 m and false
# northing 3,000,000 m.
EPSG_3347 = LambertConformalConic(
    semi_major=6378137.0,
    inverse_flattening=298.257222101,
    parallel_1=49.0,
    parallel_2=77.0,
    origin_lat=63.390675,
    origin_lon=-(91.0 + 52.0 / 60.0),
    false_easting=6200000.0,
    false_northing=3000000.0,
)


def project(lon: Column, lat: Column, crs: LambertConformalConic = EPSG_3347) -> tuple[Column, Column]:
    """Project WGS84 degrees (taken as already on the target datum) to (x, y)."""
    return crs.columns(lon, lat)
