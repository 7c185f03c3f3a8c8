"""Map projection and colour-scale placement as column arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def albers_xy(lon: Column, lat: Column, lat1: float = 39.0, lat2: float = 45.0,
              lat0: float = 23.0, lon0: float = -96.0) -> tuple[Column, Column]:
    """Albers equal-area conic on the unit sphere (Snyder 1987, spherical form).

    Inputs are degrees; the constants n, C and rho(lat0) fold on the driver.
    """
    p1, p2, p0 = math.radians(lat1), math.radians(lat2), math.radians(lat0)
    n = (math.sin(p1) + math.sin(p2)) / 2.0
    c = math.cos(p1) ** 2 + 2.0 * n * math.sin(p1)
    rho0 = math.sqrt(c - 2.0 * n * math.sin(p0)) / n
    rho = F.sqrt(F.lit(c) - F.lit(2.0 * n) * F.sin(F.radians(lat))) / F.lit(n)
    theta = F.lit(n) * F.radians(lon - F.lit(lon0))
    return rho * F.sin(theta), F.lit(rho0) - rho * F.cos(theta)


def diverging_position(value: Column, max_abs: Column, mid: float = 0.0) -> Column:
    """Place a value on a 0..1 scale centred on ``mid``; NULL stays NULL.

    ``max_abs`` is the largest |value - mid| over the rows being drawn.
    """
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(max_abs == 0, F.lit(0.5))
            .otherwise(F.lit(0.5) + (value - F.lit(mid)) / (F.lit(2.0) * max_abs)))
