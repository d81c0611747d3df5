"""Geographic column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3959.0


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def geo_encoding(lat: Column, lon: Column, dims: int = 16, scale: float = 10000.0, keep: int | None = None) -> Column:
    """Sinusoidal position encoding of a coordinate pair (``2 * dims`` values).

    For a coordinate x with range m (90 for latitude, 180 for longitude),
    pos = x / m * scale; element 2i is sin(pos * d_i) and 2i + 1 is cos(pos * d_i)
    with d_i = exp(-ln(10000) / dims * 2i). Latitude's values come first.
    ``keep`` keeps only the first ``keep`` values per coordinate (the older
    variant encodes 32 values per coordinate and keeps 16).
    """

    def one(x: Column, m: float) -> Column:
        pos = x / F.lit(m) * F.lit(scale)
        steps = F.sequence(F.lit(0), F.lit(dims - 1))
        rate = -math.log(10000.0) / dims
        return F.transform(
            steps,
            lambda i: F.when(i % 2 == 0, F.sin(pos * F.exp(F.lit(rate) * (i - i % 2))))
            .otherwise(F.cos(pos * F.exp(F.lit(rate) * (i - i % 2)))),
        )

    if keep is None:
        return F.concat(one(lat, 90.0), one(lon, 180.0))
    return F.concat(F.slice(one(lat, 90.0), 1, keep), F.slice(one(lon, 180.0), 1, keep))


def period_encoding(lat: Column, lon: Column) -> Column:
    """Coordinates on the circle: sin/cos with period 180 for latitude and 360 for longitude."""
    a, o = F.radians(lat) * 2, F.radians(lon)
    return F.array(F.sin(a), F.cos(a), F.sin(o), F.cos(o))


def month_cycle(month: Column) -> Column:
    """Month 1-12 on the circle: [sin(2 pi m / 12), cos(2 pi m / 12)]."""
    angle = F.lit(2 * math.pi) * month / F.lit(12.0)
    return F.array(F.sin(angle), F.cos(angle))
