"""Distances on the WGS84 ellipsoid as native Spark expressions.

Spark has no geodesic function, so the distance is Vincenty's inverse
formula (Survey Review 23(176), 1975), unrolled to a fixed number of
iterations. Each iteration lands in its own projection: Catalyst keeps
them apart because their expressions are reused several times, so the
plan stays small and whole-stage codegen fuses them into one loop.

A filter on the final distance would be rewritten by predicate pushdown
into one copy of the whole unrolled expression per use, which grows
exponentially. The distance is therefore emitted through a one-element
generator (``explode(array(d))``): filters on a generator's output are
never pushed below it.

Vincenty converges linearly with a factor close to the flattening
(about 1/300) per step; six steps reach well under a millimetre for any
pair up to about 18,000 km apart. Nearly antipodal points, where the formula
stops converging, are measured by :func:`geodesic_m`: it splits the path
where it crosses the belt halfway between them.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# Smallest radius of curvature of the ellipsoid (the meridian radius at
# the equator, b^2 / a). Dividing a distance by it gives an angle that is
# never smaller than the true one, so boxes built from it never cut a match.
MIN_CURVATURE_RADIUS = WGS84_B ** 2 / WGS84_A

VINCENTY_ITERATIONS = 6
# Up to this distance the unrolled formula is exact to well under a millimetre.
CONVERGED_M = 17_900_000.0


def _lit(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def wrap_longitude(lon: Column) -> Column:
    """Longitude wrapped into [-180, 180); one that lies there stays exactly as it is."""
    return F.when((lon >= -180.0) & (lon < 180.0), lon).otherwise(F.pmod(lon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0))


def with_geodesic_distance(df: DataFrame, lat1, lon1, lat2, lon2,
                           out: str = "distance_m",
                           iterations: int = VINCENTY_ITERATIONS) -> DataFrame:
    """Add ``out``: metres on the WGS84 ellipsoid between two points.

    Each point is given as latitude and longitude in degrees, each either a
    column name, a Column or a number. NULL coordinates give a NULL
    distance. The result column can be filtered on safely (see module
    docstring).
    """
    p = "_g" + uuid.uuid4().hex[:8] + "_"
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    rad = math.pi / 180.0
    cols = df.columns
    # Reduced latitudes and longitude difference.
    df = df.withColumns({
        p + "u1": F.atan(F.lit(1 - f) * F.tan(_lit(lat1) * F.lit(rad))),
        p + "u2": F.atan(F.lit(1 - f) * F.tan(_lit(lat2) * F.lit(rad))),
        p + "L": (F.pmod(_lit(lon2) - _lit(lon1) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)) * F.lit(rad),
    })
    df = df.withColumns({
        p + "su1": F.sin(F.col(p + "u1")), p + "cu1": F.cos(F.col(p + "u1")),
        p + "su2": F.sin(F.col(p + "u2")), p + "cu2": F.cos(F.col(p + "u2")),
        p + "lam": F.col(p + "L"),
    })
    su1, cu1 = F.col(p + "su1"), F.col(p + "cu1")
    su2, cu2 = F.col(p + "su2"), F.col(p + "cu2")

    def sigma_terms(frame: DataFrame) -> DataFrame:
        lam = F.col(p + "lam")
        frame = frame.withColumns({
            p + "sl": F.sin(lam), p + "cl": F.cos(lam),
        })
        sl, cl = F.col(p + "sl"), F.col(p + "cl")
        frame = frame.withColumns({
            p + "ss": F.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl),
            p + "cs": su1 * su2 + cu1 * cu2 * cl,
        })
        ss, cs = F.col(p + "ss"), F.col(p + "cs")
        frame = frame.withColumns({
            p + "sig": F.atan2(ss, cs),
            # Coincident points: sin(sigma) = 0, so alpha is irrelevant.
            p + "sa": F.coalesce(F.try_divide(cu1 * cu2 * sl, ss), F.lit(0.0)),
        })
        sa = F.col(p + "sa")
        frame = frame.withColumn(p + "c2a", F.lit(1.0) - sa * sa)
        c2a = F.col(p + "c2a")
        # Equatorial lines: cos^2(alpha) = 0, and cos(2 sigma_m) is taken as 0.
        frame = frame.withColumn(
            p + "c2m", F.coalesce(cs - F.try_divide(F.lit(2.0) * su1 * su2, c2a), F.lit(0.0)))
        return frame

    for _ in range(iterations):
        df = sigma_terms(df)
        c2a, sa = F.col(p + "c2a"), F.col(p + "sa")
        sig, ss, cs, c2m = F.col(p + "sig"), F.col(p + "ss"), F.col(p + "cs"), F.col(p + "c2m")
        df = df.withColumn(p + "C", F.lit(f / 16) * c2a * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * c2a)))
        C = F.col(p + "C")
        df = df.withColumn(p + "lam", F.col(p + "L") + (F.lit(1.0) - C) * F.lit(f) * sa * (
            sig + C * ss * (c2m + C * cs * (F.lit(-1.0) + F.lit(2.0) * c2m * c2m))))
    df = sigma_terms(df)
    c2a, sig, ss, cs, c2m = (F.col(p + n) for n in ("c2a", "sig", "ss", "cs", "c2m"))
    df = df.withColumn(p + "u2sq", c2a * F.lit((a * a - b * b) / (b * b)))
    u2 = F.col(p + "u2sq")
    df = df.withColumns({
        p + "A": F.lit(1.0) + u2 / F.lit(16384.0) * (F.lit(4096.0) + u2 * (F.lit(-768.0) + u2 * (F.lit(320.0) - F.lit(175.0) * u2))),
        p + "B": u2 / F.lit(1024.0) * (F.lit(256.0) + u2 * (F.lit(-128.0) + u2 * (F.lit(74.0) - F.lit(47.0) * u2))),
    })
    A, B = F.col(p + "A"), F.col(p + "B")
    dsig = B * ss * (c2m + B / F.lit(4.0) * (
        cs * (F.lit(-1.0) + F.lit(2.0) * c2m * c2m)
        - B / F.lit(6.0) * c2m * (F.lit(-3.0) + F.lit(4.0) * ss * ss) * (F.lit(-3.0) + F.lit(4.0) * c2m * c2m)))
    dist = F.lit(b) * A * (sig - dsig)
    # The one-element generator is a barrier against predicate pushdown.
    return df.select(*cols, F.explode(F.array(dist)).alias(out))


def _half_way_m(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Vincenty's inverse formula over arrays, for points far from antipodal."""
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    u1, u2 = (np.arctan((1 - f) * np.tan(np.radians(x))) for x in (lat1, lat2))
    span = np.radians(np.mod(lon2 - lon1 + 180.0, 360.0) - 180.0)
    lam = span
    for step in range(VINCENTY_ITERATIONS + 2):
        sin_s = np.hypot(np.cos(u2) * np.sin(lam), np.cos(u1) * np.sin(u2) - np.sin(u1) * np.cos(u2) * np.cos(lam))
        cos_s = np.sin(u1) * np.sin(u2) + np.cos(u1) * np.cos(u2) * np.cos(lam)
        s = np.arctan2(sin_s, cos_s)
        sin_a = np.cos(u1) * np.cos(u2) * np.sin(lam) / np.where(sin_s == 0, 1.0, sin_s)
        cos2_a = 1 - sin_a ** 2
        mid = np.where(cos2_a < 1e-15, 0.0, cos_s - 2 * np.sin(u1) * np.sin(u2) / np.maximum(cos2_a, 1e-15))
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        lam = span + (1 - c) * f * sin_a * (s + c * sin_s * (mid + c * cos_s * (2 * mid ** 2 - 1)))
    k = cos2_a * (a * a - b * b) / (b * b)
    big = 1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k)))
    small = k / 1024 * (256 + k * (-128 + k * (74 - 47 * k)))
    turn = small * sin_s * (mid + small / 4 * (cos_s * (2 * mid ** 2 - 1) - small / 6 * mid * (4 * sin_s ** 2 - 3)
                                               * (4 * mid ** 2 - 3)))
    return b * big * (s - turn)


def geodesic_m(lat0, lon0, lat, lon) -> np.ndarray:
    """Metres between points given as arrays or numbers, nearly antipodal ones included.

    Every path to the far side of the Earth crosses the belt 90 degrees away
    from the start. For a crossing point, both halves are short enough for the
    plain formula, so the distance is the smallest sum over the belt. It is a
    smooth function of the bearing with at most two dips, found by a
    golden-section search in each of 16 sectors at once.
    """
    lat0, lon0, lat, lon = (np.asarray(x, dtype=float) for x in np.broadcast_arrays(lat0, lon0, lat, lon))
    p0, p = np.radians(lat0), np.radians(lat)
    cosine = np.sin(p0) * np.sin(p) + np.cos(p0) * np.cos(p) * np.cos(np.radians(lon - lon0))
    result = _half_way_m(lat0, lon0, lat, lon)
    far = np.flatnonzero(cosine < math.cos(CONVERGED_M / WGS84_A))
    if not len(far):
        return result
    q_lat, q_lon, lat0, lon0, p0 = (x[far, None] for x in (lat, lon, lat0, lon0, p0))

    def through(bearing):
        m_lat = np.degrees(np.arcsin(np.clip(np.cos(p0) * np.cos(bearing), -1.0, 1.0)))
        m_lon = lon0 + np.degrees(np.arctan2(np.sin(bearing), -np.sin(p0) * np.cos(bearing)))
        return _half_way_m(lat0, lon0, m_lat, m_lon) + _half_way_m(m_lat, m_lon, q_lat, q_lon)

    golden = (math.sqrt(5) - 1) / 2
    low = np.tile(np.arange(16) * (math.pi / 8), (len(far), 1))
    high = low + math.pi / 8
    x, y = high - golden * (high - low), low + golden * (high - low)
    fx, fy = through(x), through(y)
    for _ in range(28):
        left = fx < fy
        low, high = np.where(left, low, x), np.where(left, y, high)
        new = np.where(left, high - golden * (high - low), low + golden * (high - low))
        value = through(new)
        x, y = np.where(left, new, y), np.where(left, x, new)
        fx, fy = np.where(left, value, fy), np.where(left, fx, value)
    result[far] = np.minimum(fx, fy).min(axis=1)
    return result


def radius_box(lat_col: Column | str, lon_col: Column | str,
               lat0: float, lon0: float, radius_m: float) -> Column:
    """A cheap latitude/longitude box that contains every point within the radius.

    Built only from comparisons against literals, so Parquet can use it to
    skip row groups. Longitudes outside [-180, 180) are let through and left
    to the exact distance test.
    """
    lat = F.col(lat_col) if isinstance(lat_col, str) else lat_col
    lon = F.col(lon_col) if isinstance(lon_col, str) else lon_col
    delta = radius_m / MIN_CURVATURE_RADIUS
    delta_deg = math.degrees(delta)
    lat_lo, lat_hi = lat0 - delta_deg, lat0 + delta_deg
    cond = (lat >= F.lit(lat_lo)) & (lat <= F.lit(lat_hi))
    if lat_hi >= 90.0 or lat_lo <= -90.0:
        return cond
    ratio = math.sin(delta) / math.cos(math.radians(lat0))
    if ratio >= 1.0:
        return cond
    dlon = math.degrees(math.asin(ratio)) * 1.000001 + 1e-9
    lo, hi = lon0 - dlon, lon0 + dlon
    outside = (lon < F.lit(-180.0)) | (lon >= F.lit(180.0))
    if lo < -180.0:
        box = (lon >= F.lit(lo + 360.0)) | (lon <= F.lit(hi))
    elif hi >= 180.0:
        box = (lon >= F.lit(lo)) | (lon <= F.lit(hi - 360.0))
    else:
        box = (lon >= F.lit(lo)) & (lon <= F.lit(hi))
    return cond & (box | outside)

