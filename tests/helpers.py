"""Independent helpers for tests: a converged geodesic and DuckDB views."""

import math

import duckdb

A = 6378137.0
F_ = 1 / 298.257223563
B = (1 - F_) * A

PROJECT_TABLES = ("station_readings", "stations", "buoy_tracks", "well_levels", "dataset_registry",
                  "marine_signals")


def vincenty_m(lat1, lon1, lat2, lon2, tol=1e-13, max_iter=500):
    """Vincenty's inverse formula iterated until the longitude term converges."""
    if None in (lat1, lon1, lat2, lon2):
        return None
    L = math.radians(((lon2 - lon1 + 180.0) % 360.0) - 180.0)
    u1 = math.atan((1 - F_) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - F_) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = L
    for _ in range(max_iter):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * su1 * su2 / c2a if c2a != 0 else 0.0
        C = F_ / 16 * c2a * (4 + F_ * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * F_ * sa * (sig + C * ss * (c2m + C * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < tol:
            break
    u2 = c2a * (A * A - B * B) / (B * B)
    Acoef = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    Bcoef = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = Bcoef * ss * (c2m + Bcoef / 4 * (cs * (-1 + 2 * c2m * c2m)
                                          - Bcoef / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return B * Acoef * (sig - ds)


def duck(tables_dir):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(got, want):
    """Order-insensitive row comparison with a tolerance for floating sums."""
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in want), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"{x} != {y}"
