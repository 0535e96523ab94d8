"""Distances and map projections as column arithmetic.

The projection is the Transverse Mercator grid the city's layers use
(GRS 1980, central meridian -76.5 degrees, scale 0.9999, false easting
304800 m). Forward and inverse use the series of Snyder, *Map Projections:
A Working Manual* (USGS Professional Paper 1395, 1987), accurate to well
under a millimetre within a few degrees of the central meridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# GRS 1980 / WGS-84 ellipsoid (semi-major axis in metres, inverse flattening).
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
WGS84_INV_F = 298.257223563

# Parameters of the city's Transverse Mercator grid.
TM_CENTRAL_MERIDIAN = -76.5
TM_SCALE = 0.9999
TM_FALSE_EASTING = 304800.0
TM_FALSE_NORTHING = 0.0


def _all_present(*cols: Column) -> Column:
    cond = cols[0].isNotNull()
    for c in cols[1:]:
        cond = cond & c.isNotNull()
    return cond


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Spherical law of cosines distance in km (R = 6371 km).

    The cosine is clamped to [-1, 1] so identical points give 0, not NaN; a NULL
    coordinate gives NULL.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    cosine = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon2) - F.radians(lon1))
    clamped = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cosine))
    return F.when(_all_present(lat1, lon1, lat2, lon2), F.lit(EARTH_RADIUS_KM) * F.acos(clamped))


def geodesic_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, iterations: int = 12, inv_f: float = WGS84_INV_F
) -> Column:
    """Ellipsoidal (WGS-84) distance in km between two points given in degrees.

    Vincenty's inverse formula (Survey Review 23, 1975). The iteration on the
    auxiliary longitude runs inside one ``aggregate`` expression, so the plan
    stays small; for points up to several hundred km apart it converges far
    below a millimetre in a dozen steps. Coincident points give 0.
    """
    a = GRS80_A
    f = 1.0 / inv_f
    b = (1.0 - f) * a
    u1 = F.atan(F.lit(1.0 - f) * F.tan(F.radians(lat1)))
    u2 = F.atan(F.lit(1.0 - f) * F.tan(F.radians(lat2)))
    start = F.struct(
        F.radians(lon2 - lon1).alias("lam"),
        F.radians(lon2 - lon1).alias("big_l"),
        F.sin(u1).alias("su1"), F.cos(u1).alias("cu1"), F.sin(u2).alias("su2"), F.cos(u2).alias("cu2"),
    )

    def terms(s: Column) -> dict[str, Column]:
        sin_s = F.sqrt(
            F.pow(s["cu2"] * F.sin(s["lam"]), 2) + F.pow(s["cu1"] * s["su2"] - s["su1"] * s["cu2"] * F.cos(s["lam"]), 2)
        )
        cos_s = s["su1"] * s["su2"] + s["cu1"] * s["cu2"] * F.cos(s["lam"])
        sin_a = F.when(sin_s == 0, F.lit(0.0)).otherwise(s["cu1"] * s["cu2"] * F.sin(s["lam"]) / sin_s)
        c2a = F.lit(1.0) - sin_a * sin_a
        c2sm = F.when(c2a == 0, F.lit(0.0)).otherwise(cos_s - F.lit(2.0) * s["su1"] * s["su2"] / c2a)
        return {"sin_s": sin_s, "cos_s": cos_s, "sig": F.atan2(sin_s, cos_s), "sin_a": sin_a, "c2a": c2a, "c2sm": c2sm}

    def with_terms(s: Column) -> Column:
        return s.withField("t", F.struct(*[v.alias(k) for k, v in terms(s).items()]))

    def step(s: Column, phase: Column) -> Column:
        # Phases alternate: 1 updates lam from the stored terms, 0 recomputes the
        # terms from the new lam. Storing the terms in the state keeps every
        # reference to them a field access, so the expression stays small.
        t = s["t"]
        cc = F.lit(f / 16.0) * t["c2a"] * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * t["c2a"]))
        new_lam = s["big_l"] + (F.lit(1.0) - cc) * F.lit(f) * t["sin_a"] * (
            t["sig"] + cc * t["sin_s"] * (t["c2sm"] + cc * t["cos_s"] * (F.lit(-1.0) + F.lit(2.0) * t["c2sm"] * t["c2sm"]))
        )
        return F.when(phase == 1, s.withField("lam", new_lam)).otherwise(with_terms(s))

    def finish(s: Column) -> Column:
        t = s["t"]
        u_sq = t["c2a"] * F.lit((a * a - b * b) / (b * b))
        big_a = F.lit(1.0) + u_sq / 16384 * (F.lit(4096.0) + u_sq * (F.lit(-768.0) + u_sq * (F.lit(320.0) - 175 * u_sq)))
        big_b = u_sq / 1024 * (F.lit(256.0) + u_sq * (F.lit(-128.0) + u_sq * (F.lit(74.0) - 47 * u_sq)))
        c2 = t["c2sm"]
        d_sigma = big_b * t["sin_s"] * (
            c2 + big_b / 4 * (
                t["cos_s"] * (F.lit(-1.0) + 2 * c2 * c2)
                - big_b / 6 * c2 * (F.lit(-3.0) + 4 * t["sin_s"] * t["sin_s"]) * (F.lit(-3.0) + 4 * c2 * c2)
            )
        )
        return F.when(t["sin_s"] == 0, F.lit(0.0)).otherwise(F.lit(b) * big_a * (t["sig"] - d_sigma) / 1000.0)

    phases = F.flatten(F.array_repeat(F.array(F.lit(1), F.lit(0)), iterations))
    loop = F.aggregate(phases, with_terms(start), step, finish)
    return F.when(_all_present(lat1, lon1, lat2, lon2), loop)


def _ellipsoid(inv_f: float = GRS80_INV_F) -> tuple[float, float, float]:
    f = 1.0 / inv_f
    e2 = 2 * f - f * f
    ep2 = e2 / (1 - e2)
    return GRS80_A, e2, ep2


def _meridian_arc(phi: Column, a: float, e2: float) -> Column:
    e4, e6 = e2 * e2, e2 * e2 * e2
    return F.lit(a) * (
        F.lit(1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * phi
        - F.lit(3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * F.sin(2 * phi)
        + F.lit(15 * e4 / 256 + 45 * e6 / 1024) * F.sin(4 * phi)
        - F.lit(35 * e6 / 3072) * F.sin(6 * phi)
    )


def tm_forward(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Grid easting and northing in metres of a latitude and longitude in degrees."""
    a, e2, ep2 = _ellipsoid()
    k0 = TM_SCALE
    phi = F.radians(lat)
    n = F.lit(a) / F.sqrt(F.lit(1.0) - F.lit(e2) * F.pow(F.sin(phi), 2))
    t = F.pow(F.tan(phi), 2)
    c = F.lit(ep2) * F.pow(F.cos(phi), 2)
    aa = F.radians(lon - F.lit(TM_CENTRAL_MERIDIAN)) * F.cos(phi)
    m = _meridian_arc(phi, a, e2)
    x = F.lit(TM_FALSE_EASTING) + F.lit(k0) * n * (
        aa
        + (F.lit(1.0) - t + c) * F.pow(aa, 3) / 6
        + (F.lit(5.0) - 18 * t + t * t + 72 * c - F.lit(58 * ep2)) * F.pow(aa, 5) / 120
    )
    y = F.lit(TM_FALSE_NORTHING) + F.lit(k0) * (
        m
        + n
        * F.tan(phi)
        * (
            aa * aa / 2
            + (F.lit(5.0) - t + 9 * c + 4 * c * c) * F.pow(aa, 4) / 24
            + (F.lit(61.0) - 58 * t + t * t + 600 * c - F.lit(330 * ep2)) * F.pow(aa, 6) / 720
        )
    )
    return x, y


def tm_inverse(x: Column, y: Column) -> tuple[Column, Column]:
    """Latitude and longitude in degrees of a grid easting and northing in metres."""
    a, e2, ep2 = _ellipsoid()
    k0 = TM_SCALE
    e4, e6 = e2 * e2, e2 * e2 * e2
    m = (y - F.lit(TM_FALSE_NORTHING)) / F.lit(k0)
    mu = m / F.lit(a * (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256))
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    phi1 = (
        mu
        + F.lit(3 * e1 / 2 - 27 * e1**3 / 32) * F.sin(2 * mu)
        + F.lit(21 * e1**2 / 16 - 55 * e1**4 / 32) * F.sin(4 * mu)
        + F.lit(151 * e1**3 / 96) * F.sin(6 * mu)
        + F.lit(1097 * e1**4 / 512) * F.sin(8 * mu)
    )
    sin1 = F.sin(phi1)
    c1 = F.lit(ep2) * F.pow(F.cos(phi1), 2)
    t1 = F.pow(F.tan(phi1), 2)
    w = F.lit(1.0) - F.lit(e2) * sin1 * sin1
    n1 = F.lit(a) / F.sqrt(w)
    r1 = F.lit(a * (1 - e2)) / F.pow(w, 1.5)
    d = (x - F.lit(TM_FALSE_EASTING)) / (n1 * F.lit(k0))
    phi = phi1 - (n1 * F.tan(phi1) / r1) * (
        d * d / 2
        - (F.lit(5.0) + 3 * t1 + 10 * c1 - 4 * c1 * c1 - F.lit(9 * ep2)) * F.pow(d, 4) / 24
        + (F.lit(61.0) + 90 * t1 + 298 * c1 + 45 * t1 * t1 - F.lit(252 * ep2) - 3 * c1 * c1) * F.pow(d, 6) / 720
    )
    lam = (
        d
        - (F.lit(1.0) + 2 * t1 + c1) * F.pow(d, 3) / 6
        + (F.lit(5.0) - 2 * c1 + 28 * t1 - 3 * c1 * c1 + F.lit(8 * ep2) + 24 * t1 * t1) * F.pow(d, 5) / 120
    ) / F.cos(phi1)
    return F.degrees(phi), F.lit(TM_CENTRAL_MERIDIAN) + F.degrees(lam)


def point_struct(lon: Column, lat: Column, srid: int = 4326) -> Column:
    """A point value: longitude first, with its spatial reference id."""
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("x"), lat.alias("y"), F.lit(srid).alias("srid")))


def point_wkt(lon: Column, lat: Column) -> Column:
    """Well-known text of a point, for export."""
    return F.format_string("POINT (%s %s)", lon.cast("string"), lat.cast("string"))
