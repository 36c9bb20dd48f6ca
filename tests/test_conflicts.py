"""Conflicts between aircraft, against positions stepped through second by second."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from aerofence.operators import conflicts
from aerofence.sources.tables import SCHEMAS

NOON = dt.datetime(2025, 6, 14, 12, tzinfo=dt.timezone.utc)
SECONDS = np.arange(0, 600.5, 0.5)


def flight(name, lat, lon, altitude=30000.0, heading=0.0, velocity=400.0, climb=0.0, at=NOON):
    return (name, None, lat, lon, altitude, heading, velocity, climb, None, at)


def track(row):
    lat, lon, heading = (math.radians(v) for v in (row[2], row[3], row[5]))
    p = np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])
    north = np.array([-math.sin(lat) * math.cos(lon), -math.sin(lat) * math.sin(lon), math.cos(lat)])
    d = math.cos(heading) * north + math.sin(heading) * np.array([-math.sin(lon), math.cos(lon), 0])
    angle = (row[6] * 1852 / 3600 / 6371010.0 * SECONDS)[:, None]
    return np.cos(angle) * p + np.sin(angle) * d, row[4] + (row[7] or 0) * SECONDS / 60


def stepped(a, b):
    """The first half second in conflict, in minutes, or None."""
    (p, high), (q, low) = track(a), track(b)
    miles = 2 * np.arcsin(np.linalg.norm(p - q, axis=1) / 2) * 6371010.0 / 1852
    hit = np.flatnonzero((miles < 5) & (np.abs(high - low) < 1000))
    return SECONDS[hit[0]] / 60 if len(hit) else None


def found(spark, rows):
    return {(r.icao24_a, r.icao24_b, r.created_at.astimezone(dt.timezone.utc)): r.minutes
            for r in conflicts.traffic_conflicts(spark.createDataFrame(rows, SCHEMAS["flights"])).collect()}


def test_random_traffic_equals_stepping(spark):
    rng, rows = random.Random(4), []
    # Crowded skies over a plain place, a pole and the date line, with some very fast aircraft.
    for group, (lat, lon) in enumerate([(48, 9), (89, 0), (-10, 180)]):
        for i in range(45):
            east = rng.uniform(-180, 180) if lat == 89 else (lon + rng.uniform(-1.2, 1.2) + 180) % 360 - 180
            rows.append(flight(f"{group}-{i:02}", lat + rng.uniform(-1, 1), east, rng.choice([30000.0, 31000.0, 33000.0]), rng.uniform(0, 360),
                               rng.choice([120.0, 400.0, 550.0, 9000.0]), rng.choice([None, 0.0, 900.0, -1500.0])))
    got, wanted = found(spark, rows + rows[:20]), {}
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if (minutes := stepped(a, b)) is not None:
                wanted[a[0], b[0], NOON] = minutes
    assert len(wanted) > 30 and wanted.keys() <= got.keys()
    # Steps may miss conflicts shorter than half a second, or begin that much late.
    assert len(got) - len(wanted) <= 0.03 * len(wanted)
    assert all(got[key] <= minutes <= got[key] + 0.5 / 60 + 1e-6 for key, minutes in wanted.items())


def test_made_up_cases(spark):
    rows = [flight("a", 0.0, 0.0, heading=90.0), flight("b", 0.0, 1.0, heading=270.0),  # head-on, 60 miles apart
            flight("b", 0.0, 5.0, heading=270.0), flight("", 0.0, 0.0), flight("late", 0.0, 0.0, at=NOON + dt.timedelta(seconds=30)),
            flight("under", 20.0, 0.0, 29000.0), flight("over", 20.0, 0.0, 30000.0),  # exactly 1,000 feet apart
            flight("sinks", 30.0, 0.0, 32000.0, climb=-500.0), flight("stays", 30.0, 0.0, climb=float("nan")),
            flight("endless", 0.0, 0.0, velocity=float("inf")), flight("ground", 0.0, 0.0, 0.0), flight("wild", -50.0, 0.0, velocity=1e9),
            flight("off", 0.0, 360.0), flight(None, 0.0, 0.0)]
    got = {key[:2]: minutes for key, minutes in found(spark, rows).items() if "wild" not in key}
    degree = math.pi / 180 * 6371010.0 / 1852
    assert got == {("a", "b"): pytest.approx((degree - 5) / 800 * 60), ("sinks", "stays"): pytest.approx(2.0)}
    assert not found(spark, [])
