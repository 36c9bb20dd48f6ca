"""Traffic conflicts: simultaneous reports of aircraft that will come too close to each other.

Each aircraft is followed along its great circle for ten minutes, in slices of five. In each
slice it enters the cells of a grid through space that its path, widened by half the
separation, touches. Two aircraft closer than the separation have the point halfway between
them in a common cell, so an equality join on time, slice and cell finds every conflict and
compares no aircraft with distant ones. The exact moment is then solved for the few pairs left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofence.functions import sphere
from aerofence.operators import risk
from aerofence.operators.flights import deduplicate
from aerofence.operators.tracks import METRES_PER_NAUTICAL_MILE

RADIANS_PER_NAUTICAL_MILE = METRES_PER_NAUTICAL_MILE / sphere.EARTH_RADIUS_M
SEPARATION = 5 * RADIANS_PER_NAUTICAL_MILE
SEPARATION_FT = 1000.0
HORIZON_MINUTES = 10
SLICE_MINUTES = 5
# Edge of a grid cell, and the longest piece of a path that is placed at once, in earth radii.
CELL = 60 * RADIANS_PER_NAUTICAL_MILE
# Half the separation, and how far a piece may bend beyond the box of its ends.
PAD = SEPARATION / 2 + 1 - math.cos(CELL / 2) + 1e-9

AXES = ("x", "y", "z")
PATH = [*(f"p{a}" for a in AXES), *(f"d{a}" for a in AXES), "turn", "altitude", "climb"]


def _at(angle: Column, side: str = "") -> list[Column]:
    """The place on the path after ``angle`` radians."""
    return [F.cos(angle) * F.col(f"{side}p{a}") + F.sin(angle) * F.col(f"{side}d{a}") for a in AXES]


def paths(flights: DataFrame) -> DataFrame:
    """``created_at, icao24`` and the path of each airborne report of an identified aircraft.

    The path is its place ``p``, direction ``d``, speed ``turn`` in radians a minute, altitude and
    ``climb`` in feet a minute; an unknown climb is none. Infinite values give no path.
    """
    reports = risk.airborne(flights).where((F.col("icao24") != "") & F.col("longitude").between(-180, 180))
    for name in ("altitude", "heading", "velocity"):
        reports = reports.where(F.abs(name) < float("inf"))
    climb = F.coalesce(F.nanvl("vertical_rate", F.lit(0.0)), F.lit(0.0))
    place = sphere.unit_vector(F.col("longitude"), F.col("latitude"))
    course = sphere.course_vector(F.col("longitude"), F.col("latitude"), F.col("heading"))
    return deduplicate(reports).where(F.abs(climb) < float("inf")).select(
        "created_at", "icao24", *[v.alias(f"p{a}") for a, v in zip(AXES, place)], *[v.alias(f"d{a}") for a, v in zip(AXES, course)],
        (F.col("velocity") * RADIANS_PER_NAUTICAL_MILE / 60).alias("turn"), "altitude", climb.alias("climb"))


def _placed(aircraft: DataFrame) -> DataFrame:
    """One row per path, ``slice`` and ``cell``, which stands for a cell's number along each axis."""
    # After a full circle the path repeats itself, which bounds the pieces at any speed.
    length = F.least(F.col("turn") * SLICE_MINUTES, F.lit(2 * math.pi))
    pieces = aircraft.withColumn("_length", length).withColumn("_n", F.ceil(F.col("_length") / CELL).cast("int"))
    pieces = pieces.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n") * (HORIZON_MINUTES // SLICE_MINUTES) - 1)))
    pieces = pieces.withColumn("slice", F.floor(F.col("_i") / F.col("_n")).cast("int"))
    start = F.col("turn") * SLICE_MINUTES * F.col("slice") + F.col("_i") % F.col("_n") * F.col("_length") / F.col("_n")
    ends = zip(AXES, _at(F.col("_start")), _at(F.col("_start") + F.col("_length") / F.col("_n")))
    boxes = pieces.withColumn("_start", start).select(
        "created_at", "icao24", *PATH, "slice",
        *[F.sequence(F.floor((F.least(a, b) - PAD) / CELL), F.floor((F.greatest(a, b) + PAD) / CELL)).alias(axis) for axis, a, b in ends])
    for axis in AXES:
        boxes = boxes.withColumn(axis, F.explode(axis))
    return boxes.withColumn("cell", F.xxhash64(*AXES)).drop(*AXES)


def first_conflict(a: np.ndarray, b: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Minutes until two paths are in conflict, between ``start`` and ``end``; NaN if never.

    ``a`` and ``b`` hold one row per pair and the columns ``PATH``. The cosine of the angle between the
    aircraft is a sum of two waves, whose curvature is bounded. Each step goes as far as that
    bound allows without passing the moment at which the separation is lost.
    """
    gap, closing = a[:, 7] - b[:, 7], a[:, 8] - b[:, 8]
    with np.errstate(divide="ignore", invalid="ignore"):
        bounds = np.sort([(-SEPARATION_FT - gap) / closing, (SEPARATION_FT - gap) / closing], axis=0)
    level, apart = closing == 0, np.abs(gap) >= SEPARATION_FT
    time = np.where(level, start, np.maximum(start, bounds[0])).astype(float)
    end = np.where(level, np.where(apart, -1.0, end), np.minimum(end, bounds[1]))

    def product(i: int, j: int) -> np.ndarray:
        return (a[:, i:i + 3] * b[:, j:j + 3]).sum(axis=1)

    pp, pd_, dp, dd = product(0, 0), product(0, 3), product(3, 0), product(3, 3)
    slow, fast = a[:, 6] - b[:, 6], a[:, 6] + b[:, 6]
    waves = np.stack([pp + dd, dp - pd_, pp - dd, dp + pd_]) / 2
    bend = slow ** 2 * np.hypot(waves[0], waves[1]) + fast ** 2 * np.hypot(waves[2], waves[3])
    found, open_ = np.full(len(a), np.nan), np.flatnonzero(time < end)
    while len(open_):
        t, (c1, s1, c2, s2), u, v = time[open_], waves[:, open_], slow[open_], fast[open_]
        missing = math.cos(SEPARATION) - (c1 * np.cos(u * t) + s1 * np.sin(u * t) + c2 * np.cos(v * t) + s2 * np.sin(v * t))
        met = missing <= 1e-14
        found[open_[met]] = t[met]
        slope = u * (s1 * np.cos(u * t) - c1 * np.sin(u * t)) + v * (s2 * np.cos(v * t) - c2 * np.sin(v * t))
        root = np.sqrt(slope ** 2 + 2 * bend[open_] * np.maximum(missing, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(slope > 0, 2 * missing / (slope + root), (root - slope) / bend[open_])
        time[open_] = t + np.where(np.isnan(step), np.inf, step)
        open_ = open_[~met & (time[open_] < end[open_])]
    return found


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        a, b = (pairs[[f"{side}_{c}" for c in PATH]].to_numpy(float) for side in "ab")
        start = pairs["slice"].to_numpy(float) * SLICE_MINUTES
        out = pairs[["created_at", "icao24_a", "icao24_b"]].assign(minutes=first_conflict(a, b, start, start + SLICE_MINUTES))
        yield out[out["minutes"].notna()]


def traffic_conflicts(flights: DataFrame) -> DataFrame:
    """``created_at, icao24_a, icao24_b, minutes``: pairs that lose separation within ten minutes.

    Both hold course, speed and climb. They are in conflict while under 5 nautical miles and under 1,000 feet
    apart; ``minutes`` is when that begins, 0 if it already has. Of several reports of an aircraft
    in one micro-batch, the earliest conflict counts. Repeated reports don't matter.
    """
    placed = _placed(paths(flights))
    keys = ["created_at", "slice", "cell"]

    def side(name: str) -> DataFrame:
        return placed.select(*keys, F.col("icao24").alias(f"icao24_{name}"), *[F.col(c).alias(f"{name}_{c}") for c in PATH])

    # Only pairs that can get close within the slice, judged by its middle, are solved.
    half = SLICE_MINUTES / 2
    middle = F.col("slice") * SLICE_MINUTES + half
    chord = sum((x - y) ** 2 for x, y in zip(_at(F.col("a_turn") * middle, "a_"), _at(F.col("b_turn") * middle, "b_")))
    reach = F.lit(SEPARATION + 1e-9) + (F.col("a_turn") + F.col("b_turn")) * half
    climb = F.col("a_climb") - F.col("b_climb")
    height = F.abs(F.col("a_altitude") - F.col("b_altitude") + climb * middle)
    # Spark cannot foresee how many cells a path has, so it must not broadcast a side.
    near = side("a").hint("merge").join(side("b"), keys).where(
        (F.col("icao24_a") < F.col("icao24_b")) & (height <= F.lit(SEPARATION_FT + 1e-3) + F.abs(climb) * half) & (chord <= reach * reach))
    columns = ["created_at", "slice", "icao24_a", "icao24_b", *(f"{s}_{c}" for s in "ab" for c in PATH)]
    solved = near.select(*columns).mapInPandas(_solve, "created_at timestamp, icao24_a string, icao24_b string, minutes double")
    return solved.groupBy("created_at", "icao24_a", "icao24_b").agg(F.min("minutes").alias("minutes"))
