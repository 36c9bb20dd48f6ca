"""Classification rules of the risk view, as first-match ``CASE`` column expressions.

Thresholds are arguments with the production values as defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk labels; the emoji is part of the value shown on the dashboard.
LABEL_CRITICAL = "🔴 CRITICAL"
LABEL_HIGH = "🟠 HIGH"
LABEL_MEDIUM = "🟡 MEDIUM"
LABEL_LOW = "🟢 LOW"

# Score matrix: (at distance 0, within the near band, farther) per exact severity.
SCORES = {
    "CLOSED": (10, 7, 2),
    "HIGH RISK": (7, 5, 2),
    "RESTRICTED": (5, 3, 2),
}
OTHER_SCORES = (3, 2, 2)


def zone_status(miles: Column, near: float = 69, approaching: float = 138) -> Column:
    """INSIDE at 0, NEAR up to ``near`` miles, APPROACHING up to ``approaching``, else null."""
    return (
        F.when(miles == 0, F.lit("INSIDE"))
        .when(miles <= near, F.lit("NEAR"))
        .when(miles <= approaching, F.lit("APPROACHING"))
    )


def risk_score(miles: Column, severity: Column, near: float = 69) -> Column:
    """Score from distance band and exact (case-sensitive) severity; unknown severities fall back."""

    def by_severity(index: int) -> Column:
        expr = None
        for name, scores in SCORES.items():
            expr = (F.when(severity == name, F.lit(scores[index])) if expr is None
                    else expr.when(severity == name, F.lit(scores[index])))
        return expr.otherwise(F.lit(OTHER_SCORES[index]))

    return (
        F.when(miles == 0, by_severity(0))
        .when(miles <= near, by_severity(1))
        .otherwise(by_severity(2))
        .cast("long")
    )


def risk_label(score: Column) -> Column:
    return (
        F.when(score >= 8, F.lit(LABEL_CRITICAL))
        .when(score >= 5, F.lit(LABEL_HIGH))
        .when(score >= 3, F.lit(LABEL_MEDIUM))
        .otherwise(F.lit(LABEL_LOW))
    )


def flight_phase(vertical_rate: Column) -> Column:
    """CLIMBING above 500 ft/min, DESCENDING below -500, else CRUISING (null included)."""
    return (
        F.when(vertical_rate > 500, F.lit("CLIMBING"))
        .when(vertical_rate < -500, F.lit("DESCENDING"))
        .otherwise(F.lit("CRUISING"))
    )


def speed_category(velocity: Column) -> Column:
    return (
        F.when(velocity > 500, F.lit("HIGH SPEED"))
        .when(velocity > 300, F.lit("CRUISE SPEED"))
        .when(velocity > 100, F.lit("LOW SPEED"))
        .otherwise(F.lit("SLOW"))
    )


def altitude_category(altitude: Column) -> Column:
    return (
        F.when(altitude > 35000, F.lit("HIGH ALTITUDE"))
        .when(altitude > 20000, F.lit("MID ALTITUDE"))
        .when(altitude > 10000, F.lit("LOW ALTITUDE"))
        .otherwise(F.lit("VERY LOW"))
    )


def heading_direction(heading: Column) -> Column:
    """Compass sector; the boundaries follow the first-match order NORTH, EAST, SOUTH, WEST."""
    return (
        F.when(heading.between(0, 45) | heading.between(315, 360), F.lit("NORTH"))
        .when(heading.between(45, 135), F.lit("EAST"))
        .when(heading.between(135, 225), F.lit("SOUTH"))
        .when(heading.between(225, 315), F.lit("WEST"))
    )
