"""Size bounds for broadcasts, and materializing small derived tables.

Reference tables (zones, borders, gazetteer) are small by nature, but nothing stops a
caller from passing a large one. The operators measure a derived reference table first
and broadcast it only within ``MAX_BROADCAST_ROWS``; beyond that they leave the join to a
regular (shuffle) join instead of shipping an unbounded relation to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Defaults sized for reference data: a few million narrow rows or edges at most.
MAX_BROADCAST_ROWS = 5_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write a small derived table once and read it back, cutting its lineage.

    Used for reference-data indexes that a job reads several times (size check, joins).
    The data goes to the session's shared checkpoint folder, so a lost executor does not
    force the index to be rebuilt.
    """
    from aerofence.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
