"""Table maintenance and simple queries against DuckDB SQL over the same files."""

import pytest

from aerofence import jobs
from aerofence.operators import flights


def test_keep_latest_batch_drops_files(spark, sf001):
    """The purge removes the superseded partitions from storage, not just from the result."""
    from aerofence.plans import publish

    catalog = jobs.new_catalog(spark, "purge-test")
    from aerofence.sources.tables import Tables

    catalog.append_flights(Tables(spark, sf001).flights)
    before = len(spark.sql(f"SHOW PARTITIONS {catalog.name('flights')}").collect())
    dropped = publish.purge_to_latest_batch(catalog)
    after = len(spark.sql(f"SHOW PARTITIONS {catalog.name('flights')}").collect())
    assert dropped > 0 and after == before - dropped
    assert len(catalog.table("flights").inputFiles()) <= after
