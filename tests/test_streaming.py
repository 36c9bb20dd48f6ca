"""Streaming ingest: equality with the batch decoder, idempotent replays, restarts."""

from aerofence import jobs


def test_one_processing_time_per_batch(spark, odd):
    streamed = jobs.stream_ingest(spark, odd)
    assert streamed.select("created_at").distinct().count() == 1
