"""Session helpers: a tuned SparkSession builder and shared-storage lookup."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # A repeated key in a JSON object is legal; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Checkpointed per-job tables (numbered pairs of each micro-batch) are removed once
    # nothing references them, so a long-running stream does not accumulate them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "aerofence", **conf: str) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs are tuned for.

    Extra settings are passed as a dict, for example ``**{"spark.sql.shuffle.partitions": "8"}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only when it is
    unset (a local test session) is a fresh folder created and registered, so that the
    same session keeps using it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if configured and not context_dir:
        # Set on a running session: make checkpoints use it too.
        spark.sparkContext.setCheckpointDir(configured)
    current = configured or context_dir
    if current:
        return current.rstrip("/")
    folder = tempfile.mkdtemp(prefix="aerofence-")
    spark.sparkContext.setCheckpointDir(folder)
    try:
        spark.conf.set("spark.checkpoint.dir", folder)
    except Exception:
        # Some sessions refuse to change core settings at run time; the context's
        # checkpoint folder set above is what checkpoints use either way.
        pass
    return folder


def new_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        import uuid

        return f"{base}/{name}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)
