"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than building wide feature lists.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A feature matrix generates a few hundred classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up checkpoints that become obsolete during boosting iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Defaults applied only when the cluster configuration does not set a value.
_DEFAULT_SETTINGS = {
    # Optimize skewed joins even if this adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk: it never expires, because late receipts can arrive for any date.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session, or reuse the one configured by ``spark-submit``.

    Results do not depend on these settings or on the session time zone.
    """
    builder = SparkSession.builder.appName("supplycast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
