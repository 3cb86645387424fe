"""SparkSession configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These cannot be changed once a session has started.
STARTUP_SETTINGS = {
    # Jobs reuse the same generated code across models, steps and batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs about a dozen JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Long-running streams would otherwise accumulate checkpoint files from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SQL_DEFAULTS = {
    # Only affects timezone-aware input timestamps, which are read as wall-clock times in this time zone.
    "spark.sql.session.timeZone": "UTC",
    # Each task writes only a few month partitions, so it can keep a writer open for each and avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Splitting skewed join partitions for high-volume zones is worthwhile even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so their state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "curbcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and the cluster configuration override ``SQL_DEFAULTS``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
