"""Spark session settings that the library depends on."""

from pyspark.sql import SparkSession

# Settings that take effect only when a session starts. Results do not depend on them.
STARTUP_SETTINGS = {
    # Long-running streams checkpoint in every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A batch can exceed the default codegen cache size of 100 classes, forcing them all to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "500",
    # Capturing the call site of every Column operation costs as much per batch as query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_REQUIRED_SETTINGS = {
    # Use UTC for day and hour boundaries and for timestamp strings.
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results, plus tuning defaults for any options not already set."""
    tuning_defaults = {
        # Size estimates ignore how much compressed, nested data expands. Broadcast based on runtime sizes only.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        # A small load that spans many day partitions is slow to write from a single task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        # List partition directories with about one task per core rather than one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            spark.sparkContext.defaultParallelism, 16
        ),
        # With the 4 MB default, many small day partitions cause the few large ones to be packed into one task.
        "spark.sql.files.openCostInBytes": "256k",
        # Use the JVM's case mappings, since loading the ICU tables takes seconds on every executor.
        "spark.sql.icu.caseMappings.enabled": "false",
    }
    missing_settings = {
        key: value
        for key, value in tuning_defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (_REQUIRED_SETTINGS | missing_settings).items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "tickvault") -> SparkSession:
    """Start a configured session. Master, memory and ``spark.checkpoint.dir`` come from the cluster."""
    return configure(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
