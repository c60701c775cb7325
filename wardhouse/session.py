"""Spark session configuration for the warehouse jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution broadcasts a lookup table only once its runtime size is known, and splits
    # shuffle partitions skewed by a hot key, such as the record shared by all external patients.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # None of the streaming queries emit output when only the watermark advances.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Successive loads generate the same code; the default codegen cache is too small to retain it between loads.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # If a form's JSON has duplicate keys, use the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "wardhouse", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings, overridden by `conf`.

    The master, executor sizes and `spark.checkpoint.dir` are left to the cluster configuration.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONF, **(conf or {})})
        .getOrCreate()
    )
