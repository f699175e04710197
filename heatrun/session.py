"""SparkSession factory with the recommended configuration for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Large enough for a block and its overlap rows to fit in the window operator's in-memory buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
    # Chained window functions generate more classes than the default codegen cache of 100 entries can hold.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Queries return the same results on an externally created session."""
    builder = SparkSession.builder.appName("heatrun").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
