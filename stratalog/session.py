"""Build a SparkSession with the recommended configuration. The library also works with any other session."""

from pyspark.sql import SparkSession

_SPARK_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column takes longer than many small jobs do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches repeat the same plans, so share and cache their generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("stratalog").config(
        map=_SPARK_OPTIONS | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
