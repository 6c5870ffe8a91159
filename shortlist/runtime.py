"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins on hot keys (crawlers, very popular vacancies) rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Training reuses a few hundred generated classes, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs about ten JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "shortlist", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master, memory and shared folder come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
