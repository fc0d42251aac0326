"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def create_session_builder(app_name: str = "playtide") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets master, memory and sizing."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
