"""SparkSession configuration for the CLI commands."""

from pyspark.sql import SparkSession

CALL_SITES_SETTING = "spark.python.sql.dataFrameDebugging.enabled"


def session_builder() -> SparkSession.Builder:
    """Return a session builder with Python call site capture disabled for column expressions.

    Capturing call sites costs several JVM calls per expression, which a streaming job incurs in
    every micro-batch.
    """
    return SparkSession.builder.config(CALL_SITES_SETTING, "false")
