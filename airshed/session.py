"""A Spark session with the settings these jobs are written for.

Adaptive execution re-plans joins and partition counts from runtime sizes: a small
dimension side becomes a broadcast only when its measured size is under the threshold,
and skewed shuffle partitions are split.  Zone-less timestamps are used throughout, so
the session time zone never shifts an hour.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "airshed", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session; ``conf`` overrides the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
