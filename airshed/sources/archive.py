"""The raw archive: every landed response unchanged, with when and for what it was fetched.

A run can be repeated from the archive alone: its documents go through the same ingest as
landed payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.storage import publish, read_current

ARCHIVED = ["doc_id", "load_id", "source", "batch_id", "fetched_at", "body"]


def write_archive(payloads: DataFrame, table: str) -> str:
    """Make ``payloads`` the content of the archive ``table``, grouped by source; returns its folder."""
    return publish(payloads.select(*ARCHIVED), table, ["source"])


def read_archive(spark: SparkSession, table: str) -> DataFrame | None:
    """The archived documents as payload rows, or None before the first archive."""
    archived = read_current(spark, table)
    return None if archived is None else archived.select(*ARCHIVED)


def archive_stats(archived: DataFrame) -> DataFrame:
    """Per source: documents and total characters (Unicode code points)."""
    return archived.groupBy("source").agg(
        F.count(F.lit(1)).cast("long").alias("documents"),
        F.sum(F.char_length("body")).cast("long").alias("characters"),
    )


RAW_ARCHIVE_SQL = "SELECT source, count(*) AS documents, sum(length(body)) AS characters FROM payloads GROUP BY source"
