"""Continuous payload ingest: validate, quarantine and flatten responses as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import ingest
from airshed.sources import tables
from airshed.sources.deltas import DeltaTable
from airshed.sources.storage import new_run_dir
from airshed.streaming.common import run_until_caught_up, table_stream


def ingest_stream(spark: SparkSession, payloads: DataFrame, stations: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Ingest a stream of payload rows into ``out``; returns every committed long row.

    Each micro-batch is validated and flattened exactly as in batch ingest; its long
    rows (partitioned by source) and its quarantine commit under the batch's key.
    """
    rows_table = DeltaTable(spark, f"{out}/rows")
    quarantine_table = DeltaTable(spark, f"{out}/quarantine")

    def handle(batch: DataFrame, epoch: int) -> None:
        key = f"batch-{epoch}"
        if rows_table.is_committed(key):
            return
        checked = ingest.validate_documents(ingest.parse_documents(batch), stations).persist()
        try:
            quarantine_table.append(ingest.quarantine(checked), key)
            rows_table.append(ingest.flatten_documents(checked, stations), key, partition_by=["source"])
        finally:
            checked.unpersist()

    run_until_caught_up(payloads, handle, checkpoint)
    rows = rows_table.read()
    if rows is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in LONG_TYPES))
    return rows.select(*ingest.LONG_COLUMNS)


LONG_TYPES = [
    ("doc_id", "bigint"), ("load_id", "bigint"), ("source", "string"), ("station", "string"),
    ("ts", "string"), ("variable", "string"), ("value", "double"),
]


def streaming_payload_ingest(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Stream the landed payloads through validation and flattening.

    With a ``state_root``, a later call resumes where the last one stopped.
    """
    out = state_root or new_run_dir(spark, "streaming_payload_ingest")
    stream = table_stream(spark, data_dir, "payloads")
    return ingest_stream(spark, stream, tables.stations(spark, data_dir), out, f"{out}/_checkpoint")
