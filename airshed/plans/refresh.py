"""The daily full refresh, gated by the quality checks.

Rebuilds every table from the landed payloads into a fresh work folder, runs all checks,
and publishes the headline record and the chart datasets only when no error check
failed.  Publication is one committed version holding every dataset, written after all
of them are complete: a blocked run, or one that stops half-way, leaves the previously
published version as the one readers see.
"""

from __future__ import annotations

import json
import time
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import ingest, quality
from airshed.plans.jobs import _headline, chart_frames
from airshed.plans.run import Run
from airshed.presets import DEFAULT_FOCUS_STATION, DEFAULT_TODAY
from airshed.sources import tables
from airshed.sources.archive import read_archive, write_archive
from airshed.sources.storage import fs_create_marker, new_run_dir, output_root, publish, read_current, replace_table

def publish_outputs(run: Run, published: str, focus_station: str = DEFAULT_FOCUS_STATION) -> str:
    """Write the headline JSON and every chart dataset as one new committed version."""
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    folder = f"{published}/_versions/{version}"
    headline = _headline(run, focus_station)
    (
        headline.coalesce(1)
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(f"{folder}/headline_summary")
    )
    for name, frame in chart_frames(run).items():
        frame.write.mode("errorifexists").parquet(f"{folder}/{name}")
    fs_create_marker(run.spark, f"{published}/_committed/{version}", json.dumps({"run": run.out}))
    return folder


def refresh_from_payloads(
    spark: SparkSession,
    payloads: DataFrame,
    stations: DataFrame,
    work: str,
    published: str,
    today: date = DEFAULT_TODAY,
    expected: int | None = None,
    focus_station: str = DEFAULT_FOCUS_STATION,
) -> DataFrame:
    """Run one gated refresh; returns the quality report (check, severity, passed, failing_rows)."""
    # Parsed once: the quarantine and the long rows both read the persisted documents.
    checked = ingest.validate_documents(ingest.parse_documents(payloads), stations).persist()
    try:
        publish(ingest.quarantine(checked), f"{work}/payload_quarantine")
        raw = replace_table(ingest.flatten_documents(checked, stations), f"{work}/raw_readings", ["source"])
    finally:
        checked.unpersist()
    air = raw.where(F.col("source") == "air")
    weather = raw.where(F.col("source") == "weather")
    run = Run(spark, out=work, air=air, weather=weather, stations=stations, today=today)
    for stage in ("staged", "daily", "summary", "contrast", "episodes"):
        getattr(run, stage)
    target = run.expected_stations if expected is None else expected
    report = run.publish(quality.standard_report(air, weather, run.staged, run.daily, target, today), "quality_report")
    gate = quality.quality_gate(report).first()
    if gate.publishable:
        publish_outputs(run, published, focus_station)
    return report


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_TODAY,
    expected: int | None = None,
    published: str | None = None,
) -> DataFrame:
    """Rebuild everything from the landed payloads and publish when the gate allows.

    ``published`` is the stable folder readers use; by default one under the output root.
    """
    work = new_run_dir(spark, "full_refresh")
    target = published or f"{output_root(spark)}/published"
    return refresh_from_payloads(
        spark, tables.payload_documents(spark, data_dir), tables.stations(spark, data_dir), work, target, today, expected
    )


def offline_replay(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """Archive the landed responses, rebuild everything from the archive alone, and return the daily table."""
    work = new_run_dir(spark, "offline_replay")
    write_archive(tables.payloads(spark, data_dir), f"{work}/archive")
    archived = read_archive(spark, f"{work}/archive")
    refresh_from_payloads(spark, archived, tables.stations(spark, data_dir), work, published or f"{output_root(spark)}/published")
    return read_current(spark, f"{work}/daily_rollup")
