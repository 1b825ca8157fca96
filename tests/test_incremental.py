"""Incremental, streaming and gated jobs: equal to the batch result, resumable, idempotent."""

from __future__ import annotations

import datetime as dt
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

import synthetic as syn
from airshed.plans import refresh
from airshed.sources.storage import current_version, output_root


def _fresh(spark, name: str) -> str:
    return f"{output_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def _row_key(row) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def _same(a, b) -> bool:
    return sorted(map(tuple, a.collect()), key=_row_key) == sorted(map(tuple, b.collect()), key=_row_key)


def _loads(frame) -> list[int]:
    order = frame.groupBy("load_id").agg(F.max("loaded_at").alias("t")).orderBy("t", "load_id")
    return [r.load_id for r in order.collect()]


def _land(frame, folder: str, loads: list[int], first: int = 0) -> None:
    """Write one landing folder per load, in load order (the landing layout of a feed)."""
    for i, load in enumerate(loads, start=first):
        frame.where(F.col("load_id") == load).coalesce(1).write.parquet(f"{folder}/load-{i:05d}")


def _landed_stream(spark, folder: str, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_one_day_of_data_is_published(spark):
    published, today = _fresh(spark, "published"), dt.date(2026, 3, 4)
    payloads, stations = syn.frames(spark, today, 1, [30, 20, 10])
    report = refresh.refresh_from_payloads(spark, payloads, stations, _fresh(spark, "work"), published, today)
    assert all(r.passed for r in report.collect()) and current_version(spark, published) is not None


@pytest.mark.parametrize("blocked", [False, True])
def test_refresh_publishes_only_when_the_gate_allows(spark, blocked):
    today = dt.date(2026, 12, 2)
    start = today - dt.timedelta(days=5)
    published = _fresh(spark, "published")
    payloads, stations = syn.frames(spark, start, 6, [30, 20, 10])
    report = refresh.refresh_from_payloads(spark, payloads, stations, _fresh(spark, "work"), published, today)
    first = current_version(spark, published)
    assert first is not None and all(r.passed for r in report.collect())
    if blocked:
        late = today + dt.timedelta(days=30)
        report = refresh.refresh_from_payloads(spark, payloads, stations, _fresh(spark, "work"), published, late)
        assert {r.check for r in report.collect() if not r.passed} == {"check_freshness"}
        assert current_version(spark, published) == first
    else:
        refresh.refresh_from_payloads(spark, payloads, stations, _fresh(spark, "work"), published, today)
        second = current_version(spark, published)
        assert second != first
        a = spark.read.parquet(f"{first}/entity_timeline")
        b = spark.read.parquet(f"{second}/entity_timeline")
        assert _same(a, b)
        headline = spark.read.json(f"{second}/headline_summary").first()
        assert headline.days == 5 and headline.stations == 3
