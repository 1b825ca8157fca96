"""How rows are dealt to tasks: readings and responses stay spread out when tables grow."""

from __future__ import annotations

import datetime as dt
import re
from contextlib import contextmanager
from airshed.sources import tables

READINGS = "source string, load_id long, loaded_at timestamp_ntz, station string, ts string, variable string, value double"
STATIONS = "station_id long, station string, lat double, lon double, note string, batch_id long, pos long"


@contextmanager
def _settings(spark, **values):
    names = {f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _readings(spark):
    at = dt.datetime(2026, 3, 1, 6)
    rows = [("air", load, at + dt.timedelta(hours=load), station, f"2026-03-01T0{h}:00", "pm10", float(load + h))
            for load in (1, 2) for station in ("A", "B", "b") for h in range(3)]
    return spark.createDataFrame(rows, READINGS)


def _stations(spark):
    return spark.createDataFrame([(1, "A", 0.0, 0.0, None, 1, 0), (2, "B", 0.0, 0.0, None, 1, 1)], STATIONS)


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_responses_are_dealt_by_the_size_of_their_text(spark, tmp_path):
    # Made up for the test: text that compresses badly.
    spark.range(64).selectExpr("id AS doc_id", "concat_ws('', transform(sequence(1, 50), i -> sha2(string(id * 100 + i), 256))) AS body").coalesce(1).write.parquet(f"{tmp_path}/payloads.parquet")
    with _settings(spark, shuffle_partitions="32", adaptive_advisoryPartitionSizeInBytes="8k", adaptive_coalescePartitions_minPartitionSize="1k"):
        documents = tables.payload_documents(spark, str(tmp_path))
        assert documents.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
        assert documents.distinct().count() == 64
