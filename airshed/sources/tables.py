"""Reading the landed tables.

Each table is a Parquet dataset named ``<table>.parquet`` under a data folder.  Readers
select only the columns an operator needs, so the scan's ``ReadSchema`` stays narrow and
filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS_COLUMNS = ["load_id", "loaded_at", "station", "ts", "variable", "value"]


def table_path(data_dir: str, name: str) -> str:
    """Location of landed table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ``air_readings`` table."""
    return read_table(spark, data_dir, "air_readings")


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ``weather_readings`` table."""
    return read_table(spark, data_dir, "weather_readings")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ``stations`` table."""
    return read_table(spark, data_dir, "stations")


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ``payloads`` table."""
    return read_table(spark, data_dir, "payloads")


def payload_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads to be parsed where they are read.

    Parsing costs per document, and landed files compress well: one may hold many times its size
    in text.  So the documents are dealt out by the size of their text, to every core if they are few.
    """
    return payloads(spark, data_dir).hint("rebalance")


def readings_by_source(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Air and weather long rows in one frame, tagged with ``source``."""
    cols = [c for c in READINGS_COLUMNS if c in air.columns]
    return air.select(F.lit("air").alias("source"), *cols).unionByName(
        weather.select(F.lit("weather").alias("source"), *cols)
    )
