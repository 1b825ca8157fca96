"""The station dimension: validated once, joined by every report.

Readings name their station by text, so the name is the join key.  A name that is null,
or held by more than one registration (a retired site re-using a live site's name), is
not a usable key: every row holding it is quarantined, including the live one, because
a join on that name could not tell the rows apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_COLUMNS = ["station_id", "station", "lat", "lon", "note", "batch_id", "pos"]


def classify_stations(stations: DataFrame) -> DataFrame:
    """Every stations row with ``holders`` (rows sharing its name, nulls counted together)
    and ``reason``: null for a valid row, else ``null_name`` or ``repeated_name``.

    The name counts come from an aggregate joined back, so a heavily repeated name is
    pre-aggregated instead of being gathered into one window partition.
    """
    counts = stations.groupBy(F.col("station").alias("_name")).agg(F.count(F.lit(1)).alias("holders"))
    joined = stations.join(counts, stations["station"].eqNullSafe(F.col("_name")), "left").drop("_name")
    reason = (
        F.when(F.col("station").isNull(), F.lit("null_name"))
        .when(F.col("holders") > 1, F.lit("repeated_name"))
    )
    return joined.withColumn("reason", reason)


def station_dimension(stations: DataFrame) -> DataFrame:
    """Rows whose name is non-null and unique, with every column unchanged."""
    return classify_stations(stations).where(F.col("reason").isNull()).select(*DIMENSION_COLUMNS)


def station_quarantine(stations: DataFrame) -> DataFrame:
    """Rows kept out of the dimension, each with its reason."""
    return classify_stations(stations).where(F.col("reason").isNotNull()).select(*DIMENSION_COLUMNS, "reason")


def station_key_violations(stations: DataFrame) -> DataFrame:
    """station_id, station, reason, n: rows whose name is null or shared, and how many hold it."""
    return (
        classify_stations(stations)
        .where(F.col("reason").isNotNull())
        .select("station_id", "station", "reason", F.col("holders").cast("long").alias("n"))
    )


def fetched_station_count(dimension: DataFrame) -> DataFrame:
    """One row, ``expected``: dimension rows that are fetched (non-null batch)."""
    return dimension.agg(F.count_if(F.col("batch_id").isNotNull()).cast("long").alias("expected"))


def batch_sizes(stations: DataFrame) -> DataFrame:
    """batch_id, expected: how many stations rows each request batch holds."""
    return (
        stations.where(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).cast("long").alias("expected"))
    )


#: DuckDB CTE ``valid_dimension``: stations rows whose name is non-null and held once.
VALID_DIMENSION_CTE = """valid_dimension AS (
    SELECT * FROM stations
    WHERE station IN (SELECT station FROM stations WHERE station IS NOT NULL GROUP BY station HAVING count(*) = 1)
)"""

STATION_DIMENSION_SQL = f"WITH {VALID_DIMENSION_CTE}\nSELECT * FROM valid_dimension"

STATION_KEY_VIOLATIONS_SQL = """WITH named AS (
    SELECT station, count(*) AS n FROM stations WHERE station IS NOT NULL GROUP BY station HAVING count(*) > 1
)
SELECT s.station_id, s.station, 'repeated_name' AS reason, n.n
FROM stations s JOIN named n ON s.station = n.station
UNION ALL
SELECT station_id, station, 'null_name' AS reason, (SELECT count(*) FROM stations WHERE station IS NULL) AS n
FROM stations WHERE station IS NULL"""
