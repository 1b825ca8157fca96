"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["stations", "air_readings", "weather_readings", "payloads", "variable_catalog", "events", "nation"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> tuple[bool, str]:
    """(equal, message): same columns, same multiset of rows, floats to ``digits`` places."""
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = normalise(res.fetchall(), digits)
    spark_cols = spark_df.columns
    if [c.lower() for c in duck_cols] != [c.lower() for c in spark_cols]:
        return False, f"columns differ: spark {spark_cols} vs sql {duck_cols}"
    spark_rows = normalise([tuple(r) for r in spark_df.collect()], digits)
    if spark_rows == duck_rows:
        return True, f"{len(spark_rows)} rows equal"
    only_s = [r for r in spark_rows if r not in duck_rows][:5]
    only_d = [r for r in duck_rows if r not in spark_rows][:5]
    return False, f"{len(spark_rows)} vs {len(duck_rows)} rows; spark only {only_s}; sql only {only_d}"
