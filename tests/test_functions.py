"""Exact rounding, ordering and range merging against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from airshed.functions.calendar import is_weekend
from airshed.functions.exact import round_quotient, total
from airshed.functions.ordering import number_rows, rank_desc
from airshed.functions.stats import pearson
from airshed.operators.insights import merge_day_ranges


def half_away(q: Fraction, digits: int) -> float:
    scaled = q * 10**digits
    whole = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    value = whole if scaled >= 0 else -whole
    return float(Fraction(value, 10**digits)) + 0.0


def test_round_quotient_matches_fractions(spark):
    rng = random.Random(7)
    cases = [(1, 2), (-1, 2), (15, 20), (285, 1000), (-285, 1000), (0, 5), (7, 0), (1005, 1000), (2, 3), (-2, 3)]
    cases += [(rng.randint(-10**7, 10**7), rng.randint(1, 10**4)) for _ in range(300)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = df.select("n", "d", *[round_quotient(F.col("n").cast("decimal(20,0)"), F.col("d"), k).alias(f"r{k}") for k in (0, 1, 2)]).collect()
    for row in got:
        for k in (0, 1, 2):
            want = None if row.d == 0 else half_away(Fraction(row.n, row.d), k)
            assert row[f"r{k}"] == want, (row.n, row.d, k)


def test_exact_mean_ties_and_flags(spark):
    # A mean of 15.05 is a tie that floating-point sums can push either way; 15.04 rounds down but is above 15.
    rows = [("a", 15.1), ("a", 15.0), ("b", 15.04), ("c", None), ("d", 0.25), ("d", 0.1), ("e", -0.05)]
    df = spark.createDataFrame(rows, "k string, v double")
    out = {r.k: r for r in df.groupBy("k").agg(total("v").mean().alias("m"), total("v").mean_above(15.0).alias("f")).collect()}
    assert out["a"].m == 15.1 and out["a"].f is True
    assert out["b"].m == 15.0 and out["b"].f is True
    assert out["c"].m is None and out["c"].f is None
    assert out["d"].m == 0.2 and out["d"].f is False
    assert out["e"].m == -0.1
    expected = float(Decimal("0.175").quantize(Decimal("0.1"), ROUND_HALF_UP))
    assert out["d"].m == expected


def test_values_are_never_cut(spark):
    # Made-up fill values, and readings with more than nine decimals.
    cases = {"big": [1e9, 3e9], "long": [0.04999999999], "above": [15.0000000004], "mixed": [1e12, 0.5], "million": [4194303.4, 0.3], "not": [float("nan"), 1.0], "huge": [1e300]}
    df = spark.createDataFrame([(k, v) for k, values in cases.items() for v in values], "k string, v double")
    figures = df.groupBy("k").agg(total("v").mean().alias("m"), total("v").mean_above(15.0).alias("f"), total("v").rounded().alias("s"), total("v").mean_key().alias("key"))
    out = {r.k: r for r in figures.collect()}
    assert (out["big"].m, out["big"].s, out["big"].f) == (2e9, 4e9, True)
    assert (out["long"].m, out["above"].f, out["above"].m) == (0.0, True, 15.0)
    assert (out["mixed"].s, out["million"].s, out["huge"].m) == (1000000000000.5, 4194303.7, 1e300)
    assert out["not"].m != out["not"].m
    assert out["big"].key > out["million"].key > out["above"].key


def test_number_rows_is_a_total_order(spark):
    rng = random.Random(3)
    data = [(rng.choice(["x", "y", "z", None]), i, rng.random()) for i in range(2000)]
    df = spark.createDataFrame(data, "g string, id long, v double")
    out = number_rows(df, [F.col("g").asc_nulls_last(), F.col("id").asc()], parts=7).collect()
    order = sorted(data, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert [(r.g, r.id) for r in sorted(out, key=lambda r: r.row_no)] == [(g, i) for g, i, _ in order]
    assert sorted(r.row_no for r in out) == list(range(1, len(data) + 1))


def test_rank_desc_ties_share_and_nulls_last(spark):
    data = [("a", 20.0), ("b", 20.0), ("c", 10.0), ("d", None), ("e", None), ("f", 30.0)]
    df = spark.createDataFrame(data, "s string, m double")
    got = {r.s: r.rank for r in rank_desc(df, "m", "s", "rank", parts=3).collect()}
    assert got == {"f": 1, "a": 2, "b": 2, "c": 4, "d": 5, "e": 5}


def test_merge_day_ranges_bridges_one_quiet_day(spark):
    days = [dt.date(2026, 1, d) for d in (1, 3, 6, 7, 10)]
    df = spark.createDataFrame([(d,) for d in days], "day date")
    got = sorted((r.start_day.day, r.end_day.day, r.days) for r in merge_day_ranges(df).collect())
    assert got == [(1, 3, 2), (6, 7, 2), (10, 10, 1)]


def test_weekend_flag(spark):
    # 2026-01-09 is a Friday.
    days = [dt.date(2026, 1, d) for d in (9, 10, 11, 12)]
    df = spark.createDataFrame([(d,) for d in days], "day date")
    assert [r.w for r in df.select(is_weekend("day").alias("w")).orderBy("day").collect()] == [False, True, True, False]


def test_pearson_degenerate_inputs(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 2.0, 4.0), ("a", 3.0, 7.0), ("b", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 1.0, 1.0)],
                               "k string, x double, y double")
    got = {r.k: r.c for r in df.groupBy("k").agg(pearson("x", "y").alias("c")).collect()}
    assert abs(got["a"] - 0.9933992677987828) < 1e-12
    assert got["b"] is None and got["c"] is None
