"""Signs of sensor trouble and of transport: unusual values, level shifts, and delays between measures."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unusual_readings(staged: DataFrame, measures: tuple[str, ...] = ("pm2_5", "pm10", "no2", "o3"), reach: float = 3.0) -> DataFrame:
    """Hourly values far outside the middle half of their own station's values.

    ``low`` and ``high`` lie ``reach`` times the distance between the quartiles beyond them.
    ``stations_unusual`` counts stations with such a value of the same measure in the same hour:
    one suggests a local fault, many a regional event.
    """
    ranges = staged.groupBy("station").agg(*[F.percentile(m, [0.25, 0.75]).alias(m) for m in measures])
    bounds = ranges.select("station", *[
        F.struct((q[0] - reach * (q[1] - q[0])).alias("low"), (q[1] + reach * (q[1] - q[0])).alias("high")).alias(f"_{m}") for m in measures for q in [F.col(m)]])
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"_{m}.low").alias("low"), F.col(f"_{m}.high").alias("high")) for m in measures])
    unusual = staged.select("station", "ts", *measures).join(bounds, "station").select("station", "ts", F.inline(values)).where("value < low OR value > high")
    return unusual.withColumn("stations_unusual", F.count("*").over(Window.partitionBy("ts", "measure")))


def measure_delays(staged: DataFrame, cause: str = "dust", effect: str = "pm10", most: int = 24) -> DataFrame:
    """Per station and delay of up to ``most`` hours either way, how ``effect`` correlates with ``cause`` before it.

    Spark brings the hours of each station together; all delays are then read from these two series.
    """
    # Sent by value, so that workers need no copy of this module.
    def work(hours: pa.Table) -> pa.Table:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        causes = hours.filter(pc.is_valid(hours["cause"])).sort_by("at")
        effects = hours.filter(pc.is_valid(hours["effect"])).group_by("at").aggregate([("effect", "max")]).sort_by("at")
        at, x = causes["at"].to_numpy(), causes["cause"].to_numpy()
        times, y = effects["at"].to_numpy(), effects["effect_max"].to_numpy()
        found = []
        for delay in range(-most, most + 1) if len(times) else ():
            wanted = at + delay * 3_600_000_000
            place = np.minimum(np.searchsorted(times, wanted), len(times) - 1)
            hit = times[place] == wanted
            if not hit.any():
                continue
            # Taken from the first pair, so that a constant series deviates by exactly nothing.
            a, b = x[hit], y[place[hit]]
            a, b = a - a[0], b - b[0]
            a, b = a - a.mean(), b - b.mean()
            spread = np.sqrt(a @ a) * np.sqrt(b @ b)
            found.append((delay, len(a), None if spread == 0 else float(a @ b / spread)))
        delays, pairs, corr = zip(*found) if found else ((), (), ())
        station = pa.array(hours["station"][:1].to_pylist() * len(found), pa.string())
        return pa.table({"station": station, "delay_hours": pa.array(delays, pa.int64()), "pairs": pa.array(pairs, pa.int64()), "corr": pa.array(corr, pa.float64())})

    at = F.timestamp_diff("MICROSECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("ts"))
    series = staged.select("station", at.alias("at"), F.col(cause).cast("double").alias("cause"), F.col(effect).cast("double").alias("effect"))
    return series.where("at IS NOT NULL AND (cause IS NOT NULL OR effect IS NOT NULL)").groupBy("station").applyInArrow(
        work, "station string, delay_hours long, pairs long, corr double")


def level_shifts(history: DataFrame, measure: str = "pm10", least: int = 14) -> DataFrame:
    """Per station the day that best splits its figures, taken against the network, into two levels.

    Figures are compared with the day's median over all stations, so weather that all share does
    not count.  Each side has ``least`` days or more.  ``explained`` is the share of the squared
    deviations that the split removes.
    """
    rows = history.where(F.col(measure).isNotNull()).select("station", "day", F.col(measure).alias("value"))
    usual = rows.groupBy("day").agg(F.percentile("value", 0.5).alias("usual"))
    # Rounded to billionths: the difference of two figures has no more digits than they have.
    offsets = rows.join(usual, "day").select("station", "day", F.round(F.col("value") - F.col("usual"), 9).alias("offset"))

    station = Window.partitionBy("station")
    so_far = station.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    centred = offsets.withColumns({"mean": F.avg("offset").over(station), "n": F.count("*").over(station), "steady": F.min("offset").over(station) == F.max("offset").over(station)})
    off = F.col("offset") - F.col("mean")
    split = centred.withColumns({"before": F.count("*").over(so_far), "sum": F.sum(off).over(so_far), "squares": F.sum(off * off).over(station)})
    after = F.col("n") - F.col("before")
    # The centred offsets sum to zero, so the later side's sum is the earlier one's with its sign changed.
    removed = F.when(F.col("steady"), 0.0).otherwise(F.col("sum") * F.col("sum") * (1 / F.col("before") + 1 / after))
    splits = split.where((F.col("before") >= least) & (after >= least)).withColumn("removed", removed)
    best = splits.groupBy("station").agg(F.min(F.struct((-F.col("removed")).alias("removed"), "day", "before", after.alias("after"), "sum", "mean", "squares")).alias("s")).select("station", "s.*")
    return best.select(
        "station", F.col("day").alias("shift_day"), F.col("before").alias("days_before"), F.col("after").alias("days_after"),
        (F.col("mean") + F.col("sum") / F.col("before")).alias("before_avg"), (F.col("mean") - F.col("sum") / F.col("after")).alias("after_avg"),
        F.when(F.col("removed") == 0, 0.0).otherwise(F.least(F.lit(1.0), -F.col("removed") / F.col("squares"))).alias("explained"))
