"""Ordering helpers that never funnel a whole table through one task.

A window without ``partitionBy`` (``row_number().over(Window.orderBy(...))``) moves every
row into a single partition.  That is fine for a handful of rows and fatal for a table
that grows with the station network.  :func:`number_rows` instead range-partitions the
rows, sorts each range, counts the ranges, and adds each range's offset: one range
shuffle plus a tiny aggregate of one row per range.

The sorted ranges are checkpointed (to the shared checkpoint folder) before they are
counted, so the counts and the positions come from the same stored partitions even if
a stage is recomputed after an executor loss; a range shuffle run twice could sample
different bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.sources.storage import checkpoint_root

_PART = "_range_part"
_LOCAL = "_range_local"
_OFFSET = "_range_offset"


def _range_parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no", parts: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (its last keys unique), so positions are repeatable.
    Equal sort keys always fall into the same range, and ranges are numbered in sort
    order, so position = rows in earlier ranges + position inside the range.
    """
    n = _range_parts(df, parts)
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + index inside the partition.
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the offsets table is bounded by the partition count.
    offsets = sizes.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias(_OFFSET),
    )
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.coalesce(F.col(_OFFSET), F.lit(0)) + F.col(_LOCAL) + 1).cast("long"))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def rank_desc(df: DataFrame, value: str, tiebreak: str, name: str = "rank", parts: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + number of rows whose ``value`` is strictly higher.

    Rows with a null ``value`` share the rank after every non-null row.  Built from
    :func:`number_rows`: the rank of a value is the first position it occupies.
    """
    numbered = number_rows(df, [F.col(value).desc_nulls_last(), F.col(tiebreak).asc()], "_pos", parts)
    firsts = numbered.groupBy(F.col(value).alias("_rank_value")).agg(F.min("_pos").alias(name))
    joined = numbered.join(firsts, F.col(value).eqNullSafe(F.col("_rank_value")))
    return joined.drop("_rank_value", "_pos")


def extreme_with_tiebreak(value: Column, arg: Column, highest: bool = True) -> Column:
    """Aggregate: the struct ``(value, arg)`` of the highest (or lowest) non-null ``value``.

    Ties go to the smallest ``arg``.  Rows where either side is null are skipped.
    Read the winner from fields ``v`` and ``a`` of the result.
    """
    key = -value if highest else value
    both = value.isNotNull() & arg.isNotNull()
    return F.min(F.when(both, F.struct(key.alias("k"), arg.alias("a"), value.alias("v"))))
