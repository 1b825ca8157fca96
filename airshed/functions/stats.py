"""Statistical aggregates with explicit handling of degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation over rows where both sides are non-null.

    Null when fewer than two pairs remain or either side has zero variance, instead of
    the division-by-zero error (or NaN) that a plain ``corr`` gives on constant input.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    px, py = F.when(both, xc), F.when(both, yc)
    n = F.count(px)
    sx, sy = F.stddev_samp(px), F.stddev_samp(py)
    r = F.try_divide(F.covar_samp(px, py), sx * sy)
    return F.when((n >= 2) & (sx > 0) & (sy > 0), r)


def pair_count(x: Column | str, y: Column | str) -> Column:
    """Aggregate: number of rows where both sides are non-null."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return F.count_if(xc.isNotNull() & yc.isNotNull())
