"""Exact arithmetic for means, sums, ratios and rounding.

Floating-point sums depend on the order in which rows arrive, and on a cluster that
order changes from run to run.  A daily mean of 15.05 can then round to 15.0 on one
run and 15.1 on the next.  Every published mean and ratio is therefore computed
exactly: sums are kept as two integers, the whole units and the billionths, and only the
final quotient of each group is rounded, half away from zero, with exact decimal integer
arithmetic.  Only the published figure becomes a double.

Measurements have few decimals and stay far below four million.  A group that holds any other
number, such as a fill value for missing data, gets its figures in floating point: nothing is
cut to fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Sums are exact in billionths.
UNIT = 1_000_000_000
#: Below this a double tells neighbouring billionths apart.
CARRIED = float(1 << 22)
#: Carrier of exact ratios of two measurements.
RATIO = DecimalType(38, 20)
#: Integer-valued decimal used for exact floor division.
WHOLE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Total:
    """Aggregates over the non-null values of a measurement, or the columns that hold them."""

    #: Exact sum in billionths; null without values or if a value is no whole number of them.
    units: Column
    #: The sum in floating point.
    near: Column
    n: Column

    def columns(self, name: str) -> list[Column]:
        """The three parts, named so that :meth:`of` finds them."""
        return [self.units.alias(f"{name}_units"), self.near.alias(f"{name}_near"), self.n.alias(f"{name}_n")]

    @staticmethod
    def of(name: str) -> Total:
        return Total(F.col(f"{name}_units"), F.col(f"{name}_near"), F.col(f"{name}_n"))

    def rounded(self, digits: int = 1) -> Column:
        """The sum, rounded half away from zero; null without values."""
        return F.coalesce(round_quotient(self.units, F.lit(UNIT), digits), round_value(self.near, digits))

    def mean(self, digits: int = 1) -> Column:
        """The mean, rounded half away from zero; null without values."""
        return F.coalesce(round_quotient(self.units, self.n * F.lit(UNIT), digits), round_value(F.try_divide(self.near, self.n), digits))

    def mean_above(self, limit: float) -> Column:
        """Whether the unrounded mean is strictly above ``limit``; null without values."""
        return F.coalesce(self.units > F.lit(round(limit * UNIT)) * self.n, F.try_divide(self.near, self.n) > limit)

    def mean_key(self) -> Column:
        """The mean in billionths as a double to sort by; equal sums and counts give equal keys."""
        return F.try_divide(F.coalesce(self.units.cast("double"), self.near * UNIT), self.n)

    def mean_ratio(self, other: Total, digits: int = 2) -> Column:
        """This mean divided by the other one, neither rounded first; null if either is missing or the other is 0."""
        exact = round_quotient(self.units * other.n, other.units * self.n, digits)
        return F.when(self.units.isNotNull() & other.units.isNotNull(), exact).otherwise(
            round_value(F.try_divide(F.try_divide(self.near, self.n), F.try_divide(other.near, other.n)), digits))


def total(c: Column | str) -> Total:
    """Aggregate the non-null values of a measurement."""
    col = _col(c)
    small = F.when(F.abs(col) < CARRIED, col)
    whole = F.floor(small)
    part = (small - whole) * F.lit(float(UNIT))
    # A double is off by up to one part in 2^53; what is further from a whole billionth has more digits.
    carried = F.coalesce(F.abs(part - F.rint(part)) <= F.abs(small) * 1.2e-7 + 1e-7, F.lit(False))
    units = F.sum(whole).cast(WHOLE) * F.lit(UNIT) + F.sum(F.rint(part).cast("long"))
    return Total(F.when(F.bool_and(F.when(col.isNotNull(), carried)), units), F.sum(col), F.count(col))


def round_quotient(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, as a double.

    ``num`` and ``den`` are exact integer (or decimal) columns.  The result is null when
    either side is null or ``den`` is zero, and never ``-0.0``.
    """
    a = (num.cast(DecimalType(38, 6)) * F.lit(10**digits)).cast(WHOLE)
    b = den.cast(WHOLE)
    top = F.abs(a) * F.lit(2) + F.abs(b)
    bottom = F.abs(b) * F.lit(2)
    # floor(top / bottom) for positive integers, exactly: the division has no remainder.
    whole = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    signed = F.when((a < 0) != (b < 0), -whole).otherwise(whole)
    return F.when(b != 0, F.when(whole == 0, F.lit(0.0)).otherwise(signed.cast("double") / F.lit(10.0**digits)))


def round_value(value: Column | str, digits: int = 1) -> Column:
    """A double rounded half away from zero on its decimal form, never to ``-0.0``."""
    return F.round(_col(value), digits) + F.lit(0.0)


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` of two figures with up to nine decimals, to 20 places; null if ``den`` is 0 or either is 1e8 or more."""
    top, bottom = (F.when(F.abs(_col(c)) < 1e8, _col(c)).cast(DecimalType(18, 9)) for c in (num, den))
    whole = lambda c, to: (c * F.lit(UNIT)).cast(to)
    return F.when(bottom != 0, whole(top, RATIO) / whole(bottom, DecimalType(20, 0)))
