"""Pieces of DuckDB SQL for the reference queries that test the Spark operators.

The reference queries state each result in plain SQL over the landed tables.  They use
the same exact arithmetic as the operators: a measurement becomes an integer count of
millionths, sums are integer sums, and a quotient is rounded half away from zero with
integer division, so both engines agree on every tie.
"""

from __future__ import annotations

MICRO = 1_000_000


def micros(expr: str) -> str:
    """A double measurement as an integer number of millionths (null stays null)."""
    return f"CAST(round(({expr}) * {MICRO}) AS HUGEINT)"


def round_quotient(num: str, den: str, digits: int) -> str:
    """``num / den`` for integer expressions, rounded half away from zero, as DOUBLE."""
    scale = 10**digits
    n = f"(CAST({num} AS HUGEINT) * {scale})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (
        f"(CASE WHEN {d} IS NULL OR {n} IS NULL OR {d} = 0 THEN NULL "
        f"WHEN {q} = 0 THEN 0.0 "
        f"WHEN ({n} < 0) <> ({d} < 0) THEN -CAST({q} AS DOUBLE) / {scale} "
        f"ELSE CAST({q} AS DOUBLE) / {scale} END)"
    )


def mean_rounded(col: str, digits: int = 1, where: str | None = None) -> str:
    """Aggregate: exact mean of a double column, rounded half away from zero."""
    flt = f" FILTER (WHERE {where})" if where else ""
    return round_quotient(f"sum({micros(col)}){flt}", f"(count({col}){flt} * {MICRO})", digits)


def mean_above(col: str, limit: float) -> str:
    """Aggregate: unrounded mean strictly above ``limit``; null without values."""
    return f"(CASE WHEN count({col}) > 0 THEN sum({micros(col)}) > {micros(repr(limit))} * count({col}) END)"


def round_value(expr: str, digits: int = 1) -> str:
    """A double rounded half away from zero on its decimal form."""
    return round_quotient(micros(expr), str(MICRO), digits)
