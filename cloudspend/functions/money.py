"""Exact money arithmetic.

Costs arrive as doubles. Summing doubles makes totals depend on row order and
engine, and makes a flat series look like a tiny rise over its own mean. Every
sum here is taken over decimals instead, and every ratio is rounded half away
from zero from exact integer arithmetic, so results are reproducible
whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of a single line's cost inside sums (costs carry at most 4 decimals).
EXACT = "decimal(28,10)"
# Whole cents, wide enough for squares of large daily costs.
CENTS = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A double cost as an exact decimal."""
    return _col(c).cast(EXACT)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of a cost column, NULLs skipped."""
    return F.sum(exact(c))


def to_cents(c: Column | str) -> Column:
    """Decimal money rounded to 2 places, as whole cents (an exact decimal)."""
    return (F.round(_col(c), 2) * 100).cast(CENTS)


def money(c: Column | str) -> Column:
    """Decimal money rounded half away from zero to 2 places, as a double."""
    return F.round(_col(c), 2).cast("double")


def money_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of costs rounded to cents; NULL if no cost is present."""
    return money(exact_sum(c))


def money_sum_or_zero(c: Column | str) -> Column:
    """Aggregate: like :func:`money_sum` but 0 when no cost is present."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def floor_div(x: Column, y: Column) -> Column:
    """Exact floor of x / y for integral decimals, y > 0."""
    # x - pmod(x, y) is a multiple of y, so the decimal quotient is exact.
    return ((x - F.pmod(x, y)) / y).cast(CENTS)


def round_ratio(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer; both integral.

    NULL when ``den`` is 0 or either side is NULL.
    """
    a = num.cast(CENTS)
    b = den.cast(CENTS)
    q = floor_div(F.abs(a) * 2 + F.abs(b), F.abs(b) * 2)
    negative = (a < 0) != (b < 0)
    return F.when(b != 0, F.when(negative, -q).otherwise(q))


def ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den rounded half away from zero to ``scale`` decimals, as a double.

    ``num`` and ``den`` must be integral (cents, counts, whole budgets).
    NULL when ``den`` is 0 or either side is NULL.
    """
    factor = 10**scale
    return (round_ratio(num.cast(CENTS) * factor, den) / F.lit(float(factor))).cast("double")


def percent_of(part_cents: Column, whole_cents: Column) -> Column:
    """100 * part / whole rounded half away from zero to 2 places; NULL if whole is 0."""
    return ratio(part_cents * 100, whole_cents)
