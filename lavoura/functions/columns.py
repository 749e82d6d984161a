"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavoura.schemas import SENTINEL


def sum0(c: Column | str) -> Column:
    """Sum that is 0.0, not null, over a group holding only nulls."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0.0))


def decimal_comma(c: Column | str) -> Column:
    """Text with a decimal comma read as a double; null stays null.

    Every ',' becomes '.'. Text that is not a number gives null rather
    than failing the job.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, ",", ".").try_cast("double")


def or_fail(value: Column, text: str) -> Column:
    """``value``, read from the column ``text``; an error where there is text that gave no value."""
    unread = value.isNull() & F.col(text).isNotNull()
    return F.when(unread, F.raise_error(F.concat(F.lit(f"unreadable {text}: "), F.col(text)))).otherwise(value)


def without_sentinel(c: Column | str, sentinel: float = SENTINEL) -> Column:
    """The failed-sensor marker -9999.0 becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(sentinel), F.lit(None).cast("double")).otherwise(col)


def all_of(predicates: list[Column]) -> Column:
    """AND of a list of predicates; true for an empty list."""
    if not predicates:
        return F.lit(True)
    return reduce(lambda a, b: a & b, predicates)


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson r over the rows where both x and y are non-null.

    Null when fewer than two such rows, when a value is NaN, or when either
    side is constant over them. Means of equal values can differ in their last
    bits, so a side is constant when its range is within a trillionth of its
    size; anything narrower would correlate rounding errors.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    x_pair = F.when(both, xc)
    y_pair = F.when(both, yc)

    def varies(c: Column) -> Column:
        low, high = F.min(c), F.max(c)
        return high - low > F.greatest(F.abs(low), F.abs(high)) * F.lit(1e-12)

    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    r = F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))
    # Rounding can push |r| a hair above 1 for perfectly linear series.
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when(varies(x_pair) & varies(y_pair) & r.isNotNull() & ~F.isnan(r), clipped)


def direction_from_sums(s: Column, c: Column) -> Column:
    """Direction in [0, 360) of the vector (c, s); null when there is none."""
    deg = F.degrees(F.atan2(s, c))
    wrapped = F.pmod(deg, F.lit(360.0))
    # A tiny negative angle wraps to exactly 360.0 in floating point.
    return F.when(s.isNotNull() & c.isNotNull(),
                  F.when(wrapped >= 360.0, F.lit(0.0)).otherwise(wrapped))


def first_by(value: Column | str, order: Column | str) -> Column:
    """The non-null value at the smallest ``order`` having one.

    Ties on ``order`` resolve to the smallest value, so the result does
    not depend on row order.
    """
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    return F.min(F.when(v.isNotNull(), F.struct(o.alias("o"), v.alias("v"))))["v"]


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0: 12 * year + month - 1."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


def strip_separator(df: DataFrame) -> DataFrame:
    """Every string column with one leading ';' removed (nulls stay null)."""
    return df.select(*[
        F.regexp_replace(F.col(f.name), "^;", "").alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in df.schema.fields])
