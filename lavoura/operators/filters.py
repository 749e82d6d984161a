"""Comparison filters, saved filter sets and chart series.

A filter spec is ``(column, operator, literal)``. Specs turn into one
Spark predicate, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavoura.functions.columns import all_of

OPERATORS = ("==", "!=", ">", "<", ">=", "<=")

Spec = tuple[str, str, Any]


def _predicate(df: DataFrame, spec: Spec) -> Column:
    column, op, value = spec
    if column not in df.columns:
        raise ValueError(f"unknown column {column!r}")
    if op not in OPERATORS:
        raise ValueError(f"unknown operator {op!r}")
    c = df[column]
    v = F.lit(value)
    test = {"==": c == v, "!=": c != v, ">": c > v, "<": c < v, ">=": c >= v,
            "<=": c <= v}[op]
    # A null cell makes every test null, != included, and a filter drops it.
    return test


def comparison_filter(df: DataFrame, specs: Iterable[Spec]) -> DataFrame:
    """Rows passing every spec; no specs returns the input unchanged."""
    specs = list(specs)
    if not specs:
        return df
    return df.where(all_of([_predicate(df, s) for s in specs]))


def resolve_filters(specs: Sequence[Spec], columns: Sequence[str]) -> list[Spec]:
    """Resolve an edited list of saved filters.

    A later spec replaces an earlier one with the same column and
    operator, except that '!=' specs with different literals all stay.
    Every spec is validated; a bad column or operator is an error.
    """
    resolved: dict[tuple, Spec] = {}
    for spec in specs:
        column, op, value = spec
        if column not in columns:
            raise ValueError(f"unknown column {column!r}")
        if op not in OPERATORS:
            raise ValueError(f"unknown operator {op!r}")
        key = (column, op, repr(value)) if op == "!=" else (column, op)
        resolved.pop(key, None)
        resolved[key] = (column, op, value)
    return list(resolved.values())


class FilterSet:
    """An editable list of saved filters over one table."""

    def __init__(self, specs: Sequence[Spec] = ()):
        self._specs: list[Spec] = []
        for s in specs:
            self.set_filter(s)

    @staticmethod
    def key(spec: Spec) -> tuple:
        column, op, value = spec
        return (column, op, repr(value)) if op == "!=" else (column, op)

    def set_filter(self, spec: Spec) -> None:
        column, op, _ = spec
        if op not in OPERATORS:
            raise ValueError(f"unknown operator {op!r}")
        k = self.key(spec)
        self._specs = [s for s in self._specs if self.key(s) != k] + [tuple(spec)]

    def remove_filter(self, key: tuple) -> None:
        self._specs = [s for s in self._specs if self.key(s) != tuple(key)]

    def filters(self) -> list[Spec]:
        return list(self._specs)

    def apply(self, df: DataFrame) -> DataFrame:
        return comparison_filter(df, resolve_filters(self._specs, df.columns))


def saved_filter_set(df: DataFrame, specs: Sequence[Spec]) -> DataFrame:
    """Rows passing the resolved saved filters."""
    return comparison_filter(df, resolve_filters(specs, df.columns))


def _date(v: Any) -> Any:
    return dt.date.fromisoformat(v) if isinstance(v, str) else v


def series_slice(df: DataFrame, first_date: Any, last_date: Any, value: str,
                 date_col: str = "data") -> DataFrame:
    """``(data, valor)`` pairs between two inclusive dates, in date order."""
    d = F.col(date_col)
    rows = df.where(d.between(F.lit(_date(first_date)), F.lit(_date(last_date))))
    return rows.select(d.alias("data"), F.col(value).cast("double").alias("valor")).orderBy("data")


def series_bounds(df: DataFrame, value: str, as_of: Any, date_col: str = "data"
                  ) -> DataFrame:
    """Least and greatest date and value; both dates are ``as_of`` when none."""
    a = F.lit(_date(as_of))
    return df.agg(
        F.coalesce(F.min(date_col), a).alias("data_min"),
        F.coalesce(F.max(date_col), a).alias("data_max"),
        F.min(F.col(value).cast("double")).alias("valor_min"),
        F.max(F.col(value).cast("double")).alias("valor_max"))


# DuckDB SQL for the default parameters of the registered filter jobs.
COMPARISON_FILTER_SQL = """
SELECT * FROM harvest_reports WHERE "nrAno" >= 2020 AND produto = 'Soja'
"""

SAVED_FILTER_SET_SQL = """
SELECT * FROM harvest_reports WHERE "nrAno" >= 2015 AND "nrMes" != 1 AND "nrMes" != 2
"""

SERIES_SLICE_SQL = """
SELECT data, cotacao_venda AS valor FROM fx_quotes
WHERE data BETWEEN DATE '2015-01-01' AND DATE '2019-12-31'
"""

SERIES_BOUNDS_SQL = """
SELECT coalesce(min(data), DATE '2024-12-31') AS data_min,
       coalesce(max(data), DATE '2024-12-31') AS data_max,
       min(cotacao_compra) AS valor_min, max(cotacao_compra) AS valor_max
FROM fx_quotes
"""


def chart_columns(df: DataFrame, date_col: str | None = None,
                  value: str | None = None) -> tuple[str, str]:
    """The date and value columns a chart plots.

    The date column is ``Date`` when present, else the first column whose
    name contains "date" in any case; the value column defaults to the first
    other column.
    """
    names = df.columns
    if date_col is None:
        date_col = "Date" if "Date" in names else next(
            (c for c in names if "date" in c.lower()), None)
    if date_col is None:
        raise ValueError("no date column")
    if value is None:
        value = next(c for c in names if c != date_col)
    return date_col, value


def chart_bounds(df: DataFrame, as_of, date_col: str | None = None,
                 value: str | None = None) -> DataFrame:
    """Axis ranges for a chart of ``df``; text dates in ISO form are parsed."""
    date_col, value = chart_columns(df, date_col, value)
    d = F.col(date_col)
    if dict(df.dtypes)[date_col] == "string":
        d = F.try_to_date(d, "yyyy-MM-dd")
    return series_bounds(df.withColumn("_d", d), value, as_of, date_col="_d")
