"""Named tables: reading, filtered scans, appends, deletes and yearly exports.

A table is a Parquet file or folder ``<root>/<name>.parquet``. Reading is
lazy, so filters and column selections made later reach the Parquet scan
(pushed filters, pruned columns, skipped row groups).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.functions.columns import all_of

def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All columns of a named table. An unknown table is an error."""
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException as exc:
        raise ValueError(f"unknown table {name!r} under {root!r}") from exc


def equals_value(df: DataFrame, column: str, value: Any) -> Column:
    """``column = value``, where a null value selects nulls."""
    c = df[column]
    return c.isNull() if value is None else c == F.lit(value)


def equality_filter(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Rows whose named columns equal the given values.

    A null value selects rows where the column is null. Names that are not
    columns are ignored, and an empty map keeps every row.
    """
    preds = [equals_value(df, c, v) for c, v in values.items() if c in df.columns]
    return df.where(all_of(preds)) if preds else df


def _as_date(v: Any) -> Any:
    if isinstance(v, str):
        return dt.date.fromisoformat(v)
    return v


def date_range_filter(df: DataFrame, date_column: str | None, first_date: Any = None,
                      last_date: Any = None) -> DataFrame:
    """Rows with ``date_column`` within inclusive optional bounds.

    A date column that does not exist is an error when a bound is given.
    On tables partitioned by year (an ``ano`` column) the matching year
    bounds are added too, since a filter on the date alone does not prune
    year partitions.
    """
    if first_date is None and last_date is None:
        return df
    if date_column is None or date_column not in df.columns:
        raise ValueError(f"unknown date column {date_column!r}")
    c = df[date_column]
    partitioned = "ano" in df.columns
    if first_date is not None:
        lo = _as_date(first_date)
        df = df.where(c >= F.lit(lo))
        if partitioned:
            df = df.where(F.col("ano") >= lo.year)
    if last_date is not None:
        hi = _as_date(last_date)
        df = df.where(c <= F.lit(hi))
        if partitioned:
            df = df.where(F.col("ano") <= hi.year)
    return df


_UNSET = object()


def table_scan(spark: SparkSession, root: str, name: str, *, filters: Mapping[str, Any]
               | None = None, date_column: str | None = None, first_date: Any = None,
               last_date: Any = None) -> DataFrame:
    """Read a table with an optional equality filter and an inclusive date range."""
    df = read_table(spark, root, name)
    if date_column is not None and date_column not in df.columns:
        raise ValueError(f"unknown date column {date_column!r}")
    df = equality_filter(df, filters or {})
    return date_range_filter(df, date_column, first_date, last_date)


def station_scan(spark: SparkSession, root: str, codigo: Any = _UNSET,
                 first_date: Any = None, last_date: Any = None) -> DataFrame:
    """The hourly table, optionally for one station code and a date range.

    ``codigo=None`` selects rows whose code is null; leaving it out does
    not filter.
    """
    filters = {} if codigo is _UNSET else {"codigo": codigo}
    return table_scan(spark, root, "station_hours", filters=filters, date_column="data",
                      first_date=first_date, last_date=last_date)


def delete_matching(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """The rows that do not match every ``column = value`` pair.

    A null value matches null. Rows where a named column is null and the
    value is not are kept. An empty map, or a name that is not a column,
    is an error, so a typo can never delete every row.
    """
    if not values:
        raise ValueError("delete needs at least one column = value pair")
    unknown = [c for c in values if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}")
    match = all_of([equals_value(df, c, v) for c, v in values.items()])
    return df.where(~F.coalesce(match, F.lit(False)))


def delete_rows(spark: SparkSession, table: str, values: Mapping[str, Any],
                new_location: str) -> DataFrame:
    """Delete matching rows from a table of the catalog, one without partitions.

    Parquet files cannot be changed in place and a table cannot be
    overwritten while it is read, so the surviving rows are written to
    ``new_location``. Once they are complete the table moves there, and
    everyone who reads it by name sees it without the deleted rows. Its old
    files stay.
    """
    kept = delete_matching(spark.table(table), values)
    kept.write.mode("errorifexists").parquet(new_location)
    spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :location",
              {"table": table, "location": new_location})
    spark.catalog.refreshTable(table)
    return spark.table(table)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail when any of ``columns`` holds a null, before anything is written."""
    if not columns:
        return
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise ValueError(f"null values in required columns: {bad}")


def stored_table(spark: SparkSession, location: str) -> DataFrame | None:
    """The table at ``location``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(location)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def check_key(batch: DataFrame, table: DataFrame | None, key: Sequence[str]) -> None:
    """Fail when a key occurs twice in ``batch`` or is already in ``table``."""
    keys = batch.select(*key)
    twice = keys.groupBy(*key).count().where("count > 1").first()
    if twice:
        raise ValueError(f"key occurs more than once in the batch: {twice}")
    if table is not None:
        known = keys.join(table.select(*key), list(key), "left_semi").first()
        if known:
            raise ValueError(f"key is already stored: {known}")


def table_append(df: DataFrame, location: str, *, key: Sequence[str] = (),
                 not_null: Sequence[str] = (), partition_by: Sequence[str] = ()) -> None:
    """Append a batch of rows to a table, creating it when absent.

    All checks come before the write, so a bad batch stores nothing: the
    batch has the table's columns, no null in ``key`` or ``not_null``, and no
    key twice or already stored. The write is one job whose files are
    committed together. One writer at a time: two appends at once don't see
    each other's keys.
    """
    table = stored_table(df.sparkSession, location)
    if table is not None and set(table.columns) != set(df.columns):
        raise ValueError(f"columns differ from the table's: "
                         f"{sorted(set(table.columns) ^ set(df.columns))}")
    check_not_null(df, [*key, *not_null])
    if key:
        check_key(df, table, key)
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(location)


def yearly_csv_export(df: DataFrame, location: str, year: Column, *,
                      sort_by: Sequence[str] = ()) -> None:
    """One CSV file with a header per year, rows in ``sort_by`` order.

    Years without rows produce no file. Each year goes to one task, which
    is what a single file per year needs; a year of one source's rows is
    small (a few hundred thousand lines at most).
    """
    out = df.withColumn("ano", year)
    out = out.repartition("ano")
    if sort_by:
        out = out.sortWithinPartitions("ano", *sort_by)
    (out.write.mode("overwrite").option("header", True)
     .partitionBy("ano").csv(location))


def preview_rows(df: DataFrame, key: str = "id", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key; all rows when there are fewer.

    Spark plans this as a top-k (TakeOrderedAndProject): each task keeps
    its own ``n`` smallest, so nothing is sorted globally.
    """
    return df.orderBy(F.col(key).asc()).limit(n)


# DuckDB SQL for the default parameters of the registered table jobs.
TABLE_SCAN_SQL = """
SELECT * FROM station_hours
"""

EQUALITY_FILTER_SQL = """
SELECT * FROM harvest_reports WHERE produto = 'Soja' AND "nrMes" = 6
"""

DELETE_ROWS_SQL = """
SELECT * FROM harvest_reports
WHERE NOT coalesce(produto = 'Milho' AND "nrMes" = 1, false)
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM harvest_reports ORDER BY id LIMIT 5
"""
