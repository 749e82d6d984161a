"""CSV files whose columns are found by the names in their header."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def named_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The given columns of comma-separated UTF-8 files, as the text they hold.

    Their order in the file doesn't matter and further columns are ignored. A missing column is an
    error, and so are files of one ``path`` with different headers. An empty field is null. Fields in
    quotes may hold line breaks, so each file is read by one task. Where lines end in CR LF, such a
    break within a field is read as LF.
    """
    table = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
             .option("enforceSchema", False).option("mode", "FAILFAST").csv(path))
    missing = [c for c in columns if c not in table.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return table.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns])


def yearly_files(spark: SparkSession, path: str, columns: Sequence[str], first_year: int,
                 last_year: int) -> DataFrame:
    """The rows of one file per year, read as :func:`named_columns` does.

    ``path`` has ``{year}`` in place of the year. Years without a file are logged and skipped.
    """
    found, absent = [], []
    for year in range(first_year, last_year + 1):
        try:
            found.append(named_columns(spark, path.format(year=year), columns))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            absent.append(year)
    if absent:
        logging.getLogger(__name__).warning("no file for %s: %s", path, ", ".join(map(str, absent)))
    if not found:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    return reduce(DataFrame.unionAll, found)
