"""Streaming jobs run over a folder of stored tables.

Each function reads one table of the folder as a stream, runs the job
until everything that has arrived is processed (``availableNow``), and
returns the job's output table. ``location`` holds the output, the
checkpoint and any stored state; by default it is a fresh folder under
the cluster's checkpoint folder (or the warehouse folder when none is
configured). Running again with the same ``location`` resumes from the
checkpoint and processes only new input.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lavoura.operators.incidents import incidents
from lavoura.operators.weather import daily_weather
from lavoura.schemas import DAILY_COLUMNS
from lavoura.session import fresh_folder
from lavoura.sources.stations import HOURLY_INGEST_COLUMNS, hourly_rows
from lavoura.sources.tables import read_table
from lavoura.streaming import jobs as sj

DRAIN = {"availableNow": True}


def _location(spark: SparkSession, purpose: str, location: str | None) -> str:
    return location or fresh_folder(spark, purpose)


def _read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stream's output table; empty with ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def log_stream_append(spark: SparkSession, root: str, location: str | None = None
                      ) -> DataFrame:
    """Log events appended once each to the log table."""
    loc = _location(spark, "log", location)
    table = os.path.join(loc, "log")
    sj.run(sj.log_append(spark, sj.table_stream(spark, root, "log_events"), table,
                         os.path.join(loc, "_checkpoint"), DRAIN))
    return spark.read.parquet(table).select("event_id", "time", "level", "message",
                                            "variablesJson")


def log_level_hourly(spark: SparkSession, root: str, location: str | None = None
                     ) -> DataFrame:
    """Distinct log events per level and hour."""
    loc = _location(spark, "log-hourly", location)
    table = os.path.join(loc, "contagens")
    sj.run(sj.log_level_counts(spark, sj.table_stream(spark, root, "log_events"), table,
                               os.path.join(loc, "_eventos"), os.path.join(loc, "_checkpoint"),
                               DRAIN))
    schema = "level string, hora_inicio timestamp, eventos bigint"
    return _read_output(spark, table, _schema(spark, schema)).select(
        "level", "hora_inicio", "eventos")


def error_incidents(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """When and how long things failed: log errors less than ten minutes apart, as incidents."""
    loc = _location(spark, "incidents", location)
    table = os.path.join(loc, "trechos")
    sj.run(sj.error_slots(spark, sj.table_stream(spark, root, "log_events"), table,
                          os.path.join(loc, "_erros"), os.path.join(loc, "_checkpoint"), DRAIN))
    schema = "trecho timestamp, message string, inicio timestamp, fim timestamp, erros bigint"
    return incidents(_read_output(spark, table, _schema(spark, schema)))


def monthly_yield_stream(spark: SparkSession, root: str, location: str | None = None
                         ) -> DataFrame:
    """Mean yield per crop and month, kept current from streamed reports."""
    loc = _location(spark, "yield", location)
    table = os.path.join(loc, "produtividade")
    sj.run(sj.monthly_yield_updates(spark, sj.table_stream(spark, root, "harvest_reports"),
                                    table, os.path.join(loc, "_checkpoint"), DRAIN))
    return spark.read.parquet(table)


def daily_weather_stream(spark: SparkSession, root: str, location: str | None = None
                         ) -> DataFrame:
    """The daily station table, kept current from streamed hourly rows."""
    loc = _location(spark, "daily", location)
    table = os.path.join(loc, "diario")
    sj.run(sj.daily_updates(spark, sj.table_stream(spark, root, "station_hours"), table,
                            os.path.join(loc, "_store"), os.path.join(loc, "_checkpoint"),
                            DRAIN))
    schema = daily_weather(sj.static_table(spark, root, "station_hours")).schema
    return _read_output(spark, table, schema).select(*DAILY_COLUMNS)


def hourly_ingest_stream(spark: SparkSession, root: str, location: str | None = None
                         ) -> DataFrame:
    """Hourly rows parsed from streamed station lines."""
    loc = _location(spark, "hourly", location)
    table = os.path.join(loc, "horario")
    roster = read_table(spark, root, "station_roster")
    sj.run(sj.hourly_ingest_updates(spark, sj.table_stream(spark, root, "station_lines"),
                                    roster, table, os.path.join(loc, "_store"),
                                    os.path.join(loc, "_checkpoint"), DRAIN))
    schema = hourly_rows(sj.static_table(spark, root, "station_lines"), roster).schema
    return _read_output(spark, table, schema).select(*HOURLY_INGEST_COLUMNS)


SERIES_COLUMNS = ["response_id", "posicao", "variavel_id", "variavel", "unidade", "serie_pos",
                  "localidade_id", "localidade_nome", "nivel_id", "periodo", "valor",
                  "valor_num"]


def document_series_stream(spark: SparkSession, root: str, location: str | None = None
                           ) -> DataFrame:
    """Series values flattened from streamed responses."""
    loc = _location(spark, "series", location)
    sj.run(sj.document_series_updates(spark, sj.table_stream(spark, root, "api_responses"),
                                      loc, os.path.join(loc, "_checkpoint"), DRAIN))
    return sj.read_epochs(spark, os.path.join(loc, "series"), SERIES_COLUMNS)
