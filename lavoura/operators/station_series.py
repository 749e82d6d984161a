"""Long hourly series of stations: stretches without readings, and what a chart can show of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lavoura.functions.columns import without_sentinel

DAY = 86_400


def seconds(date: str = "data", hour: str = "hora") -> Column:
    """UTC seconds since 1970 of a date and an hour such as ``13:00``."""
    parts = F.split(hour, ":")
    return (F.unix_date(date).cast("long") * DAY + parts[0].cast("long") * 3600
            + parts[1].cast("long") * 60)


def station_gaps(hours: DataFrame, measure: str = "precipitacao") -> DataFrame:
    """Every longest run of hours in which a station has no usable value of ``measure``.

    An hour is covered by any row whose value is neither null nor -9999.0. Gaps lie between the
    station's first and last hour with a row. ``horas_sem_linha`` counts the gap's hours without a
    row. Hours between two covered ones share the number of covered hours up to them, which
    tells the gaps apart. A station has at most one row an hour by then, however often it was loaded.
    """
    usable = without_sentinel(measure).isNotNull()
    hourly = hours.groupBy("estacao", F.floor(seconds() / 3600).alias("h")).agg(
        F.bool_or(usable).alias("covered"))
    by_time = Window.partitionBy("estacao").orderBy("h")
    runs = hourly.withColumn("run", F.count_if("covered").over(by_time)).groupBy("estacao", "run").agg(
        F.min(F.when(F.col("covered"), F.col("h"))).alias("since"), F.min("h").alias("first"),
        F.max("h").alias("last"), F.count_if(~F.col("covered")).alias("rows"))
    following = F.lead("since").over(Window.partitionBy("estacao").orderBy("run"))
    gaps = runs.select("estacao", "rows", F.coalesce(F.col("since") + 1, "first").alias("a"),
                       F.coalesce(following - 1, "last").alias("b")).where("a <= b")
    return gaps.select("estacao", F.timestamp_seconds(F.col("a") * 3600).alias("inicio"),
                       F.timestamp_seconds(F.col("b") * 3600).alias("fim"),
                       F.expr("b - a + 1").alias("horas"), F.expr("b - a + 1 - rows").alias("horas_sem_linha"))


def chart_series(hours: DataFrame, measure: str = "temp_bulbo_seco",
                 first_date: dt.date = dt.date(2000, 1, 1), last_date: dt.date = dt.date(2024, 12, 31),
                 width: int = 800) -> DataFrame:
    """Each station's series reduced to the first, last, least and greatest value of a pixel column.

    The time from the start of ``first_date`` to the end of ``last_date`` is cut into ``width``
    columns, numbered from 0. A line through these values looks like one through all rows. The
    reduction is a plain aggregation, so most of it happens before the shuffle.
    """
    days = (last_date - first_date).days + 1
    since = seconds() - F.unix_date(F.lit(first_date)).cast("long") * DAY
    rows = hours.where(F.col("data").between(first_date, last_date)).select(
        "estacao", (since * width / (days * DAY)).alias("_x"), seconds().alias("_t"),
        without_sentinel(measure).alias("v"), F.struct("data", "hora", "id").alias("_o")).where(
        "v is not null")
    return rows.groupBy("estacao", F.floor("_x").cast("int").alias("coluna")).agg(
        F.count(F.lit(1)).alias("pontos"), F.timestamp_seconds(F.min("_t")).alias("inicio"),
        F.timestamp_seconds(F.max("_t")).alias("fim"), F.min_by("v", "_o").alias("primeiro"),
        F.max_by("v", "_o").alias("ultimo"), F.min("v").alias("minimo"), F.max("v").alias("maximo"))


CHART_SERIES_SQL = """
WITH r AS (SELECT *, data + CAST(hora AS TIME) AS t, temp_bulbo_seco AS v FROM station_hours
           WHERE temp_bulbo_seco IS NOT NULL AND temp_bulbo_seco <> -9999.0
             AND data BETWEEN DATE '2000-01-01' AND DATE '2024-12-31')
SELECT estacao,
       (CAST(epoch(t) - epoch(TIMESTAMP '2000-01-01') AS BIGINT) * 800
        // (86400 * (DATE '2025-01-01' - DATE '2000-01-01')))::INTEGER AS coluna,
       count(*) AS pontos, min(t) AS inicio, max(t) AS fim, arg_min(v, (data, hora, id)) AS primeiro,
       arg_max(v, (data, hora, id)) AS ultimo, min(v) AS minimo, max(v) AS maximo
FROM r GROUP BY ALL
"""

# Lists every hour of a station's span, which only a small table allows.
STATION_GAPS_SQL = """
WITH r AS (SELECT estacao, data + to_hours(CAST(hora[1:2] AS INTEGER)) AS h,
                  bool_or(coalesce(precipitacao <> -9999.0, false)) AS covered
           FROM station_hours GROUP BY ALL),
span AS (SELECT estacao, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h
         FROM r GROUP BY estacao),
dry AS (SELECT s.estacao, s.h, r.h IS NULL AS missing,
               s.h - to_hours(row_number() OVER (PARTITION BY s.estacao ORDER BY s.h)::INTEGER) AS run
        FROM span s LEFT JOIN r USING (estacao, h) WHERE NOT coalesce(covered, false))
SELECT estacao, min(h) AS inicio, max(h) AS fim, count(*) AS horas,
       count_if(missing)::BIGINT AS horas_sem_linha
FROM dry GROUP BY estacao, run
"""
