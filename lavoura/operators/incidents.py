"""Incidents: errors that follow each other closely.

Errors in the same ten-minute slot of the clock are always less than ten
minutes apart, so they belong together. Errors are therefore totalled by slot
first, and only slots are put in order. Their number depends on the time
covered, at most 52,704 a year, and not on the number of errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP = "10 minutes"


def slot(time: str) -> Column:
    """Start of the ten-minute slot that a time falls in."""
    return F.window(time, GAP)["start"]


def slot_totals() -> list[Column]:
    """First and last time and number of a group of errors."""
    return [F.min("time").alias("inicio"), F.max("time").alias("fim"),
            F.count(F.lit(1)).alias("erros")]


def incidents(slots: DataFrame) -> DataFrame:
    """One row per incident, from :func:`slot_totals` by slot (``trecho``) and message.

    An error less than ten minutes after the one before belongs to the same incident. ``mensagens``
    counts the different messages, without nulls.
    """
    spans = slots.groupBy("trecho").agg(F.min("inicio").alias("inicio"), F.max("fim").alias("fim"))
    in_time = Window.orderBy("trecho")
    starts = F.coalesce(F.col("inicio") >= F.lag("fim").over(in_time) + F.expr(f"interval {GAP}"),
                        F.lit(True))
    numbered = spans.withColumn("_new", starts.cast("int")).select(
        "trecho", F.sum("_new").over(in_time).alias("_incident"))
    return (slots.join(numbered, "trecho").groupBy("_incident")
            .agg(F.min("inicio").alias("inicio"), F.max("fim").alias("fim"),
                 F.sum("erros").alias("erros"), F.countDistinct("message").alias("mensagens"))
            .drop("_incident"))


ERROR_INCIDENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, time, message FROM log_events
           WHERE level = 'ERROR'),
n AS (SELECT *, coalesce(time - lag(time) OVER (ORDER BY time, event_id) >= INTERVAL 10 MINUTE,
                         true) AS new FROM e),
i AS (SELECT *, sum(new::INTEGER) OVER (ORDER BY time, event_id) AS incident FROM n)
SELECT min(time) AT TIME ZONE 'UTC' AS inicio, max(time) AT TIME ZONE 'UTC' AS fim, count(*) AS erros,
       count(DISTINCT message) AS mensagens
FROM i GROUP BY incident
"""
