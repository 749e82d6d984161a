"""Structured Streaming jobs.

Sources are Parquet folders read as streams. Every job keeps a
checkpoint, so a restart after a stop neither loses nor repeats input.

Two kinds of state are used:

* Aggregations whose state is bounded by the time span and the number of
  crops (crop-months) keep it in Spark's state store and write their
  complete result on each trigger (idempotent).
* Jobs whose state would grow with the data (every event id, every hourly
  row, every station line) keep it in the stored tables instead: each
  micro-batch is written under its epoch number, so replaying an epoch
  after a failure rewrites the same folder, and only the keys the batch
  touches are re-read and recomputed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lavoura.operators import incidents
from lavoura.operators.indicators import monthly_yield
from lavoura.operators.weather import DAY_KEY, daily_weather
from lavoura.sources import documents
from lavoura.sources.stations import hourly_rows
from lavoura.sources.tables import stored_table


def static_table(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The files a stream of ``name`` reads, read as one static table."""
    return spark.read.parquet(stream_path(folder, name))


def stream_path(folder: str, name: str | None) -> str:
    """The files ``name*.parquet`` of a folder, or the files in folders of such a name."""
    return f"{folder}/{name}*.parquet" if name else folder


def table_stream(spark: SparkSession, folder: str, name: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """A Parquet folder (or the ``name*.parquet`` files and tables in it) read as a stream."""
    schema = static_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(folder, name))


def in_touched(stored: DataFrame, touched: DataFrame, column: str) -> DataFrame:
    """Stored rows whose ``column`` has a value that occurs in ``touched``.

    The values are days, years or yearly archives, so a batch has few of them
    however many rows it holds. As literals they let Spark skip all other
    partitions, which a join on the column does not.
    """
    values = [r[0] for r in touched.select(column).distinct().collect()]
    return stored.where(F.col(column).isin(values))


def _start(writer: DataStreamWriter, checkpoint: str, trigger: dict) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def drain_and_stop(query: StreamingQuery) -> None:
    """Process everything that has arrived, then stop a running query."""
    query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run(query: StreamingQuery) -> None:
    """Wait for a drain-and-stop (``availableNow``) query; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Log events.

def log_append(spark: SparkSession, events: DataFrame, table: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Append log events to the log table once each.

    Each micro-batch drops its own repeats, then drops events already in
    the table (read only for the days the batch touches; the table is
    partitioned by day), then appends. A replayed batch finds its events
    stored and adds nothing. Late events are stored like any other.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        rows = (batch.dropDuplicates(["event_id"])
                .select("event_id", "time", "level", "message",
                        F.coalesce("variablesJson", F.lit("")).alias("variablesJson"))
                .withColumn("dia", F.to_date("time")))
        stored = stored_table(spark, table)
        if stored is not None:
            days = batch.select(F.to_date("time").alias("dia"))
            known = in_touched(stored, days, "dia").select("event_id")
            rows = rows.join(known, "event_id", "left_anti")
        rows.write.mode("append").partitionBy("dia").parquet(table)

    trigger = trigger or {"processingTime": "1 second"}
    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger)


def log_level_counts(spark: SparkSession, events: DataFrame, table: str, store: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Distinct events per level and UTC hour, kept current as events arrive.

    Events are stored once each (partitioned by day) as :func:`log_append`
    does; the (level, hour) pairs a batch touches are then recounted from
    the stored events of their days and replace their old counts. A late
    event updates its own hour, however late it arrives.
    """
    rows = events.select("event_id", "time", "level",
                         F.date_trunc("hour", "time").alias("hora_inicio"))
    return _event_groups(spark, rows, ["level", "hora_inicio"],
                         [F.countDistinct("event_id").alias("eventos")], table, store, checkpoint,
                         trigger)


def error_slots(spark: SparkSession, events: DataFrame, table: str, store: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """The errors of each ten-minute slot and message, kept current as events arrive.

    Rows: ``trecho`` (the slot's start), ``message``, time of the first and last error and their
    number. :func:`lavoura.operators.incidents.incidents` joins slots into incidents.
    """
    rows = events.where(F.col("level") == "ERROR").select(
        "event_id", "time", "message", incidents.slot("time").alias("trecho"))
    return _event_groups(spark, rows, ["trecho", "message"], incidents.slot_totals(), table,
                         store, checkpoint, trigger)


def _event_groups(spark: SparkSession, events: DataFrame, keys: list[str], totals: list[Column],
                  table: str, store: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Keep ``totals`` per ``keys`` current over events stored once each.

    All events with equal ``keys`` are of one day.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        rows = batch.dropDuplicates(["event_id"]).withColumn("dia", F.to_date("time"))
        stored = stored_table(spark, store)
        new = rows
        if stored is not None:
            known = in_touched(stored, rows, "dia").select("event_id")
            new = rows.join(known, "event_id", "left_anti")
        new.write.mode("append").partitionBy("dia").parquet(store)
        touched = rows.select(*keys, "dia").distinct()
        kept = in_touched(spark.read.schema(rows.schema).parquet(store), touched, "dia")
        same = [kept[k].eqNullSafe(touched[k]) for k in [*keys, "dia"]]
        fresh = kept.join(touched, same, "left_semi").groupBy(*keys, "dia").agg(*totals)
        _merge_partitions(spark, fresh, table, keys,
                          os.path.join(store + "-staging", f"epoch={epoch}"), part="dia")

    trigger = trigger or {"processingTime": "1 second"}
    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger)


# Harvest reports.

def monthly_yield_updates(spark: SparkSession, reports: DataFrame, table: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Mean yield per crop and month, kept current as reports arrive.

    State is a running sum and count per crop-month, a bounded set; a late
    report updates its own month whenever it arrives.
    """
    means = monthly_yield(reports)

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    trigger = trigger or {"processingTime": "1 second"}
    return _start(means.writeStream.outputMode("complete").foreachBatch(write), checkpoint,
                  trigger)


# Hourly weather to daily weather.

def _merge_partitions(spark: SparkSession, fresh: DataFrame, table: str, keys: list[str],
                      staging: str, part: str = "ano") -> None:
    """Replace the rows of ``keys`` in a partitioned table with ``fresh``.

    Only the partitions ``fresh`` touches are rewritten. The merged rows
    are staged first, since a table cannot be overwritten while it is
    being read.
    """
    stored = stored_table(spark, table)
    merged = fresh
    if stored is not None:
        old = in_touched(stored, fresh, part)
        cond = [old[k].eqNullSafe(fresh[k]) for k in keys]
        old = old.join(fresh.select(*keys), cond, "left_anti")
        merged = old.unionByName(fresh)
    merged.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(table))


def daily_updates(spark: SparkSession, hours: DataFrame, table: str, store: str,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily table current as hourly rows arrive.

    Each batch is stored under its epoch, partitioned by year; the
    station-days it touches are recomputed from every stored hourly row of
    those days (so a repeated or late row counts once, whenever it arrives)
    and replace their old rows in the daily table. Only the touched years'
    files are read.
    """
    hourly_store = os.path.join(store, "hourly")

    def write(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("ano", F.year("data").cast("int")).write.mode("overwrite")
         .partitionBy("ano").parquet(os.path.join(hourly_store, f"epoch={epoch}")))
        stored = spark.read.option("basePath", hourly_store).parquet(hourly_store)
        touched = batch.select(*DAY_KEY, F.year("data").cast("int").alias("ano")).distinct()
        cond = [stored[k].eqNullSafe(touched[k]) for k in DAY_KEY + ["ano"]]
        hours_of_days = in_touched(stored, touched, "ano").join(touched, cond, "left_semi").drop(
            "epoch", "ano")
        fresh = daily_weather(hours_of_days).withColumn("ano", F.year("data").cast("int"))
        _merge_partitions(spark, fresh, table, DAY_KEY,
                          os.path.join(store, "staging", f"epoch={epoch}"))

    trigger = trigger or {"processingTime": "1 second"}
    return _start(hours.writeStream.foreachBatch(write), checkpoint, trigger)


# Station lines to hourly rows.

def hourly_ingest_updates(spark: SparkSession, lines: DataFrame, roster: DataFrame, table: str,
                          store: str, checkpoint: str, trigger: dict | None = None
                          ) -> StreamingQuery:
    """Parse station lines into hourly rows as they arrive.

    Lines are stored under their epoch, partitioned by archive (one per
    year), so looking up the members a batch touches reads only their
    archives' files. For the members a batch touches,
    once a member's eight preamble lines and its header have arrived, its
    stored data lines not yet in the hourly table are parsed and
    appended, so no row is emitted twice and none before its member's
    metadata is complete.
    """
    line_store = os.path.join(store, "lines")

    def write(batch: DataFrame, epoch: int) -> None:
        (batch.write.mode("overwrite").partitionBy("archive")
         .parquet(os.path.join(line_store, f"epoch={epoch}")))
        stored = in_touched(spark.read.option("basePath", line_store).parquet(line_store), batch,
                            "archive")
        stored = stored.drop("epoch").dropDuplicates(["archive", "member", "line_no"])
        touched = batch.select("archive", "member").distinct()
        lines_of = stored.join(touched, ["archive", "member"], "left_semi")
        ready = lines_of.groupBy("archive", "member").agg(
            F.countDistinct(F.when(F.col("line_no") < 8, F.col("line_no"))).alias("_pre"),
            F.max(F.startswith("line", F.lit("Data"))
                  | F.startswith("line", F.lit("DATA (YYYY-MM-DD)"))).alias("_hdr"))
        ready = ready.where((F.col("_pre") == 8) & F.col("_hdr")).select("archive", "member")
        rows = hourly_rows(lines_of.join(ready, ["archive", "member"], "left_semi"), roster)
        done = stored_table(spark, table)
        if done is not None:
            rows = rows.join(in_touched(done, batch, "archive").select("archive", "member", "line_no"),
                             ["archive", "member", "line_no"], "left_anti")
        (rows.withColumn("ano", F.year("data").cast("int")).write.mode("append")
         .partitionBy("ano").parquet(table))

    trigger = trigger or {"processingTime": "1 second"}
    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


# Statistics responses to series values.

def document_series_updates(spark: SparkSession, responses: DataFrame, location: str,
                            checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flatten responses into series values, and quarantine bad documents.

    The transformation is per response, so no state is needed; each batch
    goes under its epoch, so a replayed batch rewrites its own folder.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        documents.document_series(batch).write.mode("overwrite").parquet(
            os.path.join(location, "series", f"epoch={epoch}"))
        documents.quarantine(batch).write.mode("overwrite").parquet(
            os.path.join(location, "quarentena", f"epoch={epoch}"))
        batch.unpersist()

    trigger = trigger or {"processingTime": "1 second"}
    return _start(responses.writeStream.foreachBatch(write), checkpoint, trigger)


def read_epochs(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """All epoch folders of a stream's output as one table."""
    return spark.read.option("basePath", folder).parquet(folder).select(*columns)
