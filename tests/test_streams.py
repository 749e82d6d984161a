"""Streaming jobs: arrivals in pieces, restarts, and equality with the batch jobs."""

from __future__ import annotations

import os
import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lavoura.operators import indicators, weather
from lavoura.plans import streams
from lavoura.sources import stations
from lavoura.sources.tables import read_table
from lavoura.streaming import jobs as sj
from tests.conftest import _close, rows_of


def split_table(src_folder: str, name: str, dest: str, pieces: int, order: list[str],
                start: int = 0, stop: int | None = None, rows=None) -> None:
    """Write ``pieces`` files of a table, in ``order``, with rising file times."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    if rows is not None:
        table = table.take(rows)
    else:
        table = table.sort_by([(c, "ascending") for c in order])
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // pieces)
    for i in range(pieces)[start:stop]:
        path = os.path.join(dest, f"{name}-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def same(a, b) -> bool:
    got, want = rows_of(a.collect()), rows_of(b.collect())
    return len(got) == len(want) and all(_close(tuple(g), tuple(w)) for g, w in zip(got, want))


def test_monthly_yield_stream_with_restart(spark, sf001, tmp_path):
    src = str(tmp_path / "in")
    loc = str(tmp_path / "out")
    split_table(sf001, "harvest_reports", src, 6, ["id"], stop=3)
    first = streams.monthly_yield_stream(spark, src, location=loc)
    assert first.count() > 0
    split_table(sf001, "harvest_reports", src, 6, ["id"], start=3)
    final = streams.monthly_yield_stream(spark, src, location=loc)
    batch = indicators.monthly_yield(read_table(spark, sf001, "harvest_reports"))
    assert same(final.select(*batch.columns), batch)


def test_log_append_stores_each_event_once_across_restarts(spark, sf001, tmp_path):
    src = str(tmp_path / "in")
    loc = str(tmp_path / "out")
    split_table(sf001, "log_events", src, 5, ["event_id"], stop=2)
    streams.log_stream_append(spark, src, location=loc)
    split_table(sf001, "log_events", src, 5, ["event_id"], start=2)
    final = streams.log_stream_append(spark, src, location=loc)
    events = read_table(spark, sf001, "log_events")
    want = events.dropDuplicates(["event_id"]).fillna({"variablesJson": ""})
    assert final.count() == final.select("event_id").distinct().count()
    assert same(final, want.select(*final.columns))


def test_log_level_hourly_counts_distinct_events(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    src = str(tmp_path / "in")
    loc = str(tmp_path / "out")
    split_table(sf001, "log_events", src, 4, ["event_id"], stop=1)
    streams.log_level_hourly(spark, src, location=loc)
    split_table(sf001, "log_events", src, 4, ["event_id"], start=1)
    got = streams.log_level_hourly(spark, src, location=loc)
    events = read_table(spark, sf001, "log_events")
    want = (events.groupBy("level", F.date_trunc("hour", "time").alias("hora_inicio"))
            .agg(F.countDistinct("event_id").alias("eventos")))
    assert same(got, want)


def test_daily_weather_stream_matches_backfill(spark, sf001, tmp_path):
    src = str(tmp_path / "in")
    loc = str(tmp_path / "out")
    split_table(sf001, "station_hours", src, 4, ["id"], stop=2)
    streams.daily_weather_stream(spark, src, location=loc)
    split_table(sf001, "station_hours", src, 4, ["id"], start=2)
    final = streams.daily_weather_stream(spark, src, location=loc)
    batch = weather.daily_weather(read_table(spark, sf001, "station_hours"))
    assert final.count() == batch.count()
    got = rows_of(final.collect())
    want = rows_of(batch.collect())
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        for a, b in zip(g[3:], w[3:]):
            assert a == pytest.approx(b, rel=1e-9, abs=1e-9) if isinstance(a, float) else a == b


def test_hourly_ingest_stream_waits_for_preamble(spark, sf001, tmp_path):
    """Lines arrive out of order: each member's preamble comes last."""
    table = pq.read_table(os.path.join(sf001, "station_lines.parquet"))
    late = pc.less(table["line_no"], 9)
    order = [i for i, x in enumerate(late.to_pylist()) if not x] + \
            [i for i, x in enumerate(late.to_pylist()) if x]
    src = str(tmp_path / "in")
    loc = str(tmp_path / "out")
    os.makedirs(src)
    pq.write_table(pq.read_table(os.path.join(sf001, "station_roster.parquet")),
                   os.path.join(src, "station_roster.parquet"))
    split_table(sf001, "station_lines", src, 3, [], stop=2, rows=order)
    partial = streams.hourly_ingest_stream(spark, src, location=loc)
    split_table(sf001, "station_lines", src, 3, [], start=2, rows=order)
    final = streams.hourly_ingest_stream(spark, src, location=loc)
    batch = stations.hourly_rows(read_table(spark, sf001, "station_lines"),
                                 read_table(spark, sf001, "station_roster"))
    assert final.count() == final.select("archive", "member", "line_no").distinct().count()
    assert same(final, batch)
    assert partial.count() <= final.count()


def test_log_append_on_a_timer_drains_on_stop(spark, sf001, tmp_path):
    src = str(tmp_path / "in")
    split_table(sf001, "log_events", src, 3, ["event_id"])
    table = str(tmp_path / "log")
    query = sj.log_append(spark, sj.table_stream(spark, src, "log_events", max_files=1), table,
                          str(tmp_path / "ckpt"), {"processingTime": "1 second"})
    sj.drain_and_stop(query)
    stored = spark.read.parquet(table)
    events = read_table(spark, sf001, "log_events")
    assert stored.count() == events.select("event_id").distinct().count()


def test_stored_events_of_other_days_are_not_read(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    table = str(tmp_path / "log")
    events = read_table(spark, sf001, "log_events").withColumn("dia", F.to_date("time"))
    events.write.partitionBy("dia").parquet(table)
    day = events.limit(1)
    found = sj.in_touched(spark.read.parquet(table), day, "dia")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*dia#", plan)
    assert found.count() == events.where(F.col("dia") == day.first()["dia"]).count()
