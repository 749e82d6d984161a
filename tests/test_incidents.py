"""Incidents from the log stream, against SQL and against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lavoura.operators.incidents import ERROR_INCIDENTS_SQL
from lavoura.plans import streams
from tests.conftest import assert_same_rows, data_dir
from tests.test_streams import split_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incidents_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(streams.error_incidents(spark, folder), ERROR_INCIDENTS_SQL, folder)


def plain_incidents(events):
    """(first, last, errors, messages) of each incident, by a loop over sorted errors."""
    found = []
    for time, message in sorted({e[0]: e[1:] for e in events}.values(), key=lambda e: e[0]):
        if not found or time - found[-1][1] >= dt.timedelta(minutes=10):
            found.append([time, time, 0, set()])
        found[-1][1] = time
        found[-1][2] += 1
        found[-1][3] |= {message} - {None}
    return [(a, b, n, len(m)) for a, b, n, m in found]


def test_late_and_repeated_errors_join_incidents_across_restarts(spark, tmp_path):
    """Made-up errors around slot and day borders, exactly ten minutes apart among them."""
    rng = random.Random(3)
    midnight = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
    events = [(i, midnight + dt.timedelta(minutes=rng.randrange(-900, 900)), rng.choice(["a", "b", None]))
              for i in range(150)]
    events += [(1000, midnight + dt.timedelta(days=2), None),
               (1001, midnight + dt.timedelta(days=2, minutes=10), "a"),
               (1002, midnight + dt.timedelta(days=2, minutes=20, microseconds=-1), "b")]
    arrived = events + rng.sample(events, 30)
    rng.shuffle(arrived)
    table = pa.table({"event_id": [e[0] for e in arrived],
                      "time": pa.array([e[1] for e in arrived], pa.timestamp("us", "UTC")),
                      "level": ["ERROR"] * len(arrived), "message": [e[2] for e in arrived]})
    made, src, out = tmp_path / "made", str(tmp_path / "in"), str(tmp_path / "out")
    made.mkdir()
    pq.write_table(table, made / "log_events.parquet")
    order = list(range(len(arrived)))
    for start in range(3):
        split_table(str(made), "log_events", src, 3, [], start, start + 1, order)
        got = streams.error_incidents(spark, src, location=out)
    # Spark hands timestamps over in the machine's zone.
    rows = sorted((r.inicio.astimezone(dt.timezone.utc), r.fim.astimezone(dt.timezone.utc), r.erros, r.mensagens)
                  for r in got.collect())
    assert rows == plain_incidents(events)


def test_log_without_errors_has_no_incidents(spark, tmp_path):
    table = pa.table({"event_id": [1], "time": pa.array([dt.datetime(2024, 8, 1)], pa.timestamp("us", "UTC")),
                      "level": ["userAction"], "message": ["x"]})
    pq.write_table(table, tmp_path / "log_events.parquet")
    assert streams.error_incidents(spark, str(tmp_path), location=str(tmp_path / "out")).count() == 0
