"""Plain rows of JSON responses, against Python's JSON reader."""

from __future__ import annotations

import json

import pytest

from lavoura.plans import jobs
from lavoura.sources.tables import read_table
from tests.conftest import data_dir


def plain_rows(responses):
    for r in responses:
        if r.status is None or r.status >= 400 or r.body is None:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        for i, e in enumerate(body if isinstance(body, list) else [body] if isinstance(body, dict) else []):
            e = e if isinstance(e, dict) else {}
            yield (r.response_id, i, *[e.get(c) for c in ("id", "variavel", "unidade", "resultados")])


def read_back(rows):
    return [(*r[:5], None if r[5] is None else json.loads(r[5])) for r in rows]


def by_place(rows):
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_element_is_a_row(spark, scale):
    got = jobs.json_response_rows(spark, data_dir(scale)).collect()
    want = plain_rows(read_table(spark, data_dir(scale), "api_responses").collect())
    assert by_place(read_back(got)) == by_place(want)
