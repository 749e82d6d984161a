"""Peer municipalities against a plain comparison of all pairs. The profiles are made up."""

from __future__ import annotations

import math
import random

import pytest

from lavoura.operators.peers import similar_municipalities

CROPS = ["milho", "soja", "feijao", "alface", "cafe"]


def plain(profiles: dict[int, dict[str, float]], k: int) -> list[tuple]:
    def cosine(a: dict, b: dict) -> float:
        dot = sum(v * b.get(c, 0.0) for c, v in a.items())
        return round(dot / math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values())), 6)

    out = []
    for code, own in profiles.items():
        near = sorted((-cosine(own, other), c) for c, other in profiles.items() if c != code)
        out += [(code, i, c, -s) for i, (s, c) in enumerate(near[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4, 1000])
@pytest.mark.parametrize("k", [3, 100])
def test_peers_equal_a_plain_comparison(spark, block, k):
    rng = random.Random(4)
    profiles = {code: {c: float(2 ** rng.randrange(4)) for c in rng.sample(CROPS, rng.randint(1, 3))}
                for code in rng.sample(range(3_100_000, 3_200_000), 25)}
    profiles[1] = {"uva": 1.0}  # shares no crop with any other
    rows = [(code, crop, v) for code, p in profiles.items() for crop, v in p.items()]
    table = spark.createDataFrame(rows, "codigo_ibge long, produto string, fracao double")
    got = sorted(tuple(r) for r in similar_municipalities(table, k, block).collect())
    want = plain(profiles, k)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], abs=1e-6)


def test_no_or_one_municipality_has_no_peers(spark):
    schema = "codigo_ibge long, produto string, fracao double"
    for rows in ([], [(1, "milho", 0.5)]):
        assert similar_municipalities(spark.createDataFrame(rows, schema)).count() == 0
