"""Municipality weather and yearly forecasts against plain SQL, and on made-up rows."""

from __future__ import annotations

import math
import random

import pytest

from lavoura.operators import backtest, local_weather
from lavoura.plans import jobs, models
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_local_weather_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(jobs.local_weather_base(spark, folder), local_weather.LOCAL_WEATHER_BASE_SQL, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_counts_and_naive_error_match_sql(spark, scale):
    folder = data_dir(scale)
    found = jobs.yield_backtest(spark, folder).cache()
    assert_same_rows(found.select("produto", "ano", "n_treino", "n_teste", "mse_ingenuo"),
                     backtest.NAIVE_BACKTEST_SQL, folder)
    for r in found.collect():
        assert r["mse_modelo"] >= 0
        assert r["ganho"] == pytest.approx(1 - r["mse_modelo"] / r["mse_ingenuo"])


def test_nearest_station_anywhere_on_the_globe(spark):
    """Across the date line, at the poles and on the far side, with equal distances."""
    rng = random.Random(7)
    places = [(i, 2020, 1 + i % 3, rng.choice([90.0, -90.0, rng.uniform(-90, 90)]),
               rng.choice([180.0, -179.9, rng.uniform(-180, 180)])) for i in range(120)]
    stations = [(f"A{j:03}", 2020, m, rng.uniform(-90, 90), rng.uniform(-180, 180))
                for m, n in ((1, 40), (2, 1)) for j in range(n)]
    stations += [("Z", 2020, 1, stations[0][3], stations[0][4])]  # same place, later name
    month = "nrAno int, nrMes int, latitude double, longitude double"
    got = {r["codigo_ibge"]: (r["codigo"], r["distancia_km"]) for r in local_weather.nearest_reporting(
        spark.createDataFrame(places, f"codigo_ibge long, {month}"),
        spark.createDataFrame(stations, f"codigo string, {month}")).collect()}

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        h = math.sin((r - p) / 2)**2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2)**2
        return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))

    for i, _, m, lat, lon in places:
        near = sorted((km((lat, lon), s[3:]), s[0]) for s in stations if s[2] == m)
        if not near:
            assert i not in got
            continue
        assert got[i][0] == near[0][1] and got[i][1] == pytest.approx(near[0][0], abs=1e-6)


def test_weather_that_sets_the_yield_adds_skill_and_later_years_change_nothing(spark):
    rng = random.Random(3)
    weather, reports = [], []
    for year in range(2001, 2009):
        for month in (3, 6):
            rain = rng.uniform(100, 900)
            weather.append(("Soja", year, month, rain, 1.0, 2.0, 20.0, 50.0, 1.0))
            reports += [("Soja", year, month, rain / 100 + rng.gauss(0, 0.05)) for _ in range(6)]
    trailing = spark.createDataFrame(weather, "produto string, nrAno int, nrMes int, " + ", ".join(
        f"{c} double" for c in backtest.WEATHER))
    harvest = spark.createDataFrame(
        [*reports, ("Soja", 2008, 3, None), (None, 2008, 3, 1.0), ("Soja", 2008, None, 1.0)],
        "produto string, nrAno int, nrMes int, nrProdutividade double")
    all_years = {r["ano"]: tuple(r) for r in backtest.yield_backtest(harvest, trailing).collect()}
    assert set(all_years) <= set(range(2002, 2009)) and all_years[2008][6] > 0.9
    until = backtest.yield_backtest(harvest.where("nrAno < 2007"), trailing).collect()
    assert until and all(all_years[r["ano"]] == pytest.approx(tuple(r)) for r in until)
    assert backtest.yield_backtest(harvest.where("false"), trailing).collect() == []


def test_production_training_ends_quietly_without_enough_rows(spark, sf001, tmp_path):
    earlier = f"{tmp_path}/model"
    spark.range(3).write.parquet(earlier)
    assert models.production_model_training(spark, sf001, model_location=earlier).collect() == []
    assert spark.read.parquet(earlier).count() == 3
