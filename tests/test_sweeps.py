"""Sweeps and scoring from stored tables to results, with networks trained for a few epochs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lavoura.operators import cleaning
from lavoura.operators import models as fitted
from lavoura.plans import jobs, models
from lavoura.schemas import FEATURES, TARGETS

CROPS = ["Soja", "Alface"]


@pytest.fixture(scope="module")
def base(spark, sf01):
    return jobs.annual_feature_base(spark, sf01, crops=CROPS).toPandas()


def within_range(y: np.ndarray) -> int:
    """How many values lie within one and a half quartile distances of the quartiles."""
    if not len(y):
        return 0
    low, high = (np.sort(y)[math.floor((len(y) - 1) * q + 0.5)] for q in (0.25, 0.75))
    reach = 1.5 * (high - low)
    return int(((y >= low - reach) & (y <= high + reach)).sum())


def test_single_feature_sweep_counts_and_metrics(spark, sf01, base):
    got = models.single_feature_sweep(spark, sf01, [*CROPS, "Nenhuma"], max_epochs=3, patience=3).collect()
    assert len(got) == 3 * len(TARGETS) * len(FEATURES)
    for r in got:
        rows = base[base["produto"] == r["produto"]]
        clean = within_range(rows[[r["variavel"], r["alvo"]]].dropna()[r["alvo"]].to_numpy())
        assert (r["n"], r["n_limpo"]) == (len(rows), clean)
        if min(len(rows), clean) < 10:
            assert (r["status"], r["mse"], r["r2"]) == ("ignorado", None, None)
        else:
            assert r["status"] == "ok" and r["mse"] >= 0 and r["r2"] <= 1
    assert {r["status"] for r in got} == {"ok", "ignorado"}


def test_scores_equal_the_saved_network_run_by_hand(spark, sf01, base, tmp_path):
    location = str(tmp_path / "model")
    crop, year = "Alface", int(base[base["produto"] == "Alface"]["nrAno"].max())
    models.holdout_forecast(spark, sf01, crop, year, epochs=3, model_location=location)
    got = models.batch_score(spark, sf01, crop, year, model_location=location).toPandas()
    rows = base[(base["produto"] == crop) & (base["nrAno"] == year)]
    key = ["id", "janela_mes"]
    both = rows.merge(got[[*key, "produtividade_prevista"]], on=key)
    assert len(both) == len(got) == len(rows) > 0
    model, = fitted.load_networks(spark, location)
    x = (both[model["features"]].to_numpy(dtype=float) - model["x_media"]) / model["x_escala"]
    for w, b in model["net"].layers[:-1]:
        x = np.maximum(x @ w + b, 0)
    w, b = model["net"].layers[-1]
    want = (x @ w + b).ravel() * model["y_escala"] + model["y_media"]
    assert np.allclose(both["produtividade_prevista"].astype(float), want, equal_nan=True)
    assert np.isfinite(want).any()


def test_cleaning_keeps_the_reports_of_one_crop_apart(spark):
    rows = spark.range(100).selectExpr("if(id < 90, 'Soja', 'Milho') produto", "id", "double(id % 9) y")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = cleaning.iqr_filter(rows, ["produto"], "y")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert kept.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in next(line for line in plan.splitlines() if "Join" in line)


def test_windows_with_equal_features_merge_to_the_moments_of_their_rows(spark):
    rows = spark.range(60).selectExpr("'Soja' produto", "int(id % 6) janela_mes", "double(id % 3) x",
                                      "double(id * id % 17) y", "7.1D constant")
    values = rows.select("janela_mes", "x").distinct()
    for target in ("y", "constant"):
        by_window = fitted.reduce_rows(rows, ["produto"], ["janela_mes"], target, split_col=None)
        got = fitted.merge_reduced(by_window.join(values, "janela_mes"), ["produto"], ["x"], split_col=None)
        want = fitted.reduce_rows(rows, ["produto"], ["x"], target, split_col=None)
        got, want = (d.orderBy("x").toPandas() for d in (got, want))
        assert np.allclose(got[want.columns[1:]].astype(float), want[want.columns[1:]].astype(float))
        assert target == "y" or got["_ybar"].nunique() == 1
