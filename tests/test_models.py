"""Model behaviour: gradients, planted signals, reload and repeatability."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lavoura.operators import models, networks
from lavoura.operators.networks import TrainConfig


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(7, 3))
    ybar = rng.normal(size=7)
    yvar = rng.random(7)
    w = rng.integers(1, 5, size=7).astype(float)
    net = networks.init_network(3, rng, hidden=(5, 4))
    loss, grads = networks._loss_and_grads(net, x, ybar, yvar, w, 0.0, rng)
    eps = 1e-6
    for li, (wt, b) in enumerate(net.layers):
        for arr, g in ((wt, grads[li][0]), (b, grads[li][1])):
            idx = tuple(rng.integers(0, s) for s in arr.shape)
            old = arr[idx]
            arr[idx] = old + eps
            up, _ = networks._loss_and_grads(net, x, ybar, yvar, w, 0.0, rng)
            arr[idx] = old - eps
            down, _ = networks._loss_and_grads(net, x, ybar, yvar, w, 0.0, rng)
            arr[idx] = old
            assert g[idx] == pytest.approx((up - down) / (2 * eps), rel=1e-4, abs=1e-7)


def test_weighted_rows_equal_repeated_rows():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4, 2))
    y = rng.normal(size=4)
    w = np.array([1.0, 3.0, 2.0, 1.0])
    rep_x = np.repeat(x, w.astype(int), axis=0)
    rep_y = np.repeat(y, w.astype(int))
    net = networks.init_network(2, rng, hidden=(6, 6))
    l1, g1 = networks._loss_and_grads(net, x, y, np.zeros(4), w, 0.0, rng)
    l2, g2 = networks._loss_and_grads(net, rep_x, rep_y, np.zeros(len(rep_y)),
                                      np.ones(len(rep_y)), 0.0, rng)
    assert l1 == pytest.approx(l2)
    for (a, b), (c, d) in zip(g1, g2):
        np.testing.assert_allclose(a, c, rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(b, d, rtol=1e-9, atol=1e-12)


def planted(spark, n=400, seed=5):
    """Made-up rows whose target is an exact linear function of two features."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        a, b = float(rng.integers(0, 20)), float(rng.integers(0, 15))
        rows.append(("A", "alvo", "treino" if i % 5 else "teste", a, b, 3 * a - 2 * b + 1.0))
    return spark.createDataFrame(rows, "produto string, alvo string, conjunto string, "
                                       "a double, b double, y double")


def test_network_recovers_a_planted_signal(spark):
    reduced = models.reduce_rows(planted(spark), ["produto", "alvo"], ["a", "b"])
    fitted = models.fit_networks(reduced, ["produto", "alvo"], ["a", "b"],
                                 TrainConfig(max_epochs=1500, patience=200))
    row = fitted.first()
    assert row["status"] == "ok"
    assert row["mse"] >= 0 and row["r2"] <= 1
    assert row["r2"] > 0.9


def test_fit_is_repeatable_and_reload_reproduces_predictions(spark, tmp_path):
    reduced = models.reduce_rows(planted(spark), ["produto", "alvo"], ["a", "b"],
                                 split_col=None)
    cfg = TrainConfig(max_epochs=200, patience=None)
    one = models.fit_networks(reduced, ["produto", "alvo"], ["a", "b"], cfg, split_col=None)
    two = models.fit_networks(reduced.repartition(3), ["produto", "alvo"], ["a", "b"], cfg,
                              split_col=None)
    assert one.first()["pesos"] == two.first()["pesos"]
    loc = str(tmp_path / "model")
    models.save_models(models.model_table(one, ["a", "b"]), loc)
    model = models.load_networks(spark, loc)[0]
    rows = planted(spark, n=50, seed=9).withColumn("id", F.monotonically_increasing_id())
    rows = rows.unionByName(rows.limit(1).withColumn("a", F.lit(None).cast("double")))
    first = {r["id"]: r["produtividade_prevista"]
             for r in models.score_rows(rows, model, ["id"]).collect()}
    again = {r["id"]: r["produtividade_prevista"]
             for r in models.score_rows(rows, models.load_networks(spark, loc)[0],
                                        ["id"]).collect()}
    assert first == again
    assert sum(v is None for v in first.values()) == 1
    assert all(np.isfinite(v) for v in first.values() if v is not None)


def test_forest_recovers_a_planted_linear_target(spark, sf01):
    """The yield model's law: an exact linear target of the features is learnt."""
    from lavoura.plans import jobs
    from lavoura.plans import models as model_jobs
    from lavoura.schemas import FEATURES
    clean = jobs.clean_targets(spark, sf01).where(F.col("produto") == "Alface")
    scaled = [F.col(f) / F.lit(1.0 + i) for i, f in enumerate(FEATURES)]
    planted_target = sum(scaled[1:], scaled[0])
    clean = clean.withColumn("nrProdutividade", planted_target)
    row = model_jobs.fit_crop_forests(spark, clean, ["Alface"]).first()
    assert row["n_teste"] == -(-(row["n_treino"] + row["n_teste"]) // 5)
    assert row["mse"] >= 0 and row["r2"] > 0.8


def test_regression_metrics_values(spark):
    df = spark.createDataFrame([("g", 1.0, 1.0), ("g", 2.0, 2.0), ("g", 3.0, 4.0)],
                               "k string, y double, p double")
    m = models.regression_metrics(df, ["k"], "y", "p").first()
    assert m["mse"] == pytest.approx(1 / 3) and m["r2"] == pytest.approx(0.5)


def test_gradients_with_dropout_match_finite_differences():
    """With the same dropout masks each call, the gradient is exact."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(9, 3))
    ybar = rng.normal(size=9)
    yvar = np.zeros(9)
    w = np.ones(9)
    net = networks.init_network(3, rng, hidden=(6, 5))

    def loss_grads():
        return networks._loss_and_grads(net, x, ybar, yvar, w, 0.2, np.random.default_rng(5))

    _, grads = loss_grads()
    grads = [(a.copy(), b.copy()) for a, b in grads]
    eps = 1e-6
    for li, (wt, b) in enumerate(net.layers):
        for arr, g in ((wt, grads[li][0]), (b, grads[li][1])):
            idx = tuple(rng.integers(0, s) for s in arr.shape)
            old = arr[idx]
            arr[idx] = old + eps
            up, _ = loss_grads()
            arr[idx] = old - eps
            down, _ = loss_grads()
            arr[idx] = old
            assert g[idx] == pytest.approx((up - down) / (2 * eps), rel=1e-4, abs=1e-7)


def test_networks_are_fitted_in_several_tasks(spark):
    rows = [(f"crop {k}", "treino", float(i), 1, float(i), 0.0) for k in range(24) for i in range(4)]
    reduced = spark.createDataFrame(rows, "produto string, conjunto string, x double, _n long, _ybar double, _yvar double")
    fitted = models.fit_networks(reduced, ["produto"], ["x"], TrainConfig(max_epochs=2))
    tasks = [r["task"] for r in fitted.select("produto", F.spark_partition_id().alias("task")).collect()]
    assert len(tasks) == 24 and len(set(tasks)) > 8
