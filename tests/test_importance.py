"""Feature importance on planted relations, and the network jobs from end to end."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lavoura.operators import importance, models
from lavoura.operators.networks import TrainConfig
from lavoura.plans import models as plans
from lavoura.schemas import FEATURES


def planted(spark, n=600):
    """Made-up rows: the target follows ``strong``, while ``idle`` is noise and ``fixed`` constant."""
    rng = np.random.default_rng(8)
    rows = [("A" if i % 3 else "B", "y", "treino" if i % 5 else "teste", i, float(rng.integers(9)),
             float(rng.integers(9)), 4.0) for i in range(n)]
    return spark.createDataFrame(rows, "produto string, alvo string, conjunto string, id int, "
                                       "strong double, idle double, fixed double").withColumn("y", F.expr("3 * strong"))


def test_values_are_permuted_within_each_group(spark):
    rows = planted(spark)
    first = importance.with_other_values(rows, ["produto"], ["id"], ["id", "idle"])
    again = importance.with_other_values(rows.repartition(7), ["produto"], ["id"], ["id", "idle"])
    moved = {r.id: r._id for r in first.collect()}
    assert moved == {r.id: r._id for r in again.collect()}
    crop = {r.id: r.produto for r in rows.collect()}
    assert sorted(moved) == sorted(moved.values()) == sorted(crop)
    assert all(crop[a] == crop[b] and a != b for a, b in moved.items())
    assert len({b - a for a, b in moved.items()}) > 100


def test_planted_features_rank_as_expected(spark, tmp_path):
    rows, names = planted(spark), ["strong", "idle", "fixed"]
    keys = ["produto", "alvo"]
    fitted = models.fit_networks(models.reduce_rows(rows, keys, names), keys, names, TrainConfig(max_epochs=400))
    models.save_models(models.model_table(fitted, names), str(tmp_path / "m"))
    networks = models.load_networks(spark, str(tmp_path / "m"))
    held_out = rows.where("conjunto = 'teste'")
    got = {(r.produto, r.variavel): r for r in importance.feature_importance(held_out, networks, ["id"]).collect()}
    assert len(got) == 6
    shuffled = importance.with_other_values(held_out, ["produto"], ["id"], names).toPandas()
    for m in networks:
        crop = m["key"]["produto"]
        mine = shuffled[shuffled["produto"] == crop]
        y = (mine["y"] - m["y_media"]) / m["y_escala"]
        rise = {}
        for name in names:
            r = got[crop, name]
            x = mine[names].assign(**{name: mine[f"_{name}"]})
            plain = [np.mean((y - m["net"].predict((v.to_numpy() - m["x_media"]) / m["x_escala"])) ** 2)
                     for v in (mine[names], x)]
            assert (r.n_teste, r.mse, r.mse_embaralhado) == (len(mine), *map(pytest.approx, plain))
            rise[name] = r.mse_embaralhado - r.mse
        assert rise["fixed"] == 0 and abs(rise["idle"]) < 0.1 and rise["strong"] > 0.5


def test_importance_judges_the_networks_of_the_sweep(spark, sf01):
    few = {"crops": ["Soja", "Inexistente"], "max_epochs": 5}
    sweep = {(r.produto, r.alvo): r for r in plans.crop_model_sweep(spark, sf01, **few).collect()}
    rows = plans.feature_importance(spark, sf01, **few).collect()
    assert sorted((r.produto, r.variavel) for r in rows) == sorted((c, f) for c in few["crops"] for f in FEATURES)
    for r in rows:
        fit = sweep[r.produto, "nrProdutividade"]
        assert r.status == fit.status == ("ok" if r.produto == "Soja" else "ignorado")
        assert r.mse == (None if fit.mse is None else pytest.approx(fit.mse))
        assert (r.aumento is None) == (r.n_teste is None) == (r.status == "ignorado")
