"""Model fitting, evaluation, storage and scoring on Spark.

Networks: features of the annual table depend only on the crop, year and
window month, so a model's rows collapse to at most a few hundred
distinct feature vectors however many harvest rows it has. Spark does
the cleaning, the split and that reduction (one aggregation with partial
aggregation), then fits every model in parallel with ``applyInPandas``,
one small group per model key.

Forests: MLlib's distributed random forest, one fit per requested crop.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura.functions.columns import all_of
from lavoura.operators import networks
from lavoura.operators.networks import TrainConfig
from lavoura.shipping import ship_package

FIT_FIELDS = (
    "status string, epocas int, perda_final double, n_treino long, n_teste long, "
    "mse double, r2 double, x_media array<double>, x_escala array<double>, "
    "y_media double, y_escala double, camadas array<int>, pesos array<array<double>>"
)


def reduce_rows(rows: DataFrame, keys: Sequence[str], features: Sequence[str],
                target: str = "y", split_col: str | None = "conjunto") -> DataFrame:
    """One row per model key, split side and distinct feature vector.

    Carries the count of original rows and the mean and population
    variance of their target, the moments the weighted loss needs.
    """
    group = list(keys) + ([split_col] if split_col else []) + list(features)
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(target).alias("_ybar"),
        F.var_pop(target).alias("_yvar"))


def merge_reduced(reduced: DataFrame, keys: Sequence[str], features: Sequence[str],
                  split_col: str | None = "conjunto") -> DataFrame:
    """Rows of ``reduce_rows`` that have the same ``features`` as one, with the moments of all."""
    group = list(keys) + ([split_col] if split_col else []) + list(features)
    same = Window.partitionBy(*group)
    # Equal means stay as they are, so that a constant target stays constant.
    mean = F.when(F.min("_ybar").over(same) == F.max("_ybar").over(same), F.col("_ybar")).otherwise(
        F.sum(F.col("_n") * F.col("_ybar")).over(same) / F.sum("_n").over(same))
    apart = F.col("_ybar") - F.col("_mean")
    return reduced.withColumn("_mean", mean).groupBy(*group).agg(
        F.sum("_n").alias("_n"), F.first("_mean").alias("_ybar"),
        (F.sum(F.col("_n") * (F.col("_yvar") + apart * apart)) / F.sum("_n")).alias("_yvar"))


def _fit_function(keys: list[str], features: list[str], config: TrainConfig,
                  split_col: str | None):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        key_values = {k: pdf[k].iloc[0] for k in keys}
        order = ([split_col] if split_col else []) + features
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        out = dict(key_values)
        try:
            x = pdf[features].to_numpy(dtype=float)
            n = pdf["_n"].to_numpy(dtype=float)
            ybar = pdf["_ybar"].to_numpy(dtype=float)
            yvar = pdf["_yvar"].to_numpy(dtype=float)
            x_mean, x_scale = networks.weighted_scaler(x, n)
            y_constant = bool(np.all(yvar == 0) and ybar.min() == ybar.max())
            y_mean, y_scale = networks.target_scaler(n, ybar, yvar, y_constant)
            xs = (x - x_mean) / x_scale
            ys = (ybar - y_mean) / y_scale
            vs = yvar / (y_scale * y_scale)
            if split_col:
                train = (pdf[split_col] == "treino").to_numpy()
            else:
                train = np.ones(len(pdf), dtype=bool)
            test = ~train
            seed = networks.seed_for("|".join(str(v) for v in key_values.values()))
            net, epochs, loss = networks.train(xs[train], ys[train], vs[train], n[train],
                                               seed, config)
            mse = r2 = None
            if test.any():
                nt = n[test]
                p = net.predict(xs[test])
                mse = float((nt * ((ys[test] - p) ** 2 + vs[test])).sum() / nt.sum())
                mt = float((nt * ys[test]).sum() / nt.sum())
                var = float((nt * (vs[test] + (ys[test] - mt) ** 2)).sum() / nt.sum())
                constant = bool(np.all(vs[test] == 0) and ys[test].min() == ys[test].max())
                r2 = None if constant or var <= 0 else 1.0 - mse / var
            flat = networks.flatten(net)
            out.update(
                status="ok", epocas=int(epochs), perda_final=float(loss),
                n_treino=int(n[train].sum()), n_teste=int(n[test].sum()), mse=mse, r2=r2,
                x_media=x_mean.tolist(), x_escala=x_scale.tolist(), y_media=y_mean,
                y_escala=y_scale,
                camadas=[flat[0]["rows"]] + [layer["cols"] for layer in flat],
                pesos=[v for layer in flat for v in (layer["w"], layer["b"])])
        except (ValueError, FloatingPointError, np.linalg.LinAlgError) as exc:
            out.update(status=f"falhou: {exc}"[:200], epocas=None, perda_final=None,
                       n_treino=None, n_teste=None, mse=None, r2=None, x_media=None,
                       x_escala=None, y_media=None, y_escala=None, camadas=None, pesos=None)
        return pd.DataFrame([out])
    return fit


def fit_networks(reduced: DataFrame, keys: Sequence[str], features: Sequence[str],
                 config: TrainConfig = TrainConfig(), split_col: str | None = "conjunto"
                 ) -> DataFrame:
    """Fit one network per model key on reduced rows; one result row per key.

    Scalers are fitted on all of a key's rows; the network trains on the
    'treino' side and is evaluated, in standardised units, on 'teste'.
    """
    keys = list(keys)
    ship_package(reduced.sparkSession)
    # The rows are few but long to train on. Without a number of parts they'd all be put into one task.
    parts = 8 * reduced.sparkSession.sparkContext.defaultParallelism
    key_schema = ", ".join(f"{k} string" for k in keys)
    schema = f"{key_schema}, {FIT_FIELDS}"
    return reduced.repartition(parts, *keys).groupBy(*keys).applyInPandas(
        _fit_function(keys, list(features), config, split_col), schema)


def model_table(fitted: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fitted networks as stored model rows: key, feature names, scalers, weights."""
    return fitted.where(F.col("status") == "ok").withColumn(
        "features", F.array(*[F.lit(f) for f in features]))


def save_models(models: DataFrame, location: str) -> None:
    models.write.mode("overwrite").parquet(location)


def load_networks(spark: SparkSession, location: str, **key: str) -> list[dict]:
    """Stored models with the given key values, as in-memory networks with their scalers."""
    out = []
    stored = spark.read.parquet(location)
    for row in stored.where(all_of([F.col(c) == v for c, v in key.items()])).collect():
        dims = list(row["camadas"])
        pesos = list(row["pesos"])
        layers = []
        for i in range(len(dims) - 1):
            layers.append({"rows": dims[i], "cols": dims[i + 1], "w": pesos[2 * i],
                           "b": pesos[2 * i + 1]})
        out.append({
            "key": {k: row[k] for k in row.asDict() if k in ("produto", "alvo", "variavel")},
            "features": list(row["features"]),
            "x_media": np.asarray(row["x_media"]), "x_escala": np.asarray(row["x_escala"]),
            "y_media": row["y_media"], "y_escala": row["y_escala"],
            "net": networks.unflatten(layers)})
    return out


def score_rows(rows: DataFrame, model: dict, keep: Sequence[str],
               output: str = "produtividade_prevista") -> DataFrame:
    """Predictions in original units for every row; null when a feature is null.

    The model (a few hundred kilobytes of weights) travels with the task
    closure; rows are scored in Arrow batches with dropout off.
    """
    ship_package(rows.sparkSession)
    features = model["features"]
    x_mean, x_scale = model["x_media"], model["x_escala"]
    y_mean, y_scale, net = model["y_media"], model["y_escala"], model["net"]
    keep = list(keep)

    def score(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            missing = np.isnan(x).any(axis=1) | pdf[features].isna().any(axis=1).to_numpy()
            pred = np.full(len(pdf), np.nan)
            if (~missing).any():
                xs = (x[~missing] - x_mean) / x_scale
                pred[~missing] = net.predict(xs) * y_scale + y_mean
            out = pdf[keep].copy()
            out[output] = pd.Series(pred).where(~missing, None).astype(object)
            yield out

    schema = rows.select(*keep).schema.add(output, "double")
    return rows.select(*keep, *features).mapInPandas(score, schema)


def regression_metrics(pred: DataFrame, keys: Sequence[str], y: str, p: str) -> DataFrame:
    """MSE and R² per group; R² is null when the targets are constant."""
    err = (F.col(y) - F.col(p)) * (F.col(y) - F.col(p))
    out = pred.groupBy(*keys).agg(F.avg(err).alias("mse"), F.var_pop(y).alias("_v"),
                                  F.min(y).alias("_lo"), F.max(y).alias("_hi"))
    r2 = F.when(F.col("_lo") < F.col("_hi"), 1 - F.try_divide(F.col("mse"), F.col("_v")))
    return out.withColumn("r2", r2).drop("_v", "_lo", "_hi")


def forest_model(rows: DataFrame, features: Sequence[str], target: str, *,
                 num_trees: int = 100, max_depth: int = 30, max_bins: int = 128,
                 seed: int = 42):
    """A fitted MLlib random forest: all features tried at every split."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    forest = RandomForestRegressor(
        featuresCol="_features", labelCol=target, predictionCol="_pred", numTrees=num_trees,
        maxDepth=max_depth, maxBins=max_bins, featureSubsetStrategy="all", seed=seed,
        minInstancesPerNode=1, subsamplingRate=1.0, bootstrap=True)
    return Pipeline(stages=[assembler, forest]).fit(rows)
