"""Model jobs: the forest yield model, the network sweeps, forecasting and scoring.

Each function takes a session and the folder holding the tables. Models
that must be saved go to ``model_location`` when given, else to a fresh
folder under the cluster's checkpoint folder (or the warehouse folder
when no checkpoint folder is configured).
"""

from __future__ import annotations

import logging

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura.lineage import cut_lineage
from lavoura.operators import cleaning, importance, models
from lavoura.operators.networks import TrainConfig
from lavoura.plans import jobs
from lavoura.schemas import DEFAULT_SWEEP_CROPS, ECONOMIC_FEATURES, FEATURES, TARGETS, WEATHER_FEATURES
from lavoura.session import fresh_folder
from lavoura.sources.tables import read_table

KEYS = ["produto", "alvo"]
ROW_KEY = ["id", "janela_mes"]
WINDOW = ["produto", "nrAno", "janela_mes"]
SCORED = ["id", "janela_mes", "nrAno", "nrMes"]


class TooFewRows(ValueError):
    """A model key has fewer cleaned rows than a fit needs."""


def default_model_location(spark: SparkSession, purpose: str) -> str:
    return fresh_folder(spark, purpose)


def crop_yield_model(spark: SparkSession, root: str, crops: Sequence[str] = ("Alface",),
                     num_trees: int = 100, max_depth: int = 30) -> DataFrame:
    """Random-forest yield model per crop, with hold-out MSE and R².

    Rows are the cleaned monthly feature rows, split 80/20 per crop.
    """
    return fit_crop_forests(spark, jobs.clean_targets(spark, root, list(crops)), crops, num_trees,
                            max_depth)


def fit_crop_forests(spark: SparkSession, clean: DataFrame, crops: Sequence[str],
                     num_trees: int = 100, max_depth: int = 30,
                     target: str = "nrProdutividade") -> DataFrame:
    """Fit one forest per crop on its 'treino' rows and score its 'teste' rows.

    Each crop is one distributed MLlib fit; the split rows are
    materialised once and shared by all fits.
    """
    clean = clean.where(F.col("produto").isin(list(crops)))
    split = cut_lineage(cleaning.train_test_split(clean))
    counts = split.groupBy("produto").agg(
        F.count_if(F.col("conjunto") == "treino").alias("n_treino"),
        F.count_if(F.col("conjunto") == "teste").alias("n_teste"))
    results = []
    for crop in crops:
        rows = split.where(F.col("produto") == crop)
        train = rows.where(F.col("conjunto") == "treino")
        test = rows.where(F.col("conjunto") == "teste")
        if train.limit(1).count() == 0:
            continue
        fitted = models.forest_model(train, FEATURES, target, num_trees=num_trees,
                                     max_depth=max_depth)
        pred = fitted.transform(test)
        results.append(models.regression_metrics(pred, ["produto"], target, "_pred"))
    grid = spark.createDataFrame([(c,) for c in crops], "produto string")
    out = grid.join(counts, "produto", "left")
    if results:
        metrics = results[0]
        for r in results[1:]:
            metrics = metrics.unionByName(r)
        out = out.join(metrics, "produto", "left")
    else:
        out = out.withColumn("mse", F.lit(None).cast("double")).withColumn(
            "r2", F.lit(None).cast("double"))
    return out.select("produto", F.coalesce("n_treino", F.lit(0)).cast("bigint").alias("n_treino"),
                      F.coalesce("n_teste", F.lit(0)).cast("bigint").alias("n_teste"),
                      "mse", "r2")


def _windows(spark: SparkSession, root: str, crops: Sequence[str]) -> DataFrame:
    """The twelve features of each of the crops' years and window months.

    These are a few hundred rows a crop however many reports there are, so they are broadcast.
    The reports of one crop and year would otherwise meet in one task.
    """
    trailing = jobs.trailing_weather(spark, root).where(F.col("produto").isin(list(crops))).select(
        "produto", "nrAno", F.col("nrMes").alias("janela_mes"), *WEATHER_FEATURES)
    annual = jobs.annual_indicators(spark, root).select("nrAno", *ECONOMIC_FEATURES)
    return cut_lineage(trailing.join(annual, "nrAno").select(*WINDOW, *FEATURES))


def _reports(spark: SparkSession, root: str, crops: Sequence[str]) -> DataFrame:
    return read_table(spark, root, "harvest_reports").where(
        F.col("produto").isin(list(crops))).select("id", "produto", "nrAno", "nrMes", *TARGETS)


def _row_counts(reports: DataFrame, windows: DataFrame) -> DataFrame:
    """How many rows each crop's annual feature base has, as ``n``."""
    months = windows.groupBy("produto", "nrAno").agg(F.count(F.lit(1)).alias("_months"))
    return reports.join(F.broadcast(months), ["produto", "nrAno"]).groupBy("produto").agg(
        F.sum("_months").alias("n"))


def _target_rows(reports: DataFrame, windows: DataFrame, targets: Sequence[str]) -> DataFrame:
    """A row for every report, target and window, without the features."""
    return cleaning.long_targets(reports, targets, keep=["id", "nrAno"]).join(
        F.broadcast(windows), ["produto", "nrAno"])


def _complete(windows: DataFrame) -> DataFrame:
    return cleaning.complete_cases(windows, FEATURES).select(*WINDOW)


def _split_eligible(long: DataFrame, n: DataFrame, keys: list[str], repair: bool, min_rows: int
                    ) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows per model key, and the split rows of keys with enough rows to fit."""
    clean = cut_lineage(cleaning.sweep_clean(long, [], keys, repair=repair))
    n_clean = cut_lineage(clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_limpo")))
    eligible = (n_clean.join(n, "produto")
                .where((F.col("n") >= min_rows) & (F.col("n_limpo") >= min_rows))
                .select(*keys))
    rows = clean.join(F.broadcast(eligible), keys, "left_semi")
    return n_clean, cleaning.train_test_split(rows, keys=keys, id_cols=ROW_KEY)


def _reduced(rows: DataFrame, windows: DataFrame, split_col: str | None = "conjunto") -> DataFrame:
    """Rows by distinct features: first by window, then windows with the same features together."""
    by_window = models.reduce_rows(rows, KEYS, ["nrAno", "janela_mes"], split_col=split_col)
    return models.merge_reduced(by_window.join(F.broadcast(windows), WINDOW), KEYS, FEATURES, split_col)


def _windows_by_feature(windows: DataFrame) -> DataFrame:
    """``variavel`` and its value ``x`` in each window that has one, with the feature's ``grupo``.

    A crop's features that are known in the same windows are a group: they have the same rows.
    """
    entries = F.array(*[F.struct(F.lit(f).alias("variavel"), F.col(f).alias("x")) for f in FEATURES])
    values = windows.select(*WINDOW, F.explode(entries).alias("_f")).select(*WINDOW, "_f.*").where(
        "x is not null")
    known = values.groupBy("produto", "variavel").agg(
        F.sort_array(F.collect_list(F.struct("nrAno", "janela_mes"))).alias("_known"))
    groups = known.withColumn("grupo", F.min("variavel").over(
        Window.partitionBy("produto", "_known"))).drop("_known")
    return cut_lineage(values.join(groups, ["produto", "variavel"]))


def _sweep(spark: SparkSession, root: str, crops: Sequence[str], per_feature: bool,
           config: TrainConfig, min_rows: int = 10) -> DataFrame:
    windows, reports = _windows(spark, root, crops), _reports(spark, root, crops)
    n = cut_lineage(_row_counts(reports, windows))
    if per_feature:
        keys, feats, grouped = KEYS + ["variavel"], ["x"], KEYS + ["grupo"]
        values = _windows_by_feature(windows)
        known = values.where("variavel = grupo").select(*WINDOW, "grupo")
        n_clean, split = _split_eligible(_target_rows(reports, known, TARGETS), n, grouped, False,
                                         min_rows)
        members = values.select("produto", "grupo", "variavel").distinct()
        n_clean = n_clean.join(members, ["produto", "grupo"]).drop("grupo")
        by_window = models.reduce_rows(split, grouped, ["nrAno", "janela_mes"])
        reduced = models.merge_reduced(by_window.join(F.broadcast(values), [*WINDOW, "grupo"]), keys, feats)
    else:
        keys, feats = KEYS, list(FEATURES)
        n_clean, split = _split_eligible(_target_rows(reports, _complete(windows), TARGETS), n, keys,
                                         True, min_rows)
        reduced = _reduced(split, windows)
    fitted = models.fit_networks(reduced, keys, feats, config)
    if per_feature:
        grid = spark.createDataFrame([(c, t, f) for c in crops for t in TARGETS
                                      for f in FEATURES],
                                     "produto string, alvo string, variavel string")
    else:
        grid = cleaning.crops_by_targets(spark, crops)
    out = (grid.join(n, "produto", "left").join(n_clean, keys, "left")
           .join(fitted.select(*keys, "status", "mse", "r2"), keys, "left"))
    gated = (F.coalesce("n", F.lit(0)) < min_rows) | (F.coalesce("n_limpo", F.lit(0)) < min_rows)
    status = F.when(gated, F.lit("ignorado")).otherwise(F.coalesce("status", F.lit("falhou")))
    ok = status == "ok"
    return out.select(*keys, status.alias("status"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.coalesce("n_limpo", F.lit(0)).cast("bigint").alias("n_limpo"),
                      F.when(ok, F.col("mse")).alias("mse"), F.when(ok, F.col("r2")).alias("r2"))


def crop_model_sweep(spark: SparkSession, root: str,
                     crops: Sequence[str] = tuple(DEFAULT_SWEEP_CROPS),
                     max_epochs: int = 5000, patience: int = 600) -> DataFrame:
    """One twelve-feature network per crop and target, with hold-out error."""
    return _sweep(spark, root, crops, False,
                  TrainConfig(max_epochs=max_epochs, patience=patience))


def single_feature_sweep(spark: SparkSession, root: str,
                         crops: Sequence[str] = tuple(DEFAULT_SWEEP_CROPS),
                         max_epochs: int = 5000, patience: int = 600) -> DataFrame:
    """One single-input network per crop, target and feature."""
    return _sweep(spark, root, crops, True,
                  TrainConfig(max_epochs=max_epochs, patience=patience))


def feature_importance(spark: SparkSession, root: str,
                       crops: Sequence[str] = tuple(DEFAULT_SWEEP_CROPS),
                       max_epochs: int = 5000, patience: int = 600, min_rows: int = 10,
                       model_location: str | None = None) -> DataFrame:
    """How much the error of each crop's yield network rises when one feature is shuffled.

    The networks are those of :func:`crop_model_sweep`; they are saved to ``model_location`` and
    judged as loaded from there. A crop with too few rows has the status 'ignorado' and no errors.
    """
    windows, reports = _windows(spark, root, crops), _reports(spark, root, crops)
    long = _target_rows(reports, _complete(windows), ["nrProdutividade"])
    _, split = _split_eligible(long, _row_counts(reports, windows), KEYS, True, min_rows)
    split = cut_lineage(split)
    fitted = cut_lineage(models.fit_networks(
        _reduced(split, windows), KEYS, FEATURES,
        TrainConfig(max_epochs=max_epochs, patience=patience)))
    location = model_location or default_model_location(spark, "importance")
    models.save_models(models.model_table(fitted, FEATURES), location)
    errors = importance.feature_importance(
        split.where("conjunto = 'teste'").join(F.broadcast(windows), WINDOW), models.load_networks(spark, location), ROW_KEY)
    grid = spark.createDataFrame([(c, f) for c in crops for f in FEATURES],
                                 "produto string, variavel string")
    return (grid.join(fitted.select("produto", "status"), "produto", "left")
            .join(errors, ["produto", "variavel"], "left")
            .select("produto", "variavel", F.coalesce("status", F.lit("ignorado")).alias("status"),
                    "n_teste", "mse", "mse_embaralhado",
                    (F.col("mse_embaralhado") - F.col("mse")).alias("aumento")))


def r2_comparison(spark: SparkSession, root: str,
                  crops: Sequence[str] = tuple(DEFAULT_SWEEP_CROPS),
                  max_epochs: int = 5000, patience: int = 600) -> DataFrame:
    """R² for production and yield side by side, per crop and feature."""
    sweep = single_feature_sweep(spark, root, crops, max_epochs, patience)
    wide = sweep.groupBy("produto", "variavel").pivot("alvo", TARGETS).agg(F.first("r2"))
    return wide.select("produto", "variavel", F.col("producao").alias("r2_producao"),
                       F.col("nrProdutividade").alias("r2_produtividade"))


def train_network(spark: SparkSession, root: str, crop: str, target: str, years,
                  config: TrainConfig, location: str, min_rows: int = 10) -> DataFrame:
    """Fit and save one network on all cleaned rows of a crop and target.

    Fails, saving nothing, when fewer than ``min_rows`` rows remain.
    """
    windows = _windows(spark, root, [crop])
    long = _target_rows(_reports(spark, root, [crop]).where(years(F.col("nrAno"))), _complete(windows),
                        [target])
    clean = cut_lineage(cleaning.sweep_clean(long, [], KEYS, repair=True))
    n = clean.count()
    if n < min_rows:
        raise TooFewRows(f"{crop}/{target}: {n} cleaned rows, fewer than {min_rows}")
    reduced = _reduced(clean, windows, split_col=None)
    fitted = models.fit_networks(reduced, KEYS, FEATURES, config, split_col=None)
    table = cut_lineage(models.model_table(fitted, FEATURES))
    if table.limit(1).count() == 0:
        raise ValueError(f"{crop}/{target}: the network could not be fitted")
    models.save_models(table, location)
    return spark.read.parquet(location)


def score_year(spark: SparkSession, root: str, location: str, crop: str, year: int
               ) -> DataFrame:
    """Score every feature row of a crop in one year with a saved network."""
    found = models.load_networks(spark, location, produto=crop, alvo="nrProdutividade")
    if not found:
        raise ValueError(f"no yield model of {crop} at {location}")
    model = found[0]
    return models.score_rows(_year_rows(spark, root, crop, year), model, SCORED)


def _year_rows(spark: SparkSession, root: str, crop: str, year: int) -> DataFrame:
    windows = _windows(spark, root, [crop]).where(F.col("nrAno") == year)
    return _reports(spark, root, [crop]).join(F.broadcast(windows), ["produto", "nrAno"])


def _unscored(rows: DataFrame) -> DataFrame:
    return rows.select(*SCORED, F.lit(None).cast("double").alias("produtividade_prevista"))


def holdout_forecast(spark: SparkSession, root: str, crop: str = "Soja",
                     holdout: int = 2024, epochs: int = 2000,
                     model_location: str | None = None) -> DataFrame:
    """Train a yield network on years before ``holdout``, save it, forecast ``holdout``.

    When no training row remains after cleaning, no model is saved and the hold-out rows come back without a forecast.
    """
    location = model_location or default_model_location(spark, "forecast")
    try:
        train_network(spark, root, crop, "nrProdutividade", lambda y: y < holdout,
                      TrainConfig(max_epochs=epochs, patience=None), location, min_rows=1)
    except TooFewRows:
        return _unscored(_year_rows(spark, root, crop, holdout))
    return score_year(spark, root, location, crop, holdout)


def batch_score(spark: SparkSession, root: str, crop: str = "Soja", year: int = 2024,
                model_location: str | None = None) -> DataFrame:
    """Predicted yield of one year's feature rows from a saved network.

    Scores with the model stored at ``model_location``; without one, a
    yield network is first trained on the years before ``year`` and saved
    (as the hold-out forecast does).
    """
    location = model_location
    if location is None:
        location = default_model_location(spark, "score")
        try:
            train_network(spark, root, crop, "nrProdutividade", lambda y: y < year,
                          TrainConfig(max_epochs=2000, patience=None), location, min_rows=1)
        except TooFewRows:
            return _unscored(_year_rows(spark, root, crop, year))
    return score_year(spark, root, location, crop, year)


def production_model_training(spark: SparkSession, root: str, crop: str = "Soja",
                              last_year: int = 2023, max_epochs: int = 5000,
                              patience: int = 600, model_location: str | None = None
                              ) -> DataFrame:
    """Train and save a production network on all years up to ``last_year``.

    With fewer than ten rows it logs so and returns no row; a model saved earlier stays.
    """
    location = model_location or default_model_location(spark, "production")
    try:
        table = train_network(spark, root, crop, "producao", lambda y: y <= last_year,
                              TrainConfig(max_epochs=max_epochs, patience=patience), location)
    except TooFewRows as few:
        logging.getLogger(__name__).warning("no model trained: %s", few)
        return spark.createDataFrame(
            [], "produto string, alvo string, n_treino long, epocas int, perda_final double")
    return table.select("produto", "alvo", F.col("n_treino").cast("bigint"),
                        F.col("epocas").cast("int"), "perda_final")
