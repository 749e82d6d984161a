"""Forecasting each year's yields from earlier years only, beside a naive forecast.

Every test year has a longer history than the one before, and with it other outlier bounds.
No row is repeated for that: quartiles come from counts of values by year, added up over the
years before, and all later work from counts, means and squares by crop, test year and month,
since weather is the same for all reports of a crop and month.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lavoura.functions.order_stats import FANOUT, cuts_below, nearest_rank
from lavoura.lineage import stored
from lavoura.operators.weather import TRAILING_MEANS, TRAILING_WEATHER_SQL
from lavoura.shipping import ship_package

WEATHER = ["precipitacao", *TRAILING_MEANS]
LEAST_TRAINING = 10
BACKTEST = ("produto string, ano int, n_treino long, n_teste long, mse_ingenuo double, "
            "mse_modelo double, ganho double")


def growing_quartiles(yields: DataFrame) -> DataFrame:
    """Quartiles ``q1`` and ``q3`` of a crop's yields in all years before each year.

    ``yields`` has ``produto``, ``nrAno`` and ``y``. The years of a crop but its first get a row
    ``produto``, ``ano``, ``q1``, ``q3``, by the nearest-rank rule.
    """
    counts = stored(yields.groupBy("produto", "nrAno", "y").agg(F.count(F.lit(1)).alias("_n")), "yields")
    shares = [i / FANOUT for i in range(1, FANOUT)]
    cuts = stored(counts.groupBy("produto").agg(
        F.percentile_approx("y", shares, FANOUT * 64).alias("_cuts")), "cuts")
    counts = counts.join(cuts, "produto").withColumn(
        "_b", cuts_below(F.col("_cuts"), F.col("y"), 0, len(shares))).drop("_cuts")
    by_year = stored(counts.groupBy("produto", "nrAno", "_b").agg(F.sum("_n").alias("_n")), "buckets")
    tests = by_year.select("produto", F.col("nrAno").alias("ano")).distinct()
    upto = Window.partitionBy("produto", "ano").orderBy("_b")
    sizes = by_year.join(tests, "produto").where("nrAno < ano").groupBy("produto", "ano", "_b").agg(
        F.sum("_n").alias("_size")).select(
        "*", F.sum("_size").over(upto).alias("_upto"),
        F.sum("_size").over(Window.partitionBy("produto", "ano")).alias("_all"))
    wanted = sizes.select("produto", "ano", "_b", (F.col("_upto") - F.col("_size")).alias("_before"),
                          "_upto", F.inline(F.array(*[
                              F.struct(F.lit(q).alias("_q"), rank(F.col("_all")).alias("_k"))
                              for q, rank in (("q1", nearest_rank(0.25)), ("q3", nearest_rank(0.75)))])))
    wanted = wanted.where("_before <= _k and _k < _upto").drop("_upto")
    # Only the bucket that holds a quartile is ranked.
    ranked = counts.join(wanted, ["produto", "_b"]).where("nrAno < ano").groupBy(
        "produto", "ano", "_q", "_before", "_k", "y").agg(F.sum("_n").alias("_n")).withColumn(
        "_upto", F.col("_before") + F.sum("_n").over(
            Window.partitionBy("produto", "ano", "_q").orderBy("y")))
    return ranked.where("_upto - _n <= _k and _k < _upto").groupBy("produto", "ano").pivot(
        "_q", ["q1", "q3"]).agg(F.first("y"))


def _design(months: np.ndarray, weather: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(months)), months[:, None] == np.arange(1, 13), weather])


def forecast_errors(cells: pd.DataFrame) -> pd.DataFrame:
    """Both forecasts' errors for one crop and test year, from at most one row a month.

    ``cells`` has the count ``n``, mean ``y`` and variance ``v`` of the kept yields of each month of
    the test year and the years before. The model is a ridge regression on month and weather.
    """
    year = cells["ano"].iloc[0]
    train, test = cells[cells["nrAno"] < year], cells[cells["nrAno"] == year]
    n, n_test = int(train["n"].sum()), int(test["n"].sum())
    if n < LEAST_TRAINING or not n_test:
        return cells.iloc[:0].reindex(columns=["produto", "ano", "n_treino", "n_teste", "mse_ingenuo",
                                               "mse_modelo", "ganho"])

    def error(forecast: np.ndarray) -> float:
        return float((test["n"] * (test["v"] + (test["y"] - forecast) ** 2)).sum() / n_test)

    total = (train["n"] * train["y"]).groupby(train["nrMes"]).sum()
    by_month = total / train.groupby("nrMes")["n"].sum()
    overall = total.sum() / n
    naive = error(test["nrMes"].map(by_month).fillna(overall).to_numpy())
    weight, past = train["n"].to_numpy(float), train[WEATHER].to_numpy()
    mean = weight @ past / n
    scale = np.sqrt(weight @ (past - mean) ** 2 / n)
    scale[scale < 1e-9 * np.maximum(1, np.abs(mean))] = np.inf  # a constant tells nothing
    x = _design(train["nrMes"].to_numpy(), (past - mean) / scale)
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    fitted = np.linalg.solve(x.T @ (x * weight[:, None]) + penalty,
                             x.T @ (weight * (train["y"].to_numpy() - overall)))
    model = error(_design(test["nrMes"].to_numpy(), (test[WEATHER].to_numpy() - mean) / scale) @ fitted
                  + overall)
    return pd.DataFrame({"produto": [cells["produto"].iloc[0]], "ano": [year], "n_treino": [n],
                         "n_teste": [n_test], "mse_ingenuo": [naive], "mse_modelo": [model],
                         "ganho": [1 - model / naive if naive else None]})


def yield_backtest(harvest: DataFrame, trailing: DataFrame) -> DataFrame:
    """Each crop's forecast error by year, for a weather model and for the month's mean yield.

    ``trailing`` holds the weather before each harvest month. Reports without a yield or with
    missing weather are left out, as are yields outside the bounds that the years before set.
    Years with fewer than ten earlier reports have no row. Later years never change a result.
    """
    ship_package(harvest.sparkSession)
    weather = trailing.dropna(subset=WEATHER)
    rows = harvest.where("nrProdutividade is not null").select(
        "produto", "nrAno", "nrMes", F.col("nrProdutividade").alias("y")).join(
        weather.select("produto", "nrAno", "nrMes"), ["produto", "nrAno", "nrMes"], "left_semi")
    reach = (F.col("q3") - F.col("q1")) * 1.5
    bounds = stored(growing_quartiles(rows).select(
        "produto", "ano", (F.col("q1") - reach).alias("_lo"), (F.col("q3") + reach).alias("_hi")), "bounds")
    cells = rows.join(bounds, "produto").where("nrAno <= ano and y between _lo and _hi").groupBy(
        "produto", "ano", "nrAno", "nrMes").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("y"), F.var_pop("y").alias("v"))
    return cells.join(weather, ["produto", "nrAno", "nrMes"]).groupBy("produto", "ano").applyInPandas(
        forecast_errors, BACKTEST)


# All of a backtest but the weather model's own error.
NAIVE_BACKTEST_SQL = f"""
WITH r AS (SELECT h.produto, h.nrAno, h.nrMes, h.nrProdutividade AS y
           FROM harvest_reports h JOIN ({TRAILING_WEATHER_SQL}) t USING (produto, nrAno, nrMes)
           WHERE y IS NOT NULL AND {" AND ".join(f"t.{c} IS NOT NULL" for c in WEATHER)}),
tests AS (SELECT DISTINCT produto, nrAno AS ano FROM r),
past AS (SELECT t.ano, r.*, row_number() OVER w - 1 AS i,
                count(*) OVER (PARTITION BY produto, t.ano) AS n
         FROM r JOIN tests t USING (produto) WHERE r.nrAno < t.ano
         WINDOW w AS (PARTITION BY produto, t.ano ORDER BY y)),
q AS (SELECT produto, ano, max(y) FILTER (i = floor((n - 1) * 0.25 + 0.5)) AS q1,
             max(y) FILTER (i = floor((n - 1) * 0.75 + 0.5)) AS q3 FROM past GROUP BY ALL),
train AS (SELECT p.* FROM past p JOIN q USING (produto, ano)
          WHERE y BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
test AS (SELECT r.*, r.nrAno AS ano FROM r JOIN q ON q.produto = r.produto AND q.ano = r.nrAno
         WHERE y BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
whole AS (SELECT produto, ano, count(*) AS n_treino, avg(y) AS f FROM train GROUP BY ALL),
monthly AS (SELECT produto, ano, nrMes, avg(y) AS f FROM train GROUP BY ALL)
SELECT produto, ano::INTEGER AS ano, n_treino, count(*) AS n_teste,
       avg(pow(y - coalesce(m.f, w.f), 2)) AS mse_ingenuo
FROM test JOIN whole w USING (produto, ano) LEFT JOIN monthly m USING (produto, ano, nrMes)
WHERE n_treino >= {LEAST_TRAINING} GROUP BY ALL
"""
