"""Correlation of each crop's monthly yield with monthly indicators.

The plan: each indicator source is rolled up to months and unpivoted to
long form ``(fonte, variavel, ano, mes, x)``, keeping null values; the
four sources are unioned; the result, one row per indicator and month
(a few thousand rows, bounded by the time span), is broadcast and joined
to the monthly yield of every crop on ``(ano, mes)``; a single
aggregation by ``(produto, fonte, variavel)`` computes a guarded Pearson
r. Each indicator joins on its own, so a month missing from one source
does not remove it from the others. The harvest table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lavoura.functions.columns import safe_corr
from lavoura.operators.indicators import (
    CREDIT_CTE,
    RATE_CTE,
    monthly_credit,
    monthly_fx,
    monthly_rate,
    monthly_yield,
)
from lavoura.operators.weather import DAILY_BACKFILL_SQL, monthly_weather

# Indicator columns by source, as (fonte, variavel, column of the monthly table).
RATE_VARIABLES = [("selic", "valor", "selic_mensal")]
FX_VARIABLES = [("dollar", "valor", "dolar_venda_mensal")]
CREDIT_VARIABLES = [
    ("credito", "custeio", "custeio_mensal"),
    ("credito", "investimento", "investimento_mensal"),
    ("credito", "comercializacao", "comercializacao_mensal"),
]
WEATHER_VARIABLES = [
    ("clima", c, c) for c in [
        "precipitacao_total_dias", "precipitacao_media_uf", "pressao_media",
        "radiacao_media", "temperatura_media", "umidade_media", "vento_vel_media"]
]


def long_indicators(monthly: DataFrame, variables: list[tuple[str, str, str]]) -> DataFrame:
    """A monthly table as ``(fonte, variavel, ano, mes, x)``, nulls kept."""
    entries = F.array(*[
        F.struct(F.lit(fonte).alias("fonte"), F.lit(var).alias("variavel"),
                 F.col(col).cast("double").alias("x"))
        for fonte, var, col in variables])
    return (monthly.select("ano", "mes", F.explode(entries).alias("_e"))
            .select("_e.fonte", "_e.variavel", "ano", "mes", "_e.x"))


def correlate(yields: DataFrame, indicators: DataFrame, min_months: int = 3) -> DataFrame:
    """Guarded Pearson r per crop and indicator over joined months.

    ``n`` counts joined months, null values included; groups with fewer
    than ``min_months`` give no row.
    """
    joined = yields.join(F.broadcast(indicators), ["ano", "mes"])
    out = joined.groupBy("produto", "fonte", "variavel").agg(
        F.count(F.lit(1)).alias("_n"),
        safe_corr(F.col("x"), F.col("produtividade_media")).alias("correlacao"))
    return out.where(F.col("_n") >= min_months).drop("_n")


def correlation_table(harvest: DataFrame, rate_raw: DataFrame, fx_quotes: DataFrame,
                      credit_raw: DataFrame, daily: DataFrame) -> DataFrame:
    """Correlations of monthly yield with the twelve indicators, in long form."""
    indicators = (
        long_indicators(monthly_weather(daily), WEATHER_VARIABLES)
        .unionByName(long_indicators(monthly_rate(rate_raw), RATE_VARIABLES))
        .unionByName(long_indicators(monthly_fx(fx_quotes), FX_VARIABLES))
        .unionByName(long_indicators(monthly_credit(credit_raw), CREDIT_VARIABLES))
    )
    return correlate(monthly_yield(harvest), indicators).select(
        "produto", "fonte", "variavel", "correlacao")


def write_correlations(correlations: DataFrame, location: str) -> None:
    """Store the correlation table, one row per (produto, fonte, variavel).

    The key is checked first: a repeated key fails the job before writing.
    """
    dup = (correlations.groupBy("produto", "fonte", "variavel").count()
           .where(F.col("count") > 1).limit(1).count())
    if dup:
        raise ValueError("repeated (produto, fonte, variavel) key in correlations")
    correlations.write.mode("overwrite").parquet(location)


def rank_crops_by_weather(correlations: DataFrame) -> DataFrame:
    """Crops by descending strongest absolute weather correlation.

    Null and NaN are ignored; a crop with none scores 0.0. Ranks run from 1
    without gaps, ties broken by crop name in binary order. One row per
    crop reaches the final window, a table as small as the crop list.
    """
    clima = F.when(F.col("fonte") == "clima",
                   F.abs(F.nanvl(F.col("correlacao"), F.lit(None).cast("double"))))
    scores = correlations.groupBy("produto").agg(
        F.coalesce(F.max(clima), F.lit(0.0)).alias("score"))
    order = Window.orderBy(F.col("score").desc(), F.col("produto").asc())
    return scores.withColumn("posicao", F.row_number().over(order).cast("int"))


def variable_label(fonte: str = "fonte", variavel: str = "variavel"):
    """``fonte: variavel``, the column label of the wide matrix."""
    return F.concat(F.col(fonte), F.lit(": "), F.col(variavel))


# The twelve indicator labels, "fonte: variavel", in sorted order.
MATRIX_LABELS = sorted(f"{fonte}: {var}" for fonte, var, _ in
                       WEATHER_VARIABLES + RATE_VARIABLES + FX_VARIABLES + CREDIT_VARIABLES)


def correlation_matrix(correlations: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """One row per crop and one column per ``fonte: variavel`` label.

    Labelled by source and variable so the rate and the dollar, both named
    ``valor``, keep separate columns. Columns are sorted; the first value
    wins for a repeated key. The labels are known in advance, so the pivot
    needs no pass to discover them.
    """
    df = correlations.withColumn("_label", variable_label())
    labels = sorted(labels or MATRIX_LABELS)
    return df.groupBy("produto").pivot("_label", labels).agg(F.first("correlacao"))


# DuckDB SQL stating the correlation table; the guard mirrors safe_corr.
CORRELATION_TABLE_SQL = f"""
WITH {RATE_CTE}, {CREDIT_CTE},
daily AS ({DAILY_BACKFILL_SQL}),
y AS (SELECT produto, "nrAno" AS ano, "nrMes" AS mes, avg("nrProdutividade") AS yv
      FROM harvest_reports
      WHERE produto IS NOT NULL AND "nrAno" IS NOT NULL AND "nrMes" IS NOT NULL
      GROUP BY 1, 2, 3),
mw AS (SELECT year(data) AS ano, month(data) AS mes,
              coalesce(sum(precipitacao), 0.0) AS precipitacao_total_dias,
              avg(precipitacao) AS precipitacao_media_uf, avg(pressao) AS pressao_media,
              avg(radiacao) AS radiacao_media, avg(temp_bulbo_seco) AS temperatura_media,
              avg(umidade) AS umidade_media, avg(vento_vel) AS vento_vel_media
       FROM daily GROUP BY 1, 2),
ind AS (
  SELECT 'clima' AS fonte, 'precipitacao_total_dias' AS variavel, ano, mes,
         precipitacao_total_dias AS x FROM mw
  UNION ALL SELECT 'clima', 'precipitacao_media_uf', ano, mes, precipitacao_media_uf FROM mw
  UNION ALL SELECT 'clima', 'pressao_media', ano, mes, pressao_media FROM mw
  UNION ALL SELECT 'clima', 'radiacao_media', ano, mes, radiacao_media FROM mw
  UNION ALL SELECT 'clima', 'temperatura_media', ano, mes, temperatura_media FROM mw
  UNION ALL SELECT 'clima', 'umidade_media', ano, mes, umidade_media FROM mw
  UNION ALL SELECT 'clima', 'vento_vel_media', ano, mes, vento_vel_media FROM mw
  UNION ALL SELECT 'selic', 'valor', year(data), month(data), avg(valor) FROM rate GROUP BY 3, 4
  UNION ALL SELECT 'dollar', 'valor', year(data), month(data), avg(cotacao_venda)
            FROM fx_quotes GROUP BY 3, 4
  UNION ALL SELECT 'credito', 'custeio', year(data), month(data),
            coalesce(sum(vl_custeio), 0.0) FROM credit GROUP BY 3, 4
  UNION ALL SELECT 'credito', 'investimento', year(data), month(data),
            coalesce(sum(vl_investimento), 0.0) FROM credit GROUP BY 3, 4
  UNION ALL SELECT 'credito', 'comercializacao', year(data), month(data),
            coalesce(sum(vl_comercializacao), 0.0) FROM credit GROUP BY 3, 4),
j AS (SELECT produto, fonte, variavel, x, yv,
             CASE WHEN x IS NOT NULL AND yv IS NOT NULL THEN x END AS xp,
             CASE WHEN x IS NOT NULL AND yv IS NOT NULL THEN yv END AS yp
      FROM y JOIN ind USING (ano, mes))
SELECT produto, fonte, variavel,
       CASE WHEN max(xp) - min(xp) > 1e-12 * greatest(abs(min(xp)), abs(max(xp)))
                 AND max(yp) - min(yp) > 1e-12 * greatest(abs(min(yp)), abs(max(yp)))
                 AND NOT isnan(max(xp)) AND NOT isnan(max(yp))
            THEN greatest(-1.0, least(1.0, regr_sxy(yv, x)
                                           / (sqrt(regr_sxx(yv, x)) * sqrt(regr_syy(yv, x)))))
       END AS correlacao
FROM j GROUP BY produto, fonte, variavel
HAVING count(*) >= 3
"""

RANK_CROPS_BY_WEATHER_SQL = f"""
WITH ct AS ({CORRELATION_TABLE_SQL}),
s AS (SELECT produto,
             coalesce(max(CASE WHEN fonte = 'clima' AND NOT isnan(correlacao)
                               THEN abs(correlacao) END), 0.0) AS score
      FROM ct GROUP BY produto)
SELECT produto, score,
       (row_number() OVER (ORDER BY score DESC, encode(produto) ASC))::INTEGER AS posicao
FROM s
"""


def _matrix_sql() -> str:
    cols = ",\n       ".join(
        f"max(CASE WHEN fonte || ': ' || variavel = '{lbl}' THEN correlacao END) AS \"{lbl}\""
        for lbl in MATRIX_LABELS)
    return f"WITH ct AS ({CORRELATION_TABLE_SQL})\nSELECT produto,\n       {cols}\n" \
           "FROM ct GROUP BY produto"


CORRELATION_MATRIX_SQL = _matrix_sql()
