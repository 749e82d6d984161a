"""Monthly and annual economic indicators, and monthly crop yield.

Indicators are state-wide: they group by time only. Each is one
aggregation with partial (map-side) aggregation, so the shuffle carries
one row per task and month however many source rows there are, and a
month holding a third of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavoura.functions.columns import sum0
from lavoura.sources.economic import credit_normalize, rate_normalize


def _year_month(date_col: str = "data", year: str = "ano", month: str = "mes"):
    return [F.year(date_col).cast("int").alias(year), F.month(date_col).cast("int").alias(month)]


def monthly_rate(rate_raw: DataFrame) -> DataFrame:
    """``selic_mensal``: mean daily rate by month, repeated rows counting each time."""
    return (rate_normalize(rate_raw).groupBy(*_year_month())
            .agg(F.avg("valor").alias("selic_mensal")))


def monthly_fx(fx_quotes: DataFrame) -> DataFrame:
    """Mean dollar buy and sell quote by month; nulls are skipped."""
    return fx_quotes.groupBy(*_year_month()).agg(
        F.avg("cotacao_compra").alias("dolar_compra_mensal"),
        F.avg("cotacao_venda").alias("dolar_venda_mensal"))


def monthly_credit(credit_raw: DataFrame, uf: str = "MG") -> DataFrame:
    """State-wide operating, investment and marketing credit sums by month."""
    return credit_normalize(credit_raw, uf).groupBy(*_year_month()).agg(
        sum0("vl_custeio").alias("custeio_mensal"),
        sum0("vl_investimento").alias("investimento_mensal"),
        sum0("vl_comercializacao").alias("comercializacao_mensal"))


def monthly_yield(harvest: DataFrame) -> DataFrame:
    """Unweighted mean yield per crop and month.

    Crop names compare as exact text. Rows lacking crop, year or month are
    left out.
    """
    return (harvest.where(F.col("produto").isNotNull() & F.col("nrAno").isNotNull()
                          & F.col("nrMes").isNotNull())
            .groupBy("produto", F.col("nrAno").alias("ano"), F.col("nrMes").alias("mes"))
            .agg(F.avg("nrProdutividade").alias("produtividade_media")))


def crop_list(harvest: DataFrame) -> DataFrame:
    """Distinct crops with their report counts and year span."""
    return (harvest.where(F.col("produto").isNotNull()).groupBy("produto")
            .agg(F.count(F.lit(1)).alias("relatorios"),
                 F.min("nrAno").alias("primeiro_ano"), F.max("nrAno").alias("ultimo_ano")))


def _credit_sums(credit: DataFrame, keys: list) -> DataFrame:
    row_total = F.col("vl_comercializacao") + F.col("vl_custeio") + F.col("vl_investimento")
    return credit.groupBy(*keys).agg(
        sum0("vl_comercializacao").alias("comercializacao"),
        sum0("vl_custeio").alias("custeio"),
        sum0("vl_investimento").alias("investimento"),
        sum0(row_total).alias("valorTotal"))


def monthly_features(credit_raw: DataFrame, daily: DataFrame, rate_raw: DataFrame,
                     fx_quotes: DataFrame, uf: str = "MG") -> DataFrame:
    """The twelve monthly model features, for months present in all four sources.

    Each source is aggregated to months before the join, so the joins are
    between tables of at most twelve rows per year and are broadcast.
    ``valorTotal`` sums each credit row's total of the three amounts, so a
    row with any null amount adds nothing.
    """
    ym = _year_month(year="nrAno", month="nrMes")
    credit = _credit_sums(credit_normalize(credit_raw, uf), ym)
    weather = daily.groupBy(*ym).agg(
        sum0("precipitacao").alias("precipitacao"),
        F.avg("pressao").alias("pressao"),
        F.avg("radiacao").alias("radiacao"),
        F.avg("temp_bulbo_seco").alias("temp_bulbo_seco"),
        F.avg("umidade").alias("umidade"),
        F.avg("vento_vel").alias("vento_vel"))
    selic = rate_normalize(rate_raw).groupBy(*ym).agg(F.avg("valor").alias("selic"))
    dolar = fx_quotes.groupBy(*ym).agg(F.avg("cotacao_venda").alias("dolar"))
    keys = ["nrAno", "nrMes"]
    return (credit.join(F.broadcast(weather), keys).join(F.broadcast(selic), keys)
            .join(F.broadcast(dolar), keys))


def annual_indicators(credit_raw: DataFrame, rate_raw: DataFrame, fx_quotes: DataFrame,
                      uf: str = "MG") -> DataFrame:
    """The six economic features by year, for years present in all three sources.

    Means are over source rows, not over monthly means.
    """
    yr = [F.year("data").cast("int").alias("nrAno")]
    selic = rate_normalize(rate_raw).groupBy(*yr).agg(F.avg("valor").alias("selic"))
    dolar = fx_quotes.groupBy(*yr).agg(F.avg("cotacao_venda").alias("dolar"))
    credit = _credit_sums(credit_normalize(credit_raw, uf), yr)
    return (selic.join(F.broadcast(dolar), "nrAno").join(F.broadcast(credit), "nrAno")
            .select("nrAno", "selic", "dolar", "comercializacao", "custeio", "investimento",
                    "valorTotal"))


# DuckDB SQL for the indicator tables; the CTEs are shared by the longer statements.
RATE_CTE = """rate AS (
  SELECT strptime(data, '%d/%m/%Y')::DATE AS data,
         TRY_CAST(replace(valor, ',', '.') AS DOUBLE) AS valor
  FROM rate_raw)"""

CREDIT_CTE = """credit AS (
  SELECT make_date(TRY_CAST("AnoEmissao" AS INTEGER), TRY_CAST("MesEmissao" AS INTEGER), 1)
           AS data,
         TRY_CAST(replace("VlCusteio", ',', '.') AS DOUBLE) AS vl_custeio,
         TRY_CAST(replace("VlInvestimento", ',', '.') AS DOUBLE) AS vl_investimento,
         TRY_CAST(replace("VlComercializacao", ',', '.') AS DOUBLE) AS vl_comercializacao
  FROM credit_raw WHERE "nomeUF" = 'MG')"""

MONTHLY_RATE_SQL = f"""
WITH {RATE_CTE}
SELECT year(data)::INTEGER AS ano, month(data)::INTEGER AS mes, avg(valor) AS selic_mensal
FROM rate GROUP BY 1, 2
"""

MONTHLY_FX_SQL = """
SELECT year(data)::INTEGER AS ano, month(data)::INTEGER AS mes,
       avg(cotacao_compra) AS dolar_compra_mensal, avg(cotacao_venda) AS dolar_venda_mensal
FROM fx_quotes GROUP BY 1, 2
"""

MONTHLY_CREDIT_SQL = f"""
WITH {CREDIT_CTE}
SELECT year(data)::INTEGER AS ano, month(data)::INTEGER AS mes,
       coalesce(sum(vl_custeio), 0.0) AS custeio_mensal,
       coalesce(sum(vl_investimento), 0.0) AS investimento_mensal,
       coalesce(sum(vl_comercializacao), 0.0) AS comercializacao_mensal
FROM credit GROUP BY 1, 2
"""

MONTHLY_YIELD_SQL = """
SELECT produto, "nrAno" AS ano, "nrMes" AS mes, avg("nrProdutividade") AS produtividade_media
FROM harvest_reports
WHERE produto IS NOT NULL AND "nrAno" IS NOT NULL AND "nrMes" IS NOT NULL
GROUP BY 1, 2, 3
"""

CROP_LIST_SQL = """
SELECT produto, count(*) AS relatorios, min("nrAno") AS primeiro_ano, max("nrAno") AS ultimo_ano
FROM harvest_reports WHERE produto IS NOT NULL GROUP BY produto
"""

ANNUAL_INDICATORS_SQL = f"""
WITH {RATE_CTE}, {CREDIT_CTE},
s AS (SELECT year(data)::INTEGER AS y, avg(valor) AS selic FROM rate GROUP BY 1),
d AS (SELECT year(data)::INTEGER AS y, avg(cotacao_venda) AS dolar FROM fx_quotes GROUP BY 1),
c AS (SELECT year(data)::INTEGER AS y,
             coalesce(sum(vl_comercializacao), 0.0) AS comercializacao,
             coalesce(sum(vl_custeio), 0.0) AS custeio,
             coalesce(sum(vl_investimento), 0.0) AS investimento,
             coalesce(sum(vl_comercializacao + vl_custeio + vl_investimento), 0.0) AS "valorTotal"
      FROM credit GROUP BY 1)
SELECT s.y AS "nrAno", selic, dolar, comercializacao, custeio, investimento, "valorTotal"
FROM s JOIN d USING (y) JOIN c USING (y)
"""
