"""One clean harvest table from the raw reports, and credit beside it.

Reports arrive with several spellings of the same crop or municipality and
with some reports loaded twice. Names are compared by :func:`name_key`.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lavoura.functions.columns import sum0
from lavoura.operators.cleaning import unit_repair
from lavoura.sources.economic import CREDIT_INGEST_SQL

HARVEST_COLUMNS = ["id", "produto", "municipio", "codigo_ibge", "nrAno", "nrMes", "producao",
                   "nrProdutividade"]
REQUIRED = ["produto", "nrAno", "nrMes"]


def _plain_letters() -> dict[str, str]:
    """Every accented Latin letter with its letter alone."""
    found = {}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]:
        parts = unicodedata.normalize("NFD", chr(code))
        if len(parts) > 1 and parts[0].isascii():
            found[chr(code)] = parts[0]
    return found


PLAIN_LETTERS = _plain_letters()


def name_key(name: Column | str) -> Column:
    """A name in upper case, without accents, with single spaces for hyphens and white space."""
    upper = F.upper(name)
    plain = F.translate(upper, "".join(PLAIN_LETTERS), "".join(PLAIN_LETTERS.values()))
    plain = F.regexp_replace(plain, r"\p{M}", "")
    return F.trim(F.regexp_replace(plain, r"(?U)[\s-]+", " "))


def harvest_cleanup(harvest: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One row per report that names its crop, year and month.

    Reports equal in everything but ``id``, names compared by key, are one
    report loaded repeatedly, and the smallest id stays. A crop takes its most
    frequent spelling, a municipality its key and the code of the only
    gazetteer row with that key. The tables of spellings and of places are
    aggregated before they are joined, so Spark can broadcast them when they
    are small.
    """
    spellings = (harvest.where(F.col("produto").isNotNull()).groupBy("produto")
                 .agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy(name_key("produto").alias("_crop"))
                 .agg(F.min(F.struct(-F.col("_n"), F.col("produto").alias("name"))).alias("_s"))
                 .select("_crop", F.col("_s.name").alias("produto")))
    places = (gazetteer.groupBy(name_key("nome").alias("municipio"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min("codigo_ibge").alias("codigo_ibge"))
              .where("_n = 1").drop("_n"))
    reports = harvest.dropna(subset=REQUIRED).groupBy(
        name_key("produto").alias("_crop"), name_key("municipio").alias("municipio"), "nrAno",
        "nrMes", "producao", "nrProdutividade").agg(F.min("id").alias("id"))
    return (reports.join(spellings, "_crop").join(places, "municipio", "left")
            .select(*HARVEST_COLUMNS))


def incomplete_reports(harvest: DataFrame) -> DataFrame:
    """Reports without a crop, year or month, with the missing columns as ``motivo``."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c} ausente")) for c in REQUIRED]
    return (harvest.withColumn("motivo", F.concat_ws(", ", *missing))
            .where(F.col("motivo") != ""))


def placed_reports(clean: DataFrame) -> DataFrame:
    """Clean reports of known municipalities, with production in kilograms corrected to tonnes."""
    repaired = unit_repair(clean).withColumn("producao", F.col("producao_corrigida")).select(
        *clean.columns)
    reports = repaired.unionByName(clean.where(F.col("producao").isNull()))
    return reports.where(F.col("codigo_ibge").isNotNull())


def production_report(clean: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each municipality's yearly production per crop: share, rank and change.

    ``participacao`` is its part of the state's production of the crop in that year, ``posicao``
    its rank there (ties to the smaller code) and ``variacao`` the change from the calendar year
    before. Reports are summed before any window, so a window holds at most one row per
    municipality or year.
    """
    grown = (placed_reports(clean).groupBy("produto", "nrAno", "codigo_ibge")
             .agg(F.count(F.lit(1)).alias("relatos"), F.round(F.sum("producao"), 5).alias("producao"))
             .where("producao is not null"))
    state = Window.partitionBy("produto", "nrAno")
    years = Window.partitionBy("produto", "codigo_ibge").orderBy("nrAno").rangeBetween(-1, -1)
    before = F.first("producao").over(years)
    names = gazetteer.select("codigo_ibge", F.col("nome").alias("municipio"))
    return (grown.withColumn("_before", before)
            .withColumn("participacao", F.try_divide("producao", F.sum("producao").over(state)))
            .withColumn("posicao", F.row_number().over(state.orderBy(F.desc("producao"), "codigo_ibge")))
            .join(names, "codigo_ibge", "left")
            .select("produto", "nrAno", "codigo_ibge", "municipio", "relatos", "producao", "participacao",
                    "posicao", (F.try_divide("producao", "_before") - 1).alias("variacao")))


def credit_harvest_panel(clean: DataFrame, credit: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each municipality's credit and production, one row per year found on either side.

    ``clean`` holds the rows of :func:`harvest_cleanup`, whose production is
    first corrected where it was entered in kilograms, and ``credit`` the typed
    credit rows. A side without rows is null; a sum over nulls only is 0.0.
    """
    grown = (placed_reports(clean)
             .groupBy("codigo_ibge", F.col("nrAno").alias("ano"))
             .agg(F.count(F.lit(1)).alias("relatos"), sum0("producao").alias("producao")))
    lent = credit.groupBy(F.col("cod_munic_ibge").alias("codigo_ibge"),
                          F.year("data").alias("ano")).agg(
        sum0("vl_custeio").alias("custeio"), sum0("vl_investimento").alias("investimento"),
        sum0("vl_comercializacao").alias("comercializacao"))
    lent = lent.withColumn("credito", F.expr("custeio + investimento + comercializacao"))
    names = gazetteer.select("codigo_ibge", F.col("nome").alias("municipio"))
    return (lent.join(grown, ["codigo_ibge", "ano"], "full").join(names, "codigo_ibge", "left")
            .select("codigo_ibge", "ano", "municipio", "custeio", "investimento",
                    "comercializacao", "credito", "relatos", "producao",
                    F.try_divide("credito", "producao").alias("credito_por_tonelada")))


def _key_sql(name: str) -> str:
    return (f"trim(regexp_replace(replace(strip_accents(upper({name})), '-', ' '), "
            f"'\\s+', ' ', 'g'))")


HARVEST_CLEANUP_SQL = f"""
WITH h AS (SELECT *, {_key_sql("produto")} AS crop, {_key_sql("municipio")} AS place
           FROM harvest_reports),
d AS (SELECT crop, place, "nrAno", "nrMes", producao, "nrProdutividade", min(id) AS id FROM h
      WHERE produto IS NOT NULL AND "nrAno" IS NOT NULL AND "nrMes" IS NOT NULL GROUP BY ALL),
n AS (SELECT crop, produto, count(*) AS n FROM h WHERE produto IS NOT NULL GROUP BY ALL),
s AS (SELECT crop, produto FROM n
      QUALIFY row_number() OVER (PARTITION BY crop ORDER BY n DESC, produto) = 1),
g AS (SELECT {_key_sql("nome")} AS place, min(codigo_ibge) AS codigo_ibge
      FROM gazetteer GROUP BY 1 HAVING count(*) = 1)
SELECT id, produto, place AS municipio, codigo_ibge, "nrAno", "nrMes", producao,
       "nrProdutividade"
FROM d JOIN s USING (crop) LEFT JOIN g USING (place)
"""

PLACED_REPORTS_SQL = f"""
WITH clean AS ({HARVEST_CLEANUP_SQL}),
m AS (SELECT produto, quantile_cont(producao, 0.5) AS m FROM clean GROUP BY produto)
SELECT clean.* REPLACE (CASE WHEN producao > 50 * m THEN producao / 1000 ELSE producao END AS producao)
FROM clean JOIN m USING (produto) WHERE codigo_ibge IS NOT NULL
"""

PRODUCTION_REPORT_SQL = f"""
WITH g AS (SELECT produto, "nrAno", codigo_ibge, count(*) AS relatos, round(sum(producao), 5) AS producao
           FROM ({PLACED_REPORTS_SQL}) GROUP BY ALL HAVING count(producao) > 0)
SELECT g.produto, g."nrAno", g.codigo_ibge, nome AS municipio, g.relatos, g.producao,
       g.producao / nullif(sum(g.producao) OVER (PARTITION BY g.produto, g."nrAno"), 0) AS participacao,
       row_number() OVER (PARTITION BY g.produto, g."nrAno" ORDER BY g.producao DESC, g.codigo_ibge)
         AS posicao,
       g.producao / nullif(b.producao, 0) - 1 AS variacao
FROM g LEFT JOIN gazetteer USING (codigo_ibge)
LEFT JOIN g b ON b.produto = g.produto AND b.codigo_ibge = g.codigo_ibge AND b."nrAno" = g."nrAno" - 1
"""

CREDIT_HARVEST_PANEL_SQL = f"""
WITH grown AS (
  SELECT codigo_ibge, "nrAno" AS ano, count(*) AS relatos, coalesce(sum(producao), 0.0) AS producao
  FROM ({PLACED_REPORTS_SQL}) GROUP BY ALL),
lent AS (
  SELECT cod_munic_ibge AS codigo_ibge, year(data)::INTEGER AS ano,
         coalesce(sum(vl_custeio), 0.0) AS custeio,
         coalesce(sum(vl_investimento), 0.0) AS investimento,
         coalesce(sum(vl_comercializacao), 0.0) AS comercializacao
  FROM ({CREDIT_INGEST_SQL}) GROUP BY ALL),
both_sides AS (
  SELECT *, custeio + investimento + comercializacao AS credito
  FROM lent FULL JOIN grown USING (codigo_ibge, ano))
SELECT codigo_ibge, ano, nome AS municipio, custeio, investimento, comercializacao, credito,
       relatos, producao, credito / nullif(producao, 0) AS credito_por_tonelada
FROM both_sides LEFT JOIN gazetteer USING (codigo_ibge)
"""
