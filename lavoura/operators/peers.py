"""Municipalities that grow a similar mix of crops."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lavoura.lineage import cut_lineage
from lavoura.operators.harvest import PLACED_REPORTS_SQL, placed_reports
from lavoura.shipping import ship_package

# Municipalities compared at a time; a task holds two blocks and their similarities.
BLOCK = 1000


def crop_profiles(clean: DataFrame) -> DataFrame:
    """Each municipality's share of every crop's production, where it isn't 0.

    ``clean`` holds the rows of ``harvest_cleanup``; production is corrected and summed over all
    years. Crops without production in total are left out.
    """
    grown = (placed_reports(clean).where("producao is not null")
             .groupBy("codigo_ibge", "produto").agg(F.sum("producao").alias("producao")))
    total = F.sum("producao").over(Window.partitionBy("produto"))  # one row per municipality
    return (grown.withColumn("fracao", F.try_divide("producao", total)).where("fracao <> 0")
            .select("codigo_ibge", "produto", "fracao"))


def _unit_vectors(profiles: list, crops: dict[str, int]) -> np.ndarray:
    vectors = np.zeros((len(profiles), len(crops)))
    for i, profile in enumerate(profiles):
        vectors[i, [crops[name] for name in profile["crops"]]] = profile["shares"]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(codes: np.ndarray, others: np.ndarray, similar: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` most similar others of each code, ties to the smaller; ``others`` is ascending."""
    similar = np.where(codes[:, None] == others, -np.inf, similar)
    best = np.argsort(-similar, axis=1, kind="stable")[:, :k]
    found = pd.DataFrame({"codigo_ibge": np.repeat(codes, best.shape[1]), "codigo_par": others[best].ravel(),
                          "similaridade": np.take_along_axis(similar, best, axis=1).ravel()})
    return found[found["similaridade"] > -np.inf]


def similar_municipalities(profiles: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """Each municipality's ``k`` most similar others, or all others when there are fewer.

    Similarity is the cosine between two profiles, rounded to six decimals; ties go to the smaller
    code. Municipalities are compared in pairs of blocks, each pair once for both sides, and only
    the best of a pair leave its task.
    """
    spark = profiles.sparkSession
    ship_package(spark)
    whole = cut_lineage(profiles.groupBy("codigo_ibge").agg(
        F.collect_list(F.struct("produto", "fracao")).alias("_p")).select(
        "codigo_ibge", F.col("_p.produto").alias("crops"), F.col("_p.fracao").alias("shares")))
    blocks = max(1, -(-whole.count() // block))
    grouped = cut_lineage(whole.groupBy(F.pmod(F.xxhash64("codigo_ibge"), F.lit(blocks)).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("codigo_ibge", "crops", "shares"))).alias("rows")))
    left = grouped.select(F.col("rows").alias("a"), F.col("block").alias("_first"),
                          F.explode(F.sequence("block", F.lit(blocks - 1).cast("long"))).alias("block"))
    pairs = left.join(grouped.withColumnRenamed("rows", "b"), "block").select(
        "a", "b", (F.col("_first") == F.col("block")).alias("same")).repartition(blocks * (blocks + 1) // 2)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b, same in batch.itertuples(index=False):
                names = sorted({name for row in [*a, *b] for name in row["crops"]})
                crops = {name: i for i, name in enumerate(names)}
                similar = np.round(_unit_vectors(a, crops) @ _unit_vectors(b, crops).T, 6)
                of_a, of_b = (np.array([row["codigo_ibge"] for row in side]) for side in (a, b))
                yield _nearest(of_a, of_b, similar, k)
                if not same:
                    yield _nearest(of_b, of_a, similar.T, k)

    found = pairs.mapInPandas(compare, "codigo_ibge long, codigo_par long, similaridade double")
    order = Window.partitionBy("codigo_ibge").orderBy(F.desc("similaridade"), "codigo_par")
    return (found.withColumn("posicao", F.row_number().over(order)).where(F.col("posicao") <= k)
            .select("codigo_ibge", "posicao", "codigo_par", "similaridade"))


PEER_MUNICIPALITIES_SQL = f"""
WITH g AS (SELECT codigo_ibge, produto, sum(producao) AS producao FROM ({PLACED_REPORTS_SQL})
           WHERE producao IS NOT NULL GROUP BY ALL),
s AS (SELECT codigo_ibge, produto,
             producao / nullif(sum(producao) OVER (PARTITION BY produto), 0) AS fracao FROM g),
v AS (SELECT codigo_ibge, sqrt(sum(fracao * fracao)) AS size FROM s GROUP BY 1 HAVING size > 0),
dots AS (SELECT a.codigo_ibge AS a, b.codigo_ibge AS b, sum(a.fracao * b.fracao) AS dot
         FROM s a JOIN s b USING (produto) GROUP BY ALL),
pairs AS (SELECT a.codigo_ibge, b.codigo_ibge AS codigo_par,
                 round(coalesce(dot, 0) / (a.size * b.size), 6) AS similaridade
          FROM v a JOIN v b ON a.codigo_ibge <> b.codigo_ibge
          LEFT JOIN dots ON dots.a = a.codigo_ibge AND dots.b = b.codigo_ibge)
SELECT codigo_ibge, row_number() OVER (PARTITION BY codigo_ibge ORDER BY similaridade DESC, codigo_par)
         ::INTEGER AS posicao, codigo_par, similaridade
FROM pairs QUALIFY posicao <= 5
"""
