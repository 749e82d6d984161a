"""Placing harvest municipalities on the map with the gazetteer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura.functions.columns import or_fail
from lavoura.operators.harvest import name_key
from lavoura.sources.csv_files import named_columns


def normalize_names(names: DataFrame, aliases: DataFrame | None, column: str = "municipio"
                    ) -> DataFrame:
    """Upper-case names, then replace exact alias keys by their value.

    No trimming and no accent folding. The alias table ``(alias, name)``
    is a short hand-made list and is broadcast.
    """
    up = names.withColumn(column, F.upper(F.col(column)))
    if aliases is None:
        return up
    a = aliases.select(F.col("alias").alias("_k"), F.col("name").alias("_v"))
    joined = up.join(F.broadcast(a), up[column] == a["_k"], "left")
    return joined.withColumn(column, F.coalesce("_v", column)).drop("_k", "_v")


def alias_table(spark: SparkSession, aliases: Mapping[str, str] | None) -> DataFrame | None:
    if not aliases:
        return None
    return spark.createDataFrame(list(aliases.items()), "alias string, name string")


def municipality_geocode(harvest: DataFrame, gazetteer: DataFrame,
                         aliases: DataFrame | None = None) -> DataFrame:
    """Every distinct harvest municipality with its gazetteer codes and coordinates.

    Names are matched to the upper-cased gazetteer name; a name shared by
    several gazetteer rows gives several rows, and an unmatched name one
    row of nulls. Harvest names are made distinct before the join, so the
    join is between two tables of municipality size; adaptive execution
    broadcasts the gazetteer when it is small and otherwise shuffles both.
    """
    names = harvest.where(F.col("municipio").isNotNull()).select("municipio")
    names = normalize_names(names, aliases).distinct()
    gz = gazetteer.select(F.upper("nome").alias("municipio"), "codigo_ibge", "latitude",
                          "longitude")
    return names.join(gz, "municipio", "left").select(
        "municipio", "codigo_ibge", "latitude", "longitude")


def unmatched_municipalities(geocoded: DataFrame) -> DataFrame:
    """Geocoded rows without a latitude, with the count of rows that have one."""
    located = geocoded.agg(F.count("latitude")).scalar()
    missing = geocoded.where(F.col("latitude").isNull())
    return missing.select("municipio", "codigo_ibge", located.alias("localizados"))


MUNICIPALITY_GEOCODE_SQL = """
WITH n AS (SELECT DISTINCT upper(municipio) AS municipio FROM harvest_reports
           WHERE municipio IS NOT NULL)
SELECT n.municipio, g.codigo_ibge, g.latitude, g.longitude
FROM n LEFT JOIN gazetteer g ON upper(g.nome) = n.municipio
"""

UNMATCHED_MUNICIPALITIES_SQL = f"""
WITH geo AS ({MUNICIPALITY_GEOCODE_SQL})
SELECT municipio, codigo_ibge, (SELECT count(latitude) FROM geo) AS localizados
FROM geo WHERE latitude IS NULL
"""


def read_gazetteer_csv(spark: SparkSession, path: str) -> DataFrame:
    """A municipality CSV as the gazetteer: code, name, coordinates.

    Columns are found by name and others ignored; a number that can't be read is an error.
    ``municipio`` is the upper-cased name, the form harvest names are matched on.
    """
    raw = named_columns(spark, path, ["codigo_ibge", "nome", "latitude", "longitude"])
    number = {c: or_fail(F.col(c).try_cast(kind), c).alias(c)
              for c, kind in [("codigo_ibge", "bigint"), ("latitude", "double"), ("longitude", "double")]}
    return raw.select(number["codigo_ibge"], "nome", F.upper("nome").alias("municipio"),
                      number["latitude"], number["longitude"])


def with_deletions(names: DataFrame, key: str, most: int = 2) -> DataFrame:
    """Every row once for each text left of ``key`` after deleting up to ``most`` characters.

    Two texts within ``most`` edits of each other have such a text in common.
    """
    text, i = F.col("_left"), F.col("_i")
    out = names.withColumn("_left", F.col(key))
    for _ in range(most):
        out = out.withColumn("_i", F.explode(F.sequence(F.lit(0), F.length(text)))).withColumn(
            "_left", F.when(i == 0, text).otherwise(F.concat(
                F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
        ).drop("_i").distinct()
    return out


def municipality_aliases(harvest: DataFrame, gazetteer: DataFrame, most: int = 2) -> DataFrame:
    """The nearest gazetteer names of every harvest municipality that has no gazetteer row.

    Names are compared without accents, hyphens and surplus spaces, by the number of characters
    to insert, delete or replace, at most ``most``. Near spellings meet in a join on what is left
    of both after deletions, so no name is compared with all others. ``unica`` marks names with one
    suggestion, which can serve as aliases.
    """
    known = gazetteer.select(F.upper("nome").alias("sugestao")).distinct()
    names = harvest.where("municipio is not null").groupBy(F.upper("municipio").alias("municipio")).agg(
        F.count(F.lit(1)).alias("relatos"))
    unknown = names.join(known, names["municipio"] == known["sugestao"], "left_anti")
    left = with_deletions(unknown.withColumn("_a", name_key("municipio")), "_a", most)
    right = with_deletions(known.withColumn("_b", name_key("sugestao")), "_b", most)
    pairs = left.join(right, "_left").select("municipio", "sugestao", "relatos", "_a", "_b").distinct()
    same = Window.partitionBy("municipio")
    near = pairs.withColumn("distancia", F.levenshtein("_a", "_b")).where(F.col("distancia") <= most)
    best = near.withColumn("_least", F.min("distancia").over(same)).where("distancia = _least")
    return best.select("municipio", "sugestao", "distancia",
                       (F.count(F.lit(1)).over(same) == 1).alias("unica"), "relatos")
