"""Target cleaning, descriptive statistics, scaling and the train/test split.

Quartiles and medians are exact order statistics computed without
sorting a crop inside one task (see :mod:`lavoura.functions.order_stats`);
the statistics tables they produce have one row per crop, and are broadcast
to the rows: a join by crop would put a crop's rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura.functions.columns import all_of
from lavoura.lineage import cut_lineage
from lavoura.functions.order_stats import (
    median_interpolated,
    nearest_rank,
    quantiles,
)
from lavoura.schemas import FEATURES, TARGETS

QUARTILES = {"q1": nearest_rank(0.25), "mediana": nearest_rank(0.5), "q3": nearest_rank(0.75)}


def long_targets(harvest: DataFrame, targets: Sequence[str] = TARGETS,
                 keep: Sequence[str] = ()) -> DataFrame:
    """``(produto, alvo, y)`` rows, one per row and target, nulls kept."""
    entries = F.array(*[F.struct(F.lit(t).alias("alvo"), F.col(t).cast("double").alias("y"))
                        for t in targets])
    return (harvest.select("produto", *keep, F.explode(entries).alias("_e"))
            .select("produto", "_e.alvo", *keep, "_e.y"))


def target_summary(harvest: DataFrame) -> DataFrame:
    """Count, nulls, mean, sample deviation, extremes and nearest-rank quartiles
    of production and yield per crop."""
    named = harvest.where(F.col("produto").isNotNull())
    rows = long_targets(named)
    keys = ["produto", "alvo"]
    # Both targets in one pass over the reports; only the small result gets a row for each.
    stats = named.groupBy("produto").agg(F.array(*[F.struct(
        F.lit(t).alias("alvo"), F.count(t).alias("contagem"), F.count_if(F.col(t).isNull()).alias("nulos"),
        F.avg(t).alias("media"), F.stddev_samp(t).alias("desvio"), F.min(t).alias("minimo"),
        F.max(t).alias("maximo")) for t in TARGETS]).alias("_t")).select("produto", F.inline("_t"))
    qs = quantiles(rows, keys, "y", QUARTILES).drop("n")
    out = stats.join(qs, keys, "left")
    return out.select("produto", "alvo", "contagem", "nulos", "media", "desvio", "minimo",
                      "q1", "mediana", "q3", "maximo")


def unit_repair(harvest: DataFrame, column: str = "producao", factor: float = 50.0,
                divisor: float = 1000.0, keys: Sequence[str] = ("produto",)) -> DataFrame:
    """Values above ``factor`` times their group's median, divided by ``divisor``.

    The median is exact and interpolated. One pass: repaired values are
    not checked again. Returns the input rows with ``<column>_corrigida``.
    """
    keys = list(keys)
    rows = harvest.where(all_of([F.col(k).isNotNull() for k in keys])
                         & F.col(column).isNotNull())
    med = median_interpolated(rows, keys, column).select(*keys, F.col("mediana").alias("_m"))
    out = rows.join(F.broadcast(med), keys)
    fixed = F.when(F.col(column) > F.lit(factor) * F.col("_m"),
                   F.col(column) / F.lit(divisor)).otherwise(F.col(column))
    return out.withColumn(f"{column}_corrigida", fixed).drop("_m")


def iqr_filter(rows: DataFrame, keys: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies within [q1 - k·iqr, q3 + k·iqr] of their group, inclusive.

    Quartiles follow the nearest-rank rule.
    """
    keys = list(keys)
    q = quantiles(rows, keys, value, {"_q1": nearest_rank(0.25), "_q3": nearest_rank(0.75)})
    bounds = q.select(*keys,
                      (F.col("_q1") - F.lit(k) * (F.col("_q3") - F.col("_q1"))).alias("_lo"),
                      (F.col("_q3") + F.lit(k) * (F.col("_q3") - F.col("_q1"))).alias("_hi"))
    kept = rows.join(F.broadcast(bounds), keys).where(F.col(value).between(F.col("_lo"), F.col("_hi")))
    return kept.drop("_lo", "_hi")


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null among ``columns``; NaN counts as a value."""
    return df.where(all_of([F.col(c).isNotNull() for c in columns]))


def clean_targets(feature_base: DataFrame, target: str = "nrProdutividade") -> DataFrame:
    """Complete feature rows with each crop's target outliers removed."""
    cols = feature_base.columns
    rows = complete_cases(feature_base, FEATURES + [target])
    return iqr_filter(rows, ["produto"], target).select(*cols)


def scaling_statistics(rows: DataFrame, columns: Sequence[str],
                       keys: Sequence[str] = ("produto",)) -> DataFrame:
    """Mean, population deviation and scale of each column per group, long form.

    One aggregation over the wide rows, then the small result is unpivoted.
    ``escala`` is the deviation, or 1.0 for a column constant in the group
    (minimum equals maximum), so a constant column scales to zeros.
    """
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"_a{i}"), F.stddev_pop(c).alias(f"_s{i}"),
                 F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    wide = rows.groupBy(*keys).agg(*aggs)
    entries = F.array(*[F.struct(
        F.lit(c).alias("variavel"), F.col(f"_a{i}").alias("media"),
        F.col(f"_s{i}").alias("desvio"),
        F.when(F.col(f"_lo{i}") < F.col(f"_hi{i}"), F.col(f"_s{i}")).otherwise(F.lit(1.0))
        .alias("escala")) for i, c in enumerate(columns)])
    return (wide.select(*keys, F.col("_n").alias("n"), F.explode(entries).alias("_e"))
            .select(*keys, "_e.variavel", "n", "_e.media", "_e.desvio", "_e.escala"))


def feature_scaling(clean: DataFrame, target: str = "nrProdutividade") -> DataFrame:
    """Per-crop statistics for the twelve features and the target."""
    return scaling_statistics(clean, FEATURES + [target])


def train_test_split(rows: DataFrame, keys: Sequence[str] = ("produto",),
                     id_cols: Sequence[str] = ("id",), test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Assign ceil(fraction·n) rows of each group to 'teste', the others to 'treino'.

    The test rows are those with the smallest hash of the seed and their
    key, ``id_cols``, which is unique within a group. Sums and means in the
    other columns may differ in their last bits from run to run, so they play
    no part, and a row's side depends on no file layout or row order. Hashes
    are uniform: rows are counted by the leading twelve bits, and only those
    that share these with a group's last test row are put in order. Returns
    the input rows with ``conjunto``.
    """
    keys = list(keys)
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols]))
    bits = F.shiftright("_h", 52).alias("_bits")
    group = Window.partitionBy(*keys)
    counts = hashed.groupBy(*keys, bits).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_bits", "_n", F.sum("_n").over(group.orderBy("_bits")).alias("_upto"),
        F.ceil(F.sum("_n").over(group) * F.lit(test_fraction)).alias("_wanted"))
    last = counts.where("_upto - _n < _wanted and _wanted <= _upto").select(
        *keys, "_bits", (F.col("_wanted") - F.col("_upto") + F.col("_n")).alias("_rank"))
    near = hashed.select(*keys, "_h", bits).join(F.broadcast(last), [*keys, "_bits"])
    cut = near.withColumn("_place", F.row_number().over(group.orderBy("_h"))).where(
        "_place = _rank").select(*keys, F.col("_h").alias("_cut"))
    test = F.coalesce(F.col("_h") <= F.col("_cut"), F.lit(False))
    return hashed.join(F.broadcast(cut), keys, "left").withColumn(
        "conjunto", F.when(test, "teste").otherwise("treino")).select(*rows.columns, "conjunto")


def approx_quartiles(harvest: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate yield quartiles per crop, within 1/accuracy rank error.

    ``percentile_approx`` keeps a mergeable quantile sketch per group and
    returns values that occur in the data; the sketch is built map-side, so
    a crop holding a third of the rows costs no more than its share.
    """
    h = harvest.where(F.col("produto").isNotNull())
    q = F.percentile_approx("nrProdutividade", [0.25, 0.5, 0.75], accuracy)
    out = h.groupBy("produto").agg(F.count("nrProdutividade").alias("n"), q.alias("_q"))
    return out.select("produto", "n", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("mediana"), F.col("_q")[2].alias("q3"))


def approx_distinct_municipalities(harvest: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact report count and estimated distinct municipalities per crop and year.

    HyperLogLog++ sketches merge map-side; ``rsd`` is the relative standard
    deviation, so 0.02 keeps estimates well inside 10%.
    """
    h = harvest.where(F.col("produto").isNotNull() & F.col("nrAno").isNotNull())
    return h.groupBy("produto", "nrAno").agg(
        F.count(F.lit(1)).alias("relatorios"),
        F.approx_count_distinct("municipio", rsd).alias("municipios"))


def sweep_rows(feature_base: DataFrame, targets: Sequence[str] = TARGETS,
               features: Sequence[str] = FEATURES) -> DataFrame:
    """Feature-base rows in long form by target: ``produto, alvo, id, janela_mes,
    features..., y``."""
    keep = [c for c in ("id", "janela_mes", "nrAno", "nrMes") if c in feature_base.columns]
    return long_targets(feature_base, targets, keep=keep + list(features))


def sweep_clean(long_rows: DataFrame, features: Sequence[str], keys: Sequence[str],
                repair: bool = True) -> DataFrame:
    """Cleaning before a network fit, per model key.

    Drops rows with a null among ``features`` or the target, divides a
    target above 50 times the key's interpolated median by 1000 (when
    ``repair``), then keeps targets within 1.5·IQR of the nearest-rank
    quartiles.
    """
    keys = list(keys)
    rows = complete_cases(long_rows, list(features) + ["y"])
    if repair:
        rows = unit_repair(rows, column="y", keys=keys)
        rows = rows.withColumn("y", F.col("y_corrigida")).drop("y_corrigida")
    return iqr_filter(rows, keys, "y")


def crops_by_targets(spark: SparkSession, crops: Sequence[str],
                     targets: Sequence[str] = TARGETS) -> DataFrame:
    """The model keys ``(produto, alvo)`` requested, whether or not they have rows."""
    return spark.createDataFrame([(c, t) for c in crops for t in targets],
                                 "produto string, alvo string")


def model_eligibility(spark: SparkSession, feature_base: DataFrame, crops: Sequence[str],
                      min_rows: int = 10) -> DataFrame:
    """Which (crop, target) pairs have at least ``min_rows`` rows before and
    after cleaning."""
    keys = ["produto", "alvo"]
    fb = feature_base.where(F.col("produto").isin(list(crops)))
    n = fb.groupBy("produto").agg(F.count(F.lit(1)).alias("n"))
    clean = sweep_clean(sweep_rows(fb), FEATURES, keys)
    n_clean = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_limpo"))
    grid = crops_by_targets(spark, crops)
    out = (grid.join(n, "produto", "left").join(n_clean, keys, "left")
           .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
           .withColumn("n_limpo", F.coalesce("n_limpo", F.lit(0)).cast("bigint")))
    return out.withColumn("elegivel", (F.col("n") >= min_rows) & (F.col("n_limpo") >= min_rows))


def _nearest_rank_sql(table: str, keys: str, value: str) -> str:
    """DuckDB SQL: nearest-rank quartiles of ``value`` per ``keys`` over ``table``."""
    return f"""
SELECT {keys}, count(*) AS n,
       max(CASE WHEN rn = floor((cnt - 1) * 0.25 + 0.5) THEN v END) AS q1,
       max(CASE WHEN rn = floor((cnt - 1) * 0.5 + 0.5) THEN v END) AS mediana,
       max(CASE WHEN rn = floor((cnt - 1) * 0.75 + 0.5) THEN v END) AS q3
FROM (SELECT {keys}, {value} AS v,
             row_number() OVER (PARTITION BY {keys} ORDER BY {value}) - 1 AS rn,
             count(*) OVER (PARTITION BY {keys}) AS cnt
      FROM {table} WHERE {value} IS NOT NULL) r
GROUP BY {keys}
"""


TARGET_SUMMARY_SQL = f"""
WITH l AS (SELECT produto, 'producao' AS alvo, producao AS y FROM harvest_reports
           WHERE produto IS NOT NULL
           UNION ALL
           SELECT produto, 'nrProdutividade', "nrProdutividade" FROM harvest_reports
           WHERE produto IS NOT NULL),
s AS (SELECT produto, alvo, count(y) AS contagem, count(*) - count(y) AS nulos,
             avg(y) AS media, stddev_samp(y) AS desvio, min(y) AS minimo, max(y) AS maximo
      FROM l GROUP BY 1, 2),
q AS ({_nearest_rank_sql("l", "produto, alvo", "y")})
SELECT s.produto, s.alvo, contagem, nulos, media, desvio, minimo, q1, mediana, q3, maximo
FROM s LEFT JOIN q USING (produto, alvo)
"""

UNIT_REPAIR_SQL = """
WITH r AS (SELECT * FROM harvest_reports WHERE produto IS NOT NULL AND producao IS NOT NULL),
m AS (SELECT produto, quantile_cont(producao, 0.5) AS m FROM r GROUP BY produto)
SELECT id, produto, producao,
       CASE WHEN producao > 50 * m THEN producao / 1000 ELSE producao END
         AS producao_corrigida
FROM r JOIN m USING (produto)
"""


def _clean_targets_sql() -> str:
    from lavoura.operators.features import MONTHLY_FEATURE_BASE_SQL
    complete = " AND ".join(f'"{c}" IS NOT NULL' for c in FEATURES + ["nrProdutividade"])
    return f"""
WITH b AS ({MONTHLY_FEATURE_BASE_SQL}),
c AS (SELECT * FROM b WHERE {complete}),
q AS ({_nearest_rank_sql("c", "produto", '"nrProdutividade"')})
SELECT c.* FROM c JOIN q USING (produto)
WHERE c."nrProdutividade" BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""


CLEAN_TARGETS_SQL = _clean_targets_sql()


def _feature_scaling_sql() -> str:
    parts = []
    for c in FEATURES + ["nrProdutividade"]:
        parts.append(f"""SELECT produto, '{c}' AS variavel, count(*) AS n, avg("{c}") AS media,
       stddev_pop("{c}") AS desvio,
       CASE WHEN min("{c}") < max("{c}") THEN stddev_pop("{c}") ELSE 1.0 END AS escala
FROM ct GROUP BY produto""")
    return f"WITH ct AS ({CLEAN_TARGETS_SQL})\n" + "\nUNION ALL\n".join(parts)


FEATURE_SCALING_SQL = _feature_scaling_sql()


def _model_eligibility_sql(crops=("Soja", "Mamona", "Pitaia", "Palmito")) -> str:
    from lavoura.operators.features import ANNUAL_FEATURE_BASE_SQL
    crop_list = ", ".join(f"('{c}')" for c in crops)
    complete = " AND ".join(f'"{c}" IS NOT NULL' for c in FEATURES)
    return f"""
WITH b AS ({ANNUAL_FEATURE_BASE_SQL}),
crops(produto) AS (VALUES {crop_list}),
alvos(alvo) AS (VALUES ('producao'), ('nrProdutividade')),
bc AS (SELECT * FROM b WHERE produto IN (SELECT produto FROM crops)),
n AS (SELECT produto, count(*) AS n FROM bc GROUP BY produto),
l AS (SELECT produto, 'producao' AS alvo, producao AS y FROM bc WHERE {complete}
      UNION ALL
      SELECT produto, 'nrProdutividade', "nrProdutividade" FROM bc WHERE {complete}),
c AS (SELECT * FROM l WHERE y IS NOT NULL),
m AS (SELECT produto, alvo, quantile_cont(y, 0.5) AS med FROM c GROUP BY ALL),
r AS (SELECT c.produto, c.alvo, CASE WHEN y > 50 * med THEN y / 1000 ELSE y END AS y
      FROM c JOIN m USING (produto, alvo)),
q AS ({_nearest_rank_sql("r", "produto, alvo", "y")}),
k AS (SELECT r.produto, r.alvo, count(*) AS n_limpo FROM r JOIN q USING (produto, alvo)
      WHERE r.y BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
      GROUP BY ALL)
SELECT g.produto, g.alvo, coalesce(n.n, 0) AS n, coalesce(k.n_limpo, 0) AS n_limpo,
       coalesce(n.n, 0) >= 10 AND coalesce(k.n_limpo, 0) >= 10 AS elegivel
FROM (SELECT * FROM crops, alvos) g
LEFT JOIN n USING (produto) LEFT JOIN k USING (produto, alvo)
"""


MODEL_ELIGIBILITY_SQL = _model_eligibility_sql()
