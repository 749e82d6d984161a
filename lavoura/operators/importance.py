"""What a saved network relies on: its error after one feature's values are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lavoura.lineage import stored
from lavoura.shipping import ship_package


def in_random_order(rows: DataFrame, keys: Sequence[str], row_key: Sequence[str], seed: int = 42) -> DataFrame:
    """Rows with their ``_place`` from 0 in a random order of their group, and the group's size ``_of``.

    The order is that of a hash of the seed and ``row_key``, which is unique in a group, so it doesn't
    depend on how rows are stored. Hashes are uniform: rows are counted by the leading twelve bits, and
    only rows that share these are sorted together.
    """
    part = [*keys, "_bits"]
    hashed = rows.withColumn("_hash", F.xxhash64(F.lit(seed), *row_key)).withColumn(
        "_bits", F.shiftright("_hash", 52))
    group = Window.partitionBy(*keys)
    counts = hashed.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(*part, F.sum("_n").over(group).alias("_of"),
                           (F.sum("_n").over(group.orderBy("_bits")) - F.col("_n")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy(*part).orderBy("_hash", *row_key))
    return (hashed.join(before, part).withColumn("_place", F.col("_before") + rank - 1)
            .select(*rows.columns, "_place", "_of"))


def with_other_values(rows: DataFrame, keys: Sequence[str], row_key: Sequence[str],
                      columns: Sequence[str], seed: int = 42) -> DataFrame:
    """Rows with another row's values of ``columns`` as ``_<column>``.

    Every row hands its values to the next in a random order of the group, the last to the first, so
    each new column is a random permutation of the old one.
    """
    placed = stored(in_random_order(rows, keys, row_key, seed), "random-order")
    others = placed.select(*keys, F.pmod(F.col("_place") + 1, "_of").alias("_place"),
                           *[F.col(c).alias(f"_{c}") for c in columns])
    return placed.join(others, [*keys, "_place"]).select(*rows.columns, *[f"_{c}" for c in columns])


def feature_importance(held_out: DataFrame, networks: Sequence[dict], row_key: Sequence[str],
                       seed: int = 42) -> DataFrame:
    """Error of each crop's network on held-out rows, as they are and with one feature shuffled.

    ``networks`` are loaded models with the same features, one per crop. Rows are reduced to distinct
    pairs of own and foreign features, with the moments of their target ``y``, before they are scored.
    Errors are mean squares in standardised units.
    """
    columns = "produto string, variavel string, n_teste bigint, mse double, mse_embaralhado double"
    if not networks:
        return held_out.sparkSession.createDataFrame([], columns)
    features = networks[0]["features"]
    others = [f"_{f}" for f in features]
    models = {m["key"]["produto"]: m for m in networks}
    reduced = with_other_values(held_out, ["produto"], row_key, features, seed).groupBy(
        "produto", *features, *others).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("y").alias("_mean"), F.var_pop("y").alias("_var"))
    sums = [f"_e{i}" for i in range(len(features) + 1)]

    def squared_errors(batches):
        for batch in batches:
            for crop, rows in batch.groupby("produto"):
                m, n = models[crop], rows["_n"].to_numpy(float)
                y = (rows["_mean"].to_numpy(float) - m["y_media"]) / m["y_escala"]
                spread = rows["_var"].to_numpy(float) / m["y_escala"] ** 2
                errors = []
                for changed in [None, *features]:
                    x = rows[features].copy()
                    if changed:
                        x[changed] = rows[f"_{changed}"]
                    p = m["net"].predict((x.to_numpy(float) - m["x_media"]) / m["x_escala"])
                    errors.append(float((n * ((y - p) ** 2 + spread)).sum()))
                yield pd.DataFrame([(crop, int(n.sum()), *errors)], columns=["produto", "_n", *sums])

    ship_package(held_out.sparkSession)
    scored = reduced.where(F.col("produto").isin(list(models))).mapInPandas(
        squared_errors, "produto string, _n bigint, " + ", ".join(f"{s} double" for s in sums))
    # One aggregation adds up all errors in the same order, so equal errors have equal sums.
    total = scored.groupBy("produto").agg(*[F.sum(c).alias(c) for c in ["_n", *sums]])
    shuffled = F.explode(F.array(*[F.struct(F.lit(f).alias("variavel"), F.col(s).alias("sum"))
                                   for f, s in zip(features, sums[1:])]))
    return total.select("produto", "_n", "_e0", shuffled.alias("_f")).select(
        "produto", "_f.variavel", F.col("_n").alias("n_teste"), (F.col("_e0") / F.col("_n")).alias("mse"),
        (F.col("_f.sum") / F.col("_n")).alias("mse_embaralhado"))
