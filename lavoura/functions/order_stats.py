"""Exact order statistics per group, without sorting a whole group in one task.

A quartile or median per crop is a rank selection. Sorting each crop
with a window puts the whole crop in one task, and one crop may hold a
third of all rows. Instead, values are collapsed to distinct ``(value,
count)`` pairs, which are stored in ranges of group and value. The sizes of
the ranges tell which of them holds a wanted rank, and only that one is
sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lavoura.lineage import stored

# Buckets per group.
FANOUT = 64


def cuts_below(cuts: Column, v: Column, lo: int, hi: int) -> Column:
    """How many of the sorted ``cuts`` are below ``v``, by binary search.

    The answer lies in ``[lo, hi]``; the search unrolls into nested CASE
    expressions of depth log2(hi - lo), which stay inside generated code.
    """
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(cuts[mid] >= v, cuts_below(cuts, v, lo, mid)).otherwise(
        cuts_below(cuts, v, mid + 1, hi))


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each group's distinct non-null values with their number of rows, ``_cnt``, stored.

    ``_part`` numbers ranges in the order of group and value. A large group has several.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt")))
    return stored(counts.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()),
                  "value-counts")


def nearest_rank(q: float) -> Callable[[Column], Column]:
    """Rank of quantile q by the nearest-rank rule: floor((n - 1) q + 0.5)."""
    return lambda n: F.floor((n - 1) * F.lit(q) + F.lit(0.5))


def quantiles(df: DataFrame, keys: Sequence[str], value: str,
              ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Exact order statistics per group as one wide row.

    ``ranks`` maps an output column to a function of the group's count
    of non-null values giving the zero-based rank, below that count. Returns
    ``keys``, ``n`` (non-null values) and one column per entry of ``ranks``;
    groups without a non-null value are absent.
    """
    keys = list(keys)
    counts = value_counts(df, keys, value)
    group = Window.partitionBy(*keys)
    parts = counts.groupBy(*keys, "_part").agg(F.sum("_cnt").alias("_size")).select(
        *keys, "_part", "_size", F.sum("_size").over(group).alias("n"),
        (F.sum("_size").over(group.orderBy("_part")) - F.col("_size")).alias("_before"))
    labels = F.array(*[F.struct(F.lit(label).alias("label"), rank(F.col("n")).cast("long").alias("k"))
                       for label, rank in ranks.items()])
    holding = parts.withColumn("_t", F.explode(labels)).where(
        "_before <= _t.k and _t.k < _before + _size")
    upto = F.col("_before") + F.sum("_cnt").over(Window.partitionBy(*keys, "_t.label").orderBy(value))
    hit = counts.join(holding, [*keys, "_part"]).withColumn("_upto", upto).where(
        "_upto - _cnt <= _t.k and _t.k < _upto")
    return hit.groupBy(*keys).agg(F.first("n").alias("n"), *[
        F.max(F.when(F.col("_t.label") == label, F.col(value))).alias(label) for label in ranks])


def median_interpolated(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Median per group, the mean of the two middle values for an even count."""
    q = quantiles(df, keys, value, {
        "_lo": lambda n: F.floor((n - 1) / 2),
        "_hi": lambda n: F.ceil((n - 1) / 2),
    })
    return q.select(*keys, "n", ((F.col("_lo") + F.col("_hi")) / 2).alias("mediana"))
