"""Allowing and blocking URLs by rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained in NumPy on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavoura.shipping import ship_package

BUCKETS = 1 << 16
LENGTHS = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host and path of the column ``url``; both empty when it is null or has no ``://``."""
    after = F.when(F.locate("://", F.col(url)) > 0,
                   F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(after, r"(?s)^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a parent of it and begins the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, rest = rule.partition("/")
        fits = (host == own) | F.endswith(host, F.lit("." + own))
        found = F.when(fits & F.startswith(path, F.lit(slash + rest)), F.lit(rule)).otherwise(found)
    return found


def features(host: str, path: str) -> np.ndarray:
    """The hash bucket of every different n-gram of ``host`` and of ``path``."""
    found = []
    for salt, part in enumerate((f"^{host}$", f"^{path}$")):
        b = np.frombuffer(part.encode(), np.uint8).astype(np.uint64)
        for n in LENGTHS:
            if len(b) >= n:
                h = np.full(len(b) - n + 1, 2 * n + salt, np.uint64)
                for k in range(n):
                    h = (h * np.uint64(1_000_003)) ^ b[k:len(b) - n + 1 + k]
                found.append((h ^ (h >> np.uint64(29))) % np.uint64(BUCKETS))
    return np.unique(np.concatenate(found)).astype(np.int64) if found else np.zeros(0, np.int64)


def train(labelled: list[tuple[str, str, bool]], *, epochs: int = 5, seed: int = 3) -> np.ndarray:
    """Weights of the buckets and, last, the bias, from (host, path, blocked) rows.

    Every step is scaled by the gradients seen so far (AdaGrad). No rows give zero
    weights, which allow everything.
    """
    w, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-6)
    rows = [(np.append(features(h, p), BUCKETS), float(y)) for h, p, y in labelled]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            x, y = rows[i]
            slope = 1 / (1 + np.exp(-w[x].sum() / np.sqrt(len(x)))) - y
            seen[x] += slope**2
            w[x] -= 0.3 * slope / np.sqrt(seen[x])
    return w


def blocked_probability(weights: np.ndarray):
    """A column function of host and path."""

    @F.pandas_udf("double")
    def score(host: pd.Series, path: pd.Series) -> pd.Series:
        out = []
        for h, p in zip(host, path):
            x = np.append(features(h, p), BUCKETS)
            out.append(1 / (1 + np.exp(-weights[x].sum() / np.sqrt(len(x)))))
        return pd.Series(out, dtype="float64")

    return score


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, *,
               id_column: str = "page_id", url_column: str = "url", sample: int = 5000
               ) -> DataFrame:
    """Whether to ``allow`` or ``block`` every URL.

    ``rules`` maps ``host/path`` to a verdict. ``labelled`` has columns ``url`` and
    ``verdict``; without it the classifier learns from the URLs that rules decide. At
    most ``sample`` rows of it are used, drawn by a hash of the URL. Returns the id,
    ``host``, ``path``, ``rule`` (null where none fits), ``verdict`` and ``blocked``, the
    classifier's probability, for all rows. A null URL, or one without ``://``, has empty host
    and path and is judged by the classifier.
    """
    ship_package(pages.sparkSession)
    host, path = host_and_path(url_column)
    verdicts = F.create_map(*[F.lit(v) for pair in rules.items() for v in pair]) if rules else None
    split = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                         host.alias("host"), path.alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    decided = verdicts[F.col("rule")] if rules else F.lit(None).cast("string")
    ruled = ruled.withColumn("decided", decided)
    if labelled is None:
        known = ruled.where("decided is not null").select("host", "path",
                                                          F.col("decided").alias("verdict"))
    else:
        own_host, own_path = host_and_path("url")
        known = labelled.where("verdict is not null").select(
            own_host.alias("host"), own_path.alias("path"), "verdict")
    drawn = known.distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(
        sample).collect()
    weights = train([(r["host"], r["path"], r["verdict"] == "block") for r in drawn])
    scored = ruled.withColumn("blocked", blocked_probability(weights)("host", "path"))
    own = F.when(F.col("blocked") > 0.5, "block").otherwise("allow")
    return scored.select(F.col("id").alias(id_column), "host", "path", "rule",
                         F.coalesce("decided", own).alias("verdict"), "blocked")
