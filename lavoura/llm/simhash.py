"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits, eight bytes. Two fingerprints that differ in at most
``d`` bits differ in at most ``d`` bytes, so they share at least ``8 - d`` bytes
at equal positions. That count is the filter: the inverted index has one posting
list for every choice of ``8 - d`` byte positions and their values, and exactly
the pairs whose tally of shared positional bytes reaches the guaranteed minimum
meet in some list. Members of a list are then verified bit by bit.

Every list holds different fingerprints that vary in ``d`` bytes only, which
bounds it (65,536 for two bytes) however many documents there are, and a list
hands on one link per member instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavoura.lineage import stored
from lavoura.llm.components import connected_components
from lavoura.llm.worker_memory import release
from lavoura.shipping import ship_package

SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a UTF-8 text, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case. A text of
    fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    span = min(shingle, len(words))
    starts = [0, *ends[:len(words) - span]]
    h = xxhash.xxh64_intdigest
    hashes = np.array([h(joined[s:e - 1], SEED) for s, e in zip(starts, ends[span - 1:])],
                      dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
        axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, shingle: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id`` and the 64-bit ``fp`` (as a signed long) of every row's whole text."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for b in batches:
            fps = np.array([fingerprint(t, shingle) for t in b.column(1).to_pylist()],
                           dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))],
                                             names=["id", "fp"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("t"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def verified_links(members: list[int], distance: int) -> Iterable[tuple[int, int]]:
    """Links that join the members of one posting list lying within ``distance`` bits.

    Gives each member but the first of every joined group one link to another
    member, enough to hold the group together.
    """
    root = {m: m for m in members}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    if len(members) <= 64:
        near = ((a, b) for a, b in combinations(members, 2) if (a ^ b).bit_count() <= distance)
    else:  # look up every value within the distance instead of comparing all pairs
        varied = 0
        for m in members:
            varied |= m ^ members[0]
        bits = [1 << i for i in range(64) if varied >> i & 1]
        masks = [sum(c) for k in range(1, distance + 1) for c in combinations(bits, k)]
        near = ((a, a ^ m) for a in members for m in masks if a ^ m in root)
    for a, b in near:
        x, y = find(a), find(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            yield a, b


def near_links(fps: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all different values of column ``fp`` within
    ``distance`` bits (0 to 2) of each other."""
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    masks = []
    for gone in combinations(range(8), distance):
        mask = 2**64 - 1 - sum(255 << 8 * i for i in gone)
        masks.append(mask - 2**64 if mask >> 63 else mask)
    keys = F.array(*[F.struct(F.lit(i).cast("byte").alias("positions"),
                              F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(masks)])
    postings = fps.select("fp", F.explode(keys).alias("k")).select("k.positions", "k.bytes", "fp")
    shared = (postings.groupBy("positions", "bytes").agg(F.collect_list("fp").alias("members"))
              .where(F.size("members") > 1).select("members"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for members in b.column(0).to_pylist():
                found += verified_links([m % 2**64 for m in members], distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array([x[i] for x in found], dtype=np.uint64).view(np.int64))
                 for i in (0, 1)], names=["a", "b"])

    return shared.mapInArrow(verify, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, *, shingle: int = 3, distance: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every row.

    Texts whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, the row's own
    included. Null and empty texts have fingerprint 0 and are linked like any
    other. Rows with repeated ids each get a row; other columns are ignored.
    Returns the id, ``fingerprint`` (16 lowercase hex digits) and ``component_id``.
    """
    rows = stored(fingerprints(docs, shingle=shingle, id_column=id_column,
                               text_column=text_column), "fingerprints")
    classes = rows.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(classes.select("fp"), distance))
    placed = classes.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
