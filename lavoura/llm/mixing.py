"""Mixing sources to target weights, in whole blocks of words.

The mix is divided into about a million equal blocks. Blocks go to sources one
by one, each to the source with the highest quotient target / (2 * blocks + 1)
(the Sainte-Laguë method), and a source's blocks go to its shards the same way,
so every shard knows its quota as an integer. A shard lines up its documents in
a seeded order, cuts the line into blocks, takes all of them as often as the
quota allows, and fills up with a run of blocks from a seeded start. Documents
are therefore taken whole, but for the few at the ends of a run.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 1_000_000
SHARDS = 256
SHARD_WORDS = 100_000_000  # at most, about


def capped_shares(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Shares of the total size by weight, none above ``most`` times its own size.

    What a full source can't take goes to the others by weight.
    """
    shares = [0.0] * len(sizes)
    left, free = float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        if not full:
            for i in free:
                shares[i] = unit * weights[i]
            break
        for i in full:
            shares[i] = most * sizes[i]
            left -= shares[i]
        free -= full
    return shares


def sainte_lague(weights: Sequence[float], seats: int, caps: Sequence[int]) -> list[int]:
    """``seats`` given one by one to the highest ``weight / (2 * own + 1)`` below its cap.

    Starts from the seats that a slightly too high divisor gives, which the
    one-by-one method would have given too, so only about one seat per weight is
    left to hand out. Ties go to the earlier weight.
    """
    total, spare = sum(weights), seats - len(weights) / 2
    own = [0] * len(weights)
    if total > 0 and spare > 0:
        own = [min(cap, int(w * spare / total + 0.5)) for w, cap in zip(weights, caps)]
    queue = [(-w / (2 * n + 1), i) for i, (w, n) in enumerate(zip(weights, own)) if w > 0]
    heapq.heapify(queue)
    left = seats - sum(own)
    while left > 0 and queue:
        _, i = heapq.heappop(queue)
        if own[i] < caps[i]:
            own[i] += 1
            left -= 1
            heapq.heappush(queue, (-weights[i] / (2 * own[i] + 1), i))
    return own


def mix(docs: DataFrame, *, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 42,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
        ) -> DataFrame:
    """How many words of every document the mix takes.

    Sources in order of their name, null last, get ``weights`` in turn. Together
    they are to hold as many words as ``docs``; no source is taken more than
    ``most`` times. Returns the id, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` of the source, ``taken`` (repeats counted),
    ``copies`` (how often the whole text is taken) and the further run of
    ``part_words`` words from word ``part_start``. The same rows always give the
    same mix. Rows with repeated ids are taken each; no rows give no rows.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size"))
    fine = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2**40))
    totals = sorted(((r["source"], r["n"]) for r in sized.groupBy("source").agg(
        F.sum("size").alias("n")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [n for _, n in totals]
    total = sum(sizes)
    targets = capped_shares(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    block = max(1, total // BLOCKS)
    pieces = max(SHARDS, total // SHARD_WORDS)
    per_source = [(source, n, target, max(1, -(-n * pieces // max(total, 1))))
                  for (source, n), target in zip(totals, targets)]
    kind = sized.schema["source"].dataType.simpleString()
    named = spark.createDataFrame(
        per_source, f"source {kind}, source_size long, target double, shards long")
    dealt = sized.join(F.broadcast(named), sized["source"].eqNullSafe(named["source"])).select(
        "id", sized["source"], "size", "source_size", "target", fine.alias("order"),
        (fine % F.col("shards")).alias("shard"))
    held = {(r["source"], r["shard"]): r["n"] for r in dealt.groupBy("source", "shard").agg(
        F.sum("size").alias("n")).collect()}

    blocks = {k: -(-n // block) for k, n in held.items()}
    shards = {source: sorted(k for k in held if k[0] == source) for source, *_ in per_source}
    room = [most * sum(blocks[k] for k in shards[source]) for source, *_ in per_source]
    quotas = []
    for (source, *_), quota in zip(per_source,
                                   sainte_lague(targets, round(total / block), room)):
        keys = shards[source]
        own = sainte_lague([held[k] for k in keys], quota, [most * blocks[k] for k in keys])
        quotas += [(*k, blocks[k], n) for k, n in zip(keys, own)]
    quota = spark.createDataFrame(quotas, f"source {kind}, shard long, blocks long, quota long")

    line = Window.partitionBy("source", "shard").orderBy("order", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lined = dealt.withColumn("end", F.sum("size").over(line))
    placed = lined.join(F.broadcast(quota), lined["source"].eqNullSafe(quota["source"])
                        & (lined["shard"] == quota["shard"])).select(
        "id", "size", "source_size", "target", "end", lined["shard"], "blocks", "quota")
    whole = F.when(F.col("blocks") > 0, F.floor(F.col("quota") / F.col("blocks"))).otherwise(0)
    run = F.col("quota") - whole * F.col("blocks")
    first = F.pmod(F.xxhash64("source_size", "shard", F.lit(seed)), F.col("blocks") - run + 1)
    begin = F.greatest(F.col("end") - F.col("size"), first * block)
    finish = F.least(F.col("end"), (first + run) * block)
    part = F.greatest(finish - begin, F.lit(0))
    return placed.select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        (whole * F.col("size") + part).alias("taken"), whole.cast("long").alias("copies"),
        F.when(part > 0, begin - (F.col("end") - F.col("size"))).otherwise(0).alias("part_start"),
        part.alias("part_words"))


def mixed_documents(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    **options) -> DataFrame:
    """The mix as documents: rows of ``docs``, repeated as often as they are taken.

    A document taken in part has only those words, with the white space after them.
    Rows that share an id also share what one of them was given; null is an id like any other.
    """
    plan = mix(docs, id_column=id_column, text_column=text_column, **options).where("taken > 0")
    chosen = plan.groupBy(F.col(id_column).alias("_id")).agg(
        F.max_by(F.struct("copies", "part_start", "part_words", "size"), "taken").alias("_p"))
    words = F.regexp_extract_all(F.col(text_column), F.lit(f"({WORD}[\\x20\\x09-\\x0D]*)"), 1)
    part = F.array_join(F.slice(words, F.col("_p.part_start").cast("int") + 1,
                                F.col("_p.part_words").cast("int")), "")
    partly = F.col("_p.part_words").between(1, F.col("_p.size") - 1)
    times = F.col("_p.copies") + (F.col("_p.part_words") == F.col("_p.size")).cast("long")
    texts = F.concat(F.array_repeat(F.col(text_column), times.cast("int")),
                     F.when(partly, F.array(part)).otherwise(F.array().cast("array<string>")))
    taken = docs.join(chosen, docs[id_column].eqNullSafe(chosen["_id"])).withColumn("_text", F.explode(texts))
    return taken.select(*[F.col("_text").alias(c) if c == text_column else docs[c]
                          for c in docs.columns])
