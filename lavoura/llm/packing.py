"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents are cut only when longer than a sequence. What is left to decide
depends on the lengths alone, so the number of pieces of every length, a table
bounded by the sequence length, is all the planner sees. It solves the
configuration linear program, in which a configuration is a multiset of lengths
that fits a sequence: multiplicative weights put a price on every length, a
knapsack over the capacity finds the configuration worth most at those prices,
and the lengths it covers become cheaper. The average of the configurations is
a near-optimal fractional packing; it is rounded down, and what that leaves
over is placed best fit. Pieces then look up their place by their rank among
the pieces of their length.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lavoura.lineage import stored
from lavoura.llm.batches import by_bytes
from lavoura.llm.worker_memory import keep
from lavoura.shipping import ship_package

# Words whose ids a worker keeps: the first ones it meets, most frequent words among them.
# Longer runs of characters, such as whole paragraphs without spaces, are never kept.
KEPT, KEPT_LENGTH = 200_000, 40
# Pieces of one length and bucket that one task ranks, about.
RANKED_TOGETHER = 50_000


class WordTokenizer(dict):
    """Token ids of texts under a vocabulary that drops white space.

    Maps words to their little-endian 32-bit ids, encoded when first asked for.
    """

    def __init__(self, definition: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,;:!?")
        if core != word and core.lower().isalpha():  # letters and marks never share a token
            found = self[core] + self[word[len(core):]]
        else:
            plain = word.lower() if word.isascii() else self.tokenizer.normalizer.normalize_str(word)
            if plain.isalpha():
                if not plain.isascii():
                    plain = self.as_bytes.pre_tokenize_str(plain)[0][0]
                ids = [t.id for t in self.tokenizer.model.tokenize(plain)]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < KEPT and len(word) <= KEPT_LENGTH:
            self[word] = found
        return found

    def ids(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def word_tokenizer(definition: bytes) -> WordTokenizer:
    return keep(WordTokenizer, definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, *, capacity: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False
                 ) -> DataFrame:
    """Every document's ids, ended by ``end_id`` and cut to at most ``capacity`` each.

    Returns ``id``, ``piece`` (from 0), ``start``, ``length``, the CRC-32 of the
    piece's ids and, if asked for, the ``ids`` as little-endian 32-bit integers. A null
    text counts as empty, so it is one piece of length 1.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, "rb") as fh:
        definition = fh.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for b in by_bytes(batches, 1):
            row, start, length, crc, parts = [], [], [], [], []
            for i, text in enumerate(b.column(1).to_pylist()):
                ids = tokenizer.ids(text) + end
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at:at + 4 * capacity]
                    row.append(i)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        parts.append(part)
            first = pa.array(start, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(row, pa.int64())),
                 pa.array([s // capacity for s in start], pa.int32()), first,
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                 *([pa.array(parts, pa.binary())] if with_ids else [])],
                names=["id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long"
             + ", ids binary" * with_ids)


def most_valuable(prices: np.ndarray, capacity: int) -> tuple[float, Counter]:
    """The multiset of lengths within ``capacity`` worth most; ``prices[n]`` is that of length n."""
    lengths = np.flatnonzero(prices)
    worth = prices[lengths]
    best = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, dtype=np.int64)
    upto = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if upto[room]:
            fits = lengths[:upto[room]]
            value = best[room - fits] + worth[:upto[room]]
            k = int(value.argmax())
            if value[k] > best[room] + 1e-15:
                best[room], taken[room] = value[k], fits[k]
    chosen: Counter = Counter()
    room = capacity
    while room > 0:
        if taken[room]:
            chosen[int(taken[room])] += 1
            room -= int(taken[room])
        else:
            room -= 1
    return best[capacity], chosen


def fractional_packing(counts: dict[int, int], capacity: int, rounds: int) -> dict[tuple, float]:
    """A near-optimal solution of the configuration program, as sequences per configuration."""
    lengths = np.array(sorted(counts))
    need = np.array([counts[n] for n in lengths], dtype=float)
    covered = np.zeros(len(lengths))
    at = {int(n): i for i, n in enumerate(lengths)}
    used: dict[tuple, float] = defaultdict(float)
    log_weight = np.log(need * lengths)  # at first a length is priced by the room it takes
    for _ in range(rounds):
        # Covering everything once needs sum(need * price) <= best value per sequence.
        weight = np.exp(log_weight - log_weight.max())
        prices = np.zeros(capacity + 1)
        prices[lengths] = weight / need
        _, chosen = most_valuable(prices, capacity)
        gain = np.zeros(len(lengths))
        for n, k in chosen.items():
            gain[at[n]] = k / need[at[n]]
        step = 1 / gain.max()  # as many sequences as its scarcest length allows
        covered += gain * step
        log_weight -= 0.5 * gain * step
        used[tuple(sorted(chosen.items(), reverse=True))] += step
    return {c: x / max(1.0, covered.max()) for c, x in used.items()}


def best_fit(left: Counter, capacity: int) -> Counter:
    """Sequences for the remaining pieces: longest first, each where it leaves least room.

    Works on counts: equal open sequences are filled together.
    """
    open_: dict[int, Counter] = defaultdict(Counter)  # room left -> configurations
    for n in sorted(left, reverse=True):
        todo = left[n]
        for room in sorted(r for r in open_ if r >= n):
            for config in list(open_[room]):
                each = room // n
                have = open_[room][config]
                full, rest = min(have, todo // each), 0
                if full < have:
                    rest = todo - full * each
                for many, k in ((full, each), (1, rest)):
                    if many and 0 < k <= each and todo >= many * k:
                        open_[room][config] -= many
                        open_[room - k * n][(*config, (n, k))] += many
                        todo -= many * k
                if not open_[room][config]:
                    del open_[room][config]
                if not todo:
                    break
            if not todo:
                break
        each = capacity // n
        if todo // each:
            open_[capacity - each * n][((n, each),)] += todo // each
        if todo % each:
            open_[capacity - todo % each * n][((n, todo % each),)] += 1
    total: Counter = Counter()
    for configs in open_.values():
        total.update({c: k for c, k in configs.items() if k})
    return total


def plan_sequences(counts: dict[int, int], capacity: int, rounds: int = 300) -> list[tuple]:
    """Configurations with their number of sequences, covering every piece exactly once."""
    if not counts:
        return []
    whole = {c: int(x) for c, x in fractional_packing(counts, capacity, rounds).items()}
    left, plan = Counter(counts), []
    for config, times in sorted(whole.items(), key=lambda x: -x[1]):
        times = min([times, *(left[n] // k for n, k in config)])
        if times:
            plan.append((config, times))
            for n, k in config:
                left[n] -= k * times
    plan += best_fit(Counter({n: k for n, k in left.items() if k}), capacity).items()
    return plan


class Places:
    """Where the r-th piece of every length goes."""

    def __init__(self, plan: list[tuple]):
        runs = defaultdict(list)
        taken: Counter = Counter()
        first = 0
        for config, times in plan:
            offset = 0
            for n, k in config:
                runs[n].append((taken[n], first, k, offset))
                taken[n] += k * times
                offset += n * k
            first += times
        self.runs = {n: np.array(r, dtype=np.int64) for n, r in runs.items()}

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.empty_like(rank), np.empty_like(rank)
        for n in np.unique(length):
            here = length == n
            runs = self.runs[int(n)]
            start, first, k, at = runs[np.searchsorted(runs[:, 0], rank[here], side="right") - 1].T
            nth = rank[here] - start
            sequence[here] = first + nth // k
            offset[here] = at + nth % k * n
        return sequence, offset


def pack(docs: DataFrame, tokenizer_file: str, *, capacity: int = 2048, end_id: int = 0,
         rounds: int = 300, id_column: str = "doc_id", text_column: str = "text",
         with_ids: bool = False) -> DataFrame:
    """Places every document's tokens in sequences of at most ``capacity``.

    Returns the id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``, and with ``with_ids`` the piece's token ``ids``, so that sequences can be
    put together from the result. Pieces fill their sequence without gaps from 0. Null texts
    count as empty; rows with repeated ids are packed each; no rows give no rows;
    other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity=capacity, end_id=end_id,
                                 id_column=id_column, text_column=text_column,
                                 with_ids=with_ids), "pieces")
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = Places(plan_sequences(sizes, capacity, rounds))
    # Ranks within a length are taken in buckets, then moved up by the buckets before.
    buckets = 1 + max(sizes.values(), default=0) // RANKED_TOGETHER
    spread = pieces.withColumn(
        "bucket", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = spread.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy("id", "piece", "ids_crc32")
    ranked = spread.withColumn("nth", F.row_number().over(within) - 1).join(
        starts, ["length", "bucket"]).select(
        (F.col("first") + F.col("nth")).alias("rank"), *pieces.columns)

    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            where = places.find(b.column("length").to_numpy(), b.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*b.columns[1:], *map(pa.array, where)], names=names)

    kept = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in pieces.schema)
    return ranked.mapInArrow(place, f"{kept}, sequence_id long, offset long"
                             ).withColumnRenamed("id", id_column)
