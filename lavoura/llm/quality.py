"""Text quality by a Kneser-Ney language model of trusted text.

The model predicts one word after another: first its class from the class of the word
before, then the word within its class. The commonest words of a language are classes
by themselves, and all others are classed by their last letter or mark, so that the
order of words counts while the table of class pairs stays small. Within a class the
counts of all words of trusted text decide, a table that grows with the corpus. What
discounting takes from them goes to a spelling model, an interpolated modified
Kneser-Ney model of order four over classes of bytes: letters by themselves, capitals,
digits, white space and kinds of marks together. There is one model for each language.

Spark counts words, class pairs and byte n-grams, summed within each task before they
are shuffled. Class pairs and spelling are bounded by their few classes, and the number
of words above a given share of a text is bounded too, so these are read where the
documents lie. All other words of a document are joined to the sharded word counts and
summed for each document. A document is kept when its perplexity is within what trusted
text of its language shows, up to a quantile.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavoura.lineage import stored
from lavoura.llm.worker_memory import keep, release
from lavoura.shipping import ship_package

ORDER = 4
# Trusted ids up to this number are sent to every task; more are joined by a shuffle.
SENT_IDS = 2_000_000
# Words above one in this many of a language's words, of which there can't be more than
# this many, are sent to every task; the others are joined by a shuffle.
FREQUENT = 2_000_000
WHITE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def byte_classes() -> np.ndarray:
    """The class of each byte: a to z are 0 to 25, the others share the classes above."""
    of = np.full(256, 26)  # control characters
    for k, chars in enumerate((b" ", b"\n\r\t", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".",
                               b",", b"'-:;!?()\"", b"#$%&*+/<=>@[\\]^_`{|}~"), 27):
        of[list(chars)] = k
    of[ord("a"):ord("z") + 1] = np.arange(26)
    of[0x80:0xC0] = 35 + np.arange(64) % 8  # what follows the first byte of an accented letter
    of[0xC0:0xC4] = 43
    of[0xC4:] = 44
    return of.astype(np.int32)


CLASSES = byte_classes()
K = 45
START = b"\n" * (ORDER - 1)
# Words that are classes by themselves: the commonest, if above one in COMMON_SHARE words.
COMMON = 200
COMMON_SHARE = 5000
WORD_CLASSES = COMMON + K + 1  # the others by their last byte, and the start of a text


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram ending at every byte of all texts, as one number each, and the texts' ends."""
    c = CLASSES[np.frombuffer(START.join([b"", *texts]), dtype=np.uint8)]
    if not texts or not len(c):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    code = c[:len(c) - ORDER + 1]
    for k in range(1, ORDER):
        code = code * K + c[k:len(c) - ORDER + 1 + k]
    ends = np.cumsum([len(t) + ORDER - 1 for t in texts]) - ORDER + 1
    return code, ends


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-probabilities of all possible n-grams, indexed by their number."""
    c = np.zeros(K**ORDER, dtype=np.float32)
    c[grams] = counts
    levels = [c.reshape(-1, K)]
    for _ in range(ORDER - 1):  # shorter n-grams count what different symbols they follow
        levels.append((levels[-1].reshape(K, -1) > 0).sum(axis=0).astype(np.float32).reshape(-1, K))
    p = np.full((1, K), 1 / K, dtype=np.float32)
    for c in reversed(levels):
        less = np.array(discounts(*((c == k).sum() for k in range(1, 5))), dtype=np.float32)
        taken = less[np.minimum(c, 3).astype(np.int8)]
        total = c.sum(axis=1, keepdims=True)
        lower = np.tile(p.reshape(-1, K), (len(c) // (p.size // K), 1))
        seen = np.maximum(total, 1)
        p = np.where(total > 0, (c - taken + taken.sum(axis=1, keepdims=True) * lower) / seen, lower)
    return np.log(p).astype(np.float32).ravel()


def fit_models(trusted: DataFrame, *, text_column: str = "text", lang_column: str = "lang"
               ) -> dict[str, bytes]:
    """One model for each language of ``trusted``, from all its texts, as compressed 16-bit floats.

    Rows without a text or language are left out.
    """
    ship_package(trusted.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            lang = np.array(b.column(0).to_pylist(), dtype=object)
            texts = np.array(b.column(1).to_pylist(), dtype=object)
            for name in set(lang):
                here = texts[lang == name]
                for i in range(0, len(here), 512):
                    grams, ends = ngrams(list(here[i:i + 512]))
                    own = np.ones(len(grams), bool)
                    for k in range(ORDER - 1):  # not those that end in the gap after a text
                        own[ends[:-1] + k] = False
                    s = sums.setdefault(name, np.zeros(K**ORDER, np.int32))
                    s += np.bincount(grams[own], minlength=K**ORDER).astype(np.int32)
        for name, s in sums.items():
            seen = np.flatnonzero(s)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen)), pa.array(seen.astype(np.int32)),
                 pa.array(s[seen].astype(np.int64))], names=["lang", "gram", "n"])

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        table = kneser_ney(rows["gram"].to_numpy(), rows["n"].to_numpy())
        return pd.DataFrame({"lang": rows["lang"][:1], "model": [zlib.compress(table.astype("<f2").tobytes(), 1)]})

    texts = trusted.select(F.col(lang_column).alias("lang"),
                           F.col(text_column).cast("binary").alias("t")).dropna()
    counts = texts.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    models = counts.groupBy("lang").applyInPandas(build, "lang string, model binary").collect()
    return {r["lang"]: bytes(r["model"]) for r in sorted(models)}


def discounts(n1: float, n2: float, n3: float, n4: float) -> list[float]:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and 3 or more."""
    n = [max(1.0, float(k)) for k in (n1, n2, n3, n4)]
    y = n[0] / (n[0] + 2 * n[1])
    return [0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))]


def word_keys(texts: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word of all texts, in order."""
    words = b"\n".join(texts).split()
    return pd.util.hash_array(np.array(words, dtype=object)).view(np.int64)


def count_words(trusted: DataFrame, *, text_column: str = "text", lang_column: str = "lang"
                ) -> DataFrame:
    """How often each word occurs in all texts of each language: ``lang``, ``word``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, b.num_rows, 512):
                part = b.slice(i, 512).to_pandas()
                for name, texts in part.groupby("lang")["t"]:
                    words, n = np.unique(word_keys(list(texts)), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(n), pa.string()), pa.array(words), pa.array(n)],
                        names=["lang", "word", "n"])

    texts = trusted.select(F.col(lang_column).alias("lang"),
                           F.col(text_column).cast("binary").alias("t")).dropna()
    return texts.mapInArrow(count, "lang string, word long, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n"))


def class_pairs(texts: list[bytes], keys: np.ndarray, common: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """The text of every word, and its class with that of the word before it as one number.

    ``keys`` are the words' hashes, and ``common``, sorted, those of a language's commonest words.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    white = WHITE[data]
    last = np.flatnonzero(~white[:-1] & white[1:])
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]) - 1, last)
    of = COMMON + CLASSES[data[last]].astype(np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
        of = np.where(common[at] == keys, at, of)
    before = np.concatenate([[WORD_CLASSES - 1], of[:-1]])[:len(of)]
    before[np.flatnonzero(np.diff(text, prepend=-1))] = WORD_CLASSES - 1
    return text, before * WORD_CLASSES + of


class WordOrder:
    """What the class of the word before tells about a word's class, in one language."""

    def __init__(self, common: np.ndarray, pairs: np.ndarray):
        table = pairs.reshape(WORD_CLASSES, WORD_CLASSES)
        self.common, self.pairs = common, pairs
        self.less = np.array(discounts(*((pairs == k).sum() for k in (1, 2, 3, 4))))
        self.after = table.sum(axis=1)
        self.taken = self.less[np.minimum(table, 3)].sum(axis=1)
        self.share = np.maximum(table.sum(axis=0), 1) / max(1, pairs.sum())

    def gain(self, text: np.ndarray, pair: np.ndarray, own: np.ndarray) -> np.ndarray:
        """How much likelier, as a logarithm, each word is after the one before it than anywhere.

        The counts of a text for which ``own`` is true leave out that text.
        """
        before = pair // WORD_CLASSES
        n, total = self.pairs[pair], self.after[before]
        counted = own[text]
        for counts, of, size in ((n, pair, WORD_CLASSES**2), (total, before, WORD_CLASSES)):
            _, group, inside = np.unique(text[counted] * size + of[counted], return_inverse=True,
                                         return_counts=True)
            counts[counted] -= inside[group]
        seen = (n - self.less[np.minimum(n, 3)]) / self.share[pair % WORD_CLASSES]
        rest = np.minimum(self.taken[before], total)
        return np.where(total > 0, np.log(np.where(total > 0, seen + rest, 1) / np.maximum(total, 1)), 0)


def word_orders(trusted: DataFrame, common: dict[str, np.ndarray]) -> dict[str, WordOrder]:
    """The word order of each language of ``trusted`` (``lang``, ``t``), from all its texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            for i in range(0, b.num_rows, 512):
                for name, texts in b.slice(i, 512).to_pandas().groupby("lang")["t"]:
                    _, pair = class_pairs(list(texts), word_keys(list(texts)), common[name])
                    s = sums.setdefault(name, np.zeros(WORD_CLASSES**2, np.int64))
                    s += np.bincount(pair, minlength=WORD_CLASSES**2)
        for name, s in sums.items():
            seen = np.flatnonzero(s)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen),
                                              pa.array(s[seen])], names=["lang", "pair", "n"])

    pairs = {name: np.zeros(WORD_CLASSES**2, np.int64) for name in common}
    counts = trusted.select("lang", "t").mapInArrow(count, "lang string, pair long, n long").groupBy(
        "lang", "pair").agg(F.sum("n").alias("n"))
    for name, rows in counts.toPandas().groupby("lang"):  # at most WORD_CLASSES ** 2 a language
        pairs[name][rows["pair"]] = rows["n"]
    return {name: WordOrder(common[name], n) for name, n in pairs.items()}


@dataclass
class WordLevel:
    """A language's discounts by count, its number of words, its frequent words, sorted, and
    the hashes of its commonest."""

    less: np.ndarray
    total: int
    words: np.ndarray
    counts: np.ndarray
    common: np.ndarray

    @property
    def rest(self) -> float:
        """The logarithm of what discounting leaves to the spelling model."""
        return float(np.log(self.less[4] / self.total))

    def gain(self, n: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """What counts add to the log-probabilities of words that the spelling model gives."""
        share = (n - self.less[np.minimum(n, 3)]) / self.less[4]
        return np.where(n > 0, np.logaddexp(0, np.log(np.where(n > 0, share, 1)) - spelled), 0)


def word_levels(counts: DataFrame, frequent: int) -> dict[str, WordLevel]:
    """The word level of each language, from its table of word counts."""
    levels = {}
    sums = counts.groupBy("lang").agg(
        F.sum("n").alias("total"), F.count("*").alias("words"),
        *[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).collect()
    for r in sums:
        less = discounts(r["n1"], r["n2"], r["n3"], r["n4"])
        taken = less[1] * r["n1"] + less[2] * r["n2"] + less[3] * (r["words"] - r["n1"] - r["n2"])
        top = counts.where((F.col("lang") == r["lang"]) & (
            F.col("n") * max(frequent, COMMON_SHARE) > r["total"]))
        top = top.select("word", "n").toArrow().sort_by("word")
        words, n = top["word"].to_numpy(), top["n"].to_numpy()
        common = np.lexsort((words, -n))[:COMMON]
        common = np.sort(words[common[n[common] * COMMON_SHARE > r["total"]]])
        sent = n * frequent > r["total"]
        levels[r["lang"]] = WordLevel(np.array([*less, taken]), r["total"], words[sent], n[sent], common)
    return levels


def tables(models: tuple[tuple[str, bytes], ...]) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(zlib.decompress(m), "<f2") for name, m in models}


def read_texts(texts: list[bytes], own: np.ndarray, table: np.ndarray, level: WordLevel,
               order: WordOrder) -> tuple[np.ndarray, pd.DataFrame]:
    """Log-probabilities of texts, but for what the counts of rarer words add to them.

    Those words follow: the ``text`` they are in, the ``word``, its log-probability
    as ``spelled``, and how many of its counts are the text's ``own``. A text for which
    ``own`` is true is among those counted, and is measured without itself.
    """
    grams, ends = ngrams([*texts, b""])
    ends = ends[:-1]
    starts = np.concatenate([[0], ends[:-1] + ORDER - 1])[:len(ends)]
    upto = np.concatenate([[0], np.cumsum(table[grams], dtype=np.float64)])
    white = WHITE[np.frombuffer(START.join([b"", *texts, b""]), dtype=np.uint8)]
    first = np.flatnonzero(white[:-1] & ~white[1:]) + 2 - ORDER
    after = np.flatnonzero(~white[:-1] & white[1:]) + 2 - ORDER
    words = pd.DataFrame({"text": np.searchsorted(ends, first, side="right"),
                          "word": word_keys(texts), "spelled": upto[after + 1] - upto[first]})
    words["own"] = 0
    counted = words[own[words["text"]]]
    words.loc[counted.index, "own"] = counted.groupby(["text", "word"])["own"].transform("size")
    at = np.searchsorted(level.words, words["word"])
    known = np.zeros(len(words), dtype=bool)
    inside = at < len(level.words)
    known[inside] = level.words[at[inside]] == words["word"].to_numpy()[inside]
    add = level.rest + order.gain(*class_pairs(texts, words["word"].to_numpy(), order.common), own)
    add[known] += level.gain(level.counts[at[known]] - words["own"].to_numpy()[known],
                             words["spelled"].to_numpy()[known])
    whole = upto[ends + 1] - upto[starts]  # with the line end after each text
    return whole + np.bincount(words["text"], add, len(texts)), words[~known]


def perplexities(docs: DataFrame, models: dict[str, bytes], counts: DataFrame, *,
                 frequent: int = FREQUENT) -> DataFrame:
    """The ``model`` that read each text and the ``perplexity`` per byte, for each ``row``.

    ``docs`` has the columns ``row`` (a hash of the row), ``lang``, ``t`` (UTF-8 text) and
    ``own`` (whether the text is among the counted ones). A text whose language has no
    model is read with the spelling that fits best.
    """
    levels = word_levels(counts, frequent)
    orders = word_orders(docs.where("own and length(t) > 0"),
                         {name: v.common for name, v in levels.items()})
    sent = docs.sparkSession.sparkContext.broadcast((tuple(models.items()), levels, orders))
    small = {name: replace(v, words=v.words[:0], counts=v.counts[:0]) for name, v in levels.items()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, levels, orders = keep(tables, sent.value[0]), *sent.value[1:]
        for b in batches:
            for i in range(0, b.num_rows, 256):
                part = b.slice(i, 256).to_pandas()
                part["t"] = [t or b"" for t in part["t"]]
                lost = ~part["lang"].isin(list(known))
                if lost.any():
                    grams, ends = ngrams(list(part["t"][lost]))
                    starts = np.concatenate([[0], ends[:-1] + ORDER - 1])
                    fits = [np.concatenate([[0], np.cumsum(v[grams], dtype=np.float64)])
                            for v in known.values()]
                    best = np.argmax([u[ends] - u[starts] for u in fits], axis=0)
                    part.loc[lost, "lang"] = np.array(list(known), dtype=object)[best]
                for name, rows in part.groupby("lang"):
                    texts, row = list(rows["t"]), rows["row"].to_numpy()
                    whole, rarer = read_texts(texts, rows["own"].to_numpy(dtype=bool), known[name],
                                              levels[name], orders[name])
                    n = len(texts) + len(rarer)
                    size = pa.array([len(t) for t in texts] + [None] * len(rarer), pa.int64())
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate([row, row[rarer["text"]]])),
                        pa.array([name] * n, pa.string()), size,
                        pa.array(np.concatenate([row, rarer["word"]]).astype(np.int64)),
                        pa.array(np.concatenate([whole, rarer["spelled"]])),
                        pa.array(np.concatenate([np.zeros(len(row)), rarer["own"]]).astype(np.int64)),
                    ], names=["row", "lang", "size", "word", "logp", "own"])

    @F.pandas_udf("double")
    def gain(lang: pd.Series, n: pd.Series, spelled: pd.Series) -> pd.Series:
        added = np.zeros(len(n))
        for name, at in lang.groupby(lang).indices.items():
            added[at] = small[name].gain(n.to_numpy()[at], spelled.to_numpy()[at])
        return pd.Series(added)

    # Each text has one row with its size, and one without for each of its rarer words.
    parts = docs.select("row", "lang", "t", "own").mapInArrow(
        read, "row long, lang string, size long, word long, logp double, own long")
    met = parts.join(counts, ["lang", "word"], "left")
    added = gain("lang", F.coalesce(F.col("n"), F.col("own")) - F.col("own"), "logp")
    sums = met.select("row", "lang", "size", "logp", added.alias("added")).groupBy("row", "lang").agg(
        F.sum(F.when(F.col("size").isNotNull(), F.col("logp")).otherwise(F.col("added"))).alias("logp"),
        F.sum("size").alias("size"))
    return sums.select("row", F.when(F.col("size") > 0, F.col("lang")).alias("model"), F.when(
        F.col("size") > 0, F.round(F.exp(-F.col("logp") / F.col("size")), 6)).alias("perplexity"))


def marked_rows(docs: DataFrame, trusted: DataFrame, *, id_column: str, text_column: str,
                lang_column: str) -> DataFrame:
    """Each row's hash, language and text, and whether its id is in the table ``trusted``.

    A few million ids go to every task, so that no text is moved; more are joined
    by a shuffle.
    """
    ids = trusted.select(F.col(trusted.columns[0]).alias("id")).dropna().distinct().withColumn(
        "own", F.lit(True))
    few = ids.limit(SENT_IDS + 1).count() <= SENT_IDS
    rows = docs.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"),
                       F.col(text_column).cast("binary").alias("t"),
                       F.xxhash64(id_column, lang_column, text_column).alias("row"))
    # Only texts of a known language are counted.
    return rows.join(F.broadcast(ids) if few else ids, "id", "left").withColumn(
        "own", F.col("own").isNotNull() & F.col("lang").isNotNull())


def with_quality(docs: DataFrame, trusted: DataFrame, *, quantile: float = 0.998,
                 id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                 prefix: str = "", frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with the ``model`` that read each text, its ``perplexity`` per byte, the
    ``most`` that the model's language allows, and ``keep``.

    ``trusted`` holds ids of trusted texts. Each of them is measured without its own
    words, so that its perplexity is like that of a new text. The limit of a language
    is the ``quantile`` of its trusted texts' perplexities. Texts in a language without
    trusted text are read by the model that fits best. Null and empty texts have no
    perplexity and are not kept. Without any trusted text nothing is measured, and
    every text but those is kept.
    """
    rows = marked_rows(docs, trusted, id_column=id_column, text_column=text_column,
                       lang_column=lang_column)
    source = rows.where(F.col("own") & (F.length("t") > 0))
    models = fit_models(source, text_column="t")
    if not models:
        none = F.lit(None)
        return docs.withColumns({
            f"{prefix}model": none.cast("string"), f"{prefix}perplexity": none.cast("double"),
            f"{prefix}most": none.cast("double"),
            f"{prefix}keep": F.coalesce(F.length(text_column) > 0, F.lit(False))})
    counts = stored(count_words(source, text_column="t"), "word-counts")
    found = stored(perplexities(rows, models, counts, frequent=frequent), "perplexities")
    limits = source.select("row").distinct().join(found, "row").groupBy("model").agg(
        F.percentile_approx("perplexity", quantile, 100_000).alias("_most"))
    judged = found.join(F.broadcast(limits), "model", "left").select(
        F.col("row").alias("_row"), F.struct("model", "perplexity", "_most").alias("_q"))
    row = F.xxhash64(id_column, lang_column, text_column)
    return docs.withColumn("_row", row).join(judged, "_row", "left").withColumns({
        f"{prefix}model": F.col("_q.model"), f"{prefix}perplexity": F.col("_q.perplexity"),
        f"{prefix}most": F.col("_q._most"),
        f"{prefix}keep": F.coalesce(F.col("_q.perplexity") <= F.col("_q._most"), F.lit(False)),
    }).drop("_row", "_q")
