"""Language identification with a small convolutional network over bytes.

Texts are read as UTF-8 bytes in windows of fixed length. Bytes become short
vectors, filters of several widths slide over them, the strongest response of
each filter in the window is kept, and a softmax over the languages follows. A
text's prediction is the mean over all its windows, weighted by the bytes they
hold. The network is trained in NumPy on windows of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavoura.llm.worker_memory import release
from lavoura.shipping import ship_package

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
DEPTH = 8  # numbers per byte
LETTER = r"\p{L}"


@dataclass
class ByteNetwork:
    """``kernel`` holds all filters at the widest width; narrower ones end in zeros."""

    languages: list[str]
    embedding: np.ndarray  # 256 x DEPTH
    kernel: np.ndarray  # widest * DEPTH x filters
    bias: np.ndarray
    out: np.ndarray  # filters x languages
    out_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """What each filter sees at each position: windows x positions x (width * DEPTH)."""
        x = self.embedding[windows].reshape(len(windows), -1)
        wide = np.lib.stride_tricks.sliding_window_view(x, max(WIDTHS) * DEPTH, axis=1)
        return np.ascontiguousarray(wide[:, ::DEPTH])

    def pooled(self, patches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, positions, width = patches.shape
        response = (patches.reshape(-1, width) @ self.kernel).reshape(n, positions, -1)
        at = response.argmax(axis=1)
        best = np.take_along_axis(response, at[:, None], axis=1)[:, 0]
        return np.maximum(best + self.bias, 0), at

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Windows x languages, in blocks that fit the processor's cache."""
        parts = [np.zeros((0, len(self.languages)), dtype=np.float32)]
        for i in range(0, len(windows), 64):
            patches = self.patches(windows[i:i + 64])
            n, positions, width = patches.shape
            best = (patches.reshape(-1, width) @ self.kernel).reshape(n, positions, -1).max(axis=1)
            parts.append(softmax(np.maximum(best + self.bias, 0) @ self.out + self.out_bias))
        return np.concatenate(parts)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each filled up with spaces, and how many each has."""
    count = np.array([-(-len(t) // WINDOW) for t in texts], dtype=np.int64)
    joined = b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, count.tolist()))
    return np.frombuffer(joined, dtype=np.uint8).reshape(-1, WINDOW), count


def train(texts: list[bytes], labels: list[str], *, epochs: int = 12, seed: int = 7
          ) -> ByteNetwork:
    """Fit the network with Adam on one window of each text. Without texts it knows no language."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels)) or [UNDETERMINED]
    x = np.frombuffer(b"".join(t[:WINDOW].ljust(WINDOW) for t in texts), np.uint8)
    x = x.reshape(-1, WINDOW)
    y = np.array([languages.index(v) for v in labels])
    filters = FILTERS * len(WIDTHS)
    used = np.repeat([np.arange(max(WIDTHS)) < w for w in WIDTHS], FILTERS, axis=0)
    used = np.repeat(used, DEPTH, axis=1).T
    net = ByteNetwork(
        languages, rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
        (rng.normal(0, 0.3, (max(WIDTHS) * DEPTH, filters)) * used).astype(np.float32),
        np.zeros(filters, np.float32),
        rng.normal(0, 0.1, (filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32))
    weights = [net.embedding, net.kernel, net.bias, net.out, net.out_bias]
    mean, square, t = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 32):
            rows = order[i:i + 32]
            patches = net.patches(x[rows])
            hidden, at = net.pooled(patches)
            slope = softmax(hidden @ net.out + net.out_bias)
            slope[np.arange(len(rows)), y[rows]] -= 1
            slope /= len(rows)
            back = slope @ net.out.T * (hidden > 0)
            # Only the winning position of each filter passes a gradient on.
            seen = patches[np.arange(len(rows))[:, None], at]  # rows x filters x width
            d_kernel = np.einsum("nfw,nf->wf", seen, back) * used
            d_seen = np.einsum("nf,wf->nfw", back, net.kernel).reshape(-1, DEPTH)
            read = x[rows][np.arange(len(rows))[:, None, None],
                           at[:, :, None] + np.arange(max(WIDTHS))]
            d_embedding = np.zeros_like(net.embedding)
            np.add.at(d_embedding, read.ravel(), d_seen)
            t += 1
            for w, g, m, v in zip(weights, (d_embedding, d_kernel, back.sum(0), hidden.T @ slope,
                                            slope.sum(0)), mean, square):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return net


def held_out(id_column: str):
    """Whether a row is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def fit_languages(docs: DataFrame, *, per_language: int = 2000, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "lang") -> ByteNetwork:
    """Train on about ``per_language`` labelled texts of each language, one window of each.

    ``per_language`` is the sample's bound: rows are drawn by a hash of their id, at
    a rate that follows from each language's count, and their windows start at a
    place that the hash sets too. Held-out rows, rows without a label and texts
    without letters take no part.
    """
    rows = docs.select(F.col(id_column).cast("string").alias("id"), held_out(id_column).alias("out"),
                       F.col(text_column).alias("text"), F.col(label_column).alias("lang")).where(
        "not out and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    rates = F.create_map(*[F.lit(v) for lang, n in counts.items()
                           for v in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003))
    start = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length("text") - WINDOW // 2, F.lit(1)))
    sample = rows.where(draw < rates[F.col("lang")] * 1_000_003).where(F.col("text").rlike(LETTER))
    drawn = sorted((r["id"], bytes(r["part"]), r["lang"]) for r in sample.select(
        "id", "lang", F.substring("text", start.cast("int") + 1, F.lit(WINDOW)).cast("binary")
        .alias("part")).collect())
    return train([p for _, p, _ in drawn], [v for _, _, v in drawn])


def language_of(network: ByteNetwork):
    """A column function from UTF-8 text to its most likely ``lang`` and ``score``."""

    @F.pandas_udf("lang string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        release()
        texts = [t or b"" for t in text]
        names, scores = [], []
        for i in range(0, len(texts), 256):
            part = texts[i:i + 256]
            windows, count = windows_of(part)
            p = network.probabilities(windows)
            filled = np.full(len(windows), float(WINDOW))
            filled[np.cumsum(count)[count > 0] - 1] = [(len(t) - 1) % WINDOW + 1 for t in part if t]
            total = np.zeros((len(part), p.shape[1]))
            np.add.at(total, np.repeat(np.arange(len(part)), count), p * filled[:, None])
            total /= np.maximum([len(t) for t in part], 1)[:, None]
            best = total.argmax(axis=1)
            names += [network.languages[k] for k in best]
            scores += total[np.arange(len(part)), best].clip(0, 1).tolist()
        return pd.DataFrame({"lang": names, "score": scores})

    return predict.asNondeterministic()  # so that filters on the result don't run it twice


def with_language(docs: DataFrame, network: ByteNetwork, *, text_column: str = "text",
                  lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """``docs`` with the language of every whole text and the network's confidence in it.

    A text that is null or has no letter gets ``und`` with score 0. No other column
    is looked at.
    """
    ship_package(docs.sparkSession)
    letters = F.coalesce(F.col(text_column).rlike(LETTER), F.lit(False))
    letters = letters & (F.col("_found.lang") != UNDETERMINED)
    found = docs.withColumn("_found", language_of(network)(F.col(text_column).cast("binary")))
    return found.withColumns({
        lang_name: F.when(letters, F.col("_found.lang")).otherwise(UNDETERMINED),
        score_name: F.when(letters, F.col("_found.score")).otherwise(0.0)}).drop("_found")
