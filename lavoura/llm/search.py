"""Exact top-k search by BM25 over an inverted index with block-max pruning.

Documents are indexed where they lie, in shards of about as many bytes. A shard's postings are
cut into blocks of neighbouring documents, and every term knows the largest score it
can add in each block. A query adds these up to an upper bound per block, reads the
most promising blocks first, and skips every block whose bound is below the k-th best
score so far. Documents with the same most frequent word lie together, which makes
the bounds tighter. Queries go through a shard together: frequent terms, which hold most
of the postings to read, are kept as a matrix for each block, so that one product adds
them up for every query that reads the block. What may be among the best is then scored
in double precision from its own postings. Document counts of terms and the mean length are those of the
whole corpus, so scores of all shards compare and their best are merged exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lavoura.lineage import stored
from lavoura.llm.batches import by_bytes
from lavoura.session import fresh_folder
from lavoura.shipping import ship_package

K1, B = 1.2, 0.75
BLOCK = 64  # documents
SHARD_BYTES = 12_000_000  # of text; a longer text is a shard of its own
QUERIES = 5000  # sent to all shards together
FREQUENT = 1 / 32  # of a shard's documents have a term that is kept as a matrix column
MOST_CELLS = 8_000_000  # of a shard's matrices
MOST_SCORES = 400_000  # of documents times queries at once
ARRAYS = {"ids": np.int64, "lengths": np.int64, "terms": np.int64, "starts": np.int64,
          "docs": np.int32, "counts": np.int32}
INDEX = "n long, words long, " + ", ".join(f"{name} binary" for name in ARRAYS)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs without ASCII white space, with A-Z in lower case."""
    return (text or b"").lower().split()


def term_hash(word: bytes) -> int:
    h = xxhash.xxh64_intdigest(word)
    return h - 2**64 if h >> 63 else h


def index_shard(ids: list[int], texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """Postings by term and document, with documents ordered by their most frequent word."""
    vocabulary: dict[bytes, int] = {}
    numbers = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(t)], np.int32)
               for t in texts]
    main = np.array([np.bincount(x).argmax() if len(x) else -1 for x in numbers])
    lengths = np.array([len(x) for x in numbers], np.int64)
    order = np.lexsort((lengths, main))
    code = np.concatenate([np.zeros(0, np.int32), *(numbers[i] for i in order)]).astype(np.int64)
    del numbers
    code *= len(ids)
    code += np.repeat(np.arange(len(order), dtype=np.int32), lengths[order])
    code.sort()
    first = np.flatnonzero(np.diff(code, prepend=-1))
    counts = np.diff(first, append=len(code)).astype(np.int32)
    code = code[first]
    hashes = np.array([term_hash(w) for w in vocabulary], np.int64)
    by_hash = np.argsort(hashes)
    rank = np.empty(len(hashes), np.int64)
    rank[by_hash] = np.arange(len(hashes))
    term = rank[code // len(ids)] if len(code) else code
    again = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[again], np.arange(len(hashes) + 1))
    return {"ids": np.array(ids, np.int64)[order], "lengths": lengths[order],
            "terms": hashes[by_hash], "starts": starts, "docs": (code % len(ids))[again],
            "counts": counts[again]}


class Shard:
    """A shard's index with each posting's score before the term's weight."""

    def __init__(self, arrays: dict[str, np.ndarray], mean_length: float):
        self.ids, self.terms, self.starts = arrays["ids"], arrays["terms"], arrays["starts"]
        n = arrays["counts"]
        self.docs = arrays["docs"].astype(np.int64)  # as positions, or each search converts them
        # In place, since a shard has millions of postings.
        self.gain = (K1 * (1 - B + B * arrays["lengths"] / mean_length))[self.docs]
        self.gain += n
        np.divide(n, self.gain, out=self.gain)
        self.gain *= K1 + 1
        self.blocks = -(-len(self.ids) // BLOCK)
        self.blocks_read = 0  # by all queries so far
        # Postings by document, each document's in the order of its terms.
        found_in = np.diff(self.starts)
        by_doc = np.argsort(arrays["docs"], kind="stable")
        self.doc_starts = np.searchsorted(arrays["docs"][by_doc], np.arange(len(self.ids) + 1))
        self.doc_terms = np.repeat(np.arange(len(found_in), dtype=np.int32), found_in)[by_doc]
        self.doc_gain = self.gain[by_doc]
        del by_doc
        frequent = np.flatnonzero(found_in >= max(2, FREQUENT * len(self.ids)))
        room = MOST_CELLS // max(1, self.blocks * BLOCK)
        frequent = frequent[np.argsort(-found_in[frequent], kind="stable")[:room]]
        self.column = np.full(len(self.terms), -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        self.matrices = np.zeros((self.blocks, len(frequent), BLOCK), np.float32)
        for column, term in enumerate(frequent):
            postings = slice(self.starts[term], self.starts[term + 1])
            block, place = np.divmod(self.docs[postings], BLOCK)
            self.matrices[block, column, place] = self.gain[postings]
        self.most = self.matrices.max(axis=2).T  # what a frequent term can add in each block
        self.weights = np.zeros(len(self.terms))  # of the query that is being scored exactly

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int, least: float = 0.0
            ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of at least the ``k`` best documents that share a term.

        Documents that score below ``least`` may be left out.
        """
        found = list(self.top_of_each([(terms, weights)], k, np.array([least])))
        return found[0][1:] if found else (self.ids[:0], np.zeros(0))

    def top_of_each(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, least: np.ndarray
                    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``top`` for many queries of terms and weights: number, ids and scores of each with any."""
        at_once = max(1, MOST_SCORES // max(1, self.blocks * BLOCK))
        for first in range(0, len(queries) if len(self.terms) else 0, at_once):
            some = slice(first, first + at_once)
            for query, ids, scores in self._top_of_some(queries[some], k, least[some]):
                yield first + query, ids, scores

    def _top_of_some(self, queries, k, least):
        count, width = len(queries), self.blocks * BLOCK
        size = np.array([len(terms) for terms, _ in queries])
        terms = np.concatenate([terms for terms, _ in queries])
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        here = self.terms[at] == terms
        at, owner = at[here], np.repeat(np.arange(count), size)[here]
        weight = np.concatenate([weights for _, weights in queries])[here]
        column = self.column[at]
        dense, rare = column >= 0, column < 0
        frequent = np.zeros((count, len(self.most)), np.float32)
        frequent[owner[dense], column[dense]] = weight[dense]
        postings, of = spans(self.starts[at[rare]], self.starts[at[rare] + 1])
        gain = weight[rare][of]
        gain *= self.gain[postings]
        cell = (owner[rare] * width)[of]
        cell += self.docs[postings]
        scores = np.bincount(cell, gain, count * width).astype(np.float32).reshape(
            count, self.blocks, BLOCK)
        # Sums in single precision are off by no more than this part of them.
        slack = np.minimum(1.0, (size + 8) * 2.0**-22)
        bound = (scores.max(axis=2) + frequent @ self.most) * (1 + slack)[:, None]
        order = np.argsort(-bound, axis=1, kind="stable")
        read = np.zeros(bound.shape, bool)
        best = np.zeros((count, k), np.float32)
        done, step = 0, 2
        while done < self.blocks:
            ahead = order[:, done:done + step]
            near = np.take_along_axis(bound, ahead, 1)
            wanted = (near > 0) & (near >= least[:, None])
            if not wanted.any():
                break
            now = np.zeros(bound.shape, bool)
            np.put_along_axis(now, ahead, wanted, 1)
            for block in np.flatnonzero(now.any(axis=0)):
                asking = np.flatnonzero(now[:, block])
                scores[asking, block] += frequent[asking] @ self.matrices[block]
            read |= now
            new = np.take_along_axis(scores, ahead[:, :, None], 1) * wanted[:, :, None]
            best = np.partition(np.hstack([best, new.reshape(count, -1)]), -k, axis=1)[:, -k:]
            least = np.maximum(least, best[:, 0] * (1 - slack))
            done, step = done + step, step * 4
        self.blocks_read += int(read.sum())
        enough = (scores >= (least * (1 - slack))[:, None, None]) & (scores > 0) & read[:, :, None]
        query, doc = np.divmod(np.flatnonzero(enough), width)
        upto = np.searchsorted(query, np.arange(count + 1))
        own = np.searchsorted(owner, np.arange(count + 1))
        for q in np.flatnonzero(np.diff(upto)):
            docs, mine = doc[upto[q]:upto[q + 1]], slice(own[q], own[q + 1])
            yield q, self.ids[docs], self._scores(docs, at[mine], weight[mine])

    def _scores(self, docs: np.ndarray, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents, added up in the order of terms, so copies score the same."""
        postings, of = spans(self.doc_starts[docs], self.doc_starts[docs + 1])
        self.weights[at] = weights
        scores = np.bincount(of, self.weights[self.doc_terms[postings]] * self.doc_gain[postings],
                             len(docs))
        self.weights[at] = 0
        return scores


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, one after another, and which range each is from."""
    size = ends - starts
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) + (starts - np.cumsum(size) + size)[owner], owner


def build_index(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
                ) -> DataFrame:
    """The shards' indexes as rows of binary arrays, written to the shared storage."""
    ship_package(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_bytes(batches, 1, SHARD_BYTES):
            arrays = index_shard(b.column(0).to_pylist(), b.column(1).to_pylist())
            yield pa.RecordBatch.from_pydict(
                {"n": [b.num_rows], "words": [int(arrays["lengths"].sum())]}
                | {name: [arrays[name].astype(kind).tobytes()] for name, kind in ARRAYS.items()})

    rows = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).cast("binary").alias("t")).where("id is not null")
    return stored(rows.mapInArrow(index, INDEX), "postings")


def document_counts(index: DataFrame) -> DataFrame:
    """In how many documents of the whole corpus each ``term`` occurs, as ``df``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for terms, starts in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(terms, np.int64)),
                     pa.array(np.diff(np.frombuffer(starts, np.int64)))], names=["term", "df"])

    return index.select("terms", "starts").mapInArrow(count, "term long, df long").groupBy(
        "term").agg(F.sum("df").alias("df"))


def similar_documents(docs: DataFrame, *, k: int = 10, every: int = 100,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``k`` other documents that match each ``every``-th document best.

    Queries are the whole texts of the rows whose id is divisible by ``every``, as sets
    of words. Equal scores go by smaller id. Documents that share no word with a query
    are never its results, so null and empty texts have none and are none. Rows without
    an id take no part. Returns ``query_id``, ``rank`` (from 1), the id and ``score``.
    """
    spark = docs.sparkSession
    index = build_index(docs, id_column=id_column, text_column=text_column)
    n, words = index.agg(F.sum("n"), F.sum("words")).first()
    mean = max(1.0, (words or 0) / max(n or 0, 1))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for key, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                own = [term_hash(w) for w in set(words_of(text))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(own), pa.int64()), pa.array(own, pa.int64())],
                    names=["query", "term"])

    asked = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast(
        "binary").alias("t")).where(F.col("id") % every == 0)
    df = F.col("df")
    weighted = stored(
        asked.mapInArrow(terms, "query long, term long").distinct()
        .join(document_counts(index), "term").groupBy("query").agg(F.sort_array(F.collect_list(
            F.struct("term", F.log1p((n - df + 0.5) / (df + 0.5)).alias("w")))).alias("terms")),
        "queries")
    blocks = 1 + weighted.count() // QUERIES

    def search_block(sent) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Each task merges its shards, and the k-th best so far spares later ones work.
            best = [(np.zeros(0, np.int64), np.zeros(0))] * len(sent.value)
            for b in batches:
                for row in range(b.num_rows):
                    shard = Shard({name: np.frombuffer(b.column(name)[row].as_buffer(), kind)
                                   for name, kind in ARRAYS.items()}, mean)
                    least = np.array([s[-1] if len(s) == k else 0.0 for _, s in best])
                    for i, more, their in shard.top_of_each(
                            [(terms, weights) for _, terms, weights in sent.value], k + 1, least):
                        ids, scores = best[i]
                        other = more != sent.value[i][0]
                        ids = np.concatenate([ids, more[other]])
                        scores = np.concatenate([scores, their[other]])
                        order = np.lexsort((ids, -scores))[:k]
                        best[i] = ids[order], scores[order]
                    del shard  # before the next one takes as much memory
            queries = np.array([query for query, _, _ in sent.value], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(queries, [len(ids) for ids, _ in best])),
                 pa.array(np.concatenate([ids for ids, _ in best])),
                 pa.array(np.concatenate([scores for _, scores in best]))],
                names=["query_id", "id", "score"])

        return index.mapInArrow(search, "query_id long, id long, score double")

    # One block of queries after another, so the driver holds no more than one.
    location = fresh_folder(spark, "matches")
    for block in range(blocks):
        part = weighted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select(
            "query", "terms.term", "terms.w").toArrow()
        queries = [(q.as_py(), terms.values.to_numpy(), weights.values.to_numpy())
                   for q, terms, weights in zip(*part.columns)]
        # An empty query keeps the result's columns when nothing is asked.
        sent = spark.sparkContext.broadcast(
            queries or [(0, np.zeros(0, np.int64), np.zeros(0))])
        search_block(sent).write.mode("append").parquet(location)
        sent.destroy()
    found = spark.read.schema("query_id long, id long, score double").parquet(location)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
