"""How the tokens of two vocabularies line up, and which pairs of tokens go together.

Both vocabularies cut the same bytes into tokens. Where a token of each ends at the same
byte, the text falls into groups, and the two tokens that end there are linked. An inverted
index keeps, for every pair of ids and shard of documents, in which documents it is linked:
one compressed bitmap for each binary digit of the number of links ("plane"), so that links
are counted by counting bits. The union of a pair's planes is the set of its documents.
The pairs' counts over the whole corpus then go back through the same postings to the
documents, where they add up to scores.

Texts are aligned word by word, since neither vocabulary joins characters across the start
of a word; words that were seen before aren't tokenised again.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lavoura.lineage import stored
from lavoura.llm.batches import by_bytes
from lavoura.llm.worker_memory import keep
from lavoura.shipping import ship_package

SPACE = "▁"
# Where a space or line feed starts a word, both vocabularies start a token.
WORD_START = re.compile(r"(?<=\S)(?=[ \n]\S)")
# Words that a worker keeps, and their longest length.
KEPT, KEPT_LENGTH = 400_000, 40

DOCUMENT = "nth int, id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string"
POSTING = "a int, b int, planes array<binary>"


class Word(NamedTuple):
    groups: str  # such as "5,6|7;8|9,10"
    n_a: int
    n_b: int
    pairs: bytes  # the number of each linked pair, 32 bits each


class Aligner:
    """Aligns texts under a byte-level BPE vocabulary and a SentencePiece one with byte fallback."""

    def __init__(self, definition: bytes, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.first = Tokenizer.from_buffer(definition)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.second_bytes = [
            bytes([int(p.id_to_piece(i)[1:-1], 16)]) if p.is_byte(i)
            else p.id_to_piece(i).replace(SPACE, " ").encode() for i in range(p.get_piece_size())]
        # A byte-level token has one character for each byte.
        self.size_a = [len(self.first.id_to_token(i)) for i in range(self.first.get_vocab_size())]
        self.size_b = [len(piece) for piece in self.second_bytes]
        self.name = [str(i) for i in range(max(len(self.size_a), len(self.size_b)))]
        self.words: dict[str, Word | None] = {}
        self.number: dict[tuple[int, int], int] = {}  # of every pair met so far

    def align(self, word: str, a: list[int], b: list[int]) -> Word | None:
        """The groups of a word with the character before it; None if the bytes differ."""
        if b"".join([self.second_bytes[i] for i in b]) != word.encode():
            return None
        size_a, size_b, name, number = self.size_a, self.size_b, self.name, self.number
        groups, pairs = [], array("i")
        i = j = from_a = from_b = ahead = 0  # bytes by which A's tokens so far are ahead of B's
        while i < len(a):
            ahead += size_a[a[i]]
            i += 1
            while ahead > 0:
                ahead -= size_b[b[j]]
                j += 1
            if not ahead:
                groups.append(f"{','.join([name[x] for x in a[from_a:i]])}"
                              f"|{','.join([name[x] for x in b[from_b:j]])}")
                pairs.append(number.setdefault((a[i - 1], b[j - 1]), len(number)))
                from_a, from_b = i, j
        return Word(";".join(groups), len(a), len(b), pairs.tobytes())

    def new_words(self, words: list[str]) -> dict[str, Word | None]:
        """Aligns words that aren't kept yet, and keeps the first and short ones."""
        a = self.first.encode_batch_fast(words, add_special_tokens=False)
        # The second vocabulary adds a space itself, which a word after a line feed doesn't have.
        b = self.second.encode([w.removeprefix(" ") for w in words], num_threads=1)
        found = {w: self.align(w, x.ids, (y if w[0] == " " else y[1:]) or [self.space])
                 for w, x, y in zip(words, a, b)}
        for w, aligned in found.items():
            if len(self.words) < KEPT and len(w) <= KEPT_LENGTH:
                self.words[w] = aligned
        return found

    @property
    def space(self) -> int:
        return self.second.piece_to_id(SPACE)

    def texts(self, texts: list[str | None]) -> Iterator[list[Word]]:
        """The aligned words of each text; none if it is empty or its bytes differ."""
        split = [WORD_START.split(" " + t) if t else [] for t in texts]
        known = self.words
        new = self.new_words(list({w for words in split for w in words if w not in known}))
        for words in split:
            found = [known[w] if w in known else new[w] for w in words]
            yield [] if None in found else found


def aligner(definition: bytes, model: bytes) -> Aligner:
    return keep(Aligner, definition, model)


def compressed(members: np.ndarray, size: int) -> bytes:
    """A set of numbers below ``size``: 16 bits for each, or one bit for each possible number."""
    if 2 * len(members) < -(-size // 8):
        return members.astype("<u2").tobytes()
    bits = np.zeros(size, bool)
    bits[members] = True
    return np.packbits(bits).tobytes()


def members(bitmap: bytes, size: int) -> np.ndarray:
    if len(bitmap) < -(-size // 8):
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size))


def planes_of(pair: np.ndarray, nth: np.ndarray, size: int) -> tuple[np.ndarray, list[list[bytes]]]:
    """The pairs that occur, and for each its bitmaps by binary digit of its links in a document."""
    code = np.sort(pair.astype(np.int64) << 16 | nth)
    first = np.flatnonzero(np.diff(code, prepend=-1))
    times = np.diff(first, append=len(code))
    code = code[first]
    present, begins = np.unique(code >> 16, return_index=True)
    planes: list[list[bytes]] = [[] for _ in present]
    owner = np.repeat(np.arange(len(present)), np.diff(begins, append=len(code)))
    digit = 0
    while len(code):
        has = times >> digit & 1 == 1
        inside, own = (code[has] & 0xFFFF), owner[has]
        cut = np.searchsorted(own, np.arange(len(present) + 1))
        left = np.zeros(len(present), bool)
        left[owner[times >> digit > 0]] = True
        for i in np.flatnonzero(left):
            planes[i].append(compressed(inside[cut[i]:cut[i + 1]], size))
        digit += 1
        more = times >> digit > 0
        code, times, owner = code[more], times[more], owner[more]
    return present, planes


def align_shards(docs: DataFrame, tokenizer_file: str, model_file: str, *, id_column: str,
                 text_column: str) -> DataFrame:
    """The stored index: per ``shard`` of ``size`` documents either a ``document`` or a ``posting``."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, "rb") as fh:
        definition = fh.read()
    with open(model_file, "rb") as fh:
        model = fh.read()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.spark_partition_id().cast("long").alias("part"))
    document = DOCUMENT.format(kind=rows.schema["id"].dataType.simpleString())

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(definition, model)
        for k, b in enumerate(by_bytes(batches, 1)):
            shard, size = (b.column(2)[0].as_py() << 32) + k, b.num_rows
            n_a, n_b, groups, digests, pairs = [], [], [], [], []
            for words in both.texts(b.column(1).to_pylist()):
                n_a.append(sum(w.n_a for w in words))
                n_b.append(sum(w.n_b for w in words))
                pairs.append(np.frombuffer(b"".join([w.pairs for w in words]), "<i4"))
                groups.append(len(pairs[-1]))
                digests.append(hashlib.sha256(";".join([w.groups for w in words]).encode())
                               .hexdigest() if words else "")
            nth = np.repeat(np.arange(size), groups)
            present, planes = planes_of(np.concatenate(pairs), nth, size)
            ids = np.array(list(both.number), np.int32).reshape(-1, 2)[present]
            done = pa.StructArray.from_arrays(
                [pa.array(np.arange(size, dtype=np.int32)), b.column(0), pa.array(n_a, pa.int64()),
                 pa.array(n_b, pa.int64()), pa.array(groups, pa.int64()), pa.array(digests)],
                names=["nth", "id", "n_a", "n_b", "n_groups", "groups_sha256"])
            posted = pa.StructArray.from_arrays(
                [pa.array(ids[:, 0]), pa.array(ids[:, 1]), pa.array(planes, pa.list_(pa.binary()))],
                names=["a", "b", "planes"])
            for column, other, flip in ((done, posted, 1), (posted, done, -1)):
                n = len(column)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, shard)), pa.array(np.full(n, size, np.int32)),
                     *[column, pa.nulls(n, other.type)][::flip]],
                    names=["shard", "size", "document", "posting"])

    return stored(rows.mapInArrow(
        index, f"shard long, size int, document struct<{document}>, "
               f"posting struct<{POSTING}>"), "alignment")


def pair_counts(index: DataFrame) -> DataFrame:
    """Every linked pair ``a``, ``b`` of the corpus with its ``documents`` and ``links``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            documents, links = [], []
            for size, planes in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
                sets = [members(p, size) for p in planes]
                links.append(sum(len(s) << digit for digit, s in enumerate(sets)))
                if len(sets) == 1:
                    documents.append(len(sets[0]))
                else:
                    union = np.zeros(size, bool)
                    for s in sets:
                        union[s] = True
                    documents.append(int(np.count_nonzero(union)))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(documents, pa.int64()),
                 pa.array(links, pa.int64())], names=["a", "b", "documents", "links"])

    return index.where("posting is not null").select(
        "posting.a", "posting.b", "size", "posting.planes").mapInArrow(
        count, "a int, b int, documents long, links long").groupBy("a", "b").agg(
        F.sum("documents").alias("documents"), F.sum("links").alias("links"))


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, *,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How every text's tokens align under a byte-level BPE vocabulary (A) and a SentencePiece one (B).

    A reads the text after a space, which B adds itself. Returns the id, the tokens ``n_a`` and
    ``n_b``, ``n_groups`` between common token ends, ``n_links`` (token pairs that end together;
    no token is empty, so one for each group), ``n_best`` (links whose pair has the most links
    of all with the same B id, ties included), ``count_sum`` (the pairs' links in the whole corpus,
    added up over the text's links) and ``groups_sha256`` (digest of the groups as ``5,6|7;8|9``).

    Null and empty texts, and texts that B doesn't reproduce byte by byte, have zeros and ''.
    Rows with null or repeated ids get a row each; no rows give no rows; other columns are ignored.
    """
    index = align_shards(docs, tokenizer_file, model_file, id_column=id_column,
                         text_column=text_column)
    same_b = Window.partitionBy("b")  # at most as many rows as A has ids
    scores = pair_counts(index).select(
        "a", "b", "links", (F.col("links") == F.max("links").over(same_b)).alias("best"))
    postings = index.where("posting is not null").select(
        "shard", "size", "posting.a", "posting.b", "posting.planes").join(scores, ["a", "b"]).select(
        F.col("shard").alias("of"), "planes", "links", "best")
    documents = index.where("document is not null").select("shard", "document.*")

    def score(own: pa.Table, posted: pa.Table) -> pa.Table:
        size = own.num_rows
        total, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for planes, links, is_best in zip(*(posted.column(c).to_pylist()
                                            for c in ("planes", "links", "best"))):
            for digit, plane in enumerate(planes):
                inside = members(plane, size)
                total[inside] += links << digit
                if is_best:
                    best[inside] += 1 << digit
        nth = own.column("nth").to_numpy()
        groups = own.column("n_groups")
        return pa.table({"id": own.column("id"), "n_a": own.column("n_a"),
                         "n_b": own.column("n_b"), "n_groups": groups, "n_links": groups,
                         "n_best": best[nth], "count_sum": total[nth],
                         "groups_sha256": own.column("groups_sha256")})

    kind = documents.schema["id"].dataType.simpleString()
    return documents.groupBy("shard").cogroup(postings.groupBy("of")).applyInArrow(
        score, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
               "count_sum long, groups_sha256 string").withColumnRenamed("id", id_column)
