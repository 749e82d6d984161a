"""Token counts of whole texts under a SentencePiece BPE vocabulary.

The vocabulary is compiled into a deterministic transducer that reads a text
character by character. Its states are what later characters can still depend
on: every position where a piece that is not finished yet may have started,
with the token that ends there. Each transition carries the number of tokens
it emits (negative when a longer piece swallows earlier ones), so a count is a
sum over transitions and no token is ever built. States and transitions are
made when first needed and then reused.

This works because a BPE encoding is decided pair by pair: a sequence of pieces
is the encoding of its text exactly when every two neighbours encode to
themselves. So each prefix of a text has one last token.

No piece holds a space after another character. A space there puts the
transducer into one and the same state whatever came before, so the state map
of a chunk that starts there is constant, and composing the maps of a batch's
chunks is a prefix sum of their counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavoura.llm.worker_memory import keep
from lavoura.shipping import ship_package

SPACE = "▁"
ROOT = 0
# Chunks start at a run of spaces that follows another character.
CHUNK = re.compile(r" *[^ ]+| +")
# Transitions and chunk counts kept in a worker before it starts afresh. The counts of long
# chunks, such as whole paragraphs without spaces, are never kept.
KEPT, KEPT_LENGTH = 500_000, 40


class TokenTransducer:
    """Counts tokens of character sequences; built from ``{piece: score}``."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.child: dict[tuple[int, str], int] = {}
        self.piece: list[str | None] = [None]
        self.inner: set[int] = {ROOT}
        for piece in scores:
            if piece.lstrip(SPACE).count(SPACE):
                raise ValueError(f"piece {piece!r} crosses a word boundary")
            node = ROOT
            for ch in piece:
                if ch not in scores:
                    raise ValueError(f"{ch!r} occurs in pieces but is no piece itself")
                self.inner.add(node)
                if (node, ch) not in self.child:
                    self.child[node, ch] = len(self.piece)
                    self.piece.append(None)
                node = self.child[node, ch]
            self.piece[node] = piece
        self.stable: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        start = ((ROOT, "", 0),)
        self.states = [start]
        self.number = {start: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def merged(self, text: str) -> list[str]:
        """The BPE encoding of a short text: join the best-scored pair, leftmost first."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in
                        enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def neighbours(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow the token ``left`` in an encoding."""
        key = left, right
        if key not in self.stable:
            self.stable[key] = self.merged(left + right) == [x for x in key if x]
        return self.stable[key]

    def move(self, state: int, ch: str) -> tuple[int, int]:
        """The next state and the emitted count; each open start is a trie node, the
        token before it, and the count there relative to now."""
        started, token, emitted = [], None, 0
        for node, before, behind in self.states[state]:
            node = self.child.get((node, ch))
            if node is None:
                continue
            piece = self.piece[node]
            if piece is not None and self.neighbours(before, piece):
                token, emitted = piece, behind + 1
            if node in self.inner:
                started.append((node, before, behind))
        if token is None:  # a character outside the vocabulary becomes its bytes
            token, emitted = "", len(ch.encode())
        target = (*((n, b, k - emitted) for n, b, k in started), (ROOT, token, 0))
        if target not in self.number:
            self.number[target] = len(self.states)
            self.states.append(target)
            self.moves.append({})
        found = self.moves[state][ch] = self.number[target], emitted
        return found

    def count(self, chars: str) -> int:
        if len(self.states) > KEPT:
            self.forget()
        state = total = 0
        moves = self.moves
        for ch in chars:
            state, emitted = moves[state].get(ch) or self.move(state, ch)
            total += emitted
        return total


class TextCounter:
    """Token counts of whole texts, adding up chunks that start in a fixed state."""

    def __init__(self, model: bytes):
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(p.get_piece_size())
               if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        self.transducer = TokenTransducer({p.id_to_piece(i): p.get_score(i) for i in ids})
        self.known: dict[str, int] = {}

    def chunk(self, chunk: str) -> int:
        if len(self.known) > KEPT:
            self.known.clear()
        n = self.transducer.count(chunk.replace(" ", SPACE))
        if len(chunk) <= KEPT_LENGTH:
            self.known[chunk] = n
        return n

    def counts(self, texts: list[str | None]) -> np.ndarray:
        known, emitted, ends = self.known, [], []
        for text in texts:
            if text:
                for c in CHUNK.findall(" " + text.replace(SPACE, " ")):
                    n = known.get(c)
                    emitted.append(self.chunk(c) if n is None else n)
            ends.append(len(emitted))
        upto = np.concatenate([[0], np.cumsum(np.array(emitted, dtype=np.int64))])
        return np.diff(upto[ends], prepend=0)


def text_counter(model: bytes) -> TextCounter:
    return keep(TextCounter, model)


def token_counts(docs: DataFrame, model_file: str, *, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it is longer than ``limit`` tokens.

    Counts are those of SentencePiece for ``model_file`` without begin, end or
    other added tokens. A null text counts as empty: 0 bytes, 0 tokens. Rows
    with repeated ids each get a row. Other columns are ignored. Returns the id,
    ``n_bytes``, ``n_tokens`` and ``over_limit``.
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as fh:
        model = fh.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = text_counter(model)
        for b in batches:
            n = counter.counts(b.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(n)],
                                             names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
