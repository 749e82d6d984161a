"""Conversations as training text in which only the assistant's replies are learned.

Every assistant turn becomes an example of its own: all turns before it are its
context, written out in front of the reply, and the reply's text alone is trained
on. A conversation with many replies is therefore written about half as many times
as it has replies.

A turn is written ``<|im_start|>role``, a line end, its text, ``<|im_end|>`` and a line
end. Inside roles and texts every ``<|`` gets a backslash, and one more if it has some
already, so no control string can come from a text and reading back is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lavoura.shipping import ship_package

OPEN, CLOSE, LINE_END = "<|im_start|>", "<|im_end|>\n", "<|line_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
ESCAPED = re.compile(r"<\\(\\*)\|")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def formatted_turns(turns: DataFrame, *, id_column: str = "conv_id", turn_column: str = "turn",
                    role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Every turn as formatted text, with its place in its conversation.

    Returns the id, ``position`` (from 0), ``start`` (characters before it in the
    conversation), ``formatted``, and ``loss_start`` and ``loss_chars``, the part of
    ``formatted`` that is trained on (0 characters but for the assistant). Turns go by
    their number, null last, then by role and text. Null roles and texts are empty.
    """
    role = F.replace(escaped(F.coalesce(F.col(role_column), F.lit(""))), F.lit("\n"), F.lit(LINE_END))
    text = escaped(F.coalesce(F.col(text_column), F.lit("")))
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                        role.alias("role"), text.alias("text"))
    head = F.concat(F.lit(OPEN), "role", F.lit("\n"))
    order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("id", "turn", "role", "text", F.concat(head, "text", F.lit(CLOSE)).alias(
        "formatted")).select(
        F.col("id").alias(id_column), (F.row_number().over(order) - 1).alias("position"),
        F.coalesce(F.sum(F.length("formatted").cast("long")).over(before), F.lit(0)).alias("start"),
        "formatted", F.length(head).alias("loss_start"),
        F.when(F.col("role") == "assistant", F.length("text")).otherwise(0).alias("loss_chars"),
        (F.col("role") == "assistant").alias("trained"))


def reply_examples(formatted: DataFrame, *, id_column: str = "conv_id") -> DataFrame:
    """One example for every assistant turn of ``formatted_turns``, with its whole context.

    ``text`` is all turns before the reply and the reply, ``end`` characters; what is
    trained on are the ``loss_chars`` characters from ``loss_start``. ``turn`` is the
    formatted turn with the reply itself.
    """
    reply = F.struct("position", (F.col("start") + F.col("loss_start")).alias("loss_start"), "loss_chars",
                     (F.col("start") + F.length("formatted")).alias("end"), F.col("formatted").alias("turn"))
    turns = F.sort_array(F.collect_list(F.struct("position", "formatted")))
    whole = formatted.groupBy(id_column).agg(
        F.array_join(turns["formatted"], "").alias("_whole"),
        F.collect_list(F.when(F.col("trained"), reply)).alias("_replies"))
    return whole.select(id_column, "_whole", F.explode("_replies").alias("_r")).select(
        id_column, "_r.*", F.substring("_whole", 1, F.col("_r.end").cast("int")).alias("text"))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The role and text of every turn in a formatted text."""
    at = 0
    while at < len(text):
        turn = TURN.match(text, at)
        if turn is None:
            raise ValueError(f"no turn starts at character {at}")
        yield unescaped(turn[1].replace(LINE_END, "\n")), unescaped(turn[2])
        at = turn.end()


def read_back(formatted: DataFrame, examples: DataFrame | None = None, *,
              id_column: str = "conv_id") -> DataFrame:
    """What the formatted turns of every conversation say, as digests.

    Parses the turns, in order, and returns the id, ``n_turns``, ``turns_sha256`` (of role,
    line end, text, line end of every turn), ``loss_chars`` and ``loss_sha256`` (of all
    text trained on, unescaped) and ``formatted_chars``. Turns stream through, so a long
    conversation takes no more memory than a short one.

    With the ``reply_examples`` of ``formatted``, everything up to the last reply is read from
    their texts, and only the turns after it from ``formatted``. ``formatted_chars`` then counts
    every example whole, and those turns. An example that has another length than it says, or
    doesn't begin with the one before, is an error.
    """
    ship_package(formatted.sparkSession)
    columns = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for b in batches:
                yield from zip(*(c.to_pylist() for c in b.columns))

        def batch(done: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] if i not in (2, 4) else r[i].hexdigest() for r in done], kind)
                 for i, kind in enumerate(kinds)], names=columns)

        kinds = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done: list[list] = []
        before = ""  # the conversation's last example
        for key, text, loss_start, loss_chars, end in rows():
            if not done or done[-1][0] != key:
                if len(done) >= 10_000:
                    yield batch(done)
                    done = []
                done.append([key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                before = ""
            own = done[-1]
            new = text
            if end is not None:
                if end != len(text):
                    raise ValueError(f"an example of {key} ends at {end} instead of {len(text)}")
                if not text.startswith(before):
                    raise ValueError(f"an example of {key} has another context than the one before")
                new, before = text[len(before):], text
            for role, said in read_turns(new):
                own[1] += 1
                own[2].update(f"{role}\n{said}\n".encode())
            learned = unescaped(text[loss_start:loss_start + loss_chars])
            own[3] += len(learned)
            own[4].update(learned.encode())
            own[5] += len(text)
        if done:
            yield batch(done)

    kind = formatted.schema[id_column].dataType.simpleString()
    turn_columns = [id_column, "position", "formatted", "loss_start", "loss_chars"]
    if examples is None:
        turns = formatted.select(*turn_columns, F.lit(None).cast("long").alias("end"))
    else:
        last = F.max(F.when(F.col("trained"), F.col("position"))).over(Window.partitionBy(id_column))
        after = formatted.withColumn("_last", last).where("_last is null or position > _last")
        turns = after.select(*turn_columns, F.lit(None).cast("long").alias("end")).unionAll(
            examples.select(id_column, "position", "text", "loss_start", "loss_chars", "end"))
    ordered = turns.repartition(id_column).sortWithinPartitions(id_column, "position").drop(
        "position")
    return ordered.mapInArrow(
        digest, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                "loss_sha256 string, formatted_chars long").withColumnRenamed("id", id_column)
