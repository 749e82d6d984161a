"""Tokenised documents as flat files of unsigned integers that a training loader can map.

A corpus is a folder of shards, each in three files: ``.ids`` holds the token ids of its
documents one after another, in the smallest unsigned type that fits the vocabulary;
``.offsets`` the 64-bit start of each document and the end of the last; ``.docs`` the
documents' own 64-bit ids. Everything is little-endian. ``manifest.json`` lists the shards
in order with the number of tokens before each, the running sum of the shards' sizes, so a
document's place in the corpus is its shard's base plus its offset.

Every attempt at a task writes files of its own, and the manifest, written last, names those
of the attempts that succeeded. So a lost executor or a second attempt can't harm a corpus,
and a folder without a manifest holds none.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.llm.batches import MOST_BYTES, by_bytes
from lavoura.llm.packing import word_tokenizer
from lavoura.shipping import ship_package

MANIFEST = "manifest.json"


def storage(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as PyArrow opens it, and the path there."""
    if location.startswith("file:"):  # also with one slash, as Hadoop writes it
        location = "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)


def write_tokens(docs: DataFrame, tokenizer_file: str, location: str, *, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write every document's token ids, each ended by ``end_id``, to the new folder ``location``.

    Documents lie in ascending order of their ids; equal ids by the hash of their text, null ids
    first. A null text counts as empty, so it is ``end_id`` alone. Without rows the corpus has no
    shards. Other columns are ignored. ``location`` must be storage that all executors share.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, "rb") as fh:
        definition = fh.read()
    width = 2 if max(end_id, word_tokenizer(definition).tokenizer.get_vocab_size() - 1) < 2**16 else 4
    end = np.array([end_id], "<u4").tobytes()
    store, folder = storage(location)
    store.create_dir(folder)
    if store.get_file_info(f"{folder}/{MANIFEST}").type != fs.FileType.NotFound:
        raise FileExistsError(f"{location} already holds a corpus")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        tokenizer, target = word_tokenizer(definition), None
        offsets, ids, unnamed = [0], [], 0
        store, folder = storage(location)
        for b in by_bytes(batches, 1):
            target = target or store.open_output_stream(f"{folder}/{name}.ids")
            for text in b.column(1):
                tokens = np.frombuffer(tokenizer.ids(text.as_py()) + end, "<u4")
                target.write(tokens.astype(f"<u{width}"))
                offsets.append(offsets[-1] + len(tokens))
            unnamed += b.column(0).null_count
            ids.append(b.column(0).fill_null(0).to_numpy())
        if target is None:
            return
        target.close()
        for kind, values in (("offsets", np.array(offsets)), ("docs", np.concatenate(ids))):
            with store.open_output_stream(f"{folder}/{name}.{kind}") as out:
                out.write(values.astype("<i8"))
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int32()), "name": [name], "documents": [len(offsets) - 1],
            "unnamed": [unnamed], "tokens": [offsets[-1]]})

    # Ranges may end between equal ids, and even between equal rows, so no task gets all copies.
    keys = [F.col("id"), F.xxhash64("text").alias("_text"),
            F.monotonically_increasing_id().alias("_row")]
    ordered = docs.select(F.col(id_column).cast("long").alias("id"),
                          F.col(text_column).alias("text")).select("*", *keys[1:]).repartitionByRange(
        "id", "_text", "_row").sortWithinPartitions("id", "_text", "_row").select("id", "text")
    shards = sorted(ordered.mapInArrow(
        write, "shard int, name string, documents long, unnamed long, tokens long").collect())
    bases = np.cumsum([0, *(s["tokens"] for s in shards)]).tolist()
    manifest = {"bytes": width, "shards": [
        {k: s[k] for k in ("name", "documents", "unnamed", "tokens")} | {"base": base}
        for s, base in zip(shards, bases)]}
    with store.open_output_stream(f"{folder}/{MANIFEST}") as out:
        out.write(json.dumps(manifest).encode())


def read_manifest(location: str) -> dict:
    store, folder = storage(location)
    with store.open_input_stream(f"{folder}/{MANIFEST}") as source:
        return json.loads(source.read())


class Shard:
    """The documents of one shard; their ids are read from the file when asked for."""

    def __init__(self, location: str, name: str, width: int):
        store, folder = storage(location)

        def opened(kind: str, dtype: str) -> np.ndarray:
            path = f"{folder}/{name}.{kind}"
            if isinstance(store, fs.LocalFileSystem):
                return np.memmap(path, dtype, "r")
            with store.open_input_file(path) as source:
                return np.frombuffer(source.read_buffer(), dtype)

        self.tokens = opened("ids", f"<u{width}")
        self.offsets = opened("offsets", "<i8")
        self.docs = opened("docs", "<i8")

    def __len__(self) -> int:
        return len(self.docs)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.tokens[self.offsets[i]:self.offsets[i + 1]]


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """The documents of a corpus that :func:`write_tokens` wrote.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``,
    the token ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    manifest = read_manifest(location)
    width = manifest["bytes"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s in b.to_pylist():
                shard = Shard(location, s["name"], width)
                first = 0
                while first < len(shard):
                    most = shard.offsets[first] + MOST_BYTES // 4
                    end = max(first + 1, int(np.searchsorted(shard.offsets, most, "right")) - 1)
                    offsets = np.asarray(shard.offsets[first:end + 1])
                    nth = np.arange(first, end)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard.docs[first:end], mask=nth < s["unnamed"]),
                         pa.array(offsets[:-1] + s["base"]), pa.array(np.diff(offsets)),
                         pa.array([shard[i].astype("<u4").tobytes() for i in nth], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    first = end

    shards = spark.createDataFrame([(s["name"], s["unnamed"], s["base"]) for s in manifest["shards"]],
                                   "name string, unnamed long, base long")
    return shards.repartition(max(1, len(manifest["shards"]))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
