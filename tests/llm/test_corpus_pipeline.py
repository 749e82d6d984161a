"""The stages from raw documents to training sequences, on made-up documents."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from lavoura.llm import mixing

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_document_of_each_group_stays_with_null_and_repeated_ids(spark):
    copied, other, third = ("one text that was copied", "something else entirely", "a third text here")
    rows = [(1, copied), (1, copied), (1, copied + " "), (None, copied), (1, other), (None, third),
            (None, third), (None, "only once and without id"), (7, "only once and with an id")]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], DOCUMENT)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    texts = sorted(r["text"].strip() for r in kept.collect())
    assert texts == sorted({t.strip() for _, t in rows}) and kept.columns == docs.columns
    mixed = corpus_pipeline.mixed_sources(spark, kept, "")
    assert sorted(r["text"].strip() for r in mixed.collect()) == texts


def test_mixing_takes_documents_without_id(spark):
    docs = spark.createDataFrame([(None, "a text without id", "en", "s", None)], DOCUMENT)
    assert [r["text"] for r in mixing.mixed_documents(docs).collect()] == ["a text without id"]


def test_sequences_can_be_built_from_the_result(spark):
    texts = ["the first text", None, "", "word " * 5000, "the first text", "don't stop! " * 300]
    rows = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (3, "word " * 20, "en", "s", None), (None, "no id", None, None, None)]
    found = corpus_pipeline.packed_sequences(spark, spark.createDataFrame(rows, DOCUMENT), "").collect()
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    want = Counter((i, (*library.encode(t or "", add_special_tokens=False).ids, 0)) for i, t, *_ in rows)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(found, key=lambda r: (r["copy"], r["piece"])):
        documents[r["copy"], r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert Counter((i, tuple(ids)) for (_, i), ids in documents.items()) == want
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == len(sequences[r["sequence_id"]])
        sequences[r["sequence_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert max(map(len, sequences.values())) <= 2048
    assert corpus_pipeline.packed_sequences(spark, spark.createDataFrame([], DOCUMENT), "").collect() == []


def test_stages_hand_long_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.num_rows]), pa.array([b.nbytes])], names=["n", "size"])

    texts = spark.range(3000, numPartitions=1).selectExpr("repeat('word ', 1000) as text")
    stages = (corpus_pipeline.without_near_duplicates, corpus_pipeline.packed_sequences)
    for stage in stages:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        stage(spark, spark.createDataFrame([(1, "a text", "en", "s", None)], DOCUMENT), "")
        found = texts.mapInArrow(sizes, "n long, size long").collect()
        assert sum(r["n"] for r in found) == 3000 and max(r["size"] for r in found) < 3_000_000


def test_language_stage_keeps_known_languages_and_fills_them_in(spark):
    english, german = "the house is near the water and the children went to town", \
        "das haus ist nicht weit vom wasser und die kinder gingen in die stadt"
    rows = [(i, (english if i % 2 else german) + f" {i}", "en" if i % 2 else "de", "s", None) for i in range(200)]
    rows += [(200, english, None, "s", None), (200, english, None, "s", None), (201, None, "en", "s", None),
             (202, "", "en", "s", None), (203, "12 34", "en", "s", None), (None, german, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    found = Counter((r["doc_id"], r["lang"]) for r in kept.collect())
    assert found == Counter([(i, lang) for i, _, lang, *_ in rows[:200]] + [(200, "en")] * 2 + [(None, "de")])
