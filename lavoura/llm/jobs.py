"""The operators of this package applied to a folder of stored tables.

Every job takes ``(spark, root)`` and reads ``<root>/<table>.parquet``. Vocabulary
files are looked up in ``tokenizers``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.llm import (
    alignment,
    language_id,
    mixing,
    neighbours,
    packing,
    quality,
    search,
    simhash,
    token_files,
    url_filter,
    url_labels,
    whitening,
)
from lavoura.llm import token_counts as tokens
from lavoura.session import fresh_folder
from lavoura.sources.tables import read_table

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 4096 tokens."""
    return tokens.token_counts(read_table(spark, root, "documents"),
                               vocabulary("piece_bpe_32k.model", tokenizers))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    found = language_id.with_language(
        docs.select("doc_id", "text"), language_id.fit_languages(docs))
    return found.select("doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred",
                        "score")


def trusted_ids(spark: SparkSession, root: str) -> DataFrame:
    """Documents that were labelled as good and not toxic."""
    return read_table(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether to keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    return quality.with_quality(docs, trusted_ids(spark, root)).select(
        "doc_id", "model", "perplexity", "most", "keep")


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block the URL of every page.

    Where no rule fits, a classifier decides that learned from URLs labelled without the rules.
    """
    labelled = spark.createDataFrame(url_labels.labelled_urls(), "url string, verdict string")
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES, labelled)


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """A place for every document's tokens in sequences of 2048."""
    return packing.pack(read_table(spark, root, "documents"),
                        vocabulary("word_bpe_49k.json", tokenizers))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix(read_table(spark, root, "documents"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def related_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match every hundredth document best."""
    return search.similar_documents(read_table(spark, root, "documents"))


def stored_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids to mappable files and describe what the files hold."""
    location = fresh_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, root, "documents"),
                             vocabulary("word_bpe_49k.json", tokenizers), location)
    return token_files.read_tokens(spark, location).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How two vocabularies' tokens line up in every document."""
    return alignment.align_tokens(read_table(spark, root, "documents"),
                                  vocabulary("byte_bpe_50k.json", tokenizers),
                                  vocabulary("piece_bpe_32k.model", tokenizers))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's first eight whitened components; a deviation beyond a long is null."""
    found = whitening.whiten(read_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
