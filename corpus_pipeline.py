"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes the documents that the one before kept,
as stored Parquet, and all but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.lineage import stored
from lavoura.llm import jobs, language_id, mixing, packing, quality, simhash
from lavoura.llm.batches import small_batches
from lavoura.sources.tables import read_table

# A text whose best language is less likely than this is in none of them.
LEAST_CONFIDENCE = 0.3


def row_key(docs: DataFrame) -> Column:
    """A hash of the whole row, nulls included, which tells rows with equal or null ids apart."""
    return F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in a known language, and fill in the language where it is missing.

    Null texts and texts without a letter go.
    """
    small_batches(spark)
    found = language_id.with_language(docs, language_id.fit_languages(docs), lang_name="_lang",
                                      score_name="_score")
    kept = found.where((found["_lang"] != language_id.UNDETERMINED)
                       & (found["_score"] >= LEAST_CONFIDENCE))
    return kept.selectExpr(*[f"coalesce(lang, _lang) as {c}" if c == "lang" else f"`{c}`"
                             for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that read like trusted ones, and those without words, which nothing speaks against."""
    small_batches(spark)
    judged = quality.with_quality(docs, jobs.trusted_ids(spark, sf_dir), prefix="_")
    return judged.where("_keep").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, whether ids are null or repeated or not."""
    small_batches(spark)
    keyed = docs.withColumn("_row", row_key(docs))
    first = simhash.near_duplicates(keyed, id_column="_row").where("_row = component_id")
    kept = keyed.join(first.select("_row").distinct(), "_row", "left_semi")
    return kept.distinct().select(*docs.columns)  # rows that are equal throughout share a key


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their weights."""
    mixed = mixing.mixed_documents(docs.withColumn("_row", row_key(docs)), id_column="_row")
    return mixed.selectExpr(*["cast(length(text) as bigint) as n_chars" if c == "n_chars"
                              else f"`{c}`" for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document and their place in sequences of 2048.

    The mix may repeat a document, whole or in part, so each of its rows has a ``copy`` number,
    unique in the result. A sequence is its rows' ``ids`` in the order of ``offset``. Null and empty
    texts are their end mark alone.
    """
    small_batches(spark)
    rows = docs.select("text", F.struct("doc_id", F.monotonically_increasing_id().alias("copy")).alias("_row"))
    packed = packing.pack(rows, jobs.vocabulary("word_bpe_49k.json"), id_column="_row", with_ids=True)
    return packed.select("_row.*", *[c for c in packed.columns if c != "_row"])


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
