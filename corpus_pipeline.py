"""Preparing a corpus for training: from raw documents to packed sequences.

Each stage takes the session, the documents its predecessor kept and the folder of stored tables,
and returns the documents it keeps, with the columns of ``documents``; the last stage returns the
packing.  ``run`` applies them in order and stores each result for the next.

Documents with null or empty texts have no language and go.  Ids may be missing or repeated: every
row counts as a document of its own.  Columns other than those of ``documents`` are left out, and an
empty table gives an empty packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import language, near_duplicates, packing, quality, secret_scan
from adtrail.llm.common import last_stored, small_side, stored, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# A text that scores less is like none of the languages learned.
LEAST_LANGUAGE_SCORE = 0.05


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents know; ``lang`` becomes the language
    found where it was missing."""
    model = language.fit(docs.filter(~language.held_out()))
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return (language.identify(docs.select(*COLUMNS), model).filter(known)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity passes for their language."""
    verdicts = quality.assess(docs, quality.trusted_documents(spark, sf_dir))
    # A verdict follows from language and text alone; ids can be missing or repeated.
    rejected = verdicts.filter(~F.col("keep")).select("content").distinct()
    return (docs.withColumn("content", F.xxhash64("lang", "text"))
            .join(rejected, "content", "left_anti").select(*COLUMNS))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near duplicates: the one with the smallest id.  Ids can be
    missing or repeated, so rows are told apart by a number of their own."""
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id")
            .join(rows.select("row", "doc_id"), "row")
            .groupBy("component_id").agg(first.alias("first")).select("first.row"))
    return rows.join(small_side(stored(kept, "kept-rows")), "row", "left_semi").select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    found = secret_scan.find_secrets(docs)
    text = F.when(F.size("secrets") > 0, secret_scan.masked(F.col("text"), F.col("secrets")))
    return (found.withColumn("text", F.coalesce(text, "text"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in sequences of 2048 tokens."""
    return packing.pack_tokens(docs)


STAGES = [
    ("language", keep_languages),
    ("quality", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    steps = [(name.replace(" ", "-"), lambda docs, stage=stage: stage(spark, docs, sf_dir))
             for name, stage in STAGES]
    return last_stored(table(spark, sf_dir, "documents"), steps)
