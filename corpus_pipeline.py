"""Prepare a training corpus: each stage works on the documents that the one before it kept.

``STAGES`` lists the stages in order; each takes (spark, docs, tables_dir) and returns
a DataFrame, which is written and read again as the next one's documents.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse.llm import jobs, langid, packing, pii, quality, simhash
from nodepulse.llm.arrays import stored

LEAST_SCORE = 0.4  # documents whose best language is less likely are rejected


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id isn't in ``ids``, which is stored first so that Spark knows its size."""
    return docs.join(stored(ids.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judge_quality(docs, jobs.table(spark, tables_dir, "labels"))
    return judged.where("_kept").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are in one of the labelled languages."""
    found = langid.detect_language(docs, jobs.fold() != 0)
    return without(docs, found.where((F.col("lang_pred") == "und") | (F.col("score") < LEAST_SCORE)))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicate_groups(docs, width=3, max_bits=2)
    return without(docs, groups.where("doc_id != component_id"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data masked."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of the documents in the training sequences."""
    with open(jobs.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read())


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result is that of the last."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
