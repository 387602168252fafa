"""Runnable jobs over the landed text tables: ``job(spark, tables_dir)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse.config import fresh_dir
from nodepulse.llm import bpe, clusters, html, langid, lm, packing, pii, quality, simhash, topk, urls, warc

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(parts: int = 5) -> Column:
    """One of ``parts`` groups of documents, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from four fifths of them."""
    return lm.language_model_scores(table(spark, tables_dir, "documents"), fold() != 1)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), width=3, max_bits=2)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.token_digests(table(spark, tables_dir, "documents"), bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return urls.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return topk.top_inner_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a label."""
    return langid.detect_language(table(spark, tables_dir, "documents"), fold() != 0)


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts that the quality rules use, and whether each document is kept."""
    judged = quality.judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), keep=["doc_id"])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(F.col(f"_{name}").alias(name) for name in names))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    return html.extract_text(table(spark, tables_dir, "pages"))


def locate_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("bigint").alias(f"n_{k}") for i, k in enumerate(pii.KINDS)]
    digest = F.sha2(pii.show_spans("base").cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), pii.show_spans("spans").alias("spans"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return packing.pack_documents(table(spark, tables_dir, "documents"), file.read(), window=1024)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as stored in and read back from web archives, each payload stored once."""
    folder, pages = fresh_dir(spark, "warc"), table(spark, tables_dir, "pages")
    found = warc.read_archives(warc.write_archives(pages, folder), folder, payloads=False)
    page_id, refers_to = (F.col(x).cast(pages.schema["page_id"].dataType).alias(x) for x in ("page_id", "refers_to"))
    return found.select(page_id, "payload_bytes", "payload_digest", "record_type", refers_to)


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the spread of each cluster and of all."""
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found, centroids = clusters.cluster_vectors(table(spark, tables_dir, "embeddings"), start)
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row for each centroid
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256")
    spread = spread.join(F.broadcast(centroids.select("cluster", digest)), "cluster")
    inertia = F.lit(found.agg(F.sum("distance")).first()[0]).cast("bigint").alias("inertia")
    return found.join(F.broadcast(spread), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia, "centroid_sha256"
    )
