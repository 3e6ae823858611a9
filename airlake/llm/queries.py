"""Each operator applied to the tables of a source folder with its usual settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm import (
    decontaminate, html_extract, language_masks, license_rules, packing,
    quality_fences, quality_trees, simhash, url_cascade, wordpiece,
)
from airlake.sources.tables import read_table

URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by the longest URL rule that fits."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_cascade.judge_urls(read_table(spark, source_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes its group's limits."""
    return quality_fences.judge_quality(read_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences, with a digest of them."""
    pieces = packing.token_pieces(read_table(spark, source_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = html_extract.extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def held_out_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language_masks.identify_languages(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them it is."""
    found = decontaminate.benchmark_overlap(read_table(spark, source_dir, "documents"),
                                            read_table(spark, source_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        "contaminated", "spans")


def stated_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document states, and where."""
    return license_rules.scan_licences(read_table(spark, source_dir, "documents"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and word-piece tokens of every document."""
    return wordpiece.count_tokens(read_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    forest = quality_trees.learn_quality(docs, read_table(spark, source_dir, "labels").where(~held_out))
    return quality_trees.score_quality(docs, forest).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
