"""Corpus preparation jobs over a folder of tables, one function for each.

Every job takes the session and a folder holding `documents.parquet`,
`pages.parquet`, `benchmark.parquet`, `labels.parquet` or `embeddings.parquet`,
applies one operator to the whole table and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycompare.llm import (
    centroids, decontamination, html_text, infilling, language_model, line_dedup, mixing, neighbours, quality, simhash, substring_dedup,
    token_files, warc,
)
from staycompare.llm.storage import shared_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the words of every passage of 20 words or more that occurs earlier in the corpus."""
    found = substring_dedup.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article of every page, without menus, adverts, notices and markup."""
    return html_text.extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def fold(parts: int) -> Column:
    """The part of a fixed split of all documents that a row belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def score_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, learning from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    field = quality.fit_labelled(docs, table(spark, folder, "labels").filter(fold(3) != 1))
    scored = quality.score_quality(docs, field)
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with language models learned from six sevenths of them."""
    docs = table(spark, folder, "documents")
    model = language_model.learn(docs.filter(fold(7) != 2))
    scored = language_model.score_texts(docs, model)
    return scored.select(
        "doc_id", F.coalesce(fold(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and group those that differ in three bits or fewer."""
    grouped = simhash.group_documents(table(spark, folder, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every line that occurs earlier in the corpus, exactly or with a few characters changed."""
    cleaned = line_dedup.remove_repeated_lines(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines.*")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of every document stands in the benchmark, and mark the contaminated ones."""
    found = decontamination.find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def mix_to_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Decide how many words of every document a mix of all sources takes."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives in a new shared folder, and list the records read back from them."""
    archives = shared_folder(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), archives)
    records = warc.read_archives(spark, archives, payloads=False)
    return records.select(
        warc.page_key(F.col("record_id")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_key(F.col("refers_to")).cast("long").alias("refers_to"),
    )


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest of every twentieth one."""
    return neighbours.find_nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def make_infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle example, and rebuild the text from it."""
    examples = infilling.restore_texts(infilling.fill_in_middle(table(spark, folder, "documents")))
    return examples.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"),
    )


def store_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files in a new shared folder, and list what is read back from them.

    `tokenizer` is the path of a tokenizer file; by default a byte-level one in the folder named by TOKENIZER_DIR.
    """
    files = shared_folder(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), files, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id)
    return token_files.read_tokens(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def group_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings around eight centroids."""
    return centroids.cluster_vectors(table(spark, folder, "embeddings"))
