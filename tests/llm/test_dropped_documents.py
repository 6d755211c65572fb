"""Stages that drop documents, over invented rows with missing and repeated ids."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from staycompare.llm import substring_dedup

SCHEMA = "doc_id long, text string"
LEAK = "the quick brown fox jumps over the lazy dog while seven wizards mix a potion of green tea and old honey"
CLEAN = "rain fell on the harbour all night and nobody came to see the boats leave before the morning bell rang"
OTHER = "she counted forty red bricks in every wall of a house that her uncle had built with borrowed tools"


def test_leaks_go_by_row(spark, scratch):
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, LEAK), (None, CLEAN), (3, LEAK), (3, OTHER)], SCHEMA)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert kept.schema == docs.schema and {tuple(r) for r in kept.collect()} == {(None, CLEAN), (3, OTHER)}


def test_one_of_each_group_stays(spark, scratch):
    docs = spark.createDataFrame([(None, LEAK), (5, LEAK), (2, LEAK), (2, LEAK), (2, OTHER), (None, CLEAN), (None, CLEAN)], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, LEAK), (2, OTHER), (None, CLEAN)], key=str)


def test_lines_go_by_row(spark, scratch):
    # Line 2 of one row without an id repeats an earlier line; that of the other does not.
    docs = spark.createDataFrame([(1, f"{LEAK}\n{CLEAN}"), (None, f"one\n{LEAK}"), (None, f"two\n{OTHER}")], SCHEMA).withColumn("n_chars", F.lit(0).cast("long"))
    kept = corpus_pipeline.remove_repeated_lines(spark, docs, scratch)
    assert {r.text for r in kept.collect()} == {f"{LEAK}\n{CLEAN}", "one", f"two\n{OTHER}"}


def test_unique_words_around_a_common_passage_stay(spark):
    # Each document has words of its own around a passage that is too short to be a repeat.
    docs = spark.range(60_000).selectExpr("id doc_id", f"concat_ws(' ', transform(sequence(1, 14), x -> concat('a', id, x)), '{' '.join(LEAK.split()[:8])}', transform(sequence(1, 14), x -> concat('b', id, x))) text")
    assert substring_dedup.remove_repeats(docs).filter("n_removed > 0").count() == 0


def test_without_labels_every_document_stays(spark, scratch):
    spark.createDataFrame([(9, 1), (1, None)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(1, LEAK), (2, None), (3, ""), (None, CLEAN)], SCHEMA)
    assert corpus_pipeline.keep_good_documents(spark, docs, scratch).count() == 4
    assert corpus_pipeline.keep_good_documents(spark, docs.limit(0), scratch).count() == 0


def test_pipeline_over_empty_tables(spark, scratch):
    for name, schema in [("documents", f"{SCHEMA}, lang string, source string, n_chars long"), ("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")]:
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
