"""Turn raw documents into a training mix, in five stages.

`run` applies the stages one after the other to `<folder>/documents.parquet`. Each is
written to a shared folder and read again, so a later stage never repeats an earlier one.
`STAGES` can also be run one by one: a stage takes the session, the documents its
predecessor kept and the folder with the other tables (`labels`, `benchmark`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycompare.llm import decontamination, line_dedup, mixing, quality, simhash
from staycompare.llm.storage import ROW, by_row, drop_rows, number_rows, shared_folder
from staycompare.sources.store import checkpoint


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model, learned from the labelled ones, rejects."""
    field = quality.fit_labelled(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, field)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out lines that repeat an earlier one, exactly or nearly. Every document stays, shorter ones with a new n_chars."""
    cleaned = line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep one document, that with the smallest id. A NULL id comes after all others."""
    numbered = number_rows(docs)
    groups = simhash.group_documents(by_row(numbered)).select(F.col("doc_id").alias(ROW), "component_id")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    members = checkpoint(groups.join(numbered.select(ROW, "doc_id"), ROW).select(ROW, "component_id", place.alias("place")))
    kept = members.groupBy("component_id").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return drop_rows(numbered, members.join(kept, "component_id").filter("place != first"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    numbered = number_rows(docs)
    found = decontamination.find_benchmark(by_row(numbered), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return drop_rows(numbered, found.filter(decontamination.is_contaminated()).select(F.col("doc_id").alias(ROW)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share: a row for each copy, numbered from 1."""
    copies = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"])).drop(copies["doc_id"])
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        stored = shared_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
