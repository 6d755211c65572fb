"""Keep intermediate tables where every executor can reach them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycompare.sources.store import shared_root

ROW = "stored_row"
PLACE = "stored_place"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's checkpoint folder, which the whole cluster shares."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def number_rows(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with a unique number each, stored, so that a row has the same number whenever it is read.

    A doc_id can be NULL or repeated, so decisions about single rows go by this number.
    """
    stored = shared_folder(docs.sparkSession, "numbered")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(stored)
    return docs.sparkSession.read.parquet(stored)


def with_place(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with their place in the order of doc_id, as a number that no two rows share.

    Where ids are unique they are the places. Otherwise the rows are sorted and stored with new
    numbers, those without an id last and rows of one id in an order that depends on their texts.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(PLACE, F.col("doc_id").cast("long"))
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text").asc()]
    stored = shared_folder(docs.sparkSession, "placed")
    sorted_rows = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows.withColumn(PLACE, F.monotonically_increasing_id()).write.parquet(stored)
    return docs.sparkSession.read.parquet(stored)


def by_row(numbered: DataFrame) -> DataFrame:
    """The texts with their row numbers as doc_id."""
    return numbered.select(F.col(ROW).alias("doc_id"), "text")


def drop_rows(numbered: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of `numbered` whose number is not in `rejected`, without their numbers.

    The numbers are stored first. Their size is then known, so Spark can leave the texts where they are if the list is short.
    """
    stored = shared_folder(numbered.sparkSession, "rejected")
    rejected.select(ROW).write.parquet(stored)
    return numbered.join(numbered.sparkSession.read.parquet(stored), ROW, "left_anti").drop(ROW)
