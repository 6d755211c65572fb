"""Numbering rows within groups across tasks equals a per-group row_number."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from staycompare.operators.search import number_within_groups


def test_many_rows_per_input_partition(spark, scratch):
    # More rows per input partition than the range sampler keeps, read back from a
    # table laid out by group, so bounds are sampled; numbering must still be exact.
    made = spark.range(0, 60000, 1, 12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 29).cast("string"))).alias("grp"),
        (F.col("id") * 7919 % 1000).cast("double").alias("rank"),
        F.format_string("id%06d", F.col("id")).alias("id"),
        F.format_string("payload %d", F.col("id")).alias("payload"),
    )
    made.write.partitionBy("grp").parquet(scratch + "/t")
    df = spark.read.parquet(scratch + "/t")
    order = [F.col("rank").desc(), F.col("id").asc()]
    # The payload travels with the numbered rows but not with the per-task counts.
    got = number_within_groups(df, "grp", order, tasks=16)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    diff = got.select("grp", "id", "pos").exceptAll(want.select("grp", "id", "pos"))
    assert diff.count() == 0 and got.count() == 60000


def test_hot_group_spread_over_tasks(spark):
    # Made-up rows: one group holds a third of them, ties on rank are broken by id.
    rows = [("hot" if i % 3 == 0 else f"g{i % 17}", float(i % 50), f"id{i:05d}") for i in range(6000)]
    rows += [(None, 1.0, "n1"), (None, 1.0, "n0")]
    df = spark.createDataFrame(rows, "grp string, rank double, id string")
    order = [F.col("rank").desc(), F.col("id").asc()]
    got = number_within_groups(df, "grp", order, tasks=13)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    as_set = lambda d: {(r.grp, r.id, r.pos) for r in d.collect()}
    assert as_set(got) == as_set(want)
    spread = got.filter("grp = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert spread > 1


def test_numbering_the_stored_catalog(spark, data_root):
    # Two evaluations of a range partitioning over this table sample different
    # bounds; the numbering must not depend on that.
    import os

    from staycompare.operators.search import searchable
    from staycompare.plans.workspace import Workspace

    cat = searchable(Workspace(spark, os.path.join(data_root, "sf0.1")).catalog())
    cands = cat.select("province", "id", "provider", "name", "price", "rank", "review")
    order = [F.col("rank").desc(), F.col("id").asc()]
    # Keep payload columns in the result, as the page table does: then the numbered
    # rows and the per-task counts cannot share one exchange.
    cols = ["province", "id", "pos", "provider", "name", "price"]
    got = number_within_groups(cands, "province", order, tasks=16).select(*cols)
    want = cands.withColumn("pos", F.row_number().over(Window.partitionBy("province").orderBy(*order)))
    assert got.exceptAll(want.select(*cols)).count() == 0
