"""Mix the documents of several sources to target sizes by entropy balancing.

1. Targets: the sources, in code point order with NULL last, share the total size
   by repeating weights. A source is repeated at most `most` times; what it cannot
   supply is shared among the others by weight.
2. Rates: of all ways to repeat or thin out the documents of a source, take the one that
   gives the target number of words, repeats none more than `most` times and is closest to
   leaving every document as it is (least relative entropy). Its rates are exp(tilt * length), at
   most `most`: long documents, which bring a source to its target by few changes, change
   more than short ones. The tilts solve a convex dual problem by Newton iterations. Lengths
   are counted first, so an iteration reads a row per source and length, not per document.
3. Copies: rates become whole copies, long documents first. What rounding leaves over
   in one length class is made up in the next shorter one, so that a source ends
   within about one short document of its target. Which documents of a class get the
   extra copy is decided by a hash of doc_id, so reruns agree.

Defined results: a NULL text has size 0; NULL is a source of its own; rows that
repeat a doc_id get the same number of copies each. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycompare.sources.store import checkpoint

WEIGHTS = (5, 2, 1)
MOST = 3
BUCKETS = 1024
STEPS = 60
TOLERANCE = 1e-6


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [len((x.as_py() or "").encode().split()) for x in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], pa.array(sizes, pa.int64())], names=["doc_id", "source", "size"])


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """One row per source: source_size and target.

    A source is full when its share would exceed `most` times its size. Sources fill up
    in order of size per weight, so the full ones are found by running sums over that order.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    filling = Window.orderBy("level", F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight.cast("double"))
    sources = sources.withColumn("level", most * F.col("source_size") / F.col("weight"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("share", left / sharing)
    first_open = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "share"))).over(everything)["share"]
    return sources.select("source", "source_size", F.least(most * F.col("source_size"), F.col("weight") * first_open).cast("double").alias("target"))


def document_rate(length: Column, most: int) -> Column:
    """How often a document is taken on average; `length` is its size over the mean of its source."""
    return F.least(F.lit(float(most)), F.exp(F.col("tilt") * length))


def balance(sized: DataFrame, targets: DataFrame, most: int = MOST) -> DataFrame:
    """For each source with words its mean length and its tilt.

    The words taken grow with the tilt. Newton steps on their logarithm are kept between the
    nearest tilts known to give too few (low) and too many words (high).
    """
    lengths = sized.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    means = lengths.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"), F.min("size").alias("least"))
    same = lambda right: F.col("l.source").eqNullSafe(F.col(f"{right}.source"))
    lengths = checkpoint(lengths.alias("l").join(means.alias("m"), same("m")).select("l.source", "n", (F.col("size") / F.col("mean")).alias("z")))
    full = F.col("target") >= most * F.col("source_size") * (1 - TOLERANCE)
    high = math.log(most) * F.col("mean") / F.col("least")  # here every document is taken `most` times
    dual = means.alias("l").join(targets.alias("t"), same("t")).select(
        "l.source", "mean", (F.col("target") / F.col("mean")).alias("wanted"),
        F.when(full, high).otherwise(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"), high.alias("high"),
    )
    dual = checkpoint(dual)
    z, rate = F.col("z"), document_rate(F.col("z"), most)
    total, slope, miss, newton = (F.col(c) for c in ("total", "slope", "miss", "newton"))
    for _ in range(STEPS):
        sums = lengths.alias("l").join(dual.alias("d"), same("d")).groupBy("l.source").agg(
            *[F.first(f"d.{c}").alias(c) for c in ("mean", "wanted", "tilt", "low", "high")],
            F.sum(F.col("n") * z * rate).alias("total"), F.sum(F.when(rate < most, F.col("n") * z * z * rate)).alias("slope"),
        )
        moved = (
            sums.withColumn("miss", F.ln(total / F.col("wanted")))
            .withColumn("low", F.when(miss <= 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(miss >= 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("newton", F.col("tilt") - F.try_divide(miss * total, slope))
        )
        between = (newton < F.col("high")) & F.coalesce(newton > F.col("low"), F.lit(True))
        step = F.when(between, newton).otherwise((F.coalesce("low", F.col("high") - 1) + F.col("high")) / 2)
        dual = checkpoint(moved.select("source", "mean", "wanted", F.when(F.abs(miss) < TOLERANCE, F.col("tilt")).otherwise(step).alias("tilt"), "low", "high", F.abs(miss).alias("miss")))
        if (dual.agg(F.max("miss")).first()[0] or 0.0) < TOLERANCE:
            break
    return dual.select("source", "mean", "tilt")


def round_copies(classes: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies for each length class of a source, and up to which bucket one more."""
    out, over = [], 0.0
    for length, rows in classes.sort_values(["length", "bucket"], ascending=[False, True]).groupby("length", sort=False):
        total = rows["words"].sum()
        want = rows["wanted"].sum() + over
        whole = int(min(max(want // total, 0), most)) if total else 1
        sums = [0, *rows["words"].cumsum()] if whole < most and total else [0]
        cut = min(range(len(sums)), key=lambda i: abs(want - whole * total - sums[i]))
        over = want - whole * total - sums[cut]
        out.append((rows["source"].iloc[0], length, whole, int(rows["bucket"].iloc[cut - 1]) if cut else -1))
    return pd.DataFrame(out, columns=["source", "length", "whole", "last"])


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """One row per document: doc_id, size, source_size, target (its source's) and copies."""
    sized = docs.select("doc_id", "source", "text").mapInArrow(count_words, "doc_id long, source string, size long")
    sized = checkpoint(
        sized.withColumn("length", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int")).withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int"))
    )
    targets = checkpoint(source_targets(sized, weights, most))
    same = lambda left, right: F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))
    rate = document_rate(F.col("size") / F.col("mean"), most)
    classes = (
        sized.groupBy("source", "length", "bucket", "size").agg(F.count("*").alias("n")).alias("s")
        .join(balance(sized, targets, most).alias("r"), same("s", "r"), "left")
        .groupBy("s.source", "length", "bucket")
        .agg(F.sum(F.col("n") * F.col("size")).alias("words"), F.sum(F.coalesce(F.col("n") * F.col("size") * rate, F.lit(0.0))).alias("wanted"))
    )
    copies = classes.groupBy("source").applyInPandas(lambda rows: round_copies(rows, most), "source string, length int, whole int, last int")
    ruled = copies.alias("c").join(targets.alias("t"), same("c", "t")).select("c.source", "length", "whole", "last", "source_size", "target").alias("c")
    return (
        sized.alias("s").join(ruled, same("s", "c") & (F.col("s.length") == F.col("c.length")))
        .select("doc_id", "size", "source_size", "target", (F.col("whole") + (F.col("bucket") <= F.col("last")).cast("int")).cast("long").alias("copies"))
    )
