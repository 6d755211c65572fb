"""The price that was known at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycompare.schemas import LISTING_KEY
from staycompare.sources.store import checkpoint


def price_at_crawl(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Each row of ``listings`` with the latest valid quote of its listing key at or before its ``crawled_at``.

    Quotes and crawls are laid out together in order of listing and time, cut into ranges of
    similar size. Within a range a running last value answers every crawl behind a quote.
    Crawls before the first quote of their range take the last one of an earlier range, looked
    up in a small table with a row per listing and range. So a listing with very many quotes is
    spread over several tasks, and no pair of quote and crawl is ever formed.
    """
    # Of quotes seen at one moment, that for the earliest stay date counts, then the lowest price.
    quotes = (
        prices.filter("final_amount_min > 0 and domain_id is not null and domain_hotel_id is not null")
        .groupBy(*LISTING_KEY, "crawled_at").agg(F.min(F.struct("price_date", F.col("final_amount_min").alias("price"))).alias("q"))
        .select(*LISTING_KEY, F.col("crawled_at").alias("at"), F.struct("q.price", "q.price_date", F.col("crawled_at").alias("quoted_at")).alias("quote"))
    )
    crawls = listings.select(*LISTING_KEY, F.col("crawled_at").alias("at"), F.struct("id").alias("crawl"))
    events = quotes.unionByName(crawls, allowMissingColumns=True)
    # A quote counts for a crawl at the same moment, so quotes (whose crawl is NULL) come first. The id spreads rows without a key.
    order = [*LISTING_KEY, "at", "crawl"]
    laid_out = checkpoint(events.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    one_range = Window.partitionBy("range", *LISTING_KEY)
    so_far = one_range.orderBy("at", "crawl").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = laid_out.withColumn("known", F.last("quote", ignorenulls=True).over(so_far)).filter("crawl is not null")
    ends = laid_out.filter("quote is not null").groupBy(*LISTING_KEY, "range").agg(F.max_by("quote", "at").alias("last"))
    ranges = laid_out.select(*LISTING_KEY, "range").distinct().join(ends, [*LISTING_KEY, "range"], "left")
    before = Window.partitionBy(*LISTING_KEY).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.withColumn("carried", F.last("last", ignorenulls=True).over(before)).filter("carried is not null").drop("last")
    found = answered.join(carried, [*LISTING_KEY, "range"], "left").withColumn("quote", F.coalesce("known", "carried"))
    return found.select("crawl.id", "quote.price", "quote.price_date", "quote.quoted_at")
