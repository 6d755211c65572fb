"""What makes an offer good: against other hotels, and against its own usual price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycompare.schemas import LISTING_KEY


def undominated_hotels(hotels: DataFrame) -> DataFrame:
    """Hotels that no other of their province beats on price, stars and guest score together.

    ``hotels`` has ``province, id, price, star_number, overall_score``. Only the lowest
    price of each pair of stars and score can stay, so a province of any size shrinks to
    its few such pairs before they are compared.
    """
    rating = ["province", "star_number", "overall_score"]
    best = hotels.groupBy(*rating).agg(F.min("price").alias("price"))
    levels = best.select("province", F.col("star_number").alias("level")).distinct()
    # A level holds all ratings with at least its stars. Those before a rating are no worse on both counts.
    better = Window.partitionBy("province", "level").orderBy(F.desc("overall_score"), F.desc("star_number"))
    compared = best.join(levels, "province").filter("star_number >= level").withColumn(
        "rival", F.min("price").over(better.rowsBetween(Window.unboundedPreceding, -1))
    )
    kept = compared.filter("star_number = level and (rival is null or rival > price)").select(*rating, "price")
    return hotels.join(kept, [*rating, "price"]).select("province", "id", "price", "star_number", "overall_score")


def rate_price_deals(daily: DataFrame, since: dt.date, unknown: float = 1_000_000.0) -> DataFrame:
    """Each listing's lowest daily prices from ``since`` on against its usual price before.

    Expected is the median of the listing's earlier daily prices; without any, that of its
    provider, else of all listings, else ``unknown``.
    """
    history = daily.filter(F.col("price_date") < F.lit(since))
    middle = F.percentile_approx("min_price", 0.5)
    listing = history.groupBy(*LISTING_KEY).agg(middle.alias("listing_usual"))
    provider = history.groupBy("domain_id").agg(middle.alias("provider_usual"))
    overall = history.agg(middle).first()[0]
    rated = daily.filter(F.col("price_date") >= F.lit(since)).join(listing, LISTING_KEY, "left").join(provider, "domain_id", "left")
    expected = F.coalesce("listing_usual", "provider_usual", F.lit(unknown if overall is None else overall))
    return rated.withColumn("expected", expected).select(
        *LISTING_KEY, "price_date", "min_price", "expected", (1 - F.col("min_price") / F.col("expected")).alias("discount")
    )


def price_drops(quotes: DataFrame) -> DataFrame:
    """Quotes cheaper than the one crawled before them for the same listing and stay date.

    ``quotes`` has one ``price`` per listing, stay date and crawl time.
    """
    earlier = Window.partitionBy(*LISTING_KEY, "price_date").orderBy("crawled_at")
    known = quotes.filter("crawled_at is not null").withColumn("old_price", F.lag("price").over(earlier))
    return known.filter("price < old_price").select(
        *LISTING_KEY, "price_date", "crawled_at", "old_price", F.col("price").alias("new_price")
    )
