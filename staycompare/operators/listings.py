"""Provider listings: deduplicate, attach URL, price, province, provider and reviews.

Every per-listing input is first reduced to one row per listing key with a
grouped aggregation (partial aggregation on the map side, so a listing with
millions of price quotes or reviews sends one row per task to the shuffle).
The reduced tables all come out hash-partitioned on the listing key, so the
joins that assemble a prepared listing need no further exchange. Province and
provider lookups are tiny fixed dimensions; the planner broadcasts them
because their size is under ``spark.sql.autoBroadcastJoinThreshold`` (checked
again on runtime statistics by adaptive execution), and falls back to a
shuffled join if a lookup ever grows past it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycompare.functions.geo import resolve_alias, with_address_place
from staycompare.schemas import LISTING_KEY

FOREIGN_PLACES = ("trung quoc",)
LISTING_COLUMNS = [
    "id",
    "domain_id",
    "domain_hotel_id",
    "name",
    "address",
    "star_number",
    "overall_score",
    "checkin_time",
    "checkout_time",
    "crawled_at",
]


def id_text(c: str = "id"):
    """Listing row ids are compared as decimal text, the way the stored key is."""
    return F.col(c).cast("string")


def dedup_listings(listings: DataFrame) -> DataFrame:
    """One raw row per listing key among rows with an address: the lowest id as text.

    A NULL ``domain_id`` forms one group per ``domain_hotel_id``. Implemented
    as ``min_by`` in a grouped aggregation rather than a window, so duplicates
    collapse before the shuffle.
    """
    cols = [c for c in LISTING_COLUMNS if c in listings.columns]
    kept = (
        listings.filter(F.col("address").isNotNull())
        .groupBy(*LISTING_KEY)
        .agg(F.min_by(F.struct(*cols), id_text()).alias("row"))
    )
    return kept.select(*[F.col("row")[c].alias(c) for c in cols])


def count_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews per listing key: rows with a review id, repeats counted; 0 if none."""
    return reviews.groupBy(*LISTING_KEY).agg(F.count("review_id").alias("review"))


def lowest_url(urls: DataFrame) -> DataFrame:
    """The lowest non-NULL URL (as text) of each key in the URL source."""
    return urls.groupBy(*LISTING_KEY).agg(F.min("url").alias("url"))


def positive(c: str = "final_amount_min"):
    return F.when(F.col(c) > 0, F.col(c))


def lowest_listing_price(prices: DataFrame) -> DataFrame:
    """Lowest price > 0 over all stay dates per key, with quote counts."""
    return prices.groupBy(*LISTING_KEY).agg(
        F.min(positive()).alias("final_amount_min"),
        F.count(F.lit(1)).alias("n_quotes"),
        F.count(positive()).alias("n_valid"),
    )


def daily_lowest_price(prices: DataFrame) -> DataFrame:
    """Lowest price > 0 per key and stay date, with every quote of that date counted."""
    return (
        prices.groupBy(*LISTING_KEY, "price_date")
        .agg(F.min(positive()).alias("min_price"), F.count(F.lit(1)).alias("quotes"))
        .filter(F.col("min_price").isNotNull())
    )


def province_lookup(provinces: DataFrame) -> DataFrame:
    """Province name -> id, one id per name (the lowest)."""
    return provinces.groupBy(F.col("name_no_accent").alias("province")).agg(
        F.min("id").alias("province_id")
    )


def locate(df: DataFrame, provinces: DataFrame, address: str = "address", compat: bool = False,
           aliases: dict[str, str] | None = None) -> DataFrame:
    """Add ``place``, ``province`` and ``province_id`` (NULL when unresolved)."""
    located = with_address_place(df, address, "place").withColumn(
        "province", resolve_alias("place", compat, aliases)
    )
    return located.join(province_lookup(provinces), "province", "left")


def listing_province(listings: DataFrame, provinces: DataFrame) -> DataFrame:
    """Place, province and province id of every raw listing row."""
    return locate(listings.select("id", "address"), provinces).select(
        "id", "place", "province", "province_id"
    )


def provider_lookup(providers: DataFrame) -> DataFrame:
    return providers.groupBy(F.col("id").alias("domain_id")).agg(F.min("name").alias("domain"))


def prepare_listings(
    listings: DataFrame,
    urls: DataFrame,
    prices: DataFrame,
    provinces: DataFrame,
    providers: DataFrame,
    reviews: DataFrame,
    compat: bool = False,
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """One enriched row per listing key.

    Dedup, drop foreign listings, then attach the lowest URL, the lowest
    positive price, the province (id 0 when unresolved), the provider name and
    the review count (0 when none). With ``compat`` a missing price becomes 0, as
    the original job stored it, and the original alias table is used. ``aliases``
    adds places to the alias table.
    """
    # Locate before the joins: the text rules run once per kept row, in their own
    # stage, rather than inside the join's generated code.
    state = (
        locate(dedup_listings(listings), provinces, compat=compat, aliases=aliases)
        .join(lowest_url(urls), LISTING_KEY, "left")
        .join(lowest_listing_price(prices).select(*LISTING_KEY, "final_amount_min"), LISTING_KEY, "left")
        .join(count_reviews(reviews), LISTING_KEY, "left")
    )
    return finish_listings(state, provinces, providers, compat)


def finish_listings(state: DataFrame, provinces: DataFrame, providers: DataFrame, compat: bool = False) -> DataFrame:
    """Prepared listings from one row per key holding the kept raw row's columns and
    the key's lowest URL, lowest positive price and review count (and, when
    already located, ``place``, ``province`` and ``province_id``)."""
    if "place" not in state.columns:
        state = locate(state, provinces, compat=compat)
    located = state.filter(~F.col("place").isin(*FOREIGN_PLACES))
    joined = located.join(provider_lookup(providers), "domain_id", "left")
    price = F.col("final_amount_min")
    if compat:
        price = F.coalesce(price, F.lit(0.0))
    return joined.select(
        id_text().alias("hotel_id"),
        "domain_id",
        "domain_hotel_id",
        "name",
        "address",
        "star_number",
        "overall_score",
        "checkin_time",
        "checkout_time",
        "url",
        price.alias("final_amount_min"),
        "province",
        F.coalesce("province_id", F.lit(0)).alias("province_id"),
        "domain",
        F.coalesce("review", F.lit(0)).cast("bigint").alias("review"),
    )


def quarantine_listings(listings: DataFrame, provinces: DataFrame) -> DataFrame:
    """Every raw listing row the prepare job drops, with the first reason that applies:
    ``no_address``, ``duplicate`` (a lower id of its key has an address) or ``foreign``."""
    kept = dedup_listings(listings.select("id", *LISTING_KEY, "address")).select(
        F.col("id").alias("kept_id"), *LISTING_KEY, "address"
    )
    foreign_ids = (
        with_address_place(kept, "address", "place")
        .filter(F.col("place").isin(*FOREIGN_PLACES))
        .select(F.col("kept_id").alias("foreign_id"))
    )
    kept_keys = kept.select("kept_id", *[F.col(k).alias("k_" + k) for k in LISTING_KEY])
    raw = listings.select("id", *LISTING_KEY, "address")
    cond = None
    for k in LISTING_KEY:
        c = raw[k].eqNullSafe(kept_keys["k_" + k])
        cond = c if cond is None else cond & c
    tagged = raw.join(kept_keys, cond, "left").join(
        foreign_ids, F.col("id") == F.col("foreign_id"), "left"
    )
    reason = (
        F.when(F.col("address").isNull(), "no_address")
        .when(F.col("kept_id").isNull() | (F.col("id") != F.col("kept_id")), "duplicate")
        .when(F.col("foreign_id").isNotNull(), "foreign")
    )
    return tagged.select("id", *LISTING_KEY, reason.alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_listing_keys(listings: DataFrame) -> DataFrame:
    """Listing keys with two or more raw rows, the id the refresh keeps, and name variety."""
    keep_order = F.when(F.col("address").isNotNull(), id_text())
    return (
        listings.groupBy(*LISTING_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min_by("id", keep_order).alias("kept_id"),
            F.count_distinct("name").alias("distinct_names"),
        )
        .filter(F.col("rows") >= 2)
    )


def attach_urls(listings: DataFrame, urls: DataFrame) -> DataFrame:
    """Each deduplicated listing with its lowest URL."""
    return dedup_listings(listings).select(*LISTING_KEY).join(lowest_url(urls), LISTING_KEY, "left")

