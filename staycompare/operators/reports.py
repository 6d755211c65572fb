"""Operational reports over prepared tables and match results.

Each report is a grouped aggregation or an anti join; large inputs are reduced
per key before any join so that hot keys never reach a join unreduced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycompare.operators.joins import null_safe_on
from staycompare.operators.masters import FIRST_PROVINCE, LAST_PROVINCE
from staycompare.schemas import LISTING_KEY


def in_province_range(c: str = "province_id"):
    return F.col(c).between(FIRST_PROVINCE, LAST_PROVINCE)


def without_pair(listings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Listings whose key is in no pair."""
    keys = pairs.select(*[F.col(k).alias("p_" + k) for k in LISTING_KEY]).distinct()
    return listings.join(keys, null_safe_on(listings, keys, [(k, "p_" + k) for k in LISTING_KEY]), "left_anti")


def unmatched_listings(listings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Prepared listings (with ``norm_name``) in no match pair, with the first cause:
    ``no_province``, ``empty_name`` or ``no_master_name``."""
    rest = without_pair(listings, pairs)
    cause = (
        F.when(~in_province_range() | F.col("province_id").isNull(), "no_province")
        .when(F.col("norm_name").isNull() | (F.col("norm_name") == ""), "empty_name")
        .otherwise("no_master_name")
    )
    return rest.select(*LISTING_KEY, "province_id", "norm_name", cause.alias("cause"))


def unmatched_masters(masters: DataFrame, pairs: DataFrame) -> DataFrame:
    """Prepared masters (with ``norm_name``) whose id is in no match pair."""
    return masters.join(pairs.select("id").distinct(), "id", "left_anti").select("id", "province_id", "norm_name")


def match_coverage_by_province(masters: DataFrame, listings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per province id: masters, matched masters, listings, matched listings, pairs."""
    m = masters.groupBy("province_id").agg(F.count(F.lit(1)).alias("masters"))
    ls = listings.groupBy("province_id").agg(F.count(F.lit(1)).alias("listings"))
    p = pairs.groupBy("province_id").agg(
        F.count_distinct("id").alias("matched_masters"),
        F.count(F.lit(1)).alias("pairs"),
    )
    pl = (
        pairs.select("province_id", *LISTING_KEY)
        .distinct()
        .groupBy("province_id")
        .agg(F.count(F.lit(1)).alias("matched_listings"))
    )
    # Prepared masters and listings always carry a province id (0 when unresolved).
    out = m.join(ls, "province_id", "full").join(p, "province_id", "left").join(pl, "province_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "province_id",
        *[F.coalesce(c, zero).alias(c) for c in ("masters", "matched_masters", "listings", "matched_listings", "pairs")],
    )


def provider_coverage(raw_listings: DataFrame, listings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per provider of the prepared listings: raw rows, listings, priced, located, matched."""
    raw = raw_listings.groupBy("domain_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    prep = listings.groupBy("domain_id").agg(
        F.any_value("domain").alias("domain"),
        F.count(F.lit(1)).alias("listings"),
        F.count("final_amount_min").alias("priced"),
        F.count(F.when(in_province_range(), 1)).alias("located"),
    )
    matched = pairs.select(*LISTING_KEY).distinct().groupBy("domain_id").agg(F.count(F.lit(1)).alias("matched"))
    out = prep
    for t in (raw, matched):
        out = out.join(t, out["domain_id"].eqNullSafe(t["domain_id"]), "left").drop(t["domain_id"])
    zero = F.lit(0).cast("bigint")
    return out.select(
        "domain_id",
        "domain",
        F.coalesce("raw_rows", zero).alias("raw_rows"),
        "listings",
        "priced",
        "located",
        F.coalesce("matched", zero).alias("matched"),
    )


def ambiguous_matches(pairs: DataFrame) -> DataFrame:
    """Listing keys matched to two or more masters, with the master ids in text order."""
    return (
        pairs.groupBy(*LISTING_KEY)
        .agg(F.count(F.lit(1)).alias("masters"), F.sort_array(F.collect_list("id")).alias("master_ids"))
        .filter(F.col("masters") >= 2)
    )


def master_name_collisions(masters: DataFrame) -> DataFrame:
    """(province id, name key) pairs held by two or more matchable masters."""
    ok = in_province_range() & F.col("norm_name").isNotNull() & (F.col("norm_name") != "")
    return (
        masters.filter(ok)
        .groupBy("province_id", "norm_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("id")).alias("ids"))
        .filter(F.col("n") >= 2)
    )


def star_mismatches(offers: DataFrame) -> DataFrame:
    """Match pairs whose listing and master star ratings are both known and differ."""
    return offers.filter(
        F.col("m_star_number").isNotNull()
        & F.col("l_star_number").isNotNull()
        & (F.col("m_star_number") != F.col("l_star_number"))
    ).select(
        "id",
        *LISTING_KEY,
        F.col("m_star_number").alias("master_stars"),
        F.col("l_star_number").alias("listing_stars"),
    )


def review_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per listing key: reviews (non-NULL ids, repeats counted), rated reviews, mean and
    sample standard deviation of the rating, and the first and last review time.
    All are partial aggregates, so the hot listing is combined on the map side."""
    return reviews.groupBy(*LISTING_KEY).agg(
        F.count("review_id").alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("rating_stddev"),
        F.min("reviewed_at").alias("first_review"),
        F.max("reviewed_at").alias("last_review"),
    )


def cheapest_hotels_by_date(calendar: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """For every province and stay date, the ``k`` matched hotels with the lowest price
    that date (ties by id), with the listing that offers it.

    The calendar is one row per hotel and date; a per-task group limit keeps at
    most ``k`` rows per (province, date) before the shuffle.
    """
    hotels = catalog.select("id", "province", "name")
    rows = calendar.join(hotels, "id")
    w = Window.partitionBy("province", "price_date").orderBy(F.col("min_price").asc(), F.col("id").asc())
    return (
        rows.withColumn("pos", F.row_number().over(w).cast("int"))
        .filter(F.col("pos") <= k)
        .select("province", "price_date", "pos", "id", "name", "min_price", *LISTING_KEY)
    )


def review_counts_by_province(listings: DataFrame) -> DataFrame:
    return listings.groupBy("province", "domain_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("review").cast("bigint").alias("reviews"),
        F.max("review").cast("bigint").alias("max_review"),
    )


def late_price_quotes(prices: DataFrame) -> DataFrame:
    """Per provider: quotes, quotes crawled at or after the midnight (UTC) ending their
    stay date, and their share. Computed on epoch values, independent of session time zone."""
    day_after = (F.unix_date(F.col("price_date")) + 1).cast("bigint") * F.lit(86_400_000_000)
    late = F.unix_micros(F.col("crawled_at")) >= day_after
    return prices.groupBy("domain_id").agg(
        F.count(F.lit(1)).alias("quotes"), F.count(F.when(late, 1)).alias("late")
    ).withColumn("late_share", F.col("late") / F.col("quotes"))


def hotel_price_calendar(daily: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per matched master and stay date: the cheapest matched listing and how many were priced.

    Daily prices are already one row per listing and date, so the join with the
    match pairs fans out only by the (small) number of masters per listing.
    """
    p = pairs.select("id", *LISTING_KEY)
    joined = daily.join(p, LISTING_KEY)
    best = F.min(F.struct("min_price", *LISTING_KEY)).alias("b")
    return joined.groupBy("id", "price_date").agg(best, F.count(F.lit(1)).alias("providers")).select(
        "id",
        "price_date",
        F.col("b.min_price").alias("min_price"),
        F.col("b.domain_id").alias("domain_id"),
        F.col("b.domain_hotel_id").alias("domain_hotel_id"),
        "providers",
    )


def cheapest_stays(calendar: DataFrame, nights: int = 3) -> DataFrame:
    """Per hotel the cheapest run of ``nights`` consecutive dates in its price calendar.

    Hotels without such a run have no row; equal totals go to the earliest arrival.
    A hotel's calendar has one row per date, so its window stays small.
    """
    day = F.unix_date("price_date")
    stay = Window.partitionBy("id").orderBy(day).rangeBetween(0, nights - 1)
    stays = calendar.select(
        "id",
        F.col("price_date").alias("arrival"),
        F.count(F.lit(1)).over(stay).alias("priced"),
        F.sum("min_price").over(stay).alias("total"),
        F.size(F.collect_set(F.struct(*LISTING_KEY)).over(stay)).alias("bookings"),
    ).filter(F.col("priced") == nights)
    best = stays.groupBy("id").agg(F.min(F.struct("total", "arrival", "bookings")).alias("s"))
    return best.select("id", "s.arrival", "s.total", "s.bookings")


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Hotels that differ between two builds' lowest prices (id, min_price, offers)."""
    side = lambda df, name: df.select(
        "id", F.col("min_price").alias(f"{name}_price"), F.col("offers").alias(f"{name}_offers")
    )
    both = side(old, "old").join(side(new, "new"), "id", "full")
    change = (
        F.when(F.col("old_offers").isNull(), "added")
        .when(F.col("new_offers").isNull(), "removed")
        .when(~F.col("old_price").eqNullSafe(F.col("new_price")) | (F.col("old_offers") != F.col("new_offers")), "changed")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return both.withColumn("change", change).filter("change is not null").select(
        "id", "change", "old_price", "new_price", count("old_offers"), count("new_offers")
    )


def price_quantiles_by_province(prices: DataFrame, listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of positive quotes per listing province.

    Quotes are joined to their listing's province (many quotes per listing; a
    hot listing's quotes are split across tasks by adaptive skew handling) and
    summarised by ``percentile_approx`` with rank error at most ``1/accuracy``.
    """
    located = listings.select(*LISTING_KEY, "province")
    values = prices.filter(F.col("final_amount_min") > 0).select(*LISTING_KEY, "final_amount_min")
    joined = values.join(located, LISTING_KEY)
    q = F.percentile_approx("final_amount_min", [0.5, 0.9], accuracy)
    return joined.groupBy("province").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "province", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


# Null checks that are not named after their column.
NULL_CHECKS = {"null_price": "final_amount_min"}
# The checks of each raw source, in the order of the report.
CHECKS = {
    "hotel_mapping": ["null_address", "null_name", "null_domain_id", "duplicate_key"],
    "hotel_url": ["null_url", "duplicate_key"],
    "hotel_price_daily": ["null_price", "nonpositive_price", "orphan_key", "repeated_row"],
    "hotel_master": ["null_province_id", "null_name"],
    "hotel_service": ["orphan_id", "duplicate_id"],
    "hotel_quality": ["orphan_id", "duplicate_id"],
    "hotel_review": ["null_review_id", "repeated_row", "orphan_key"],
}


def validate_sources(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking basic checks in each raw source, with the source's row count.

    ``tables`` maps raw source names to DataFrames. Each source is counted once per
    key, which serves its null, duplicate and orphan checks together; sources that refer
    to the same key are looked up in one join. Prices and reviews are read once more
    for whole-row repeats.
    """
    def per_key(source: str, keys: list[str]) -> DataFrame:
        nulls = [c for c in CHECKS[source] if c.startswith("null_")]
        bad = [F.count(F.when(F.col(NULL_CHECKS.get(c, c[5:])).isNull(), 1)).alias(c) for c in nulls]
        if "nonpositive_price" in CHECKS[source]:
            bad.append(F.count(F.when(F.col("final_amount_min") <= 0, 1)).alias("nonpositive_price"))
        counted = tables[source].groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *bad)
        return counted.withColumn("source", F.lit(source))

    def summed(counted: DataFrame) -> DataFrame:
        """(source, check, bad_rows, n) from rows per key that hold a column for each check."""
        checks = [c for c in counted.columns if c in {c for names in CHECKS.values() for c in names}]
        total = counted.groupBy("source").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in checks])
        named = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("bad_rows")) for c in checks])
        return total.select("source", F.inline(named), "n")

    def repeats(check: str) -> Column:
        return (F.col("n") - 1).alias(check)

    def orphans(sources: list[str], keys: list[str], known: DataFrame, check: str) -> DataFrame:
        counted = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [per_key(s, keys) for s in sources])
        found = counted.join(known.distinct().withColumn("__found", F.lit(1)), keys, "left")
        return found.withColumn(check, F.when(F.col("__found").isNull(), F.col("n")).otherwise(0))

    def repeated_rows(source: str) -> DataFrame:
        # Whole rows (review bodies are several KB) are grouped by two independent
        # 64-bit hashes of their values and NULL pattern, so the shuffle carries
        # 16 bytes per row; a false match needs a 128-bit collision.
        cols = [F.col(c) for c in tables[source].columns]
        nulls = F.array(*[c.isNull() for c in cols])
        h1 = F.xxhash64(*cols, nulls)
        h2 = F.xxhash64(nulls, *reversed(cols), F.lit("second"))
        counted = tables[source].groupBy(h1.alias("h1"), h2.alias("h2")).agg(F.count(F.lit(1)).alias("n"))
        return counted.select(F.lit(source).alias("source"), "n", repeats("repeated_row"))

    mapping = tables["hotel_mapping"]
    counted = [
        per_key("hotel_mapping", LISTING_KEY).select("*", repeats("duplicate_key")),
        per_key("hotel_url", LISTING_KEY).select("*", repeats("duplicate_key")),
        per_key("hotel_master", ["province_id"]),
        orphans(["hotel_price_daily", "hotel_review"], LISTING_KEY, mapping.select(*LISTING_KEY), "orphan_key"),
        orphans(["hotel_service", "hotel_quality"], ["hotel_id"], mapping.select(F.col("id").alias("hotel_id")), "orphan_id")
        .select("*", repeats("duplicate_id")),
        repeated_rows("hotel_price_daily"),
        repeated_rows("hotel_review"),
    ]
    results = reduce(DataFrame.unionByName, [summed(c) for c in counted])
    # Start from the list of checks, so that an empty source reports zeros.
    listed = mapping.sparkSession.createDataFrame(
        [(source, check) for source, checks in CHECKS.items() for check in checks], "source string, check string"
    )
    zero = F.lit(0).cast("bigint")
    return listed.join(results, ["source", "check"], "left").select(
        "source", "check", F.coalesce("bad_rows", zero).alias("bad_rows"), F.coalesce("n", zero).alias("total_rows")
    )
