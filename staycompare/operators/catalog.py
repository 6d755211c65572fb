"""Rolling matched offers up to one catalog row per master hotel.

The roll-up is a single ``groupBy('id')``: the representative offer is the
minimum of a struct that leads with the offer order (priced first, numeric
price, provider id, provider's hotel id), the price is a numeric minimum
formatted last, and the offer list is collected as structs, sorted, and only
then turned into maps (maps cannot be ordered). Partial aggregation runs on
the map side, so a hotel with many offers is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycompare.functions.scoring import offer_map, price_score, price_text, value_rank
from staycompare.operators.matching import match_hotels, with_norm_name
from staycompare.schemas import LISTING_KEY

MASTER_FIELDS = ["address", "star_number", "overall_score", "checkin_time", "checkout_time"]


def rank_listings(listings: DataFrame, scores: DataFrame) -> DataFrame:
    """Prepared listings with ``scoreservice``, ``price_score`` and value ``rank``.

    The service score is that of the score row equal on
    ``(hotel_id, domain_hotel_id, domain_id)``; rank is 0 when either score is missing.
    """
    s = scores.select("hotel_id", "domain_hotel_id", "domain_id", "scoreservice")
    return (
        listings.join(s, ["hotel_id", "domain_hotel_id", "domain_id"], "left")
        .withColumn("price_score", price_score("final_amount_min"))
        .withColumn("rank", value_rank("scoreservice", "price_score"))
    )


def offer_order():
    """Columns ordering a hotel's offers: priced first, then price, provider, hotel id."""
    priced = F.col("final_amount_min") > 0
    return [
        F.when(priced, F.lit(0)).otherwise(F.lit(1)).alias("unpriced"),
        F.col("final_amount_min").alias("o_price"),
        F.col("domain_id").alias("o_domain_id"),
        F.col("domain_hotel_id").alias("o_domain_hotel_id"),
    ]


def match_offers(masters: DataFrame, ranked: DataFrame, compat: bool = False) -> DataFrame:
    """Matched (master, listing) pairs with the master's fields and the listing's offer.

    ``ranked`` are listings from ``rank_listings``; they carry ``norm_name`` when
    it was computed before ranking.
    """
    m = with_norm_name(masters).select(
        "id", "province_id", "norm_name", *[F.col(c).alias("m_" + c) for c in MASTER_FIELDS]
    )
    if "norm_name" not in ranked.columns:
        ranked = with_norm_name(ranked)
    ls = ranked.select(
        *LISTING_KEY,
        "province_id",
        "norm_name",
        "province",
        "domain",
        "url",
        "final_amount_min",
        "rank",
        "review",
        F.col("star_number").alias("l_star_number"),
    )
    return match_hotels(m, ls, compat=compat)


def roll_up(offers: DataFrame, compat: bool = False) -> DataFrame:
    """One catalog row per master id from its matched offers."""
    order = offer_order()
    text = price_text("final_amount_min")
    rep = F.min(F.struct(*order, "domain", "province", "rank", "review")).alias("rep")
    if compat:
        price = F.min(text)
    else:
        price = price_text(F.min(F.when(F.col("final_amount_min") > 0, F.col("final_amount_min"))))
    offer = F.struct(
        *order,
        F.col("domain").alias("provider"),
        F.coalesce(text, F.lit("")).alias("price_text"),
        F.col("url").alias("url"),
    )
    agg = offers.groupBy("id").agg(
        rep,
        F.any_value("norm_name").alias("name"),
        *[F.any_value("m_" + c).alias(c) for c in MASTER_FIELDS],
        price.alias("price"),
        F.sort_array(F.collect_list(offer)).alias("offers"),
    )
    return agg.select(
        "id",
        F.col("rep.domain").alias("provider"),
        F.col("rep.province").alias("province"),
        "name",
        F.col("rep.rank").alias("rank"),
        F.col("rep.review").alias("review"),
        *MASTER_FIELDS,
        "price",
        F.transform("offers", lambda o: offer_map(o["provider"], o["price_text"], o["url"])).alias("suggest"),
    )


def build_catalog(masters: DataFrame, listings: DataFrame, scores: DataFrame, compat: bool = False) -> DataFrame:
    """Catalog rows from prepared masters, listings and service scores.

    ``compat`` reproduces the original job: prices compared as text and the
    zero-filled prices of a ``compat`` prepare, and empty names matching.
    """
    return roll_up(match_offers(masters, rank_listings(with_norm_name(listings), scores), compat), compat)


def representative_offer(offers: DataFrame) -> DataFrame:
    """Per master the first offer in offer order and its listing details."""
    rep = F.min(F.struct(*offer_order(), *LISTING_KEY, "domain", "province", "rank", "review")).alias("r")
    return offers.groupBy("id").agg(rep).select(
        "id",
        F.col("r.domain_id").alias("domain_id"),
        F.col("r.domain_hotel_id").alias("domain_hotel_id"),
        F.col("r.domain").alias("provider"),
        F.col("r.province").alias("province"),
        F.col("r.rank").alias("rank"),
        F.col("r.review").alias("review"),
    )


def lowest_hotel_price(offers: DataFrame) -> DataFrame:
    """Per master the lowest positive price as a number and as text, with offer counts."""
    p = F.when(F.col("final_amount_min") > 0, F.col("final_amount_min"))
    return (
        offers.groupBy("id")
        .agg(F.min(p).alias("min_price"), F.count(F.lit(1)).alias("offers"), F.count(p).alias("priced_offers"))
        .select("id", "min_price", price_text("min_price").alias("price"), "offers", "priced_offers")
    )


def collect_offers(offers: DataFrame) -> DataFrame:
    """Per master every offer map in offer order, repeats kept."""
    offer = F.struct(
        *offer_order(),
        F.col("domain").alias("provider"),
        F.coalesce(price_text("final_amount_min"), F.lit("")).alias("price_text"),
        F.col("url").alias("url"),
    )
    return (
        offers.groupBy("id")
        .agg(F.sort_array(F.collect_list(offer)).alias("offers"))
        .select(
            "id",
            F.size("offers").cast("int").alias("n"),
            F.transform("offers", lambda o: offer_map(o["provider"], o["price_text"], o["url"])).alias("suggest"),
        )
    )


def price_spread(offers: DataFrame) -> DataFrame:
    """Lowest versus highest priced offer per master with two or more priced offers."""
    p = F.when(F.col("final_amount_min") > 0, F.col("final_amount_min"))
    return (
        offers.groupBy("id")
        .agg(F.count(p).alias("offers"), F.min(p).alias("min_price"), F.max(p).alias("max_price"))
        .filter(F.col("offers") >= 2)
        .withColumn("saving", F.col("max_price") - F.col("min_price"))
        .withColumn("saving_share", F.col("saving") / F.col("max_price"))
    )
