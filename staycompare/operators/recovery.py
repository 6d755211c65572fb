"""Recovering what names alone miss: listings without a hotel, a province or a master,
and searches that name a town instead of a province."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycompare.functions.geo import address_place, alias_pairs, resolve_alias
from staycompare.functions.text import bind, fold_text
from staycompare.operators.components import components
from staycompare.operators.listings import province_lookup
from staycompare.operators.matching import matchable, similar_names
from staycompare.operators.reports import in_province_range, without_pair
from staycompare.operators.search import PAGE_SIZE, search_requests
from staycompare.schemas import LISTING_KEY


def street_line(address: Column | str) -> Column:
    """The folded address before its second ``", "``; NULL if it has fewer than two."""
    return bind(fold_text(address), lambda v: F.nullif(F.substring_index(v, ", ", 2), v))


def match_by_address(masters: DataFrame, listings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Listings in no match pair, linked to every master of their province at the same street line.

    ``masters`` and ``listings`` are prepared tables with ``norm_name``.
    """
    m = masters.filter(in_province_range()).select(
        "id", "province_id", street_line("address").alias("street"), F.col("norm_name").alias("master_name")
    )
    rest = without_pair(listings, pairs).select(
        *LISTING_KEY, "province_id", street_line("address").alias("street"), F.col("norm_name").alias("listing_name")
    )
    return m.join(rest, ["province_id", "street"]).select(
        "id", *LISTING_KEY, "province_id", "street", "master_name", "listing_name"
    )


def discover_hotels(listings: DataFrame, pairs: DataFrame, by_address: DataFrame, k: int = 2) -> DataFrame:
    """Hotels that several providers sell but no master stands for.

    Listings without a master, by name or address, belong to one hotel if they share
    province and street line and a chain of names, each within ``k`` edits of the next,
    joins them. Names are compared once per street, however many listings carry them.
    """
    rest = without_pair(matchable(without_pair(listings, pairs)), by_address)
    place = ["province_id", "street"]
    found = rest.select("hotel_id", "domain_id", "province_id", street_line("address").alias("street"), "norm_name")
    found = found.filter("street is not null")
    names = found.select(*place, "norm_name").distinct()
    near = similar_names(
        names.withColumnRenamed("norm_name", "left_name"), names.withColumnRenamed("norm_name", "right_name"), place, k
    )
    node = lambda name: F.to_json(F.struct(*place, F.col(name).alias("name")))
    groups = components(near.select(node("left_name").alias("a"), node("right_name").alias("b")))
    grouped = found.withColumn("node", node("norm_name")).join(groups, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    counted = grouped.groupBy("component", *place, "norm_name").agg(
        F.count("*").alias("n"), F.min("hotel_id").alias("hotel"), F.collect_set("domain_id").alias("sellers")
    )
    hotels = counted.groupBy("component", *place).agg(
        F.min("hotel").alias("hotel"),
        F.min(F.struct(-F.col("n"), "norm_name"))["norm_name"].alias("name"),
        F.sum("n").alias("listings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("sellers")))).cast("bigint").alias("providers"),
    )
    return hotels.filter("providers >= 2").select("hotel", "province_id", "street", "name", "listings", "providers")


def place_names(provinces: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """(found, province_id): province names, towns and the caller's ``aliases``, each with one
    province. The caller's places win over towns, and towns over provinces."""
    known = province_lookup(provinces)
    towns = provinces.sparkSession.createDataFrame(list((alias_pairs() | aliases).items()), "found string, province string")
    own = known.select(F.col("province").alias("found"), "province").join(towns, "found", "left_anti")
    return towns.unionByName(own).join(known, "province").select("found", "province_id")


def recover_unplaced(listings: DataFrame, masters: DataFrame, provinces: DataFrame,
                     aliases: dict[str, str] | None = None) -> DataFrame:
    """Place listings without a province by the last place name in their whole address.

    A name counts as whole words; of several that end together the longest is taken.
    Names begin and end with a letter or digit. ``masters`` counts the masters of that
    province with the listing's name key. Both tables need ``norm_name``.
    """
    # Words and what stands between them, in turn, so that a name is a run of such parts.
    parts = lambda c: F.regexp_extract_all(c, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"), F.lit(0))
    unplaced = listings.filter("province_id = 0").select(*LISTING_KEY, "norm_name", parts(fold_text("address")).alias("parts"))
    ends = unplaced.select("*", F.posexplode("parts").alias("end", "last"))
    names = place_names(provinces, aliases or {}).withColumn("words", parts(F.col("found")))
    names = names.select("found", "province_id", F.size("words").alias("n"), F.element_at("words", -1).alias("last"))
    first = F.col("end") - F.col("n") + 2
    hits = ends.join(names, "last").filter("end + 1 >= n").filter(
        F.array_join(F.slice("parts", F.greatest(first, F.lit(1)), F.col("n")), "") == F.col("found")
    )
    best = hits.groupBy(*LISTING_KEY, "norm_name").agg(
        F.max(F.struct("end", "n", "found", "province_id")).alias("best")
    ).select(*LISTING_KEY, "norm_name", "best.found", "best.province_id")
    namesakes = matchable(masters).groupBy("province_id", "norm_name").agg(F.count("*").alias("masters"))
    return best.join(namesakes, ["province_id", "norm_name"], "left").select(
        *LISTING_KEY, "found", "province_id", F.coalesce("masters", F.lit(0).cast("bigint")).alias("masters")
    )


def answer_town_searches(pages: DataFrame, requests: DataFrame, aliases: dict[str, str] | None = None,
                         size: int = PAGE_SIZE) -> DataFrame:
    """Answer requests whose key is no province with hotels by reading the key as an address.

    ``aliases`` adds the caller's own places, which win over the built-in ones. Each
    distinct key is read once; requests that still name no such province have no rows.
    """
    asked = search_requests(requests).filter("valid").select("request_id", "norm_key", "page")
    keys = asked.select("norm_key").distinct()
    failed = keys.join(pages.select(F.col("province").alias("norm_key")).distinct(), "norm_key", "left_anti")
    read = failed.withColumn("province", resolve_alias(address_place("norm_key"), aliases=aliases))
    return asked.join(read, "norm_key").join(pages, ["province", "page"]).select(
        "request_id", "province", (F.col("pos") - F.col("page") * size).cast("int").alias("pos"), "id", "name", "price", "rank"
    )
