"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder of raw Parquet sources (``hotel_mapping.parquet``,
``hotel_price_daily.parquet``, ...). Jobs that need prepared tables or the
catalog use a ``Workspace`` over that folder, which runs the refresh once and
then reads the committed tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycompare.functions.scoring import offer_map, price_key, price_score, price_text
from staycompare.functions.text import fold_text, normalize_hotel_name, normalize_search_key, strip_html
from staycompare.operators import approx, catalog as cat, comments, deals, demand, known_prices, linkage, listings as lst, price_history, recovery, reports, search, text_search, variety, visitors
from staycompare.operators.masters import score_listing_rows
from staycompare.operators.matching import cascade_match_hotels, fuzzy_match_hotels, with_norm_name
from staycompare.plans.move import move_tables
from staycompare.plans.refresh import TABLE_KEYS, prepare, run_refresh
from staycompare.plans.workspace import Workspace
from staycompare.sources import raw
from staycompare.schemas import LISTING_KEY
from staycompare.sources.store import TableStore

SEARCH_KEY, SEARCH_PAGE = "Hà Nội", 0
TOP_K = 10
FUZZY_K = 1
RECOMMENDED = 5
CASCADE_MAX = 2
# Listings crawled from this instant (UTC) on form the "new" build of the incremental jobs.
SPLIT_AT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
# Everyday names of places that the alias table lacks.
SEARCHED_PLACES = {"saigon": "ho chi minh"}
ADDRESS_PLACES = {"hanoi": "ha noi"}
# Price deals are rated from this stay date on, by what was charged before it.
DEALS_FROM = dt.date(2026, 10, 1)


def _ws(spark: SparkSession, source_dir: str) -> Workspace:
    return Workspace(spark, source_dir)


def _src(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    return raw.read_source(spark, source_dir, name, columns)


# -- sources ------------------------------------------------------------------------
def load_listing_source(spark, source_dir):
    """Raw listings under their declared types, id as text, for the prepare job."""
    return raw.load_listing_source(spark, source_dir)


def load_price_source(spark, source_dir):
    """Raw daily price quotes under their declared types, repeats and bad prices kept."""
    return raw.load_price_source(spark, source_dir)


def load_review_source(spark, source_dir):
    """Raw reviews narrowed to id and listing key under their declared types."""
    return raw.load_review_source(spark, source_dir)


def load_search_requests(spark, source_dir):
    """Logged searches with their normalised key and whether they can be answered."""
    return search.search_requests(_src(spark, source_dir, "search_request"))


def validate_sources(spark, source_dir):
    """Count rows breaking basic checks in each raw source and store the report."""
    ws = _ws(spark, source_dir)
    names = ["hotel_mapping", "hotel_url", "hotel_price_daily", "hotel_master", "hotel_service",
             "hotel_quality", "hotel_review"]
    tag = ws.fingerprint()
    cur = ws.store.current("validation")
    if cur is None or cur[1] != tag:
        ws.store.write(reports.validate_sources({n: ws.table(n) for n in names}), "validation", tag=tag)
    return ws.store.read("validation")


# -- listings -------------------------------------------------------------------------
def dedup_listings(spark, source_dir):
    """One raw row per listing key among rows with an address: the lowest id as text."""
    return lst.dedup_listings(_src(spark, source_dir, "hotel_mapping"))


def duplicate_listing_keys(spark, source_dir):
    """Listing keys sent in several raw rows, with the row the refresh keeps."""
    return lst.duplicate_listing_keys(_src(spark, source_dir, "hotel_mapping", ["id", *LISTING_KEY, "name", "address"]))


def count_reviews(spark, source_dir):
    """Reviews with an id per listing key, repeats counted."""
    return lst.count_reviews(raw.load_review_source(spark, source_dir))


def attach_urls(spark, source_dir):
    """Each deduplicated listing with its lowest page URL."""
    listings = _src(spark, source_dir, "hotel_mapping", ["id", *LISTING_KEY, "address"])
    return lst.attach_urls(listings, _src(spark, source_dir, "hotel_url"))


def lowest_listing_price(spark, source_dir):
    """Each listing's lowest positive price over all stay dates, with quote counts."""
    return lst.lowest_listing_price(raw.load_price_source(spark, source_dir))


def daily_lowest_price(spark, source_dir):
    """Each listing's lowest positive price per stay date, with quote counts."""
    return lst.daily_lowest_price(raw.load_price_source(spark, source_dir))


def extract_province(spark, source_dir):
    """The place name of every raw listing address."""
    listings = _src(spark, source_dir, "hotel_mapping", ["id", "address"])
    return lst.with_address_place(listings, "address", "place").select("id", "place")


def resolve_province_alias(spark, source_dir):
    """Every place found in listing addresses with the province it belongs to."""
    listings = _src(spark, source_dir, "hotel_mapping", ["address"])
    places = lst.with_address_place(listings, "address", "place").select("place").filter("place IS NOT NULL")
    return places.distinct().withColumn("province", lst.resolve_alias("place"))


def listing_province(spark, source_dir):
    """Place, province and province id of every raw listing."""
    return lst.listing_province(
        _src(spark, source_dir, "hotel_mapping", ["id", "address"]), _src(spark, source_dir, "province")
    )


def quarantine_listings(spark, source_dir):
    """Raw listing rows the prepare job drops, with the reason, stored beside the listings."""
    ws = _ws(spark, source_dir)
    tag = ws.fingerprint()
    cur = ws.store.current("quarantine")
    if cur is None or cur[1] != tag:
        rows = lst.quarantine_listings(ws.table("hotel_mapping", ["id", *LISTING_KEY, "address"]), ws.table("province"))
        ws.store.write(rows, "quarantine", tag=tag)
    return ws.store.read("quarantine")


def prepare_listings(spark, source_dir):
    """One enriched listing per key (URL, lowest price, province, provider, reviews), as stored by the refresh."""
    return _ws(spark, source_dir).listings()


def prepare_masters(spark, source_dir):
    """Master hotels that carry a province id, as stored by the refresh."""
    return _ws(spark, source_dir).masters()


def prepare_service_scores(spark, source_dir):
    """Amenity and quality scores per listing row, as stored by the refresh."""
    return _ws(spark, source_dir).scores()


def conform_provinces(spark, source_dir):
    """The province lookup (id, accent-free name), as stored by the refresh."""
    return _ws(spark, source_dir).stored("provinces")


def conform_providers(spark, source_dir):
    """The provider lookup (id, name), as stored by the refresh."""
    return _ws(spark, source_dir).stored("providers")


# -- text and scores ------------------------------------------------------------------
def fold_master_names(spark, source_dir):
    """Master hotel names folded to accent-free lower case."""
    masters = _src(spark, source_dir, "hotel_master", ["id", "name"])
    return masters.select("id", fold_text("name").alias("folded"))


def normalize_hotel_names(spark, source_dir):
    """The name match key of every raw listing and master hotel."""
    listing = _src(spark, source_dir, "hotel_mapping", ["id", "name"]).select(
        F.lit("listing").alias("side"), "id", normalize_hotel_name("name").alias("norm_name")
    )
    master = _src(spark, source_dir, "hotel_master", ["id", "name"]).select(
        F.lit("master").alias("side"), "id", normalize_hotel_name("name").alias("norm_name")
    )
    return listing.unionByName(master)


def clean_descriptions(spark, source_dir):
    """Master hotel descriptions with HTML tags removed, links kept."""
    masters = _src(spark, source_dir, "hotel_master", ["id", "description"])
    return masters.select("id", strip_html("description").alias("clean"))


def normalize_search_keys(spark, source_dir):
    """Each distinct typed search key with its province form and request count."""
    requests = _src(spark, source_dir, "search_request", ["key"]).filter("key IS NOT NULL")
    return requests.groupBy("key").agg(F.count(F.lit(1)).alias("requests")).select(
        "key", normalize_search_key("key").alias("norm_key"), "requests"
    )


def score_service(spark, source_dir):
    """The amenity and quality score of every raw listing row."""
    return score_listing_rows(
        _src(spark, source_dir, "hotel_mapping", ["id"]),
        _src(spark, source_dir, "hotel_service"),
        _src(spark, source_dir, "hotel_quality"),
    )


def score_price(spark, source_dir):
    """The price score of every prepared listing."""
    listings = _ws(spark, source_dir).listings()
    return listings.select(*LISTING_KEY, price_score("final_amount_min").alias("price_score"))


def value_rank(spark, source_dir):
    """Service score over price score of every prepared listing."""
    ws = _ws(spark, source_dir)
    return cat.rank_listings(ws.listings(), ws.scores()).select(*LISTING_KEY, "scoreservice", "rank")


def format_prices(spark, source_dir):
    """Every prepared listing's lowest price as display text."""
    listings = _ws(spark, source_dir).listings()
    return listings.select(*LISTING_KEY, price_text("final_amount_min").alias("price_text"))


def build_offers(spark, source_dir):
    """Every prepared listing's offer record: provider, price text and link."""
    listings = _ws(spark, source_dir).listings()
    return listings.select(
        *LISTING_KEY, offer_map("domain", price_text("final_amount_min"), "url").alias("offer")
    )


def price_keys(spark, source_dir):
    """Every daily quote labelled with a listing, provider and date key."""
    prices = _src(spark, source_dir, "hotel_price_daily", [*LISTING_KEY, "price_date"])
    return prices.withColumn("price_key", price_key("domain_hotel_id", "domain_id", "price_date"))


# -- matching ---------------------------------------------------------------------------
def match_hotels(spark, source_dir):
    """Listings linked to masters with the same name key in the same province."""
    return _ws(spark, source_dir).pairs()


def fuzzy_match(spark, source_dir, k: int = FUZZY_K):
    """Listings linked to masters in the same province within a small name edit distance."""
    ws = _ws(spark, source_dir)
    return fuzzy_match_hotels(ws.named_masters(), ws.named_listings(), k)


def cascade_match(spark, source_dir, max_distance: int = CASCADE_MAX):
    """Each listing's masters at the smallest name distance that finds any."""
    ws = _ws(spark, source_dir)
    return cascade_match_hotels(ws.named_masters(), ws.named_listings(), max_distance)


def match_by_address(spark, source_dir):
    """Listings that no hotel claims by name, linked to the hotels at the same street address."""
    ws = _ws(spark, source_dir)
    return recovery.match_by_address(ws.named_masters(), ws.named_listings(), ws.pairs())


def discover_hotels(spark, source_dir):
    """Hotels the master list lacks: places that several providers sell."""
    ws = _ws(spark, source_dir)
    return recovery.discover_hotels(ws.named_listings(), ws.pairs(), match_by_address(spark, source_dir))


def recover_unplaced_listings(spark, source_dir, aliases: dict[str, str] = ADDRESS_PLACES):
    """Listings without a province, placed by the last place name in their address."""
    ws = _ws(spark, source_dir)
    return recovery.recover_unplaced(ws.named_listings(), ws.named_masters(), ws.table("province"), aliases)


def representative_offer(spark, source_dir):
    """Each matched hotel's first offer (cheapest priced) and its listing details."""
    return cat.representative_offer(_ws(spark, source_dir).offers())


def lowest_hotel_price(spark, source_dir):
    """Each matched hotel's lowest offer price, compared as numbers."""
    return cat.lowest_hotel_price(_ws(spark, source_dir).offers())


def collect_offers(spark, source_dir):
    """Each matched hotel's offers in display order."""
    return cat.collect_offers(_ws(spark, source_dir).offers())


def undominated_hotels(spark, source_dir):
    """The searchable hotels that no other of their province beats on price, stars and score."""
    ws = _ws(spark, source_dir)
    rated = search.searchable(ws.catalog()).select("province", "id", "star_number", "overall_score")
    lowest = cat.lowest_hotel_price(ws.offers()).select("id", F.col("min_price").alias("price"))
    return deals.undominated_hotels(rated.join(lowest, "id"))


def rate_price_deals(spark, source_dir, since: dt.date = DEALS_FROM):
    """How far each listing's prices from a date on lie below what it usually cost before."""
    return deals.rate_price_deals(daily_lowest_price(spark, source_dir), since)


def price_at_crawl(spark, source_dir):
    """The price that was known for each raw listing row when it was crawled."""
    listings = _src(spark, source_dir, "hotel_mapping", ["id", *LISTING_KEY, "crawled_at"])
    return known_prices.price_at_crawl(listings, _src(spark, source_dir, "hotel_price_daily"))


def price_levels(spark, source_dir):
    """The dates on which a listing's price level changes, as opposed to daily ups and downs."""
    return price_history.price_levels(daily_lowest_price(spark, source_dir))


def cheapest_offer_history(spark, source_dir):
    """Which offer of a hotel was the cheapest for a stay date, from when to when."""
    return price_history.cheapest_offer_history(_src(spark, source_dir, "hotel_price_daily"), _ws(spark, source_dir).pairs())


def price_spread_per_hotel(spark, source_dir):
    """Lowest against highest provider price of hotels with two priced offers."""
    return cat.price_spread(_ws(spark, source_dir).offers())


def star_mismatch_listings(spark, source_dir):
    """Matched listings whose star rating differs from their master's."""
    return reports.star_mismatches(_ws(spark, source_dir).offers())


def link_hotels_by_evidence(spark, source_dir):
    """Listings linked to masters by name, street and stars together, with weights learned from the data."""
    ws = _ws(spark, source_dir)
    return linkage.link_by_evidence(ws.named_masters(), ws.named_listings())


def unmatched_listings(spark, source_dir):
    """Prepared listings no master claims, with the first cause."""
    ws = _ws(spark, source_dir)
    return reports.unmatched_listings(ws.named_listings(), ws.pairs())


def unmatched_masters(spark, source_dir):
    """Master hotels no listing matches, so they never appear in search."""
    ws = _ws(spark, source_dir)
    return reports.unmatched_masters(ws.named_masters(), ws.pairs())


def match_coverage_by_province(spark, source_dir):
    """Masters, listings and matches per province id."""
    ws = _ws(spark, source_dir)
    return reports.match_coverage_by_province(ws.masters(), ws.listings(), ws.pairs())


def provider_coverage(spark, source_dir):
    """Listings sent, priced, located and matched per provider."""
    ws = _ws(spark, source_dir)
    return reports.provider_coverage(ws.table("hotel_mapping", ["domain_id"]), ws.listings(), ws.pairs())


def ambiguous_matches(spark, source_dir):
    """Listings matched to several masters."""
    return reports.ambiguous_matches(_ws(spark, source_dir).pairs())


def master_name_collisions(spark, source_dir):
    """Masters that share a name key within a province."""
    return reports.master_name_collisions(_ws(spark, source_dir).named_masters())


def hotel_price_calendar(spark, source_dir):
    """Each matched hotel's cheapest listing and price per stay date."""
    ws = _ws(spark, source_dir)
    daily = lst.daily_lowest_price(raw.load_price_source(spark, source_dir))
    return reports.hotel_price_calendar(daily, ws.pairs())


def cheapest_stays(spark, source_dir, nights: int = 3):
    """The cheapest dates for a stay of several nights at each hotel."""
    return reports.cheapest_stays(hotel_price_calendar(spark, source_dir), nights)


def catalog_changes(spark, source_dir, since: dt.datetime = SPLIT_AT):
    """What a new crawl changes for users: hotels that appear, vanish, or change price or offers.

    Rows crawled before ``since`` make the old build, the others the new one. Neither is stored.
    """
    def lowest(crawled):
        sources = raw.Sources(spark, source_dir, {t: (crawled, ["crawled_at"]) for t in ("hotel_mapping", "hotel_price_daily")})
        tables = prepare(sources)
        ranked = cat.rank_listings(with_norm_name(tables["listings"]), tables["service_scores"])
        return cat.lowest_hotel_price(cat.match_offers(tables["masters"], ranked, False))

    return reports.catalog_changes(lowest(F.col("crawled_at") < F.lit(since)), lowest(F.col("crawled_at") >= F.lit(since)))


def late_price_quotes(spark, source_dir):
    """Price quotes crawled after their stay date, per provider."""
    prices = _src(spark, source_dir, "hotel_price_daily", ["domain_id", "price_date", "crawled_at"])
    return reports.late_price_quotes(prices)


def review_rating_summary(spark, source_dir):
    """Review count, rating mean and spread, and review period per listing."""
    reviews = _src(spark, source_dir, "hotel_review", ["review_id", *LISTING_KEY, "rating", "reviewed_at"])
    return reports.review_rating_summary(reviews)


def cheapest_hotels_by_date(spark, source_dir, k: int = TOP_K):
    """The cheapest matched hotels of every province for every stay date."""
    ws = _ws(spark, source_dir)
    daily = lst.daily_lowest_price(raw.load_price_source(spark, source_dir))
    return reports.cheapest_hotels_by_date(reports.hotel_price_calendar(daily, ws.pairs()), ws.catalog(), k)


def review_counts_by_province(spark, source_dir):
    """Listings and review totals per province and provider."""
    return reports.review_counts_by_province(_ws(spark, source_dir).listings())


# -- catalog and search -------------------------------------------------------------------
def build_catalog(spark, source_dir):
    """The searchable catalog: one priced, ranked row per matched hotel, stored by province."""
    return _ws(spark, source_dir).catalog()


def build_catalog_legacy(spark, source_dir):
    """The catalog as the original job built it (text-compared, zero-filled prices,
    original alias table, empty names matching), for parity checks during migration."""
    return Workspace(spark, source_dir, label="-legacy", compat=True).catalog()


def refresh_catalog(spark, source_dir):
    """The whole refresh from raw sources: five prepared tables, then the catalog upserted by id."""
    ws = _ws(spark, source_dir)
    return run_refresh(spark, ws.sources, ws.store)


def rebuild_catalog(spark, source_dir):
    """A clean rebuild: the catalog is overwritten instead of merged."""
    ws = _ws(spark, source_dir)
    return run_refresh(spark, ws.sources, ws.store, clean=True, resume=False)


def restart_refresh(spark, source_dir):
    """Resume a stopped refresh: committed tables for the same inputs are kept, the rest rewritten."""
    ws = _ws(spark, source_dir)
    return run_refresh(spark, ws.sources, ws.store, resume=True)


def search_province(spark, source_dir, key: str = SEARCH_KEY, page: int = SEARCH_PAGE):
    """One page of the best-value hotels of a province as typed by a user."""
    return search.search_province(_ws(spark, source_dir).catalog(), key, page)


def search_legacy(spark, source_dir, key: str = SEARCH_KEY, page: int = SEARCH_PAGE):
    """A page of the original job's catalog, cut the way the original service cut it."""
    legacy = Workspace(spark, source_dir, label="-legacy", compat=True).catalog()
    return search.legacy_page(legacy, key, page)


def search_all_pages(spark, source_dir):
    """Every page of every province's ranked hotel list, stored for lookups."""
    return _ws(spark, source_dir).pages().drop("review")


def search_many(spark, source_dir):
    """The page of every logged request, answered in bulk from the stored pages."""
    ws = _ws(spark, source_dir)
    return search.search_many(ws.pages(), ws.table("search_request"))


def search_zero_results(spark, source_dir):
    """Normalised keys of requests that found no hotels."""
    ws = _ws(spark, source_dir)
    return search.zero_result_searches(ws.pages(), ws.table("search_request"))


def search_hotels_by_text(spark, source_dir, k: int = TOP_K):
    """The hotels whose name, address and description fit each logged free-text search best."""
    ws = _ws(spark, source_dir)
    weights, words = ws.word_index()
    return text_search.search_hotels(weights, words, ws.table("hotel_search", ["search_id", "text"]), k)


def answer_town_searches(spark, source_dir, aliases: dict[str, str] = SEARCHED_PLACES):
    """Answers to searches that failed because the user typed a town or an address."""
    ws = _ws(spark, source_dir)
    return recovery.answer_town_searches(ws.pages(), ws.table("search_request"), aliases)


def varied_first_page(spark, source_dir, k: int = 5):
    """A first page of hotels for each province that covers its whole range of stars, prices and areas."""
    ws = _ws(spark, source_dir)
    stars = ws.catalog().select("id", F.col("star_number").alias("stars"), variety.area("address").alias("area"))
    prices = cat.lowest_hotel_price(ws.offers()).select("id", F.col("min_price").alias("price"))
    return variety.varied_page(ws.pages().select("province", "id").join(stars, "id").join(prices, "id"), k)


def demand_by_period(spark, source_dir):
    """How many searches and different visitors each province had by hour, day, month and year.

    The log is summarised in two portions, as it would be while it grows, and answered from the summary.
    """
    ws = _ws(spark, source_dir)
    summary = demand.open_summary(TableStore(spark, f"{ws.store.root}-demand-{uuid.uuid4().hex}"))
    searches = ws.table("hotel_search", ["search_id", "visitor_id", "searched_at"])
    early = F.coalesce(F.col("searched_at") < F.lit(SPLIT_AT), F.lit(False))
    for portion, part in enumerate([searches.filter(early), searches.filter(~early)]):
        demand.add_searches(summary, portion, part, ws.table("shown_hotel", ["search_id", "hotel_id"]), ws.table("hotel_master", ["id", "province_id"]))
    return demand.demand_by_period(summary)


def recommend_hotels(spark, source_dir, k: int = RECOMMENDED):
    """For each opened hotel the others that the same visitors opened, best first."""
    searches = _src(spark, source_dir, "hotel_search", ["search_id", "visitor_id"])
    shown = _src(spark, source_dir, "shown_hotel", ["search_id", "hotel_id", "opened_at"])
    opened = visitors.opened_hotels(searches, shown, _src(spark, source_dir, "hotel_master", ["id"]))
    return visitors.recommend_hotels(opened, k)


def learn_hotel_appeal(spark, source_dir):
    """How likely visitors open each hotel, freed from the advantage of a high place on the page."""
    return visitors.learn_hotel_appeal(_src(spark, source_dir, "shown_hotel"))


def telling_phrases(spark, source_dir):
    """The phrases that set each hotel apart in its guests' comments."""
    return comments.telling_phrases(_src(spark, source_dir, "guest_comment"), _ws(spark, source_dir).pairs())


def estimate_guest_ratings(spark, source_dir, since: dt.datetime = SPLIT_AT):
    """The rating that the text of each comment from an instant on stands for, learned from earlier ones."""
    return comments.estimate_ratings(_src(spark, source_dir, "guest_comment"), since)


def top_hotels_per_province(spark, source_dir, k: int = TOP_K):
    """The best-value searchable hotels of every province."""
    return search.top_hotels(_ws(spark, source_dir).catalog(), k)


def hotel_offers(spark, source_dir):
    """One row per offer of each catalog hotel, in display order."""
    return search.hotel_offers(_ws(spark, source_dir).catalog())


def catalog_province_counts(spark, source_dir):
    """Hotels, priced, searchable hotels and result pages per province."""
    return search.province_counts(_ws(spark, source_dir).catalog())


def cheapest_provider_share(spark, source_dir):
    """How often each provider offers a hotel's lowest price, per province."""
    return search.cheapest_provider_share(_ws(spark, source_dir).catalog())


def export_search_json(spark, source_dir):
    """Write every page document and return them as (province, page, json).

    The folder holds one sub-folder per province; each line of its files is
    one page, ``{"page": n, "hotels": [...]}``. One file per page would mean
    millions of tiny files at scale, so pages are packed into files of the
    advisory size instead.
    """
    ws = _ws(spark, source_dir)
    docs = search.page_documents(ws.pages(), ws.catalog())
    tag = ws.build_version()
    cur = ws.store.current("search_json")
    if cur is None or cur[1] != tag:
        ws.store.write(search.page_lines(docs), "search_json", partition_by=["province"], tag=tag, fmt="text")
    return docs


def move_stored_tables(spark, source_dir, fmt: str = "orc"):
    """Copy everything the refresh stores into another file format and compare the copies."""
    ws = _ws(spark, source_dir)
    ws.stored("catalog")
    return move_tables(ws.store, TableStore(spark, f"{ws.store.root}-{fmt}", fmt))


# -- incremental builds ------------------------------------------------------------------
def _split_filter(before: bool):
    cond = F.col("crawled_at") < F.lit(SPLIT_AT)  # a plain comparison, so that the scan can skip row groups
    return {"hotel_mapping": ((cond if before else ~cond), ["crawled_at"])}


def _split_workspaces(spark, source_dir):
    old = Workspace(spark, source_dir, label="-before", filters=_split_filter(True))
    new = Workspace(spark, source_dir, label="-after", filters=_split_filter(False))
    return old, new


def upsert_catalog(spark, source_dir):
    """Merge the catalog of listings crawled from the split instant into the one built
    before it; the merge is written as a new table version and is idempotent."""
    old, new = _split_workspaces(spark, source_dir)
    base = _ws(spark, source_dir).store
    merged = "catalog_merged"
    old_cat, new_cat = old.catalog(), new.catalog()
    tag = old.fingerprint() + new.fingerprint()[:4]
    cur = base.current(merged)
    if cur is None or cur[1] != tag:
        base.write(old_cat, merged, partition_by=["province"], tag=old.fingerprint())
        base.upsert(new_cat, merged, TABLE_KEYS["catalog"], partition_by=["province"], tag=tag)
    return base.read(merged, schema=old_cat.schema)


def upsert_listings(spark, source_dir):
    """Merge listings prepared from rows crawled from the split instant into those
    prepared before it, by listing key (NULL provider matching NULL)."""
    old, new = _split_workspaces(spark, source_dir)
    base = _ws(spark, source_dir).store
    merged = "listings_merged"
    old_l, new_l = old.listings(), new.listings()
    tag = old.fingerprint() + new.fingerprint()[:4]
    cur = base.current(merged)
    if cur is None or cur[1] != tag:
        base.write(old_l, merged, tag=old.fingerprint())
        base.upsert(new_l, merged, TABLE_KEYS["listings"], tag=tag)
    return base.read(merged, schema=old_l.schema)


# -- estimates ------------------------------------------------------------------------
def approx_distinct_reviews_per_provider(spark, source_dir):
    """Estimated distinct reviews and exact rows per provider."""
    return approx.distinct_reviews_per_provider(raw.load_review_source(spark, source_dir))


def approx_distinct_places_daily(spark, source_dir):
    """Requests and estimated distinct searched places per day."""
    return approx.distinct_places_daily(_src(spark, source_dir, "search_request", ["key", "requested_at"]))


def approx_top_search_keys(spark, source_dir):
    """Estimated most searched places, with bounded error."""
    return approx.top_search_keys(_src(spark, source_dir, "search_request", ["key"]))


def approx_price_quantiles_per_province(spark, source_dir):
    """Estimated median and 90th percentile quote per province."""
    ws = _ws(spark, source_dir)
    prices = ws.table("hotel_price_daily", [*LISTING_KEY, "final_amount_min"])
    return reports.price_quantiles_by_province(prices, ws.listings())
