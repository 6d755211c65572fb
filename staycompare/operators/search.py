"""Ranked, paginated search over the catalog.

A single search filters the catalog on its province (a partition filter when
the catalog is stored partitioned by province, so only that folder is read)
and takes the first ``(page + 1) * size`` rows with a top-k sort.

All pages of all provinces are numbered without a window partitioned by
province, because one province can hold a large share of all hotels: the
candidates are range-partitioned on ``(province, rank desc, id)`` so a large
province spreads over many tasks, each task numbers its rows locally, and a
small table of per-task counts gives every task the offset of its first row.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycompare.functions.text import java_trim, map_eth_to_d, normalize_search_key, strip_accents
from staycompare.schemas import RESULT_FIELDS
from staycompare.sources.store import ensure_checkpoint_dir

PAGE_SIZE = 5


def complete() -> Column:
    """Priced, with no NULL among the result fields."""
    ok = F.col("price").isNotNull()
    for c in RESULT_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return ok


def searchable(catalog: DataFrame) -> DataFrame:
    """Catalog rows a search may return: priced, with no NULL result field."""
    return catalog.filter(complete())


def rank_order() -> list[Column]:
    return [F.col("rank").desc(), F.col("id").asc()]


def search_province(catalog: DataFrame, key: str, page: int = 0, size: int = PAGE_SIZE,
                    compat: bool = False) -> DataFrame:
    """One page of the best-value hotels of the province typed as ``key``.

    ``key`` is normalised like a search key (case, accents, blanks); pages are
    zero-based and a negative page is rejected. Rows carry their position ``pos``.
    With ``compat`` a catalog built by the original job is searched the way it
    was: a hotel whose (text-compared) price is ``"0"`` is hidden.
    """
    if page is None or page < 0:
        raise ValueError(f"page must be a non-negative integer, got {page!r}")
    wanted = normalize_search_key(F.lit(key))
    hits = catalog.filter(F.col("province") == wanted)
    if compat:
        hits = hits.filter(F.col("price") != "0")
    hits = searchable(hits)
    top = hits.orderBy(*rank_order()).limit((page + 1) * size)
    numbered = top.withColumn("pos", F.row_number().over(Window.orderBy(*rank_order())).cast("int"))
    return numbered.filter(F.col("pos") > page * size).select("pos", *RESULT_FIELDS)


@contextmanager
def cached_catalog(catalog: DataFrame) -> Iterator[DataFrame]:
    """Keep the catalog cached while a batch of searches runs, and release it after."""
    held = catalog.cache()
    try:
        yield held
    finally:
        held.unpersist()


def except_seen(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``df`` not in ``seen``, as a set (EXCEPT DISTINCT; NULLs compare equal)."""
    return df.subtract(seen)


def legacy_search_key(key: Column) -> Column:
    """The original service's key folding: ``đ``/``ð`` first, then accents and case,
    so a capital ``Đ`` stays ``đ`` and matches nothing."""
    return java_trim(F.lower(strip_accents(map_eth_to_d(key))))


def legacy_page(catalog: DataFrame, key: str, page: int = 0, size: int = PAGE_SIZE) -> DataFrame:
    """A page as the original service cut it, for comparing answers during migration.

    Hotels priced ``"0"`` are hidden, the rows of earlier pages are removed
    with ``except_seen``, the next ``size`` rows are taken, and rows with a
    missing field are dropped only then, so a page can come out short. Ties are
    broken by id, which the original left to chance.
    """
    if page is None or page < 0:
        raise ValueError(f"page must be a non-negative integer, got {page!r}")
    flat_cols = [c for c in catalog.columns if c != "suggest"]
    hits = catalog.filter((F.col("province") == legacy_search_key(F.lit(key))) & (F.col("price") != "0"))
    flat = hits.select(*flat_cols)
    seen = flat.orderBy(*rank_order()).limit(page * size)
    rest = except_seen(flat, seen).orderBy(*rank_order()).limit(size)
    offers = hits.select("id", "suggest")
    page_rows = rest.join(offers, "id").na.drop(how="any")
    return page_rows.orderBy(*rank_order()).select(*RESULT_FIELDS)


def number_within_groups(df: DataFrame, group: str, order: list[Column], out: str = "pos",
                         tasks: int | None = None) -> DataFrame:
    """Add ``out``, the 1-based position of each row within its ``group`` in ``order``.

    Exact and independent of group sizes: rows are range-partitioned and
    sorted on ``(group, *order)``, numbered inside each task, and shifted by the
    number of rows of the same group in earlier tasks. The offsets table has at
    most (tasks + groups) rows and is broadcast.

    The per-task counts must describe exactly the rows that were numbered, but
    two evaluations of a range partitioning may sample different bounds, so the
    numbered rows are checkpointed (written once to the session's checkpoint
    folder) and both the counts and the result read that copy. ``order`` must
    be a total order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(group).asc_nulls_first(), *order]
    ranged = df.repartitionByRange(tasks, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = (
        ranged.withColumn("__task", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = tagged.groupBy("__task", group).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first")
    )
    before = Window.partitionBy(group).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    off = offsets.select(F.col("__task").alias("__t"), F.col(group).alias("__g"), "__before", "__first")
    joined = tagged.join(
        F.broadcast(off), (F.col("__task") == F.col("__t")) & F.col(group).eqNullSafe(F.col("__g")), "inner"
    )
    pos = (F.col("__before") + F.col("__row") - F.col("__first") + 1).cast("int")
    return joined.withColumn(out, pos).drop("__task", "__row", "__t", "__g", "__before", "__first")


def all_pages(catalog: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Every searchable hotel with its province position and zero-based page."""
    cands = searchable(catalog).select("province", "id", "provider", "name", "price", "rank", "review")
    numbered = number_within_groups(cands, "province", rank_order())
    return numbered.select(
        "province",
        F.floor((F.col("pos") - 1) / F.lit(size)).cast("int").alias("page"),
        "pos",
        "id",
        "provider",
        "name",
        "price",
        "rank",
        "review",
    )


def search_requests(requests: DataFrame) -> DataFrame:
    """Logged requests with their normalised key and whether they can be answered."""
    valid = F.col("key").isNotNull() & F.col("page").isNotNull() & (F.col("page") >= 0)
    return requests.select(
        "request_id",
        "key",
        normalize_search_key("key").alias("norm_key"),
        "page",
        "requested_at",
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def search_many(pages: DataFrame, requests: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """The page of every valid request, one row per request and position 1 to ``size``.

    Pages are stored rows, so this is an equi-join on ``(province, page)``; a hot
    province's requests are split across tasks by adaptive skew-join handling.
    """
    req = search_requests(requests).filter("valid").select("request_id", "norm_key", F.col("page").alias("r_page"))
    p = pages.select("province", "page", "pos", "id", "provider", "name", "price", "rank", "review")
    joined = req.join(p, (req.norm_key == p.province) & (req.r_page == p.page))
    return joined.select(
        "request_id",
        (F.col("pos") - F.col("page") * size).cast("int").alias("pos"),
        "id",
        "provider",
        "name",
        "price",
        "rank",
        "review",
    )


def zero_result_searches(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Valid requests whose page is empty, counted per normalised key; ``beyond_last``
    counts those whose key has hotels but too few for the page."""
    # A few places take most searches: count them before joining.
    req = search_requests(requests).filter("valid").groupBy("norm_key", "page").agg(F.count(F.lit(1)).alias("n"))
    last = pages.groupBy(F.col("province").alias("norm_key")).agg(F.max("page").alias("last_page"))
    answered = pages.select(F.col("province").alias("norm_key"), "page").distinct()
    empty = req.join(answered, ["norm_key", "page"], "left_anti").join(last, "norm_key", "left")
    return empty.groupBy("norm_key").agg(
        F.sum("n").alias("requests"),
        F.sum(F.when(F.col("last_page").isNotNull(), F.col("n")).otherwise(0)).alias("beyond_last"),
    )


def top_hotels(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-value searchable hotels of every province.

    A row-number filter over a province window plans as a per-task group limit
    before the shuffle, so each task sends at most ``k`` rows per province.
    """
    w = Window.partitionBy("province").orderBy(*rank_order())
    return (
        searchable(catalog)
        .withColumn("pos", F.row_number().over(w).cast("int"))
        .filter(F.col("pos") <= k)
        .select("province", "pos", "id", "provider", "name", "price", "rank")
    )


def page_documents(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """One JSON array per (province, page): the page's hotels in position order with
    the twelve result fields; offers become objects of provider, price and url."""
    fields = catalog.select(*RESULT_FIELDS)
    rows = pages.select("province", "page", "pos", "id").join(fields, "id")
    hotel = F.to_json(F.struct(*[F.col(c) for c in RESULT_FIELDS]))
    grouped = rows.groupBy("province", "page").agg(
        F.sort_array(F.collect_list(F.struct("pos", hotel.alias("h")))).alias("items")
    )
    body = F.array_join(F.transform("items", lambda x: x["h"]), ",")
    return grouped.select("province", "page", F.concat(F.lit("["), body, F.lit("]")).alias("json"))


def page_lines(docs: DataFrame) -> DataFrame:
    """Page documents as JSON lines ``{"page": n, "hotels": [...]}``, kept with their
    province for a folder-per-province layout."""
    line = F.concat(F.lit('{"page":'), F.col("page").cast("string"), F.lit(',"hotels":'), F.col("json"), F.lit("}"))
    return docs.select("province", line.alias("value"))


def province_counts(catalog: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Per province: hotels, priced hotels, searchable hotels and result pages."""
    return catalog.groupBy("province").agg(
        F.count(F.lit(1)).alias("hotels"),
        F.count("price").alias("priced"),
        F.count(F.when(complete(), 1)).alias("searchable"),
    ).withColumn("pages", F.ceil(F.col("searchable") / F.lit(size)).cast("bigint"))


def cheapest_provider_share(catalog: DataFrame) -> DataFrame:
    """Per province and provider, how many priced hotels it offers cheapest, and the share."""
    priced = catalog.filter(F.col("price").isNotNull())
    per = priced.groupBy("province", "provider").agg(F.count(F.lit(1)).alias("hotels"))
    total = F.sum("hotels").over(Window.partitionBy("province"))
    return per.withColumn("share", F.col("hotels") / total)


def hotel_offers(catalog: DataFrame) -> DataFrame:
    """One row per offer of each catalog hotel, with its 1-based position."""
    return catalog.select("id", F.posexplode("suggest").alias("p", "offer")).select(
        "id",
        (F.col("p") + 1).cast("int").alias("offer_pos"),
        F.col("offer")["provider"].alias("provider"),
        F.col("offer")["price"].alias("price"),
        F.col("offer")["url"].alias("url"),
    )
