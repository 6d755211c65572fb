"""Structured Streaming versions of the listing, price, review and search jobs.

Each job reads raw rows as a file stream, keeps a streaming aggregation whose
state lives in the query's checkpoint folder, and in ``foreachBatch`` appends
the updated aggregates to a keyed ``ChangeLog``: a batch writes only the keys
it changed, readers see the latest row per key, and the log is compacted every
few batches. An update carries the key's whole aggregate, not an increment,
and a batch already applied is skipped, so a replay after a failure changes
nothing and a restarted query resumes exactly from its checkpoint. No
watermark is set: late rows are never dropped, and the result after all rows
have arrived does not depend on their order or batch sizes.

``run_stream`` drives a query with the ``availableNow`` trigger, which
processes everything present at start in as many batches as the rate limit
asks for and then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycompare.functions.text import normalize_search_key
from staycompare.operators.deals import price_drops
from staycompare.operators.listings import LISTING_COLUMNS, finish_listings, id_text
from staycompare.plans.workspace import Workspace
from staycompare.schemas import LISTING_KEY, LISTINGS, RAW
from staycompare.sources.raw import conform
from staycompare.sources.store import ChangeLog, checkpoint


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw source ``name`` of ``folder`` as a file stream with its declared types.

    A source is everything named ``<name>.parquet`` or ``<name>-*.parquet`` in the
    folder, single files as well as folders of part files; new files are picked
    up as they appear.
    """
    reader = spark.readStream.schema(RAW[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(f"{folder.rstrip('/')}/{name}{{.parquet,-*.parquet}}"), RAW[name])


def _appender(log: ChangeLog, source: str, compact_every: int, after=None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        log.append(batch, source, batch_id)
        if after is not None:
            after(batch, batch_id)
        if log.pending() > compact_every:
            log.compact(source, batch_id)

    return apply


def run_stream(agg: DataFrame, checkpoint: str, sink) -> None:
    q = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


class StreamJob:
    """Checkpoint and output table locations of one streaming job in a workspace."""

    def __init__(self, spark: SparkSession, source_dir: str, name: str, stream_dir: str | None = None,
                 files_per_batch: int | None = None, compact_every: int = 20):
        self.spark = spark
        self.source_dir = stream_dir or source_dir
        self.files_per_batch = files_per_batch
        self.compact_every = compact_every
        ws = Workspace(spark, source_dir, label="-streams" if stream_dir is None else "-streams-" + _short(stream_dir))
        self.store = ws.store
        self.name = name

    def checkpoint(self, part: str = "") -> str:
        return f"{self.store.root}/_checkpoints/{self.name}{part}"

    def read(self, source: str) -> DataFrame:
        return read_stream(self.spark, self.source_dir, source, self.files_per_batch)


def _short(path: str) -> str:
    import hashlib

    return hashlib.sha1(path.encode()).hexdigest()[:8]


def _keyed_stream(job: StreamJob, agg: DataFrame, keys: list[str]) -> DataFrame:
    log = ChangeLog(job.store, job.name, keys, agg.schema)
    run_stream(agg, job.checkpoint(), _appender(log, "rows", job.compact_every))
    return log.read()


def daily_lowest_price_stream(job: StreamJob) -> DataFrame:
    prices = job.read("hotel_price_daily")
    pos = F.when(F.col("final_amount_min") > 0, F.col("final_amount_min"))
    agg = prices.groupBy(*LISTING_KEY, "price_date").agg(
        F.min(pos).alias("min_price"), F.count(F.lit(1)).alias("quotes")
    )
    return _keyed_stream(job, agg, [*LISTING_KEY, "price_date"]).filter(F.col("min_price").isNotNull())


def price_drops_stream(job: StreamJob) -> DataFrame:
    """Keep every quote's lowest price by crawl time; the drops follow from the quotes seen
    so far, so one that arrives late adds, changes or withdraws them."""
    quotes = job.read("hotel_price_daily").filter("final_amount_min > 0")
    keys = [*LISTING_KEY, "price_date", "crawled_at"]
    return price_drops(_keyed_stream(job, quotes.groupBy(*keys).agg(F.min("final_amount_min").alias("price")), keys))


def silences(seen: DataFrame, days: int) -> DataFrame:
    """(listing key, last_seen, back_at): where a listing's signs of life lie more than ``days`` apart.

    ``seen`` has the first and last sign of each stretch of time that is no longer than ``days``. A
    listing that did not come back counts once the latest sign of any listing is that much later.
    """
    following = F.lead("first").over(Window.partitionBy(*LISTING_KEY).orderBy("first"))
    gaps = seen.select(*LISTING_KEY, F.col("last").alias("last_seen"), following.alias("back_at"))
    latest = seen.agg(F.max("last").alias("latest"))
    silent = F.unix_micros(F.coalesce("back_at", "latest")) - F.unix_micros("last_seen") > days * 86_400_000_000
    return gaps.join(F.broadcast(latest), F.lit(True)).filter(silent).drop("latest")


def silent_listings_stream(job: StreamJob, days: int = 60) -> DataFrame:
    """Report listings without quotes for more than ``days``, and take a report back when a late quote ends it.

    The state is the first and last quote of each listing in fixed stretches of ``days``, a few rows a
    year. After each batch the silences that follow from it are compared with those reported, and only
    new, changed and withdrawn ones are written. A silence can begin without a row of its listing, just
    because others went on, so all listings are looked at.
    """
    stretch = F.floor(F.unix_micros("crawled_at") / (days * 86_400_000_000))
    quotes = job.read("hotel_price_daily").groupBy(*LISTING_KEY, stretch.alias("stretch"))
    agg = quotes.agg(F.min("crawled_at").alias("first"), F.max("crawled_at").alias("last"))
    seen = ChangeLog(job.store, job.name + "_seen", [*LISTING_KEY, "stretch"], agg.schema)
    key = [*LISTING_KEY, "last_seen"]
    row = job.spark.createDataFrame([], "domain_id int, domain_hotel_id long, last_seen timestamp, back_at timestamp")
    reports = ChangeLog(job.store, job.name, key, row.schema)

    def on_quotes(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        seen.append(batch, "rows", batch_id)
        found, reported = checkpoint(silences(seen.read(), days)), reports.read()
        same = lambda a, b, columns: [a[c].eqNullSafe(b[c]) for c in columns]
        new = found.join(reported, same(found, reported, row.columns), "left_anti")
        withdrawn = reported.join(found, same(reported, found, key), "left_anti").select(*key)
        if not (new.isEmpty() and withdrawn.isEmpty()):
            reports.append(new, "rows", batch_id, deleted_keys=withdrawn)
        for log in (seen, reports):
            if log.pending() > job.compact_every:
                log.compact("rows", batch_id)

    run_stream(agg, job.checkpoint(), on_quotes)
    return reports.read()


def review_counts_stream(job: StreamJob) -> DataFrame:
    reviews = job.read("hotel_review").select("review_id", *LISTING_KEY)
    agg = reviews.groupBy(*LISTING_KEY).agg(F.count("review_id").alias("review"))
    return _keyed_stream(job, agg, LISTING_KEY)


def search_counts_hourly_stream(job: StreamJob) -> DataFrame:
    requests = job.read("search_request")
    agg = (
        requests.groupBy(normalize_search_key("key").alias("norm_key"), F.window("requested_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("norm_key", F.col("window.start").alias("window_start"), "requests")
    )
    return _keyed_stream(job, agg, ["norm_key", "window_start"])


def listing_refresh_stream(job: StreamJob) -> DataFrame:
    """Keep prepared listings current while listing, URL, price and review rows and the
    province and provider lookups arrive as streams.

    The four listing-keyed streams are unioned and folded by one streaming
    aggregation into per-key state: the kept raw row (lowest id as text among
    rows with an address), the lowest URL, the lowest positive price and the
    review count. Each batch appends the changed state, derives the listings of
    just those keys, and records keys that no longer yield a listing (now
    foreign, or without a kept row) as deletions. A late province or provider
    row can change any listing, so a lookup batch derives all listings again
    as a new base.
    """
    store = job.store
    cols = [c for c in LISTING_COLUMNS if c != "crawled_at"]
    listing = job.read("hotel_mapping").select(
        *LISTING_KEY, F.struct(*[F.col(c) for c in cols]).alias("row"),
        F.when(F.col("address").isNotNull(), id_text()).alias("order"),
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("bigint").alias("review_id"),
    )
    empty_row = F.lit(None).cast(listing.schema["row"].dataType)
    url = job.read("hotel_url").select(
        *LISTING_KEY, empty_row.alias("row"), F.lit(None).cast("string").alias("order"), "url",
        F.lit(None).cast("double").alias("price"), F.lit(None).cast("bigint").alias("review_id"),
    )
    price = job.read("hotel_price_daily").select(
        *LISTING_KEY, empty_row.alias("row"), F.lit(None).cast("string").alias("order"),
        F.lit(None).cast("string").alias("url"), F.col("final_amount_min").alias("price"),
        F.lit(None).cast("bigint").alias("review_id"),
    )
    review = job.read("hotel_review").select(
        *LISTING_KEY, empty_row.alias("row"), F.lit(None).cast("string").alias("order"),
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("double").alias("price"), "review_id",
    )
    rows = listing.unionByName(url).unionByName(price).unionByName(review)
    agg = rows.groupBy(*LISTING_KEY).agg(
        F.min_by("row", "order").alias("row"),
        F.min("url").alias("url"),
        F.min(F.when(F.col("price") > 0, F.col("price"))).alias("final_amount_min"),
        F.count("review_id").alias("review"),
    )
    state = ChangeLog(store, job.name + "_state", LISTING_KEY, agg.schema)
    listings = ChangeLog(store, job.name, LISTING_KEY, LISTINGS)
    lookups = {
        "province": ChangeLog(store, job.name + "_provinces", ["id"], RAW["province"]),
        "provider": ChangeLog(store, job.name + "_providers", ["id"], RAW["provider"]),
    }

    def finished(state_rows: DataFrame) -> DataFrame:
        kept = state_rows.filter(F.col("row").isNotNull()).select(
            *[F.col("row")[c].alias(c) for c in cols], "url", "final_amount_min", "review"
        )
        return finish_listings(kept, lookups["province"].read(), lookups["provider"].read())

    def relist(batch: DataFrame, batch_id: int, source: str) -> None:
        if not state.empty():
            listings.rebase(finished(state.read()), source, batch_id)

    for kind, log in lookups.items():
        # Lookups need no streaming state: each batch is reduced to one row per id
        # and the change log keeps the latest batch's row.
        def reduce_ids(batch: DataFrame) -> DataFrame:
            return batch.groupBy("id").agg(*[F.max(c).alias(c) for c in batch.columns if c != "id"])

        sink = _appender(log, kind, job.compact_every, after=lambda b, i, k=kind: relist(b, i, k))
        run_stream(job.read(kind), job.checkpoint("_" + kind), lambda b, i, f=sink: f(reduce_ids(b), i))

    def on_rows(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        state.append(batch, "rows", batch_id)
        done = finished(batch)
        keys = batch.select(*LISTING_KEY)
        gone = keys.join(done.select(*LISTING_KEY), [keys[k].eqNullSafe(done[k]) for k in LISTING_KEY], "left_anti")
        listings.append(done, "rows", batch_id, deleted_keys=gone)
        for log in (state, listings):
            if log.pending() > job.compact_every:
                log.compact("rows", batch_id)
        batch.unpersist()

    run_stream(agg, job.checkpoint(), on_rows)
    return listings.read()


def stream_daily_lowest_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_lowest_price_stream(StreamJob(spark, source_dir, "stream_daily_lowest_price"))


def stream_price_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings that got cheaper for a stay date, while price quotes arrive."""
    return price_drops_stream(StreamJob(spark, source_dir, "stream_price_drops"))


def stream_silent_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings whose provider has stopped quoting prices, while quotes arrive."""
    return silent_listings_stream(StreamJob(spark, source_dir, "stream_silent_listings"))


def stream_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_counts_stream(StreamJob(spark, source_dir, "stream_review_counts"))


def stream_search_counts_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return search_counts_hourly_stream(StreamJob(spark, source_dir, "stream_search_counts_hourly"))


def stream_listing_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_refresh_stream(StreamJob(spark, source_dir, "stream_listing_refresh"))
