"""Streaming jobs end equal to their batch jobs, whatever the arrival order, and resume
exactly after a stop."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from staycompare.plans import jobs
from staycompare.streaming import jobs as streams
from tests.helpers import spark_rows


def split_source(src: str, dst: str, name: str, parts: int, seed: int = 7) -> list[str]:
    """Write the rows of ``name`` in shuffled order as ``parts`` files; return their paths."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    paths = []
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(dst, f".{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def arrive(paths):
    """Make staged files visible to the stream (a rename is atomic)."""
    for p in paths:
        os.rename(p, os.path.join(os.path.dirname(p), os.path.basename(p)[1:]))


def run_in_two_rounds(spark, odd, scratch, sources, runner, name, compact_every=20):
    staged = {s: split_source(odd, scratch, s, 4) for s in sources}
    arrive([p for s in sources for p in staged[s][:2]])
    job = lambda: runner(
        streams.StreamJob(spark, odd, name, stream_dir=scratch, files_per_batch=1, compact_every=compact_every)
    )
    job()
    arrive([p for s in sources for p in staged[s][2:]])
    return job()


def test_daily_lowest_price_stream(spark, odd, scratch):
    got = run_in_two_rounds(spark, odd, scratch, ["hotel_price_daily"], streams.daily_lowest_price_stream, "t1")
    assert spark_rows(got) == spark_rows(jobs.daily_lowest_price(spark, odd).select(*got.columns))


def test_review_counts_stream(spark, odd, scratch):
    got = run_in_two_rounds(spark, odd, scratch, ["hotel_review"], streams.review_counts_stream, "t2", compact_every=1)
    assert spark_rows(got) == spark_rows(jobs.count_reviews(spark, odd).select(*got.columns))


def test_search_counts_stream(spark, odd, scratch):
    got = run_in_two_rounds(spark, odd, scratch, ["search_request"], streams.search_counts_hourly_stream, "t3")
    req = spark.read.parquet(os.path.join(odd, "search_request.parquet")).collect()
    import unicodedata

    def key(k):
        if k is None:
            return None
        s = "".join(c for c in unicodedata.normalize("NFD", k.lower()) if not 0x300 <= ord(c) <= 0x36F)
        return s.replace("đ", "d").replace("ð", "d").strip("".join(map(chr, range(0x21))))

    want = Counter()
    for r in req:
        t = r.requested_at.replace(minute=0, second=0, microsecond=0)
        want[(key(r.key), t)] += 1
    assert spark_rows(got) == Counter({(k, t, n): 1 for (k, t), n in want.items()})


def test_listing_refresh_stream(spark, odd, scratch):
    sources = ["hotel_mapping", "hotel_url", "hotel_price_daily", "province", "provider", "hotel_review"]
    got = run_in_two_rounds(spark, odd, scratch, sources, streams.listing_refresh_stream, "t4", compact_every=2)
    assert spark_rows(got) == spark_rows(jobs.prepare_listings(spark, odd).select(*got.columns))


def test_silent_listings_stream(spark, odd, scratch):
    def expected(rows):
        times = {}
        for r in rows:
            times.setdefault((r.domain_id, r.domain_hotel_id), set()).add(r.crawled_at)
        latest, long = max(t for x in times.values() for t in x), dt.timedelta(days=60)
        found = Counter()
        for key, seen in times.items():
            seen = sorted(seen)
            for last, back in zip(seen, [*seen[1:], None]):
                if (back or latest) - last > long:
                    found[*key, last, back] += 1
        return found

    job = lambda: streams.silent_listings_stream(streams.StreamJob(spark, odd, "t5", stream_dir=scratch, files_per_batch=1, compact_every=2))
    staged = split_source(odd, scratch, "hotel_price_daily", 4)
    arrive(staged[:2])
    half = spark_rows(job())
    assert half == expected(spark.read.parquet(f"{scratch}/hotel_price_daily-*.parquet").collect())
    arrive(staged[2:])
    whole = expected(spark.read.parquet(f"{odd}/hotel_price_daily.parquet").collect())
    assert spark_rows(job()) == whole and half - whole  # late quotes took reports back
    log = streams.StreamJob(spark, odd, "t5", stream_dir=scratch).store
    written = lambda: sorted(os.listdir(log.table_dir("t5").removeprefix("file:") + "/_changes"))
    before = written()
    assert spark_rows(job()) == whole and written() == before
