"""Estimates stay within their stated bounds of the exact values."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from staycompare.functions.text import normalize_search_key
from staycompare.operators.approx import top_search_keys
from staycompare.plans import jobs


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_distinct_reviews_within_two_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    est = {r.domain_id: r for r in jobs.approx_distinct_reviews_per_provider(spark, base).collect()}
    raw = spark.read.parquet(f"{base}/hotel_review.parquet")
    exact = raw.groupBy("domain_id").agg(F.count_distinct("review_id").alias("d"), F.count(F.lit(1)).alias("n"))
    for r in exact.collect():
        assert abs(est[r.domain_id].distinct_reviews - r.d) <= 0.02 * r.d
        assert est[r.domain_id].rows == r.n


def test_distinct_places_daily_within_two_percent(spark, medium):
    got = {r.day: r for r in jobs.approx_distinct_places_daily(spark, medium).collect()}
    raw = spark.read.parquet(f"{medium}/search_request.parquet")
    exact = raw.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(normalize_search_key("key")).alias("d")
    )
    for r in exact.collect():
        assert got[r.day].requests == r.n and abs(got[r.day].places - r.d) <= 0.02 * r.d


def test_price_quantiles_pick_values_near_the_rank(spark, medium):
    got = {r.province: r for r in jobs.approx_price_quantiles_per_province(spark, medium).collect()}
    listings = jobs.prepare_listings(spark, medium).select("domain_id", "domain_hotel_id", "province")
    prices = spark.read.parquet(f"{medium}/hotel_price_daily.parquet").filter("final_amount_min > 0")
    values = {}
    for r in prices.join(listings, ["domain_id", "domain_hotel_id"]).collect():
        values.setdefault(r.province, []).append(r.final_amount_min)
    assert set(values) == set(got)
    for prov, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[prov].n == n
        for q, v in ((0.5, got[prov].p50), (0.9, got[prov].p90)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_search_keys_error_bound(spark, medium):
    got = jobs.approx_top_search_keys(spark, medium).collect()
    raw = spark.read.parquet(f"{medium}/search_request.parquet").filter("key IS NOT NULL")
    counts = Counter(r.k for r in raw.select(normalize_search_key("key").alias("k")).collect())
    n = sum(counts.values())
    assert len(got) <= 10
    for r in got:
        assert abs(r.est - counts[r.norm_key]) <= 0.001 * n
    tenth = sorted(counts.values(), reverse=True)[9]
    must = {k for k, c in counts.items() if c > tenth + 0.002 * n}
    assert must <= {r.norm_key for r in got}


def test_top_keys_bound_with_few_tracked(spark):
    # Made-up keys: a few heavy ones over a long tail, spread over several tasks.
    rows = [("k%d" % (i % 7),) for i in range(3000)] + [("tail%d" % i,) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string").repartition(6)
    got = {r.norm_key: r.est for r in top_search_keys(df, top=7, tracked=64).collect()}
    n = len(rows)
    for i in range(7):
        true = sum(1 for (k,) in rows if k == "k%d" % i)
        assert true - n / 51 <= got["k%d" % i] <= true
