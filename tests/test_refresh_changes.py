"""What a refresh does when its inputs change between runs, and sources stored as folders of part files."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from staycompare.plans import jobs
from staycompare.plans.workspace import Workspace
from staycompare.streaming import jobs as streams


def copy_sources(small: str, scratch: str) -> str:
    """A copy whose files can be replaced, also where the originals are read-only."""
    folder = os.path.join(scratch, "raw")
    os.mkdir(folder)
    for name in os.listdir(small):
        shutil.copyfile(os.path.join(small, name), os.path.join(folder, name))
    return folder


def test_delisted_hotels_leave_the_search(spark, small, scratch):
    folder = copy_sources(small, scratch)
    before = {r.id for r in jobs.refresh_catalog(spark, folder).select("id").collect()}
    listings = spark.read.parquet(f"{small}/hotel_mapping.parquet").filter(F.col("domain_hotel_id") % 2 == 0)
    listings.write.mode("overwrite").parquet(f"{folder}/hotel_mapping.parquet")
    for build in (jobs.build_catalog, jobs.rebuild_catalog):
        after = {r.id for r in build(spark, folder).select("id").collect()}
        assert after < before
        assert {r.id for r in jobs.search_all_pages(spark, folder).select("id").collect()} <= after
        merged = {r.id for r in Workspace(spark, folder).store.read("catalog").select("id").collect()}
        assert merged == (before if build is jobs.build_catalog else after)


def test_a_logged_search_does_not_refresh(spark, small, scratch):
    folder = copy_sources(small, scratch)
    jobs.refresh_catalog(spark, folder)
    workspace = Workspace(spark, folder)
    versions = lambda: [workspace.store.current(t) for t in ("listings", "catalog", "catalog_build")]
    stored = versions()
    requests = spark.read.parquet(f"{small}/search_request.parquet")
    requests.union(requests.limit(1)).write.mode("overwrite").parquet(f"{folder}/search_request.parquet")
    jobs.search_province(spark, folder).collect()
    assert versions() == stored
    prices = spark.read.parquet(f"{small}/hotel_price_daily.parquet")
    prices.limit(10).write.mode("overwrite").parquet(f"{folder}/hotel_price_daily.parquet")
    jobs.search_province(spark, folder).collect()
    assert versions() != stored


def test_streams_read_folders_of_part_files(spark, small, scratch):
    folder = copy_sources(small, scratch)
    spark.read.parquet(f"{small}/hotel_review.parquet").repartition(3).write.mode("overwrite").parquet(f"{folder}/hotel_review.parquet")
    found = streams.stream_review_counts(spark, folder)
    expected = jobs.count_reviews(spark, small).select(*found.columns)
    assert found.count() > 0 and found.exceptAll(expected).count() == 0 == expected.exceptAll(found).count()
