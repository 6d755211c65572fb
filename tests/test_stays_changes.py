"""Cheapest stays and catalog changes on hand-worked rows, and over the stored sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staycompare.operators import reports
from staycompare.plans import jobs


def test_cheapest_stays_by_hand(spark):
    day = lambda n: dt.date(2026, 1, 29) + dt.timedelta(n)
    rows = [("a", day(n), p, 1, k) for n, p, k in ((0, 9.0, 1), (1, 5.0, 1), (2, 5.0, 2), (3, 9.0, 1), (5, 1.0, 1), (6, 1.0, 1))]
    rows += [("b", day(0), 1.0, 1, 1), ("b", day(2), 1.0, 1, 1)]
    calendar = spark.createDataFrame(rows, "id string, price_date date, min_price double, domain_id int, domain_hotel_id long")
    assert [tuple(r) for r in reports.cheapest_stays(calendar, 3).collect()] == [("a", day(0), 19.0, 2)]
    assert {tuple(r) for r in reports.cheapest_stays(calendar, 1).collect()} == {("a", day(5), 1.0, 1), ("b", day(0), 1.0, 1)}


def test_catalog_changes_by_hand(spark):
    schema = "id string, min_price double, offers long"
    old = spark.createDataFrame([("same", None, 1), ("gone", 5.0, 2), ("price", 5.0, 1), ("offers", 5.0, 1)], schema)
    new = spark.createDataFrame([("same", None, 1), ("price", None, 1), ("offers", 5.0, 2), ("new", None, 1)], schema)
    assert {tuple(r) for r in reports.catalog_changes(old, new).collect()} == {
        ("gone", "removed", 5.0, None, 2, 0), ("price", "changed", 5.0, None, 1, 1), ("offers", "changed", 5.0, 5.0, 1, 2), ("new", "added", None, None, 0, 1),
    }
    assert reports.catalog_changes(old, old).count() == 0


def test_over_the_sources(spark, small):
    calendar = jobs.hotel_price_calendar(spark, small)
    lowest = {r.id: r.p for r in calendar.groupBy("id").agg(F.min("min_price").alias("p")).collect()}
    assert {r.id: r.total for r in jobs.cheapest_stays(spark, small, 1).collect()} == lowest
    assert jobs.cheapest_stays(spark, small).filter("bookings not between 1 and 3").count() == 0
    changes = jobs.catalog_changes(spark, small).collect()
    assert changes and len({r.id for r in changes}) == len(changes)
    # Everything was crawled after 2000, so there the old build is empty.
    since = jobs.catalog_changes(spark, small, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert {r.id for r in since.collect()} == {r.id for r in jobs.lowest_hotel_price(spark, small).collect()}
