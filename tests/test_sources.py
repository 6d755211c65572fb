"""Readers: declared types, partitioned JDBC reads, cached searches, legacy paging."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staycompare.operators import search
from staycompare.plans import jobs
from staycompare.plans.workspace import Workspace
from staycompare.sources.raw import conform, scan_jdbc
from staycompare.schemas import RAW
from tests.helpers import spark_rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_values_that_do_not_fit_become_null(spark):
    df = spark.createDataFrame([("12", "x", "2026-01-02"), ("3.7", "99999999999", "bad")], "a string, b string, c string")
    schema = RAW["hotel_url"]
    out = conform(df.select(F.col("a").alias("domain_id"), F.col("b").alias("domain_hotel_id"), F.col("c").alias("url")), schema)
    assert [tuple(r) for r in out.collect()] == [(12, None, "2026-01-02"), (None, 99999999999, "bad")]


def test_partitioned_jdbc_read(spark, odd):
    # An in-memory embedded database of this JVM; nothing listens on a port.
    url = "jdbc:derby:memory:staycompare;create=true"
    src = spark.read.parquet(f"{odd}/hotel_url.parquet").select("domain_id", "domain_hotel_id", "url")
    src.write.jdbc(url, "HOTEL_URL", mode="overwrite", properties=DERBY)
    df = scan_jdbc(spark, url, "HOTEL_URL", DERBY, "domain_hotel_id", 0, 10_000_000, 4)
    assert df.rdd.getNumPartitions() == 4
    assert spark_rows(df.toDF(*src.columns)) == spark_rows(src)


def test_cached_catalog_is_released(spark, odd):
    cat = jobs.build_catalog(spark, odd)
    with search.cached_catalog(cat) as held:
        assert held.is_cached
        a = search.search_province(held, "ha noi", 0).collect()
        b = search.search_province(held, "Hà Nội", 0).collect()
        assert a == b
    assert not cat.is_cached


def test_legacy_page_uses_except_and_short_pages(spark, odd):
    legacy = Workspace(spark, odd, label="-legacy", compat=True).catalog()
    flat = legacy.filter("province = 'ha noi' AND price <> '0'").orderBy(F.col("rank").desc(), "id").collect()
    for page in (0, 1):
        got = search.legacy_page(legacy, "ha noi", page).collect()
        window = flat[page * 5: page * 5 + 5]
        complete = [r.id for r in window if all(r[c] is not None for c in legacy.columns)]
        assert [r.id for r in got] == complete
    with pytest.raises(ValueError):
        search.legacy_page(legacy, "ha noi", -1)
    seen = legacy.select("id").limit(3)
    assert legacy.select("id").count() - search.except_seen(legacy.select("id"), seen).count() == 3
