"""Recovered listings and searches, deals and moved tables, on hand-worked rows and over the sources."""

from __future__ import annotations

import datetime as dt
import statistics
import unicodedata

import pytest
from pyspark.sql import functions as F

from staycompare.functions import geo, text
from staycompare.operators import deals, recovery
from staycompare.plans import jobs
from staycompare.plans.refresh import run_refresh
from staycompare.plans.workspace import Workspace
from staycompare.schemas import LISTING_KEY, RAW
from staycompare.sources.raw import Sources, read_source
from staycompare.sources.store import TableStore
from staycompare.streaming import jobs as streams
from tests.helpers import spark_rows

LISTING = "hotel_id string, domain_id int, domain_hotel_id long, province_id int, address string, norm_name string"
PAIR = "id string, domain_id int, domain_hotel_id long"


def test_every_script_folds_alike(spark):
    words = ["서울 호텔", "각가", "ガーデン パレス", "Đà Nẵng", "אָ", "क़िला", "Ἀθῆναι", "𑂚"]
    forms = [(unicodedata.normalize("NFC", w), unicodedata.normalize("NFD", w)) for w in words]
    df = spark.createDataFrame(forms, "a string, b string")
    for fold in (text.fold_text, text.normalize_hotel_name, text.normalize_search_key, geo.address_place):
        assert all(r.a == r.b for r in df.select(fold("a").alias("a"), fold("b").alias("b")).collect())
    bare = lambda w: "".join(c for c in unicodedata.normalize("NFD", w) if not 0x300 <= ord(c) <= 0x36F)
    got = [r[0] for r in df.select(text.strip_accents("a")).collect()]
    assert got == [bare(w) for w in words]


def test_match_by_address_and_discover(spark):
    rows = [
        ("1", 1, 1, 1, "5 Hàng Bài, Hoàn Kiếm, Hà Nội", "lotus"), ("2", 2, 2, 1, "5 hang bai, Hoan Kiem, x", "lotos"),
        ("3", 3, 3, 1, "5 Hàng Bài, Hoàn Kiếm, Hà Nội", "lotosab"), ("4", 4, 4, 1, "5 Hàng Bài, Hoàn Kiếm, Hà Nội", "palace"),
        ("5", None, 5, 1, "7 A, B, C", "inn"), ("6", 1, 6, 1, "7 A, B, C", "inn"), ("7", 1, 7, 1, "no street", "lotus"),
        ("8", 2, 8, 2, "9 A, B, C", "at a master"), ("9", 2, 9, 2, None, "lotus"),
    ]
    listings = spark.createDataFrame(rows, LISTING)
    masters = spark.createDataFrame([("m", 2, "9 a, B, D", "x"), ("n", 1, "9 a, B, D", "x")], "id string, province_id int, address string, norm_name string")
    pairs = spark.createDataFrame([], PAIR)
    linked = recovery.match_by_address(masters, listings, pairs)
    assert [tuple(r) for r in linked.collect()] == [("m", 2, 8, 2, "9 a, b", "x", "at a master")]
    found = recovery.discover_hotels(listings, pairs, linked).collect()
    assert [tuple(r) for r in found] == [("1", 1, "5 hang bai, hoan kiem", "lotos", 3, 3)]
    one = spark.createDataFrame([("z", 2, 2)], PAIR)
    assert recovery.discover_hotels(listings, one, linked).count() == 0


def test_recover_unplaced(spark):
    provinces = spark.createDataFrame([(1, "Hà Nội", "ha noi"), (2, "Lâm Đồng", "lam dong"), (3, "Huế", "hue"), (4, "x", "thua thien hue")], RAW["province"])
    rows = [
        ("a", 1, 1, 0, "Lâm Đồng, 3 Hà Nội street", "k"), ("b", 1, 2, 0, "Thừa Thiên Huế.", None), ("c", 1, 3, 0, "Huếx, xHuế", "k"),
        ("d", 1, 4, 0, "12 Hanoi", ""), ("e", 1, 5, 1, "Hà Nội", "k"), ("f", None, 6, 0, "Đà Lạt", "k"), ("g", 1, 7, 0, None, "k"),
    ]
    masters = spark.createDataFrame([("m", 1, "k"), ("n", 1, "k"), ("o", 1, "")], "id string, province_id int, norm_name string")
    got = recovery.recover_unplaced(spark.createDataFrame(rows, LISTING), masters, provinces, {"hanoi": "ha noi"})
    assert {tuple(r) for r in got.collect()} == {
        (1, 1, "ha noi", 1, 2), (1, 2, "thua thien hue", 4, 0), (1, 4, "hanoi", 1, 0), (None, 6, "da lat", 2, 0)}


def test_answer_town_searches(spark):
    pages = spark.createDataFrame(
        [("ho chi minh", 0, 1, "a", "A", "9", 2.0), ("ho chi minh", 1, 6, "b", "B", "9", 1.0), ("lam dong", 0, 1, "c", "C", "9", 1.0)],
        "province string, page int, pos int, id string, name string, price string, rank double")
    asked = [(1, "SAIGON", 1), (2, " Đà Lạt ", 0), (3, "lam dong", 0), (4, "nowhere", 0), (5, "Quận 1, TP. Hồ Chí Minh, Việt Nam", 0), (6, "saigon", 2), (7, None, 0), (8, "saigon", -1)]
    requests = spark.createDataFrame([(*r, None) for r in asked], RAW["search_request"])
    got = recovery.answer_town_searches(pages, requests, {"saigon": "ho chi minh"})
    assert {(r.request_id, r.province, r.pos, r.id) for r in got.collect()} == {
        (1, "ho chi minh", 1, "b"), (2, "lam dong", 1, "c"), (5, "ho chi minh", 1, "a")}


def test_undominated_equals_brute_force(spark, medium):
    rows = [tuple(r) for r in jobs.undominated_hotels(spark, medium).collect()]
    ws = Workspace(spark, medium)
    lowest = jobs.lowest_hotel_price(spark, medium).select("id", F.col("min_price").alias("p"))
    rated = ws.catalog().join(lowest, "id").join(ws.pages().select("id"), "id")
    every = [tuple(r) for r in rated.select("province", "id", "p", "star_number", "overall_score").collect()]
    beats = lambda a, b: a[0] == b[0] and a[2] <= b[2] and a[3] >= b[3] and a[4] >= b[4] and a[2:] != b[2:]
    assert rows and sorted(rows) == sorted(h for h in every if not any(beats(o, h) for o in every))


def test_price_deals(spark, medium):
    rated = jobs.rate_price_deals(spark, medium).collect()
    before = jobs.daily_lowest_price(spark, medium).filter(F.col("price_date") < jobs.DEALS_FROM)
    middle = statistics.median(r.min_price for r in before.collect())
    error = lambda guess: statistics.median(abs(guess(r) - r.min_price) / r.min_price for r in rated)
    assert rated and error(lambda r: r.expected) <= error(lambda r: middle) / 2
    new = spark.createDataFrame([(1, 1, dt.date(2026, 10, 2), 5.0)], "domain_id int, domain_hotel_id long, price_date date, min_price double")
    assert deals.rate_price_deals(new, jobs.DEALS_FROM, unknown=10.0).first().discount == 0.5


def test_price_drops(spark, small):
    day, at = dt.date(2026, 1, 1), lambda h: dt.datetime(2026, 1, 1, h)
    quotes = [(None, 1, day, at(h), p) for h, p in ((3, 5.0), (1, 9.0), (2, 9.0), (4, 6.0))] + [(None, 2, day, None, 1.0)]
    df = spark.createDataFrame(quotes, "domain_id int, domain_hotel_id long, price_date date, crawled_at timestamp, price double")
    assert [(r.crawled_at, r.old_price, r.new_price) for r in deals.price_drops(df).collect()] == [(at(3), 9.0, 5.0)]
    raw = read_source(spark, small, "hotel_price_daily").filter("final_amount_min > 0")
    whole = deals.price_drops(raw.groupBy(*LISTING_KEY, "price_date", "crawled_at").agg(F.min("final_amount_min").alias("price")))
    assert spark_rows(streams.stream_price_drops(spark, small)) == spark_rows(whole)


def test_moved_tables_keep_everything(spark, small):
    for _ in range(2):
        report = jobs.move_stored_tables(spark, small).collect()
        assert len(report) == 6 and all(r.rows > 0 and r.missing == r.extra == 0 for r in report)
    store = Workspace(spark, small).store
    copied = TableStore(spark, f"{store.root}-orc", "orc")
    assert copied.read("catalog").schema == store.read("catalog").schema
    from staycompare.operators.search import search_province
    found = lambda s: [tuple(r) for r in search_province(s.read("catalog"), "Hà Nội").collect()]
    assert found(copied) == found(store) != []


@pytest.mark.parametrize("version", ["first", None])
def test_refresh_from_dataframes(spark, small, scratch, version):
    tables = {name: read_source(spark, small, name) for name in RAW if name != "search_request"}
    store = TableStore(spark, scratch)
    got = run_refresh(spark, Sources(spark, tables=tables, version=version), store)
    assert spark_rows(got) == spark_rows(jobs.build_catalog(spark, small))
    number = store.current("listings")[0]
    run_refresh(spark, Sources(spark, tables=tables, version=version), store)
    assert store.current("listings")[0] == (number if version else number + 1)
