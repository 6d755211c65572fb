"""Text rules, scores and formats on hand-worked vectors."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from staycompare.functions import geo, scoring, text

NAMES = [
    ("Khách sạn Hoa Sen", "hotel hoa sen"),
    ("Nhà nghỉ Đông Đô", "mini hotel dong do"),
    ("Nhà dân Sa Pa", "home stay sa pa"),
    ("Lotus Inn (Khách sạn Hoa Sen)", "hotel hoa sen"),
    ("Hoa Sen, Đà Lạt", "da lat"),
    ("Hoa Sen, ", "hoa sen"),
    ("Hoa Sen (cũ", ""),
    ("Nhà Đăng", "nha dang"),
    ("Nhà Danh", "home stayh"),
    (unicodedata.normalize("NFD", "Khách sạn Huế"), "hotel hue"),
    (", , ", ""),
    ("((", ""),
    ("\tHotel  Mai \n", "hotel  mai"),
    ("A (b)\nc (d)", "d"),
    (None, None),
]

ADDRESSES = [
    ("Hoàn Kiếm, Hanoi, Vietnam", "ha noi", "ha noi"),
    ("Quận 1, TP. Hồ Chí Minh, Việt Nam", "ho chi minh", "ho chi minh"),
    ("Ho Chi Minh City", "ho chi minh", "ho chi minh"),
    ("Thành phố Đà Nẵng, 550000", "da nang", "da nang"),
    ("Phường 3, Đà Lạt, Việt Nam", "da lat", "lam dong"),
    ("Nha Trang (và vùng lân cận)", "nha trang", "khanh hoa"),
    ("Tỉnh Bà Rịa - Vũng Tàu", "ba ria vung tau", "ba ria vung tau"),
    ("Phú Quốc, Việt Nam", "phu quoc", "kien giang"),
    ("Sa Pa (Lào Cai)", "lao cai", "lao cai"),
    ("Đồng Nai, Xã Trảng Bom, Việt Nam", "dong nai", "dong nai"),
    ("An Giang, Phum Banteai Dek", "an giang", "an giang"),
    ("Đông Hưng, Trung Quốc", "trung quoc", "trung quoc"),
    ("Ha Tinh Province", "ha province", "ha province"),
    ("Gia Cẩm, Việt Trì, Phú Thọ", "gia cam", "gia cam"),
    ("Q.1", "q", "q"),
    ("Hội An", "hoi an", "quang nam"),
    (",", ",", ","),
    (", ", "", ""),
    (None, None, None),
]


def test_hotel_names(spark):
    df = spark.createDataFrame(NAMES, "name string, want string")
    for r in df.select("want", text.normalize_hotel_name("name").alias("got")).collect():
        assert r.got == r.want


def test_addresses_and_aliases(spark):
    df = spark.createDataFrame(ADDRESSES, "address string, place string, province string")
    out = geo.with_address_place(df, "address", "got").withColumn("prov", geo.resolve_alias("got"))
    for r in out.collect():
        assert (r.got, r.prov) == (r.place, r.province), r.address


def test_legacy_aliases(spark):
    df = spark.createDataFrame([("phu quoc",), ("hoi an",)], "p string")
    got = [r[0] for r in df.select(geo.resolve_alias("p", compat=True)).collect()]
    assert got == ["kien gian", "ninh binh"]


@pytest.mark.parametrize(
    "html, want",
    [
        ('<p>Near <a href="/x">beach</a></p>', 'Near <a href="/x">beach</a>'),
        ("<b>A</b>&amp;<br/>B", "A&amp;B"),
        ('<A HREF="x">up</A>', "up"),
        ("<script>f()</script>ok", "f()ok"),
        ("a <b\nc> d", "a <b\nc> d"),
        ("<a b <i>x</i></a>", "<a b <i>x</a>"),
        ("x<b <i>y", "xy"),
        ("<a><abbr>t</abbr></a></a x><>1 < 2 > 3", "<a>t</a></a x>1  3"),
        ("a > b < c", "a > b < c"),
        (" \t<i></i> ", ""),
        ("", ""),
        (None, ""),
    ],
)
def test_strip_html(spark, html, want):
    df = spark.createDataFrame([(html,)], "h string")
    assert df.select(text.strip_html("h")).first()[0] == want


def test_fold_is_idempotent_and_form_blind(spark):
    words = ["Đà Nẵng", "Hồ Chí Minh", "ÐÔNG", "ł ø"]
    rows = [(w, unicodedata.normalize("NFD", w)) for w in words]
    df = spark.createDataFrame(rows, "a string, b string")
    out = df.select(
        text.fold_text("a").alias("fa"), text.fold_text("b").alias("fb"), text.fold_text(text.fold_text("a")).alias("ff")
    ).collect()
    assert [r.fa for r in out] == ["da nang", "ho chi minh", "dong", "ł ø"]
    assert all(r.fa == r.fb == r.ff for r in out)


def test_search_keys(spark):
    df = spark.createDataFrame([(" Hà Nội ",), ("Đà Nẵng",), (unicodedata.normalize("NFD", "HÀ NỘI"),)], "k string")
    assert [r[0] for r in df.select(text.normalize_search_key("k")).collect()] == ["ha noi", "da nang", "ha noi"]


def test_scores_and_formats(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, 1, 8.0, 8.0), (-1, -1, -1, -1, -1.0, -1.0), (None, 1, 1, 1, 8.0, 8.0)],
        "a int, b int, c int, d int, e double, f double",
    )
    s = [r[0] for r in df.select(scoring.service_score("a", "b", "c", "d", "e", "f")).collect()]
    assert round(s[0], 6) == 0.660756 and s[1] == 0.5 and s[2] is None
    p = spark.createDataFrame([(0.0,), (1e6,), (2e6,), (None,)], "p double")
    assert [None if r[0] is None else round(r[0], 6) for r in p.select(scoring.price_score("p")).collect()] == [
        0.5, 0.622459, 0.731059, None]
    r = spark.range(1).select(scoring.value_rank(F.lit(s[0]), scoring.price_score(F.lit(1e6)))).first()[0]
    assert round(r, 6) == 1.061525
    t = spark.createDataFrame([(1200000.0,), (2.5,), (3.5,), (0.0,), (None,)], "p double")
    assert [r[0] for r in t.select(scoring.price_text("p")).collect()] == ["1,200,000", "2", "4", "0", None]


def test_offer_map_and_price_key(spark):
    df = spark.createDataFrame([("alpha", "1", None, "h7", 2)], "p string, pr string, u string, h string, d int")
    row = df.select(
        scoring.offer_map("p", "pr", "u").alias("m"),
        scoring.price_key("h", "d", F.to_date(F.lit("2020-09-15"))).alias("k"),
        scoring.price_key("h", F.lit(None).cast("int"), F.to_date(F.lit("2020-09-15"))).alias("n"),
    ).first()
    assert row.m == {"provider": "alpha", "price": "1", "url": ""}
    assert row.k == "h7_2_2020-09-15" and row.n is None
