"""Catalog roll-up, search and JSON export, against DuckDB and a hand-worked case."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from staycompare.operators import search
from staycompare.plans import jobs
from staycompare.plans.reference_sql import CATALOG, price_text
from staycompare.plans.workspace import Workspace
from staycompare.schemas import RAW, RESULT_FIELDS
from tests.helpers import diff, duck_rows, spark_rows

CATALOG_SQL = f"WITH {CATALOG} SELECT * FROM catalog"
OFFERS_SQL = f"""WITH {CATALOG}
SELECT id, list([coalesce(domain, ''),
                 coalesce(CASE WHEN final_amount_min IS NOT NULL THEN {price_text('final_amount_min')} END, ''),
                 coalesce(url, '')] ORDER BY opos) AS offers
FROM ordered GROUP BY id"""


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_catalog_matches_reference(spark, request, folder):
    base = request.getfixturevalue(folder)
    cat = jobs.build_catalog(spark, base)
    flat = [c for c in cat.columns if c != "suggest"]
    got, want = spark_rows(cat, flat), duck_rows(base, CATALOG_SQL, flat)
    assert got == want, diff(got, want)
    offers = cat.selectExpr("id", "transform(suggest, m -> array(m['provider'], m['price'], m['url'])) AS offers")
    got, want = spark_rows(offers), duck_rows(base, OFFERS_SQL, ["id", "offers"])
    assert got == want, diff(got, want)
    assert all(set(m) == {"provider", "price", "url"} for r in cat.select("suggest").collect() for m in r.suggest)


def test_collect_and_build_offers(spark, odd):
    coll = jobs.collect_offers(spark, odd)
    cat = jobs.build_catalog(spark, odd)
    by_id = {r.id: r.suggest for r in cat.collect()}
    for r in coll.collect():
        assert r.n == len(r.suggest) and r.suggest == by_id[r.id]
    offers = jobs.build_offers(spark, odd).collect()
    listings = {(r.domain_id, r.domain_hotel_id): r for r in jobs.prepare_listings(spark, odd).collect()}
    assert len(offers) == len(listings)
    for r in offers:
        l = listings[(r.domain_id, r.domain_hotel_id)]
        assert r.offer["provider"] == (l.domain or "") and r.offer["url"] == (l.url or "")


def test_pages_cover_each_province(spark, medium):
    pages = jobs.search_all_pages(spark, medium).collect()
    cat = search.searchable(jobs.build_catalog(spark, medium)).collect()
    by_prov = {}
    for r in cat:
        by_prov.setdefault(r.province, []).append(r)
    assert len(pages) == len(cat)
    for prov, rows in by_prov.items():
        ranked = sorted(rows, key=lambda r: (-r.rank, r.id))
        mine = sorted((p for p in pages if p.province == prov), key=lambda p: p.pos)
        assert [p.pos for p in mine] == list(range(1, len(rows) + 1))
        assert [p.id for p in mine] == [r.id for r in ranked]
        assert all(p.page == (p.pos - 1) // 5 for p in mine)


def test_search_province_equals_its_pages(spark, medium):
    pages = jobs.search_all_pages(spark, medium).filter("province = 'ha noi'").collect()
    for page in (0, 1, 100):
        got = jobs.search_province(spark, medium, "  HÀ NỘI ", page).collect()
        want = sorted((p for p in pages if p.page == page), key=lambda p: p.pos)
        assert [(r.pos, r.id) for r in got] == [(p.pos, p.id) for p in want]
        assert got == jobs.search_province(spark, medium, "ha noi", page).collect()
    with pytest.raises(ValueError):
        jobs.search_province(spark, medium, "ha noi", -1)


def test_search_reads_one_province_folder(spark, medium):
    df = jobs.search_province(spark, medium)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(province" in plan and "ha noi" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_export_json_documents(spark, medium):
    docs = jobs.export_search_json(spark, medium).collect()
    pages = jobs.search_all_pages(spark, medium).collect()
    cat = {r.id: r for r in jobs.build_catalog(spark, medium).collect()}
    assert len(docs) == len({(p.province, p.page) for p in pages})
    for d in docs:
        hotels = json.loads(d.json)
        want = sorted((p for p in pages if p.province == d.province and p.page == d.page), key=lambda p: p.pos)
        assert [h["id"] for h in hotels] == [p.id for p in want]
        for h in hotels:
            assert set(h) == set(RESULT_FIELDS)
            row = cat[h["id"]]
            assert h["suggest"] == [dict(m) for m in row.suggest]
            assert h["price"] == row.price and abs(h["rank"] - row.rank) <= 1e-9 * abs(row.rank)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _small_case(spark, folder):
    """Two Hà Nội masters and five listings; the expected pages are worked out by hand."""
    t = dt.datetime(2026, 1, 1)
    _write(spark, folder, "province", [(1, "Hà Nội", "ha noi")])
    _write(spark, folder, "provider", [(1, "alpha"), (2, "beta")])
    master = [(1, 1, "Khách sạn Hoa Sen", "1 Lê Lợi, Hà Nội", 4, 8.5, "14:00", "12:00", "<p>x</p>", t),
              (2, 1, "Khách sạn Mai", "2 Lê Lợi, Hà Nội", 3, 7.0, "14:00", "12:00", None, t)]
    _write(spark, folder, "hotel_master", master)
    addr = "Hoàn Kiếm, Hanoi, Vietnam"
    listings = [(10, 1, 10, "Hotel Hoa Sen"), (11, 2, 11, "KHÁCH SẠN HOA SEN"), (12, 1, 12, "Hotel Hoa Sem"),
                (20, 1, 20, "Hotel Mai"), (21, 2, 21, "Hotel Mai")]
    _write(spark, folder, "hotel_mapping",
           [(i, d, h, n, addr, 4, 8.0, "14:00", "12:00", t) for i, d, h, n in listings])
    _write(spark, folder, "hotel_url", [(d, h, f"https://p{d}.example/{h}") for _, d, h, _ in listings])
    day = dt.date(2026, 3, 1)
    prices = [(1, 10, 1_200_000.0), (1, 10, 1_500_000.0), (2, 11, 950_000.0), (1, 12, 100_000.0), (1, 20, 2_000_000.0)]
    _write(spark, folder, "hotel_price_daily", [(d, h, day, p, t) for d, h, p in prices])
    _write(spark, folder, "hotel_service", [(i, 0, 1, 1, 0, 1, 1) for i, _, _, _ in listings])
    _write(spark, folder, "hotel_quality", [(i, 8.0, 8.0) for i, _, _, _ in listings])
    _write(spark, folder, "hotel_review", [(1, 1, 10, 9.0, t, "good")])
    _write(spark, folder, "search_request", [(1, "Hà Nội", 0, t), (2, "ha noi", 1, t)])


def test_small_case_default_and_compat(spark, scratch):
    _small_case(spark, scratch)
    got = jobs.search_province(spark, scratch, "Hà Nội", 0).collect()
    assert [(r.id, r.provider, r.price, round(r.rank, 6), len(r.suggest)) for r in got] == [
        ("1", "beta", "950,000", 1.071671, 2),
        ("2", "alpha", "2,000,000", 0.903835, 2),
    ]
    assert got[1].suggest[1] == {"provider": "beta", "price": "", "url": "https://p2.example/21"}
    assert jobs.search_province(spark, scratch, "Hà Nội", 1).count() == 0
    legacy = Workspace(spark, scratch, label="-legacy", compat=True).catalog()
    old = search.search_province(legacy, "Hà Nội", 0, compat=True).collect()
    assert [(r.id, r.price) for r in old] == [("1", "1,200,000")]


def test_export_folder_has_one_line_per_page(spark, odd):
    docs = jobs.export_search_json(spark, odd)
    ws = Workspace(spark, odd)
    folder = ws.store.current("search_json")[2]
    lines = spark.read.text(folder).collect()
    parsed = {(r.province, json.loads(r.value)["page"]): json.loads(r.value)["hotels"] for r in lines}
    assert parsed == {(d.province, d.page): json.loads(d.json) for d in docs.collect()}


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_legacy_catalog_matches_reference(spark, request, folder):
    from staycompare.plans.reference_sql import catalog_ctes

    base = request.getfixturevalue(folder)
    cat = jobs.build_catalog_legacy(spark, base)
    flat = [c for c in cat.columns if c != "suggest"]
    ctes = catalog_ctes(compat=True)
    got, want = spark_rows(cat, flat), duck_rows(base, f"WITH {ctes} SELECT * FROM catalog", flat)
    assert got == want, diff(got, want)
    offers_sql = f"""WITH {ctes}
SELECT id, list([coalesce(domain, ''), coalesce({price_text('final_amount_min')}, ''), coalesce(url, '')]
                ORDER BY opos) AS offers
FROM ordered GROUP BY id"""
    offers = cat.selectExpr("id", "transform(suggest, m -> array(m['provider'], m['price'], m['url'])) AS offers")
    got, want = spark_rows(offers), duck_rows(base, offers_sql, ["id", "offers"])
    assert got == want, diff(got, want)
