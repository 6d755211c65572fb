"""The varied first page against the best of all choices in small provinces."""

from __future__ import annotations

import random
from itertools import combinations

from staycompare.operators import variety
from staycompare.plans import jobs


def coverage(chosen: list, hotels: list) -> int:
    like = lambda h, q: (h.stars == q.stars, abs(h.price - q.price) <= 0.2 * q.price, h.area is not None and h.area == q.area)
    return sum(any(x) for q in hotels for x in zip(*(like(h, q) for h in chosen)))


def check(hotels: list, found: list, k: int) -> None:
    for province in {h.province for h in hotels}:
        own = {h.id: h for h in hotels if h.province == province}
        page = sorted((r.pos, r.id, r.gain) for r in found if r.province == province)
        assert [p for p, _, _ in page] == list(range(1, min(k, len(own)) + 1)) and len({i for _, i, _ in page}) == len(page)
        chosen = [own[i] for _, i, _ in page]
        steps = [0, *(coverage(chosen[: n + 1], list(own.values())) for n in range(len(chosen)))]
        assert [g for _, _, g in page] == [b - a for a, b in zip(steps, steps[1:])]
        if len(own) <= 12:
            assert steps[-1] >= 0.63 * max(coverage(c, list(own.values())) for c in combinations(own.values(), len(chosen)))


def test_varied_pages(spark):
    chance = random.Random(2)
    # Made-up hotels; one province has a single hotel, another two that are alike.
    rows = [(chance.choice("ab"), str(i), chance.randint(1, 5), float(chance.choice([100, 120, 125, 150, 240, 300, 900])), chance.choice(["x", "y", "z", None])) for i in range(22)]
    rows += [("c", "1", 3, 10.0, None), ("d", "1", 3, 10.0, "x"), ("d", "2", 3, 10.0, "x")] + [("e", str(i), i % 4, 100.0 + i, None) for i in range(200)]
    hotels = spark.createDataFrame(rows, "province string, id string, stars int, price double, area string")
    check(hotels.collect(), variety.varied_page(hotels, 3).collect(), 3)
    assert variety.varied_page(hotels.limit(0)).count() == 0


def test_area(spark):
    rows = [("1 A, Hoàn Kiếm, Hà Nội", "hoan kiem"), ("a, b", None), (None, None), ("a, , b", ""), ("a, b, c, d", "b")]
    found = spark.createDataFrame(rows, "address string, area string").select(variety.area("address").alias("got"), "area").collect()
    assert all(r.got == r.area for r in found)


def test_varied_first_page_job(spark, small):
    found = jobs.varied_first_page(spark, small)
    pages = jobs.search_all_pages(spark, small)
    assert found.count() == sum(min(5, r["count"]) for r in pages.groupBy("province").count().collect())
    assert found.join(pages, ["province", "id"], "left_anti").count() == 0
