"""Learned links, free-text search and known prices, against plain versions that look at everything."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staycompare.operators import known_prices, linkage, text_search
from staycompare.plans import jobs
from staycompare.plans.workspace import Workspace
from tests.helpers import diff, spark_rows

MASTER = "id string, province_id int, norm_name string, address string, star_number int"
LISTING = "domain_id int, domain_hotel_id long, province_id int, norm_name string, address string, star_number int"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_links(masters: list, listings: list, street) -> tuple[dict, Counter]:
    """Learn from every single pair, and return the probability of each."""
    patterns = {}
    for m, x in product(masters, listings):
        if m.province_id == x.province_id and m.province_id in range(1, 64):
            both = m.norm_name and x.norm_name
            far = edits(m.norm_name, x.norm_name) if both else 9
            name = "equal" if far == 0 else "near" if far <= 2 else "other"
            same = lambda a, b: "equal" if a is not None and a == b else "other"
            patterns[m.id, x.domain_id, x.domain_hotel_id] = name, same(street(m.address), street(x.address)), same(m.star_number, x.star_number)
    share, match = 0.001, [{"equal": 0.9, "near": 0.05, "other": 0.05}, {"equal": 0.9, "other": 0.1}, {"equal": 0.9, "other": 0.1}]
    pairs = Counter(patterns.values())
    n = sum(pairs.values())
    rest = [Counter() for _ in range(3)]
    for p, k in pairs.items():
        for i, o in enumerate(p):
            rest[i][o] += k / n
    for _ in range(4000):
        chance = {}
        for p in pairs:
            yes, no = share, 1 - share
            for i, o in enumerate(p):
                yes, no = yes * match[i][o], no * rest[i][o]
            chance[p] = yes / (yes + no)
        sure = sum(k * chance[p] for p, k in pairs.items())
        match, rest = [Counter() for _ in range(3)], [Counter() for _ in range(3)]
        for p, k in pairs.items():
            for i, o in enumerate(p):
                match[i][o] += k * chance[p] / sure
                rest[i][o] += k * (1 - chance[p]) / (n - sure)
        share = sure / n
    return {key: chance[p] for key, p in patterns.items()}, pairs


def made_up_hotels(seed: int, hot: int):
    """Made-up hotels with namesakes, misspelt names, missing traits and one very common name."""
    chance = random.Random(seed)
    masters, listings = [], []
    for i in range(60):
        name, road = f"hotel {chance.choice('abcdefgh') * 3} {chance.choice(['lotus', 'palace', 'sunrise'])}", f"{i} road, ward, city"
        masters.append((str(i), chance.choice([1, 2]), name, road, chance.choice([2, 3, 4, None])))
        for k in range(chance.choice([0, 1, 3])):
            typed = name.replace("o", chance.choice(["o", "0", ""]), 1) if chance.random() < 0.5 else name
            listings.append((k, i, masters[-1][1], typed, road if chance.random() < 0.8 else None, masters[-1][4]))
    masters += [(f"h{i}", 1, "hotel", f"{i % 3} quay, x, y", 3) for i in range(hot)] + [("e", 1, "", "", None), ("f", None, "hotel", "0 quay, x, y", 3), ("g", 70, "hotel", None, 3)]
    listings += [(8, i, 1, "hotel", f"{i % 4} quay, x, y", 3 - i % 2) for i in range(hot)] + [(None, 1, 1, None, ", , ", None), (9, 1, 0, "hotel", None, 3)]
    return masters, listings


def street(address: str | None) -> str | None:
    parts = (address or "").lower().split(", ")
    return ", ".join(parts[:2]) or None if len(parts) > 2 else None


@pytest.mark.parametrize("seed, hot", [(1, 0), (2, 25)])
def test_links_equal_learning_from_every_pair(spark, seed, hot):
    masters, listings = made_up_hotels(seed, hot)
    m, x = spark.createDataFrame(masters, MASTER), spark.createDataFrame(listings, LISTING)
    chances, pairs = plain_links(m.collect(), x.collect(), street)
    traits = linkage.traits(m, ["id"]), linkage.traits(x, ["domain_id", "domain_hotel_id"])
    counted = linkage.count_patterns(*traits, linkage.near_names(*traits))
    assert {p: n for p, n in counted.items() if n} == dict(pairs)
    found = {(r.id, r.domain_id, r.domain_hotel_id): r.probability for r in linkage.link_by_evidence(m, x).collect()}
    wanted = {key: p for key, p in chances.items() if p >= 0.5}
    assert wanted and found.keys() == wanted.keys()
    assert all(abs(found[key] - p) < 1e-6 for key, p in wanted.items())


def test_no_links_without_pairs(spark):
    masters, listings = spark.createDataFrame([], MASTER), spark.createDataFrame([(1, 1, 1, "a", None, 3)], LISTING)
    found = linkage.link_by_evidence(masters, listings)
    assert found.columns == ["id", "domain_id", "domain_hotel_id", "probability"] and found.count() == 0


def test_linked_listings_include_misspelt_ones(spark, small):
    found = jobs.link_hotels_by_evidence(spark, small)
    ws = Workspace(spark, small)
    by_name = ws.pairs().select("id", "domain_id", "domain_hotel_id")
    chances, _ = plain_links(ws.named_masters().collect(), ws.named_listings().withColumn("address", F.col("address")).collect(), folded_street(spark, ws))
    assert {(r.id, r.domain_id, r.domain_hotel_id) for r in found.collect()} == {key for key, p in chances.items() if p >= 0.5}
    assert found.join(by_name, ["id", "domain_id", "domain_hotel_id"], "left_anti").count() > 0


def folded_street(spark, ws):
    """The street line of every address, looked up."""
    addresses = ws.masters().select("address").union(ws.listings().select("address")).distinct()
    known = {r.address: r.street for r in addresses.select("address", linkage.street_line("address").alias("street")).collect()}
    return lambda address: known[address] or None


def test_search_reads_only_a_part_of_common_words(spark):
    # Made-up hotels that all share two words, and searches for these alone or with a rare one.
    chance = random.Random(7)
    rare = [f"w{i}" for i in range(300)]
    hotels = [(f"{i}", f"Khách sạn {chance.choice(rare)}", " ".join(chance.choices(rare, k=chance.randint(0, 40))), "<p>khach</p>" * chance.randint(0, 3)) for i in range(2000)]
    weights = text_search.index_weights(spark.createDataFrame(hotels, "id string, name string, address string, description string")).cache()
    words = text_search.index_words(weights, 5)
    texts = ["KHACH san", "san w7 khách", "w1 w2 w3", "w1", "nothing", "", None, "w7 san khach w7", "khach san w1 w2 w3 w4 w5"]
    found = text_search.search_hotels(weights, words, spark.createDataFrame(list(enumerate(texts)), "search_id int, text string"), 5).collect()
    known = {}
    for r in weights.collect():
        known.setdefault(r.id, {})[r.word] = r.weight
    for i, text in enumerate(texts):
        asked = sorted({w.replace("á", "a") for w in (text or "").lower().split()})
        scores = {h: round(sum(x.get(w, 0) for w in asked), 6) for h, x in known.items()}
        best = sorted((-s, h) for h, s in scores.items() if s > 0)[:5]
        got = sorted((r.pos, r.id, r.score) for r in found if r.search_id == i)
        assert [(h, -s) for s, h in best] == [(h, pytest.approx(s, abs=2e-6)) for _, h, s in got]
    # The same answers come from many small parts, and no part passes on more than its best.
    searches = spark.createDataFrame(list(enumerate(texts)), "search_id int, text string")
    assert sorted(text_search.search_hotels(weights, words, searches, 5, 9000, 2).collect()) == sorted(found)
    asked = pa.table({"query": ["khach san"], "words": [["khach", "san"]], "floor": [0.0]})
    assert len(text_search.best_hotels(asked, weights.select("word", "id", "weight").toArrow(), 5)) == 5


def test_prices_of_a_listing_spread_over_many_tasks(spark):
    # One listing has nearly all quotes and crawls, so its last price is carried across ranges.
    chance = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    moment = lambda: start + dt.timedelta(minutes=chance.randrange(5000))
    prices = [(1, 1, dt.date(2026, 2, chance.randint(1, 28)), float(chance.randint(-1, 5)), moment()) for _ in range(600)]
    prices = [p for p in prices if not 1000 < (p[4] - start).total_seconds() / 60 < 3000] + [(2, 1, dt.date(2026, 2, 1), 9.0, start)] * 2
    listings = [(i, 1, 1, moment()) for i in range(400)] + [(1000, None, 1, start), (1001, 2, 1, start), (1002, 3, 1, start), (1003, 2, 1, start - dt.timedelta(1))]
    found = known_prices.price_at_crawl(
        spark.createDataFrame(listings, "id long, domain_id int, domain_hotel_id long, crawled_at timestamp"),
        spark.createDataFrame(prices, "domain_id int, domain_hotel_id long, price_date date, final_amount_min double, crawled_at timestamp"),
    )
    wanted = Counter()
    for i, domain, hotel, at in listings:
        known = [p for p in prices if p[:2] == (domain, hotel) and p[3] > 0 and p[4] <= at]
        best = min(known, key=lambda p: (start - p[4], p[2], p[3]), default=(None,) * 5)
        wanted[i, best[3], best[2], best[4]] += 1
    got = spark_rows(found)
    assert got == wanted, diff(got, wanted)
