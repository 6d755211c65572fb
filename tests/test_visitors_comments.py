"""Recommendations, appeal, telling phrases and estimated ratings against plain single-machine versions."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from staycompare.operators import visitors
from staycompare.plans import jobs
from staycompare.sources.raw import read_source


@pytest.mark.parametrize("many", [0, 3, 8])
def test_busy_visitors_change_only_how_pairs_are_counted(spark, many):
    rng = np.random.default_rng(5)
    seen = {(int(v), int(h)) for v in range(40) for h in rng.choice(60, 2 + (v % 8 == 0) * 28, replace=False)}
    opened = spark.createDataFrame(sorted(seen), "visitor_id long, hotel_id long")
    by_hotel = defaultdict(set)
    for visitor, hotel in seen:
        by_hotel[hotel].add(visitor)
    want = set()
    for hotel, own in by_hotel.items():
        others = [(-len(own & x) / len(own | x), -len(own & x), other) for other, x in by_hotel.items() if other != hotel and len(own & x) >= 2]
        want |= {(hotel, pos, other, -common, round(-score, 9)) for pos, (score, common, other) in enumerate(sorted(others)[:5], 1)}
    got = visitors.recommend_hotels(opened, many=many).collect()
    assert {(r.hotel_id, r.pos, r.other_id, r.common, round(r.score, 9)) for r in got} == want


def plain_appeal(rows):
    """Newton steps on all numbers at once."""
    places, hotels = sorted({r.pos for r in rows}), sorted({r.hotel_id for r in rows})
    design = np.zeros((len(rows), len(places) + len(hotels)))
    for i, r in enumerate(rows):
        design[i, places.index(r.pos)] = design[i, len(places) + hotels.index(r.hotel_id)] = 1
    opened, at = np.array([r.opened_at is not None for r in rows]), np.zeros(design.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-design @ at))
        curve = design.T @ (design * (chance * (1 - chance))[:, None]) + np.eye(len(at))
        at -= np.linalg.solve(curve, design.T @ (chance - opened) + at)
    first = at[places.index(1)] if 1 in places else 0.0
    return {h: 1 / (1 + math.exp(-(first + at[len(places) + i]))) for i, h in enumerate(hotels)}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_appeal_equals_fitting_all_numbers_at_once(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = read_source(spark, base, "shown_hotel").filter("hotel_id IS NOT NULL").distinct().collect()
    got = jobs.learn_hotel_appeal(spark, base).collect()
    want = plain_appeal(rows)
    assert {r.hotel_id: (r.shown, r.opened) for r in got} == {
        h: (sum(r.hotel_id == h for r in rows), sum(r.hotel_id == h and r.opened_at is not None for r in rows)) for h in want
    }
    assert max(abs(r.appeal - want[r.hotel_id]) for r in got) < 1e-7


def test_appeal_without_a_first_place_and_without_rows(spark):
    shown = spark.createDataFrame([(1, 2, 7, 1.0, None), (2, 2, 7, 1.0, None), (3, 3, None, 1.0, None)], "search_id long, pos int, hotel_id long, price double, opened_at timestamp")
    (row,) = visitors.learn_hotel_appeal(shown).collect()
    assert (row.hotel_id, row.shown, row.opened) == (7, 2, 0) and 0 < row.appeal < 0.5
    assert visitors.learn_hotel_appeal(shown.limit(0)).collect() == []


def fold(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if not "\u0300" <= c <= "\u036f")
    return plain.lower().replace("đ", "d").replace("ð", "d")


def plain_phrases(texts, owners, least=5):
    """Every phrase of every comment, counted one by one."""
    having = {}
    for comment, text in texts.items():
        clauses = [re.split(" +", c) for c in re.findall(r"[^\W_]+(?: +[^\W_]+)*", fold(text))]
        having[comment] = {tuple(c[i:j]) for c in clauses for i in range(len(c)) for j in range(i + 2, len(c) + 1)}
    everywhere = Counter(p for phrases in having.values() for p in phrases)
    found, every = {}, len(texts)
    for hotel, of_hotel in owners.items():
        n = len(of_hotel)
        counts = {p: a for p, a in Counter(p for c in of_hotel for p in having[c]).items() if a >= least}
        inside = {(q, a) for p, a in counts.items() for q in (p[1:], p[:-1])}
        for p, a in counts.items():
            b = everywhere[p]
            cells = [(a, n, b), (n - a, n, every - b), (b - a, every - n, b), (every - n - b + a, every - n, every - b)]
            score = 2 * sum(o * math.log(o * every / (row * column)) for o, row, column in cells if o)
            if (p, a) not in inside and a * every > b * n and score >= 10.83:
                found[hotel, " ".join(p)] = (a, round(score, 6))
    return found


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_telling_phrases_equal_counting_every_phrase(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = read_source(spark, base, "guest_comment").filter("text IS NOT NULL").collect()
    hotels = defaultdict(set)
    for r in jobs.match_hotels(spark, base).collect():
        hotels[r.domain_id, r.domain_hotel_id].add(r.id)
    owners = defaultdict(set)
    for r in rows:
        for hotel in hotels.get((r.domain_id, r.domain_hotel_id), ()):
            owners[hotel].add(r.comment_id)
    got = jobs.telling_phrases(spark, base).collect()
    assert {(r.id, r.phrase): (r.comments, round(r.score, 6)) for r in got} == plain_phrases({r.comment_id: r.text for r in rows}, owners)
    assert len(got) == len({(r.id, r.phrase) for r in got})


def test_estimated_ratings_beat_the_median(spark, data_root):
    base = f"{data_root}/sf0.1"
    known = {r.comment_id: r for r in read_source(spark, base, "guest_comment").filter("text IS NOT NULL").collect()}
    since = jobs.SPLIT_AT.replace(tzinfo=None)
    median = statistics.median(r.rating for r in known.values() if r.rating is not None and r.written_at < since)
    got = {r.comment_id: r.estimate for r in jobs.estimate_guest_ratings(spark, base).collect()}
    assert got.keys() == {i for i, r in known.items() if r.written_at >= since}
    rated = [(e, known[i].rating) for i, e in got.items() if known[i].rating is not None]
    error, plain = (statistics.mean(abs(x - rating) for x, rating in pairs) for pairs in (rated, [(median, r) for _, r in rated]))
    assert all(1 <= e <= 10 for e in got.values()) and error <= 0.6 * plain, (error, plain)
