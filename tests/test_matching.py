"""Fuzzy and cascade matching equal a brute-force comparison of every pair in a province."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from staycompare.operators.matching import candidates, cascade_match_hotels, fuzzy_match_hotels, matchable, similar_names, with_probes
from staycompare.plans.workspace import Workspace
from tests.helpers import spark_rows

COLS = ["id", "domain_id", "domain_hotel_id", "province_id", "master_name", "listing_name", "distance"]


def brute_force(masters, listings, k):
    m = matchable(masters).select("id", "province_id", F.col("norm_name").alias("master_name"))
    ls = matchable(listings).select(
        "domain_id", "domain_hotel_id", F.col("province_id").alias("lp"), F.col("norm_name").alias("listing_name")
    )
    pairs = m.join(ls, m.province_id == ls.lp).withColumn("distance", F.levenshtein("master_name", "listing_name"))
    return pairs.filter(F.col("distance") <= k).select(*COLS)


def names(spark, rows, side):
    if side == "master":
        return spark.createDataFrame([(str(i), p, n) for i, (p, n) in enumerate(rows)], "id string, province_id int, norm_name string")
    return spark.createDataFrame(
        [(1, i, p, n) for i, (p, n) in enumerate(rows)], "domain_id int, domain_hotel_id bigint, province_id int, norm_name string"
    )


LONG = "grand riverside boutique hotel and spa da nang"
MASTER_NAMES = [(1, "hotel sao 12"), (1, "hotel sao 13"), (1, "ab"), (1, "a"), (2, "hotel sao 12"), (1, LONG),
                (1, LONG.replace("boutique", "boutiqe")), (1, "x" * 60), (1, ""), (3, "đa")]
LISTING_NAMES = [(1, "hotel sao 12"), (1, "hotel sao 1"), (1, "b"), (1, "ba"), (1, LONG), (1, LONG + "s"),
                 (1, LONG[1:]), (1, LONG.replace("spa", "sap")), (1, "x" * 59 + "y"), (1, "x" * 62), (1, ""),
                 (2, "hotel sao 21"), (3, "da"), (3, "đa")]


@pytest.mark.parametrize("k", [0, 1, 2])
def test_fuzzy_equals_brute_force_on_handmade_names(spark, k):
    m, ls = names(spark, MASTER_NAMES, "master"), names(spark, LISTING_NAMES, "listing")
    assert spark_rows(fuzzy_match_hotels(m, ls, k), COLS) == spark_rows(brute_force(m, ls, k), COLS)


@pytest.mark.parametrize("k", [1, 2])
def test_fuzzy_equals_brute_force_on_data(spark, medium, k):
    ws = Workspace(spark, medium)
    m, ls = ws.named_masters(), ws.named_listings()
    assert spark_rows(fuzzy_match_hotels(m, ls, k), COLS) == spark_rows(brute_force(m, ls, k), COLS)


def test_zero_distance_is_exact_matching(spark, odd):
    ws = Workspace(spark, odd)
    fuzzy = fuzzy_match_hotels(ws.named_masters(), ws.named_listings(), 0)
    key = ["id", "domain_id", "domain_hotel_id"]
    assert spark_rows(fuzzy, key) == spark_rows(ws.pairs(), key)


def test_cascade_keeps_smallest_distance(spark):
    m, ls = names(spark, MASTER_NAMES, "master"), names(spark, LISTING_NAMES, "listing")
    got = spark_rows(cascade_match_hotels(m, ls, 2), ["domain_hotel_id", "id", "distance"])
    pairs = brute_force(m, ls, 2).collect()
    best = {}
    for p in pairs:
        best[p.domain_hotel_id] = min(best.get(p.domain_hotel_id, 9), p.distance)
    want = spark_rows(
        spark.createDataFrame([(p.domain_hotel_id, p.id, p.distance) for p in pairs if p.distance == best[p.domain_hotel_id]],
                              "domain_hotel_id bigint, id string, distance int"))
    assert got == want


@pytest.mark.parametrize("k", [1, 2])
def test_long_names_equal_brute_force(spark, k):
    # Made-up names of few letters, so that edits often meet the borders of segments.
    rnd = random.Random(k)
    base = ["".join(rnd.choices("ab", k=n)) for n in (13, 14, 15, 41, 42, 43)]

    def changed(name):
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randrange(len(name) + 1)
            name = name[:at] + rnd.choice(("", "a", "b")) + name[at + rnd.randint(0, 1) :]
        return name

    left, right = ({changed(x) for x in base for _ in range(40)} for _ in range(2))
    frame = lambda found, side: spark.createDataFrame([(1, x) for x in sorted(found)], f"province_id int, {side} string")
    left, right = frame(left, "left_name"), frame(right, "right_name")
    wanted = left.join(right, "province_id").withColumn("distance", F.levenshtein("left_name", "right_name")).filter(F.col("distance") <= k)
    assert wanted.count() and spark_rows(similar_names(left, right, ["province_id"], k)) == spark_rows(wanted)


def test_names_have_few_signatures(spark):
    """So that the work for a name is small: only places where a segment can still be found are looked at."""
    name = spark.createDataFrame([("a made-up name of some forty characters",)], "name string")
    assert [with_probes(name, "name", k, 12).count() for k in (1, 2)] == [6, 19]


def test_generic_words_make_no_candidates(spark):
    """So that the work does not grow with the square of the names that begin alike."""
    rnd = random.Random(5)
    made_up = [(1, "khach san " + "".join(rnd.choices("abcdefghijklmnop", k=12))) for _ in range(200)]
    left, right = (spark.createDataFrame(made_up, f"province_id int, {side} string") for side in ("left_name", "right_name"))
    assert candidates(left, right, ["province_id"], 2).filter("left_name != right_name").count() == 0
