"""Price levels against trying every division of short series, and stretches of the cheapest offer."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from staycompare.operators import price_history
from staycompare.plans import jobs


def every_division(values: list[float], cost: float) -> list[int]:
    """The starts of the best division, after trying all."""
    n, best = len(values), None
    for levels in range(1, n + 1):
        for inner in combinations(range(1, n), levels - 1):
            starts = [0, *inner]
            runs = [values[a:b] for a, b in zip(starts, [*inner, n])]
            total = sum(cost + sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs)
            if best is None or (round(total, 9), levels, starts) < best:
                best = round(total, 9), levels, starts
    return best[2]


def test_levels_equal_trying_every_division():
    chance = random.Random(1)
    for _ in range(150):
        steps = [chance.choice([0.0, 0.3, 1.0]) for _ in range(3)]
        values = [steps[i * 3 // 9] + chance.choice([0.0, 0.0, 0.1, chance.gauss(0, 0.1)]) for i in range(chance.randint(1, 9))]
        assert price_history.split_levels(np.array(values), 0.05) == every_division(values, 0.05)


def test_equal_divisions_have_few_levels_and_early_starts():
    # Made-up series for which several divisions cost the same.
    assert price_history.split_levels(np.array([0.0, 1.0]), 0.5) == [0]
    assert price_history.split_levels(np.array([0.0, 1.0, 2.0]), 0.6) == [0, 1]


def test_levels_of_a_listing(spark, small):
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(n)
    rows = [(1, 5, day(n), 100.0 if n < 10 else 200.0) for n in range(20) if n != 4] + [(None, 5, day(3), 7.0)]
    found = price_history.price_levels(spark.createDataFrame(rows, "domain_id int, domain_hotel_id long, price_date date, min_price double"))
    assert sorted((r.domain_id or 0, r.from_date, r.to_date, r.days, round(r.price, 6)) for r in found.collect()) == [
        (0, day(3), day(3), 1, 7.0), (1, day(0), day(9), 9, 100.0), (1, day(10), day(19), 10, 200.0)
    ]
    levels, daily = jobs.price_levels(spark, small).toPandas(), jobs.daily_lowest_price(spark, small).toPandas()
    assert levels["days"].sum() == len(daily) and len(levels) < len(daily)
    logs = levels["days"] * np.log(levels["price"])
    assert math.isclose(logs.sum(), np.log(daily["min_price"]).sum(), rel_tol=1e-9)


@pytest.mark.parametrize("partitions", [1, 7])
def test_stretches_of_the_cheapest_offer(spark, partitions):
    at = lambda h: dt.datetime(2026, 1, 1, h)
    day = dt.date(2026, 5, 1)
    quotes = [
        (1, 1, day, 50.0, at(1)), (2, 1, day, 40.0, at(2)), (2, 1, day, 40.0, at(3)), (2, 1, day, 60.0, at(4)), (2, 1, day, 45.0, at(4)),
        (2, 1, day, 70.0, at(5)), (1, 1, day, -1.0, at(6)), (3, 1, day, 50.0, at(7)), (1, 1, day, 80.0, at(8)), (9, 9, day, 1.0, at(1)),
    ]
    prices = spark.createDataFrame(quotes * 2, "domain_id int, domain_hotel_id long, price_date date, final_amount_min double, crawled_at timestamp").repartition(partitions)
    pairs = spark.createDataFrame([("m", 1, 1), ("m", 2, 1), ("m", 3, 1), ("n", 3, 1)], "id string, domain_id int, domain_hotel_id long")
    found = price_history.cheapest_offer_history(prices, pairs).orderBy("id", "from_at").collect()
    assert [tuple(r) for r in found] == [
        ("m", day, at(1), at(2), 50.0, 1, 1), ("m", day, at(2), at(4), 40.0, 2, 1), ("m", day, at(4), at(5), 45.0, 2, 1),
        ("m", day, at(5), at(8), 50.0, 1, 1), ("m", day, at(8), None, 50.0, 3, 1), ("n", day, at(7), None, 50.0, 3, 1),
    ]
