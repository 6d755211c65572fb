"""What visitors open: hotels opened by the same people, and how much each hotel is liked.

Two hotels are compared by the visitors who opened both. Pairs are listed visitor by
visitor, which is only cheap while a visitor opened few hotels. The few who opened more
(robots, mostly) are counted per pair of hotels instead: each hotel keeps the list of
them, so a pair found through other visitors is completed by comparing two short lists.
Hotels that only such visitors have in common are found by grouping the hotels with the
same list: of each group only the least opened ones can be among the best partners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycompare.sources.store import checkpoint

# Visitors who opened more hotels than this are not expanded into pairs of hotels.
MANY_HOTELS = 500
LEAST_COMMON = 2


def opened_hotels(searches: DataFrame, shown: DataFrame, masters: DataFrame) -> DataFrame:
    """Each visitor's opened master hotels once: (visitor_id, hotel_id)."""
    known = searches.filter("visitor_id IS NOT NULL").select("search_id", "visitor_id")
    opened = shown.filter("opened_at IS NOT NULL AND hotel_id IS NOT NULL").select("search_id", "hotel_id")
    opened = opened.join(masters.select(F.col("id").alias("hotel_id")), "hotel_id", "left_semi")
    return opened.join(known, "search_id").select("visitor_id", "hotel_id").distinct()


def best_first() -> list[Column]:
    return [F.desc("score"), F.desc("common"), F.asc("other_id")]


def recommend_hotels(opened: DataFrame, k: int = 5, many: int = MANY_HOTELS) -> DataFrame:
    """For each hotel the ``k`` others with the largest share of common visitors.

    ``opened`` holds distinct (visitor_id, hotel_id). The score is the number of visitors who
    opened both hotels over those who opened either; at least two must have opened both.
    ``many`` decides how a visitor is counted, never the result.
    """
    sizes = opened.groupBy("visitor_id").agg((F.count("*") > many).alias("busy"))
    opened = checkpoint(opened.join(sizes, "visitor_id"))
    hotels = checkpoint(
        opened.groupBy("hotel_id").agg(F.count("*").alias("visitors"), F.array_sort(F.collect_list(F.when(F.col("busy"), F.col("visitor_id")))).alias("busy"))
    )
    few = opened.filter("NOT busy").select("visitor_id", "hotel_id")
    pairs = few.alias("a").join(few.alias("b"), "visitor_id").filter("a.hotel_id < b.hotel_id")
    pairs = pairs.groupBy(F.col("a.hotel_id").alias("one"), F.col("b.hotel_id").alias("two")).agg(F.count("*").alias("common"))

    def side(name: str) -> DataFrame:
        return hotels.select(F.col("hotel_id").alias(name), F.col("visitors").alias(f"{name}_visitors"), F.col("busy").alias(f"{name}_busy"))

    common = F.col("common") + F.size(F.array_intersect("one_busy", "two_busy"))
    pairs = pairs.join(side("one"), "one").join(side("two"), "two").withColumn("common", common).filter(F.col("common") >= LEAST_COMMON)
    both_ways = F.array(*[F.struct(F.col(a).alias("hotel_id"), F.col(b).alias("other_id")) for a, b in (("one", "two"), ("two", "one"))])
    score = F.col("common") / (F.col("one_visitors") + F.col("two_visitors") - F.col("common"))
    pairs = pairs.select(F.inline(both_ways), "common", score.alias("score"))

    # A pair found both ways has its true, larger count from above.
    found = pairs.unionByName(partners_by_busy_visitors(hotels, k)).groupBy("hotel_id", "other_id").agg(F.max("common").alias("common"), F.max("score").alias("score"))
    placed = found.withColumn("pos", F.row_number().over(Window.partitionBy("hotel_id").orderBy(*best_first()))).filter(F.col("pos") <= k)
    return placed.select("hotel_id", "pos", "other_id", "common", "score")


def partners_by_busy_visitors(hotels: DataFrame, k: int) -> DataFrame:
    """The best partners of each hotel if only busy visitors counted as common ones.

    Hotels with the same list of busy visitors have equally many in common with any hotel, so
    the ones with the fewest visitors come first; one more than ``k`` allows for the hotel itself.
    """
    listed = hotels.filter(F.size("busy") >= LEAST_COMMON)
    least = Window.partitionBy("busy").orderBy("visitors", "hotel_id")
    firsts = listed.withColumn("nth", F.row_number().over(least)).filter(F.col("nth") <= k + 1)
    lists = listed.select("busy").distinct()
    entries = lists.select("busy", F.explode("busy").alias("visitor_id"))
    alike = entries.alias("a").join(entries.alias("b"), "visitor_id").groupBy(F.col("a.busy").alias("busy"), F.col("b.busy").alias("other_busy"))
    alike = alike.agg(F.count("*").alias("common")).filter(F.col("common") >= LEAST_COMMON)
    others = firsts.select(F.col("busy").alias("other_busy"), F.col("hotel_id").alias("other_id"), F.col("visitors").alias("other_visitors"))
    # Best partners are the same for all hotels of a list and size, but for the hotel itself.
    kinds = listed.select("busy", "visitors").distinct().join(alike, "busy").join(others, "other_busy")
    kinds = kinds.withColumn("score", F.col("common") / (F.col("visitors") + F.col("other_visitors") - F.col("common")))
    best = Window.partitionBy("busy", "visitors").orderBy(*best_first())
    kinds = kinds.withColumn("nth", F.row_number().over(best)).filter(F.col("nth") <= k + 1)
    found = listed.join(kinds.select("busy", "visitors", "other_id", "common", "score"), ["busy", "visitors"])
    return found.filter("hotel_id != other_id").select("hotel_id", "other_id", "common", "score")


def fit_hotels(places: np.ndarray, shown: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """The best number of each hotel (row), given those of the places (columns).

    It is where the slope of the hotel's own cost is zero. The slope only rises, so Newton steps
    are kept between bounds that close in on that point.
    """
    total = opened.sum(axis=1)
    low, high = total - shown.sum(axis=1), total.astype(float)
    best = np.zeros(len(shown))
    for _ in range(200):
        chance = 1 / (1 + np.exp(-(places + best[:, None])))
        slope = (shown * chance).sum(axis=1) - total + best
        low, high = np.where(slope <= 0, best, low), np.where(slope >= 0, best, high)
        step = best - slope / (1 + (shown * chance * (1 - chance)).sum(axis=1))
        step = np.where((step < low) | (step > high), (low + high) / 2, step)
        done = np.abs(step - best).max(initial=0) < 1e-13
        best = step
        if done:
            break
    return best


def learn_hotel_appeal(shown: DataFrame, steps: int = 50) -> DataFrame:
    """How likely each hotel is opened in first place, apart from the places it was shown in.

    The chance that a shown hotel is opened is logistic in the sum of one number for its place on
    the page and one for the hotel; both are fitted to all distinct rows with a squared penalty.
    Only the numbers of the places, as many as a page has, are shared between tasks: a hotel's own
    number follows from them, so each Newton step reads one row per hotel and adds up a
    gradient and a curvature per pair of places. Rows without a hotel are ignored.
    """
    rows = shown.filter("hotel_id IS NOT NULL").distinct()
    cells = rows.groupBy("hotel_id", "pos").agg(F.count("*").alias("shown"), F.count("opened_at").alias("opened"))
    hotels = checkpoint(cells.groupBy("hotel_id").agg(F.collect_list(F.struct("pos", "shown", "opened")).alias("cells")))
    places = sorted(r.pos for r in hotels.select(F.explode("cells.pos").alias("pos")).distinct().collect())
    column = {pos: i for i, pos in enumerate(places)}

    def counts(batch: pd.DataFrame) -> np.ndarray:
        table = np.zeros((2, len(batch), len(places)))
        for row, of_hotel in enumerate(batch["cells"]):
            for cell in of_hotel:
                table[:, row, column[cell["pos"]]] = cell["shown"], cell["opened"]
        return table

    def sums(at: np.ndarray):
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            cost, slope, curve = 0.0, np.zeros(len(places)), np.zeros((len(places), len(places)))
            for batch in batches:
                n, k = counts(batch)
                own = fit_hotels(at, n, k)
                total = at + own[:, None]
                chance = 1 / (1 + np.exp(-total))
                weight = n * chance * (1 - chance)
                cost += (n * np.logaddexp(0, total) - k * total).sum() + (own**2).sum() / 2
                slope += (n * chance - k).sum(axis=0)
                curve += np.diag(weight.sum(axis=0)) - (weight / (1 + weight.sum(axis=1))[:, None]).T @ weight
            values = np.concatenate([[cost], slope, curve.ravel()])
            yield pd.DataFrame({"i": np.arange(len(values)), "value": values})

        rows = hotels.mapInPandas(add, "i int, value double").groupBy("i").agg(F.sum("value").alias("value")).orderBy("i").collect()
        values = np.array([r.value for r in rows]) if rows else np.zeros(1)
        size = len(places)
        return values[0] + (at**2).sum() / 2, values[1 : size + 1] + at, values[size + 1 :].reshape(size, size) + np.eye(size)

    at, step = np.zeros(len(places)), np.zeros(len(places))
    cost = np.inf
    for _ in range(steps if places else 0):
        new_cost, slope, curve = sums(at + step)
        if new_cost > cost + 1e-9 * abs(cost):
            step = step / 2  # too far: the cost must not rise
            continue
        at, cost = at + step, new_cost
        step = -np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-10:
            break
    first = at[column[1]] if 1 in column else 0.0

    def appeal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, k = counts(batch)
            chance = 1 / (1 + np.exp(-(first + fit_hotels(at, n, k))))
            yield pd.DataFrame({"hotel_id": batch["hotel_id"], "shown": n.sum(axis=1).astype("int64"), "opened": k.sum(axis=1).astype("int64"), "appeal": chance})

    return hotels.mapInPandas(appeal, "hotel_id long, shown long, opened long, appeal double")
