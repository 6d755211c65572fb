"""How prices develop: the levels of one listing's prices, and the cheapest offer of a hotel over time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycompare.schemas import LISTING_KEY

LEVEL_COST = 0.05
TIE = 1e-9  # costs this close are equal


def split_levels(values: np.ndarray, cost: float) -> list[int]:
    """Where the levels of a series begin, for the division with the least total cost.

    Costs are worked out from the end: the best division from a place on is one level up to some
    later place and the best division from there. Of equal ones the fewest levels win, then the
    earliest next start.
    """
    n = len(values)
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values * values))
    best, levels, following = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = cost + spread + best[ends]
        equal = ends[total <= total.min() + TIE]
        end = equal[np.argmin(levels[equal])]
        best[i], levels[i], following[i] = total[end - i - 1], levels[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def find_levels(batches: Iterator[pa.RecordBatch], cost: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            days = batch["days"][row].values
            dates, logs = days.field("price_date"), days.field("log_price").to_numpy()
            starts = split_levels(logs, cost)
            ends = np.array([*starts[1:], len(logs)])
            means = [float(np.exp(logs[a:b].mean())) for a, b in zip(starts, ends)]
            of_listing = pa.array([row] * len(starts))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[k].take(of_listing) for k in LISTING_KEY), dates.take(pa.array(starts)), dates.take(pa.array(ends - 1)),
                    pa.array(ends - starts), pa.array(means),
                ],
                names=[*LISTING_KEY, "from_date", "to_date", "days", "price"],
            )


def price_levels(daily: DataFrame, cost: float = LEVEL_COST) -> DataFrame:
    """The levels of each listing's daily lowest prices: runs of days between which the price really changed.

    A level costs ``cost`` plus the squared distance of its logarithmic prices from their mean, so a
    higher cost gives fewer levels. A listing has one row a day at most, so its series stays short.
    """
    series = daily.groupBy(*LISTING_KEY).agg(F.array_sort(F.collect_list(F.struct("price_date", F.log("min_price").alias("log_price")))).alias("days"))
    return series.mapInArrow(
        partial(find_levels, cost=cost), "domain_id int, domain_hotel_id long, from_date date, to_date date, days long, price double"
    )


HISTORY = "id string, price_date date, from_at long, until_at long, price double, domain_id int, domain_hotel_id long"


def follow_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quotes arrive in order of hotel, stay date and time. Only the prices that hold now are kept in memory."""
    hotel, now, holding, offers, stretch = None, None, {}, [], None
    found: list[tuple] = []

    def settle() -> None:
        """Note the best offer after all quotes of one moment."""
        nonlocal stretch
        while holding[offers[0][1:]] != offers[0][0]:
            heappop(offers)  # replaced by a newer quote
        if stretch is None or stretch[1] != offers[0]:
            if stretch:
                found.append((*hotel, stretch[0], now, *stretch[1]))
            stretch = now, offers[0]

    for batch in batches:
        for *key, at, price, domain, listing in zip(*(column.to_pylist() for column in batch.columns)):
            if now is not None and (key != hotel or at != now):
                settle()
            if key != hotel:
                if stretch:
                    found.append((*hotel, stretch[0], None, *stretch[1]))
                hotel, holding, offers, stretch = key, {}, [], None
            now = at
            holding[domain, listing] = price
            heappush(offers, (price, domain, listing))
        yield history_batch(found)
        found = []
    if now is not None:
        settle()
        found.append((*hotel, stretch[0], None, *stretch[1]))
        yield history_batch(found)


def history_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.date32(), pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[x.split()[0] for x in HISTORY.split(", ")])


def cheapest_offer_history(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each hotel and stay date which listing was the cheapest from when to when, and at what price.

    ``pairs`` links hotels to listings. A quote holds until the listing's next one for the same stay
    date. The quotes of a hotel and date are read in order of time, so no two quotes are ever paired.
    """
    quotes = prices.filter("final_amount_min > 0").groupBy(*LISTING_KEY, "price_date", "crawled_at").agg(F.min("final_amount_min").alias("price"))
    offers = quotes.join(pairs.select("id", *LISTING_KEY), LISTING_KEY).select(
        "id", "price_date", F.unix_micros("crawled_at").alias("at"), "price", *LISTING_KEY
    )
    found = offers.repartition("id", "price_date").sortWithinPartitions("id", "price_date", "at").mapInArrow(follow_best, HISTORY)
    moment = lambda c: F.timestamp_micros(c).alias(c)
    return found.select("id", "price_date", moment("from_at"), moment("until_at"), "price", *LISTING_KEY)
