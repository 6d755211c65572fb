"""Demand from the stored summary against counting the whole log."""

from __future__ import annotations

from collections import defaultdict

from staycompare.operators import demand
from staycompare.plans import jobs
from staycompare.sources.raw import read_source
from staycompare.sources.store import TableStore


def test_demand_equals_counting_the_log(spark, medium, scratch):
    tables = [read_source(spark, medium, name) for name in ("hotel_search", "shown_hotel", "hotel_master")]
    searches, shown, masters = (t.collect() for t in tables)
    province = {r.id: r.province_id for r in masters if r.province_id in range(1, 64)}
    places = defaultdict(lambda: {0})
    for r in shown:
        if r.hotel_id in province:
            places[r.search_id].add(province[r.hotel_id])
    counted, visitors = defaultdict(set), defaultdict(set)
    for r in searches:
        hour = r.searched_at.replace(minute=0, second=0, microsecond=0)
        day = hour.replace(hour=0)
        for place in places[r.search_id] if r.visitor_id is not None else ():
            for key in ((place, "hour", hour), (place, "day", day), (place, "month", day.replace(day=1)), (place, "year", day.replace(month=1, day=1))):
                counted[key].add(r.search_id)
                visitors[key].add(r.visitor_id)
    found = jobs.demand_by_period(spark, medium).collect()
    assert {(r.place, r.period, r.start): r.searches for r in found} == {key: len(x) for key, x in counted.items()}
    exact = {key: len(x) for key, x in visitors.items()}
    assert all(abs(r.visitors - n) <= max(1, n / 20) for r in found for n in [exact[r.place, r.period, r.start]])
    summary = demand.open_summary(TableStore(spark, scratch))
    for _ in range(2):  # a portion counts once
        demand.add_searches(summary, 0, *tables)
    assert sorted(map(tuple, demand.demand_by_period(summary).collect())) == sorted(map(tuple, found))
