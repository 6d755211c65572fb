"""Demand by place and time, answered from one stored summary of the search log.

The summary has a row per place, hour and portion of the log: the number of searches and a sketch
of their visitors. Sketches of hours merge into those of days, months and years without counting
a visitor twice, so the log is read once and new searches are added as one more portion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycompare.operators.reports import in_province_range
from staycompare.schemas import DEMAND
from staycompare.sources.store import ChangeLog, TableStore

EVERYWHERE = 0
PERIODS = ["hour", "day", "month", "year"]
SKETCH_BITS = 14  # 2**14 registers: estimates are off by less than 1% as a rule


def open_summary(store: TableStore) -> ChangeLog:
    return ChangeLog(store, "demand", ["place", "hour", "portion"], DEMAND)


def add_searches(summary: ChangeLog, portion: int, searches: DataFrame, shown: DataFrame, masters: DataFrame) -> None:
    """Add a new portion of the search log. Adding a portion again does nothing.

    A search counts for the provinces of the hotels it showed, and for the whole country.
    """
    asked = searches.filter("visitor_id is not null and searched_at is not null").select(
        "search_id", "visitor_id", F.floor(F.unix_seconds("searched_at") / 3600).alias("hour")
    )
    hotels = masters.filter(in_province_range()).select(F.col("id").alias("hotel_id"), F.col("province_id").alias("place"))
    provinces = asked.join(shown.join(hotels, "hotel_id").select("search_id", "place").distinct(), "search_id")
    rows = asked.withColumn("place", F.lit(EVERYWHERE)).unionByName(provinces).distinct()
    counted = rows.groupBy("place", "hour").agg(F.count_distinct("search_id").alias("searches"))
    sketched = rows.groupBy("place", "hour").agg(F.hll_sketch_agg("visitor_id", SKETCH_BITS).alias("visitors"))
    summary.append(counted.join(sketched, ["place", "hour"]).withColumn("portion", F.lit(portion)), "searches", portion)


def period_start(period: str) -> Column:
    """The UTC instant at which the period of an hour begins."""
    if period == "hour":
        return F.timestamp_seconds(F.col("hour") * 3600)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int"))
    return F.timestamp_seconds(F.unix_date(day if period == "day" else F.trunc(day, period).cast("date")) * F.lit(86400).cast("long"))


def demand_by_period(summary: ChangeLog) -> DataFrame:
    """(place, period, start, searches, visitors) for every period with a search; visitors are estimated."""
    spans = F.array(*[F.struct(F.lit(p).alias("period"), period_start(p).alias("start")) for p in PERIODS])
    rows = summary.read().select("place", F.inline(spans), "searches", "visitors")
    return rows.groupBy("place", "period", "start").agg(
        F.sum("searches").alias("searches"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors")
    )
