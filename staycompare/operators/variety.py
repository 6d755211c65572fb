"""A first page of hotels that together stand for their whole province.

A chosen hotel covers the stars, price or area of every hotel like it. Choosing the hotel that covers
most of what is still uncovered, again and again, reaches at least 63% of the best possible coverage.

A round adds up uncovered hotels per stars, area and price, and looks up what each hotel would add.
Only the chosen hotels, a few for each province, pass from round to round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycompare.functions.text import bind, fold_text
from staycompare.sources.store import checkpoint

CHOSEN = "province string, pos int, id string, gain long, stars int, price double, area string"


def area(address: Column | str) -> Column:
    """The folded address between its first and second ``", "``; NULL if it has fewer than two."""
    return bind(F.split(fold_text(address), ", "), lambda parts: F.when(F.size(parts) > 2, parts[1]))


def close_prices(prices: DataFrame, uncovered: DataFrame) -> DataFrame:
    """For each (province, price) the number ``n`` of uncovered hotels whose price it is within 20% of.

    A hotel can be covered from 4/5 to 6/5 of its price. Along all prices of a province, hotels enter at
    the lower end of that span and leave behind the upper one, so a running sum counts those inside.
    """
    event = lambda rows, factor, step, n: rows.select("province", (F.col("price") * factor).alias("at"), F.lit(step).alias("step"), n.cast("long").alias("change"), F.when(F.lit(step == 1), F.col("price")).alias("price"))
    counted = uncovered.groupBy("province", "price").agg(F.count("*").alias("n"))
    events = event(counted, 4, 0, F.col("n")).union(event(prices, 5, 1, F.lit(0))).union(event(counted, 6, 2, -F.col("n")))
    so_far = Window.partitionBy("province").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("n", F.sum("change").over(so_far)).filter("step = 1").select("province", "price", "n")


def varied_page(hotels: DataFrame, k: int = 5) -> DataFrame:
    """(province, pos, id, gain): up to ``k`` hotels per province that cover most of its stars, prices and areas.

    ``hotels`` has province, id, stars, price and area. ``gain`` is the number of stars, prices and areas
    of hotels that a hotel covers and those before it do not.
    """
    hotels = checkpoint(hotels.select("province", "id", "stars", "price", "area"))
    prices = checkpoint(hotels.select("province", "price").distinct())
    spark, chosen = hotels.sparkSession, []
    for pos in range(1, k + 1):
        before = F.broadcast(spark.createDataFrame(chosen, CHOSEN).select("province", "id", *[F.col(t).alias(f"chosen_{t}") for t in ("stars", "price", "area")]))
        same_province = hotels["province"] == before["province"]
        near = (5 * F.col("chosen_price") >= 4 * F.col("price")) & (5 * F.col("chosen_price") <= 6 * F.col("price"))
        open_ = lambda covered: hotels.join(before, same_province & covered, "left_anti")
        adds = [
            open_(F.col("stars") == F.col("chosen_stars")).groupBy("province", "stars").agg(F.count("*").alias("n")),
            close_prices(prices, open_(near)),
            open_(F.col("area") == F.col("chosen_area")).groupBy("province", "area").agg(F.count("*").alias("n")),
        ]
        left = hotels.join(before.select("province", "id"), ["province", "id"], "left_anti")
        for trait, add in zip(("stars", "price", "area"), adds):
            left = left.join(add.withColumnRenamed("n", f"{trait}_gain"), ["province", trait], "left")
        gain = reduce(lambda a, b: a + b, [F.coalesce(f"{t}_gain", F.lit(0)) for t in ("stars", "price", "area")])
        best = left.withColumn("gain", gain).groupBy("province").agg(F.min(F.struct(-F.col("gain"), "id", "gain", "stars", "price", "area")).alias("best"))
        chosen += [(r.province, pos, *r.best[1:]) for r in best.collect()]
    return spark.createDataFrame(chosen, CHOSEN).select("province", "pos", "id", "gain")
