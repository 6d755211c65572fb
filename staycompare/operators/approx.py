"""Cheap estimates over the largest tables.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its mergeable percentile sketch (``percentile_approx``); the most
searched places come from its frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycompare.functions.text import normalize_search_key


def distinct_reviews_per_provider(reviews: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct review ids and exact rows per provider."""
    return reviews.groupBy("domain_id").agg(
        F.approx_count_distinct("review_id", rsd).cast("bigint").alias("distinct_reviews"),
        F.count(F.lit(1)).alias("rows"),
    )


def distinct_places_daily(requests: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC day of ``requested_at``: exact requests and estimated distinct places."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int"))
    return requests.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct(normalize_search_key("key"), rsd).cast("bigint").alias("places"),
    )


def top_search_keys(requests: DataFrame, top: int = 10, tracked: int = 10_000) -> DataFrame:
    """Estimated most searched normalised keys (NULL keys skipped), at most ``top`` rows.

    The sketch tracks up to ``tracked`` keys; an estimate is off by at most
    3.5 / ``tracked`` of all requests.
    """
    keys = requests.select(normalize_search_key("key").alias("k")).filter(F.col("k").isNotNull())
    found = keys.agg(F.expr(f"approx_top_k(k, {top}, {tracked})").alias("top")).select(F.inline("top"))
    return found.select(F.col("item").alias("norm_key"), F.col("count").cast("bigint").alias("est"))
