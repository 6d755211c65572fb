"""Master hotels, amenity scores and the two small lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycompare.functions.scoring import service_score
from staycompare.functions.text import normalize_hotel_name, strip_html
from staycompare.operators.listings import dedup_listings
from staycompare.schemas import MASTERS, SERVICE_FLAGS

QUALITY_SCORES = ["cleanliness_score", "meal_score"]
FIRST_PROVINCE, LAST_PROVINCE = 1, 63


def prepare_masters(masters: DataFrame) -> DataFrame:
    """Masters that carry a province id, unchanged apart from ``id`` as decimal text."""
    return masters.filter(F.col("province_id").isNotNull()).select(
        F.col("id").cast("string").alias("id"), *MASTERS.fieldNames()[1:]
    )


def conform_provinces(provinces: DataFrame) -> DataFrame:
    return provinces.select(F.col("id").alias("province_id"), F.col("name_no_accent").alias("province"))


def conform_providers(providers: DataFrame) -> DataFrame:
    return providers.select(F.col("id").alias("domain_id"), F.col("name").alias("domain"))


def master_names(masters: DataFrame) -> DataFrame:
    """Prepared masters with their name match key ``norm_name``."""
    return masters.withColumn("norm_name", normalize_hotel_name("name"))


def clean_descriptions(masters: DataFrame) -> DataFrame:
    return masters.select("id", strip_html("description").alias("clean"))


def lowest_tuple(df: DataFrame, key: str, cols: list[str], alias: str) -> DataFrame:
    """Per ``key`` the row whose ``cols`` are smallest, compared in order with NULL lowest."""
    return df.groupBy(key).agg(F.min(F.struct(*cols)).alias(alias))


def service_rows(service: DataFrame, quality: DataFrame) -> DataFrame:
    """One row per service ``hotel_id`` with its lowest flag tuple and lowest quality
    tuple (NULL quality when it has none); quality rows without service are dropped.

    Both tables have a row per listing but compress to a few bytes each. Judged by the size of
    its files, quality would be broadcast with millions of rows, so a merge join is asked for.
    """
    flags = lowest_tuple(service, "hotel_id", SERVICE_FLAGS, "f")
    scores = lowest_tuple(quality, "hotel_id", QUALITY_SCORES, "q")
    return flags.join(scores.hint("merge"), "hotel_id", "left").select(
        "hotel_id", *[F.col("f")[c].alias(c) for c in SERVICE_FLAGS],
        *[F.col("q")[c].alias(c) for c in QUALITY_SCORES],
    )


def prepare_service_scores(service: DataFrame, quality: DataFrame, listings: DataFrame) -> DataFrame:
    """Amenity and quality scores per listing row id, with the listing key of the
    deduplicated row that has this id and the service score."""
    rows = service_rows(service, quality)
    keys = dedup_listings(listings.select("id", "domain_id", "domain_hotel_id", "address")).select(
        F.col("id").alias("hotel_id"), "domain_id", "domain_hotel_id"
    )
    return rows.join(keys, "hotel_id", "left").select(
        F.col("hotel_id").cast("string").alias("hotel_id"),
        *SERVICE_FLAGS,
        *QUALITY_SCORES,
        "domain_id",
        "domain_hotel_id",
        service_score().alias("scoreservice"),
    )


def score_listing_rows(listings: DataFrame, service: DataFrame, quality: DataFrame) -> DataFrame:
    """The service score of every raw listing row; NULL without service or quality."""
    rows = service_rows(service, quality).withColumn("scoreservice", service_score())
    return listings.select("id").join(
        rows.select(F.col("hotel_id").alias("id"), "scoreservice"), "id", "left"
    )
