"""Declared schemas of the raw sources and of the tables the batch jobs store.

Raw sources are read column by column under these types; a value that does not
fit its declared type becomes NULL instead of failing the job (see
``staycompare.sources.raw``). Stored tables are read back with their declared
schema so that partition columns keep their types.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
    "BINARY": T.BinaryType(),
    "ARRAY<MAP<STRING,STRING>>": T.ArrayType(T.MapType(T.StringType(), T.StringType())),
}


def _schema(spec: str) -> T.StructType:
    """A nullable schema from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for part in spec.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


# Raw sources, as the prepare job consumes them.
RAW = {
    "province": _schema("id INT, name STRING, name_no_accent STRING"),
    "provider": _schema("id INT, name STRING"),
    "hotel_master": _schema(
        "id BIGINT, province_id INT, name STRING, address STRING, star_number INT, "
        "overall_score DOUBLE, checkin_time STRING, checkout_time STRING, "
        "description STRING, updated_at TIMESTAMP"
    ),
    "hotel_mapping": _schema(
        "id BIGINT, domain_id INT, domain_hotel_id BIGINT, name STRING, address STRING, "
        "star_number INT, overall_score DOUBLE, checkin_time STRING, checkout_time STRING, "
        "crawled_at TIMESTAMP"
    ),
    "hotel_url": _schema("domain_id INT, domain_hotel_id BIGINT, url STRING"),
    "hotel_price_daily": _schema(
        "domain_id INT, domain_hotel_id BIGINT, price_date DATE, final_amount_min DOUBLE, "
        "crawled_at TIMESTAMP"
    ),
    "hotel_service": _schema(
        "hotel_id BIGINT, night_club INT, relax_spa INT, relax_massage INT, "
        "relax_steam_room INT, relax_outdoor_pool INT, relax_sauna INT"
    ),
    "hotel_quality": _schema("hotel_id BIGINT, cleanliness_score DOUBLE, meal_score DOUBLE"),
    "hotel_review": _schema(
        "review_id BIGINT, domain_id INT, domain_hotel_id BIGINT, rating DOUBLE, "
        "reviewed_at TIMESTAMP, content STRING"
    ),
    "search_request": _schema("request_id BIGINT, key STRING, page INT, requested_at TIMESTAMP"),
    "hotel_search": _schema("search_id BIGINT, visitor_id BIGINT, text STRING, searched_at TIMESTAMP"),
    "shown_hotel": _schema("search_id BIGINT, pos INT, hotel_id BIGINT, price DOUBLE, opened_at TIMESTAMP"),
    "guest_comment": _schema(
        "comment_id BIGINT, domain_id INT, domain_hotel_id BIGINT, language STRING, rating DOUBLE, "
        "written_at TIMESTAMP, text STRING"
    ),
}

# What visitors do and guests write is logged here; a refresh reads none of it.
LOGS = ["search_request", "hotel_search", "shown_hotel", "guest_comment"]

LISTING_KEY = ["domain_id", "domain_hotel_id"]

SERVICE_FLAGS = [
    "night_club",
    "relax_spa",
    "relax_massage",
    "relax_steam_room",
    "relax_outdoor_pool",
    "relax_sauna",
]

# Tables written by the refresh.
LISTINGS = _schema(
    "hotel_id STRING, domain_id INT, domain_hotel_id BIGINT, name STRING, address STRING, "
    "star_number INT, overall_score DOUBLE, checkin_time STRING, checkout_time STRING, "
    "url STRING, final_amount_min DOUBLE, province STRING, province_id INT, domain STRING, "
    "review BIGINT"
)
MASTERS = _schema(
    "id STRING, province_id INT, name STRING, address STRING, star_number INT, "
    "overall_score DOUBLE, checkin_time STRING, checkout_time STRING, description STRING, "
    "updated_at TIMESTAMP"
)
SERVICE_SCORES = _schema(
    "hotel_id STRING, night_club INT, relax_spa INT, relax_massage INT, relax_steam_room INT, "
    "relax_outdoor_pool INT, relax_sauna INT, cleanliness_score DOUBLE, meal_score DOUBLE, "
    "domain_id INT, domain_hotel_id BIGINT, scoreservice DOUBLE"
)
PROVINCES = _schema("province_id INT, province STRING")
PROVIDERS = _schema("domain_id INT, domain STRING")
CATALOG = _schema(
    "id STRING, provider STRING, province STRING, name STRING, rank DOUBLE, review BIGINT, "
    "address STRING, star_number INT, overall_score DOUBLE, checkin_time STRING, "
    "checkout_time STRING, price STRING, suggest ARRAY<MAP<STRING,STRING>>"
)
QUARANTINE = _schema("id BIGINT, domain_id INT, domain_hotel_id BIGINT, reason STRING")
PAGES = _schema(
    "province STRING, page INT, pos INT, id STRING, provider STRING, name STRING, "
    "price STRING, rank DOUBLE, review BIGINT"
)
WORD_WEIGHTS = _schema("word STRING, id STRING, weight DOUBLE, highest DOUBLE, level INT")
DEMAND = _schema("place INT, hour BIGINT, portion INT, searches BIGINT, visitors BINARY")
VALIDATION = _schema("source STRING, check STRING, bad_rows BIGINT, total_rows BIGINT")

STORED = {
    "listings": LISTINGS,
    "masters": MASTERS,
    "service_scores": SERVICE_SCORES,
    "provinces": PROVINCES,
    "providers": PROVIDERS,
    "catalog": CATALOG,
    "catalog_build": CATALOG,
    "quarantine": QUARANTINE,
    "search_pages": PAGES,
    "word_weights": WORD_WEIGHTS,
    "validation": VALIDATION,
}

# The twelve fields of one search result, in the order clients receive them.
RESULT_FIELDS = [
    "id",
    "provider",
    "name",
    "address",
    "price",
    "rank",
    "review",
    "star_number",
    "overall_score",
    "checkin_time",
    "checkout_time",
    "suggest",
]
