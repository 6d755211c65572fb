"""Scores, price text and offer records as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycompare.functions.text import _col

# Amenity and quality inputs of the service score, in the order they are summed.
SERVICE_INPUTS = [
    "relax_spa",
    "relax_massage",
    "relax_outdoor_pool",
    "relax_sauna",
    "cleanliness_score",
    "meal_score",
]
SERVICE_SCALE = 30.0
PRICE_SCALE = 2_000_000.0


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def unknown_as_zero(c: Column | str) -> Column:
    """``-1`` marks an unknown flag or score and counts as 0; NULL stays NULL."""
    c = _col(c)
    return F.when(c == -1, F.lit(0)).otherwise(c)


def service_score(*inputs: Column | str, scale: float = SERVICE_SCALE) -> Column:
    """sigma(sum of the inputs, -1 counted as 0, over ``scale``); NULL if any input is NULL."""
    cols = inputs or tuple(SERVICE_INPUTS)
    total = None
    for c in cols:
        term = unknown_as_zero(c).cast("double")
        total = term if total is None else total + term
    return sigmoid(total / F.lit(scale))


def price_score(price: Column | str, scale: float = PRICE_SCALE) -> Column:
    """sigma(price / ``scale``); NULL for a NULL price."""
    return sigmoid(_col(price).cast("double") / F.lit(scale))


def value_rank(service: Column | str, price_sc: Column | str) -> Column:
    """Service score over price score, higher is better; 0 when either is missing."""
    return F.coalesce(F.try_divide(_col(service), _col(price_sc)), F.lit(0.0))


def price_text(price: Column | str) -> Column:
    """Whole number, halves to even, with ',' between groups of three digits."""
    return F.format_number(F.bround(_col(price).cast("double"), 0), 0)


def offer_map(provider: Column | str, price: Column | str, url: Column | str) -> Column:
    """One offer: a map with the keys provider, price and url; each NULL becomes ''."""
    return F.create_map(
        F.lit("provider"),
        F.coalesce(_col(provider), F.lit("")),
        F.lit("price"),
        F.coalesce(_col(price), F.lit("")),
        F.lit("url"),
        F.coalesce(_col(url), F.lit("")),
    )


def price_key(domain_hotel_id: Column | str, domain_id: Column | str, day: Column | str) -> Column:
    """``<listing>_<provider>_<yyyy-MM-dd>``; NULL provider gives NULL, other NULLs print 'null'."""
    return F.concat(
        F.coalesce(_col(domain_hotel_id).cast("string"), F.lit("null")),
        F.lit("_"),
        _col(domain_id).cast("string"),
        F.lit("_"),
        F.coalesce(F.date_format(_col(day), "yyyy-MM-dd"), F.lit("null")),
    )
