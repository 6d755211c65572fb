"""Linking listings to master hotels by weighing name, street and stars together.

Every pair of a listing and a master of its province is a match or not. A pair shows one of
12 patterns: name equal, nearly equal or other; street line equal or other; stars equal or
other. How telling each outcome is, is learned from the pairs themselves by
expectation-maximisation, without labelled examples.

Pairs are never enumerated to learn. The model needs only the number of pairs per pattern,
and that follows from row counts per name, street and stars: pairs that agree in some traits
number count x count for each value, and pairs that agree in those alone are found by
subtraction. Only the patterns that turn out to mean a match are joined row by row, on all
traits in which they agree.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycompare.operators.matching import matchable, similar_names
from staycompare.operators.recovery import street_line
from staycompare.operators.reports import in_province_range
from staycompare.schemas import LISTING_KEY
from staycompare.sources.store import checkpoint

EQUAL, NEAR, OTHER = "equal", "near", "other"
OUTCOMES = {"name": (EQUAL, NEAR, OTHER), "street": (EQUAL, OTHER), "stars": (EQUAL, OTHER)}
PATTERNS = list(product(*OUTCOMES.values()))
NEAR_EDITS = 2

# Where learning starts: the share of matches among all pairs, and how often matches show each outcome.
FIRST_SHARE = 0.001
FIRST_RATES = [{EQUAL: 0.9, NEAR: 0.05, OTHER: 0.05}, {EQUAL: 0.9, OTHER: 0.1}, {EQUAL: 0.9, OTHER: 0.1}]
STEPS, TOLERANCE = 20_000, 1e-13


def traits(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Province, name, street and stars of prepared rows with ``norm_name``; what cannot be compared is NULL."""
    return rows.filter(in_province_range()).select(
        *keys, "province_id", F.nullif("norm_name", F.lit("")).alias("name"),
        F.nullif(street_line("address"), F.lit("")).alias("street"), F.col("star_number").alias("stars"),
    )


def near_names(masters: DataFrame, listings: DataFrame) -> DataFrame:
    """(province_id, name, listing_name): different names within the allowed edits of each other."""
    names = lambda rows, side: matchable(rows.select("province_id", F.col("name").alias("norm_name"))).select("province_id", F.col("norm_name").alias(side)).distinct()
    found = similar_names(names(masters, "left_name"), names(listings, "right_name"), ["province_id"], NEAR_EDITS)
    return found.filter("distance > 0").select("province_id", F.col("left_name").alias("name"), F.col("right_name").alias("listing_name"))


def by_master_name(listings: DataFrame, near: DataFrame) -> DataFrame:
    """Listings under every name a master may have to be near them."""
    return listings.withColumnRenamed("name", "listing_name").join(near, ["province_id", "listing_name"])


def totals(rows: DataFrame, n: str, selections: list[tuple[str, ...]]) -> DataFrame:
    """The sum of ``n`` by province and values of each selection of traits, named in ``alike``.

    Rows that lack a selected trait agree with nothing; traits that are not selected are empty or 0.
    """
    selected = {t: F.grouping(t) == 0 for t in OUTCOMES}
    known = reduce(lambda a, b: a & b, [~chosen | F.col(t).isNotNull() for t, chosen in selected.items()])
    alike = F.concat_ws(",", *[F.when(chosen, t) for t, chosen in selected.items()])
    sums = rows.groupingSets([["province_id", *s] for s in selections], "province_id", *OUTCOMES).agg(
        F.sum(n).alias(n), alike.alias("alike"), known.alias("known")
    )
    return sums.filter("known").drop("known").fillna("", ["name", "street"]).fillna(0, ["stars"])


def count_patterns(masters: DataFrame, listings: DataFrame, near: DataFrame) -> dict[tuple, int]:
    """The number of pairs that show each pattern."""
    groups = ["province_id", *OUTCOMES]
    subsets = [(), ("street",), ("stars",), ("street", "stars")]
    named = [("name", *s) for s in subsets]
    m = masters.groupBy(*groups).agg(F.count("*").alias("m"))
    equal = checkpoint(listings.groupBy(*groups).agg(F.count("*").alias("n")))
    sides = totals(equal, "n", subsets + named).withColumn("outcome", F.lit(EQUAL)).unionByName(
        totals(by_master_name(equal, near), "n", named).withColumn("outcome", F.lit(NEAR))
    )
    agreeing = totals(m, "m", subsets + named).join(sides, ["alike", *groups]).groupBy("outcome", "alike").agg(
        F.sum(F.col("m").cast("decimal(38,0)") * F.col("n")).alias("pairs")
    )
    # Pairs that agree in some traits at least, with the given outcome of the name (None: any).
    least = dict.fromkeys(product((EQUAL, NEAR, None), subsets), 0)
    for r in agreeing.collect():
        alike = tuple(r.alike.split(",")) if r.alike else ()
        least[(r.outcome, alike[1:]) if "name" in alike else (None, alike)] = int(r.pairs)
    for alike in subsets:
        least[OTHER, alike] = least[None, alike] - least[EQUAL, alike] - least[NEAR, alike]
    found = {}
    for name in OUTCOMES["name"]:
        both, street, stars = least[name, ("street", "stars")], least[name, ("street",)], least[name, ("stars",)]
        found |= {(name, EQUAL, EQUAL): both, (name, EQUAL, OTHER): street - both, (name, OTHER, EQUAL): stars - both}
        found[name, OTHER, OTHER] = least[name, ()] - street - stars + both
    return found


def learn_probabilities(pairs: dict[tuple, int]) -> dict[tuple, float]:
    """The chance that a pair with each pattern is a match, learned from the number of pairs per pattern."""
    total = sum(pairs.values())
    if not total:
        return dict.fromkeys(PATTERNS, 0.0)

    def rates(weight: dict[tuple, float]) -> list[dict[str, float]]:
        n = sum(weight.values()) or 1.0
        return [{o: sum(w for p, w in weight.items() if p[i] == o) / n for o in outcomes} for i, outcomes in enumerate(OUTCOMES.values())]

    chance = lambda pattern, known: reduce(lambda a, b: a * b, (r[o] for o, r in zip(pattern, known)))
    share, match, other = FIRST_SHARE, FIRST_RATES, rates(pairs)
    for _ in range(STEPS):
        is_match = {}
        for p in PATTERNS:
            yes, no = share * chance(p, match), (1 - share) * chance(p, other)
            is_match[p] = yes / (yes + no) if yes + no else 0.0
        matches = {p: n * is_match[p] for p, n in pairs.items()}
        before = [share, *(x for r in match + other for x in r.values())]
        share, match, other = sum(matches.values()) / total, rates(matches), rates({p: n - matches[p] for p, n in pairs.items()})
        after = [share, *(x for r in match + other for x in r.values())]
        if max(abs(a - b) for a, b in zip(before, after)) < TOLERANCE:
            break
    return is_match


def pairs_showing(pattern: tuple[str, str, str], masters: DataFrame, listings: DataFrame, near: DataFrame) -> DataFrame:
    """All pairs of one pattern, joined on every trait in which they agree."""
    name, *others = pattern
    if name == NEAR:
        listings = by_master_name(listings, near)
    keys = ["province_id", *(["name"] if name != OTHER else []), *(t for t, o in zip(("street", "stars"), others) if o == EQUAL)]
    m, ls = masters.alias("m"), listings.alias("l")
    same = lambda t: F.col(f"m.{t}") == F.col(f"l.{t}")
    differ = lambda condition: ~F.coalesce(condition, F.lit(False))
    on = [same(t) for t in keys] + [differ(same(t)) for t in ("street", "stars") if t not in keys]
    if name == OTHER:
        on.append(differ(F.levenshtein("m.name", "l.name", NEAR_EDITS) >= 0))
    return m.join(ls, reduce(lambda a, b: a & b, on)).select("m.id", *[f"l.{k}" for k in LISTING_KEY])


def link_by_evidence(masters: DataFrame, listings: DataFrame, least: float = 0.5) -> DataFrame:
    """(id, listing key, probability) for every pair of one province that is a match with probability ``least`` or more.

    Both are prepared tables with ``norm_name``. Missing and empty values agree with nothing.
    """
    masters, listings = checkpoint(traits(masters, ["id"])), checkpoint(traits(listings, LISTING_KEY))
    near = checkpoint(near_names(masters, listings))
    counted = count_patterns(masters, listings, near)
    chances = learn_probabilities(counted)
    found = [
        pairs_showing(p, masters, listings, near).withColumn("probability", F.lit(chance))
        for p, chance in chances.items() if chance >= least and counted[p]
    ]
    if not found:
        return masters.join(listings.drop("province_id", "name", "street", "stars"), F.lit(False)).select("id", *LISTING_KEY, F.lit(0.0).alias("probability"))
    return reduce(DataFrame.unionByName, found)
