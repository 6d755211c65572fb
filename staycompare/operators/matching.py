"""Linking provider listings to master hotels by normalised name within a province.

Exact matching is an equi-join on ``(province_id, norm_name)``.

Fuzzy matching (names within edit distance ``k``) never compares every pair of
a province. Candidates come from equi-joins on signatures that any two names
within distance ``k`` are guaranteed to share, and each candidate is then
verified with Spark's bounded ``levenshtein``:

* Names of at most ``SHORT_NAME[k]`` characters (on the master side) use their
  deletion neighbourhood: every string obtained by deleting up to ``k``
  characters. Two names within distance ``k`` always share one, and a shared
  one implies distance at most ``2k``, so candidates are few even for generic
  names; a name has O(length^k) variants, hence the length limit.
* Longer master names are cut into ``k + 1`` segments by position; if two names
  are within distance ``k``, one segment appears unchanged in the listing name
  near its own position, with few edits on either side (the pigeonhole filter of
  PassJoin). A listing emits the hashes of its substrings at those positions for
  each possible master length, so every name yields a bounded number of
  signatures whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycompare.functions.text import normalize_hotel_name
from staycompare.operators.masters import FIRST_PROVINCE, LAST_PROVINCE
from staycompare.schemas import LISTING_KEY
from staycompare.sources.store import ensure_checkpoint_dir

# Longest master name matched by deletion neighbourhood, by distance. At distance 2 a name of 24
# characters has 301 variants and one of 40 has 821. Segments need fewer rows, but where most names
# begin with the same generic words, the names that share one grow with the square of a province.
SHORT_NAME = {1: 40, 2: 24}


def matchable(df: DataFrame, compat: bool = False) -> DataFrame:
    """Rows that can be matched: province id 1 to 63 and a non-empty name key.

    With ``compat`` empty names are kept, and then all match each other, as in
    the original job.
    """
    cond = F.col("province_id").between(FIRST_PROVINCE, LAST_PROVINCE) & F.col("norm_name").isNotNull()
    if not compat:
        cond = cond & (F.col("norm_name") != "")
    return df.filter(cond)


def with_norm_name(df: DataFrame) -> DataFrame:
    return df.withColumn("norm_name", normalize_hotel_name("name"))


def match_hotels(masters: DataFrame, listings: DataFrame, compat: bool = False) -> DataFrame:
    """Every (master, listing) pair with equal province id and equal name key.

    ``masters`` are prepared masters and ``listings`` prepared listings, both
    with ``norm_name``. Extra columns of either side are carried along; master
    columns other than the join keys should not clash with listing columns.
    """
    m = matchable(masters, compat)
    ls = matchable(listings, compat)
    return m.join(ls, ["province_id", "norm_name"], "inner")


def with_deletion_variants(df: DataFrame, name: str, k: int) -> DataFrame:
    """One row per string obtained from ``name`` by deleting at most ``k`` (1 or 2)
    characters, as its hash in column ``v``. Built with generators and ``substring`` so it runs
    in generated code; a variant reached in several ways repeats, which only
    repeats candidate pairs."""
    s = F.col(name)
    length = F.length(s)
    rest = F.lit(1 << 30)
    out = df.withColumn("v", s)
    one = df.withColumn("__i", F.explode(F.sequence(F.lit(1), length)))
    i = F.col("__i")
    out = out.unionByName(
        one.withColumn("v", F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, rest))).drop("__i")
    )
    if k >= 2:
        two = one.withColumn("__j", F.explode(F.sequence(i + 1, F.greatest(length, i + 1)))).filter(
            F.col("__j") <= length
        )
        j = F.col("__j")
        v = F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, j - i - 1), F.substring(s, j + 1, rest))
        out = out.unionByName(two.withColumn("v", v).drop("__i", "__j"))
    return out.withColumn("v", F.xxhash64("v"))


def _segment_bounds(length: Column, k: int, i: int | Column) -> tuple[Column, Column]:
    """0-based start and length of segment ``i`` of ``k + 1`` for a name of ``length``."""
    m = k + 1
    base = F.floor(length / F.lit(m)).cast("int")
    extra = (length % F.lit(m)).cast("int")
    longer_from = F.lit(m) - extra
    start = F.lit(i) * base + F.greatest(F.lit(0), F.lit(i) - longer_from)
    seg_len = base + F.when(F.lit(i) >= longer_from, 1).otherwise(0)
    return start, seg_len


def _segments(name: Column, length: Column, k: int) -> Column:
    """Signatures (segment number, segment hash) of a master name."""
    sigs = []
    for i in range(k + 1):
        start, seg_len = _segment_bounds(length, k, i)
        sigs.append(F.struct(F.lit(i).alias("seg"), F.xxhash64(F.substring(name, start + 1, seg_len)).alias("h")))
    return F.array(*sigs)


def with_probes(df: DataFrame, name: str, k: int, min_master_len: int) -> DataFrame:
    """One row per signature (master length ``len``, segment number ``seg``, substring hash ``h``)
    that a listing name shares with some master name within ``k``, for masters above ``min_master_len``.

    The first unchanged segment ``i`` with at most ``i`` edits before it has exactly ``i`` there and
    at most ``k - i`` behind it, which leaves few positions: 19 signatures at distance 2.
    """
    places = [
        (longer, i, shift)
        for longer in range(-k, k + 1)  # by how many characters the listing name is longer
        for i in range(k + 1)
        for shift in range(max(-i, longer - (k - i)), min(i, longer + (k - i)) + 1)
    ]
    place = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(("__longer", "seg", "__shift"), p)]) for p in places])
    length = F.length(name)
    out = df.select("*", F.inline(place)).withColumn("len", length - F.col("__longer")).filter(F.col("len") > min_master_len)
    start, seg_len = _segment_bounds(F.col("len"), k, F.col("seg"))
    out = out.withColumn("__start", start + F.col("__shift")).withColumn("__n", seg_len)
    out = out.filter((F.col("__start") >= 0) & (F.col("__start") + F.col("__n") <= length))
    h = F.xxhash64(F.substring(name, F.col("__start") + 1, F.col("__n")))
    return out.withColumn("h", h).drop("__longer", "__shift", "__start", "__n")


def candidates(left: DataFrame, right: DataFrame, group: list[str], k: int) -> DataFrame:
    """Pairs of names that share a signature, some of them repeatedly; no pair within ``k`` is missing."""
    llen, rlen = F.length("left_name"), F.length("right_name")
    short = SHORT_NAME.get(k, 0)
    out = [*group, "left_name", "right_name"]

    # Short names: shared deletion variant.
    l_short = with_deletion_variants(left.filter(llen <= short), "left_name", k)
    r_short = with_deletion_variants(right.filter(rlen <= short + k), "right_name", k)
    by_variant = l_short.join(r_short, [*group, "v"]).select(*out)

    # Long names: a shared segment near its own position.
    l_long = left.filter(llen > short).select("*", llen.alias("len"), F.inline(_segments(F.col("left_name"), llen, k)))
    r_long = with_probes(right.filter(rlen > short - k), "right_name", k, short)
    by_segment = l_long.join(r_long, [*group, "len", "seg", "h"]).select(*out)
    return by_variant.unionByName(by_segment)


def similar_names(left: DataFrame, right: DataFrame, group: list[str], k: int) -> DataFrame:
    """Pairs of names in the same group within edit distance ``k`` of each other.

    ``left`` holds the columns of ``group`` and ``left_name``, ``right`` those and
    ``right_name``, each name once per group. The distance is checked where a candidate
    is found, so only true pairs are shuffled to drop repeats.
    """
    found = candidates(left, right, group, k).withColumn("distance", F.levenshtein("left_name", "right_name", k))
    return found.filter("distance >= 0").distinct()


def fuzzy_match_hotels(masters: DataFrame, listings: DataFrame, k: int = 1) -> DataFrame:
    """Every (master, listing) pair in one province whose name keys are within edit
    distance ``k`` (characters), with that distance. Empty or NULL names never match.

    ``masters`` needs ``id, province_id, norm_name``; ``listings`` needs
    ``domain_id, domain_hotel_id, province_id, norm_name``. Distinct names are compared,
    so a name that many listings share is looked up once.
    """
    m = matchable(masters).select("id", "province_id", F.col("norm_name").alias("master_name"))
    ls = matchable(listings).select(*LISTING_KEY, "province_id", F.col("norm_name").alias("listing_name"))
    out = ["id", *LISTING_KEY, "province_id", "master_name", "listing_name", "distance"]
    if k == 0:
        same = ls.withColumn("master_name", F.col("listing_name")).withColumn("distance", F.lit(0))
        return m.join(same, ["province_id", "master_name"]).select(*out)
    pairs = similar_names(
        m.select("province_id", F.col("master_name").alias("left_name")).distinct(),
        ls.select("province_id", F.col("listing_name").alias("right_name")).distinct(),
        ["province_id"],
        k,
    ).withColumnsRenamed({"left_name": "master_name", "right_name": "listing_name"})
    return pairs.join(m, ["province_id", "master_name"]).join(ls, ["province_id", "listing_name"]).select(*out)


def cascade_match_hotels(masters: DataFrame, listings: DataFrame, max_distance: int = 2) -> DataFrame:
    """Each listing's partners at the smallest distance (0, 1, ... ``max_distance``)
    at which it has any.

    The search widens in rounds: round ``d`` matches only the listings that had
    no partner within ``d - 1``, so the costly wide rounds see only the
    listings the narrow ones could not place. Every pair found in round ``d``
    has distance exactly ``d``. Each round's pairs are checkpointed (to the
    session's checkpoint folder) so later rounds and the result reuse them
    instead of recomputing the earlier rounds.
    """
    ensure_checkpoint_dir(listings.sparkSession)
    # Every round probes the same masters: compute their name keys once.
    masters = matchable(masters).select("id", "province_id", "norm_name").checkpoint()
    ls = matchable(listings).select(*LISTING_KEY, "province_id", "norm_name")
    rounds = []
    remaining = ls
    for d in range(max_distance + 1):
        found = fuzzy_match_hotels(masters, remaining, d).select(
            *LISTING_KEY, "id", F.lit(d).cast("int").alias("distance")
        )
        if d < max_distance:
            found = found.checkpoint()
        rounds.append(found)
        if d < max_distance:
            placed = found.select(*[F.col(k).alias("f_" + k) for k in LISTING_KEY]).distinct()
            cond = None
            for k in LISTING_KEY:
                c = remaining[k].eqNullSafe(placed["f_" + k])
                cond = c if cond is None else cond & c
            remaining = remaining.join(placed, cond, "left_anti").checkpoint()
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out
