"""Locating a listing: free-text address to place name to province.

``address_place`` applies fixed text rules to reduce an address to a place
name. ``resolve_alias`` maps towns and districts to their province through a
literal map (no join). Both are built-in expressions.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycompare.functions.text import (
    _col,
    before_last,
    bind,
    bracket_content,
    java_trim,
    last_part,
    map_eth_to_d,
    strip_accents,
)

# Words deleted from addresses in one left-to-right pass (the first alternative that
# matches at a position wins): province and city markers, a stray building code,
# 'tp' plus any one character, and every ASCII digit.
ADDRESS_NOISE = (
    "(tinh | province|thanh pho | district|khu vuc tp\\. |city| municipality)"
    "|s1-1516 |tp.|\\d"
)
# A bracket holding one of these is dropped with everything after it.
DROPPED_BRACKETS = ["(tinh)", "(va vung lan can)", "(va vung phu can)", "()"]

# Town or district -> province. Lookup is exact and not transitive; other places pass through.
PROVINCE_ALIASES = {
    "an giang": ["chau doc"],
    "ba ria vung tau": ["vung tau", "xa thang tam"],
    "bac kan": ["an ma"],
    "bac ninh": ["tu son"],
    "binh duong": ["vinh binh"],
    "binh thuan": ["ap thien phuoc", "huyen phu quy", "ap phu"],
    "can tho": ["ba se"],
    "dien bien": ["dien bien phu"],
    "dong nai": ["huyen long khanh"],
    "ha noi": ["gia lam pho"],
    "ho chi minh": ["tan tao"],
    "khanh hoa": ["cam lam", "nha trang"],
    "kien giang": ["phu quoc", "rach gia"],
    "lai chau": ["na ngo"],
    "lam dong": ["da lat", "blao klong ner", "ap da thien"],
    "lao cai": ["sa pa", "bac ha"],
    "nghe an": ["cua lo", "ban na ba", "dien chau"],
    "ninh binh": ["yen khe"],
    "quang nam": ["hoi an"],
    "ninh thuan": ["thon lac nghiep", "phan rang"],
    "quang tri": ["dong ha"],
    "son la": ["moc chau"],
    "thanh hoa": ["hoang hoa"],
    "vinh phuc": ["phuc yen", "ngoc quang"],
    "yen bai": ["lao san chay"],
}
# The original job's table differs in two entries: 'phu quoc' went to the misspelt
# 'kien gian' and 'hoi an' to 'ninh binh'. Used only when reproducing its output.
LEGACY_ALIAS_CHANGES = {"phu quoc": "kien gian", "hoi an": "ninh binh"}


def alias_pairs(compat: bool = False) -> dict[str, str]:
    """Place -> province for every alias."""
    pairs = {town: prov for prov, towns in PROVINCE_ALIASES.items() for town in towns}
    if compat:
        pairs.update(LEGACY_ALIAS_CHANGES)
    return pairs


def resolve_alias(place: Column | str, compat: bool = False, aliases: dict[str, str] | None = None) -> Column:
    """The province a town or district belongs to; any other place is returned as is.

    ``aliases`` adds the caller's own places, which win over the built-in ones.
    """
    pairs = alias_pairs(compat) | (aliases or {})
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(pairs.items()))])
    p = _col(place)
    return F.coalesce(F.element_at(lookup, p), p)


def address_place(address: Column | str) -> Column:
    """The place name of a free-text address (NULL stays NULL).

    Each conditional step uses its input several times; ``bind`` evaluates the
    input once, so the expression stays small wherever the optimizer moves it.
    """
    s = F.lower(strip_accents(address))
    s = F.replace(s, F.lit("hanoi"), F.lit("ha noi"))
    s = F.replace(s, F.lit("h chi minh"), F.lit("ho chi minh"))
    s = F.regexp_replace(s, ADDRESS_NOISE, "")
    s = map_eth_to_d(F.replace(s, F.lit(" -"), F.lit("")))
    s = F.replace(s, F.lit("."), F.lit(", "))
    s = bind(s, lambda v: F.when(v.contains(", viet"), before_last(v, ", viet")).otherwise(v))
    s = bind(
        s,
        lambda v: F.when(v.contains(", xa trang bom") | v.contains(", xa tam phuoc"), before_last(v, ", xa"))
        .when(v.contains(", phum banteai dek"), before_last(v, ", phum banteai dek"))
        .otherwise(v),
    )
    s = last_part(s, ", ")

    def brackets(v: Column) -> Column:
        dropped = None
        for b in DROPPED_BRACKETS:
            cond = v.contains(b)
            dropped = cond if dropped is None else dropped | cond
        inner = F.when(dropped, before_last(v, "(")).otherwise(bracket_content(v))
        return F.when(v.contains("("), inner).otherwise(v)

    return java_trim(bind(s, brackets))


def with_address_place(df: DataFrame, address: str, out: str) -> DataFrame:
    """Add ``out``, the place name of free-text ``address``."""
    return df.withColumn(out, address_place(address))
