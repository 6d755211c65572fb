"""Text normalisation as built-in Spark expressions.

Everything here returns a ``Column`` made only of JVM-side functions
(``translate``, ``regexp_replace``, ``regexp_extract_all``, ...), so it stays
inside whole-stage code generation and never ships rows to Python.

Accent folding follows canonical decomposition: a precomposed letter is
replaced by its base letter (a ``translate`` table derived once from the
Unicode database), and free-standing combining marks U+0300 to U+036F are
deleted. Letters with no decomposition, such as ``đ``, ``ð`` and ``ł``, are left
alone. Korean syllables, voiced kana and other letters that decompose into
several characters are taken apart one by one, only in texts that may hold some.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

COMBINING_MARKS = "[\\u0300-\\u036F]"
# Java's String.trim(): every character up to U+0020 at either end.
_EDGE_BLANKS = "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z"


FIRST_SYLLABLE, LAST_SYLLABLE = 0xAC00, 0xD7A3  # Korean


@lru_cache(maxsize=1)
def decompositions() -> dict[str, str]:
    """Canonical decomposition, without marks U+0300 to U+036F, of every character that
    has one, except Korean syllables, which follow a formula."""
    found = {}
    for cp in [*range(0x80, FIRST_SYLLABLE), *range(0xE000, 0x110000)]:
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not 0x300 <= ord(c) <= 0x36F)
        if base and base != ch:
            found[ch] = base
    return found


def decompose_letter(ch: Column) -> Column:
    """The parts of a letter that decomposes into several; any other character as it is."""
    # Those with most parts come first: a letter without a third part then has no replacement there, and is deleted.
    several = sorted((x for x in decompositions().items() if len(x[1]) > 1), key=lambda x: -len(x[1]))
    letters = "".join(letter for letter, _ in several)
    parts = [F.translate(ch, letters, "".join(base[i] for _, base in several if i < len(base))) for i in range(len(several[0][1]))]
    n = F.ascii(ch) - FIRST_SYLLABLE
    # A syllable's number counts 19 initials, 21 vowels and 28 finals, the first of which is none.
    part = lambda first, count, i: F.substring(F.lit("".join(chr(first + j) for j in range(count))), i.cast("int") + 1, F.lit(1))
    final = n % 28
    syllable = F.concat(
        part(0x1100, 19, F.floor(n / 588)),
        part(0x1161, 21, F.floor(n % 588 / 28)),
        F.when(final > 0, part(0x11A8, 27, final - 1)).otherwise(""),
    )
    return F.when(n.between(0, LAST_SYLLABLE - FIRST_SYLLABLE), syllable).otherwise(
        F.when(F.lit(letters).contains(ch), F.concat(*parts)).otherwise(ch)
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c: Column | str) -> Column:
    """Canonical decomposition with combining marks U+0300 to U+036F removed."""
    single = {ch: base for ch, base in decompositions().items() if len(base) == 1}
    plain = F.regexp_replace(F.translate(_col(c), "".join(single), "".join(single.values())), COMBINING_MARKS, "")
    # Letters with several parts all lie beyond the Latin, Greek and Cyrillic blocks.
    return bind(
        plain,
        lambda v: F.when(
            v.rlike("[^\\x00-\\u058F]"), F.array_join(F.transform(F.split(v, ""), decompose_letter), "")
        ).otherwise(v),
    )


def map_eth_to_d(c: Column | str) -> Column:
    """``đ`` and ``ð`` (and their capitals, which fold to them) become ``d``."""
    return F.translate(_col(c), "đð", "dd")


def java_trim(c: Column | str) -> Column:
    """Trim characters up to U+0020 at both ends; inner blanks are kept."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def fold_text(c: Column | str) -> Column:
    """Accent-free lower case: decompose, drop marks, lower-case, ``đ``/``ð`` to ``d``.

    NULL stays NULL. Folding is idempotent and composed and decomposed inputs
    fold alike.
    """
    return map_eth_to_d(F.lower(strip_accents(c)))


def normalize_search_key(c: Column | str) -> Column:
    """The province form of a typed search key: lower-case first, then fold and trim."""
    return java_trim(map_eth_to_d(strip_accents(F.lower(_col(c)))))


def last_part(c: Column | str, sep: str) -> Column:
    """The text after the last ``sep``; trailing empty parts are ignored, and a
    text made only of separators gives ''."""
    pattern = "(?:" + _regex_literal(sep) + ")+\\z"
    return F.substring_index(F.regexp_replace(_col(c), pattern, ""), sep, -1)


def before_last(c: Column | str, marker: str) -> Column:
    """All text before the last ``marker``, line breaks included; '' if there is none."""
    return bind(
        _col(c),
        lambda v: F.when(
            v.contains(marker),
            F.left(v, F.char_length(v) - F.char_length(F.substring_index(v, marker, -1)) - len(marker)),
        ).otherwise(F.substring(v, 1, 0)),
    )


def bracket_content(c: Column | str) -> Column:
    """Inside the last ``(``: the text before its last ``)``, or '' when it has none."""
    return before_last(last_part(c, "("), ")")


def bind(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value`` once.

    ``body`` may use ``v`` several times without copying the expression that
    computes it, so the plan stays linear in size even when the optimizer
    inlines the result into filters or join conditions.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


# Lodging words translated in hotel names, applied in this order as plain substrings.
LODGING_WORDS = [("khach san", "hotel"), ("nha nghi", "mini hotel"), ("nha dan", "home stay")]


def normalize_hotel_name(c: Column | str) -> Column:
    """The name match key.

    Fold accents and case; translate the lodging words; map ``đ``/``ð`` to ``d``;
    keep the last part on ``", "``; if a ``(`` occurs keep the bracketed name
    (empty when it is never closed); trim. NULL stays NULL.
    """
    s = F.lower(strip_accents(c))
    for word, replacement in LODGING_WORDS:
        s = F.replace(s, F.lit(word), F.lit(replacement))
    s = last_part(map_eth_to_d(s), ", ")
    return java_trim(bind(s, lambda v: F.when(v.contains("("), bracket_content(v)).otherwise(v)))


ONE_LINE_TAG = "<.*?>"


def is_link_tag(tag: Column) -> Column:
    """Whether a tag is ``<a>``, ``</a>`` or either with a blank and more behind the name, in lower case."""
    inside = F.substring(tag, F.lit(2), F.length(tag) - 2)
    name = F.when(inside.startswith("/"), F.substring(inside, F.lit(2), F.length(inside))).otherwise(inside)
    return (name == "a") | name.rlike("^a\\s")


def strip_html(c: Column | str) -> Column:
    """Remove every one-line tag except links, then trim; NULL gives ''.

    A tag runs from a ``<`` to the next ``>`` of its line, whatever stands between.
    """
    def between_and_links(text: Column) -> Column:
        tags = F.regexp_extract_all(text, F.lit(ONE_LINE_TAG), F.lit(0))
        kept = F.transform(tags, lambda tag: F.when(is_link_tag(tag), tag).otherwise(""))
        return F.array_join(F.zip_with(F.split(text, ONE_LINE_TAG), kept, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    return F.coalesce(java_trim(bind(_col(c), between_and_links)), F.lit(""))
