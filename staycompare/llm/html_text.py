"""Extract the main text of web pages with two-pass block rules.

A page is cut into blocks at block-level tags. The first pass decides each block: what
is hidden or stands in menus, headers, footers or forms is out,
what the page marks as an article is in unless it is mostly links, and all other blocks are
judged by their length and the shares of linked text and of stop words, for the main text may
stand beside the marked articles. Short blocks stay undecided. In the second pass these take
the label of the nearest decided blocks. Where a class, id or role sounds like a sidebar, notice,
advert or comments, only long prose is in, and short blocks only beside such prose.

Defined results: a NULL or empty page has the empty text. Markup may be unclosed or cut
off. Columns other than the key, url and html are ignored; every row is returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose text is never part of an article.
OUTSIDE = frozenset("aside button dialog footer form head header menu nav select".split())
ARTICLE = frozenset(["article", "main"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that hint at such text in any element.
OUTSIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|header|masthead|menu|modal|navigation|nav|navbar"
    r"|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
MAY_HIDE = re.compile(r"hidden|display", re.IGNORECASE)
NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)
#: Frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be by for from in is it not of on or that the this to was were with "
    "au aux dans de des du elle en est et il la le les par pas pour que qui se sur un une "
    "auf das dem den der des die ein eine er es für ist mit nicht sich sie und von zu "
    "al como con del el ella esta lo los las más no para por se son su una y".split()
)

SHORT, LONG = 70, 200
MOST_LINKED = 0.33
LOW, HIGH = 0.20, 0.30


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    place: bool | None  # in an article, out of it, or unknown
    doubtful: bool  # in an element whose name hints at other text


def is_hidden(attributes: str) -> bool:
    """Whether an element with these attributes is not shown."""
    if not MAY_HIDE.search(attributes):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.strip().lower() == "true" or name == "style" and NOT_SHOWN.search(value):
            return True
    return False


def cut_blocks(html: str) -> Iterator[Block]:
    """The non-empty blocks of a page in order, white space collapsed."""
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    stack: list[tuple[str, bool | None, bool]] = []  # open elements that decide a place, and what held around them
    place: bool | None = None
    doubtful = False

    def finish() -> Iterator[Block]:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            yield Block(text, linked, place, doubtful)
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
            if in_link:
                linked += token.start() - at
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not token["end"]
        if tag in BLOCKS:
            yield from finish()
            in_link = in_link and tag not in ARTICLE
        if tag in VOID:
            continue
        if token["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    yield from finish()
                    _, place, doubtful = stack[i]
                    del stack[i:]
                    break
        elif tag == "body" or (tag in ARTICLE and (doubtful or place is False) and not any(t in ARTICLE for t, *_ in stack)):
            stack.append((tag, None, False))  # an unclosed head or menu does not swallow the page
            place, doubtful = True if tag in ARTICLE else None, False
        else:
            attributes = token["attributes"]
            named = bool(attributes) and any(OUTSIDE_WORDS.search(" ".join(x)) for x in NAMES.findall(attributes))
            outside = tag in OUTSIDE or bool(attributes) and is_hidden(attributes)
            if outside or named:
                yield from finish()
                stack.append((tag, place, doubtful))
                place, doubtful = False if outside else place, doubtful or named
            elif tag in ARTICLE or tag in BLOCKS and tag not in ("p", "li", "td", "tr", "th", "dd", "dt", "option"):
                stack.append((tag, place, doubtful))
                place = True if tag in ARTICLE and place is not False else place
    parts.append(html[at:])
    yield from finish()


def judge(block: Block) -> bool | None:
    """First pass: whether a block belongs to the article, None if it is too short to tell."""
    if block.place is False:
        return False
    if block.linked > MOST_LINKED * len(block.text):
        return False
    if block.place and not block.doubtful:
        return True
    if len(block.text) < SHORT:
        return None if block.linked == 0 else False
    words = block.text.lower().split()
    stops = sum(word.strip(".,;:!?") in STOP_WORDS for word in words) / len(words)
    if block.doubtful:
        return True if stops >= LOW and len(block.text) >= LONG else None
    if stops >= HIGH or stops >= LOW and len(block.text) >= LONG:
        return True
    return None if stops >= LOW else False


def main_text(html: str | None) -> str:
    """The blocks of a page's article, joined by empty lines."""
    blocks = list(cut_blocks(html or ""))
    labels = [judge(b) for b in blocks]
    before, last = [], None
    for i, label in enumerate(labels):
        before.append(last)
        last = (i, label) if label is not None else last
    after, last = [None] * len(labels), None
    for i in range(len(labels) - 1, -1, -1):
        after[i] = last
        last = (i, labels[i]) if labels[i] is not None else last
    kept = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label is None:
            near = sorted((abs(i - x[0]), not x[1]) for x in (before[i], after[i]) if x and blocks[x[0]].doubtful == block.doubtful)  # of equally near ones, one in the article counts
            label = bool(near) and not near[0][1]
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(x.as_py()) for x in batch["html"]], pa.string())
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page."""
    return pages.select("page_id", "url", "html").mapInArrow(extract_batches, "page_id long, url string, text string")
