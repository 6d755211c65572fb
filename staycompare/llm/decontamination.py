"""Find benchmark passages in documents by winnowing.

In every phrase of `phrase` words the least gram is its fingerprint, so a shared
phrase always shares a fingerprint. Document fingerprints are joined with those
of the benchmark, and each hit is extended by comparing the whole phrases around
it. An item shorter than a phrase is one phrase by itself and is looked up at
every place.

The benchmark is indexed in parts of bounded size. Each part is broadcast, and
all documents pass through all parts, so no row of either table is left out and
documents are neither shuffled nor paired. Between two parts the documents are
stored, so a task holds one part at a time.

Words are runs of letters and digits, A-Z read as a-z, all characters beyond
ASCII counting as letters. Defined results: a NULL text has no words and an item
without words occurs nowhere; a repeated item_id is one item, a NULL one counts
as the id ''. Every row of the documents is returned, repeated ones too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycompare.llm.arrays import Words, anchored_runs, hash_words, rolling, text_groups
from staycompare.sources.store import checkpoint

PHRASE = 13
GRAM = 5
#: Phrases in one broadcast part of the benchmark, about 30 bytes each.
PART_PHRASES = 1_000_000
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

ENTRIES = "item string, width int, print long, phrase long"
FOUND = "doc_id long, text string, n_words long, n_hit long, hit binary, items array<string>"


def cut_items(batches: Iterator[pa.RecordBatch], phrase: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Every phrase of every item with its fingerprint; a short item's only phrase is its own."""
    for batch in batches:
        items = batch["item"]
        for group in text_groups(batch["text"]):
            words = hash_words(group, SEPARATORS, fold_case=True)
            runs = anchored_runs(words, phrase, gram)
            rows, widths = [np.repeat(runs.row, runs.size)], [np.full(len(runs.phrases), phrase)]
            prints, phrases = [np.repeat(runs.anchor, runs.size)], [runs.phrases]
            bounds = words.bounds()
            for row in np.flatnonzero((words.counts > 0) & (words.counts < phrase)):
                whole = rolling(words.hashes[bounds[row] : bounds[row + 1]], int(words.counts[row]))
                rows.append(np.array([row]))
                widths.append(words.counts[row : row + 1])
                prints.append(whole)
                phrases.append(whole)
            yield pa.RecordBatch.from_arrays(
                [
                    items.take(pa.array(group.first + np.concatenate(rows))),
                    pa.array(np.concatenate(widths).astype(np.int32)),
                    pa.array(np.concatenate(prints).view(np.int64)),
                    pa.array(np.concatenate(phrases).view(np.int64)),
                ],
                names=["item", "width", "print", "phrase"],
            )


class HashSet:
    """Sorted 64-bit hashes behind a small bitmap, which turns most misses away."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.mask = np.uint64((1 << 22) - 1)
        self.bitmap = np.zeros(1 << 22, bool)
        self.bitmap[self.hashes & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of `hashes` are in the set, and their places in it."""
        maybe = np.flatnonzero(self.bitmap[hashes & self.mask])
        place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        same = self.hashes[place] == hashes[maybe]
        return maybe[same], place[same]


class Part:
    """A part of the benchmark: for each phrase width its fingerprints, phrases and their items."""

    def __init__(self, entries: pa.Table):
        items = entries["item"].to_pylist()
        width = entries["width"].to_numpy()
        prints, phrases = (entries[c].to_numpy().view(np.uint64) for c in ("print", "phrase"))
        self.widths, numbers, self.item_sets = {}, {}, []
        for w in np.unique(width):
            rows = np.flatnonzero(width == w)
            found = HashSet(phrases[rows])
            of = defaultdict(set)
            for place, row in zip(np.searchsorted(found.hashes, phrases[rows]), rows):
                of[place].add(items[row])
            sets = [frozenset(of[i]) for i in range(len(found.hashes))]
            for s in sets:
                if s not in numbers:
                    numbers[s] = len(self.item_sets)
                    self.item_sets.append(s)
            self.widths[int(w)] = HashSet(prints[rows]), found, np.array([numbers[s] for s in sets])

    def hits(self, words: Words, phrase: int, gram: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each phrase width, the words at which found phrases begin, and the numbers of their item sets."""
        for width, (prints, phrases, sets) in self.widths.items():
            if width == phrase:
                runs = anchored_runs(words, phrase, gram)
                near, _ = prints.find(runs.anchor)
                size = runs.size[near]
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                at = np.repeat(words.bounds()[runs.row[near]] + runs.start[near], size) + step
                hit, place = phrases.find(runs.phrases[np.repeat(runs.begin[near], size) + step])
            else:
                row = words.rows()
                at = np.flatnonzero(row[: max(0, len(row) - width + 1)] == row[width - 1 :])
                hit, place = phrases.find(rolling(words.hashes, width)[at])
            yield width, at[hit], sets[place]


def find_part(batches: Iterator[pa.RecordBatch], part: Broadcast, phrase: int, gram: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Add what one part of the benchmark hits to what earlier parts have hit."""
    index = part.value
    for batch in batches:
        n_words, n_hit, bits, items = [], [], [], []
        before, known = batch["hit"].to_pylist(), batch["items"].to_pylist()
        for group in text_groups(batch["text"]):
            words = hash_words(group, SEPARATORS, fold_case=True)
            row, bounds = words.rows(), words.bounds()
            cover, found = np.zeros(len(row) + 1, np.int32), defaultdict(set)
            for width, at, sets in index.hits(words, phrase, gram):
                np.add.at(cover, at, 1)
                np.add.at(cover, at + width, -1)
                pairs = np.unique(np.stack([row[at], sets]), axis=1) if len(at) else np.empty((2, 0), int)
                for r, s in pairs.T.tolist():
                    found[r] |= index.item_sets[s]
            hit = np.cumsum(cover[:-1]) > 0
            n_words += words.counts.tolist()
            for r in range(group.rows):
                old = before[group.first + r]
                if r not in found and not old:
                    n_hit.append(0)
                    bits.append(None)
                    items.append([])
                    continue
                own = hit[bounds[r] : bounds[r + 1]]
                if old:
                    own = own | np.unpackbits(np.frombuffer(old, np.uint8), count=len(own)).astype(bool)
                n_hit.append(int(own.sum()))
                bits.append(None if last else np.packbits(own).tobytes())
                items.append(sorted(found[r].union(known[group.first + r] or ())))
        text = pa.nulls(batch.num_rows, pa.string()) if last else batch["text"]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], text, pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(bits, pa.binary()), pa.array(items, pa.list_(pa.string()))],
            names=["doc_id", "text", "n_words", "n_hit", "hit", "items"],
        )


def find_benchmark(docs: DataFrame, benchmark: DataFrame, phrase: int = PHRASE, gram: int = GRAM, part_phrases: int = PART_PHRASES) -> DataFrame:
    """One row per document: its words, how many lie in benchmark phrases, and the ids of the items hit.

    The ids are strings in code point order.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    entries = items.mapInArrow(lambda batches: cut_items(batches, phrase, gram), ENTRIES).distinct()
    parts = max(1, -(-entries.count() // part_phrases))
    found = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("items"))
    for i in range(parts):
        part = spark.sparkContext.broadcast(Part(entries.filter(F.pmod(F.xxhash64("phrase"), F.lit(parts)) == i).toArrow()))
        found = found.mapInArrow(lambda batches, part=part, last=i == parts - 1: find_part(batches, part, phrase, gram, last), FOUND)
        if i < parts - 1:
            found = checkpoint(found)
            part.unpersist()
    return found.select("doc_id", "n_words", "n_hit", "items")


def is_contaminated(share: int = 20) -> F.Column:
    """Whether at least one word in `share` lies in a benchmark phrase."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
