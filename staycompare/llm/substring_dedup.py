"""Remove passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

The reference of the parse is the corpus itself, read in order of doc_id. Its
index is cut into blocks by anchor: in every phrase of `phrase` words the least
gram is the anchor, so equal phrases always meet in the same block. Each
document is factored against every block that can hold a match:

1. Documents are cut into runs of phrases that share an anchor. Runs repeated
   within a batch are factored at once, and only the first goes to the index, so
   that a passage copied into a third of the corpus stays small.
2. In a block, each phrase is matched with its earliest occurrence. Neighbouring
   phrases copied from neighbouring places form one factor; where the source
   changes, the phrases across the boundary have been looked up themselves, so no
   repeated phrase is missed.
3. The factors of a document come back to its text and their words are removed.

Only hashes are shuffled, and each text moves once. Phrases are compared by 64
bits of their anchor and 56 bits of their own.

Defined results: a NULL text has no words. A NULL doc_id comes after all others.
Rows that repeat a doc_id are documents of their own, in an order that depends on
their texts. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycompare.llm.arrays import anchored_runs, hash_words, mix, text_groups
from staycompare.llm.storage import PLACE, with_place

PHRASE = 20
GRAM = 8

HASH_BYTES = 7  # of each phrase; in a block of ten million different phrases, two are then taken for equal once in a thousand times

# `place` packs start, size and shift into a small number, which compresses well. `phrases` has the hashes, or for a run without any (size 0) its source and size.
RUNS = "block long, doc_id long, place long, phrases binary"
FACTORS = "doc_id long, start int, n_words int, from_doc long, from_start int"


def firsts(keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each item the index of the item with the same key that comes first in the corpus."""
    order = np.lexsort((start, doc, keys))
    sorted_keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    out = np.empty(len(keys), np.int64)
    out[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    return out


def cut_runs(batches: Iterator[pa.RecordBatch], phrase: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Runs of phrases for the index; of runs repeated in a batch, all but the first as factors."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        parts = []
        for group in text_groups(batch["text"]):
            runs = anchored_runs(hash_words(group), phrase, gram)
            if len(runs.row):
                whole = np.add.reduceat(mix(runs.phrases + np.uint64(1)), runs.begin)
                parts.append((ids[group.first + runs.row], runs.start, runs.size, runs.shift, runs.anchor, whole, runs.phrases))
        if not parts:
            continue
        doc, start, size, shift, anchor, whole, hashes = map(np.concatenate, zip(*parts))
        first = firsts(mix(anchor + whole * np.uint64(31)) + shift.astype(np.uint64), doc, start)
        known = (doc != doc[first]) | (start != start[first])
        block = np.where(known, mix(doc.astype(np.uint64) + start.astype(np.uint64)), anchor).view(np.int64)
        short = np.ascontiguousarray(hashes[np.repeat(~known, size)].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).ravel()
        source = np.stack([doc[first], start[first], size], axis=1)[known].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(np.where(known, 0, size * HASH_BYTES))])
        data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(short)])
        if known.any():
            data = pc.replace_with_mask(data, pa.array(known), pa.array([x.tobytes() for x in source], pa.binary()))
        place = (start.astype(np.int64) * (phrase + 1) + np.where(known, 0, size)) * (phrase + 1) + shift
        yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(doc), pa.array(place), data], names=["block", "doc_id", "place", "phrases"])


def match_block(runs: pa.Table, phrase: int) -> pa.RecordBatch:
    """Match every phrase of the given whole blocks with its earliest occurrence."""
    block, doc, place = (runs[name].to_numpy() for name in ("block", "doc_id", "place"))
    start, size, shift = place // (phrase + 1) ** 2, place // (phrase + 1) % (phrase + 1), place % (phrase + 1)
    known = size == 0
    same = np.zeros(len(block), bool)
    same[1:] = block[1:] == block[:-1]
    same[:-1] |= same[1:].copy()
    kept = np.flatnonzero(same & ~known)
    data = lambda rows: np.frombuffer(b"".join(runs["phrases"].take(pa.array(rows)).to_pylist()), np.uint8)
    hashes = np.pad(data(kept).reshape(-1, HASH_BYTES), ((0, 0), (0, 8 - HASH_BYTES))).view(np.uint64).ravel()
    n = size[kept].astype(np.int64)
    of = np.repeat(kept, n)
    step = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    at = start[of] + step
    keys = mix(block[of].view(np.uint64) + hashes * np.uint64(0x9E3779B97F4A7C15))
    first = firsts(keys + (shift[of] - step).astype(np.uint64), doc[of], at)
    from_doc, from_start = doc[of][first], at[first]
    hit = np.flatnonzero((from_doc != doc[of]) | (from_start != at))
    of, at, from_doc, from_start = of[hit], at[hit], from_doc[hit], from_start[hit]
    new = np.ones(len(hit), bool)
    new[1:] = (of[1:] != of[:-1]) | (at[1:] != at[:-1] + 1) | (from_doc[1:] != from_doc[:-1]) | (from_start[1:] != from_start[:-1] + 1)
    begin = np.flatnonzero(new)
    length = np.diff(np.append(begin, len(hit))) + phrase - 1
    ready = np.flatnonzero(known)
    source, source_start, ready_size = data(ready).view(np.int64).reshape(-1, 3).T
    join = lambda a, b, kind=np.int64: pa.array(np.concatenate([a, b]).astype(kind))
    return pa.RecordBatch.from_arrays(
        [
            join(doc[of[begin]], doc[ready]),
            join(at[begin], start[ready], np.int32),
            join(length, ready_size + phrase - 1, np.int32),
            join(from_doc[begin], source),
            join(from_start[begin], source_start, np.int32),
        ],
        names=["doc_id", "start", "n_words", "from_doc", "from_start"],
    )


def match_blocks(batches: Iterator[pa.RecordBatch], phrase: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by block; the last block of a batch waits for its remaining rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        block = batch["block"].to_numpy()
        cut = int(np.searchsorted(block, block[-1]))
        if cut:
            yield match_block(pa.Table.from_batches([*waiting, batch.slice(0, cut)]), phrase)
            waiting = []
        elif waiting and waiting[0]["block"][0].as_py() != block[0]:
            yield match_block(pa.Table.from_batches(waiting), phrase)
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield match_block(pa.Table.from_batches(waiting), phrase)


def find_factors(docs: DataFrame, phrase: int = PHRASE, gram: int = GRAM) -> DataFrame:
    """Passages copied from earlier in the corpus: where they stand and where they were copied from.

    Every window of `phrase` words that also starts earlier lies in a returned
    factor, and every factor is such windows. Factors of a document may overlap.
    Each row needs a doc_id of its own.
    """
    runs = docs.select("doc_id", "text").mapInArrow(lambda batches: cut_runs(batches, phrase, gram), RUNS)
    return runs.repartition("block").sortWithinPartitions("block").mapInArrow(lambda batches: match_blocks(batches, phrase), FACTORS)


def remove_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["factors"]):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            end, parts = 0, []
            for span in sorted((x >> 32, (x >> 32) + (x & 0xFFFFFFFF)) for x in spans.as_py() or ()):
                if span[0] > end:
                    parts += words[end : span[0]]
                end = max(end, span[1])
            parts = parts + words[end:] if end else words
            removed.append(len(words) - len(parts))
            kept.append(b" ".join(parts).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeats(docs: DataFrame, phrase: int = PHRASE) -> DataFrame:
    """One row per document: its number of words, how many were removed, and the text that is left.

    Kept words are joined by single spaces.
    """
    docs = with_place(docs.select("doc_id", "text"))
    keyed = docs.select(F.col(PLACE).alias("doc_id"), "text")
    span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("n_words")  # one number takes less room than a struct
    factors = find_factors(keyed, phrase).groupBy("doc_id").agg(F.collect_list(span).alias("factors"))
    joined = docs.join(factors.withColumnRenamed("doc_id", PLACE), PLACE, "left").select("doc_id", "text", "factors")
    return joined.mapInArrow(remove_words, "doc_id long, n_words long, n_removed long, kept_text string")
