"""Remove lines that repeat an earlier line, exactly or with a few characters changed.

The longer a line, the more edits may lie between it and its near copies: `steps` lists the
lengths from which one more is allowed, and the shorter of two lines decides. Such lines are
found by a segment-partition join. A line that allows k edits is cut into k + 1 segments, of
which at least one survives k edits unchanged. Every line is indexed by its segments and
probes the indexes of lines up to k characters shorter with the substrings that can still
line up. Candidates that share a segment must then agree in a sketch of their characters, and
are verified by a banded bit-parallel edit distance.

A line goes if the corpus (in order of doc_id, then line) has an equal line earlier, or
if a near copy first occurs before it does. Only hashes are joined; texts
are fetched for candidates and when the removed lines are cut out.

Defined results: lines end at \\n; those without a printed character always stay. A
NULL text has no lines and stays NULL. A NULL doc_id comes after all others. Rows that
repeat a doc_id are documents of their own, in an order that depends on their texts. Other
columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycompare.llm.arrays import BASE, mix, powers
from staycompare.llm.storage import PLACE, shared_folder, with_place

STEPS = (20, 100, 250)  # lines of 20 characters may differ by one edit, those of 100 by two, those of 250 by three
MARKS = 1 << 25  # bits that hashes of wanted lines are spread over: 4 MB
PART = 1 << 15  # bits in one of Spark's bitmaps


class Lines:
    """The lines of neighbouring documents that have a printed character and enough of all, hashed character by character."""

    def __init__(self, texts: list[str], least_chars: int):
        joined = "\n".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.append(np.flatnonzero(codes == 10), len(codes))
        begins = np.append(0, ends[:-1] + 1)
        counts = np.array([t.count("\n") + 1 for t in texts], np.int64)
        row = np.repeat(np.arange(len(texts)), counts)
        number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        printed = np.append(0, np.cumsum(codes > 32))
        kept = (ends - begins >= least_chars) & (printed[ends] > printed[begins])
        self.begin, self.length = begins[kept], (ends - begins)[kept]
        self.row, self.number = row[kept], number[kept]
        self.room = max(1 << 20, 1 << len(codes).bit_length())
        values = mix(codes.astype(np.uint64) + np.uint64(1))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(values * powers(BASE, self.room)[: len(codes)], out=self.sums[1:])
        self.hash = self.substrings(self.begin, self.length)
        self.joined, self.values = joined, values

    def substrings(self, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        sums = self.sums[begin + length] - self.sums[begin]
        return mix(sums * powers(pow(BASE, -1, 2**64), self.room)[begin] + length.astype(np.uint64))

    def sketches(self) -> np.ndarray:
        """64 bits, each the parity of the number of some characters: an edit flips two at most."""
        if not len(self.begin):
            return np.empty(0, np.uint64)
        bits = np.append(np.uint64(1) << (self.values >> np.uint64(58)), np.uint64(0))
        edges = np.stack([self.begin, self.begin + self.length], axis=1).ravel()
        return np.bitwise_xor.reduceat(bits, edges)[::2]


def line_groups(batch: pa.RecordBatch, least_chars: int, limit: int = 1 << 20) -> Iterator[tuple[np.ndarray, Lines]]:
    """The document ids and lines of a batch, about `limit` characters at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch["doc_id"].to_numpy(), batch["text"]):
        text = text.as_py()
        if text is None:
            continue
        ids.append(doc_id)
        texts.append(text)
        size += len(text)
        if size >= limit:
            yield np.array(ids), Lines(texts, least_chars)
            ids, texts, size = [], [], 0
    if texts:
        yield np.array(ids), Lines(texts, least_chars)


def list_lines(batches: Iterator[pa.RecordBatch], least_chars: int, marks: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Hash and place of every line; with `marks` only of marked lines, and with their texts."""
    for batch in batches:
        for ids, lines in line_groups(batch, least_chars):
            chosen = slice(None)
            if marks is not None:
                bit = lines.hash & np.uint64(MARKS - 1)
                chosen = np.flatnonzero(marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            found = {
                "line": pa.array(lines.hash[chosen].view(np.int64)), "doc_id": pa.array(ids[lines.row[chosen]]),
                "number": pa.array(lines.number[chosen].astype(np.int32)),
            }
            if marks is not None:
                spans = zip(lines.begin[chosen].tolist(), lines.length[chosen].tolist())
                found["text"] = pa.array([lines.joined[b : b + n] for b, n in spans], pa.string())
            yield pa.RecordBatch.from_pydict(found)


def mark(lines: DataFrame) -> np.ndarray:
    """Bits that are set for the hashes in `lines` and, the more there are, for some others.

    They have the same size for any number of lines, so every task can have them and leave most other lines where they are.
    """
    bit = F.col("line").bitwiseAND(F.lit(MARKS - 1)) + 1
    parts = lines.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    marks = np.zeros((MARKS // PART, PART // 8), np.uint8)
    for row in parts.collect():
        marks[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return marks.ravel()


def key_lists(rows: int, line: list[np.ndarray], keys: list[np.ndarray]) -> pa.ListArray:
    """A list of keys for each line, from pairs of a line's number and a key."""
    line, keys = np.concatenate(line), np.concatenate(keys)
    ends = np.append(0, np.cumsum(np.bincount(line, minlength=rows))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[np.argsort(line, kind="stable")].view(np.int64)))


def segment_keys(batches: Iterator[pa.RecordBatch], steps: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """For each line the keys of its segments, one more than the edits it allows, then those of all segments of other lines that it could share.

    A key stands for a segment's number and text and the length of the line it is a segment of.
    """
    for batch in batches:
        for _, lines in line_groups(batch, steps[0]):
            once = np.unique(lines.hash, return_index=True)[1]
            line, begin, length = lines.hash[once], lines.begin[once], lines.length[once]
            found = {True: ([np.empty(0, np.int64)], [np.empty(0, np.uint64)]), False: ([np.empty(0, np.int64)], [np.empty(0, np.uint64)])}
            for k in range(1, len(steps) + 1):
                for probing, shorter in [(False, 0), *((True, x) for x in range(k + 1))]:
                    chosen = np.flatnonzero(np.searchsorted(steps, length - shorter, "right") == k)
                    indexed = length[chosen] - shorter
                    for i in range(k + 1):
                        at, end = indexed * i // (k + 1), indexed * (i + 1) // (k + 1)
                        # At most i edits stand before segment i and at most k - i behind it; else another segment is unchanged.
                        low, high = (max(-i, shorter - (k - i)), min(i, shorter + (k - i))) if probing else (0, 0)
                        for shift in range(low, high + 1):
                            fits = (at + shift >= 0) & (end + shift <= length[chosen])
                            which = chosen[fits]
                            part = lines.substrings(begin[which] + at[fits] + shift, (end - at)[fits])
                            found[probing][0].append(which)
                            found[probing][1].append(mix(part + (indexed[fits] * (len(steps) + 1) + i).astype(np.uint64)))
            yield pa.RecordBatch.from_pydict({
                "line": pa.array(line.view(np.int64)), "sketch": pa.array(lines.sketches()[once].view(np.int64)),
                "edits": pa.array(np.searchsorted(steps, length, "right").astype(np.int32)),
                "keys": key_lists(len(line), *(own + others for own, others in zip(found[False], found[True]))),
            })


def within(a: str, b: str, k: int) -> bool:
    """Whether two lines are at most k edits apart.

    Bit d of a state stands for the diagonal on which `a` is d - k characters ahead of `b`; there is
    a state for each number of edits, and reading a character of `b` moves all diagonals at once.
    """
    if abs(len(a) - len(b)) > k:
        return False
    band = (1 << 2 * k + 1) - 1
    states = [(1 << k + e + 1) - (1 << k) for e in range(k + 1)]
    for j, char in enumerate(b):
        same = sum((0 <= j + d - k < len(a) and a[j + d - k] == char) << d for d in range(2 * k + 1))
        moved = [states[0] & same]
        for e in range(1, k + 1):
            before, after = states[e - 1], moved[e - 1]
            moved.append(((states[e] & same) | before | before >> 1 | after << 1) & band)
        if not moved[k]:
            return False
        states = moved
    return bool(states[k] >> (len(a) - len(b) + k) & 1)


def verify(batches: Iterator[pa.RecordBatch], steps: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch["a_text"].to_pylist(), batch["b_text"].to_pylist())
        near = [within(a, b, bisect_right(steps, min(len(a), len(b)))) for a, b in texts]
        yield batch.select(["line"]).filter(pa.array(near, pa.bool_()))


def find_near_repeats(docs: DataFrame, steps: tuple[int, ...] = STEPS) -> DataFrame:
    """The hashes of all lines of which a near copy first occurs before they do."""
    spark = docs.sparkSession
    schema = "line long, sketch long, edits int, keys array<long>"
    keyed = docs.mapInArrow(lambda batches: segment_keys(batches, steps), schema).dropDuplicates(["line"])
    a = keyed.select("line", "sketch", "edits", F.explode(F.slice("keys", 1, F.col("edits") + 1)).alias("key")).alias("a")
    b = keyed.select("line", "sketch", F.explode(F.slice("keys", F.col("edits") + 2, F.size("keys"))).alias("key")).alias("b")
    alike = F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))) <= 2 * F.col("a.edits")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.line") != F.col("b.line")) & alike)
    stored = shared_folder(spark, "line-candidates")
    pairs.select(F.least("a.line", "b.line").alias("a"), F.greatest("a.line", "b.line").alias("b")).distinct().write.parquet(stored)
    pairs = spark.read.parquet(stored)
    marks = mark(pairs.select(F.explode(F.array("a", "b")).alias("line")))
    texts = docs.mapInArrow(lambda batches: list_lines(batches, steps[0], marks), "line long, doc_id long, number int, text string")
    stored = shared_folder(spark, "line-texts")  # their size is then known, and few texts need not be shuffled again
    texts.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.max("text").alias("text")).write.parquet(stored)
    texts = spark.read.parquet(stored)
    named = lambda side: texts.select(F.col("line").alias(side), F.col("text").alias(f"{side}_text"), F.col("first").alias(f"{side}_first"))
    later = F.when(F.col("a_first") < F.col("b_first"), F.col("b")).otherwise(F.col("a")).alias("line")
    known = pairs.join(named("a"), "a").join(named("b"), "b").select(later, "a_text", "b_text")
    return known.mapInArrow(lambda batches: verify(batches, steps), "line long").distinct()


def cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put what is left of each text in its place, and count the lines."""
    for batch in batches:
        texts, n_lines, n_equal, n_near = [], [], [], []
        for text, removed in zip(batch["text"], batch["removed_lines"]):
            text, removed = text.as_py(), {x["number"]: x["near"] for x in removed.as_py() or ()}
            lines = [] if text is None else text.split("\n")
            texts.append("\n".join(x for i, x in enumerate(lines) if i not in removed) if removed and lines else text)
            n_lines.append(len(lines))
            n_near.append(sum(removed.values()))
            n_equal.append(len(removed) - n_near[-1])
        counts = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (n_lines, n_equal, n_near)], ["n_lines", "n_equal", "n_near"])
        new = {"text": pa.array(texts, pa.string()), "removed_lines": counts}
        yield pa.RecordBatch.from_arrays([new.get(name, batch[name]) for name in batch.schema.names], names=batch.schema.names)


def remove_repeated_lines(docs: DataFrame, steps: tuple[int, ...] = STEPS) -> DataFrame:
    """All rows and columns of `docs` with what is left of each text.

    A new column removed_lines (it replaces any of that name) has the number of lines before, and how many went as equal and as near.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    docs = with_place(docs.select(*columns))
    keyed = docs.select(F.col(PLACE).alias("doc_id"), "text")
    lines = keyed.mapInArrow(lambda batches: list_lines(batches, 1), "line long, doc_id long, number int")
    place = F.struct("doc_id", "number")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeats = find_near_repeats(keyed, steps).withColumn("near", F.lit(True))
    judged = firsts.join(repeats, "line", "left").withColumn("near", F.coalesce("near", F.lit(False)))
    removed = (
        lines.join(judged.filter("near or first != last"), "line")
        .filter(F.col("near") | (place != F.col("first")))
        .select("doc_id", "number", (place == F.col("first")).alias("near"))
        .groupBy("doc_id").agg(F.collect_list(F.struct("number", "near")).alias("removed_lines"))
    )
    joined = docs.join(removed.withColumnRenamed("doc_id", PLACE), PLACE, "left").select(*columns, "removed_lines")
    counts = "struct<n_lines: bigint, n_equal: bigint, n_near: bigint>"
    return joined.mapInArrow(cut_lines, joined.withColumn("removed_lines", F.lit(None).cast(counts)).schema)
