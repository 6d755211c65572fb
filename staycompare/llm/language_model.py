"""Score texts with a byte model mixed over all context lengths, and with a word count model.

The byte model is a context tree. Each byte is eight binary decisions, and each decision
has a Krichevsky-Trofimov estimate in the context of the last 0, 1, ... `depth` bytes.
Context-tree weighting mixes the estimates of all depths by how well they fitted the
training texts, so the sum over a text is a code length, given as log10 probability.

All contexts of the training texts are kept, however rare. The tree is a table of runs of
`depth` + 1 bytes, a byte after its context. It is weighed in groups that share the last
bytes of the context, and only what is summed over the shortest contexts goes through the
driver. A context that was never seen predicts like the longest part of it that was. The
probabilities of frequent runs (at least 1 / `frequent_runs` of all) go along with the
tasks, those of the others are joined.

The word model adds one to each count. The counts of frequent words (at least
1 / `frequent` of all) go along with the tasks, those of the others are joined.

A-Z read as a-z. Words are separated by ASCII white space, and each text ends with an end
token, or an end byte. Defined results: a NULL text is empty and holds just the end.
Columns other than doc_id and text are ignored; every row is returned, repeated ones too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycompare.llm.arrays import BASE, Group, hash_words, mix, text_groups
from staycompare.sources.store import checkpoint

DEPTH = 5
FREQUENT = 1 << 18
FREQUENT_RUNS = 1 << 21
#: Contexts of up to so many bytes are weighed in one place.
SHORT = 2
END_BYTE = 255  # never part of UTF-8
END_WORD = np.uint64(0x5E0F5E0F5E0F5E0F)
#: Counts a task holds before it adds them up.
FLUSH = 2_000_000
#: Runs of bytes that are weighed at a time, besides those that complete a group.
WEIGHED = 100_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def spaced(group: Group, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case, each after `depth` end bytes and before one, and where each begins."""
    lengths = np.diff(group.offsets)
    begins = group.offsets[:-1] + np.arange(group.rows) * (depth + 1) + depth
    out = np.full(len(group.data) + group.rows * (depth + 1), END_BYTE, np.uint8)
    out[np.arange(len(group.data)) + np.repeat(begins - group.offsets[:-1], lengths)] = LOWER[group.data]
    return out, begins


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their summed counts."""
    all_keys = np.concatenate(keys)
    order = np.argsort(all_keys)
    all_keys, all_counts = all_keys[order], np.concatenate(counts)[order]
    first = np.flatnonzero(np.append(True, all_keys[1:] != all_keys[:-1])) if len(all_keys) else np.empty(0, np.int64)
    return all_keys[first], np.add.reduceat(all_counts, first) if len(first) else all_counts


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def byte_runs(group: Group, depth: int) -> np.ndarray:
    """The runs of depth + 1 bytes that end at each byte of the texts and at their end bytes, as numbers."""
    data, begins = spaced(group, depth)
    runs = np.zeros(len(data) - depth, np.uint64)
    for i in range(depth + 1):
        runs = runs << np.uint64(8) | data[i : len(data) - depth + i]
    inside = np.ones(len(runs), bool)  # not those that predict the end bytes before a text
    inside[((begins - depth)[1:, None] - np.arange(1, depth + 1)[None, :]).ravel()] = False
    return runs[inside]


def count_batches(batches: Iterator[pa.RecordBatch], depth: int, with_words: bool = True) -> Iterator[pa.RecordBatch]:
    """Counts of words and of runs of depth + 1 bytes, added up over a task."""
    kept = {"word": ([], []), "bytes": ([], [])}

    def flush(kind: str) -> pa.RecordBatch:
        keys, counts = add_up(*kept[kind])
        kept[kind] = ([], [])
        return pa.RecordBatch.from_pydict({"kind": pa.array([kind] * len(keys), pa.string()), "key": pa.array(keys.view(np.int64)), "n": pa.array(counts, pa.int64())})

    for batch in batches:
        for group in text_groups(batch["text"]):
            found = {"bytes": byte_runs(group, depth)}
            if with_words:
                found["word"] = np.append(hash_words(group, fold_case=True).hashes, np.full(group.rows, END_WORD))
            for kind, keys in found.items():
                for old, new in zip(kept[kind], distinct(keys)):
                    old.append(new)
                if sum(map(len, kept[kind][0])) > FLUSH:
                    kept[kind] = tuple([x] for x in add_up(*kept[kind]))
                    if len(kept[kind][0][0]) > FLUSH // 2:
                        yield flush(kind)
    for kind in kept:
        if kept[kind][0]:
            yield flush(kind)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, which is exact to 1e-10 from 8 on; smaller values are moved up."""
    moved = x + 8
    series = (moved - 0.5) * np.log(moved) - moved + 0.5 * math.log(2 * math.pi) + 1 / (12 * moved) - 1 / (360 * moved**3) + 1 / (1260 * moved**5)
    return series - sum(np.log(x + i) for i in range(8))


class Level(NamedTuple):
    """All nodes with contexts of one length. A node is one binary decision in one context."""

    nodes: np.ndarray
    of: np.ndarray  # the node of each row
    total: np.ndarray
    ones: np.ndarray
    fitted: np.ndarray  # log of how well the node and those below it fitted
    own: np.ndarray  # the weight of its own estimate against those below it


def weigh(keys: np.ndarray, total: np.ndarray, ones: np.ndarray, below: np.ndarray | None, lengths: range) -> list[Level]:
    """Weigh the nodes above some rows, from the longest contexts to the shortest.

    A row's key is its context and, as the last byte, its decision. `below` tells how well longer contexts fitted.
    """
    levels, at = [], np.arange(len(keys))
    for length in lengths:
        nodes, example, of = np.unique(keys & np.uint64((1 << 8 * (length + 1)) - 1), return_index=True, return_inverse=True)
        n, n_ones = np.bincount(of, total, len(nodes)), np.bincount(of, ones, len(nodes))
        fitted = log_gamma(n_ones + 0.5) + log_gamma(n - n_ones + 0.5) - log_gamma(n + 1) - math.log(math.pi)
        best, own = fitted, np.ones(len(nodes))
        if below is not None:
            best = np.logaddexp(fitted, np.bincount(of[at], below, len(nodes))) - math.log(2)
            own = np.exp(fitted - math.log(2) - best)
        levels.append(Level(nodes, of, n, n_ones, best, own))
        at, below = example, best
    return levels


def mix_estimates(levels: list[Level], one: np.ndarray, left: np.ndarray, estimate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Go on mixing each row's probability of a one, from the shortest contexts to the longest.

    `one` is what shorter contexts gave, `left` the weight they left, and `estimate` that of the longest context seen.
    """
    for level in reversed(levels):
        total, own = level.total[level.of], level.own[level.of]
        estimate = np.where(total > 0, (level.ones[level.of] + 0.5) / (total + 1), estimate)
        one = one + left * own * estimate
        left = left * (1 - own)
    return one, left, estimate


def decisions(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the eight decisions behind the last byte of each run, and whether each came out as one; the first of all runs come first."""
    symbol, bits = runs & np.uint64(255), np.arange(8, dtype=np.uint64)[:, None]
    keys = runs & ~np.uint64(255) | np.uint64(1) << bits | symbol >> (np.uint64(8) - bits)
    return keys.ravel(), (symbol >> (np.uint64(7) - bits) & np.uint64(1)).astype(bool).ravel()


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs and their counts from rows sorted by group, never a part of a group."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows < WEIGHED:
            continue
        table = pa.Table.from_batches(waiting)
        groups = table["group"].to_numpy()
        cut = int(np.searchsorted(groups, groups[-1]))
        if cut:
            yield table["key"][:cut].to_numpy().view(np.uint64), table["n"][:cut].to_numpy()
        waiting, rows = table.slice(cut).to_batches(), 0
    if waiting and (table := pa.Table.from_batches(waiting)).num_rows:
        yield table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()


def weigh_groups(batches: Iterator[pa.RecordBatch], short: int, depth: int) -> Iterator[pa.RecordBatch]:
    """What the contexts of more than `short` bytes add to the nodes above them."""
    for runs, counts in whole_groups(batches):
        keys, ones = decisions(runs)
        total = np.tile(counts, 8)
        top = weigh(keys, total, total * ones, None, range(depth, short, -1))[-1]
        above = top.nodes & np.uint64((1 << 8 * (short + 1)) - 1)
        yield pa.RecordBatch.from_pydict({"node": above.view(np.int64), "total": top.total, "ones": top.ones, "fitted": top.fitted})


def rate_groups(batches: Iterator[pa.RecordBatch], short: int, depth: int, shortest: Broadcast) -> Iterator[pa.RecordBatch]:
    """The log10 probability of the last byte of each run after the others."""
    nodes, *mixed = shortest.value
    for runs, counts in whole_groups(batches):
        keys, ones = decisions(runs)
        total = np.tile(counts, 8)
        place = np.searchsorted(nodes, keys & np.uint64((1 << 8 * (short + 1)) - 1))
        one, _, _ = mix_estimates(weigh(keys, total, total * ones, None, range(depth, short, -1)), *(x[place] for x in mixed))
        logs = np.log10(np.where(ones, one, 1 - one)).reshape(8, -1).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"key": runs.view(np.int64), "n": counts, "log10": logs})


def rate_runs(runs: DataFrame, depth: int) -> DataFrame:
    """The log10 probability of each run's last byte after the others. Runs (key, n) are distinct; those with n = 0 are asked for but were not seen."""
    short = min(SHORT, depth - 1)
    group = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * (short + 1)) - 1))
    grouped = runs.select("key", "n", group.alias("group")).repartition("group").sortWithinPartitions("group")
    added = grouped.mapInArrow(lambda batches: weigh_groups(batches, short, depth), "node long, total double, ones double, fitted double")
    top = added.groupBy("node").agg(F.sum("total").alias("total"), F.sum("ones").alias("ones"), F.sum("fitted").alias("fitted")).orderBy("node").toArrow()
    nodes, total, ones, fitted = (top[c].to_numpy() for c in ("node", "total", "ones", "fitted"))
    nodes = nodes.view(np.uint64)
    start = np.zeros(len(nodes)), np.ones(len(nodes)), np.full(len(nodes), 0.5)
    mixed = mix_estimates(weigh(nodes, total, ones, fitted, range(short, -1, -1)), *start)
    sent = runs.sparkSession.sparkContext.broadcast((nodes, *mixed))
    return grouped.mapInArrow(lambda batches: rate_groups(batches, short, depth, sent), "key long, n long, log10 double")


class Model(NamedTuple):
    """What `learn` returns: all runs of depth + 1 bytes, frequent words with their counts, the other word counts, and N and V of the words."""

    runs: DataFrame
    depth: int
    frequent: tuple[np.ndarray, np.ndarray]
    words: DataFrame
    tokens: int
    vocabulary: int


def learn(docs: DataFrame, depth: int = DEPTH, frequent: int = FREQUENT) -> Model:
    """Count all texts of `docs`."""
    counts = docs.select("text").mapInArrow(lambda batches: count_batches(batches, depth), "kind string, key long, n long")
    counts = checkpoint(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")))
    words, runs = counts.filter("kind = 'word'").select("key", "n"), counts.filter("kind = 'bytes'").select("key", "n")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.filter(F.col("n") * frequent >= tokens).orderBy("key").toArrow()
    return Model(runs, depth, (top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()), words.filter(F.col("n") * frequent < tokens), tokens, vocabulary)


SCORED = "key long, doc_id long, n long, n_tokens long, n_known long, base double, score double"


def run_key(runs: np.ndarray) -> np.ndarray:
    """A key as good as random, so that runs and words can be joined together."""
    return mix(runs + np.uint64(BASE))


def rate_texts(group: Group, depth: int, frequent: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sum of each text's frequent runs; and of the rarer ones the text, the key and how often it stands there."""
    runs = byte_runs(group, depth)
    order = np.argsort(runs, kind="stable")
    runs, row = runs[order], np.repeat(np.arange(group.rows), np.diff(group.offsets) + 1)[order]
    place = np.searchsorted(frequent, runs)
    common = frequent[place] == runs
    sums = np.bincount(row[common], logs[place[common]], group.rows)
    runs, row = runs[~common], row[~common]
    first = np.flatnonzero(np.append(True, (runs[1:] != runs[:-1]) | (row[1:] != row[:-1]))) if len(runs) else np.empty(0, np.int64)
    return sums, row[first], run_key(runs[first]), np.diff(np.append(first, len(runs)))


def score_batches(batches: Iterator[pa.RecordBatch], depth: int, model: Broadcast) -> Iterator[pa.RecordBatch]:
    """A row for each text with what can be told here, and a row for each of its rarer words and runs of bytes."""
    (runs, run_logs), (frequent, counts) = model.value
    order = np.argsort(frequent)
    frequent = np.append(frequent[order], np.uint64(2**64 - 1))
    logs, known = np.append(np.log10(counts[order] + 1.0), 0), np.append(counts[order] > 0, False)
    for batch in batches:
        ids = batch["doc_id"]
        for group in text_groups(batch["text"]):
            found = hash_words(group, fold_case=True)
            row = np.append(found.rows(), np.arange(group.rows))
            words = np.append(found.hashes, np.full(group.rows, END_WORD))
            place = np.searchsorted(frequent, words)
            common = frequent[place] == words
            total = lambda x: np.bincount(row[common], x[place[common]], group.rows)
            sums, run_row, run, times = rate_texts(group, depth, runs, run_logs)
            rare_row, rare = np.append(row[~common], run_row), np.append(words[~common], run)
            n = len(rare)
            texts = group.first + np.arange(group.rows)
            nulls = lambda values, kind: pa.array(np.append(np.zeros(n, values.dtype), values), kind, mask=np.arange(n + group.rows) < n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(rare, mix(texts.astype(np.uint64) + words[: 1].sum())).view(np.int64)),
                    ids.take(pa.array(np.append(group.first + rare_row, texts))),
                    pa.array(np.concatenate([np.ones(n - len(run), np.int64), times, np.zeros(group.rows, np.int64)])),
                    nulls(found.counts + 1, pa.int64()), nulls(total(known).astype(np.int64), pa.int64()),
                    nulls(total(logs), pa.float64()), nulls(sums, pa.float64()),
                ],
                names=["key", "doc_id", "n", "n_tokens", "n_known", "base", "score"],
            )


def join_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(run_key(batch["key"].to_numpy().view(np.uint64)).view(np.int64)), batch["log10"]], names=["key", "log10"])


def score_texts(docs: DataFrame, model: Model, frequent_runs: int = FREQUENT_RUNS) -> DataFrame:
    """One row per text: n_tokens, n_known (tokens seen in training), base_score of the word model and score of the byte model."""
    depth = model.depth
    asked = docs.select("text").mapInArrow(lambda batches: count_batches(batches, depth, with_words=False), "kind string, key long, n long")
    runs = checkpoint(model.runs.union(asked.select("key", F.lit(0).cast("long"))).groupBy("key").agg(F.sum("n").alias("n")))
    size = runs.agg(F.sum("n")).first()[0] or 0
    rated = checkpoint(rate_runs(runs, depth))
    top = rated.filter((F.col("n") * frequent_runs >= size) & (F.col("n") > 0)).orderBy("key").toArrow()
    common = np.append(top["key"].to_numpy().view(np.uint64), np.uint64(2**64 - 1)), np.append(top["log10"].to_numpy(), 0.0)
    sent = docs.sparkSession.sparkContext.broadcast((common, model.frequent))
    rows = docs.select("doc_id", "text").mapInArrow(lambda batches: score_batches(batches, depth, sent), SCORED)
    rare = rated.filter((F.col("n") * frequent_runs < size) | (F.col("n") == 0)).select("key", "log10").mapInArrow(join_keys, "key long, log10 double")
    counts = model.words.select("key", F.col("n").alias("count"), F.lit(None).cast("double").alias("log10")).union(rare.select("key", F.lit(None).cast("long"), "log10"))
    seen = F.when(F.col("n") > 0, F.col("count"))
    copies = F.count("score")  # more than one where a row of the table is repeated
    sums = rows.join(counts, "key", "left").groupBy("doc_id").agg(
        copies.alias("copies"),
        (F.sum("n_tokens") / copies).cast("long").alias("n_tokens"),
        ((F.sum("n_known") + F.count(seen)) / copies).cast("long").alias("n_known"),
        ((F.sum("base") + F.coalesce(F.sum(F.log10(seen + 1)), F.lit(0.0))) / copies).alias("logs"),
        ((F.sum("score") + F.coalesce(F.sum(F.col("n") * F.col("log10")), F.lit(0.0))) / copies).alias("score"),
    )
    base = F.col("logs") - F.col("n_tokens") * math.log10(model.tokens + model.vocabulary + 1)
    return sums.select("doc_id", "n_tokens", "n_known", base.alias("base_score"), "score", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("col")
