"""Group documents whose SimHash fingerprints differ in few bits.

1. Every document gets a 64-bit fingerprint of its word shingles.
2. Distinct fingerprints are embedded by the number of ones in each 2-bit segment. The
   Manhattan distance of two such vectors is never more than the number of differing
   bits. The counts are cut into blocks; vectors within distance k agree in all but k
   blocks, so they share a cell of the grid over the remaining blocks. Only pairs in a
   shared cell are compared: first by Manhattan distance, then exactly.
3. Links become groups by spreading the smallest document id (see `operators.components`).

Defined results: a text with fewer words than a shingle is one shingle; a text without
words, or NULL, has fingerprint 0 and is linked like any other. Columns other than
doc_id and text are ignored. Rows that repeat a doc_id are each returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycompare.operators.components import components
from staycompare.sources.store import checkpoint

SHINGLE = 3
MOST_BITS = 3
SEED = 42
ODD_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in more than half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begins, last)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = pa.array([fingerprint(x.as_py(), shingle) for x in batch["text"]], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], names=["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (a signed long) of every document."""
    return docs.select("doc_id", "text").mapInArrow(lambda batches: fingerprint_batches(batches, shingle), "doc_id long, fingerprint long")


def segment_counts(fingerprint: Column) -> Column:
    """The ones of each 2-bit segment, written as 00, 01 or 11, so that Manhattan distance is the number of differing bits."""
    shifted = F.shiftrightunsigned(fingerprint, 1)
    either = fingerprint.bitwiseOR(shifted).bitwiseAND(F.lit(ODD_BITS))
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(F.lit(ODD_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def grid_blocks(blocks: int) -> list[int]:
    """Bit masks that cut the 32 segments into near-equal blocks."""
    edges = [32 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << 2 * b) - 1) ^ ((1 << 2 * a) - 1) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def find_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All pairs (left, right) of distinct fingerprints, left < right, that differ in at most `most_bits` bits.

    `prints` has one row per fingerprint. With twice as many blocks as allowed bits, a
    grid cell holds the counts of half of the segments.
    """
    masks = grid_blocks(2 * most_bits) if most_bits else [-1]
    grids = list(combinations(range(len(masks)), len(masks) - most_bits))
    union = lambda blocks: sum(masks[b] & (2**64 - 1) for b in blocks)
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    counts = segment_counts(F.col("fingerprint"))
    cells = F.array(*(F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(signed(union(g)))).alias("cell")) for i, g in enumerate(grids)))
    placed = prints.select("fingerprint", counts.alias("counts")).select("fingerprint", "counts", F.inline(cells))
    a, b = placed.alias("a"), placed.alias("b")
    differ = F.col("a.counts").bitwiseXOR(F.col("b.counts"))
    #: A pair can share several cells. It counts in the first of their grids: each earlier block left out there must differ.
    first = F.lit(True)
    for skipped in range(most_bits):
        left_out = [[m for m in range(len(masks)) if m not in g and m < g[-1]] for g in grids]
        mask = F.array(*(F.lit(masks[x[skipped]] if skipped < len(x) else 0) for x in left_out))
        chosen = F.element_at(mask, F.col("a.grid") + 1)
        first = first & ((chosen == 0) | (differ.bitwiseAND(chosen) != 0))
    near = (F.bit_count(differ) <= most_bits) & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= most_bits)
    return a.join(
        b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near & first
    ).select(F.col("a.fingerprint").alias("left"), F.col("b.fingerprint").alias("right"))


def group_documents(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id, the smallest doc_id reachable over links."""
    printed = checkpoint(fingerprints(docs, shingle))
    nodes = checkpoint(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    links = (
        find_links(nodes.select("fingerprint"), most_bits)
        .join(nodes.select(F.col("fingerprint").alias("left"), F.col("node").alias("a")), "left")
        .join(nodes.select(F.col("fingerprint").alias("right"), F.col("node").alias("b")), "right")
        .select("a", "b")
    )
    groups = nodes.join(components(links), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return printed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
