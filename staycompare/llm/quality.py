"""Score documents for quality with a conditional random field over their lines.

Every line is good or bad. What speaks for either are features of the line and of its
two neighbours (how long and how varied its words are, how much of it is letters,
capitals, digits or symbols) and the label of the line before. Forward and backward
passes give each line's probability of being good, and their mean, weighted by length,
is the document's score.

The field is fitted on a bounded sample of labelled documents (`sample_docs`), whose
lines take the label of their document. Every document is scored, whole.

Defined results: a NULL or empty text is one line without words and gets a score too.
Labels that are NULL are not learned from. Columns other than doc_id and text are
ignored; every row is returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycompare.llm.arrays import Group, hash_words, text_groups

SAMPLE_DOCS = 4_000
#: Where features are cut into bins: finer at the ends, as bad lines are few and extreme.
QUANTILES = (0.01, 0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 0.99)
STEPS = 250


class Lines(NamedTuple):
    """Lines of neighbouring documents: their features, weights and how many each document has."""

    features: np.ndarray
    weight: np.ndarray
    counts: np.ndarray


def line_features(group: Group) -> Lines:
    """One row of numbers per line; a text of n line ends has n + 1 lines."""
    data, offsets = group.data, group.offsets
    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    counts = 1 + np.diff(np.searchsorted(breaks, offsets))
    last = np.cumsum(counts) - 1
    end = np.append(begin[1:] - 1, 0)
    end[last] = offsets[1:]
    size = np.maximum(end - begin, 1)

    def share(inside: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(inside, dtype=np.int32))
        return (sums[end] - sums[begin]) / size

    upper = (data >= 65) & (data <= 90)
    letters = upper | (data >= 97) & (data <= 122) | (data >= 128)
    digits, spaces = (data >= 48) & (data <= 57), data <= 32
    # Texts are hashed line by line, so that words can be counted for each line.
    edges = np.append(begin, len(data))
    words = hash_words(Group(0, len(begin), data, edges))
    n, row = words.counts, words.rows().astype(np.uint64)
    keys = np.sort(row << np.uint64(40) | words.hashes >> np.uint64(24))
    new = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.empty(0, bool)
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(begin))
    again = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    repeated = np.bincount(row[1:][again].astype(np.int64), minlength=len(begin))
    some = np.maximum(n, 1)
    features = np.stack(
        [
            share(letters), share(upper), share(digits), share(~(letters | digits | spaces)), (1 - share(spaces)) * size / some,
            distinct / some, repeated / some, np.log1p(n), np.repeat(np.log1p(np.add.reduceat(n, last + 1 - counts)), counts),
        ],
        axis=1,
    )
    return Lines(features, size.astype(float), counts)


class Field(NamedTuple):
    """A fitted field: bin edges of each feature, their weights for this, the last and the next line, and for label pairs."""

    edges: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray

    def columns(self, lines: Lines) -> np.ndarray:
        """For every line the numbers of the weights that apply, those of its neighbours included."""
        n_bins = self.edges.shape[1] + 1
        own = np.stack([np.searchsorted(e, x) + i * n_bins for i, (e, x) in enumerate(zip(self.edges, lines.features.T))], axis=1)
        per_line = len(self.edges) * n_bins
        none = 3 * per_line
        before, after = np.roll(own, 1, axis=0) + per_line, np.roll(own, -1, axis=0) + 2 * per_line
        last = np.cumsum(lines.counts) - 1
        before[last + 1 - lines.counts], after[last] = none, none
        return np.concatenate([own, before, after], axis=1)


def chain(scores: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each line to be good, and the expected number of each pair of labels.

    All documents take a step at a time together, longest first. Messages are kept as logarithms.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max()), "left")
    local = np.stack([np.zeros(len(scores)), scores], axis=1)
    forward, backward = local.copy(), np.zeros_like(local)
    for t in range(1, len(active)):
        at = first[: active[t]] + t
        forward[at] += np.logaddexp(forward[at - 1, :1] + pairs[0], forward[at - 1, 1:] + pairs[1])
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        coming = local[at] + backward[at]
        backward[at - 1] = np.logaddexp(coming[:, :1] + pairs[:, 0], coming[:, 1:] + pairs[:, 1])
    both = forward + backward
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    later = np.ones(len(scores), bool)
    later[np.cumsum(counts) - counts] = False
    at = np.flatnonzero(later)
    total = np.logaddexp(both[at, 0], both[at, 1])[:, None, None]
    expected = np.exp(forward[at - 1][:, :, None] + pairs + (local[at] + backward[at])[:, None, :] - total).sum(axis=0)
    return good, expected


def fit(lines: Lines, labels: np.ndarray, steps: int = STEPS, penalty: float = 1e-3) -> Field:
    """Maximise the penalised likelihood of the labels (one per document) by adaptive gradient steps."""
    edges = np.quantile(lines.features, QUANTILES, axis=0).T
    field = Field(edges, np.zeros(3 * len(edges) * (len(QUANTILES) + 1) + 1), np.zeros((2, 2)))
    columns, truth = field.columns(lines), np.repeat(labels, lines.counts).astype(int)
    inside = np.flatnonzero(np.append(False, np.repeat(np.arange(len(labels)), lines.counts)[1:] == np.repeat(np.arange(len(labels)), lines.counts)[:-1]))
    seen = np.bincount(truth[inside - 1] * 2 + truth[inside], minlength=4).reshape(2, 2)
    values, moment, spread = np.zeros(len(field.weights) + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        weights, pairs = values[:-4], values[-4:].reshape(2, 2)
        good, expected = chain(weights[columns].sum(axis=1), lines.counts, pairs)
        slope = np.bincount(columns.ravel(), np.repeat(truth - good, columns.shape[1]), len(weights))
        slope = np.append(slope, (seen - expected).ravel()) / len(truth) - penalty * values
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return field._replace(weights=values[:-4], pairs=values[-4:].reshape(2, 2))


def document_scores(field: Field, lines: Lines) -> np.ndarray:
    """The share of each document, by length, that stands in good lines."""
    good, _ = chain(field.weights[field.columns(lines)].sum(axis=1), lines.counts, field.pairs)
    first = np.cumsum(lines.counts) - lines.counts
    return np.clip(np.add.reduceat(good * lines.weight, first) / np.add.reduceat(lines.weight, first), 0, 1)


def fit_labelled(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Field:
    """Fit on at most `sample_docs` documents with a 0 or 1 in `labels.quality`, picked by a hash of doc_id.

    Without any such document nothing is learned, and every text scores 0.5.
    """
    picked = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality").toArrow()
    if sample.num_rows == 0:
        (nothing,) = text_groups(pa.array([""]))
        return fit(line_features(nothing), np.zeros(1), steps=0)
    parts = [line_features(group) for group in text_groups(sample["text"].combine_chunks())]
    return fit(Lines(*map(np.concatenate, zip(*parts))), sample["quality"].to_numpy())


def score_batches(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [document_scores(field, line_features(group)) for group in text_groups(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(parts) if parts else np.empty(0))], names=["doc_id", "score"])


def score_quality(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document."""
    return docs.select("doc_id", "text").mapInArrow(lambda batches: score_batches(batches, field), "doc_id long, score double")


def keep_good(docs: DataFrame, field: Field, least: float = 0.5) -> DataFrame:
    """The rows of `docs`, all columns unchanged, whose text scores `least` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (scored,) = score_batches(iter([batch]), field)
            yield batch.filter(pa.array(scored["score"].to_numpy() >= least))

    return docs.mapInArrow(keep, docs.schema)
