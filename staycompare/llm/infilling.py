"""Turn documents into fill-in-the-middle examples, and back.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the
end, so that a model which reads from left to right learns to fill a gap. Three marks
say which part is which: `<P>prefix<S>suffix<M>middle` (form psm) or
`<S>suffix<P>prefix<M>middle` (form spm). Texts that already hold a mark stay plain.

All texts of a batch are moved at once by displacement: the cuts of every text go into a
difference array, whose running sum says how far each byte moves, and one scatter writes
the outputs. Reading the marks of an output gives the same displacements again, and one
gather restores the texts. Each row is handled by itself, so nothing is shuffled.

Defined results: a NULL text is empty; empty texts stay plain. What is cut is decided by
a hash of doc_id, so reruns agree, and rows that repeat a doc_id get the same draws. A
NULL doc_id is hashed as an empty one. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycompare.llm.arrays import Group, text_groups

PLAIN, PSM, SPM = range(3)
FORMS = pa.array(["plain", "psm", "spm"])
MARKS = np.frombuffer(b"<P><S><M>", np.uint8).reshape(3, 3)
# The order in which the marks stand in an output, by form.
MARK_ORDER = np.array([[0, 1, 2], [0, 1, 2], [1, 0, 2]])

SHARE = 90  # of 100 documents, so many are rearranged
SUFFIX_FIRST = 20  # of 100 rearranged ones, so many begin with the suffix


def draws(doc_id: Column, seed: int) -> Column:
    """Four numbers of 32 bits that depend on the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def unit_starts(group: Group) -> np.ndarray:
    """Where units begin: a run of the letters A-Z and a-z is one, any other character is one of its own."""
    letter = ((group.data | 32) >= 97) & ((group.data | 32) <= 122)
    joined = np.zeros(len(letter) + 1, bool)
    joined[1:-1] = letter[1:] & letter[:-1]
    joined[group.offsets] = False
    return np.flatnonzero(((group.data & 0xC0) != 0x80) & ~joined[:-1])


def find_marks(group: Group) -> tuple[np.ndarray, np.ndarray]:
    """The place of every mark, and the row it stands in."""
    data = group.data
    at = np.flatnonzero((data[:-2] == MARKS[0, 0]) & np.isin(data[1:-1], MARKS[:, 1]) & (data[2:] == MARKS[0, 2]))
    row = np.searchsorted(group.offsets, at, "right") - 1
    whole = at + 3 <= group.offsets[row + 1]
    return at[whole], row[whole]


def displacements(size: int, begins: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """For each of `size` places where it moves to. Part i, which starts at begins[i], moves by moves[i]; empty parts do not count."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, begins, np.diff(moves, prepend=0))
    places = np.cumsum(steps[:-1])
    places += np.arange(size)
    return places


def rearrange(group: Group, form: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of all outputs, for texts cut at two byte places each."""
    begin, end = group.offsets[:-1], group.offsets[1:]
    prefix, suffix = first - begin, end - second
    offsets = np.append(0, np.cumsum(end - begin + np.where(form == PLAIN, 0, 9)))
    start = offsets[:-1]
    at = {  # where prefix, middle and suffix stand in the output
        PLAIN: (start, start + prefix, start + second - begin),
        PSM: (start + 3, start + prefix + suffix + 9, start + prefix + 6),
        SPM: (start + suffix + 6, start + prefix + suffix + 9, start + 3),
    }
    parts = np.stack([begin, first, second], axis=1)
    moves = np.select([(form == f)[:, None] for f in at], [np.stack(x, axis=1) for x in at.values()]) - parts
    out = np.empty(offsets[-1], np.uint8)
    out[displacements(len(group.data), parts.ravel(), moves.ravel())] = group.data
    moved = form != PLAIN
    marks = np.stack([start, start + 3 + np.where(form == PSM, prefix, suffix), start + prefix + suffix + 6], axis=1)[moved]
    out[marks[:, :, None] + np.arange(3)] = MARKS[MARK_ORDER[form[moved]]]
    return out, offsets


def restore(group: Group, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of the texts that the outputs of a group were made from."""
    begin, end = group.offsets[:-1], group.offsets[1:]
    moved = form != PLAIN
    at, row = find_marks(group)
    marks = np.stack([begin, begin, begin], axis=1)
    marks[moved] = at[moved[row]].reshape(-1, 3)
    offsets = np.append(0, np.cumsum(end - begin - np.where(moved, 9, 0)))
    one, two = marks[:, 1] - marks[:, 0] - 3, marks[:, 2] - marks[:, 1] - 3
    prefix = np.select([form == PSM, form == SPM], [one, two], end - begin)
    middle = np.where(moved, end - marks[:, 2] - 3, 0)
    parts = np.stack([offsets[:-1], offsets[:-1] + prefix, offsets[:-1] + prefix + middle], axis=1)
    second = np.where(form == PSM, marks[:, 0], marks[:, 1]) + 3
    suffix = np.where(form == PSM, marks[:, 1], marks[:, 0]) + 3
    origin = np.where(moved[:, None], np.stack([second, marks[:, 2] + 3, suffix], axis=1), np.stack([begin, end, end], axis=1))
    return group.data[displacements(offsets[-1], parts.ravel(), (origin - parts).ravel())], offsets


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def make_examples(batches: Iterator[pa.RecordBatch], share: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in text_groups(batch["text"]):
            rows = batch.slice(group.first, group.rows)
            draw = rows["draws"].flatten().to_numpy().reshape(-1, 4)
            starts = unit_starts(group)
            unit = np.searchsorted(starts, group.offsets)
            units = np.diff(unit)
            cuts = np.sort(draw[:, :2] % (units + 1)[:, None], axis=1) + unit[:-1, None]
            first, second = np.append(starts, len(group.data))[cuts].T
            plain = (units == 0) | (draw[:, 2] % 100 >= share)
            plain[find_marks(group)[1]] = True
            form = np.where(plain, PLAIN, np.where(draw[:, 3] % 100 < suffix_first, SPM, PSM))
            chars = np.append(0, np.cumsum((group.data & 0xC0) != 0x80))
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"], pa.array(units), FORMS.take(pa.array(form)),
                    pa.array(chars[first] - chars[group.offsets[:-1]], mask=plain), pa.array(chars[second] - chars[first], mask=plain),
                    text_array(*rearrange(group, form, first, second)),
                ],
                names=["doc_id", "units", "form", "prefix_chars", "middle_chars", "output"],
            )


def fill_in_middle(docs: DataFrame, share: int = SHARE, suffix_first: int = SUFFIX_FIRST, seed: int = 1) -> DataFrame:
    """One row per document: its number of units, the form it got, the lengths of prefix and middle in
    characters (NULL if plain) and the output text.

    Cuts fall between units. Of 100 documents about `share` are rearranged, and of 100 of these
    about `suffix_first` begin with the suffix.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    drawn = docs.select("doc_id", "text", draws(F.col("doc_id"), seed).alias("draws"))
    return drawn.mapInArrow(
        partial(make_examples, share=share, suffix_first=suffix_first),
        f"doc_id {key}, units long, form string, prefix_chars long, middle_chars long, output string",
    )


def undo_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in text_groups(batch["output"]):
            rows = batch.slice(group.first, group.rows)
            form = pa.compute.index_in(rows["form"], FORMS).to_numpy()
            yield pa.RecordBatch.from_arrays([*rows.columns, text_array(*restore(group, form))], names=[*rows.schema.names, "text"])


def restore_texts(examples: DataFrame) -> DataFrame:
    """The examples with the text that each was made from, read from its `output` and `form` alone."""
    examples = examples.drop("text")
    return examples.mapInArrow(undo_examples, examples.withColumn("text", F.lit(None).cast("string")).schema)
