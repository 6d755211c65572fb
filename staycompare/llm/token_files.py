"""Store documents as token ids in compressed files that give quick access to single documents.

Ids are serialized as little-endian integers of 16 bits (32 if the vocabulary needs them)
and each document is compressed by itself. Short documents compress badly alone, so all
share a zstandard dictionary, trained on the serialized ids of a bounded sample.

A folder of token files holds three Parquet tables:

* `blocks`: documents in order of doc_id, packed into blocks of about a megabyte. A row
  has the compressed documents in one piece, their ids, where each ends (the offset index)
  and the hash of the dictionary. To read one document, only its part of one block is unpacked.
* `parts`: how many tokens stand before each run of blocks, one row per writing task.
* `dictionary`: the dictionary and its hash.

Each text is moved once, to bring the documents in order, and tokenized once, where it arrives.

Defined results: a NULL text is empty and has the end token alone. A NULL doc_id comes after
all others; rows that repeat a doc_id are kept, in an order that depends on their texts only.
Names of special tokens within a text are ordinary text. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from staycompare.llm.arrays import Group, text_groups

BLOCK_BYTES = 1 << 20
GROUP_BYTES = 1 << 23  # texts are encoded about so many bytes at a time
DICTIONARY_BYTES = 112_640
SAMPLE_TEXTS = 2000  # the dictionary is trained on so many texts at most,
SAMPLE_CHARS = 4096  # each of at most so many characters
KNOWN_PIECES = 1_000_000

BLOCKS = """part int, number int, first_id long, last_id long, before long, tokens long, width int,
dictionary string, doc_ids array<long>, counts array<long>, ends array<int>, data binary"""


def members(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that says for each byte whether it lies in one of the ranges."""
    found = np.zeros(256, bool)
    for first, last in ranges:
        found[first : last + 1] = True
    return found


LETTERS = members((65, 90), (97, 122))
SIGNS = members(*[(c, c) for c in b".,;:!?"])
PRINTED = members((0x21, 0x7E))
# First bytes of characters that cannot be white space in any alphabet.
SOLID = PRINTED | members((0xC3, 0xE0), (0xE4, 0xF4))


def piece_starts(group: Group) -> np.ndarray:
    """Places where a byte-level tokenizer starts a new word whatever stands around, that of each text included.

    They are: a blank before a character, a sign behind a letter, and a character behind a single line break.
    """
    data = group.data
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = (data[:-1] == 32) & SOLID[data[1:]]
    starts[1:-1] |= LETTERS[data[:-1]] & SIGNS[data[1:]]
    starts[2:-1] |= PRINTED[data[:-2]] & (data[1:-1] == 10) & SOLID[data[2:]]
    starts[group.offsets] = True
    return np.flatnonzero(starts)


class Encoder:
    """Serialized token ids of texts.

    A byte-level tokenizer cuts a text into words before it looks up tokens. So each different
    piece of a text is encoded once and remembered. Any other tokenizer gets whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        before = self.tokenizer.pre_tokenizer
        self.by_word = isinstance(before, pre_tokenizers.ByteLevel) and before.use_regex and not before.add_prefix_space and self.tokenizer.normalizer is None
        self.known: dict[str, bytes] = {}

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), f"<u{self.width}").tobytes()
        ends = np.cumsum([0, *map(len, found)]) * self.width
        return [ids[a:b] for a, b in pairwise(ends.tolist())]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = [x for x in pieces if x not in self.known]
        self.known.update(zip(new, self.encode_whole(new)))
        return list(map(self.known.__getitem__, pieces))

    def encode(self, group: Group) -> list[bytes]:
        """The ids of each text of a group."""
        if not len(group.data):
            return [b""] * group.rows
        if not self.by_word:
            return self.encode_whole([group.data[a:b].tobytes().decode() for a, b in pairwise(group.offsets.tolist())])
        starts = piece_starts(group)
        pieces = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(group.data)]).dictionary_encode()
        encoded = pa.array(self.encode_pieces(pieces.dictionary.to_pylist()), pa.binary()).take(pieces.indices)
        _, ends, ids = encoded.buffers()
        ends, ids = np.frombuffer(ends, np.int32)[np.searchsorted(starts, group.offsets)], ids.to_pybytes()
        return [ids[a:b] for a, b in pairwise(ends.tolist())]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
    return Encoder(path)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary for the ids of short texts; empty if the sample is too small to train one."""
    step = max(1, docs.count() // SAMPLE_TEXTS)
    short = docs.filter((F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0) & F.char_length("text").between(1, SAMPLE_CHARS))
    sample = pa.array([r.text for r in short.select("text").limit(SAMPLE_TEXTS).collect()], pa.string())
    encoded = [x for group in text_groups(sample, GROUP_BYTES) for x in encoder(tokenizer).encode(group)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, encoded).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def dictionary_hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def pack_blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    """Encode and compress documents in their order, and pack them into blocks."""
    encode, width = encoder(tokenizer).encode, encoder(tokenizer).width
    end = end_id.to_bytes(width, "little")
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dictionary(dictionary), write_content_size=True)
    part, name = TaskContext.get().partitionId(), dictionary_hash(dictionary)
    number, before, size = 0, 0, 0
    ids, counts, frames = [], [], []

    def block() -> pa.RecordBatch:
        known = [x for x in ids if x is not None]
        row = {
            "part": part, "number": number, "first_id": min(known, default=None), "last_id": max(known, default=None),
            "before": before, "tokens": sum(counts), "width": width, "dictionary": name, "doc_ids": ids, "counts": counts,
            "ends": np.cumsum([len(x) for x in frames]).tolist(), "data": b"".join(frames),
        }
        return pa.RecordBatch.from_pylist([row], schema=SCHEMA)

    for batch in batches:
        texts = (x for group in text_groups(batch["text"], GROUP_BYTES) for x in encode(group))
        for doc_id, text in zip(batch["doc_id"].to_pylist(), texts):
            tokens = text + end
            ids.append(doc_id)
            counts.append(len(tokens) // width)
            frames.append(compressor.compress(tokens))
            size += len(frames[-1])
            if size >= BLOCK_BYTES:
                yield block()
                number, before, size = number + 1, before + sum(counts), 0
                ids, counts, frames = [], [], []
    if ids:
        yield block()


SCHEMA = pa.schema(
    [(name, pa.int32()) for name in ("part", "number")]
    + [(name, pa.int64()) for name in ("first_id", "last_id", "before", "tokens")]
    + [("width", pa.int32()), ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]
    + [("ends", pa.list_(pa.int32())), ("data", pa.binary())]
)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write all documents as token files to a new folder, each followed by the token `end_id`.

    `tokenizer` is the path of a tokenizer file that every executor can open.
    """
    dictionary = train_dictionary(docs, tokenizer)
    stored = docs.sparkSession.createDataFrame([(dictionary_hash(dictionary), bytearray(dictionary))], "hash string, data binary")
    stored.coalesce(1).write.parquet(f"{folder}/dictionary")
    # The text decides between rows with one id, and spreads those without any over many tasks.
    order = [F.asc_nulls_last("doc_id"), F.asc("tie")]
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    packed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        partial(pack_blocks, tokenizer=tokenizer, end_id=end_id, dictionary=dictionary), BLOCKS
    )
    packed.write.parquet(f"{folder}/blocks")
    sizes = docs.sparkSession.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each writing task
    starts = sizes.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    starts.write.parquet(f"{folder}/parts")


def unpack_blocks(batches: Iterator[pa.RecordBatch], dictionary: bytes, wanted: int | None) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(dict_data=zstd_dictionary(dictionary))
    name = dictionary_hash(dictionary)
    for batch in batches:
        for row in range(batch.num_rows):
            block = {column: batch[column][row] for column in batch.schema.names}
            if block["dictionary"].as_py() != name:
                raise ValueError(f"block {block['number']} of part {block['part']} was written with another dictionary")
            ids, counts = block["doc_ids"].values, block["counts"].values.to_numpy()
            data, ends = memoryview(block["data"].as_buffer()), [0, *block["ends"].as_py()]
            starts = block["start"].as_py() + block["before"].as_py() + np.cumsum(counts) - counts
            chosen = np.arange(len(counts)) if wanted is None else np.flatnonzero(ids.fill_null(wanted - 1).to_numpy() == wanted)
            tokens = [np.frombuffer(decompressor.decompress(data[ends[i] : ends[i + 1]]), f"<u{block['width'].as_py()}") for i in chosen]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(chosen)), pa.array(starts[chosen]), pa.array(counts[chosen]), pa.array([x.astype("<u4").tobytes() for x in tokens], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def read_tokens(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """The documents of a folder of token files, or one of them.

    `start` counts the tokens of all documents before, `ids` are little-endian unsigned integers of 32 bits.
    """
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first().data)
    blocks = spark.read.parquet(f"{folder}/blocks")
    if doc_id is not None:
        blocks = blocks.filter(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))
    found = blocks.join(spark.read.parquet(f"{folder}/parts"), "part")
    return found.mapInArrow(partial(unpack_blocks, dictionary=dictionary, wanted=doc_id), "doc_id long, start long, n_tokens long, ids binary")
