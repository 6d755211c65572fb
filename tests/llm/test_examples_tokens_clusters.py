"""Infilling examples, token files and clusters, against plain single-machine versions of each."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from staycompare.llm import centroids, infilling, jobs, token_files
from staycompare.llm.arrays import text_groups

# Made-up texts: marks in the text, letters beside accents, one very long one, repeats and ids that repeat or are missing.
TEXTS = [
    None, "", "a", "Ab c", "été à Đà Nẵng\n\n", "a <P> b", "<", "<S", "M>", "日本語 text 🙂 end", "one two three four five six", " lead  and   gaps \n\n x",
    "it's John's 'tis x² a\x1cb a\x85b", "the quick brown fox, jumps; over!\nNew line\n\n\nthree (more) 12ab <|endoftext|>", "word " * 30000, "x y 　z", "a'b 's ''s",
]
ROWS = [(i, t, "other") for i, t in enumerate(TEXTS * 12)] + [(3, "again", "x"), (None, "no id", "x"), (None, None, "x"), (3, "again", "x")]
SCHEMA = "doc_id long, text string, output string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def example(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text


def in_order(rows) -> list:
    return sorted(rows, key=repr)


def test_examples_equal_string_slicing(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = infilling.restore_texts(infilling.fill_in_middle(docs)).collect()
    wanted = [example(i, t) for i, t, _ in ROWS]
    assert {x[2] for x in wanted} == {"plain", "psm", "spm"}
    assert in_order(map(tuple, found)) == in_order(wanted)
    assert infilling.restore_texts(infilling.fill_in_middle(docs.limit(0))).count() == 0


def test_infilling_job(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").collect()
    wanted = [(*x[:5], sha(x[5]), sha(x[6])) for x in (example(r.doc_id, r.text) for r in docs)]
    found = jobs.make_infilling_examples(spark, small)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert in_order(map(tuple, found.collect())) == in_order(wanted)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    monkeypatch.setattr(token_files, "KNOWN_PIECES", 20)
    encoder = token_files.Encoder(path)
    marks = ["a", "Z", "é", "7", "²", ".", ",", "'", "s", " ", " ", "\n", "\t", "\x1c", "\x85", " ", "​", "́", "ll", "日"]
    chance = np.random.default_rng(5)
    texts = [t or "" for t in TEXTS] + ["".join(chance.choice(marks, chance.integers(1, 30))) for _ in range(3000)]
    found = [x for group in text_groups(pa.array(texts, pa.string()), 500) for x in encoder.encode(group)]
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_give_back_every_document(spark, scratch, tokenizer_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 200)
    plain = Tokenizer.from_file(tokenizer_path)
    plain.encode_special_tokens = True
    docs = spark.createDataFrame(ROWS, SCHEMA)
    token_files.write_tokens(docs, f"{scratch}/files", tokenizer_path, end_id=2)
    found = token_files.read_tokens(spark, f"{scratch}/files").orderBy("start").collect()
    assert [r.doc_id for r in found] == [*sorted(i for i, _, _ in ROWS if i is not None), None, None]
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found[:-1]]]).tolist()
    ids = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert in_order(ids) == in_order((i, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in ROWS)
    assert [tuple(r) for r in token_files.read_tokens(spark, f"{scratch}/files", 14).collect()] == [tuple(r) for r in found if r.doc_id == 14]
    assert token_files.read_tokens(spark, f"{scratch}/files", 3).count() == 3
    token_files.write_tokens(docs.limit(0), f"{scratch}/none", tokenizer_path, end_id=2)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_blocks_of_another_dictionary_are_refused(spark, scratch, small, tokenizer_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    token_files.write_tokens(docs, f"{scratch}/a", tokenizer_path, end_id=2)
    assert len(spark.read.parquet(f"{scratch}/a/dictionary").first().data) > 1000
    spark.createDataFrame([("x", bytearray())], "hash string, data binary").write.mode("overwrite").parquet(f"{scratch}/a/dictionary")
    with pytest.raises(Exception, match="another dictionary"):
        token_files.read_tokens(spark, f"{scratch}/a").collect()


def test_token_job(spark, small, tokenizer_path):
    plain = Tokenizer.from_file(tokenizer_path)
    wanted, start = [], 0
    for r in spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        wanted.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert in_order(map(tuple, jobs.store_token_ids(spark, small).collect())) == in_order(wanted)


def plain_clusters(vectors: list[tuple], k: int, rounds: int, components: int, scale: int = 1024) -> list[tuple]:
    kept = [(i, [int(np.floor(float(x) * scale)) for x in v]) for i, v in vectors if v is not None and len(v) == components and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (sha(f"3:{'' if r[0] is None else r[0]}"), r[1]))[:k]
    centres = [v for _, v in first]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for c, m in zip(centres, members)]
    rows = [(i, nearest(v)) for i, v in kept]
    total = lambda c=None: sum(d for _, (d, n) in rows if c in (None, n))
    return [(i, n, d, total(n), total(), sha(",".join(map(str, centres[n])))) for i, (d, n) in rows]


def test_clusters_equal_a_plain_version(spark):
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(5, 4))
    rows = [(i, [float(x) for x in np.float32(centres[i % 5] + chance.normal(size=4) / 5)], "x") for i in range(400)]
    rows += [(i, [0.0, 0.0, 0.0, 0.0], "x") for i in range(400, 500)] + [(7, [1.0, 0.0, -1.0, 0.5], "x"), (None, [1.0, 2.0, 3.0, 4.0], "x")]
    rows += [(900, None, "x"), (901, [1.0], "x"), (902, [1.0, None, 2.0, 3.0], "x"), (903, [1.0, float("nan"), 2.0, 3.0], "x"), (904, [1.0, float("-inf"), 2.0, 3.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").repartition(5)
    plain = [(i, v) for i, v, _ in rows]
    for k, rounds in [(8, 3), (3, 10), (1, 2)]:
        found = centroids.cluster_vectors(vectors, k, rounds, components=4).collect()
        assert in_order(map(tuple, found)) == in_order(plain_clusters(plain, k, rounds, 4))
    few = vectors.filter("vec_id in (1, 2)")
    assert in_order(map(tuple, centroids.cluster_vectors(few, 8, 3, 4).collect())) == in_order(plain_clusters([x for x in plain if x[0] in (1, 2)], 8, 3, 4))
    assert centroids.cluster_vectors(vectors.filter("vec_id = 900"), components=4).count() == 0


def test_bounds_skip_distances_and_none_that_matters():
    chance = np.random.default_rng(4)
    centres = chance.integers(-2000, 2000, (8, 6))
    points = np.repeat(centres, 50, axis=0) + chance.integers(-50, 50, (400, 6))
    pivots = centres[:6]
    to_pivots = np.sqrt(np.stack([centroids.squared(points, p) for p in pivots], axis=1))
    moved = centres + chance.integers(-20, 20, centres.shape)
    exact = np.stack([centroids.squared(points, c) for c in moved], axis=1)
    bound = centroids.lower_bounds(to_pivots, moved, pivots)
    assert (bound <= exact).all()
    assert (bound > exact.min(axis=1)[:, None]).mean() > 0.6
    cluster, distance = centroids.assign(points, to_pivots, moved, pivots)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_cluster_job(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    found = jobs.group_vectors(spark, small)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert in_order(map(tuple, found.collect())) == in_order(plain_clusters(rows, 8, 10, 64))
