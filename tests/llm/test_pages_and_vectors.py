"""Main text, archives and vector search on small invented inputs."""

from __future__ import annotations

import gzip
import random

import numpy as np
import pytest

from staycompare.llm import html_text, neighbours, warc

STORY = "This is the story of the man that was in the town, and it is long enough to be the text of a page for all of us to read."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        (f"<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>one<br>two  <b>th</b>ree<p>four</article><footer>end</footer>", "A & B\n\none two three\n\nfour"),
        (f"<div><a href=x>Home</a> <a>News</a></div><div>{STORY}</div><p>Short.</p><div class='cookie-notice'>We use them</div>", f"{STORY}\n\nShort."),
        ("<article>a<div class=comments>me too</div><script>if (a<b) '</article>'</script><aside>ad</aside>b</article>", "a\n\nb"),
        (f"<div><p>{STORY}</p><p>Short.</p></div><article><a href=x>Next story</a></article>", f"{STORY}\n\nShort."),
        ("<article><div style='overflow:hidden'>a</div><p class=overflow-hidden>b</p><p aria-hidden=false>c</p></article>", "a\n\nb\n\nc"),
        ("<article>a<p hidden>b</p><p aria-hidden='true'>c</p><p style='color:red; display: none'>d</p></article>", "a"),
        (f"<div class='page no-sidebar'><p>{STORY}</p><p>Short.</p></div>", f"{STORY}\n\nShort."),
        (f"<div class='social'><h1>Title</h1><p>{STORY} {STORY}</p><p>Short.</p></div>", f"Title\n\n{STORY} {STORY}\n\nShort."),
        ("<nav>menu<article>never closed menu", "never closed menu"),
        ("<article>1 < 2 <p title='a>b'>x</p><!-- no --", "1 < 2\n\nx"),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


PAGES = [(1, "u1", "same"), (2, None, "same"), (3, "u3", None), (4, "u4", "é" * 5000), (5, "u5", "WARC/1.1\r\nnot a record\r\n\r\n"), (6, "u6", "")]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_round_trip(spark, scratch, compression):
    path = f"{scratch}/archive"
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, compression=compression)
    rows = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(PAGES)
    for key, _, html in PAGES:
        row, first = rows[f"<urn:page:{key}>"], {2: 1, 6: 3}.get(key)
        assert row.payload_bytes == len((html or "").encode())
        assert (row.record_type, row.refers_to) == (("revisit", f"<urn:page:{first}>") if first else ("response", None))
        assert first or bytes(row.payload) == (html or "").encode()


def record(name: str, payload: bytes) -> bytes:
    return f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("zipped", [False, True])
def test_salvage(zipped):
    """Deliberately damaged archives: the records behind the damage are found, the bytes between are logged."""
    parts = [record(f"r{i}", bytes([65 + i]) * 50) for i in range(5)]
    parts = [gzip.compress(p) for p in parts] if zipped else parts
    damaged = parts[1][:20] + b"?" * 15 + parts[1][45:]
    data = parts[0] + damaged + parts[2] + b"garbage" + parts[3] + parts[4][:-30]
    found = list(warc.salvage(data))
    assert [r["record_id"] for r in found if r["record_type"] != "gap"] == ["<r0>", "<r2>", "<r3>"]
    gaps = [data[r["offset"] : r["offset"] + r["n_bytes"]] for r in found if r["record_type"] == "gap"]
    assert gaps == [damaged, b"garbage", parts[4][:-30]]


def test_records_before_the_damage_of_a_gzip_member():
    """Deliberately cut and overwritten files of one gzip member with many records."""
    rnd = random.Random(3)
    parts = [record(f"r{i}", rnd.randbytes(900)) for i in range(300)]
    data = gzip.compress(b"".join(parts))
    half = len(data) // 2
    for damaged in (data[:-20], data[:half], data[:half] + b"?" * 40 + data[half + 40 :]):
        found = list(warc.salvage(damaged))
        sound = [r["record_id"] for r in found if r["record_type"] != "gap"]
        assert sound == [f"<r{i}>" for i in range(len(sound))] and len(sound) >= (295 if damaged == data[:-20] else 140)
        assert [(r["offset"], r["n_bytes"]) for r in found if r["record_type"] == "gap"] == [(0, len(damaged))]


def test_nearest_vectors(spark):
    rnd = np.random.default_rng(3)
    vectors = [(i, (rnd.standard_normal(12) * (1 + i % 3)).tolist()) for i in range(600)]
    vectors += [(i, vectors[5][1]) for i in range(600, 640)] + [vectors[20]]
    odd = [(700, None), (720, [0.0] * 12), (740, [float("nan")] + [1.0] * 11), (760, [None] + [1.0] * 11), (780, [float("inf")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    found = neighbours.find_nearest(table, table["vec_id"] % 20 == 0, k=7, shard_rows=200, block_queries=15).collect()
    ids, matrix = np.array([i for i, _ in vectors[:-1]]), np.array([v for _, v in vectors[:-1]])
    hits = total = 0
    for query in range(0, 640, 20):
        scores = (matrix * matrix[query]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:7]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 8))
        assert all(s == pytest.approx(scores[i]) for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(best))
        total += 7
    assert len(found) == total and hits >= 0.9 * total
    assert neighbours.find_nearest(table.limit(0), table["vec_id"] % 20 == 0).collect() == []
