"""Operators on documents against brute-force versions, over small invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from staycompare.llm import decontamination, language_model, line_dedup, mixing, quality, simhash, substring_dedup

SCHEMA = "doc_id long, text string, source string, n_words string, removed_lines int"
ODD = [None, "", " \n\t ", "one", "é ñ x", "a\nb\n", "word " * 3000]


@pytest.fixture(scope="module")
def rows():
    """Random texts that copy from each other, odd ones among them, and a repeated row. Extra columns have names that clash."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["The", "ÀB", "x-y"]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(40)]
    for i in range(0, 40, 3):
        source = texts[rnd.randrange(40)].split()
        at = rnd.randrange(len(source))
        texts[i] += "\n" + " ".join(source[at : at + 30])
    texts += ODD + texts[:5]
    out = [(i, t, [None, "a", "b"][i % 3], "clash", 1) for i, t in enumerate(texts)]
    return [*out, out[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, rows):
    phrase, seen, expected = 8, set(), []
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = tokens(text)
        gone = [False] * len(words)
        for k in range(len(words) - phrase + 1):
            window = tuple(words[k : k + phrase])
            if window in seen:
                gone[k : k + phrase] = [True] * phrase
            seen.add(window)
        expected.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    factors = substring_dedup.find_factors(docs.dropDuplicates(["doc_id"]), phrase, gram=4)
    assert factors.filter("from_doc > doc_id or n_words < 8").count() == 0
    found = [tuple(r) for r in substring_dedup.remove_repeats(docs, phrase).collect()]
    assert sorted(found) == sorted(expected)


def test_runs_of_phrases_stay_small():
    """All of them are shuffled, so they need more room on disk than anything else."""
    rnd = random.Random(3)
    texts = [" ".join(str(rnd.random()) for _ in range(200)) for _ in range(50)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(50)), "text": texts})
    runs = list(substring_dedup.cut_runs(iter([batch]), 20, 8))
    assert sum(r.nbytes for r in runs) < 12 * 50 * (200 - 20 + 1)


def test_fingerprints_and_groups(docs, rows):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in rows}
    group, changed = {i: i for i in prints}, True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= least < group[a]
            group[a] = min(least, group[a])
    found = simhash.group_documents(docs).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == sorted((r[0], prints[r[0]], group[r[0]]) for r in rows)


@pytest.mark.parametrize("most_bits", [0, 1, 2, 3])
def test_links_between_fingerprints(spark, most_bits):
    rnd = random.Random(most_bits)
    prints = {rnd.getrandbits(64) for _ in range(20)}
    for x in list(prints):
        for _ in range(10):
            y = x
            for b in rnd.sample(range(64), rnd.randint(1, 5)):
                y ^= 1 << b
            prints.add(y)
    signed = sorted(x - (1 << 64) if x >> 63 else x for x in prints)
    expected = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % 2**64).bit_count() <= most_bits]
    found = simhash.find_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), most_bits)
    assert sorted(map(tuple, found.collect())) == expected


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


def test_banded_distance():
    rnd = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(rnd.choices("ab", k=rnd.randint(0, 8))) for _ in range(2))
        assert [line_dedup.within(a, b, k) for k in range(4)] == [distance(a, b) <= k for k in range(4)]


@pytest.mark.parametrize("steps, longest", [((5,), 25), ((5, 12), 25), ((20, 100, 250), 300)])
def test_repeated_lines(spark, steps, longest):
    rnd = random.Random(longest)
    base = ["".join(rnd.choices("abcé", k=rnd.randint(1, longest))) for _ in range(15)] + [" ", "ok"]

    def changed(line):
        for _ in range(rnd.choice((0, 0, 1, 2, 3, 4))):
            at = rnd.randrange(len(line) + 1)
            line = line[:at] + rnd.choice(("", "a", "xy")) + line[at + rnd.randint(0, 1) :]
        return line

    texts = [None, "", *("\n".join(changed(rnd.choice(base)) for _ in range(rnd.randint(0, 5))) for _ in range(60))]
    first = {}
    for i, text in enumerate(texts):
        for n, line in enumerate([] if text is None else text.split("\n")):
            first.setdefault(line, (i, n))
    allowed = lambda a, b: sum(min(len(a), len(b)) >= x for x in steps)
    near = {a for a in first if any(first[b] < first[a] and allowed(a, b) and distance(a, b) <= allowed(a, b) for b in first if b != a)}
    stays = lambda line, place: not line.strip() or first[line] == place and line not in near
    expected = {
        i: text if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if stays(x, (i, n))) for i, text in enumerate(texts)
    }
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), steps)
    assert near and {r.doc_id: r.text for r in found.collect()} == expected


def test_long_lines_may_differ_by_more_edits(spark):
    rnd = random.Random(3)
    lines = {n: "".join(rnd.choices("abcdefgh", k=n)) for n in (60, 120, 300)}
    # No two copies have an edit in common.
    changed = lambda text, edits: "".join("?" + c if i in range(edits, 11 * edits, 10) else c for i, c in enumerate(text))
    copies = [changed(line, edits) for line in lines.values() for edits in (1, 2, 3, 4)]
    docs = spark.createDataFrame([(1, "\n".join(lines.values())), (2, "\n".join(copies))], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}[2].split("\n")
    assert [(len(x) - x.count("?"), x.count("?")) for x in kept] == [(60, 2), (60, 3), (60, 4), (120, 3), (120, 4), (300, 4)]


def test_only_marked_lines_are_listed_with_text(spark):
    """So that texts of lines without a likely near copy are not shuffled."""
    texts = [f"an invented line with the number {i}" for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": texts})
    hashes = next(line_dedup.list_lines(iter([batch]), 1))["line"].to_pylist()
    marks = line_dedup.mark(spark.createDataFrame([(h,) for h in hashes[:500:5]], "line long"))
    assert next(line_dedup.list_lines(iter([batch]), 1, marks))["text"].to_pylist() == texts[:500:5]


def test_benchmark_passages(spark, docs, rows):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = lambda text: [w.translate({c: c + 32 for c in range(65, 91)}) for w in word.findall(text or "")]
    items = [(1, rows[0][1]), (2, rows[3][1]), (2, rows[3][1]), (10, "W1 w2"), (None, rows[4][1]), (5, None), (6, "")]
    index = defaultdict(set)
    for item, text in items:
        words = fold(text)
        n = min(6, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            index[tuple(words[k : k + n])].add("" if item is None else str(item))
    expected = []
    for i, text, *_ in rows:
        words, hit, found = fold(text), set(), set()
        for n in {len(w) for w in index}:
            for k in range(len(words) - n + 1):
                if ids := index.get(tuple(words[k : k + n])):
                    found |= ids
                    hit |= set(range(k, k + n))
        expected.append((i, len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_phrases in (1_000_000, 40):  # in one part and in several
        found = decontamination.find_benchmark(docs, benchmark, 6, 3, part_phrases)
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_mix_reaches_its_targets(spark):
    rnd = random.Random(2)
    rows = [(i, "w " * int(rnd.paretovariate(1.2) * 20 % 900), ["a", "b", "c", None][min(3, i % 7)]) for i in range(1500)] + [(2000, None, "d"), (2001, "x", None)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = mixed.toPandas()
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, text string, source string")).toPandas()
    assert found.sort_values("doc_id").values.tolist() == again.sort_values("doc_id").values.tolist()
    assert found["copies"].between(0, 3).all() and len(found) == len(rows)
    found["taken"] = found["copies"] * found["size"]
    by = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(found["size"].sum())
    assert (abs(by["taken"] - by["target"]) <= 30 + 0.01 * by["target"]).all()
    assert (by["target"] <= 3 * by.index + 1e-6).all()


@pytest.mark.parametrize("seed", [1, 2])
def test_tilts_equal_a_plain_solver(spark, seed):
    """Halving the range of one source's tilt until the words fit."""
    rnd = random.Random(seed)
    sizes = {name: [int(rnd.paretovariate(1.1) * 9) % 5000 + 1 for _ in range(400)] for name in "abcd"} | {"e": [7] * 50, "f": [3]}
    wanted = {"a": 0.3, "b": 1.0, "c": 2.4, "d": 3.0, "e": 2.0, "f": 0.5}
    sized = spark.createDataFrame([(name, size) for name, of in sizes.items() for size in of], "source string, size long")
    targets = spark.createDataFrame([(name, sum(sizes[name]), wanted[name] * sum(sizes[name])) for name in sizes], "source string, source_size long, target double")
    found = {r.source: r for r in mixing.balance(sized, targets).collect()}
    for name, of in sizes.items():
        mean = sum(of) / len(of)
        rates = lambda tilt: [min(3.0, math.exp(min(9.0, tilt * size / mean))) for size in of]
        low, high = -50.0, 1.2 * mean / min(of)
        for _ in range(200):
            tilt = (low + high) / 2
            low, high = (tilt, high) if sum(r * size for r, size in zip(rates(tilt), of)) < wanted[name] * sum(of) else (low, tilt)
        assert found[name].mean == pytest.approx(mean)
        assert rates(found[name].tilt) == pytest.approx(rates(tilt), abs=1e-3), name
    assert found["a"].tilt < -0.1 and abs(found["b"].tilt) < 1e-6 and found["c"].tilt > 0.1


def test_quality_on_held_out_texts(spark):
    """Invented good prose against invented junk lines."""
    rnd = random.Random(4)
    words = ["the", "river", "and", "people", "walked", "slowly", "home", "after", "rain", "evening", "of", "light"]
    good = lambda: "\n".join(" ".join(rnd.choices(words, k=12)).capitalize() + "." for _ in range(rnd.randint(1, 8)))
    junk = lambda: "\n".join(rnd.choice(("BUY!! NOW!! " * 5, "home " * 15, "a%%% b$$$ c### " * 4)) for _ in range(rnd.randint(1, 8)))
    texts = [(i, good() if i % 3 else junk(), int(i % 3 > 0)) for i in range(240)] + [(900, None, None), (901, "", None)]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    field = quality.fit_labelled(table, table.filter("doc_id < 120").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(table, field).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    assert sum((scores[i] >= 0.5) == bool(q) for i, _, q in texts[120:240]) >= 117
    kept = quality.keep_good(table, field)
    assert kept.schema == table.schema and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}


def context_tree(texts, depth):
    """Context-tree weighting over all contexts: the log10 probability of a byte after `depth` others."""
    counts, children, fits = defaultdict(lambda: [0, 0]), defaultdict(set), {}
    steps = lambda byte: [(1 << bit | byte >> 8 - bit, byte >> 7 - bit & 1) for bit in range(8)]
    for data in texts:
        for i in range(depth, len(data)):
            for n in range(depth + 1):
                for node, one in steps(data[i]):
                    counts[data[i - n : i], node][one] += 1
                    if n:
                        children[data[i - n + 1 : i], node].add(data[i - n : i])

    def fit(context, node):
        if (context, node) not in fits:
            zeros, ones = counts[context, node]
            own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
            below = sum(fit(c, node)[1] for c in children[context, node]) if len(context) < depth else own
            best = max(own, below) + math.log((1 + math.exp(-abs(own - below))) / 2)
            fits[context, node] = (math.exp(own - math.log(2) - best) if len(context) < depth else 1, best)
        return fits[context, node]

    def rate(context, byte):
        total = 0
        for node, one in steps(byte):
            mixed, left, estimate = 0, 1, 0.5
            for n in range(depth + 1):
                seen = context[depth - n :]
                if (seen, node) in counts and sum(counts[seen, node]):
                    estimate = (counts[seen, node][one] + 0.5) / (sum(counts[seen, node]) + 1)
                    mixed, left = mixed + left * fit(seen, node)[0] * estimate, left * (1 - fit(seen, node)[0])
            total += math.log10(mixed + left * estimate)
        return total

    return rate


@pytest.mark.parametrize("frequent_runs", [1, 300, 1 << 21])
def test_language_scores_use_all_contexts(spark, docs, rows, frequent_runs):
    """Contexts seen once count too, whether their bytes are looked up or joined."""
    ended = lambda text: b"\xff" * 3 + (text or "").encode().lower() + b"\xff"
    train = [r for r in rows if r[0] % 4]
    rate = context_tree([ended(r[1]) for r in train], 3)
    expected = {r[0]: sum(rate(x[i - 3 : i], x[i]) for x in [ended(r[1])] for i in range(3, len(x))) for r in rows}
    model = language_model.learn(spark.createDataFrame(train, SCHEMA), depth=3)
    found = language_model.score_texts(docs, model, frequent_runs).collect()
    assert {r.doc_id: r.score for r in found} == pytest.approx(expected)


def test_language_scores(spark, docs, rows):
    train = [r for r in rows if r[0] % 4]
    model = language_model.learn(spark.createDataFrame(train, SCHEMA), depth=3, frequent=50)
    split = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(w for r in train for w in split(r[1]))
    total = sum(counts.values())
    assert (model.tokens, model.vocabulary) == (total, len(counts))
    expected = {r[0]: (len(w := split(r[1])), sum(counts[x] > 0 for x in w), sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w)) for r in rows}
    found = language_model.score_texts(docs, model).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    for r in found:
        assert (r.n_tokens, r.n_known) == expected[r.doc_id][:2]
        assert r.base_score == pytest.approx(expected[r.doc_id][2])
        assert r.score < 0
    contexts = [int.from_bytes(c) for c in (b"w1 ", b"\xff\xff\xff", b"zw1", b"zzz")]  # the last two are not in the texts
    asked = spark.createDataFrame([(c << 8 | byte, 0) for c in contexts for byte in range(256)], "key long, n long")
    rated = language_model.rate_runs(model.runs.union(asked).groupBy("key").agg(F.sum("n").alias("n")), model.depth).collect()
    ends = Counter()
    for r in rated:
        ends[r.key >> 8] += 10**r.log10
    assert [ends[c] for c in contexts] == pytest.approx([1] * 4)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    model = language_model.learn(none, depth=2)
    for result in (
        substring_dedup.remove_repeats(none), simhash.group_documents(none), line_dedup.remove_repeated_lines(none),
        decontamination.find_benchmark(none, items), mixing.mix_sources(none), language_model.score_texts(none, model),
    ):
        assert result.collect() == []
