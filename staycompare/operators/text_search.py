"""Free-text hotel search over a stored word index.

A hotel's score for a search is the sum of a weight for each searched word it has. The weights
depend on word and hotel alone, so they are worked out once and stored:

* ``weights``: every word of every hotel with its weight.
* ``words``: each word's highest weights.

Most searches hold words that nearly every hotel has ("hotel"), so nearly every hotel gets a score
for nearly every search. These scores never leave the task that adds them up: hotels are dealt into
parts of a limited number of words and searches into parts of a limited number of texts, each task
takes one part of both, and only its best ``k`` hotels of each search go on.

The answers are those of scoring every hotel. Searches with the same known words are answered once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycompare.functions.text import bind, fold_text, strip_html
from staycompare.sources.store import checkpoint

NAME_COUNTS = 5  # a word of the name counts as so many
SHOWN = 10
# What one task takes: words of hotels, and different searches.
PART_WEIGHTS, PART_SEARCHES = 2_000_000, 100_000
# Scores are compared after rounding to six decimals.
SLACK = 2e-6


def split_words(text: Column | str) -> Column:
    """The folded words of a text, runs of letters or digits; none for NULL."""
    return F.coalesce(F.regexp_extract_all(fold_text(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.array().cast("array<string>"))


def index_weights(hotels: DataFrame) -> DataFrame:
    """(word, id, weight) for every word of hotels with id, name, address and description."""
    name, rest = split_words("name"), F.concat(split_words("address"), split_words(strip_html("description")))
    texts = hotels.select("id", bind(name, lambda w: F.flatten(F.array_repeat(w, NAME_COUNTS))).alias("name"), rest.alias("rest"))
    texts = texts.select("id", F.concat("name", "rest").alias("words")).withColumn("length", F.size("words"))
    n, mean = texts.agg(F.count("*"), F.avg("length")).first()
    counted = texts.select("id", "length", F.explode("words").alias("word")).groupBy("word", "id", "length").agg(F.count("*").alias("f"))
    part = counted.select("word", "id", (2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.lit(mean or 1.0))).alias("part"))
    rarity = F.log(1 + (F.lit(n) - F.col("hotels") + 0.5) / (F.col("hotels") + 0.5))
    words = part.groupBy("word").agg(F.count("*").alias("hotels")).select("word", rarity.alias("rarity"))
    weighed = part.join(words, "word").select("word", "id", (F.col("rarity") * F.col("part")).alias("weight"))
    return weighed.groupBy("word", "id").agg(F.sum("weight").alias("weight"))  # an id may stand in several rows


def index_words(weights: DataFrame, k: int = SHOWN) -> DataFrame:
    """(word, strongest): the ``2 * k`` highest weights of each word, in descending order."""
    place = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("weight")))
    best = weights.select("word", "weight").withColumn("place", place).filter(F.col("place") <= 2 * k)
    return best.groupBy("word").agg(F.sort_array(F.collect_list("weight"), asc=False).alias("strongest"))


def in_order(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The different values in ascending order, and the place of each row's value among them."""
    coded = pc.dictionary_encode(values.combine_chunks())
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    order = pc.sort_indices(coded.dictionary).to_numpy()
    return coded.dictionary.take(pa.array(order)), np.argsort(order)[coded.indices.to_numpy()]


def best_hotels(searches: pa.Table, weights: pa.Table, k: int, group: int = 64) -> pa.Table:
    """The best ``k`` of some hotels for each of some searches, equal scores by id."""
    if not (len(searches) and len(weights)):
        return pa.table({"query": pa.array([], pa.string()), "id": pa.array([], pa.string()), "score": pa.array([], pa.float64())})
    ids, hotel = in_order(weights["id"])
    words, word = in_order(weights["word"])
    by_word = np.argsort(word, kind="stable")
    hotel, weight = hotel[by_word], weights["weight"].to_numpy()[by_word]
    ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
    lists = {w: slice(begin, end) for w, begin, end in zip(words.to_pylist(), [0, *ends], ends)}
    total = np.zeros(-(-len(ids) // group) * group)
    common = {}
    for w, rows in lists.items():
        if rows.stop - rows.start > len(ids) // 8:
            common[w] = np.zeros(len(total))
            common[w][hotel[rows]] = weight[rows]
    found, scores = [], []
    for asked, floor in zip(searches["words"].to_pylist(), searches["floor"].to_pylist()):
        total[:] = 0
        for w in asked:
            if w in common:
                total += common[w]
            elif w in lists:
                total[hotel[lists[w]]] += weight[lists[w]]
        highest = total.reshape(group, -1).max(axis=0)
        if len(highest) >= k:  # k hotels reach the k-th of these at least
            floor = max(floor, np.partition(highest, -k)[-k])
        some = np.flatnonzero(total >= floor - SLACK if floor > SLACK else total)
        score = np.round(total[some], 6)
        best = np.lexsort((some, -score))[:k]
        best = best[score[best] > 0]
        found.append(some[best])
        scores.append(score[best])
    query = np.repeat(np.arange(len(found)), [len(x) for x in found])
    return pa.table({"query": searches["query"].take(pa.array(query)), "id": ids.take(pa.array(np.concatenate(found))), "score": np.concatenate(scores)})


def search_hotels(
    weights: DataFrame, words: DataFrame, searches: DataFrame, k: int = SHOWN, part_weights: int = PART_WEIGHTS, part_searches: int = PART_SEARCHES
) -> DataFrame:
    """(search_id, pos, id, score): the ``k`` hotels whose texts fit each search best.

    ``searches`` has search_id and text. A search without a known word has no rows.
    """
    texts = searches.select("search_id", "text", F.array_distinct(split_words("text")).alias("words"))
    # As many hotels reach the k-th highest weight of a word, so no answer scores less.
    reached = F.coalesce(F.get("strongest", F.lit(k - 1)), F.lit(0.0))
    asked = texts.select("text", "words").dropDuplicates(["text"]).select("text", F.explode("words").alias("word")).join(words.select("word", reached.alias("floor")), "word")
    known = asked.groupBy("text").agg(F.array_sort(F.collect_list("word")).alias("words"), F.max("floor").alias("floor"))
    known = checkpoint(known.withColumn("query", F.array_join("words", " ")))
    queries = known.dropDuplicates(["query"]).select("query", "words", "floor")
    hotel_parts, search_parts = weights.count() // part_weights + 1, known.count() // part_searches + 1
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = lambda key, parts: F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    parts = ["hotel_part", "search_part"]
    left = queries.withColumn("search_part", dealt("query", search_parts)).withColumn("hotel_part", every(hotel_parts))
    right = weights.select("word", "id", "weight", dealt("id", hotel_parts).alias("hotel_part"), every(search_parts).alias("search_part"))
    scored = left.groupBy(*parts).cogroup(right.groupBy(*parts)).applyInArrow(
        lambda some, hotels: best_hotels(some, hotels, k), "query string, id string, score double"
    )
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    best = scored.withColumn("pos", place).filter(F.col("pos") <= k)
    return texts.select("search_id", "text").join(known.select("text", "query"), "text").join(best, "query").select("search_id", "pos", "id", "score")
