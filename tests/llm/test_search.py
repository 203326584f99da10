"""BM25 search against a plain computation on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import xxhash

from recordmatch.llm.search import Shard, terms, top_documents


def best(texts: dict[int, str | None], query: str | None, k: int) -> list[tuple[int, float]]:
    bags = {i: Counter(terms(t)) for i, t in texts.items()}
    average = sum(sum(bag.values()) for bag in bags.values()) / len(bags)
    held = Counter(term for bag in bags.values() for term in bag)
    scores = {}
    for i, bag in bags.items():
        norm = 1.2 * (0.25 + 0.75 * sum(bag.values()) / average)
        scores[i] = sum(
            math.log(1 + (len(texts) - held[t] + 0.5) / (held[t] + 0.5)) * bag[t] * 2.2 / (bag[t] + norm)
            for t in set(terms(query))
            if bag[t]
        )
    order = sorted((-round(score, 6), i) for i, score in scores.items() if score > 0)
    return [(i, -score) for score, i in order[:k]]


def test_top_documents(spark):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    odds = [1 / (i + 1) for i in range(len(words))]
    texts = {i: " ".join(draw.choices(words, odds, k=draw.randint(1, 120))) for i in range(700)}
    texts |= {700: None, 701: "", 702: texts[3], 703: texts[3], 704: "The, the; THE!", 705: "alone"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    queries = docs.where("doc_id % 50 = 0 OR doc_id > 699 OR doc_id = 3")
    got = {}
    for row in top_documents(docs, queries, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.doc_id, row.score))
    for row in queries.collect():
        want = best(texts, row.text, 10)
        assert [i for i, _ in got.get(row.doc_id, [])] == [i for i, _ in want]
        assert all(abs(a - b) < 1e-5 for (_, a), (_, b) in zip(got.get(row.doc_id, []), want, strict=True))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert top_documents(docs.limit(0), docs).count() == 0
    assert top_documents(docs, docs.limit(0)).count() == 0


def test_later_shards_score_only_what_can_still_win():
    def asked(text):
        own = np.array(sorted({xxhash.xxh64_intdigest(t) for t in terms(text)}), dtype=np.uint64)
        return own, np.ones(len(own))

    good = Shard(np.arange(40), ["red green blue"] * 40, 3.0, 1.2, 0.75)
    poor = Shard(np.arange(40, 80), ["red black white"] * 39 + ["red green blue"], 3.0, 1.2, 0.75)
    queries, floors = [asked("red green blue"), asked("white"), asked("none of them")], np.zeros(3)
    first, second = good.search(queries, 5, floors), poor.search(queries, 5, floors)
    assert [ids.tolist() for ids, _ in first] == [[0, 1, 2, 3, 4], [], []]
    assert [ids.tolist() for ids, _ in second] == [[79], [40, 41, 42, 43, 44], []]
    assert floors[0] == first[0][1][-1] and floors[2] == 0
