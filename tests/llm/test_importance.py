"""Importance resampling against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from recordmatch.llm.importance import resample_towards

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {code: code + 32 for code in range(65, 91)}


def runs(text: str | None, longest: int) -> tuple[int, list[str]]:
    words = _WORD.findall((text or "").translate(_LOWER))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs: dict, target: list, percent: int, longest: int, buckets: int, min_words: int, seed: int) -> dict:
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    found = {i: runs(text, longest) for i, text in docs.items()}
    s = Counter(bucket(r) for _, own in found.values() for r in own)
    t = Counter(bucket(r) for text in target for r in runs(text, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out = {}
    for i, (_, own) in found.items():
        weight = sum(gain(bucket(r)) for r in own) // len(own) if own else 0
        drawn = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296))))
    able = sorted((i for i in docs if found[i][0] >= min_words), key=lambda i: (-out[i][2], i))
    ranks = {i: n for n, i in enumerate(able[: percent * len(able) // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_python(spark, longest):
    draw = random.Random(longest)
    words = ["Alpha", "béta", "GAMMA9", "x", "ÉTÉ", "naïve", "ΣΑΣ", "7", "delta"]
    docs = {i: draw.choice([" ", "-", "_\n"]).join(draw.choices(words, k=draw.randint(0, 60))) for i in range(-50, 300)}
    docs |= {1000: None, 1001: "", 1002: "\x00 \x7f!", 1003: "word " * 40_000, 1004: docs[0], 1005: docs[0]}
    target = ["alpha beta gamma9", "x x x 7", None, ""]
    table = spark.createDataFrame([(i, t, 0.0, "s") for i, t in docs.items()], "doc_id long, text string, score double, n string").repartition(3)
    wanted = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "doc_id long, text string")
    settings = {"percent": 30, "longest": longest, "buckets": 50, "min_words": 20, "seed": 9}
    rows = resample_towards(table, wanted, **settings).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows} == expected(docs, target, **settings)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words of a text"), (2, None)], "doc_id long, text string")
    assert resample_towards(docs.limit(0), docs).collect() == []
    rows = resample_towards(docs, docs.limit(0), percent=100, min_words=1).collect()
    assert {r.doc_id: r["rank"] for r in rows} == {1: 1, 2: None}
