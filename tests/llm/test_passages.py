"""Passage removal against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from recordmatch.llm.jobs import byte_string_removal
from recordmatch.llm.substring_dedup import remove_repeated_passages
from recordmatch.llm.suffix_dedup import remove_repeated_strings


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents that share passages, whole texts, runs and periodic parts."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(150)]
    passages = [" ".join(draw.choices(words, k=draw.randint(8, 60))) for _ in range(12)]
    rows = []
    for _ in range(90):
        parts = [" ".join(draw.choices(words, k=draw.randint(0, 40))) for _ in range(draw.randint(1, 4))]
        rows.append((" " if draw.random() < 0.5 else "\n").join(x for p in parts for x in (p, draw.choice(passages))))
    rows += [rows[3], rows[3], None, "", "  ", "x " * 70, "x " * 45 + "y", "a b c " * 40, "z b c " + "a b c " * 30, "q" * 300]
    order = list(range(len(rows)))
    draw.shuffle(order)
    return {i * 7: rows[k] for i, k in enumerate(order)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, i % 5, "as it was", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, runs int, removal string, runs_of int").repartition(5)


def expected(units: dict[int, list], width: int, *, keep_first: bool) -> dict[int, list[bool]]:
    """Which units stay, from a table of all windows."""
    seen, first = Counter(), {}
    for i in sorted(units):
        for k in range(len(units[i]) - width + 1):
            window = tuple(units[i][k : k + width])
            seen[window] += 1
            first.setdefault(window, (i, k))
    keep = {i: [True] * len(own) for i, own in units.items()}
    for i, own in units.items():
        for k in range(len(own) - width + 1):
            window = tuple(own[k : k + width])
            if first[window] != (i, k) if keep_first else seen[window] > 1:
                keep[i][k : k + width] = [False] * width
    return keep


@pytest.mark.parametrize("length", [6, 20])
def test_word_passages(docs, texts, length):
    units = {i: (t or "").encode().split() for i, t in texts.items()}
    keep = expected(units, length, keep_first=True)
    rows = remove_repeated_passages(docs, length=length).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        own = keep[row.doc_id]
        left = b" ".join(w for w, stays in zip(units[row.doc_id], own, strict=True) if stays).decode()
        assert (row.text, row._removal.n_units, row._removal.n_removed) == (left, len(own), own.count(False))
        assert (row.runs, row.removal) == (row.doc_id % 5, "as it was")
    assert any(row._removal.n_removed for row in rows)


@pytest.mark.parametrize("length", [64, 100])
def test_byte_strings(docs, texts, length):
    units = {i: list((t or "").encode()) for i, t in texts.items()}
    keep = expected(units, length, keep_first=False)
    for row in remove_repeated_strings(docs, length=length).collect():
        own = keep[row.doc_id]
        spans = sum(not stays and (k == 0 or own[k - 1]) for k, stays in enumerate(own))
        left = bytes(b for b, stays in zip(units[row.doc_id], own, strict=True) if stays)
        assert (bytes(row.text), row._removal.n_removed, row._removal.n_spans) == (left, own.count(False), spans)


def test_job_on_stored_documents(spark, data_dir):
    """Strings of 400 bytes over the whole document table."""
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    seen = Counter(text[k : k + 400] for text in texts.values() for k in range(len(text) - 399))
    for row in byte_string_removal(spark, folder).collect():
        text, keep = texts[row.doc_id], bytearray(b"\1" * len(texts[row.doc_id]))
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                keep[k : k + 400] = bytes(400)
        spans = len([run for run in bytes(keep).split(b"\1") if run])
        left = hashlib.sha256(bytes(b for b, stays in zip(text, keep, strict=True) if stays)).hexdigest()
        assert tuple(row)[1:] == (len(text), keep.count(0), spans, left)


def test_slices_do_not_change_the_result(docs, texts, monkeypatch):
    from recordmatch.llm import passages

    whole = {r.doc_id: r.text for r in remove_repeated_passages(docs, length=8).collect()}
    monkeypatch.setattr(passages, "SLICE", 300)
    assert {r.doc_id: r.text for r in remove_repeated_passages(docs, length=8).collect()} == whole
    monkeypatch.setattr(passages, "SETTLED", 200)
    assert {r.doc_id: r.text for r in remove_repeated_passages(docs, length=8).collect()} == whole


@pytest.mark.parametrize("partitions", [1, 6])
def test_repeated_rows_are_one_place(spark, partitions):
    # Made-up rows; document 1 is there twice and must not count as a copy of itself.
    rows = [(1, "a b c d e f x y z u v")] * 2 + [(2, "q r a b c d e f g h i"), (0, "b c d e f k k k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    left = sorted((r.doc_id, r.text) for r in remove_repeated_passages(docs, length=4).collect())
    assert left == [(0, "b c d e f k k k"), (1, "a x y z u v"), (1, "a x y z u v"), (2, "q r g h i")]


def test_empty_table_and_missing_ids(docs, spark):
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)]
    left = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), length=4).collect()
    assert sorted(r.text for r in left) == ["", *["a b c d e f"] * 3]


def test_layout_is_kept(spark):
    rows = [(1, "a b\nc  d e\n"), (2, "x\ny a b c d e\n\nz ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in remove_repeated_passages(docs, length=5, layout=True).collect()}
    assert left == {1: "a b\nc  d e\n", 2: "x\ny z "}
