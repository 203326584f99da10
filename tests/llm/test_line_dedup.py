"""Removal of common lines against plain Python on small made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from recordmatch.llm.line_dedup import LineRuns, remove_common_lines

_SPACES = " \t\n\v\f\r"
_LOWER = {code: code + 32 for code in range(65, 91)}


def expected(rows: list[tuple], min_chars: int, min_docs: int) -> dict:
    """``{doc_id: (text, n_lines, n_dropped)}`` for rows with unlike ids."""
    key = lambda line: line.strip(_SPACES).translate(_LOWER)
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars and doc_id is not None:
                holders[key(line)].add(doc_id)
    last = {line: max(ids) for line, ids in holders.items() if len(ids) >= min_docs}
    out = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or last.get(key(x), doc_id) == doc_id]
        out[doc_id] = ("\n".join(kept) if text is not None else None, len(lines), len(lines) - len(kept))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents that share lines, one of them very common, and odd texts."""
    draw = random.Random(3)
    shared = [f"Shared line number {n} of the made-up É texts" for n in range(12)]
    everywhere = "The same notice stands in every single text"
    rows = []
    for doc_id in range(150):
        lines = draw.choices(shared, weights=range(1, 13), k=draw.randint(0, 3)) + [f"own line {doc_id}, long enough to count {n}" for n in range(3)]
        lines += [f"{draw.choice(['', ' ', chr(9)])}{draw.choice([everywhere, everywhere.upper()])}{draw.choice(['', ' ', chr(13)])}"]
        draw.shuffle(lines)
        rows.append((doc_id * 7 - 60, "\n".join(lines), "kept", doc_id))
    odd = [None, "", "\n\n", "short\nshort", everywhere, f"{everywhere}\n{everywhere}", f" {everywhere}", "x" * 100_000 + "\n" + everywhere]
    rows += [(10_000 + n, text, None, n) for n, text in enumerate(odd)]
    return [*rows, (None, everywhere, "no id", 0)]


SCHEMA = "doc_id long, text string, line string, removal int"


@pytest.mark.parametrize(("min_docs", "batches"), [(5, 4), (2, 1), (1, 7)])
def test_equals_plain_python(spark, rows, min_docs, batches):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    left = remove_common_lines(docs, min_chars=30, min_docs=min_docs, batches=batches)
    assert left.columns == [*docs.columns, "_removal"]
    got = {r.doc_id: (r.text, r["_removal"].n_lines, r["_removal"].n_dropped) for r in left.collect()}
    assert got == expected(rows, 30, min_docs)


def test_empty_table_and_repeated_rows(spark):
    """Made-up rows: five copies of the last document and one earlier one."""
    line = "a line that is long enough to be compared with others"
    docs = spark.createDataFrame([(1, line)] + [(2, line)] * 5, "doc_id long, text string")
    assert remove_common_lines(docs.limit(0)).collect() == []
    assert sorted((r.doc_id, r.text) for r in remove_common_lines(docs).collect()) == [(1, "")] + [(2, line)] * 5


def test_runs_are_compacted_and_hold_each_line_once(spark, scratch):
    runs = LineRuns(spark, scratch)
    for batch in range(5):
        lines = spark.range(batch * 10, batch * 10 + 15).selectExpr("CAST(CAST(id AS string) AS binary) AS line", "1L AS docs", f"{9 - batch}L AS last_doc")
        again = runs.add(lines)
        assert (again.count() if again else 0) == (5 if batch else 0)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    held = [row for run in runs.all() for row in run.collect()]
    assert len(held) == len({bytes(r.line) for r in held}) == 55
    assert spark.sql("SHOW TABLES").count() == 0
