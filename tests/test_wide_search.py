"""Jobs that search down to similarity 0.5, checked against brute force."""

from __future__ import annotations

from itertools import combinations

from recordmatch.plans import matching
from recordmatch.sources.tables import read_table

from bruteforce import shingle_set, word_text

FIELDS = ["client_name", "address", "email", "phone_number"]


def _records(spark, folder):
    rows = read_table(spark, folder, "contacts").select("client_id", *FIELDS, "duplicate_id").distinct().collect()
    texts = {r["client_id"]: shingle_set(word_text(*[r[f] for f in FIELDS])) for r in rows}
    dup = {r["client_id"]: r["duplicate_id"] for r in rows}
    return texts, dup


def _distances(texts):
    out = {}
    for a, b in combinations(sorted(texts), 2):
        sa, sb = texts[a], texts[b]
        if sa and sb and sa & sb:
            out[(a, b)] = 1 - len(sa & sb) / len(sa | sb)
    return out


def test_nearest_neighbor_is_exact_below_half(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts, _ = _records(spark, folder)
    dist = _distances(texts)
    best = {}
    for (a, b), d in dist.items():
        for x, y in ((a, b), (b, a)):
            if x not in best or (d, y) < best[x]:
                best[x] = (d, y)
    got = {r["client_id"]: (r["distance"], r["neighbor_id"]) for r in matching.nearest_neighbor(spark, folder).collect()}
    assert set(got) == set(best)
    close = [k for k, (d, _) in best.items() if d < 0.5]
    assert close
    assert all(abs(got[k][0] - best[k][0]) < 1e-12 for k in close)
    for k, (d, other) in got.items():
        a, b = min(k, other), max(k, other)
        assert abs(dist[(a, b)] - d) < 1e-12
