from __future__ import annotations

import random
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from recordmatch.operators.lsh import band_spec_for, minhash_signatures
from recordmatch.operators.similarity import candidate_pairs, text_groups
from recordmatch.functions.text import match_text


@given(st.floats(min_value=0.02, max_value=0.6))
@settings(max_examples=40, deadline=None)
def test_every_layout_keeps_the_miss_rate(threshold):
    for rows in (None, 12):
        spec = band_spec_for(threshold, rows=rows)
        assert spec.candidate_probability(1 - threshold) >= 1 - 1.001e-5


def test_default_layout_for_the_match_threshold():
    spec = band_spec_for(0.1)
    assert (spec.bands, spec.rows) == (27, 10)
    assert spec.candidate_probability(0.5) < 0.03


def test_signatures_estimate_similarity_without_bias(spark):
    rng = random.Random(1)
    alpha = "abcdefghijklmnopqrstuvwxyz"
    rows = []
    for i in range(200):
        base = {rng.choice(alpha) + rng.choice(alpha) for _ in range(40)}
        other = set(sorted(base)[: rng.randint(3, len(base))]) | {rng.choice(alpha) + rng.choice(alpha) for _ in range(15)}
        rows += [(2 * i, sorted(base)), (2 * i + 1, sorted(other))]
    rows.append((1000, sorted(rows[0][1])))
    sets = spark.createDataFrame(rows, "id long, sh array<string>")
    sig = {r["id"]: r["signature"] for r in minhash_signatures(sets, "id", "sh", 128, 1).collect()}
    assert sig[1000] == sig[0]
    given_sets = dict(rows)
    errors = []
    for i in range(200):
        a, b = set(given_sets[2 * i]), set(given_sets[2 * i + 1])
        exact = len(a & b) / len(a | b)
        estimate = sum(x == y for x, y in zip(sig[2 * i], sig[2 * i + 1])) / 128
        errors.append(estimate - exact)
    assert abs(statistics.mean(errors)) < 0.01
    assert statistics.pstdev(errors) < 0.06


def test_candidates_do_not_depend_on_the_rest_of_the_table(spark):
    # Made-up catalogue codes: short texts that differ in a few digits.
    rows = [(i, f"Customer#{i:09d}", "BUILDING") for i in range(1500)]
    found = []
    for part in (rows[:40], rows):
        df = spark.createDataFrame(part, "id long, name string, seg string")
        groups = text_groups(df, "id", match_text(["name", "seg"]))
        found.append({(r.gid_a, r.gid_b) for r in candidate_pairs(groups.reps, 0.1).collect()})
    assert found[0] == {(a, b) for a, b in found[1] if b < 40} != set()
