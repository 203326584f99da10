from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from recordmatch.operators.similarity import duplicate_pairs, self_match
from recordmatch.plans.matching import clusters_from_groups
from recordmatch.sources.tables import read_table

from bruteforce import components, exact_pairs, word_text

FIELDS = ["client_name", "address", "email", "phone_number"]
SCHEMA = "client_id long, client_name string, address string, email string, phone_number string"

# Contact rows made up for the test: an original, an exact copy, a case
# change, a changed street, a typo chain (5-6-10) and a singleton.
CONTACTS = [
    (1, "Wesley Sims", "418 Willow Cross, Eastwick, OR 97031", "wsims@example.org", "503-555-0147"),
    (2, "Wesley Sims", "418 Willow Cross, Eastwick, OR 97031", "wsims@example.org", "503-555-0147"),
    (3, "WESLEY SIMS", "418 Willow Cross, Eastwick, OR 97031", "wsims@example.org", "503-555-0147"),
    (4, "Wesley Sims", "9020 Harbor Point, Eastwick, OR 97031", "wsims@example.org", "503-555-0147"),
    (5, "Priya Kumar", "77 Quarry Lane, Dunmore, PA 18512", "pkumar@example.net", "(570)555-0199"),
    (6, "Prixa Kumar", "77 Quarry Lane, Dunmore, PA 18512", "pkumar@example.net", "(570)555-0199"),
    (10, "Prixa Kumar", "77 Quarry Lane, Dunmore, PA 18512", "pkumar@example.net", "(540)555-0199"),
    (11, "Omar Haddad", "3 Fig Court, Yuma, AZ 85364", "oh@example.com", "928.555.0102"),
]


@pytest.fixture(scope="module")
def contacts(spark):
    return spark.createDataFrame(CONTACTS, SCHEMA)


def pairs_of(df, **kw):
    rows = duplicate_pairs(df, "client_id", FIELDS, symmetric=False, **kw).collect()
    return {(r["id_a"], r["id_b"]): r["text_distance"] for r in rows}


@pytest.mark.parametrize("mode", ["word", "compat"])
def test_fixture_pairs_and_clusters(spark, contacts, mode):
    pairs = pairs_of(contacts, mode=mode)
    assert set(pairs) == {(1, 2), (1, 3), (2, 3), (5, 6), (6, 10)}
    groups, rep_pairs = self_match(contacts, "client_id", FIELDS, 0.1, mode=mode)
    clusters = {r["id"]: r["min_id"] for r in clusters_from_groups(groups, rep_pairs).collect()}
    assert clusters == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5, 10: 5}


def test_fixture_distances_word_mode(contacts):
    pairs = pairs_of(contacts)
    assert pairs[(1, 2)] == 0.0
    assert pairs[(1, 3)] == 0.0
    assert pairs[(5, 6)] == pytest.approx(1 - 51 / 54, abs=1e-12)
    assert pairs[(6, 10)] == pytest.approx(1 - 50 / 54, abs=1e-12)


def test_compat_mode_sees_case(contacts):
    pairs = pairs_of(contacts, mode="compat")
    assert pairs[(1, 3)] == pytest.approx(1 - 57 / 63, abs=1e-12)


def test_strict_threshold_boundary(spark):
    df = spark.createDataFrame([(1, "abcdefghijk"), (2, "abcdefghij")], "client_id long, t string")
    got = duplicate_pairs(df, "client_id", ["t"], 0.1, symmetric=False).collect()
    assert [(r["id_a"], r["id_b"], r["text_distance"]) for r in got] == [(1, 2, 0.09999999999999998)]
    df = spark.createDataFrame([(1, "abcde"), (2, "abcd")], "client_id long, t string")
    assert duplicate_pairs(df, "client_id", ["t"], 0.25).count() == 0


def test_sets_not_counts_and_no_separator(spark):
    df = spark.createDataFrame([(1, "abab", None), (2, "ababab", None), (3, "ab", "cd"), (4, "a", "bcd")],
                               "client_id long, a string, b string")
    got = {(r["id_a"], r["id_b"]): r["text_distance"] for r in duplicate_pairs(df, "client_id", ["a", "b"], symmetric=False).collect()}
    assert got == {(1, 2): 0.0, (3, 4): 0.0}


def test_records_without_shingles_match_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "a"), (4, "a"), (5, "!!")], "client_id long, t string")
    assert duplicate_pairs(df, "client_id", ["t"]).count() == 0


def test_pairs_are_symmetric(contacts):
    rows = duplicate_pairs(contacts, "client_id", FIELDS).collect()
    got = {(r["id_a"], r["id_b"]) for r in rows}
    assert got == {(b, a) for a, b in got}
    assert all(a != b for a, b in got)


def test_matches_brute_force_on_odd_rows(spark, data_dir):
    """Differential check on the dirty sample: nulls, repeats, odd text."""
    rows = read_table(spark, f"{data_dir}/sf0.001", "contacts").select("client_id", *FIELDS).distinct().collect()
    records = {r["client_id"]: word_text(*[r[f] for f in FIELDS]) for r in rows}
    expected = exact_pairs(records)
    df = spark.createDataFrame([tuple(r) for r in rows], SCHEMA)
    got = pairs_of(df)
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in expected)


def test_result_does_not_depend_on_partitioning(spark, contacts):
    base = pairs_of(contacts)
    assert pairs_of(contacts.repartition(7)) == base
    assert pairs_of(contacts.coalesce(1)) == base


def test_random_near_duplicates_against_brute_force(spark):
    rng = random.Random(7)
    alphabet = "abcdefghij"
    texts = {}
    for i in range(60):
        base = "".join(rng.choice(alphabet) for _ in range(40))
        texts[3 * i] = base
        texts[3 * i + 1] = base[:-1] + rng.choice(alphabet)
        texts[3 * i + 2] = base.upper()
    df = spark.createDataFrame(list(texts.items()), "client_id long, t string")
    got = {(r["id_a"], r["id_b"]) for r in duplicate_pairs(df, "client_id", ["t"], symmetric=False).collect()}
    expected = set(exact_pairs({k: word_text(v) for k, v in texts.items()}))
    assert got == expected


def test_components_of_pairs_equal_union_find(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.001", "contacts").select("client_id", *FIELDS).distinct().collect()
    records = {r["client_id"]: word_text(*[r[f] for f in FIELDS]) for r in rows}
    expected = components(exact_pairs(records))
    df = spark.createDataFrame([tuple(r) for r in rows], SCHEMA)
    groups, rep_pairs = self_match(df, "client_id", FIELDS)
    got = {r["id"]: r["min_id"] for r in clusters_from_groups(groups, rep_pairs).collect()}
    assert got == expected
    assert all(m <= i for i, m in got.items())


def test_column_names_need_no_quoting(spark):
    df = spark.createDataFrame([(1, "same text"), (2, "same text")], "`weird id` long, `a b` string")
    out = duplicate_pairs(df, "weird id", ["a b"]).select(F.count("*")).first()[0]
    assert out == 2


def test_higher_threshold_only_adds_pairs(spark, contacts):
    narrow = set(pairs_of(contacts))
    wide = pairs_of_threshold(contacts, 0.45)
    assert narrow <= set(wide)
    assert (1, 4) in wide and wide[(1, 4)] == pytest.approx(1 - 40 / 68, abs=1e-12)


def pairs_of_threshold(df, threshold):
    rows = duplicate_pairs(df, "client_id", FIELDS, threshold, symmetric=False).collect()
    return {(r["id_a"], r["id_b"]): r["text_distance"] for r in rows}
