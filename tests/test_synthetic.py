from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordmatch.functions.corrupt import address_swap_street, email_swap_domain, phone_swap_digit
from recordmatch.plans import benchmark
from recordmatch.sources import synthetic
from recordmatch.sources.tables import read_table


@pytest.fixture(scope="module")
def vocab(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "vocab")


@pytest.fixture(scope="module")
def script_records(spark, vocab):
    return synthetic.synthetic_records(spark, vocab, 1000, (50, 30, 20, 10), seed=1).cache()


def test_row_count_follows_tier_formula(script_records):
    assert script_records.count() == synthetic.tier_row_count(1000, 50, 30, 20, 10) == 1110


def test_group_sizes_follow_tiers(script_records):
    sizes = script_records.groupBy("duplicate_id").count().groupBy("count").count().collect()
    assert {r[0]: r[1] for r in sizes} == {14: 1, 4: 19, 3: 10, 2: 20, 1: 950}


def test_originals_and_copies_are_labelled(script_records):
    originals = script_records.where("client_id <= 1000")
    assert originals.where("duplicate_id != client_id or num_modifications != 0").count() == 0
    copies = script_records.where("client_id > 1000")
    assert copies.agg(F.min("client_id"), F.max("client_id")).first() == (1001, 1110)
    assert copies.where("duplicate_id = client_id").count() == 0
    assert set(r[0] for r in copies.select("num_modifications").distinct().collect()) <= {0, 1, 2}
    for f in ["client_name", "address", "email", "phone_number"]:
        assert originals.where(F.col(f).isNull() | (F.length(f) == 0)).count() == 0


def test_copy_ids_follow_position_and_copy_number(script_records):
    # Position 0 has 1 + 1 + 1 + 10 = 13 copies: ids 1001..1013; position 1 starts at 1014.
    first = script_records.where("duplicate_id = 1 and client_id > 1000").agg(F.min("client_id"), F.max("client_id")).first()
    assert tuple(first) == (1001, 1013)
    second = script_records.where("duplicate_id = 2 and client_id > 1000").agg(F.min("client_id")).first()[0]
    assert second == 1014


def test_same_parameters_same_rows_under_any_partitioning(spark, vocab, script_records):
    again = synthetic.synthetic_records(spark, vocab.repartition(5), 1000, (50, 30, 20, 10), seed=1)
    assert again.exceptAll(script_records).count() == 0
    assert script_records.exceptAll(again).count() == 0


def test_d0_above_n_is_rejected(spark, vocab):
    with pytest.raises(ValueError):
        synthetic.synthetic_records(spark, vocab, 10, (11, 0, 0, 0))


def test_customer_benchmark_has_script_truth(spark, data_dir):
    bench = benchmark.inject_duplicates(spark, f"{data_dir}/sf0.01")
    assert bench.count() == 1500 + 50 + 30 + 20 + 10
    score = benchmark.customer_benchmark_recall(spark, f"{data_dir}/sf0.01").first()
    assert score["true_pairs"] == 255
    assert score["true_found"] <= score["found_pairs"]


def test_phone_digit_swap_example(spark):
    df = spark.createDataFrame([("555-0155",)], "p string")
    # Index 0 picks the first digit, a '5'; its first occurrence becomes '7'.
    out = df.select(phone_swap_digit("p", F.lit(0).cast("long"), F.lit("7")).alias("r")).first()["r"]
    assert out == "755-0155"
    none = spark.createDataFrame([("n/a",)], "p string")
    assert none.select(phone_swap_digit("p", F.lit(3).cast("long"), F.lit("7"))).first()[0] == "n/a"


def test_email_and_address_swaps(spark):
    df = spark.createDataFrame([("ann@x.org", "1 Elm St, Town, ST 12345"), ("a@@b", "no separator")], "e string, a string")
    rows = df.select(
        email_swap_domain("e", F.lit("mail.test")).alias("e"), address_swap_street("a", F.lit("9 Oak Ave")).alias("a")
    ).collect()
    assert rows[0]["e"] == "ann@mail.test" and rows[0]["a"] == "9 Oak Ave, Town, ST 12345"
    assert rows[1]["e"] == "a@@b" and rows[1]["a"] == "9 Oak Ave, "


def test_corruption_laws_on_contacts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    phones = benchmark.corrupt_phones(spark, folder).collect()
    for r in phones:
        assert len(r["altered"]) == len(r["original"])
        assert sum(a != b for a, b in zip(r["altered"], r["original"])) <= 1
    for r in benchmark.corrupt_emails(spark, folder).collect():
        if r["original"].count("@") == 1:
            assert r["altered"].split("@")[0] == r["original"].split("@")[0]
        else:
            assert r["altered"] == r["original"]
    for r in benchmark.corrupt_addresses(spark, folder).collect():
        if ", " in r["original"]:
            assert r["altered"].endswith(r["original"][r["original"].index(", "):])
    for r in benchmark.corrupt_names(spark, folder).collect():
        o, a, kind = r["original"], r["altered"], r["kind"]
        if not o.strip():
            assert a == o
        elif kind == "typo":
            assert len(a) == len(o)
        elif kind == "reverse":
            assert a == ", ".join(reversed(o.split()))
        elif kind == "case":
            assert a in (o.upper(), o.lower())
        elif kind == "middle_initial" and len(o.split()) == 2:
            first, last = o.split()
            assert a.startswith(first + " ") and a.endswith(". " + last)


def test_emails_are_built_from_given_names(spark, data_dir):
    rows = benchmark.customer_contacts(spark, f"{data_dir}/sf0.001").select("client_name", "email").collect()
    assert rows and all(r.email.startswith(r.client_name[0].lower()) for r in rows)
    digits = [r.client_name.partition("#")[2] for r in rows]
    assert all(d in r.email for d, r in zip(digits, rows, strict=True))
