"""The learned matcher on held-out labels, and its candidates on a very common value."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recordmatch.operators.pair_model import fit_pairs, star_candidates
from recordmatch.plans.learned import learned_person_clusters


def _pairs(rows, *columns: str) -> int:
    return rows.groupBy(*columns).count().selectExpr("CAST(sum(count * (count - 1) / 2) AS bigint)").first()[0]


@pytest.fixture(scope="module")
def contacts(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/contacts.parquet")


@pytest.fixture(scope="module")
def clusters(spark, data_dir):
    return learned_person_clusters(spark, f"{data_dir}/sf0.01").cache()


def test_held_out_precision_and_recall(contacts, clusters):
    held_out = contacts.where("duplicate_id % 2 = 0").select("client_id", "duplicate_id").distinct()
    rows = clusters.join(held_out, "client_id").cache()
    right = _pairs(rows, "min_id", "duplicate_id")
    assert right >= 0.95 * _pairs(rows, "min_id")
    assert right >= 0.90 * _pairs(rows, "duplicate_id")


def test_clusters_are_named_by_their_smallest_contact(contacts, clusters):
    assert clusters.count() == contacts.select("client_id").distinct().count()
    smallest = clusters.groupBy("min_id").agg(F.min("client_id").alias("first"))
    assert smallest.where("first != min_id").count() == 0


def test_held_out_labels_take_no_part(spark, contacts, clusters, scratch):
    """The same table with all held-out labels made worthless gives the same clusters."""
    blind = contacts.withColumn("duplicate_id", F.when(F.col("duplicate_id") % 2 == 0, F.col("client_id") * 2).otherwise(F.col("duplicate_id")))
    blind.write.parquet(os.path.join(scratch, "contacts.parquet"))
    assert learned_person_clusters(spark, scratch).exceptAll(clusters).count() == 0


def test_a_common_value_costs_one_pair_a_record(spark):
    records = spark.range(1, 50_001).selectExpr("id", "'n/a' AS phone", "IF(id % 2 = 0, CAST(id DIV 4 AS string), NULL) AS email")
    pairs = star_candidates(records, "id", {"phone": F.col("phone"), "email": F.col("email")})
    assert pairs.where("id_a = 1").count() == 49_999
    assert pairs.count() <= 49_999 + 12_500


def test_without_labels_nothing_matches(spark):
    pairs = spark.createDataFrame([(0.0, None)], "far double, same boolean")
    model = fit_pairs(pairs, {"far": F.col("far")}, F.col("same"))
    assert pairs.select(model.probability([F.col("far")])).first()[0] == 0
