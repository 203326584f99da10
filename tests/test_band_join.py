"""What the search does with band keys: no broadcast, and no comparison that sketches can rule out."""

import random

import pytest
from pyspark.sql import functions as F

from recordmatch.functions.text import match_text
from recordmatch.operators import similarity
from recordmatch.operators.lsh import BandSpec, band_key_lists, sketches_may_match


@pytest.fixture()
def records(spark):
    """Made-up contacts: a placeholder that all share, and a few digits of their own."""
    draw = random.Random(5)
    rows = [(i, "noemail@unknown.invalid" + "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=30))) for i in range(400)]
    rows += [(1000 + i, text + "x") for i, text in rows[:20]]
    return spark.createDataFrame(rows, "id bigint, text string")


def _joins(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_band_keys_are_not_broadcast(records):
    groups = similarity.text_groups(records, "id", match_text(["text"]))
    within = similarity.candidate_pairs(groups.reps, 0.1)
    across = similarity.cross_candidate_pairs(groups.reps, groups.reps, 0.1)
    verified = similarity.verify_pairs(within, groups.texts, groups.texts, 0.1)
    for df in (within, across, verified):
        assert "SortMergeJoin" in _joins(df)
        assert "BroadcastHashJoin" not in _joins(df)


def test_sketches_spare_texts_that_only_share_a_placeholder(records):
    groups = similarity.text_groups(records, "id", match_text(["text"]))
    loose = BandSpec(bands=40, rows=2)
    proposed = similarity.candidate_pairs(groups.reps, 0.1, loose)
    left = similarity.candidate_pairs(groups.reps, 0.1, loose, sketched=True)
    found = similarity.verify_pairs(proposed, groups.texts, groups.texts, 0.1).select("gid_a", "gid_b")
    assert found.count() == 20
    assert found.exceptAll(left).count() == 0
    assert proposed.count() > 10_000
    assert left.count() < 100


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.5])
def test_sketches_rule_out_no_match(spark, threshold):
    draw = random.Random(11)
    rows = []
    for i in range(900):
        shared, own_a, own_b = draw.randint(1, 60), draw.randint(0, 12), draw.randint(0, 12)
        rows.append((i, [f"s{i}.{k}" for k in range(shared + own_a)], [f"s{i}.{k}" for k in range(shared)] + [f"b{k}" for k in range(own_b)]))
    sets = spark.createDataFrame(rows, "id bigint, a array<string>, b array<string>")

    def side(name):
        hashed = band_key_lists(sets.withColumn("n", F.size(name)), "id", name, BandSpec(1, 1), carry=("n",))
        return hashed.select("id", F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    both = sets.join(side("a"), "id").join(side("b"), "id")
    matches = both.where(similarity.jaccard_distance("a", "b") < threshold)
    assert matches.count() > 20
    kept = sketches_may_match(*(F.col(c) for c in ("sketch_a", "sketch_b", "n_a", "n_b")), threshold)
    assert matches.where(~kept).count() == 0
