"""Search keys that miss no match closer than a small distance."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from recordmatch.operators.lsh import PartSpec, band_key_lists, band_spec_for, search_spec_for
from recordmatch.operators.similarity import candidate_pairs, shingled, text_groups


def _sets(spark, sets):
    rows = [(i, len(s), [f"e{x}" for x in sorted(s)]) for i, s in enumerate(sets)]
    return spark.createDataFrame(rows, "gid bigint, n_shingles int, shingles array<string>")


def test_no_match_is_missed(spark):
    """Sets of all sizes, each beside others that differ from it in as much as a match may."""
    draw, sets = random.Random(3), []
    for size in [*range(1, 90), 200, 236, 237, 240, 255, 300]:
        base = draw.sample(range(10**6), size)
        sets.append(set(base))
        for _ in range(6):
            gone = draw.randint(0, size // 10)
            sets.append(set(base[gone:]) | set(draw.sample(range(10**6), draw.randint(0, max(0, size // 10 - gone)))))
    near = {
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if sets[i] and sets[j] and 1 - len(sets[i] & sets[j]) / len(sets[i] | sets[j]) < 0.1
    }
    found = {tuple(r) for r in candidate_pairs(_sets(spark, sets), 0.1, sketched=True).collect()}
    assert len(near) > 900
    assert near <= found


def test_numbered_names_rarely_meet(spark):
    """Made-up customers that differ in a few digits, which is just too much for a match."""
    names = spark.range(5_000).select("id", F.format_string("customer%09dbuilding", "id").alias("text"))
    groups = text_groups(names, "id", F.col("text"))
    by_bands = candidate_pairs(groups.reps, 0.1, band_spec_for(0.1)).count()
    assert candidate_pairs(groups.reps, 0.1).count() < by_bands / 10


def test_wide_distances_keep_minhash_bands():
    assert search_spec_for(0.1) == PartSpec(0.1, band_spec_for(0.1))
    assert search_spec_for(0.5) == band_spec_for(0.5)


def test_each_set_is_built_once(spark):
    texts = spark.createDataFrame([(1, "some text")], "gid bigint, text string")
    keys = band_key_lists(shingled(texts, 2), "gid", "shingles", search_spec_for(0.1), carry=("n_shingles",))
    assert keys._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
