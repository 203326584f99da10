"""Person jobs against plain Python on the smallest tables."""

from __future__ import annotations

import json
import re
from itertools import combinations

import pytest

from recordmatch.plans import review


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def table(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").distinct().collect()]


@pytest.fixture(scope="module")
def signups(spark, folder):
    found = []
    for row in table(spark, folder, "signup_feed"):
        try:
            payload = json.loads(row["payload"])
        except ValueError:
            continue
        if isinstance(payload, dict):
            found.append(row | payload)
    return found


def joined(row, fields):
    values = ("" if row.get(f) is None else str(row[f]) for f in fields)
    return re.sub(r"[^A-Za-z0-9_]", "", "".join(values)).lower()


@pytest.fixture(scope="module")
def people(spark, folder, signups):
    """Records with their fields, and the first record of each one's person, by comparing all pairs."""
    records, texts = {}, {}
    for r in table(spark, folder, "contacts"):
        key = (0, r["client_id"])
        records[key] = (r["client_name"], r["address"], r["email"], r["phone_number"])
        texts[key] = joined(r, ["client_name", "address", "email", "phone_number"])
    for r in table(spark, folder, "prospects"):
        key, parts = (1, r["prospect_id"]), (r["street"], r["city"], r["region"], r["postcode"])
        address = None if None in parts else "{}, {}, {} {}".format(*parts)
        records[key] = (r["full_name"], address, r["email"], r["phone"])
        texts[key] = joined(r, ["full_name", "street", "city", "region", "postcode", "email", "phone"])
    for r in signups:
        key = (2, r["event_id"])
        records[key] = tuple(None if r.get(f) is None else str(r[f]) for f in ("name", "address", "email", "phone"))
        texts[key] = joined(r, ["name", "address", "email", "phone"])
    grams = {k: {t[i : i + 2] for i in range(len(t) - 1)} for k, t in texts.items()}
    person = {k: k for k in records}

    def root(k):
        while person[k] != k:
            k = person[k]
        return k

    for a, b in combinations(sorted(k for k, g in grams.items() if g), 2):
        x, y = grams[a], grams[b]
        if min(len(x), len(y)) * 10 >= max(len(x), len(y)) * 9 and 1 - len(x & y) / len(x | y) < 0.1:
            low, high = sorted((root(a), root(b)))
            person[high] = low
    return records, {k: root(k) for k in records}


def test_pair_review_queue(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    want = {tuple(r) for r in review.pair_details(spark, folder).collect() if r.text_distance >= 0.08}
    assert want and {tuple(r) for r in review.pair_review_queue(spark, folder).collect()} == want
