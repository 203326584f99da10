from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from recordmatch.operators.similarity import self_match
from recordmatch.plans import changes, matching
from recordmatch.plans.changes import load_batches_exactly_once, merge_changes
from recordmatch.sources.tables import read_table

CUR = "client_id long, client_name string, address string, email string, phone_number string"
EV = (
    "change_id long, client_id long, op string, changed_at timestamp, client_name string, "
    "address string, email string, phone_number string, channel string"
)


def t(h):
    return dt.datetime(2025, 1, 1, h)


def test_merge_applies_last_event(spark):
    current = spark.createDataFrame(
        [(1, "A", "a", "e1", "p1"), (2, "B", "b", "e2", "p2"), (3, "C", "c", "e3", "p3")], CUR
    )
    events = spark.createDataFrame(
        [
            (10, 1, "U", t(2), "A2", "a2", None, "p1", "api"),
            (11, 1, "U", t(1), "A1", "a1", "e1", "p1", "api"),
            (12, 2, "D", t(5), None, None, None, None, "api"),
            (13, 4, "I", t(3), "D", "d", "e4", "p4", "api"),
            (14, 3, "U", t(7), "C1", "c", "e3", "p3", "api"),
            (15, 3, "U", t(7), "C2", "c", "e3", "p3", "api"),
            (15, 3, "U", t(7), "C2", "c", "e3", "p3", "api"),
        ],
        EV,
    )
    got = {r["client_id"]: r for r in merge_changes(current, events).collect()}
    assert set(got) == {1, 3, 4}
    assert (got[1]["client_name"], got[1]["email"], got[1]["last_change_id"]) == ("A2", None, 10)
    assert (got[3]["client_name"], got[3]["last_change_id"]) == ("C2", 15)
    assert got[4]["client_name"] == "D"


def test_merge_is_idempotent_on_rerun(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = changes.merged_contacts(spark, folder)
    again = merge_changes(first.drop("last_change_id"), read_table(spark, folder, "contact_changes"))
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def _split_by_arrival(spark, folder, table, order_col, target, parts=3):
    """Write a table as several files in arrival order, as a stream would see it."""
    df = read_table(spark, folder, table)
    bounds = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    os.makedirs(target, exist_ok=True)
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) < edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(target, f"staging-{i}"))
    return [os.path.join(target, f"staging-{i}") for i in range(parts)]


def _land(spark, staged, inbox, i, name):
    """Move one staged file into the folder the stream watches."""
    os.makedirs(inbox, exist_ok=True)
    (part,) = [f for f in os.listdir(staged[i]) if f.endswith(".parquet")]
    shutil.copy(os.path.join(staged[i], part), os.path.join(inbox, f"{name}-{i}.parquet"))


def test_incremental_clusters_equal_full_recomputation(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    refreshed = changes.incremental_cluster_update(spark, folder).select("client_id", "min_id")
    merged = changes.merged_contacts(spark, folder).select("client_id", "client_name", "address", "email", "phone_number")
    groups, rep_pairs = self_match(merged, "client_id", changes.TEXT_FIELDS, 0.1)
    full = matching.clusters_from_groups(groups, rep_pairs).select(F.col("id").alias("client_id"), "min_id")
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def test_batch_load_survives_stops(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    store = os.path.join(scratch, "store")
    load_batches_exactly_once(spark, folder, store, files_per_commit=10, stop_after=1)
    load_batches_exactly_once(spark, folder, store, files_per_commit=10, stop_after=2)
    resumed = load_batches_exactly_once(spark, folder, store, files_per_commit=10)
    straight = load_batches_exactly_once(spark, folder, os.path.join(scratch, "straight"))
    assert resumed.count() == resumed.select("client_id").distinct().count()
    assert resumed.exceptAll(straight).count() == 0 and straight.exceptAll(resumed).count() == 0
