"""Loading, change-feed merging and incremental maintenance of the contact
table, and the match products kept in step with it.

Merges are expressed as one aggregation per client (the latest event wins,
ordered by ``changed_at`` then ``change_id``) and one full outer join against
the current table. Outputs are written as new Parquet folders and read back,
so a rerun replaces rather than appends.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordmatch.functions.text import match_text
from recordmatch.operators.graph import connected_components
from recordmatch.operators.similarity import (
    TextGroups,
    expand_self_pairs,
    match_texts,
    materialize,
    mirror,
    searched_side,
)
from recordmatch.plans.matching import THRESHOLD, clusters_of
from recordmatch.plans.runs import stored_matches
from recordmatch.sources.runs import StageStore
from recordmatch.sources.signup import EXPECTED_KEYS, parse_signups, payload_keys
from recordmatch.sources.store import output_root, run_root, write_result
from recordmatch.sources.tables import (
    CONTACT_FIELDS,
    CONTACTS_SCHEMA,
    check_schema,
    one_per_key,
    read_declared,
    read_table,
    unique_contacts,
)

TEXT_FIELDS = list(CONTACT_FIELDS)


def has_matchable_text(cols: list[str] = TEXT_FIELDS):
    """True when any of the fields is non-empty after trimming white space."""
    return F.greatest(*[F.coalesce(F.length(F.regexp_replace(F.col(c), r"^\s+|\s+$", "")), F.lit(0)) for c in cols]) > 0


# ---------------------------------------------------------------- loading


def contacts_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean contact table: declared schema checked, one row per client_id,
    rows without any matchable text written to a quarantine with a reason."""
    rows = read_declared(spark, folder, "contacts")
    unique = one_per_key(rows)
    root = output_root(spark)
    quarantine = unique.where(~has_matchable_text()).withColumn("reason", F.lit("no matchable text"))
    write_result(spark, quarantine, "contacts_quarantine", root)
    return write_result(spark, unique.where(has_matchable_text()), "contacts_clean", root)


def batch_manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared versus delivered rows per delivery file, with a status of
    ok, mismatch, empty or unlisted."""
    batches = read_table(spark, folder, "contact_batches").select("batch_id", "source", "declared_rows")
    delivered = (
        read_table(spark, folder, "contacts")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("delivered_rows"), F.min("source").alias("row_source"))
    )
    joined = batches.join(delivered, "batch_id", "full_outer")
    n = F.coalesce("delivered_rows", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), "unlisted")
        .when(n == 0, "empty")
        .when(n == F.col("declared_rows"), "ok")
        .otherwise("mismatch")
    )
    return joined.select(
        "batch_id",
        F.coalesce("source", "row_source").alias("source"),
        F.col("declared_rows").cast("bigint"),
        n.alias("delivered_rows"),
        status.alias("status"),
    )


STORE_COLUMNS = ["client_id", *CONTACT_FIELDS, "source", "created_at", "received_at"]


LEDGER_SCHEMA = "commit_id bigint, batch_id bigint, path string"
STORE_SCHEMA = (
    "client_id bigint, client_name string, address string, email string, phone_number string, "
    "source string, created_at timestamp, received_at timestamp, loaded_batch bigint"
)


def load_batches_exactly_once(
    spark: SparkSession, folder: str, store: str, files_per_commit: int | None = None, stop_after: int | None = None
) -> DataFrame:
    """Append delivery files to the contact store at ``store``, each once.

    All files not loaded yet go in with one commit, which reads the contacts
    and the store once. ``files_per_commit`` takes them in several, in
    ``closed_at`` order (ties by batch_id), so that a stop loses less work;
    the store ends up the same. A commit writes its rows to a new folder of
    its own, then appends its batch ids and that folder to the ledger; the
    store is exactly the folders the ledger lists. A stop before the ledger
    append leaves an unlisted folder that nothing reads, and the restart
    loads those files again into a new folder, so no partial file is ever
    visible and nothing is lost or doubled. A row whose client_id is already
    stored is not stored again: each client_id lands once, under the first
    file that brought it. ``stop_after`` ends the run after that many commits
    (to exercise restarts).
    """
    ledger_path = os.path.join(store, "ledger")
    batches = read_table(spark, folder, "contact_batches").select("batch_id", "closed_at")
    rows = check_schema(read_table(spark, folder, "contacts"), CONTACTS_SCHEMA, "contacts")
    commits = 0
    while stop_after is None or commits < stop_after:
        ledger = _read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
        pending = batches.join(ledger.select("batch_id"), "batch_id", "left_anti")
        if files_per_commit:
            pending = pending.orderBy("closed_at", "batch_id").limit(files_per_commit)
        taken = materialize(pending)  # what is loaded and what the ledger lists must be the same files
        if taken.isEmpty():
            break
        commit_id = (ledger.agg(F.max("commit_id")).first()[0] or 0) + 1
        stored = _read_store(spark, ledger)
        new = (
            rows.join(taken, "batch_id")
            .join(stored.select("client_id"), "client_id", "left_anti")
            .groupBy("client_id")
            .agg(
                F.min_by(
                    F.struct(*STORE_COLUMNS[1:], F.col("batch_id").alias("loaded_batch")), F.struct("closed_at", "batch_id")
                ).alias("r")
            )
            .select("client_id", "r.*")
        )
        path = os.path.join(store, "data", f"commit-{commit_id:09d}-{uuid.uuid4().hex}")
        new.write.parquet(path)
        listed = taken.select(F.lit(commit_id).cast("bigint").alias("commit_id"), "batch_id", F.lit(path).alias("path"))
        listed.coalesce(1).write.mode("append").parquet(ledger_path)
        commits += 1
    return _read_store(spark, _read_or_empty(spark, ledger_path, LEDGER_SCHEMA))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _read_store(spark: SparkSession, ledger: DataFrame) -> DataFrame:
    """The rows of every folder the ledger lists (a short list of paths)."""
    paths = sorted({r["path"] for r in ledger.select("path").distinct().collect()})
    if not paths:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(*paths)


def batch_load_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """Load every listed delivery file into the run's contact store, once each."""
    return load_batches_exactly_once(spark, folder, run_root(spark, "contact_store"))


# ---------------------------------------------------------------- change feed


def latest_events(changes: DataFrame) -> DataFrame:
    """The deciding event per client: latest ``changed_at``, ties to the larger
    ``change_id``; repeated events (same change_id) count once."""
    events = changes.select("change_id", "client_id", "op", "changed_at", *CONTACT_FIELDS).distinct()
    last = events.groupBy("client_id").agg(
        F.max_by(F.struct("change_id", "op", *CONTACT_FIELDS), F.struct("changed_at", "change_id")).alias("e")
    )
    return last.select("client_id", "e.*")


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change feed to ``current`` (``client_id`` and the four fields):
    the last event decides; 'D' removes, 'I'/'U' sets all four fields."""
    last = latest_events(changes).select(
        "client_id",
        F.col("change_id").alias("last_change_id"),
        "op",
        *[F.col(c).alias(f"new_{c}") for c in CONTACT_FIELDS],
    )
    joined = current.select("client_id", *CONTACT_FIELDS).join(last, "client_id", "full_outer")
    changed = F.col("op").isNotNull()
    return joined.where(~changed | (F.col("op") != "D")).select(
        "client_id",
        *[F.when(changed, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in CONTACT_FIELDS],
        F.when(changed, F.col("last_change_id")).alias("last_change_id"),
    )


def merged_contacts(spark: SparkSession, folder: str) -> DataFrame:
    current = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS])
    changes = read_table(spark, folder, "contact_changes")
    return merge_changes(current, changes)


def contacts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's current record after merging the change feed.

    The merged table is published as the newest version of the run's contact
    table. A later call merges into that version, so the same feed changes
    nothing the second time.
    """
    store = StageStore(spark, run_root(spark, "contacts"))
    current = store.read("current")
    changes = read_table(spark, folder, "contact_changes")
    if current is None:
        current = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS])
    return store.write("current", merge_changes(current, changes))


def contact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each contact record with the time it was in force.

    A client's stored record comes first, then its events in the order in which
    the merge applies them. A version that another one replaced at once, or
    that is dated later than the next, was never in force.
    """
    contacts = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS, "created_at"])
    events = one_per_key(read_table(spark, folder, "contact_changes"), ["change_id", "client_id", "op", "changed_at", *CONTACT_FIELDS])
    first = contacts.select("client_id", F.col("created_at").alias("valid_from"), *CONTACT_FIELDS, F.lit(None).cast("bigint").alias("change_id"), F.lit("I").alias("op"))
    later = events.select("client_id", F.col("changed_at").alias("valid_from"), *CONTACT_FIELDS, "change_id", "op")
    stored_first = F.when(F.col("change_id").isNotNull(), F.col("valid_from"))  # NULL sorts before all events
    states = Window.partitionBy("client_id").orderBy(stored_first, "change_id")
    dated = first.unionByName(later).withColumn("valid_to", F.lead("valid_from").over(states))
    history = dated.where("op != 'D' AND (valid_to IS NULL OR valid_to > valid_from)")
    return write_result(spark, history.select("client_id", "valid_from", "valid_to", *CONTACT_FIELDS, "change_id"), "contact_history")


def carry_over(stored: DataFrame, current: DataFrame, events: DataFrame, clusters: DataFrame) -> DataFrame:
    """``current`` with each change applied to all records of the same person, and ``carried`` where that altered one.

    ``stored`` and ``current`` hold the four fields before and after the
    events, ``clusters`` each matched client's ``min_id``. Of several changes to
    a field, the one by the latest event wins.
    """
    latest = events.select("client_id", F.struct("changed_at", "change_id").alias("at"))
    old = stored.select("client_id", F.struct(*CONTACT_FIELDS).alias("old"))
    changed = clusters.join(current, "client_id").join(old, "client_id").join(latest, "client_id")
    # One row for each cluster with changes: a field's winning value, in a struct that tells NULL from no change.
    won = changed.groupBy("min_id").agg(
        *(
            F.max_by(F.struct(F.col(c)), F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.col("at"))).alias(f"new_{c}")
            for c in CONTACT_FIELDS
        )
    )
    members = current.join(clusters.join(won, "min_id"), "client_id", "left")
    after = {c: F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}.{c}")).otherwise(F.col(c)) for c in CONTACT_FIELDS}
    differs = [~value.eqNullSafe(F.col(c)) for c, value in after.items()]
    return members.select("client_id", *(value.alias(c) for c, value in after.items()), reduce(or_, differs).alias("carried"))


def propagated_contact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate records that take over a change made to another record of the same person.

    The whole contact table with the changes carried over is written.
    """
    stored = materialize(unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS]))
    changes = read_table(spark, folder, "contact_changes")
    current = merge_changes(stored, changes).select("client_id", *CONTACT_FIELDS)
    events = changes.groupBy("client_id").agg(F.max(F.struct("changed_at", "change_id")).alias("e")).select("client_id", "e.*")
    clusters = clusters_of(stored, "client_id", TEXT_FIELDS).withColumnRenamed("id", "client_id")
    written = write_result(spark, carry_over(stored, current, events, clusters), "contacts")
    return written.where("carried").drop("carried")


def change_feed_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with two or more distinct events at the same instant, and the
    event the merge picks (the largest change_id)."""
    events = read_table(spark, folder, "contact_changes").select("change_id", "client_id", "changed_at").distinct()
    return (
        events.groupBy("client_id", "changed_at")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"), F.max("change_id").alias("winner_change_id"))
        .where(F.col("events") >= 2)
    )


def _representatives(records: DataFrame) -> DataFrame:
    """``(client_id, representative)`` for every record: its cluster's
    smallest id, or its own id when unmatched."""
    clusters = clusters_of(records, "client_id", TEXT_FIELDS).withColumnRenamed("id", "client_id")
    return records.select("client_id").join(clusters, "client_id", "left").select(
        "client_id", F.coalesce("min_id", "client_id").alias("representative")
    )


def incremental_cluster_update(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters over the merged contact table, refreshed from the stored
    pairs: pairs touching changed or deleted clients are dropped and the
    changed clients are matched again against every current record.

    The result equals a full recomputation: a pair between two unchanged
    records keeps its distance, and every pair involving a changed record is
    searched anew. The stored matches are those of the deduplication run of
    the same run id; without one they are made first.
    """
    before = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS])
    changes = read_table(spark, folder, "contact_changes")
    touched = changes.select("client_id").distinct()
    after = merge_changes(before, changes).select("client_id", *CONTACT_FIELDS)
    groups, text_pairs = stored_matches(StageStore(spark, run_root(spark, "dedup_run")), before)
    kept = _edges_without(groups, text_pairs, touched)
    changed_now = after.join(touched, "client_id", "left_semi")
    fresh = _changed_edges(changed_now, after)
    edges = kept.unionByName(fresh)
    comps = connected_components(edges)
    result = comps.select(F.col("id").alias("client_id"), F.col("component"), F.col("component").alias("min_id"))
    return write_result(spark, result, "clusters_refreshed")


def _edges_without(groups: TextGroups, text_pairs: DataFrame, gone: DataFrame) -> DataFrame:
    """Edges that connect the matched records outside ``gone`` as all their pairs would.

    Each text is named by its smallest record that is left.
    """
    left = groups.members.where("n_windows > 0").join(gone.toDF("id"), "id", "left_anti").select("gid", "id")
    names = materialize(left.groupBy("gid").agg(F.min("id").alias("name")))
    stars = left.join(names, "gid").where("id != name").select(F.col("id").alias("src"), F.col("name").alias("dst"))
    across = text_pairs.join(names.toDF("gid_a", "src"), "gid_a").join(names.toDF("gid_b", "dst"), "gid_b")
    return across.select("src", "dst").unionByName(stars)


def _changed_edges(changed: DataFrame, current: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` that link changed records to all current ones they match.

    An edge for each pair of texts, and a star from each text to its records.
    """
    side = searched_side(current, "client_id", match_text(TEXT_FIELDS), THRESHOLD)
    groups, found = match_texts(changed, "client_id", match_text(TEXT_FIELDS), side, THRESHOLD)
    found = materialize(found)
    across = found.select(F.col("gid_a").alias("src"), F.col("gid_b").alias("dst"))

    def star(members: DataFrame, matched: str) -> DataFrame:
        held = found.select(F.col(matched).alias("gid")).distinct()
        return members.where("id != gid").join(held, "gid", "left_semi").select(F.col("id").alias("src"), F.col("gid").alias("dst"))

    return across.unionByName(star(groups.members, "gid_a")).unionByName(star(side.groups.members, "gid_b"))


def representative_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Clients whose cluster representative differs before and after the
    change feed is merged: moved, inserted or deleted."""
    before = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS])
    after = merge_changes(before, read_table(spark, folder, "contact_changes")).select("client_id", *CONTACT_FIELDS)
    old = _representatives(before).withColumnRenamed("representative", "old_representative")
    new = _representatives(after).withColumnRenamed("representative", "new_representative")
    both = old.join(new, "client_id", "full_outer")
    kind = (
        F.when(F.col("new_representative").isNull(), "deleted")
        .when(F.col("old_representative").isNull(), "inserted")
        .otherwise("moved")
    )
    return both.where(~F.col("old_representative").eqNullSafe(F.col("new_representative"))).select(
        "client_id", "old_representative", "new_representative", kind.alias("kind")
    )


def deleted_clients(changes: DataFrame) -> DataFrame:
    """client_ids whose deciding event is a delete."""
    return latest_events(changes).where(F.col("op") == "D").select("client_id")


def deleted_client_purge(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplication run's pair table rewritten without pairs that touch a
    client deleted in the change feed, in both directions. A run that has no
    pair table yet gets one first."""
    records = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS])
    store = StageStore(spark, run_root(spark, "dedup_run"))
    pairs = store.stage("pairs", lambda: expand_self_pairs(*stored_matches(store, records), symmetric=False))
    gone = deleted_clients(read_table(spark, folder, "contact_changes"))
    purged = pairs.join(gone.withColumnRenamed("client_id", "id_a"), "id_a", "left_anti").join(
        gone.withColumnRenamed("client_id", "id_b"), "id_b", "left_anti"
    )
    return mirror(store.write("pairs", purged.select("id_a", "id_b", "text_distance")))


# ---------------------------------------------------------------- sign-ups


def signup_feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sign-up rows; unparseable payloads go to a quarantine table."""
    feed = one_per_key(read_table(spark, folder, "signup_feed"), ["event_id", "received_at", "payload"])
    typed, quarantine = parse_signups(feed)
    root = output_root(spark)
    write_result(spark, quarantine, "signup_quarantine", root)
    return write_result(spark, typed, "signups", root)


def signup_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys seen in sign-up payloads against the expected ones."""
    feed = one_per_key(read_table(spark, folder, "signup_feed"), ["event_id", "received_at", "payload"])
    keys = payload_keys(feed)
    expected = F.col("key").isin(*EXPECTED_KEYS)
    wrong = (
        F.when(F.col("key") == "consent", F.col("value_type") != "BOOLEAN")
        .when(expected, F.col("value_type") != "STRING")
        .otherwise(F.lit(False))
    )
    seen = keys.groupBy("key").agg(
        F.count_distinct("event_id").cast("bigint").alias("messages"),
        F.count_distinct(F.when(wrong, F.col("event_id"))).cast("bigint").alias("wrong_type"),
    )
    listed = spark.createDataFrame([(k,) for k in EXPECTED_KEYS], "key string")
    return (
        seen.join(listed, "key", "full_outer")
        .select(
            "key",
            F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
            F.col("key").isin(*EXPECTED_KEYS).alias("expected"),
            F.coalesce("wrong_type", F.lit(0)).cast("bigint").alias("wrong_type"),
        )
    )

