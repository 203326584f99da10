"""End-to-end deduplication runs and arrival-ordered duplicate metrics."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmatch.functions.contact import utc_day
from recordmatch.operators.similarity import TextGroups, expand_self_pairs, group_edges, materialize, self_match
from recordmatch.operators.graph import connected_components
from recordmatch.plans.matching import THRESHOLD
from recordmatch.sources.runs import StageStore
from recordmatch.sources.store import run_root
from recordmatch.sources.tables import CONTACT_FIELDS, unique_contacts


def stored_matches(store: StageStore, records: DataFrame) -> tuple[TextGroups, DataFrame]:
    """The text groups and matching text pairs of ``records``, as stages of a run.

    The search runs only if one of the two is missing.
    """
    search = cache(lambda: self_match(records, "client_id", list(CONTACT_FIELDS), THRESHOLD))
    members = store.stage("members", lambda: search()[0].members)
    text_pairs = store.stage("text_pairs", lambda: search()[1])
    texts = members.select("gid").distinct()
    return TextGroups(members=members, reps=texts, texts=texts), text_pairs


def run_dedup(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Contacts to pair, cluster and cluster-map tables under ``root``.

    Every stage is stored as a complete-or-absent attempt (see
    :class:`~recordmatch.sources.runs.StageStore`), the search included, so
    calling this again with the same ``root`` after a stop resumes at the
    first stage that did not finish and gives the same tables as one
    uninterrupted run. Returns the cluster map ``(client_id, representative,
    cluster_size)`` for every distinct client_id.
    """
    store = StageStore(spark, root)
    records = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS])
    groups, text_pairs = stored_matches(store, records)
    store.stage("pairs", lambda: expand_self_pairs(groups, text_pairs, symmetric=False))

    def clusters() -> DataFrame:
        # Star edges within identical texts keep a large group linear; the
        # components equal those of the written pair table.
        comps = connected_components(group_edges(groups, text_pairs))
        return comps.select(F.col("id").alias("client_id"), F.col("component"), F.col("component").alias("min_id"))

    cluster_table = store.stage("clusters", clusters)

    def cluster_map() -> DataFrame:
        sizes = cluster_table.groupBy("min_id").agg(F.count(F.lit(1)).alias("size"))
        labelled = cluster_table.join(sizes, "min_id")
        return records.select("client_id").join(labelled, "client_id", "left").select(
            "client_id",
            F.coalesce("min_id", "client_id").alias("representative"),
            F.coalesce("size", F.lit(1)).cast("bigint").alias("cluster_size"),
        )

    return store.stage("cluster_map", cluster_map)


def dedup_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole deduplication; goes on where a run of the same id stopped, see :func:`run_dedup`."""
    return run_dedup(spark, folder, run_root(spark, "dedup_run"))


def new_duplicates_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC arrival day: records that arrived, and those matching a record
    that arrived earlier (by ``received_at``, ties by client_id)."""
    records = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS, "received_at"])
    groups, rep_pairs = self_match(records, "client_id", list(CONTACT_FIELDS), THRESHOLD)
    arrival = records.select(F.col("client_id").alias("id"), "received_at")
    when = F.struct("received_at", "id")
    members = groups.members.where("n_windows > 0").join(arrival, "id").select("gid", "id", when.alias("arrived"))
    # A record matches an earlier one if the first arrival among its own and the near texts precedes it.
    first = materialize(members.groupBy("gid").agg(F.min("arrived").alias("first")))
    near = rep_pairs.select("gid_a", "gid_b").unionByName(rep_pairs.select(F.col("gid_b").alias("gid_a"), F.col("gid_a").alias("gid_b")))
    around = near.join(first.toDF("gid_b", "first"), "gid_b").select(F.col("gid_a").alias("gid"), "first")
    earliest = around.unionByName(first).groupBy("gid").agg(F.min("first").alias("first"))
    late = members.join(earliest, "gid").where("first < arrived").select("id", F.lit(1).alias("dup"))
    flagged = arrival.join(late, "id", "left")
    return flagged.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("arrivals"), F.count("dup").cast("bigint").alias("new_duplicates")
    )

