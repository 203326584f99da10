"""Reports over the contact match results: pair review, graph views, cluster
statistics and the de-duplicated table.

All of them start from the same two products, computed as in
:mod:`recordmatch.plans.matching`: the exact match pairs and the clusters
(connected components) of the contact table. Cluster sizes and pair counts
are aggregated, never expanded into all member pairs, except where a report
is defined over member pairs (``cluster_spread``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmatch.functions.text import match_text, shingles
from recordmatch.operators.blocks import join_by_blocks
from recordmatch.operators.graph import connected_components
from recordmatch.operators.pair_counts import count_pairs, count_pairs_by
from recordmatch.operators.similarity import expand_self_pairs, group_edges, jaccard_distance, materialize, mirror
from recordmatch.plans.matching import (
    clusters_from_groups,
    contact_clusters,
    contact_matches,
    with_cluster_size,
)
from recordmatch.sources.store import output_root, write_result
from recordmatch.sources.tables import CONTACT_FIELDS, unique_contacts


def _unordered_pairs(spark: SparkSession, folder: str) -> DataFrame:
    groups, rep_pairs = contact_matches(spark, folder)
    return expand_self_pairs(groups, rep_pairs, symmetric=False)


def _clusters_with_size(spark: SparkSession, folder: str) -> DataFrame:
    return with_cluster_size(contact_clusters(spark, folder))


def pair_details(spark: SparkSession, folder: str) -> DataFrame:
    """Each unordered matching pair with both records' four fields as stored."""
    return _with_records(spark, folder, _unordered_pairs(spark, folder))


# Pairs at this distance or more are near enough to the threshold to be reviewed.
REVIEW_FROM = 0.08


def pair_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Matching pairs just under the threshold with both records, for a person
    to judge before they are merged."""
    groups, rep_pairs = contact_matches(spark, folder)
    close = expand_self_pairs(groups, rep_pairs.where(F.col("text_distance") >= REVIEW_FROM), symmetric=False)
    queue = _with_records(spark, folder, close.where(F.col("text_distance") >= REVIEW_FROM))
    return write_result(spark, queue, "pair_review_queue")


def _with_records(spark: SparkSession, folder: str, pairs: DataFrame) -> DataFrame:
    recs = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS])

    def side(s: str) -> DataFrame:
        return recs.select(
            F.col("client_id").alias(f"id_{s}"),
            F.col("client_name").alias(f"name_{s}"),
            F.col("address").alias(f"address_{s}"),
            F.col("email").alias(f"email_{s}"),
            F.col("phone_number").alias(f"phone_{s}"),
        )
    return (
        pairs.join(side("a"), "id_a")
        .join(side("b"), "id_b")
        .select(
            "id_a", "id_b", "text_distance",
            "name_a", "address_a", "email_a", "phone_a",
            "name_b", "address_b", "email_b", "phone_b",
        )
    )


def pair_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` ordered matching pairs by ``(id_a, id_b)``: a repeatable
    preview. Only the ``n`` smallest matched records can begin such a pair, so
    only their partners are listed."""
    groups, rep_pairs = contact_matches(spark, folder)
    members = groups.members.where("n_windows > 0").select("id", "gid", "group_size")
    near = mirror(rep_pairs.select(F.col("gid_a").alias("id_a"), F.col("gid_b").alias("id_b"), "text_distance"))
    repeated = members.where("group_size > 1 AND id = gid")
    texts = near.select(F.col("id_a").alias("gid"), F.col("id_b").alias("other"), "text_distance").unionByName(
        repeated.select("gid", F.col("gid").alias("other"), F.lit(0.0).alias("text_distance"))
    )
    first = members.join(texts.select("gid").distinct(), "gid").orderBy("id").limit(n).select("gid", F.col("id").alias("id_a"))
    partners = members.select(F.col("gid").alias("other"), F.col("id").alias("id_b"))
    # ``first`` holds at most n rows, so it is safe to broadcast.
    pairs = texts.join(F.broadcast(first), "gid").join(partners, "other").where("id_a != id_b")
    return pairs.select("id_a", "id_b", "text_distance").orderBy("id_a", "id_b").limit(n)


def unordered_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One undirected edge per matching pair (``src < dst``) with the degree of
    each end, the graph the clustering runs on."""
    edges = _unordered_pairs(spark, folder).select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    ends = edges.select(F.explode(F.array("src", "dst")).alias("v"))
    degree = ends.groupBy("v").agg(F.count(F.lit(1)).alias("degree"))
    return (
        edges.join(degree.select(F.col("v").alias("src"), F.col("degree").alias("degree_src")), "src")
        .join(degree.select(F.col("v").alias("dst"), F.col("degree").alias("degree_dst")), "dst")
        .select("src", "dst", "degree_src", "degree_dst")
    )


def connected_components_of_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Component labels (smallest vertex id) of the match edges. Records with
    one text are linked as a star, which connects what all their pairs would."""
    return connected_components(group_edges(*contact_matches(spark, folder)))


def deduplicated_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The contact table with each cluster reduced to its smallest client_id.

    Writes the client_id-to-representative map and the de-duplicated table.
    """
    root = output_root(spark)
    recs = unique_contacts(
        spark, folder, ["client_id", *CONTACT_FIELDS, "source", "created_at"]
    )
    clusters = _clusters_with_size(spark, folder)
    labelled = recs.join(clusters, "client_id", "left")
    rep_map = labelled.select(
        "client_id",
        F.coalesce("min_id", "client_id").alias("representative"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("cluster_size"),
    )
    write_result(spark, rep_map, "representative_map", root)
    survivors = labelled.where(F.col("min_id").isNull() | (F.col("client_id") == F.col("min_id"))).select(
        "client_id", *CONTACT_FIELDS, "source", "created_at",
        F.coalesce("size", F.lit(1)).cast("bigint").alias("cluster_size"),
    )
    return write_result(spark, survivors, "deduplicated_contacts", root)


def cluster_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of clusters of each size (2 or more) and their members."""
    sizes = _clusters_with_size(spark, folder).groupBy("min_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return sizes.groupBy("cluster_size").agg(F.count(F.lit(1)).alias("clusters")).select(
        F.col("cluster_size").cast("bigint"),
        F.col("clusters").cast("bigint"),
        (F.col("cluster_size") * F.col("clusters")).cast("bigint").alias("members"),
    )


def largest_clusters(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` largest clusters (ties: smaller min_id first) with the
    representative's name and the number of distinct true groups inside."""
    clusters = _clusters_with_size(spark, folder)
    sizes = clusters.groupBy("min_id").agg(F.count(F.lit(1)).alias("size"))
    top = sizes.orderBy(F.col("size").desc(), F.col("min_id").asc()).limit(k)
    recs = unique_contacts(spark, folder, ["client_id", "client_name", "duplicate_id"])
    # ``top`` holds at most k rows, so it is safe to broadcast.
    members = clusters.join(F.broadcast(top.select("min_id")), "min_id").join(recs, "client_id")
    truth = members.groupBy("min_id").agg(F.count_distinct("duplicate_id").alias("distinct_truth"))
    names = recs.select(F.col("client_id").alias("min_id"), "client_name")
    return (
        top.join(F.broadcast(truth), "min_id")
        .join(names, "min_id")
        .select("min_id", F.col("size").cast("bigint"), "client_name", F.col("distinct_truth").cast("bigint"))
    )


def cluster_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Largest member-pair distance and the share of directly matched member
    pairs per cluster, to expose single-linkage chains.

    Members with identical text are at distance 0, so distances are computed
    only between the distinct texts of a cluster.
    """
    groups, rep_pairs = contact_matches(spark, folder)
    clusters = clusters_from_groups(groups, rep_pairs).withColumnRenamed("id", "client_id")
    sizes = clusters.groupBy("min_id").agg(F.count(F.lit(1)).alias("size"))
    member_gid = clusters.join(groups.members.select(F.col("id").alias("client_id"), "gid"), "client_id")
    texts = member_gid.select("min_id", "gid").distinct()
    several = texts.groupBy("min_id").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    compared = materialize(texts.join(several, "min_id").join(groups.texts, "gid"))
    x = compared.select("min_id", "texts", F.col("gid").alias("gx"), shingles("text", groups.n).alias("sx"))
    y = x.withColumnsRenamed({"gx": "gy", "sx": "sy"})
    far = (
        join_by_blocks(x, y, "min_id", "texts", "gy")
        .where(F.col("gx") < F.col("gy"))
        .groupBy("min_id")
        .agg(F.max(jaccard_distance("sx", "sy")).alias("max_text"))
    )
    # Both ends of a pair lie in one cluster, named here by one of its records.
    ends = clusters.select(F.col("client_id").alias("gid_a"), "min_id")
    sizes_of = groups.members.where("id = gid").select("gid", F.col("group_size").alias("m"))
    across = rep_pairs.join(sizes_of.toDF("gid_a", "m_a"), "gid_a").join(sizes_of.toDF("gid_b", "m_b"), "gid_b")
    within = sizes_of.where("m > 1").select(F.col("gid").alias("gid_a"), F.expr("m * (m - 1) div 2").alias("pairs"))
    counted = across.select("gid_a", (F.col("m_a") * F.col("m_b")).alias("pairs")).unionByName(within)
    direct = counted.join(ends, "gid_a").groupBy("min_id").agg(F.sum("pairs").alias("direct_pairs"))
    return (
        sizes.join(far, "min_id", "left")
        .join(direct, "min_id", "left")
        .select(
            "min_id",
            F.col("size").cast("bigint"),
            F.coalesce("max_text", F.lit(0.0)).alias("max_distance"),
            F.coalesce("direct_pairs", F.lit(0)).cast("bigint").alias("direct_pairs"),
            F.expr("size * (size - 1) div 2").alias("all_pairs"),
        )
    )


def pair_distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs per hundredth of distance, and how many are true pairs."""
    groups, rep_pairs = contact_matches(spark, folder)
    truth = unique_contacts(spark, folder, ["client_id", "duplicate_id"]).toDF("id", "label")
    counted = count_pairs(groups, rep_pairs, truth)
    bucket = F.floor(F.col("text_distance") * 100).cast("int").alias("bucket")
    return counted.groupBy(bucket).agg(F.sum("pairs").alias("pairs"), F.sum("true_pairs").alias("true_pairs"))


def pairs_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs by the (ordered) channels of their two records."""
    sources = unique_contacts(spark, folder, ["client_id", "source"]).toDF("id", "source")
    counted = count_pairs_by(*contact_matches(spark, folder), sources)
    low, high = F.least("source_a", "source_b"), F.greatest("source_a", "source_b")
    return counted.groupBy(low.alias("source_a"), high.alias("source_b")).agg(F.sum("pairs").alias("pairs"))


def duplicate_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each channel's records that fall in a duplicate cluster."""
    recs = unique_contacts(spark, folder, ["client_id", "source"])
    clusters = _clusters_with_size(spark, folder).select("client_id", "min_id")
    return (
        recs.join(clusters, "client_id", "left")
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.count("min_id").cast("bigint").alias("clustered"),
        )
        .select("source", "records", "clustered", (F.col("clustered") / F.col("records")).alias("rate"))
    )


def field_agreement_profile(spark: SparkSession, folder: str) -> DataFrame:
    """For matched pairs, which of the four fields agree exactly (trimmed,
    lower-cased, both present)."""
    fields = [F.lower(F.trim(name)).alias(name) for name in CONTACT_FIELDS]
    values = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS]).select(F.col("client_id").alias("id"), *fields)
    counted = count_pairs_by(*contact_matches(spark, folder), values)
    names = {"client_name": "name", "address": "address", "email": "email", "phone_number": "phone"}
    agree = [
        F.coalesce(F.col(f"{field}_a") == F.col(f"{field}_b"), F.lit(False)).alias(f"{name}_agrees")
        for field, name in names.items()
    ]
    return counted.groupBy(*agree).agg(F.sum("pairs").alias("pairs"))


def identical_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose normalized match text is identical (two or more characters)."""
    recs = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS])
    keyed = recs.select("client_id", match_text(list(CONTACT_FIELDS)).alias("match_text"))
    return (
        keyed.where(F.length("match_text") >= 2)
        .groupBy("match_text")
        .agg(F.min("client_id").alias("min_id"), F.count(F.lit(1)).cast("bigint").alias("members"))
        .where(F.col("members") >= 2)
        .select("min_id", "members", "match_text")
    )


def approx_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap estimates of the number of clusters (HyperLogLog++, 1% relative
    standard error) and of clustered records."""
    clusters = _clusters_with_size(spark, folder)
    return clusters.agg(
        F.approx_count_distinct("min_id", rsd=0.01).cast("bigint").alias("clusters_est"),
        F.count(F.lit(1)).cast("bigint").alias("members_est"),
    )
