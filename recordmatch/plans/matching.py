"""Near-duplicate pair and cluster jobs over the stored tables.

Each public function takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns a DataFrame. The matching settings are the
project's defaults: the named fields joined with no separator, cleaned to
``[a-z0-9_]``, character bigrams (5-grams for long documents), and a Jaccard
distance strictly below 0.1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmatch.functions.text import match_text
from recordmatch.operators.graph import connected_components
from recordmatch.operators.linking import linking_pairs
from recordmatch.operators.lsh import BandSpec, band_spec_for
from recordmatch.operators.similarity import (
    TextGroups,
    expand_self_pairs,
    group_edges,
    nearest_records,
    nearest_texts,
    self_match,
    text_groups,
)
from recordmatch.operators.survivors import survivor_groups
from recordmatch.sources.store import write_result
from recordmatch.sources.tables import CONTACT_FIELDS, read_table, unique_contacts

THRESHOLD = 0.1


def clusters_from_groups(groups: TextGroups, rep_pairs: DataFrame) -> DataFrame:
    """``(id, min_id)`` for every record in at least one matching pair."""
    comps = connected_components(group_edges(groups, rep_pairs))
    return comps.select("id", F.col("component").alias("min_id"))


def clusters_of(
    records: DataFrame, id_col: str, cols: list[str], threshold: float = THRESHOLD, n: int = 2, spec: BandSpec | None = None
) -> DataFrame:
    """``(id, min_id)`` for every matched record, from no more matches than the clusters need."""
    groups = text_groups(records, id_col, match_text(cols), n)
    return clusters_from_groups(groups, linking_pairs(groups, threshold, spec))


def with_cluster_size(clusters: DataFrame, key: str = "min_id") -> DataFrame:
    """Add ``size``; aggregate-then-join so one huge cluster is pre-combined
    map-side instead of landing whole in one window task."""
    sizes = clusters.groupBy(key).agg(F.count(F.lit(1)).alias("size"))
    return clusters.join(sizes, key)


def cluster_summary(clusters: DataFrame) -> DataFrame:
    """One row: number of clusters, clustered records and the largest size."""
    sizes = clusters.groupBy("min_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.agg(
        F.count(F.lit(1)).cast("bigint").alias("clusters"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("members"),
        F.coalesce(F.max("size"), F.lit(0)).cast("bigint").alias("largest"),
    )


# ---------------------------------------------------------------- contacts


def contact_matches(spark: SparkSession, folder: str, threshold: float = THRESHOLD, mode: str = "word"):
    """Text groups and group-level pairs of the contact table."""
    records = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS])
    return self_match(records, "client_id", list(CONTACT_FIELDS), threshold, mode=mode)


def contact_pairs(spark: SparkSession, folder: str, *, symmetric: bool = True, mode: str = "word") -> DataFrame:
    """Record pairs of the contact table, without writing them."""
    groups, rep_pairs = contact_matches(spark, folder, mode=mode)
    return expand_self_pairs(groups, rep_pairs, symmetric)


def contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """``(client_id, min_id)`` for every matched contact."""
    records = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS])
    return clusters_of(records, "client_id", list(CONTACT_FIELDS)).withColumnRenamed("id", "client_id")


def duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered pair of distinct contacts whose four-field match text is a
    near duplicate, written as the pair table."""
    pairs = contact_pairs(spark, folder, symmetric=True)
    return write_result(spark, pairs.select("id_a", "id_b", "text_distance"), "duplicate_pairs")


def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the match graph, labelled by smallest client_id,
    written as the cluster table."""
    clusters = contact_clusters(spark, folder).select(
        F.col("client_id"), F.col("min_id").alias("component"), F.col("min_id")
    )
    return write_result(spark, clusters, "duplicate_clusters")


def cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of duplicate clusters, clustered contacts, and the largest cluster."""
    return cluster_summary(contact_clusters(spark, folder))


def compat_mode_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs under the legacy cleanup that only deletes 's' and 'W', keeping
    spaces and punctuation; for parity with results of older pipelines."""
    return contact_pairs(spark, folder, symmetric=True, mode="compat").select("id_a", "id_b", "text_distance")


# Banding for nearest neighbours: distances below 0.5 must be exact for
# 99% of records, so a pair at similarity 0.5 is missed at most 0.5% of the
# time; six rows per band keep unrelated pairs (similarity 0.1-0.3) rare.
NEAREST_SPEC = band_spec_for(0.5, miss_rate=0.005, rows=6)


def nearest_neighbor(spark: SparkSession, folder: str) -> DataFrame:
    """Each contact's most similar other contact and their exact distance.

    Exact for every record whose nearest distance is below 0.5 except with
    the small miss probability of the banding; records sharing no shingle
    with any other are absent. The search must score all pairs down to
    similarity 0.5, so its candidate volume grows faster than the table.
    """
    records = unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS])
    groups = text_groups(records, "client_id", match_text(list(CONTACT_FIELDS)))
    found = nearest_records(groups, nearest_texts(groups, NEAREST_SPEC))
    return found.select(F.col("id").alias("client_id"), "neighbor_id", "distance")


# ---------------------------------------------------------------- catalogue


PART_FIELDS = ["p_name", "p_brand", "p_type"]
CUSTOMER_FIELDS = ["c_name", "c_mktsegment"]
MATCHED_TABLES = {
    "part": {"id_col": "p_partkey", "cols": PART_FIELDS},
    "customer": {"id_col": "c_custkey", "cols": CUSTOMER_FIELDS},
    "documents": {"id_col": "doc_id", "cols": ["text"], "n": 5},
}


def table_matches(spark: SparkSession, folder: str, table: str) -> tuple[TextGroups, DataFrame]:
    """Text groups and matching text pairs of ``part``, ``customer`` or ``documents``."""
    settings = MATCHED_TABLES[table]
    records = read_table(spark, folder, table).dropDuplicates([settings["id_col"]])
    return self_match(records, threshold=THRESHOLD, **settings)


def table_clusters(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """``(id, min_id)`` for every matched record of one of these tables."""
    settings = MATCHED_TABLES[table]
    return clusters_of(read_table(spark, folder, table).dropDuplicates([settings["id_col"]]), **settings)


def part_catalog_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate parts by name, brand and type; one row per unordered pair."""
    groups, rep_pairs = table_matches(spark, folder, "part")
    return expand_self_pairs(groups, rep_pairs, symmetric=False)


def part_catalog_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate parts with their representative (smallest) key."""
    clusters = with_cluster_size(table_clusters(spark, folder, "part"))
    return clusters.select(F.col("id").alias("p_partkey"), "min_id", F.col("size").cast("bigint"))


def customer_name_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate customers by name and segment: their group, its size and
    each customer's distance to its closest direct match."""
    groups, rep_pairs = table_matches(spark, folder, "customer")
    clusters = with_cluster_size(clusters_from_groups(groups, rep_pairs))
    ends = rep_pairs.select(F.explode(F.array("gid_a", "gid_b")).alias("gid"), "text_distance")
    closest = ends.groupBy("gid").agg(F.min("text_distance").alias("other_text"))
    # A record that shares its text with another is at distance 0 from it.
    distance = F.when(F.col("group_size") > 1, 0.0).otherwise(F.col("other_text")).alias("nearest")
    nearest = groups.members.join(closest, "gid", "left").select("id", distance)
    return clusters.join(nearest, "id").select(
        F.col("id").alias("c_custkey"), "min_id", F.col("size").cast("bigint"), "nearest"
    )


def unchained_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers grouped around survivors that each of them matches directly, without chains."""
    found = survivor_groups(*table_matches(spark, folder, "customer"))
    return found.select(F.col("id").alias("c_custkey"), "survivor", "distance")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents over five-character shingles; unordered pairs."""
    groups, rep_pairs = table_matches(spark, folder, "documents")
    return expand_self_pairs(groups, rep_pairs, symmetric=False)


def document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents; ``keep`` marks the one to retain."""
    clusters = with_cluster_size(table_clusters(spark, folder, "documents"))
    return clusters.select(
        F.col("id").alias("doc_id"),
        "min_id",
        F.col("size").cast("bigint"),
        (F.col("id") == F.col("min_id")).alias("keep"),
    )
