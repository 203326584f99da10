"""Groups around survivors: every member matches its group's survivor directly.

Clusters by transitive closure can chain records that don't resemble each
other. Here records are taken in the order of their ids: one that matches no
earlier survivor survives itself, any other joins one it matches. That is the
lexicographically first maximal independent set of the match graph, found in
rounds: whoever has no undecided smaller neighbour left survives, and its
neighbours are decided with it (Blelloch, Fineman and Shun, "Greedy Sequential
Maximal Independent Set and Matching are Parallel on Average", SPAA 2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordmatch.operators.similarity import TextGroups, materialize


def first_survivors(edges: DataFrame, *, max_rounds: int = 1000) -> DataFrame:
    """``id`` of each survivor among the vertices of ``(low, high)`` edges, ``low < high``.

    Raises if ``max_rounds`` pass before all vertices are decided.
    """
    edges = materialize(edges.select("low", "high").distinct())
    open_ids = materialize(edges.select(F.explode(F.array("low", "high")).alias("id")).distinct())
    found = open_ids.limit(0)
    for _ in range(max_rounds):
        if open_ids.isEmpty():
            return found
        free = materialize(open_ids.join(edges.select(F.col("high").alias("id")), "id", "left_anti"))
        found = found.unionByName(free)
        joined = edges.join(free.select(F.col("id").alias("low")), "low", "left_semi").select(F.col("high").alias("id"))
        decided = materialize(free.unionByName(joined).distinct())
        open_ids = materialize(open_ids.join(decided, "id", "left_anti"))
        for end in ("low", "high"):
            edges = edges.join(decided.select(F.col("id").alias(end)), end, "left_anti")
        edges = materialize(edges)
    raise RuntimeError(f"survivors were not decided in {max_rounds} rounds")


def survivor_groups(groups: TextGroups, text_pairs: DataFrame) -> DataFrame:
    """``(id, survivor, distance)`` of every record with a match.

    ``text_pairs`` are the matches ``(gid_a < gid_b, text_distance)`` between
    texts. A record joins the closest survivor before it, ties to the smallest
    id. Of the records with one text only the first can survive.
    """
    found = first_survivors(text_pairs.select(F.col("gid_a").alias("low"), F.col("gid_b").alias("high")))
    own = F.struct(F.lit(0.0).alias("distance"), F.col("gid").alias("survivor"))
    matched = text_pairs.select(F.explode(F.array("gid_a", "gid_b")).alias("gid")).distinct().withColumn("matched", F.lit(True))
    members = groups.members.where("n_windows > 0").join(matched, "gid", "left").where("matched OR group_size > 1")
    both = text_pairs.select("gid_a", "gid_b", "text_distance").unionByName(
        text_pairs.select(F.col("gid_b").alias("gid_a"), F.col("gid_a").alias("gid_b"), "text_distance")
    )
    near = both.join(found.select(F.col("id").alias("gid_b")), "gid_b", "left_semi").select(
        F.col("gid_a").alias("gid"), F.struct(F.col("text_distance").alias("distance"), F.col("gid_b").alias("survivor")).alias("s")
    )
    # A text that matches no survivor is one itself, whether or not it matches other texts.
    surviving = members.join(near.select("gid").distinct(), "gid", "left_anti").select("id", own.alias("s"))
    joining = members.join(near, "gid").where("s.survivor < id").select("id", "s")
    return surviving.unionByName(joining).groupBy("id").agg(F.min("s").alias("s")).select("id", "s.survivor", "s.distance")
