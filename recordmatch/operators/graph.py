"""Connected components of an undirected edge table.

Alternates the *large-star* and *small-star* steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is one
``groupBy(min)`` and one equi-join, so every round is a handful of shuffles
whatever the graph's diameter, and the number of rounds grows with
``log(n)`` rather than with the longest path (plain label propagation would
need 999 rounds for a path of 1,000 nodes).

Edges are kept as ``(u, v)`` with ``u > v``. The loop ends when the edges form
stars around their smallest vertex: no edge points at a vertex that itself
has a smaller neighbour, and no vertex points at two. The lineage is cut
every round with ``checkpoint()`` into the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it if needed.

    Taken from ``spark.checkpoint.dir``. Only a local session may do without:
    it uses a folder inside ``spark.sql.warehouse.dir``. On a cluster a missing
    setting raises, as no other folder is known to be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _oriented(edges: DataFrame, src: str, dst: str) -> DataFrame:
    u, v = F.col(src).cast("bigint"), F.col(dst).cast("bigint")
    return (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (u != v))
        .select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # m(x): the smallest of x and its neighbours (only smaller ones matter).
    low = e.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "x")
    # Every neighbour u > x of x is re-linked to m(x).
    return (
        e.join(low, e["v"] == low["x"], "left")
        .select("u", F.coalesce("m", "v").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    # For x with smaller neighbours, link x and each of them to the least one.
    low = e.groupBy("u").agg(F.min("v").alias("m"))
    joined = e.join(low, "u")
    to_min = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return to_min.unionByName(own).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when no vertex points at two others and no pointed-at vertex
    points anywhere: one aggregation over both ends of every edge."""
    ends = e.select(F.col("u").alias("x"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        e.select(F.col("v").alias("x"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    per_vertex = ends.groupBy("x").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    bad = per_vertex.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("into") > 0)))
    return bad.limit(1).count() == 0


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", *, max_rounds: int = 100
) -> DataFrame:
    """Label each vertex that occurs in an edge with its component's smallest id.

    Returns ``(id, component)``. Repeated, reversed and self edges change
    nothing; NULL ends are ignored. Raises if ``max_rounds`` pass without
    convergence.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = _oriented(edges, src, dst).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        if not _is_star_forest(e):
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    members = e.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = e.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)
