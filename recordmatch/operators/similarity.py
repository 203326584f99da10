"""Exact Jaccard similarity joins over character shingles.

The join has four stages, each a plain DataFrame plan:

1. **Collapse.** Records with the same match text have the same shingle set,
   so they are grouped first (``groupBy`` with map-side combine). Only one
   representative per distinct text, its *group id* (``gid``, the smallest
   record id of the group), goes through the search. A text shared by a third
   of all rows therefore costs one search entry, not a quadratic bucket.
2. **Candidates.** Search keys of every representative are equi-joined, then
   de-duplicated. Below a small distance texts of usual length get keys that
   miss no match, others MinHash band keys. Two extra join conditions drop
   pairs that can't match: the size filter ``1 - small/large < t`` (Jaccard
   similarity can never exceed ``small/large``) and a comparison of 64-bit
   sketches. Texts that share much but don't match, such as those with one
   placeholder in a field, are many more than the matches in a large table.
3. **Verification.** Each candidate is joined to both shingle sets and kept
   only if ``1 - |A∩B| / |A∪B| < t`` in double precision, exactly as stated,
   never rewritten (``i/u > 1 - t`` would round differently).
4. **Expansion.** Representative pairs are joined back to the group members,
   those of a text with very many records in blocks.
   Members of one group are pairs at distance 0, provided the text has at
   least one shingle (a record without shingles matches nothing).

Only MinHash candidates are approximate: a true pair is missed with the
probability stated by :class:`~recordmatch.operators.lsh.BandSpec`. Every
returned distance is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordmatch.functions.text import match_text, shingles
from recordmatch.operators.blocks import join_by_blocks
from recordmatch.operators.lsh import BandSpec, PartSpec, band_key_lists, search_spec_for, sketches_may_match


def jaccard_distance(a: str | Column, b: str | Column) -> Column:
    """``1 - |A∩B| / |A∪B|`` of two distinct-element arrays, in double precision."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    inter = F.size(F.array_intersect(a, b)).cast("double")
    union = F.size(a).cast("double") + F.size(b).cast("double") - inter
    return F.lit(1.0) - inter / union


def size_may_match(n_a: Column, n_b: Column, threshold: float) -> Column:
    """Necessary condition for a match between sets of these sizes.

    Written as ``1 - small/large < t`` so that it rounds the same way as the
    distance itself and can never reject a true match.
    """
    small = F.least(n_a, n_b).cast("double")
    large = F.greatest(n_a, n_b).cast("double")
    return (F.lit(1.0) - small / large) < F.lit(threshold)


@dataclass
class TextGroups:
    """Records grouped by identical match text.

    ``members``: ``(id, gid, group_size, n_windows)`` for every record.
    ``texts``: ``(gid, text)`` for every distinct text with at least one
    shingle; ``reps``: the same texts as ``(gid, n_shingles, shingles)``.
    ``n`` is the shingle length.
    """

    members: DataFrame
    reps: DataFrame
    texts: DataFrame
    n: int = 2


def spread(df: DataFrame) -> DataFrame:
    """Give a written table at least one partition per core before CPU-heavy
    work. Adaptive execution packs small-in-bytes tables into few
    partitions; on a large input this is a no-op."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint directory and read it back.

    Used for tables that several later stages read: it cuts the lineage, so
    a lost executor re-reads the written table instead of recomputing the
    plan, and it keeps stages that contain Python from running twice.
    """
    from recordmatch.operators.graph import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def text_groups(records: DataFrame, id_col: str, text: Column, n: int = 2) -> TextGroups:
    """Group ``records`` by match text; shingle each distinct text once.

    The text is computed once per record and written; identical texts are
    combined map-side before the shuffle, and the group id travels back to
    the members through a join on the text.
    """
    # Written once: both the grouping and the join back read it, and
    # recomputing it would repeat the input's de-duplication shuffle.
    keyed = materialize(records.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text")))
    windows = F.greatest(F.length("text") - (n - 1), F.lit(0))
    groups = materialize(
        keyed.groupBy("text").agg(F.min("id").alias("gid"), F.count(F.lit(1)).alias("group_size"))
    )
    members = materialize(
        keyed.join(groups, "text").select("id", "gid", "group_size", windows.alias("n_windows"))
    )
    texts = spread(groups.where(windows > 0).select("gid", "text"))
    return TextGroups(members=members, reps=shingled(texts, n), texts=texts, n=n)


def shingled(texts: DataFrame, n: int) -> DataFrame:
    """``(gid, n_shingles, shingles)`` of ``(gid, text)`` rows."""
    return texts.select("gid", shingles("text", n).alias("shingles")).select(
        "gid", F.size("shingles").alias("n_shingles"), "shingles"
    )


def written_band_keys(reps: DataFrame, spec: BandSpec | PartSpec, seed: int) -> DataFrame:
    """Band keys ``(gid, n_shingles, sketch, band, band_key)`` of ``reps``.

    Written once, as one row per text, which takes a fraction of the space of a row per key.
    ``band`` numbers a text's keys. No two bands make the same key, so joins don't need it.
    """
    lists = materialize(band_key_lists(reps, "gid", "shingles", spec, seed, carry=("n_shingles",)))
    return lists.select("gid", "n_shingles", "sketch", F.posexplode("keys").alias("band", "band_key"))


def may_match(threshold: float, sketched: bool = True) -> Column:
    """Whether the texts of band keys ``a`` and ``b`` can be closer than ``threshold``, by their sizes and sketches."""
    sizes = F.col("a.n_shingles"), F.col("b.n_shingles")
    fits = size_may_match(*sizes, threshold)
    return fits & sketches_may_match(F.col("a.sketch"), F.col("b.sketch"), *sizes, threshold) if sketched else fits


def join_keys(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Join band keys as ``a`` and ``b``.

    Spark takes them for as small as the stored table, though each text has many
    keys. The hint keeps it from sending them all through the driver.
    """
    return left.alias("a").join(right.alias("b").hint("merge"), condition)


def candidate_pairs(
    reps: DataFrame, threshold: float, spec: BandSpec | None = None, seed: int = 1, *, sketched: bool = False
) -> DataFrame:
    """Unordered candidate pairs ``(gid_a < gid_b)`` that share a band key.

    The banding layout is ``spec``, by default the threshold's own. Whether two
    texts become a candidate depends on them alone, not on the rest of the table.
    With ``sketched``, pairs whose sketches rule out a match are left out.
    """
    keys = written_band_keys(reps, spec or search_spec_for(threshold), seed)
    cond = (
        (F.col("a.band_key") == F.col("b.band_key"))
        & (F.col("a.gid") < F.col("b.gid"))
        & may_match(threshold, sketched)
    )
    return join_keys(keys, keys, cond).select(F.col("a.gid").alias("gid_a"), F.col("b.gid").alias("gid_b")).distinct()


def cross_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: float, spec: BandSpec | None = None, seed: int = 1,
    right_keys: DataFrame | None = None,
) -> DataFrame:
    """Candidate pairs ``(gid_a from left, gid_b from right)`` that share a band key and may match by their sketches.

    ``right_keys`` are the right side's band keys, if already written.
    """
    spec = spec or search_spec_for(threshold)
    ka = written_band_keys(left, spec, seed)
    kb = right_keys if right_keys is not None else written_band_keys(right, spec, seed)
    cond = (
        (F.col("a.band_key") == F.col("b.band_key"))
        & may_match(threshold)
    )
    return join_keys(ka, kb, cond).select(F.col("a.gid").alias("gid_a"), F.col("b.gid").alias("gid_b")).distinct()


def verify_pairs(cands: DataFrame, left: DataFrame, right: DataFrame, threshold: float, n: int = 2) -> DataFrame:
    """Keep candidates whose exact distance is below ``threshold``.

    ``left`` and ``right`` are ``(gid, text)`` tables. They are larger than the
    compressed table that Spark judges them by, so the hints keep them from being
    sent to every executor. Spark splits a text with very many candidates. The
    joined rows are then dealt out evenly, as scoring them costs far more than
    their bytes suggest.
    """
    la = left.select(F.col("gid").alias("gid_a"), F.col("text").alias("t_a")).hint("merge")
    rb = right.select(F.col("gid").alias("gid_b"), F.col("text").alias("t_b")).hint("merge")
    # The lambda keeps Spark from building each set again for every use of it in the formula.
    sets = F.array(F.struct(shingles("t_a", n).alias("a"), shingles("t_b", n).alias("b")))
    distance = F.get(F.transform(sets, lambda s: jaccard_distance(s["a"], s["b"])), F.lit(0))
    scored = spread_rows(cands.join(la, "gid_a").join(rb, "gid_b")).select(
        "gid_a", "gid_b", distance.alias("text_distance")
    )
    return scored.where(F.col("text_distance") < F.lit(threshold))


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal ``df`` out evenly over the session's shuffle partitions, one per core at least."""
    spark = df.sparkSession
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def group_pairs(groups: TextGroups, threshold: float, spec: BandSpec | None = None, seed: int = 1) -> DataFrame:
    """Matching pairs between distinct texts: ``(gid_a < gid_b, text_distance)``.

    Written once: clustering and pair expansion both read it.
    """
    cands = candidate_pairs(groups.reps, threshold, spec, seed, sketched=True)
    return materialize(verify_pairs(cands, groups.texts, groups.texts, threshold, groups.n))


def expand_self_pairs(
    groups: TextGroups, rep_pairs: DataFrame, symmetric: bool = True, same: Column | None = None
) -> DataFrame:
    """Turn group-level pairs into record pairs ``(id_a, id_b, text_distance)``.

    Records with one text get ``same`` as their distance, by default 0.
    """
    same = F.lit(0.0) if same is None else same
    members = groups.members.select("gid", "id", "group_size", "n_windows")
    sizes = members.where(F.col("id") == F.col("gid")).groupBy("gid").agg(F.max("group_size").alias("size"))
    sized = rep_pairs.join(sizes.toDF("gid_a", "size_a"), "gid_a").join(sizes.toDF("gid_b", "size_b"), "gid_b")
    # The text with fewer records is listed first, so that few rows travel to the other's blocks.
    a, b = (F.struct(F.col(f"size_{end}").alias("size"), F.col(f"gid_{end}").alias("gid")) for end in "ab")
    ends = sized.select(F.least(a, b).alias("few"), F.greatest(a, b).alias("many"), "text_distance")
    few = members.select(F.col("gid").alias("few_gid"), F.col("id").alias("x"))
    cross = ends.select(
        F.col("few.gid").alias("few_gid"), F.col("many.gid").alias("gid"), F.col("many.size").alias("group_size"), "text_distance"
    ).join(few, "few_gid").drop("few_gid")
    multi = members.where((F.col("group_size") > 1) & (F.col("n_windows") > 0))
    others = members.select("gid", "group_size", F.col("id").alias("y"))
    within = multi.select("gid", "group_size", same.alias("text_distance"), F.col("id").alias("x"))
    # Records with one text meet twice, and are kept in the order of their ids.
    firsts = cross.withColumn("ordered", F.lit(False)).unionByName(within.withColumn("ordered", F.lit(True)))
    met = join_by_blocks(firsts, others, "gid", "group_size", "y").where(~F.col("ordered") | (F.col("x") < F.col("y")))
    pairs = met.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "text_distance")
    return mirror(pairs) if symmetric else pairs


def mirror(pairs: DataFrame) -> DataFrame:
    """Both directions of unordered pairs ``(id_a, id_b, text_distance)``,
    generated in one pass rather than by a union that would run the plan twice."""
    both = F.explode(
        F.array(
            F.struct(F.col("id_a").alias("a"), F.col("id_b").alias("b")),
            F.struct(F.col("id_b").alias("a"), F.col("id_a").alias("b")),
        )
    )
    return pairs.select(both.alias("p"), "text_distance").select(
        F.col("p.a").alias("id_a"), F.col("p.b").alias("id_b"), "text_distance"
    )


def group_edges(groups: TextGroups, rep_pairs: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` whose connected components equal those of the
    record-level match graph: one edge per matching pair of distinct texts,
    plus a star linking each member of a repeated text to its group id.
    The star keeps a large group linear in size instead of quadratic.
    """
    star = groups.members.where(
        (F.col("group_size") > 1) & (F.col("n_windows") > 0) & (F.col("id") != F.col("gid"))
    ).select(F.col("id").alias("src"), F.col("gid").alias("dst"))
    return rep_pairs.select(F.col("gid_a").alias("src"), F.col("gid_b").alias("dst")).unionByName(star)


def unique_records(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id; rows repeated under one id are copies, any one is kept."""
    return df.dropDuplicates([id_col])


def self_match(
    df: DataFrame,
    id_col: str,
    cols: Sequence[str],
    threshold: float = 0.1,
    *,
    n: int = 2,
    mode: str = "word",
    spec: BandSpec | None = None,
    seed: int = 1,
) -> tuple[TextGroups, DataFrame]:
    """Group texts and find matching pairs between distinct texts."""
    groups = text_groups(df, id_col, match_text(cols, mode), n)
    return groups, group_pairs(groups, threshold, spec, seed)


def duplicate_pairs(
    df: DataFrame,
    id_col: str,
    cols: Sequence[str],
    threshold: float = 0.1,
    *,
    n: int = 2,
    mode: str = "word",
    spec: BandSpec | None = None,
    seed: int = 1,
    symmetric: bool = True,
) -> DataFrame:
    """Near-duplicate record pairs ``(id_a, id_b, text_distance)``.

    ``df`` must hold one row per id. With ``symmetric`` both ``(a, b)`` and
    ``(b, a)`` are returned; otherwise ``id_a < id_b``.
    """
    groups, rep_pairs = self_match(df, id_col, cols, threshold, n=n, mode=mode, spec=spec, seed=seed)
    return expand_self_pairs(groups, rep_pairs, symmetric)


@dataclass
class SearchedSide:
    """One table of a two-table search, prepared for any number of searches."""

    id_col: str
    groups: TextGroups
    keys: DataFrame


def searched_side(
    df: DataFrame, id_col: str, text: Column, threshold: float = 0.1, *, n: int = 2, spec: BandSpec | None = None, seed: int = 1
) -> SearchedSide:
    """Group ``df`` by text and write its band keys."""
    groups = text_groups(df, id_col, text, n)
    return SearchedSide(id_col, groups, written_band_keys(groups.reps, spec or search_spec_for(threshold), seed))


def match_texts(
    left: DataFrame, left_id: str, left_text: Column, right: SearchedSide, threshold: float = 0.1,
    *, spec: BandSpec | None = None, seed: int = 1,
) -> tuple[TextGroups, DataFrame]:
    """The text groups of ``left``, and their matches ``(gid_a, gid_b, text_distance)`` in a prepared table.

    A text meets another once, however many records carry either. Jobs that
    only need to know who matches, or under which cluster, go on from here
    instead of listing every pair of records.
    """
    lg = text_groups(left, left_id, left_text, right.groups.n)
    cands = cross_candidate_pairs(lg.reps, right.groups.reps, threshold, spec, seed, right.keys)
    return lg, verify_pairs(cands, lg.texts, right.groups.texts, threshold, right.groups.n)


def match_against(
    left: DataFrame, left_id: str, left_text: Column, right: SearchedSide, threshold: float = 0.1,
    *, spec: BandSpec | None = None, seed: int = 1,
) -> DataFrame:
    """Pairs ``(left_id, right_id, text_distance)`` of ``left`` and a prepared table."""
    lg, rep_pairs = match_texts(left, left_id, left_text, right, threshold, spec=spec, seed=seed)
    lm = lg.members.select(F.col("gid").alias("gid_a"), F.col("id").alias(left_id)).hint("merge")
    rm = right.groups.members.select(F.col("gid").alias("gid_b"), F.col("id").alias(right.id_col)).hint("merge")
    return rep_pairs.join(lm, "gid_a").join(rm, "gid_b").select(left_id, right.id_col, "text_distance")


def cross_match(
    left: DataFrame,
    left_id: str,
    left_text: Column,
    right: DataFrame,
    right_id: str,
    right_text: Column,
    threshold: float = 0.1,
    *,
    n: int = 2,
    spec: BandSpec | None = None,
    seed: int = 1,
) -> DataFrame:
    """Pairs ``(left_id, right_id, text_distance)`` across two tables."""
    side = searched_side(right, right_id, right_text, threshold, n=n, spec=spec, seed=seed)
    return match_against(left, left_id, left_text, side, threshold, spec=spec, seed=seed)


def nearest_texts(groups: TextGroups, spec: BandSpec, seed: int = 1) -> DataFrame:
    """``(gid, other, distance)``: for every searched text, the closest other
    text, ties to the smaller group id.

    Candidates come from ``spec`` (tuned by the caller for the distances that
    must be exact) and are all scored, not only those under a threshold.
    A text that collides with none gets the smallest text it shares a
    shingle with, found through per-shingle minima (an aggregation, so a
    shingle held by millions of texts is combined map-side).
    """
    cands = candidate_pairs(groups.reps, 1.0, spec, seed)
    # Written once: the nearest texts and those that have none both read it.
    scored = materialize(verify_pairs(cands, groups.texts, groups.texts, 1.0, groups.n))
    both = mirror(scored.select(F.col("gid_a").alias("id_a"), F.col("gid_b").alias("id_b"), "text_distance"))
    best = both.groupBy(F.col("id_a").alias("gid")).agg(
        F.min(F.struct(F.col("text_distance").alias("d"), F.col("id_b").alias("o"))).alias("b")
    )
    postings = groups.reps.select("gid", F.explode("shingles").alias("g"))
    first = postings.groupBy("g").agg(F.min("gid").alias("m1"))
    second = postings.join(first, "g").where(F.col("gid") != F.col("m1")).groupBy("g").agg(F.min("gid").alias("m2"))
    lonely = postings.join(best.select("gid"), "gid", "left_anti")
    partner = (
        lonely.join(first, "g")
        .join(second, "g", "left")
        .select("gid", F.when(F.col("m1") != F.col("gid"), F.col("m1")).otherwise(F.col("m2")).alias("o"))
        .where(F.col("o").isNotNull())
        .groupBy("gid")
        .agg(F.min("o").alias("o"))
    )
    fallback = verify_pairs(
        partner.select(F.col("gid").alias("gid_a"), F.col("o").alias("gid_b")),
        groups.texts, groups.texts, 1.0001, groups.n,
    ).select(F.col("gid_a").alias("gid"), F.struct(F.col("text_distance").alias("d"), F.col("gid_b").alias("o")).alias("b"))
    return best.unionByName(fallback).select("gid", F.col("b.o").alias("other"), F.col("b.d").alias("distance"))


def nearest_records(groups: TextGroups, nearest: DataFrame) -> DataFrame:
    """``(id, neighbor_id, distance)`` for records from text-level neighbours:
    another record with the same text is at distance 0; ties go to the
    smallest id (a text's group id is its smallest record id)."""
    members = groups.members.where(F.col("n_windows") > 0)
    second = members.where(F.col("id") != F.col("gid")).groupBy("gid").agg(F.min("id").alias("second"))
    own = (
        members.where(F.col("group_size") > 1)
        .join(second, "gid")
        .select("id", F.struct(F.lit(0.0).alias("d"), F.when(F.col("id") == F.col("gid"), F.col("second")).otherwise(F.col("gid")).alias("o")).alias("b"))
    )
    via_text = members.join(nearest, "gid").select("id", F.struct(F.col("distance").alias("d"), F.col("other").alias("o")).alias("b"))
    best = own.unionByName(via_text).groupBy("id").agg(F.min("b").alias("b"))
    return best.select("id", F.col("b.o").alias("neighbor_id"), F.col("b.d").alias("distance"))
