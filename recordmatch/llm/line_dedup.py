"""Removal of lines that many documents share, such as license and menu lines.

Which lines are known is kept in sorted runs of line hashes, as in a
log-structured merge tree. Documents come in batches, those with the largest
ids first. A batch's hashes are merged against the runs by an anti-join: what
no run holds is seen for the first time, stays in the text, and becomes a run
of its own; of the rest only counts are noted. When a level holds several runs,
they are compacted to one of the next level. Runs are bucketed and sorted by
hash, so merging against them moves only the batch.

All steps are DataFrame functions. A line's hash has 128 bits.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmatch.llm.common import free_name, shuffles_removed, stored
from recordmatch.sources.store import output_root, write_table

_WHITE_SPACE = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lines in more than this share of all rows of lines are looked up by broadcast; there are fewer than 2,000.
_HOT_SHARE = 1 / 2000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_WHITE_SPACE)), _UPPER, _LOWER)


def _hash(key: Column) -> Column:
    return F.unhex(F.md5(key.cast("binary")))


class LineRuns:
    """Levelled sorted runs of ``(line, docs, last_doc)``; a line is in one run only."""

    def __init__(self, spark: SparkSession, root: str, fanout: int = 2) -> None:
        self.spark, self.root, self.fanout = spark, root, fanout
        self.levels: list[list[DataFrame]] = [[]]
        # As many as a shuffle has partitions, so that a batch arrives in the runs' own layout.
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, df: DataFrame) -> DataFrame:
        """``df`` in buckets sorted by line."""
        name = f"line_run_{uuid.uuid4().hex}"
        writer = df.write.format("parquet").bucketBy(self._buckets, "line").sortBy("line")
        with shuffles_removed(self.spark):
            writer.option("path", f"{self.root}/{name}").saveAsTable(name)
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # only the name: the files stay where they are, and so does the run
        return run

    def all(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> DataFrame | None:
        """Add the lines of ``batch`` (a row each) that no run holds; return the others."""
        known = self.all()
        if known:
            batch = self._write(batch)
        new = reduce(lambda left, run: left.join(run.hint("merge"), "line", "left_anti"), known, batch)
        again = [batch.join(run.hint("merge"), "line", "left_semi") for run in known]
        self.levels[0].append(self._write(new))
        self._compact()
        return reduce(DataFrame.unionByName, again) if again else None

    def _compact(self) -> None:
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = reduce(DataFrame.unionByName, self.levels[level]).repartition(self._buckets, "line")
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(self._write(merged))


def common_lines(lines: DataFrame, bounds: list[float], *, min_docs: int) -> DataFrame:
    """``(line, docs, last_doc)`` of the hashes that at least ``min_docs`` rows of ``(doc_id, line, batch)`` hold.

    ``bounds`` are the ids between batches. ``last_doc`` is the largest ``doc_id``.
    """
    spark = lines.sparkSession
    root = output_root(spark)
    runs, again = LineRuns(spark, root), []
    for number in range(len(bounds) + 1):
        batch = lines.where(F.col("batch") == number)
        counted = batch.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        seen = runs.add(counted)
        if seen is not None:
            again.append(write_table(seen.select("line", "docs"), f"{root}/again-{number}"))
    known = reduce(DataFrame.unionByName, runs.all())
    if again:
        more = reduce(DataFrame.unionByName, again).groupBy("line").agg(F.sum("docs").alias("more"))
        known = known.join(more, "line", "left").withColumn("docs", F.col("docs") + F.coalesce("more", F.lit(0)))
    return stored(known.where(F.col("docs") >= min_docs).select("line", "docs", "last_doc"), "common_lines")


def remove_common_lines(docs: DataFrame, *, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, except in the one with the largest ``doc_id``.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; only those of ``min_chars`` code points or more count.
    Returns the columns of ``docs`` with ``text`` as the remaining lines, and
    ``removal`` (``_removal`` if that is taken) with ``n_lines``, before
    dropping, and ``n_dropped``. NULL and empty texts are one empty line and
    stay as they are. Repeated rows count as documents of their own; rows that
    share the largest ``doc_id`` all keep the line. Rows without ``doc_id``
    neither count nor lose anything.
    """
    spark = docs.sparkSession
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("bigint"), "text": F.col("text").cast("string")})
    shares = [1 - n / batches for n in range(1, batches)]
    bounds = docs.stat.approxQuantile("doc_id", shares, 0.01) if shares else []
    keys = F.array_distinct(F.filter(F.transform(_lines(F.col("text")), _key), lambda key: F.length(key) >= min_chars))
    number = reduce(lambda n, bound: n + (F.col("doc_id") <= bound).cast("int"), bounds, F.lit(0))
    each = docs.where("doc_id IS NOT NULL").select("doc_id", number.alias("batch"), F.explode(keys).alias("key"))
    lines = stored(each.select("doc_id", "batch", _hash(F.col("key")).alias("line")), "lines")
    common = common_lines(lines, bounds, min_docs=min_docs)

    most = lines.count() * _HOT_SHARE
    hot, other = common.where(F.col("docs") > most), common.where(F.col("docs") <= most)
    found = lines.join(F.broadcast(hot), "line").unionByName(lines.join(other, "line"))
    drops, of = free_name(docs, "drops"), free_name(docs, "drops_of")
    dropped = found.where("doc_id != last_doc").groupBy(F.col("doc_id").alias(of)).agg(F.collect_set("line").alias(drops))
    joined = docs.join(dropped, F.col("doc_id") == F.col(of), "left")
    kept, removal = free_name(docs, "kept"), free_name(docs, "removal")
    left = F.filter(_lines(F.col("text")), lambda line: ~F.array_contains(F.col(drops), _hash(_key(line))))
    n_lines = F.size(_lines(F.col("text"))).cast("bigint")
    n_left = F.coalesce(F.size(F.col(kept)).cast("bigint"), n_lines)
    return joined.withColumn(kept, F.when(F.col(drops).isNotNull(), left)).select(
        *(F.coalesce(F.array_join(kept, "\n"), "text").alias("text") if name == "text" else F.col(f"`{name}`") for name in docs.columns),
        F.struct(n_lines.alias("n_lines"), (n_lines - n_left).alias("n_dropped")).alias(removal),
    )
