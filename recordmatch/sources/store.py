"""Where jobs write their result tables.

A job writes to ``<root>/<table>`` where the root comes from the session:
``spark.recordmatch.output.dir`` if set, otherwise ``spark.checkpoint.dir``
(shared storage on a cluster). Writes go to a
new folder per run and are read back, so a returned DataFrame never depends
on the lineage that produced it. Jobs that can resume keep theirs in a folder
that the run's id names, see :func:`run_root`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from recordmatch.operators.graph import ensure_checkpoint_dir

OUTPUT_DIR_CONF = "spark.recordmatch.output.dir"
RUN_ID_CONF = "spark.recordmatch.run.id"


def _base(spark: SparkSession) -> str:
    named = spark.conf.get(OUTPUT_DIR_CONF, None)
    return named or os.path.join(spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark), "recordmatch-tables")


def output_root(spark: SparkSession) -> str:
    """A new folder for this run's tables."""
    return os.path.join(_base(spark), uuid.uuid4().hex)


def run_root(spark: SparkSession, job: str) -> str:
    """The folder in which ``job`` keeps its progress.

    ``spark.recordmatch.run.id`` names the run: started again with the same id
    and output folder, the job goes on where it stopped. Without an id each
    call is a run of its own.
    """
    run = spark.conf.get(RUN_ID_CONF, None)
    return os.path.join(_base(spark), f"run-{run}", job) if run else os.path.join(output_root(spark), job)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_result(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write a job's result table under the run's output root."""
    return write_table(df, os.path.join(root or output_root(spark), name))
