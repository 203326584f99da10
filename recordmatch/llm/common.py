"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmatch.sources.store import write_result

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_columns(spark: SparkSession, sf_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<sf_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet").select(*columns)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Jobs within remove their shuffle files as soon as they are complete."""
    before = spark.conf.get(_REMOVE_SHUFFLES)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then read files that outlive any executor instead of
    repeating the work behind them. The shuffle files that led there are
    removed once the table is complete.
    """
    with shuffles_removed(df.sparkSession):
        return write_result(df.sparkSession, df, name)


def doc_columns(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``, whatever else the table carries."""
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The store and the path within it of a plain path or a URI in the shared folder."""
    local = re.match(r"(?:file:)?/*(/.*)", path)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(path)


def utf8(column: pa.Array) -> list[bytes]:
    """A string column's values as UTF-8 bytes; NULL becomes the empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(kind).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], text_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``text_bytes`` of text each.

    Bounds what a task holds at once; a single longer text stays whole.
    """
    for batch in batches:
        sizes = batch.column("text").cast(pa.large_string()).fill_null("")
        ends = sizes.buffers()[1]
        offsets = memoryview(ends).cast("q")[sizes.offset : sizes.offset + len(sizes) + 1] if len(sizes) else [0]
        start = 0
        for row in range(len(sizes)):
            if offsets[row + 1] - offsets[start] >= text_bytes or row == len(sizes) - 1:
                yield batch.slice(start, row + 1 - start)
                start = row + 1
