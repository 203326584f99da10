"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint holds, for each of 64 bits, the majority over the
hashes of its word shingles. Documents are linked when their fingerprints
differ in at most ``max_distance`` bits, and near-duplicates are the connected
groups of links.

Covering masks (Pagh, "Locality-sensitive hashing without false negatives",
2016) find every link: with radius r, each bit gets a nonzero vector of r + 1
bits, and mask v keeps the bits whose vector has an odd product with v. Any r
differing bits leave some mask untouched, so such a pair shares that mask's
bucket.

Within a bucket no pairs are compared. Two fingerprints differ in at most
2t bits exactly if some 64-bit word is within t bits of both, so each member
names the words around it and those that name the same word are linked. The
work is linear in a bucket's members, however many share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordmatch.llm.common import doc_columns, small_batches, stored, utf8
from recordmatch.operators.graph import connected_components

BITS = 64
#: Shingles hashed at once, which bounds memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text; A-Z count as lower case, no words give 0.

    Shingles are runs of words joined by a space, repeats included; a text
    with fewer words is one shingle. Their hash is XXH64 with seed 42.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, CHUNK):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + words_per_shingle]), 42)
            for i in range(start, min(start + CHUNK, count))
        ]
        rows = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > count).tolist())


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` with the fingerprint as a signed 64-bit integer."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = np.array([fingerprint(text, words_per_shingle) for text in utf8(batch["text"])], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return doc_columns(docs).mapInArrow(scan, "doc_id long, fp long")


def covering_masks(radius: int) -> list[int]:
    """Masks of 64 bits, one of which avoids any given ``radius`` bits."""
    vectors = (1 << radius + 1) - 1
    own = [1 + bit % vectors for bit in range(BITS)]
    return [sum(1 << b for b in range(BITS) if (own[b] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(word: int) -> int:
    return word - (1 << BITS) if word >> (BITS - 1) else word


def _words_around(fp: Column, mask: int, reach: int) -> Column:
    """The words within ``reach`` bits of ``fp`` that agree with it on ``mask``."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    flips = [sum(1 << bit for bit in bits) for n in range(reach + 1) for bits in combinations(free, n)]
    return F.transform(F.array(*(F.lit(_signed(flip)).cast("bigint") for flip in flips)), lambda flip: fp.bitwiseXOR(flip))


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``(src, dst)`` that connect what lies within ``max_distance``.

    ``prints`` has one row for each fingerprint: ``fp`` and its smallest
    ``id``. Each edge joins fingerprints within that distance, and any two
    within it are connected.
    """
    if max_distance % 2 or not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be 0, 2 or 4")
    masks = covering_masks(max_distance)
    keyed = prints.select(
        "fp", "id", F.explode(F.array(*(
            F.struct(F.lit(v).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(mask)).cast("bigint")).alias("key"))
            for v, mask in enumerate(masks)
        ))).alias("bucket"),
    ).select("fp", "id", "bucket.*")
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(keyed.join(shared, ["table", "key"]).select("table", "fp", "id"), "bucket_members")
    around = F.lit(None).cast("array<bigint>")
    for v, mask in enumerate(masks):
        around = F.when(F.col("table") == v, _words_around(F.col("fp"), mask, max_distance // 2)).otherwise(around)
    # At most 1 + 64 (or 1 + 64 + 2,016) fingerprints are that near to one word, so its set is small.
    meeting = members.select("id", F.explode(around).alias("word")).groupBy("word").agg(F.collect_set("id").alias("ids"))
    return meeting.where(F.size("ids") > 1).select(
        F.array_min("ids").alias("dst"), F.explode("ids").alias("src")
    ).where("src != dst").distinct()


def near_duplicate_groups(
    docs: DataFrame, *, words_per_shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row for each document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the
    smallest ``doc_id`` that links reach, the document's own included. NULL
    and blank texts have fingerprint zero and are linked like any other.
    Repeated rows stay; an empty table gives none.
    """
    prints = stored(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct_fingerprints")
    groups = connected_components(links(distinct, max_distance)).select("id", "component")
    labelled = distinct.join(groups, "id", "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labelled, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, *, words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near-duplicates.

    Rows that share that ``doc_id``, and rows without one, all stay.
    """
    groups = near_duplicate_groups(docs, words_per_shingle=words_per_shingle, max_distance=max_distance)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")
