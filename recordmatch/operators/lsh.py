"""MinHash signatures and locality-sensitive banding.

A record's shingle set is reduced to ``h`` minimum hash values, one per hash
function. Two sets agree on a position with probability equal to their
Jaccard similarity (Broder 1997). Banding groups ``rows`` consecutive
positions into one key per band; a pair whose keys agree in any band becomes
a candidate, with probability ``1 - (1 - s**rows)**bands`` for similarity
``s`` (Leskovec, Rajaraman and Ullman, *Mining of Massive Datasets*, ch. 3).

Matches closer than a small distance need no such chance. Their sets differ in
few elements, so when a hash deals all possible elements into more parts than
that, some parts hold the same in both sets (Arasu, Ganti and Kaushik, "Efficient
Exact Set-Similarity Joins", VLDB 2006). :class:`PartSpec` makes keys of such parts.

The hashing runs in ``mapInArrow`` tasks over whole Arrow batches with numpy,
so it keeps the input partitioning (no shuffle) and never loops per row in
Python. Shingle strings are first reduced to 64-bit ``xxhash64`` values on
the JVM side.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Work on about this many (shingle, hash function) cells at a time: small
# enough to stay in CPU cache, and bounded however long a text is.
_CELLS_PER_BLOCK = 1 << 18
# Keys join more parts, and so collide less, as long as a set has no more keys than this.
_KEYS_OF_JOINED_PARTS = 15
# With fewer elements in a part, unlike sets would share parts too often.
_LEAST_PER_PART = 8


@dataclass(frozen=True)
class BandSpec:
    """Banding layout: ``bands`` keys of ``rows`` hash values each."""

    bands: int
    rows: int

    @property
    def num_hashes(self) -> int:
        return self.bands * self.rows

    def candidate_probability(self, similarity: float) -> float:
        return 1.0 - (1.0 - similarity**self.rows) ** self.bands


def band_spec_for(
    threshold: float, miss_rate: float = 1e-5, max_rows: int = 12, rows: int | None = None
) -> BandSpec:
    """Choose bands and rows so a pair just inside ``threshold`` is missed
    with probability at most ``miss_rate``.

    ``threshold`` is a Jaccard *distance*; pairs below it have similarity
    above ``s0 = 1 - threshold``. Unless ``rows`` is given, rows are set so
    that ``s0**rows`` is about 0.35, which keeps unrelated pairs (similarity
    far below ``s0``) unlikely to collide; bands are then the fewest that
    reach the miss rate.
    """
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must be in (0, 1]")
    s0 = 1.0 - threshold
    if s0 <= 0.0:
        return BandSpec(bands=1, rows=1)
    if rows is None:
        rows = max(1, min(max_rows, round(math.log(0.35) / math.log(s0))))
    p = s0**rows
    bands = max(1, math.ceil(math.log(miss_rate) / math.log1p(-p))) if p < 1.0 else 1
    return BandSpec(bands=bands, rows=rows)


@dataclass(frozen=True)
class PartSpec:
    """Keys of which two sets closer than ``threshold`` always share one.

    Sets that may differ in ``d`` elements are cut into more than ``d`` parts, with
    a key for each choice of parts that leaves out ``d``. Sets that would need more
    keys than ``wide`` has bands get the keys of ``wide``.
    """

    threshold: float
    wide: BandSpec


def search_spec_for(threshold: float) -> PartSpec | BandSpec:
    """The layout that finds pairs closer than ``threshold`` with the fewest comparisons."""
    bands = band_spec_for(threshold)
    return PartSpec(threshold, bands) if (2.0 - threshold) / (2.0 * threshold) >= _LEAST_PER_PART else bands


def _coefficients(num_hashes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63, size=num_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 2**63, size=num_hashes, dtype=np.uint64)
    return a, b


def _hash_kernel(num_hashes: int, seed: int, spec: BandSpec | None):
    """Build the per-batch hashing function.

    Everything the function needs is defined inside this factory so that it
    is shipped to Python workers by value and needs nothing but numpy and
    pyarrow there.
    """
    a, b = _coefficients(num_hashes, seed)
    cells_per_block = _CELLS_PER_BLOCK
    banded = spec is not None
    if banded:
        rows, bands = spec.rows, spec.bands
        rng = np.random.default_rng(seed + 7919)
        mult = rng.integers(1, 2**63, size=rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def min_hashes(x: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # Per-list minimum of a*x + b mod 2**64 (multiply-add hashing); every
        # list is non-empty. Lists are taken in chunks that fit the cell budget.
        n_lists = len(offsets) - 1
        out = np.empty((len(a), n_lists), dtype=np.uint64)
        budget = max(1, cells_per_block // 16)
        l0 = 0
        with np.errstate(over="ignore"):
            while l0 < n_lists:
                l1 = int(np.searchsorted(offsets, offsets[l0] + budget, side="right")) - 1
                l1 = min(n_lists, max(l0 + 1, l1))
                lo, hi = offsets[l0], offsets[l1]
                xs = x[lo:hi]
                starts = offsets[l0:l1] - lo
                per_block = max(1, cells_per_block // max(1, len(xs)))
                for h0 in range(0, len(a), per_block):
                    h1 = min(len(a), h0 + per_block)
                    cells = np.multiply(a[h0:h1, None], xs[None, :])
                    cells += b[h0:h1, None]
                    out[h0:h1, l0:l1] = np.minimum.reduceat(cells, starts, axis=1)
                l0 = l1
        return out

    def fold_bands(mins: np.ndarray) -> np.ndarray:
        # One 64-bit key per band from its `rows` consecutive minimum values.
        keys = np.zeros((bands, mins.shape[1]), dtype=np.uint64)
        with np.errstate(over="ignore"):
            for j in range(rows):
                keys = keys * np.uint64(0x9E3779B97F4A7C15) + mins[j::rows][:bands] * mult[j]
        return keys

    def kernel(x: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        mins = min_hashes(x, offsets)
        return fold_bands(mins) if banded else mins

    return kernel


def _part_kernel(spec: PartSpec, seed: int):
    """Build the function that gives each list its part keys, as ``(keys, offsets)``.

    Like :func:`_hash_kernel`, it is shipped by value.
    """
    threshold, bands = spec.threshold, spec.wide.bands
    wide = _hash_kernel(spec.wide.num_hashes, seed, spec.wide)
    most = _KEYS_OF_JOINED_PARTS

    def differing(n: np.ndarray) -> np.ndarray:
        # In how many elements matching sets of up to n elements can differ; the addition covers rounding.
        return np.floor(2.0 * n * threshold / (2.0 - threshold) + 1e-6).astype(np.int64)

    def parts_for(d: int) -> int:
        parts = d + 1
        while d and math.comb(parts + 1, d) <= most:
            parts += 1
        return parts

    def taken(x: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(offsets)[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return x[np.repeat(offsets[rows] - ends[:-1], sizes) + np.arange(ends[-1])], ends

    def part_keys(x: np.ndarray, starts: np.ndarray, d: int) -> np.ndarray:
        parts = parts_for(d)
        part = (x >> np.uint64(32)) % np.uint64(parts)
        sums = np.stack([np.add.reduceat(np.where(part == p, x, np.uint64(0)), starts) for p in range(parts)])
        chosen = list(combinations(range(parts), parts - d))
        keys = np.stack([sums[list(kept)].sum(axis=0, dtype=np.uint64) for kept in chosen])
        # Keys of another d or choice are others, even of the same elements.
        names = (np.arange(len(chosen), dtype=np.uint64) + np.uint64(d << 16))[:, None]
        return (keys + names * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)

    def kernel(x: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(offsets)
        # The larger set of a pair says in how many elements the two can differ.
        own, largest = differing(sizes), differing(np.floor(sizes / (1.0 - threshold) + 1e-6))
        keys, owners = [], []
        with np.errstate(over="ignore"):
            for d in range(int(own.min()), min(int(largest.max()), bands - 1) + 1):
                rows = np.flatnonzero((own <= d) & (d <= largest))
                if len(rows):
                    values, ends = taken(x, offsets, rows)
                    keys.append(part_keys(values, ends[:-1], d))
                    owners.append(rows)
            rows = np.flatnonzero(largest >= bands)
            if len(rows):
                keys.append(wide(*taken(x, offsets, rows)))
                owners.append(rows)
        owner = np.concatenate([np.tile(rows, len(k)) for k, rows in zip(keys, owners)])
        order = np.argsort(owner, kind="stable")
        counts = np.bincount(owner, minlength=len(sizes))
        return np.concatenate([k.reshape(-1) for k in keys])[order], np.concatenate([[0], np.cumsum(counts)])

    return kernel


def _arrow_hash_batches(
    id_col: str, hash_col: str, out_col: str, seed: int, layout: int | BandSpec | PartSpec, carry: tuple = (),
    sketch_col: str | None = None,
):
    """``layout`` says what each list gets: so many minimum hashes, or the keys of a layout."""
    if isinstance(layout, PartSpec):
        kernel = _part_kernel(layout, seed)
    else:
        banded = isinstance(layout, BandSpec)
        matrix = _hash_kernel(layout.num_hashes if banded else layout, seed, layout if banded else None)

        def kernel(x: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            result = matrix(x, offsets)
            return np.ascontiguousarray(result.T).reshape(-1), np.arange(len(offsets)) * len(result)

    def parity(x: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # Every hash flips one of 64 bits, so equal sets end with equal bits.
        return np.bitwise_xor.reduceat(np.left_shift(np.uint64(1), x & np.uint64(63)), offsets[:-1])

    def run(batches):
        for batch in batches:
            ids = batch.column(id_col)
            lists = batch.column(hash_col)
            kept = [batch.column(c) for c in carry]
            offsets = np.asarray(lists.offsets, dtype=np.int64)
            offsets = offsets - offsets[0]
            if len(ids) == 0 or offsets[-1] == 0:
                continue
            filled = np.diff(offsets) > 0
            if not filled.all():
                ids, *kept = (column.filter(pa.array(filled)) for column in (ids, *kept))
                offsets = np.concatenate([[0], offsets[1:][filled]])
            values = np.asarray(lists.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)
            flat, ends = kernel(values.view(np.uint64), offsets)
            names = [id_col, *carry]
            if sketch_col:
                kept.append(pa.array(parity(values.view(np.uint64), offsets).view(np.int64)))
                names.append(sketch_col)
            out = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat.view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, *kept, out], names=[*names, out_col])

    return run


def _hashed(df: DataFrame, id_col: str, shingle_col: str, carry: tuple = ()) -> DataFrame:
    # Empty sets are dropped after hashing: a filter here would make Spark build every set twice.
    return df.select(
        F.col(id_col),
        *carry,
        F.transform(F.col(shingle_col), lambda s: F.xxhash64(s)).alias("_h"),
    )


def minhash_signatures(df: DataFrame, id_col: str, shingle_col: str, num_hashes: int = 128, seed: int = 1) -> DataFrame:
    """One row per record with a non-empty set: ``(id, signature array<bigint>)``.

    Position ``i`` is the minimum of hash function ``i`` over the set; the
    functions depend only on ``seed``, so equal sets get equal signatures on
    any partitioning.
    """
    schema = f"{id_col} bigint, signature array<bigint>"
    fn = _arrow_hash_batches(id_col, "_h", "signature", seed, num_hashes)
    return _hashed(df, id_col, shingle_col).mapInArrow(fn, schema)


def band_key_lists(
    df: DataFrame, id_col: str, shingle_col: str, spec: BandSpec | PartSpec, seed: int = 1, carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per record with a non-empty set: ``(id, *carry, sketch bigint, keys array<bigint>)``.

    ``keys`` holds one key per band, or those of a :class:`PartSpec`, and ``sketch`` 64 bits for
    :func:`sketches_may_match`. ``carry`` names columns passed through unchanged
    (they must be bigint or int and are declared as they are in ``df``).
    """
    types = dict(df.dtypes)
    carried = "".join(f", {c} {types[c]}" for c in carry)
    schema = f"{id_col} bigint{carried}, sketch bigint, keys array<bigint>"
    fn = _arrow_hash_batches(id_col, "_h", "keys", seed, spec, tuple(carry), "sketch")
    return _hashed(df, id_col, shingle_col, tuple(carry)).mapInArrow(fn, schema)


def sketches_may_match(sketch_a: Column, sketch_b: Column, n_a: Column, n_b: Column, threshold: float) -> Column:
    """Necessary condition for a Jaccard distance below ``threshold``.

    Each element that only one of two sets has flips one bit between their
    sketches, so the sets differ in at least as many elements as the sketches in
    bits. A match of sets with ``n`` elements together differs in fewer than
    ``n * threshold / (2 - threshold)``; the small addition covers rounding.
    """
    differing = F.bit_count(sketch_a.bitwiseXOR(sketch_b))
    return differing * F.lit(2.0 - threshold) < (n_a + n_b) * F.lit(threshold) + F.lit(1e-6)
