"""Quality rules on what a text repeats within itself.

The words of many documents form one array, with words numbered so that no two
documents share a number. Prefix doubling sorts all suffixes of that array;
the longest common prefixes of neighbours then bound the intervals of the
suffix array whose suffixes share a passage. Per position only the larger of
its two neighbours' common prefixes matters: it is the longest passage that
starts there and occurs elsewhere in the document, and the union of those
passages is what the document repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recordmatch.llm.common import doc_columns, small_batches

SYMBOLS = re.compile(r"[#*$%&|<>]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
WINDOW = 3

_RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, repeated_fraction double, longest_repeat long, kept boolean"
)


def longest_repeats(ids: np.ndarray) -> np.ndarray:
    """For each position the length of the longest run that starts there and also starts elsewhere.

    Suffixes are ranked by their first 1, 2, 4, ... items. Only those still
    tied are sorted again, so text without long repeats is done in few steps.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    in_order = ids[order]
    first = np.r_[True, in_order[1:] != in_order[:-1]] if n else np.empty(0, bool)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, width = [rank], 1
    tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1) if n else order
    while len(tied):
        after = np.where(tied + width < n, rank[np.minimum(tied + width, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + after
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        at = np.arange(len(tied))
        group = rank[tied]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_key = np.r_[True, key[1:] != key[:-1]]
        start = np.maximum.accumulate(np.where(new_group, at, 0))
        mine = np.maximum.accumulate(np.where(new_key, at, 0))
        rank = rank.copy()
        rank[tied] = group + mine - start
        levels.append(rank)
        width *= 2
        alone = new_key & np.r_[new_key[1:], True]
        tied = tied[~alone]
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(max(n - 1, 0), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(left, right) < n)
        same = inside[levels[level][left[inside]] == levels[level][right[inside]]]
        for x in (common, left, right):
            x[same] += 1 << level
    best = np.zeros(n, dtype=np.int64)
    best[suffixes[:-1]] = common
    best[suffixes[1:]] = np.maximum(best[suffixes[1:]], common)
    return best


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions lie in ``[i, i + lengths[i])`` for some i."""
    at = np.arange(len(lengths))
    return np.maximum.accumulate(at + lengths) > at if len(lengths) else np.empty(0, bool)


@dataclass(frozen=True)
class Limits:
    """What a kept document may repeat.

    Repeated passages count from ``min_repeat`` words on. They may cover the
    share ``max_repeated`` of a document's words, and the longest may have the
    share ``max_longest``.
    """

    min_repeat: int = 10
    max_repeated: float = 0.3
    max_longest: float = 0.2


def measure(texts: list[str | None], limits: Limits) -> dict[str, np.ndarray]:
    """The columns of :func:`repetition_report` but ``doc_id``, for each text."""
    words = [WORD.findall(text or "") for text in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    ids = np.empty(int(sizes.sum()), dtype=np.int64)
    for start, own in zip(starts.tolist(), words, strict=True):
        known: dict[str, int] = {}
        ids[start : start + len(own)] = [known.setdefault(w, start + len(known)) for w in own]
    longest = longest_repeats(ids)

    def per_text(values: np.ndarray, how: np.ufunc = np.add) -> np.ndarray:
        total = np.zeros(len(sizes), dtype=np.int64)
        if len(values):
            total[sizes > 0] = how.reduceat(values.astype(np.int64), starts[sizes > 0])
        return total

    repeat_words = per_text(covered(np.where(longest >= WINDOW, WINDOW, 0)))
    fraction = per_text(covered(np.where(longest >= limits.min_repeat, longest, 0))) / np.maximum(sizes, 1)
    top = per_text(longest, np.maximum)
    failed = (sizes < 50) | (100 * repeat_words > 50 * sizes)
    too_long = (top >= limits.min_repeat) & (top > limits.max_longest * sizes)
    return {
        "n_words": sizes,
        "word_chars": np.array([sum(map(len, own)) for own in words], dtype=np.int64),
        "n_symbols": np.array([len(SYMBOLS.findall(text or "")) for text in texts], dtype=np.int64),
        "n_dup_lines": np.array([repeated_lines(text or "") for text in texts], dtype=np.int64),
        "n_repeat_words": repeat_words,
        "base_failed": failed,
        "repeated_fraction": fraction,
        "longest_repeat": top,
        "kept": ~failed & (fraction <= limits.max_repeated) & ~too_long,
    }


def repetition_report(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Measure every document and decide which ones to keep.

    Returns ``doc_id``, the base counts (``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``), ``base_failed``,
    ``repeated_fraction`` (share of words in repeated passages),
    ``longest_repeat`` in words, and ``kept``.

    ``base_failed`` holds for under 50 words, or if over half of the words lie
    in three-word windows that occur twice or more. Other documents are kept
    within ``limits``. NULL and empty texts have no words and fail; repeated
    rows are judged alike; an empty table gives no rows.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = measure(batch.column("text").to_pylist(), limits)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return doc_columns(docs).mapInArrow(report, _RESULT)


def without_repetitive(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that :func:`repetition_report` would keep, in one pass without a join."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(measure(batch.column("text").to_pylist(), limits)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))
