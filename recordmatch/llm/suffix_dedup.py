"""Removal of repeated byte strings by prefix doubling at sampled places.

Prefix doubling ranks all suffixes of a text by their first 1, 2, 4, ... bytes,
each rank from the pair of ranks at the last offset, until a suffix is unique
or the length of interest is reached. Here a rank is a name: a hash of the
pair's names, the same for the same bytes in every document, so ranks need no
exchange to agree.

Names double within a task up to half of the length. From there Spark sorts
and groups them over the whole corpus, for a sample of positions that equal
strings share: first by the half that follows each sampled position, which
drops unique suffixes, then by the full length. See :mod:`passages`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from recordmatch.llm.passages import pair_name, remove_repeated

#: Bytes named for every position; longer names are built where they are needed.
STEM = 16


class ByteScan:
    """Texts as bytes, side by side."""

    def __init__(self, texts: list[bytes], length: int) -> None:
        self.texts, self.length = texts, length
        self.sizes = np.array([len(text) for text in texts], dtype=np.int64)
        name = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint64)
        for reach in (1, 2, 4):  # eight bytes fit a name as they are
            name = name[:-reach] | name[reach:] << np.uint64(8 * reach)
        self.eights = name
        self.stems = pair_name(name[:-8], name[8:])

    def prefix(self, starts: np.ndarray, length: int, family: int = 0) -> np.ndarray:
        """The names of the ``length`` bytes at each start, each from the pair of names at half of them."""
        if length == STEM:
            return pair_name(self.eights[starts], self.eights[starts + 8], family) if family else self.stems[starts]
        half = STEM
        while 2 * half < length:
            half *= 2
        return pair_name(self.prefix(starts, half, family), self.prefix(starts + (length - half), half, family), family)

    def names(self, starts: np.ndarray, family: int = 0) -> np.ndarray:
        return self.prefix(starts, self.length, family)

    def anchors(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first position of the least stem in each window's first half, named by the half after it."""
        half = self.length // 2
        places = np.arange(len(self.stems), dtype=np.uint64)
        least = self.stems & ~np.uint64(0xFFFFFFFF) | places
        reach = 1
        while 2 * reach <= half:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        rest = half - reach
        if rest:
            least = np.minimum(least[:-rest], least[rest:])
        anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        chosen = np.flatnonzero(np.diff(anchor, prepend=-1))
        core = self.prefix(anchor[chosen], self.length - half)
        return np.repeat(core, np.diff(np.r_[chosen, len(anchor)])), anchor

    def kept(self, text: int, keep: np.ndarray) -> bytes:
        if keep.all():
            return self.texts[text]
        return np.frombuffer(self.texts[text], dtype=np.uint8)[keep].tobytes()


def remove_repeated_strings(docs: DataFrame, *, length: int = 400) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts elsewhere.

    All places of such a string are removed, the first included. Strings are
    judged on the input and never cross documents; overlaps count. Returns
    the columns of ``docs`` with ``text`` as the remaining bytes (binary, as a
    cut may fall inside a character) and ``removal``, see
    :func:`passages.remove_repeated`. NULL and empty texts give no bytes;
    repeated rows are copies of one another. Rows without ``doc_id`` are
    returned whole; rows that share one should be equal.
    """
    if length < 4 * STEM:
        raise ValueError(f"length must be at least {4 * STEM}")
    return remove_repeated(docs, lambda texts: ByteScan(texts, length), length, keep_first=False, kept_as="binary")
