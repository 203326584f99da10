"""Removal of repeated word passages by recompression.

Recompression (Jez, "Recompression: a simple and powerful technique for word
equations", 2013) shortens a sequence in rounds: one names runs of an equal
symbol, others name pairs whose left symbol falls in one half of the alphabet
and whose right symbol in the other. Whether two neighbours join depends on
them alone, so equal passages get equal symbols, except near their ends.

A name is a hash of what it stands for, the same in all documents, so rounds
agree over the whole corpus without a common dictionary. Each window of words
picks a symbol of the highest level that its own words determine. Spark groups
these symbols: a window whose symbol occurs nowhere else is unique, and shared
symbols lead to the repeated passages, which are then verified in full. See
:mod:`passages`.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from recordmatch.llm.passages import pair_name, remove_repeated, window_names

#: Pair rounds, each with another bit of the names to halve the alphabet. More of them make symbols
#: longer, so that fewer are shared by chance, but leave windows fewer symbols to agree on.
ROUNDS = 3
_PLACE = np.uint64(0xFFFFFFFF)
_SPACED_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


class WordScan:
    """Texts as words, side by side."""

    def __init__(self, texts: list[bytes], length: int, *, layout: bool = False) -> None:
        self.texts, self.length, self.layout = texts, length, layout
        self.words = [text.split() for text in texts]
        self.sizes = np.array([len(own) for own in self.words], dtype=np.int64)
        every = chain.from_iterable(self.words)
        self.symbols = np.fromiter(map(xxhash.xxh64_intdigest, every), np.uint64, int(self.sizes.sum()))
        self._names: dict[int, np.ndarray] = {}

    def names(self, starts: np.ndarray, family: int = 0) -> np.ndarray:
        if family not in self._names:
            self._names[family] = window_names(self.symbols, self.length, family)
        return self._names[family][starts]

    def anchors(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window the least of the highest-level symbols that its own words determine."""
        core = np.empty(len(starts), dtype=np.uint64)
        anchor = np.empty(len(starts), dtype=np.int64)
        names, spans = self.symbols, np.ones(len(self.symbols), dtype=np.int64)
        window, low, high = np.arange(len(starts)), starts, starts + self.length
        for level in range(ROUNDS + 2):
            if level <= ROUNDS:
                begins, new_low, new_high = self._round(level, names, spans, low, high)
                done = new_low >= new_high
            else:
                done = np.ones(len(window), dtype=bool)
            if done.any():
                least = np.r_[names & ~_PLACE | np.arange(len(names), dtype=np.uint64), ~np.uint64(0)]
                bounds = np.stack([low[done], high[done]], axis=1).ravel()
                symbol = (np.minimum.reduceat(least, bounds)[::2] & _PLACE).astype(np.int64)
                core[window[done]] = self._with_neighbours(names, spans, symbol) if level else names[symbol]
                anchor[window[done]] = symbol * (ROUNDS + 2) + level
            if done.all():
                return core, anchor
            first = np.flatnonzero(begins)
            sizes = np.diff(np.r_[first, len(names)])
            joined = pair_name(names[first], names[first + sizes - 1] + sizes.astype(np.uint64))
            names = np.where(sizes > 1, joined, names[first])
            spans = np.add.reduceat(spans, first)
            window, low, high = window[~done], new_low[~done], new_high[~done]
        return core, anchor

    def _with_neighbours(self, names: np.ndarray, spans: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The symbols' names with the words on either side.

        From the first round on, each window has given up the outermost words, so
        both neighbours lie within it. They tell apart many symbols that occur
        in different places by chance.
        """
        first = (np.cumsum(spans) - spans)[symbol]
        return pair_name(pair_name(self.symbols[first - 1], names[symbol]), self.symbols[first + spans[symbol]])

    def _round(
        self, level: int, names: np.ndarray, spans: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the next level's symbols begin, and which of them each window determines.

        A symbol at a window's edge is given up if it could join one outside.
        """
        longest = int(self.length * 0.4)
        if level == 0:  # runs of one symbol
            change = np.r_[True, names[1:] != names[:-1]]
            first = np.flatnonzero(change)
            sizes = np.diff(np.r_[first, len(names)])
            begins = change | np.repeat(sizes > longest, sizes)
            run = np.cumsum(change) - 1
            low, high = np.r_[first, len(names)][run[low] + 1], first[run[high - 1]]
        else:
            right = (names >> np.uint64(63 - level) & np.uint64(1)).astype(bool)
            joins = ~right[:-1] & right[1:] & (spans[:-1] + spans[1:] <= longest)
            begins = np.r_[True, ~joins]
            free = spans < longest
            low = low + (right & free)[low]
            high = high - (~right & free)[high - 1]
        place = np.r_[np.cumsum(begins) - 1, np.count_nonzero(begins)]
        return begins, place[np.minimum(low, len(names))], place[np.maximum(high, 0)]

    def kept(self, text: int, keep: np.ndarray) -> bytes:
        words = self.words[text]
        if self.layout:
            if keep.all():
                return self.texts[text]
            words = _SPACED_WORD.findall(self.texts[text])
        return (b"" if self.layout else b" ").join([w for w, stays in zip(words, keep.tolist(), strict=True) if stays])


def remove_repeated_passages(docs: DataFrame, *, length: int = 20, layout: bool = False) -> DataFrame:
    """Remove words in passages of ``length`` words that also start earlier.

    A word goes if a window of ``length`` consecutive words covers it whose
    words also start earlier: in a smaller ``doc_id``, or before it in the
    same document. The first occurrence stays. Windows are judged on the
    input and never cross documents. Returns the columns of ``docs`` with
    ``text`` as the remaining words joined by one space, or with ``layout`` by
    the white space that followed them, and ``removal``, see
    :func:`passages.remove_repeated`. NULL and empty texts have no words;
    equal rows that share a ``doc_id`` are one place and all stay. Rows
    without ``doc_id`` lose nothing.
    """
    if length < 4:
        raise ValueError("length must be at least 4")
    return remove_repeated(docs, lambda texts: WordScan(texts, length, layout=layout), length, keep_first=True)
