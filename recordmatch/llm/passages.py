"""Removal of passages that occur more than once in a corpus.

Both passage operators ask which windows of a fixed length also start
elsewhere, and remove what those windows cover. Shuffling every window would
take many times the corpus, so three steps narrow the search, each exact:

1. A method's scan chooses an anchor inside each window by the window's
   content alone, so equal windows choose equal anchors. Consecutive windows
   with one anchor form a group, named by its anchor (``core``) and by all the
   text it spans (``span``). Groups whose core is unique are done: none of
   their windows occurs elsewhere.
2. Groups that also agree in their span repeat as a whole.
3. Only where equal cores lie in different spans, at the ends of repeated
   passages, are single windows named and compared.

Names are hashes of content, equal for equal content in any task, so no
dictionary of names is built or sent. What decides that text is removed, a span
or a single window, is compared by two names of 64 bits each, built from the
start by different mixing. A task first settles what repeats within
half a million of its rows, so that of a passage in very many documents it
sends a row or two under the common name for each 10 to 20 MB of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordmatch.llm.common import free_name, small_batches, stored, utf8

#: Odd multipliers, a pair for each of the two families of names.
_MIXING = (
    (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)),
    (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)),
)
#: Text scanned at once; what lies side by side fits the processor's caches.
SLICE = 1 << 20
#: Groups or windows that a task settles among themselves at once, about 25 MB.
SETTLED = 500_000

_GROUPS = ["core", "span", "span2", "doc_id", "start", "count", "state", "unlike"]
#: What is known of a run of windows: it repeats; its windows are to be compared; it repeats, and
#: others' windows are to be compared with it.
_REPEATED, _ASKS, _SHOWN = 0, 1, 2


def pair_name(left: np.ndarray, right: np.ndarray, family: int = 0) -> np.ndarray:
    """The names of pairs of names, by mixing both into 64 bits."""
    of_left, of_right = _MIXING[family]
    mixed = left * of_left
    mixed ^= mixed >> np.uint64(29)
    mixed += right * of_right
    mixed *= of_left
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_names(names: np.ndarray, width: int, family: int = 0) -> np.ndarray:
    """Names of all runs of ``width`` names, by doubling and one overlapping pair."""
    reach = 1
    while 2 * reach <= width:
        names = pair_name(names[:-reach], names[reach:], family)
        reach *= 2
    rest = width - reach
    return pair_name(names[: len(names) - rest], names[rest:], family) if rest else names


class Scan(Protocol):
    """Texts side by side as units (words or bytes) with names for their windows."""

    sizes: np.ndarray  # units in each text

    def anchors(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window its anchor's name and a number that tells anchors apart."""

    def names(self, starts: np.ndarray, family: int = 0) -> np.ndarray:
        """The names of the windows that start at these units."""

    def kept(self, text: int, keep: np.ndarray) -> bytes:
        """What is left of a text, given which units to keep."""


def _groups(scan: Scan, width: int) -> tuple[np.ndarray, ...]:
    """``(core, span, span2, text, start, count)`` of all groups; starts count from their text's first unit."""
    sizes = np.maximum(scan.sizes - width + 1, 0)
    first = np.cumsum(scan.sizes) - scan.sizes
    starts = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    if not len(starts):
        return tuple(np.empty(0, np.int64) for _ in range(6))
    core, anchor = scan.anchors(starts)
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]
    begin = np.flatnonzero(new)
    end = np.r_[begin[1:], len(starts)] - 1
    spans = []
    for family in (0, 1):
        ends = pair_name(scan.names(starts[begin], family), scan.names(starts[end], family), family)
        spans.append(pair_name(ends, (end - begin).astype(np.uint64), family).view(np.int64))
    text = np.searchsorted(np.cumsum(sizes), begin, side="right")
    return core[begin].view(np.int64), *spans, text, starts[begin] - first[text], end - begin + 1


def _own_key(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A key that no other row has, for rows that need no comparison."""
    return pair_name(doc_id.view(np.uint64), start.astype(np.uint64)).view(np.int64)


def _new(*sorted_columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before them."""
    new = np.ones(len(sorted_columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in sorted_columns])
    return new


def _pooled(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The parts' columns put together, ``SETTLED`` rows or somewhat more at a time."""
    pool: list[tuple[np.ndarray, ...]] = []
    rows = 0
    for part in parts:
        pool.append(part)
        rows += len(part[0])
        if rows >= SETTLED:
            yield tuple(map(np.concatenate, zip(*pool, strict=True)))
            pool, rows = [], 0
    if rows:
        yield tuple(map(np.concatenate, zip(*pool, strict=True)))


def _batches(columns: list[np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The columns as record batches of a moderate size."""
    return iter(pa.table([pa.array(x) for x in columns], names).to_batches(max_chunksize=1 << 16))


def _sorted(columns: tuple[np.ndarray, ...], keys: int, *, once: bool) -> list[np.ndarray]:
    """The columns in order of the first ``keys``; with ``once``, rows that agree in these are one.

    Repeated rows of a table bring the same places. They must not pass for
    earlier occurrences of one another.
    """
    order = np.lexsort(columns[:keys][::-1])
    columns = [x[order] for x in columns]
    if not once:
        return columns
    new = _new(*columns[:keys])
    return columns if new.all() else [x[new] for x in columns]


def _runs(docs: DataFrame, scan: Callable[[list[bytes]], Scan], width: int, *, keep_first: bool) -> DataFrame:
    """``(doc_id, start, count, state)``: the groups that repeat, and those to compare."""

    def groups_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in small_batches(batches, SLICE):
            core, span, span2, text, start, count = _groups(scan(utf8(batch.column("text"))), width)
            yield core, span, span2, batch.column("doc_id").to_numpy()[text], start.astype(np.int32), count.astype(np.int32)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _pooled(groups_of(batches)):
            core, span, span2, doc_id, start, count = _sorted(pool, 5, once=keep_first)
            # What these rows settle: groups that repeat one before them, and cores with unlike spans.
            leads, new_core = _new(core, span, span2), _new(core)
            several = leads & ~np.r_[leads[1:], True][: len(leads)]
            state = np.where(leads, np.where(several & (not keep_first), _SHOWN, _ASKS), _REPEATED)
            nth = np.cumsum(leads) - np.maximum.accumulate(np.where(new_core, np.cumsum(leads), 0))
            spans = np.bincount(np.cumsum(new_core) - 1, weights=leads, minlength=1)[np.cumsum(new_core) - 1]
            # Two rows tell other tasks that a core is there and has unlike spans.
            key = np.where(leads & (nth < 2), core, _own_key(doc_id, start))
            columns = [key, span, span2, doc_id, start, count, state.astype(np.int8), spans > 1]
            yield from _batches(columns, _GROUPS)

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    kinds = "core long, span long, span2 long, doc_id long, start int, count int, state byte, unlike boolean"
    groups = texts.mapInArrow(find, kinds)
    place, alike = F.struct("doc_id", "start"), Window.partitionBy("core")
    shared = stored(
        groups.withColumns({
            "unlike": F.col("unlike") | (F.min("span").over(alike) != F.max("span").over(alike)),
            "places": F.count("*").over(alike),
            "first": F.min(place).over(alike) if keep_first else F.lit(None),
        })
        .where(f"state != {_ASKS} OR unlike OR places > 1")
        .withColumn("leads", F.coalesce(place == F.col("first"), F.lit(False)))
        .drop("core", "places", "first"),
        "shared_groups",
    )
    settled = shared.where(f"state = {_REPEATED} OR NOT unlike AND NOT leads").withColumn("state", F.lit(_REPEATED))
    mixed = shared.where(f"state != {_REPEATED} AND unlike")
    spans = mixed.groupBy("span", "span2").agg(F.count("*").alias("places"), F.min(place).alias("first"))
    if keep_first:
        state = F.when(place == F.col("first"), _ASKS).otherwise(_REPEATED)
    else:
        repeats = (F.col("places") > 1) | (F.col("state") == _SHOWN)
        state = F.when(~repeats, _ASKS).when(place == F.col("first"), _SHOWN).otherwise(_REPEATED)
    compared = mixed.join(spans, ["span", "span2"]).withColumn("state", state)
    columns = ["doc_id", "start", "count", "state"]
    return stored(settled.select(*columns).unionByName(compared.select(*columns)), "runs")


def _with_runs(docs: DataFrame, runs: DataFrame, name: str) -> DataFrame:
    """Each document with its runs in a column of arrays, which its own length bounds."""
    of = free_name(docs, f"{name}_of")
    fields = F.struct(*(column for column in runs.columns if column != "doc_id"))
    listed = runs.groupBy(F.col("doc_id").alias(of)).agg(F.collect_list(fields).alias(name))
    return docs.join(listed.hint("merge"), docs["doc_id"] == listed[of], "left").drop(of)


def _listed(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The row of each listed run, and the runs' fields as integers."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    fields = column.flatten().flatten()
    return np.repeat(np.arange(len(lengths)), lengths), [x.to_numpy(zero_copy_only=False).astype(int) for x in fields]


def _compared(
    docs: DataFrame, runs: DataFrame, column: str, scan: Callable[[list[bytes]], Scan], width: int, *, keep_first: bool
) -> DataFrame:
    """``(doc_id, start, count)`` for each compared window that proves repeated."""

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in small_batches(batches, SLICE):
            row, fields = _listed(batch.column(column))
            if not len(row):
                continue
            used, row = np.unique(row, return_inverse=True)
            batch = batch.take(pa.array(used))
            units = scan(utf8(batch.column("text")))
            first = np.cumsum(units.sizes) - units.sizes
            fits = fields[0] + fields[1] + width - 1 <= units.sizes[row]  # false only if rows share an id
            row, (start, count, state) = row[fits], (x[fits] for x in fields)
            at = np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)
            names, names2 = (units.names(at + np.repeat(first[row], count), family).view(np.int64) for family in (0, 1))
            doc_id = batch.column("doc_id").to_numpy()[np.repeat(row, count)]
            asks = np.repeat(state == _ASKS, count)
            yield names, names2, doc_id, at.astype(np.int32), asks

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _pooled(windows_of(batches)):
            names, names2, doc_id, at, asks = _sorted(pool, 4, once=keep_first)
            leads = _new(names, names2)
            # Of a name that these rows hold often, one row goes on under it. The others are
            # decided here; they get names of their own, so that no task gathers them.
            decided = ~leads
            if not keep_first:
                decided[:-1] |= ~leads[1:]
            own = _own_key(doc_id, at)
            on, done = np.flatnonzero(leads), np.flatnonzero(decided & asks)
            state = np.r_[np.where(asks & ~decided, _ASKS, _SHOWN)[on], np.full(len(done), _REPEATED)]
            both = np.r_[on, done]
            columns = [np.r_[names[on], own[done]], names2[both], doc_id[both], at[both], state.astype(np.int8)]
            yield from _batches(columns, ["name", "name2", "doc_id", "start", "state"])

    listed = _with_runs(docs, runs.where(F.col("state") != _REPEATED), column)
    named = listed.mapInArrow(name, "name long, name2 long, doc_id long, start int, state byte")
    alike = Window.partitionBy("name", "name2")
    place = F.struct("doc_id", "start")
    again = F.min(place).over(alike) != place if keep_first else F.count("*").over(alike) > 1
    proven = named.withColumn("again", again).where((F.col("state") == _REPEATED) | (F.col("state") == _ASKS) & F.col("again"))
    return proven.select("doc_id", "start", F.lit(1).alias("count"))


def remove_repeated(
    docs: DataFrame, scan: Callable[[list[bytes]], Scan], width: int, *, keep_first: bool, kept_as: str = "string"
) -> DataFrame:
    """``docs`` without what repeated windows of ``width`` units cover.

    With ``keep_first`` a window counts as repeated only if it also starts
    earlier: in a smaller ``doc_id``, or before it in the same document.
    Returns the columns of ``docs``, where ``text`` holds what is left (as
    ``kept_as``), and a column ``removal`` (``_removal`` if that is taken)
    with ``n_units``, ``n_removed`` and ``n_spans``, the maximal removed runs.
    """
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("bigint"), "text": F.col("text").cast("string")})
    runs = _runs(docs, scan, width, keep_first=keep_first)
    column, removal = free_name(docs, "runs"), free_name(docs, "removal")
    compared = _compared(docs, runs, column, scan, width, keep_first=keep_first)
    found = runs.where(F.col("state") != _ASKS).select("doc_id", "start", "count").unionByName(compared)
    names = [*docs.columns, removal]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SLICE):
            units = scan(utf8(batch.column("text")))
            row, fields = _listed(batch.column(column))
            end = np.cumsum(units.sizes)
            first = end - units.sizes
            change = np.zeros(int(units.sizes.sum()) + 1, dtype=np.int64)
            if len(row):
                start = fields[0] + first[row]
                np.add.at(change, np.minimum(start, end[row]), 1)
                np.add.at(change, np.minimum(start + fields[1] + width - 1, end[row]), -1)
            removed = np.cumsum(change)[:-1] > 0
            kept, counts = [], []
            for text, (a, b) in enumerate(zip(first.tolist(), end.tolist(), strict=True)):
                gone = removed[a:b]
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + bool(len(gone) and gone[0])
                kept.append(units.kept(text, ~gone))
                counts.append((b - a, int(np.count_nonzero(gone)), spans))
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array(kept, pa.binary())
            if kept_as == "string":
                columns["text"] = columns["text"].cast(pa.string())
            totals = [pa.array(x, pa.int64()) for x in zip(*counts, strict=True)]
            columns[removal] = pa.StructArray.from_arrays(totals, ["n_units", "n_removed", "n_spans"])
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    kinds = [f"`{name}` {kept_as if name == 'text' else kind}" for name, kind in docs.dtypes]
    result = f"{', '.join(kinds)}, `{removal}` struct<n_units: long, n_removed: long, n_spans: long>"
    return _with_runs(docs, found, column).mapInArrow(cut, result)
