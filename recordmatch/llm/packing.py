"""Best-fit packing of documents into fixed-capacity training sequences.

Documents are tokenized in parallel; only their lengths take part in packing.
Pieces are dealt over packing tasks, each of which packs online: a piece goes
to the open sequence with the least free room that still holds it. Open
sequences are kept by free room, and a bitset of the occupied rooms finds the
best fit in one operation. The number of open sequences is fixed: when a new
one is needed beyond it, the fullest closes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordmatch.llm.common import doc_columns, small_batches, stored
from recordmatch.llm.tokens import Encoder

#: Pieces of one packing task; only the last sequence or two of a task stay partly empty.
PIECES_PER_TASK = 400_000
#: Sequences that a packing task keeps open; with fewer, long pieces close before short ones can fill them.
OPEN_SEQUENCES = 250_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """The open sequences of one packing task, by their free room."""

    def __init__(self, capacity: int, most: int) -> None:
        self.capacity, self.most = capacity, most
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._rooms = 0  # bit r is set if an open sequence has r free places
        self._open = self._started = 0

    def _take(self, room: int) -> int:
        """Take out an open sequence with this free room."""
        sequence = self._by_room[room].pop()
        if not self._by_room[room]:
            self._rooms ^= 1 << room
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The ``(sequence, offset)`` of a piece of 1 to ``capacity`` tokens."""
        fitting = self._rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self._open == self.most:
                self._take((self._rooms & -self._rooms).bit_length() - 1)  # the fullest closes
            room, sequence = self.capacity, self._started
            self._started += 1
        if room > length:
            self._by_room[room - length].append(sequence)
            self._rooms |= 1 << (room - length)
            self._open += 1
        return sequence, self.capacity - room


def token_pieces(docs: DataFrame, tokenizer: str, *, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``(doc_id, piece, start, length, ids_crc32)``. A NULL or empty
    text has one piece that holds the end id.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(definition)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        for batch in small_batches(batches):
            rows = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                whole = np.frombuffer(ids + end, dtype=encoder.dtype).astype("<u4")
                for piece, start in enumerate(range(0, len(whole), capacity)):
                    part = whole[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return doc_columns(docs).mapInArrow(cut, _PIECES)


def pack(pieces: DataFrame, *, capacity: int, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with a ``length`` column.

    Any number of tasks pack at once, each about ``PIECES_PER_TASK`` pieces
    that a hash deals out, so no key gathers rows. Long pieces come first, which
    leaves short ones to fill what room is left. Packing is repeatable: a
    task that runs again after a lost executor gives the same places.
    """
    pieces = stored(pieces, "pieces")
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    columns = pieces.columns
    dealt = pieces.repartition(tasks, F.xxhash64(*columns)).sortWithinPartitions(F.desc("length"), *columns)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(capacity, open_sequences)
        for batch in batches:
            places = [sequences.place(length) for length in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([first + sequence for sequence, _ in places], pa.int64()),
                    pa.array([offset for _, offset in places], pa.int64()),
                ],
                [*columns, "sequence_id", "offset"],
            )

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return dealt.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer: str, *, end_id: int = 1, capacity: int = 4096, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``capacity``.

    Only documents longer than a sequence are cut. Returns one row for each
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    An empty table gives no rows; repeated rows are packed once each.
    """
    return pack(
        token_pieces(docs, tokenizer, end_id=end_id, capacity=capacity), capacity=capacity, open_sequences=open_sequences
    )
