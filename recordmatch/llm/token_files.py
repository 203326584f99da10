"""Token ids in Arrow files with random access to equal-length sequences.

A written corpus is a folder of file pairs, one pair for each range of ids:

* ``tokens-*.arrow``: record batches with two fixed-size-list columns, ``ids``
  and ``mask``. All documents' ids follow one another in ascending ``doc_id``
  order; only the end of a file's last sequence is padding, where ``mask`` is
  false. Every batch but the last holds ``ROWS`` sequences, so a sequence's
  place follows from its number, and a memory-mapped read copies nothing.
* ``documents-*.arrow``: ``doc_id``, ``start`` and ``n_tokens`` in the same order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordmatch.llm.common import doc_columns, open_store, small_batches
from recordmatch.llm.tokens import Encoder
from recordmatch.sources.store import output_root, write_table

#: Sequences in a record batch.
ROWS = 128

_MANIFEST = "tokens string, documents string, first_doc long, n_documents long, n_tokens long"
_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class TokenWriter:
    """Writes one file pair; documents come in their final order."""

    def __init__(self, tokens: str, documents: str, length: int, dtype: np.dtype) -> None:
        self.length, self.dtype = length, dtype
        self._schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self._sinks = []
        for path in (tokens, documents):
            store, inner = open_store(path)
            store.create_dir(inner.rpartition("/")[0], recursive=True)
            self._sinks.append(store.open_output_stream(inner))
        self._tokens = ipc.new_file(self._sinks[0], self._schema)
        self._documents = ipc.new_file(self._sinks[1], _INDEX)
        self._waiting: list[bytes] = []
        self._size = self.n_tokens = self.n_documents = 0

    def add(self, doc_ids: list[int], ids: list[bytes]) -> None:
        """Append documents with the bytes of their ids."""
        sizes = np.array([len(x) // self.dtype.itemsize for x in ids], dtype=np.int64)
        starts = self.n_tokens + np.cumsum(sizes) - sizes
        self._documents.write_batch(pa.record_batch([pa.array(doc_ids, pa.int64()), starts, sizes], schema=_INDEX))
        self.n_tokens += int(sizes.sum())
        self.n_documents += len(doc_ids)
        self._waiting += ids
        self._size += int(sizes.sum())
        if self._size >= ROWS * self.length:
            self._flush(last=False)

    def _flush(self, *, last: bool) -> None:
        every = np.frombuffer(b"".join(self._waiting), dtype=self.dtype)
        block = ROWS * self.length
        whole = len(every) if last else len(every) // block * block
        for start in range(0, whole, block):
            part = every[start : min(start + block, whole)]
            room = -len(part) % self.length
            mask = np.arange(len(part) + room) < len(part)
            part = np.concatenate([part, np.zeros(room, self.dtype)])
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (part, mask)]
            self._tokens.write_batch(pa.record_batch(lists, schema=self._schema))
        self._waiting = [every[whole:].tobytes()]
        self._size = len(every) - whole

    def close(self) -> None:
        self._flush(last=True)
        for x in (self._tokens, self._documents, *self._sinks):
            x.close()


class TokenReader:
    """Random access to one tokens file."""

    def __init__(self, path: str) -> None:
        store, inner = open_store(path)
        local = isinstance(store, fs.LocalFileSystem)
        self._file = ipc.open_file(pa.memory_map(inner) if local else store.open_input_file(inner))
        self.length = self._file.schema.field("ids").type.list_size
        self._last: tuple[int, np.ndarray] = (-1, np.empty(0))

    def _batch(self, number: int) -> np.ndarray:
        if self._last[0] != number:
            self._last = number, self._file.get_batch(number).column("ids").flatten().to_numpy()
        return self._last[1]

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence."""
        batch, row = self._file.get_batch(number // ROWS), number % ROWS
        ids, mask = (batch.column(name)[row].values for name in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> Iterator[np.ndarray]:
        """``count`` ids from place ``start`` on, in parts that lie in one batch each."""
        block = ROWS * self.length
        while count > 0:
            part = self._batch(start // block)[start % block :][:count]
            yield part
            start, count = start + len(part), count - len(part)


def write_tokens(
    docs: DataFrame, tokenizer: str, *, end_id: int = 1, length: int = 2048, path: str | None = None
) -> DataFrame:
    """Encode every document, append ``end_id``, and write the files under ``path``.

    By default ``path`` is a new folder in the session's shared storage.
    Returns the manifest: a row for each file pair with its first ``doc_id``,
    its numbers of documents and tokens, and ``start``, the tokens in all
    files before it. Each task attempt writes names of its own, and only
    those of the attempt that succeeded reach the manifest. NULL and empty
    texts hold the end id alone; repeated rows are written once each.
    """
    root = path or output_root(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, first = Encoder.shared(definition), None, None
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        tokens, documents = f"{root}/files/tokens-{name}", f"{root}/files/documents-{name}"
        for batch in small_batches(batches):
            ids = batch.column("doc_id").to_pylist()
            if writer is None:
                writer, first = TokenWriter(tokens, documents, length, encoder.dtype), ids[0]
            writer.add(ids, [x + end for x in encoder.encode([t or "" for t in batch.column("text").to_pylist()])])
        if writer is not None:
            writer.close()
            row = ([tokens], [documents], [first], [writer.n_documents], [writer.n_tokens])
            names = ["tokens", "documents", "first_doc", "n_documents", "n_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], names)

    ordered = doc_columns(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = write_table(ordered.mapInArrow(write, _MANIFEST), f"{root}/manifest")
    before = Window.orderBy("tokens").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Each document as the files hold it: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                reader = TokenReader(file["tokens"])
                store, inner = open_store(file["documents"])
                with store.open_input_file(inner) as source:
                    index = ipc.open_file(source)
                    for part in (index.get_batch(i) for i in range(index.num_record_batches)):
                        sums = []
                        for start, count in zip(part["start"].to_pylist(), part["n_tokens"].to_pylist(), strict=True):
                            crc = 0
                            for ids in reader.tokens(start, count):
                                crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                            sums.append(crc)
                        start = pa.array(part["start"].to_numpy() + file["start"])
                        columns = [part["doc_id"], start, part["n_tokens"], pa.array(sums, pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = max(1, manifest.count())
    return manifest.select("tokens", "documents", "start").repartition(files).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
