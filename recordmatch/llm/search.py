"""Exact BM25 top-k by sharded inverted indexes with block-max pruning.

Every task turns its documents into an inverted index and answers all queries
on it. Scores use statistics of the whole corpus, so the shards' results merge
into exactly what one index would give.

Within a shard a query first adds up the postings of its rarer terms. Terms
that many documents hold are not walked: their largest scores in each block of
documents bound what they can add. As in block-max WAND (Ding and Suel, "Faster
top-k document retrieval using block-max indexes", 2011), only blocks whose
bound reaches the k-th best score so far are scored in full.

Queries are answered many at a time, so that both the bounds and the full scores
of frequent terms are products of matrices. Queries with the same best block
need much the same blocks, and share a product. A task takes each query's k-th
best score along to its next shard.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordmatch.llm.common import doc_columns, open_store, small_batches, stored

BLOCK = 8
#: Queries that are scored by one product.
TOGETHER = 100
#: Text of one shard. Shards also end with Spark's Arrow batches.
SHARD_TEXT = 64 << 20
#: Scores closer than this count as equal and rank by ``doc_id``.
DECIMALS = 6

_NO_MARKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def terms(text: str | None) -> list[bytes]:
    """A text's words in lower case, split at white space and ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_NO_MARKS).split()


def _postings(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(term, document, frequency)`` in order of term, and the documents' lengths."""
    words = [terms(text) for text in texts]
    sizes = np.array([len(own) for own in words], dtype=np.int64)
    names = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, int(sizes.sum()))
    order = np.argsort(names, kind="stable")
    names, docs = names[order].view(np.int64), np.repeat(np.arange(len(sizes)), sizes)[order]
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (docs[1:] != docs[:-1])
    first = np.flatnonzero(new)
    return names[first], docs[first], np.diff(np.r_[first, len(names)]), sizes


class Shard:
    """The inverted index of some documents."""

    def __init__(self, doc_ids: np.ndarray, texts: list[str | None], average: float, k1: float, b: float) -> None:
        names, docs, frequency, sizes = _postings(texts)
        norm = k1 * (1 - b + b * sizes / average)
        self.impact = frequency * (k1 + 1) / (frequency + norm[docs])
        first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]]) if len(names) else np.empty(0, np.int64)
        self.bounds = np.r_[first, len(names)]
        order = np.argsort(names[first].view(np.uint64), kind="stable")
        self.terms, self.place = names[first].view(np.uint64)[order], order
        # Terms in many of the documents lie in rows over all documents, with a maximum for each block.
        held = np.diff(self.bounds)
        frequent = np.flatnonzero(held * 16 >= len(texts))
        self.row = np.full(len(first), -1)
        self.row[frequent] = np.arange(len(frequent))
        common = np.repeat(self.row, held)
        posting = np.flatnonzero(common >= 0)
        posting = posting[np.argsort(self.impact[posting], kind="stable")]
        strongest = np.full(len(texts), -1)
        strongest[docs[posting]] = common[posting]
        # Documents with the same strongest term and a like length lie together: their bounds are tight.
        order = np.lexsort((sizes, strongest))
        blocks = -(-len(texts) // BLOCK)
        self.doc_ids, self.docs = doc_ids[order], np.argsort(order)[docs]
        self.rows = np.zeros((blocks * BLOCK, len(frequent)))
        self.rows[self.docs[posting], common[posting]] = self.impact[posting]
        self.rows = self.rows.reshape(blocks, BLOCK, len(frequent))
        self.block_max = self.rows.max(axis=1)

    def search(
        self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, floors: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, the ids and scores of the ``k`` best documents that hold a wanted term, best first.

        A query is its distinct terms and their weights. Documents below its floor
        may be left out. Where ``k`` are found, the last one's score becomes the floor.
        """
        found = [(self.doc_ids[:0], np.empty(0))] * len(queries)
        if not len(self.terms) or not queries:
            return found
        query = np.repeat(np.arange(len(queries)), [len(wanted) for wanted, _ in queries])
        wanted, back = np.unique(np.concatenate([wanted for wanted, _ in queries]), return_inverse=True)
        at = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
        term = np.where(self.terms[at] == wanted, self.place[at], -1)[back]
        row = np.where(term >= 0, self.row[term], -1)
        weights = np.concatenate([weights for _, weights in queries])
        common, rare = row >= 0, (term >= 0) & (row < 0)
        wide = np.zeros((len(queries), self.rows.shape[2]))
        wide[query[common], row[common]] = weights[common]
        most = wide @ self.block_max.T
        term, weights, ends = term[rare], weights[rare], np.searchsorted(query[rare], np.arange(len(queries) + 1))
        order = np.argsort(most.argmax(axis=1), kind="stable")
        for start in range(0, len(order), TOGETHER):
            some = order[start : start + TOGETHER]
            partial = np.stack([self._walk(term[ends[q] : ends[q + 1]], weights[ends[q] : ends[q + 1]]) for q in some])
            for q, best in zip(some, self._best(wide[some], partial, most[some], k, floors[some]), strict=True):
                found[q] = best
                if len(best[1]) == k:
                    floors[q] = max(floors[q], best[1][-1])
        return found

    def _walk(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What these terms' postings add to each document, by block."""
        sizes = self.bounds[terms + 1] - self.bounds[terms]
        posting = np.arange(sizes.sum()) + np.repeat(self.bounds[terms] - (np.cumsum(sizes) - sizes), sizes)
        added = self.impact[posting] * np.repeat(weights, sizes)
        return np.bincount(self.docs[posting], weights=added, minlength=len(self.rows) * BLOCK).reshape(-1, BLOCK)

    def _best(
        self, wide: np.ndarray, partial: np.ndarray, most: np.ndarray, k: int, floors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The best documents of queries with the frequent terms' weights ``wide``, of which each block adds ``most``."""
        bound = partial.max(axis=2) + most
        least = floors.copy()
        likely = -(-k // BLOCK) + 1
        if likely < bound.shape[1]:
            for q, blocks in enumerate(np.argpartition(bound, -likely, axis=1)[:, -likely:]):
                scores = (partial[q, blocks] + self.rows[blocks] @ wide[q]).ravel()
                least[q] = max(least[q], np.partition(scores, -k)[-k])
        least -= 10.0**-DECIMALS
        blocks = np.flatnonzero((bound >= least[:, None]).any(axis=0))
        docs = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        frequent = wide @ self.rows[blocks].reshape(len(docs), wide.shape[1]).T
        full = partial[:, blocks].reshape(len(wide), len(docs)) + frequent
        for scores, enough in zip(full, least, strict=True):
            near = np.flatnonzero(scores >= max(enough, 10.0**-DECIMALS / 2))
            ids, scores = self.doc_ids[docs[near]], np.round(scores[near], DECIMALS)
            best = np.lexsort((ids, -scores))[:k]
            best = best[scores[best] > 0]
            yield ids[best], scores[best]


def term_statistics(docs: DataFrame) -> DataFrame:
    """``(term, documents, words)``: how many documents hold each term, and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SHARD_TEXT):
            names, _, frequency, _ = _postings(batch.column("text").to_pylist())
            if len(names):
                first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
                held, words = np.diff(np.r_[first, len(names)]), np.add.reduceat(frequency, first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (names[first], held, words)], ["term", "documents", "words"]
                )

    counted = docs.select("text").mapInArrow(count, "term long, documents long, words long")
    return counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))


def _weighted_queries(queries: DataFrame, statistics: DataFrame, documents: int) -> DataFrame:
    """``(query_id, terms, weights)``: each query's distinct terms that occur, with their inverse frequencies."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, query, _, _ = _postings(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(query)), pa.array(names)], ["query_id", "term"]
            )

    weight = F.log(1 + (F.lit(documents) - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    weighted = queries.mapInArrow(split, "query_id long, term long").distinct().join(statistics, "term")
    both = F.sort_array(F.collect_list(F.struct("term", weight.alias("weight"))))
    listed = weighted.groupBy("query_id").agg(both.alias("both"))
    return listed.select("query_id", F.col("both.term").alias("terms"), F.col("both.weight").alias("weights"))


def top_documents(docs: DataFrame, queries: DataFrame, *, k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id, rank, doc_id, score``.

    Both tables have ``doc_id`` and ``text``; a query's whole text counts, each
    distinct term once. Equal scores rank by ``doc_id``. Queries without a term
    that occurs have no rows, nor have documents that share no term with a
    query. Repeated documents each take a rank; queries with one id are one.

    The queries are written to the shared folder, from where each shard reads
    them file by file, so neither table needs to fit a task or the driver.
    """
    docs, queries = doc_columns(docs), doc_columns(queries).where("doc_id IS NOT NULL")
    statistics = stored(term_statistics(docs), "term_statistics")
    documents, words = docs.count(), statistics.agg(F.sum("words")).first()[0]
    average = max(1.0, (words or 0) / max(1, documents))
    files = stored(_weighted_queries(queries, statistics, documents), "queries").inputFiles()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[tuple[str, int], np.ndarray] = {}
        for batch in small_batches(batches, SHARD_TEXT):
            ids = batch.column("doc_id").to_numpy()
            shard = Shard(ids, batch.column("text").to_pylist(), average, k1, b)
            for file in files:
                store, path = open_store(file)
                for number, part in enumerate(pq.ParquetFile(store.open_input_file(path)).iter_batches(1000)):
                    wanted, weights = (part.column(c) for c in ("terms", "weights"))
                    asked = [
                        (wanted[at].values.to_numpy().view(np.uint64), weights[at].values.to_numpy())
                        for at in range(part.num_rows)
                    ]
                    found = shard.search(asked, k, floors.setdefault((file, number), np.zeros(part.num_rows)))
                    query = np.repeat(part.column("query_id").to_numpy(), [len(own) for own, _ in found])
                    columns = [query, *(np.concatenate(x) for x in zip(*found, strict=True))]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "doc_id", "score"])

    found = docs.where("doc_id IS NOT NULL").mapInArrow(answer, "query_id long, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
