"""Selection of the documents that look most like a target set.

Data selection by importance resampling (Xie et al., 2023) models the corpus
and the target as bags of hashed word n-grams. A document's weight is its mean
log ratio of the two, and adding Gumbel noise to the weights before taking the
largest draws documents without replacement in proportion to them.

Words come from a pre-tokeniser of the tokenizers library: an untrained split
that returns each word with its place. Windows over those places are the
n-grams; their checksums name the buckets of both histograms.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordmatch.llm.common import doc_columns, small_batches, stored

#: Letters a-z, digits and all characters from U+0080 on; texts are lower-cased first.
WORD = r"[^\x{00}-\x{2F}\x{3A}-\x{60}\x{7B}-\x{7F}]+"
_FEATURES = "doc_id long, n_words long, n_features long, buckets array<int>, counts array<int>"


def word_spans(text: str, split) -> tuple[str, list[tuple[int, int]]]:
    """The words joined by single spaces, and where each lies in that text."""
    words = [word for word, _ in split(text)]
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    return " ".join(words), [(end - len(word), end) for word, end in zip(words, ends.tolist(), strict=True)]


def windows(text: str, split, longest: int) -> tuple[int, Counter]:
    """The number of words, and how often each run of 1 to ``longest`` words occurs."""
    if longest == 1:
        found = Counter([word for word, _ in split(text)])
        return found.total(), found
    joined, spans = word_spans(text, split)
    found = Counter()
    for size in range(1, longest + 1):
        pairs = zip(spans, spans[size - 1 :], strict=False)
        found.update([joined[start:end] for (start, _), (_, end) in pairs])
    return len(spans), found


def hashed_features(docs: DataFrame, *, longest: int, buckets: int) -> DataFrame:
    """``(doc_id, n_words, n_features, buckets, counts)``: each text's histogram of hashed word runs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Regex, pre_tokenizers

        split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True).pre_tokenize_str
        for batch in small_batches(batches):
            rows = []
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                n_words, found = windows((text or b"").lower().decode(), split, longest)  # bytes lower A-Z only
                sums: dict[int, int] = {}
                for run, count in found.items():
                    bucket = zlib.crc32(run.encode()) % buckets
                    sums[bucket] = sums.get(bucket, 0) + count
                rows.append((n_words, found.total(), list(sums), list(sums.values())))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "buckets", "counts"])

    return doc_columns(docs).mapInArrow(read, _FEATURES)


def histogram(features: DataFrame, buckets: int) -> list[int]:
    """All features' counts by bucket; one number for each bucket reaches the driver."""
    each = features.select(F.explode(F.arrays_zip("buckets", "counts")).alias("f"))
    sums = dict(each.groupBy("f.buckets").agg(F.sum("f.counts")).collect())
    return [sums.get(bucket, 0) for bucket in range(buckets)]


def gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    of_corpus, of_target, buckets = sum(corpus), sum(target), len(corpus)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (of_corpus + buckets) / ((s + 1) * (of_target + buckets))))
            for s, t in zip(corpus, target, strict=True)
        ],
        dtype=np.int64,
    )


def weighted(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: the mean gain over each document's features, rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            found = gain[lists.flatten().to_numpy()] * batch.column("counts").flatten().to_numpy()
            upto = np.r_[0, np.cumsum(found)]
            end = np.cumsum(sizes)
            n = batch.column("n_features").to_numpy()
            weight = (upto[end] - upto[end - sizes]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "n_words", "n_features")), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, rounded down, fixed by the seed and the id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def ranked(scored: DataFrame, *, percent: int) -> DataFrame:
    """Add ``rank`` to the ``percent`` of all ``eligible`` rows with the highest ``score``, ties to the smaller ``doc_id``.

    Scores are whole thousandths of logarithms, so there are fewer than 100,000
    different ones, however many documents. Ranks follow from the counts of
    those and from each row's place among its equals.
    """
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    levels = levels.select(
        "score",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"),
        F.floor(F.sum("n").over(every) * percent / 100).alias("drawn"),
    )
    equals = Window.partitionBy("eligible", "score").orderBy("doc_id")
    rank = F.col("above") + F.row_number().over(equals)
    placed = scored.join(levels, "score", "left").withColumn("rank", rank.cast("bigint"))
    return placed.withColumn("rank", F.when(F.col("eligible") & (F.col("rank") <= F.col("drawn")), F.col("rank"))).drop("above", "drawn")


def resample_towards(
    docs: DataFrame, target: DataFrame, *, percent: int = 10, longest: int = 1, buckets: int = 10_000, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Draw ``percent`` of the documents in proportion to how much they look like ``target``.

    Returns ``doc_id, n_words, n_features, weight, score, eligible, rank`` for
    every row: ``rank`` counts the drawn ones from 1 and is NULL for others. A
    document is ``eligible`` if it has ``min_words`` words; features are all runs
    of 1 to ``longest`` words, repeats included. NULL and empty texts have none
    and weigh 0. Rows with equal ``doc_id`` and text get equal scores and are
    drawn one by one. Without a target, all shares come from the smoothing.
    """
    features = stored(hashed_features(docs, longest=longest, buckets=buckets), "hashed_features")
    wanted = hashed_features(target, longest=longest, buckets=buckets)
    gain = gains(histogram(features, buckets), histogram(wanted, buckets))
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    scored = weighted(features, gain).withColumns({"score": score, "eligible": F.col("n_words") >= min_words})
    return ranked(stored(scored, "importance"), percent=percent)
