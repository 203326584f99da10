"""Quality scores by a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics. Spark sums the
vectors and their products for each class, which gives the classes' means and
covariances over all labelled rows; only these sums, of fixed size, reach the
driver. Covariances are shrunk towards the pooled one and towards its diagonal,
which keeps them invertible and steady for small classes. A score compares the
log-densities of the two classes by Mahalanobis distances, with the Cholesky
factors computed once.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordmatch.llm.common import doc_columns, small_batches
from recordmatch.llm.html_text import STOP_WORDS

FEATURES = (
    "length", "word_length", "distinct_words", "stop_words", "symbols", "digits", "upper_case", "punctuation",
    "sentence_words", "line_words", "repeated_lines", "repeated_pairs", "word_entropy", "compression",
)
_SYMBOLS = re.compile(r"[#*$%&|<>{}\[\]\\^~_=+@/]")
_STOPS = re.compile(r"[.?!…]+(?=\s|$)")
_MARKS = re.compile(r"[.,;:!?'\"()-]")
_DIGITS = re.compile(r"\d")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")


def statistics(text: str) -> list[float]:
    """The transformed statistics of a text, in the order of ``FEATURES``.

    Shares enter by their square root and sizes by their logarithm, which
    brings both nearer to a normal distribution. A text without words gives zeros.
    """
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, chars = len(words), sum(map(len, words))
    counts = Counter(words)
    pairs = Counter(zip(words, words[1:], strict=False))
    lines = [line for line in text.split("\n") if line.strip()]
    data = text.encode("utf-8", "replace")
    return [
        math.log1p(n),
        math.log(chars / n),
        math.sqrt(len(counts) / n),
        math.sqrt(sum(k for word, k in counts.items() if word.lower().strip(".,;:!?") in STOP_WORDS) / n),
        math.sqrt(len(_SYMBOLS.findall(text)) / chars),
        math.sqrt(len(_DIGITS.findall(text)) / chars),
        math.sqrt(len(_UPPER.findall(text)) / chars),
        math.sqrt(len(_MARKS.findall(text)) / chars),
        math.log1p(n / (1 + len(_STOPS.findall(text)))),
        math.log1p(n / len(lines)),
        math.sqrt(1 - len(set(lines)) / len(lines)),
        math.sqrt(sum(k for k in pairs.values() if k > 1) / n),
        -sum(k * math.log(k / n) for k in counts.values()) / n / (1 + math.log(n)),
        math.log(len(data) / len(zlib.compress(data, 1))),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and a column for each of ``FEATURES``, from every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = np.array([statistics(text or "") for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", *FEATURES])

    return doc_columns(docs).mapInArrow(measure, ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)]))


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, class means, inverse Cholesky factors and log-density offsets."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray
    temperature: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        scaled = (rows - self.centre) / self.scale
        density = [
            offset - 0.5 * (((scaled - mean) @ whiten.T) ** 2).sum(axis=1)
            for mean, whiten, offset in zip(self.means, self.whiten, self.offsets, strict=True)
        ]
        margin = np.clip((density[1] - density[0]) / self.temperature, -700, 700)
        return 1 / (1 + np.exp(-margin))


def fit(labelled: DataFrame, label: str, *, pooled: float = 0.1, diagonal: float = 0.05) -> QualityModel:
    """Fit the two classes on all rows of ``labelled`` whose ``label`` is 0 or 1.

    ``pooled`` is the share of the pooled covariance in each class's, and
    ``diagonal`` that of its diagonal. Raises ``ValueError`` if a class has no rows.
    """
    products = list(combinations_with_replacement(range(len(FEATURES)), 2))
    sums = [F.sum(name) for name in FEATURES]
    sums += [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in products]
    rows = labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.count("*"), *sums).collect()
    found = {row[0]: row[1:] for row in rows}
    if set(found) != {0, 1}:
        raise ValueError("both labels need rows to learn from")
    size = len(FEATURES)
    counts = np.array([found[k][0] for k in (0, 1)], dtype=float)
    means = np.array([found[k][1 : size + 1] for k in (0, 1)]) / counts[:, None]
    covariances = np.zeros((2, size, size))
    for k in (0, 1):
        for (i, j), total in zip(products, found[k][size + 1 :], strict=True):
            covariances[k, i, j] = covariances[k, j, i] = total / counts[k] - means[k, i] * means[k, j]
    centre = counts @ means / counts.sum()
    within = np.tensordot(counts, covariances, 1) / counts.sum()
    between = np.tensordot(counts, (means - centre) ** 2, 1) / counts.sum()
    scale = np.sqrt(np.maximum(np.diag(within) + between, 1e-6))
    covariances /= np.outer(scale, scale)
    within /= np.outer(scale, scale)
    whiten, offsets = [], []
    for k in (0, 1):
        shrunk = (1 - pooled) * covariances[k] + pooled * within
        shrunk = (1 - diagonal) * shrunk + diagonal * np.diag(np.diag(shrunk)) + 1e-3 * np.eye(size)
        factor = np.linalg.cholesky(shrunk)
        whiten.append(np.linalg.inv(factor))
        offsets.append(math.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum())
    # Statistics of one text depend on each other; dividing by their number's root keeps scores off 0 and 1.
    return QualityModel(
        centre, scale, (means - centre) / scale, np.array(whiten), np.array(offsets), math.sqrt(size)
    )


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score, predicted`` for each row of :func:`document_statistics`.

    Every row has a score from 0 to 1, that of an empty text included;
    ``predicted`` is 1 from a half on.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = model.scores(np.column_stack([batch.column(name).to_numpy() for name in FEATURES]))
                columns = [batch.column("doc_id"), pa.array(found), pa.array((found >= 0.5).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    return measured.mapInArrow(rate, "doc_id long, score double, predicted int")
