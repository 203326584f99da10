"""A pair matcher that learns from labelled duplicates.

A fixed distance on whole texts misses copies with two altered fields and
can't tell a shared placeholder from a shared address. Here each field is
compared by itself, and a logistic model fitted on labelled pairs weighs the
comparisons. Three steps:

1. **Candidates.** Records that agree in a key, such as the email or the
   phone number, are each compared with the first record of that key. A key
   gives one pair a record, not all pairs among its holders, so a value that a
   third of all records carry costs no more than any other. Copies find their
   original through any field left intact, and clustering joins the rest.
2. **Fit.** Comparisons of pairs with known labels, by Spark ML.
3. **Score.** The fitted weights become one arithmetic expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def star_candidates(records: DataFrame, id_col: str, keys: Mapping[str, Column]) -> DataFrame:
    """``(id_a, id_b)``, each record with the smallest id that holds the same value of a key.

    Records for which a key is NULL take no part in it.
    """
    listed = F.array(*(F.struct(F.lit(name).alias("kind"), value.cast("string").alias("value")) for name, value in keys.items()))
    held = records.select(F.col(id_col).alias("id_b"), F.explode(listed).alias("key")).where("key.value IS NOT NULL")
    held = held.select("id_b", F.col("key.kind").alias("kind"), F.xxhash64("key.value").alias("value"))
    first = held.groupBy("kind", "value").agg(F.min("id_b").alias("id_a"))
    return held.join(first, ["kind", "value"]).where("id_a != id_b").select("id_a", "id_b").distinct()


def paired(pairs: DataFrame, records: DataFrame, id_col: str) -> DataFrame:
    """The pairs with both records as structs ``a`` and ``b``."""
    whole = F.struct(*(F.col(name) for name in records.columns if name != id_col))
    a = records.select(F.col(id_col).alias("id_a"), whole.alias("a"))
    b = records.select(F.col(id_col).alias("id_b"), whole.alias("b"))
    return pairs.join(b, "id_b").join(a, "id_a")


@dataclass(frozen=True)
class PairModel:
    """A logistic model as a weight for each comparison."""

    weights: tuple[float, ...]
    intercept: float

    def probability(self, comparisons: Sequence[Column]) -> Column:
        """How likely a pair with these comparisons is one entity."""
        terms = [F.lit(weight) * value for weight, value in zip(self.weights, comparisons, strict=True)]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))


def fit_pairs(pairs: DataFrame, comparisons: Mapping[str, Column], label: Column, *, penalty: float = 1e-4) -> PairModel:
    """Fit a model on labelled pairs.

    Weights are rounded to four decimals, so that the order in which Spark adds
    up a gradient doesn't show in the scores. Pairs with a NULL label are left
    out; without any others the model takes no pair for one entity.
    """
    rows = pairs.select(label.cast("double").alias("label"), *(value.cast("double").alias(name) for name, value in comparisons.items()))
    vectors = VectorAssembler(inputCols=list(comparisons), outputCol="features").transform(rows.where("label IS NOT NULL"))
    if vectors.isEmpty():
        return PairModel((0.0,) * len(comparisons), -math.inf)
    fitted = LogisticRegression(regParam=penalty, maxIter=100).fit(vectors.select("features", "label"))
    return PairModel(tuple(round(float(w), 4) for w in fitted.coefficients), round(float(fitted.intercept), 4))
