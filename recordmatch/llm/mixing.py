"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is the number of documents it should have in the
mixture over the number it has. Each document draws its number of copies from
the Poisson distribution with that mean, by inverting the distribution at a
point that a hash of the seed and the document fixes. The draw needs no
random state, so a task that runs again gives the same copies.

A hash of each copy then deals it to a partition and a place within it, which
shuffles the mixture globally and evenly, however large one source is.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordmatch.llm.common import free_name

#: Rates above this would repeat a document hundreds of times; they point to a wrong weight.
MAX_RATE = 500.0
#: Points of the unit interval that the hash can reach.
_POINTS = 1 << 53


def poisson_steps(rate: float) -> list[float]:
    """``P(X <= k)`` for k = 0, 1, ... up to where it rounds to 1."""
    term = total = math.exp(-rate)
    steps = [total]
    while total < 1 - 1 / _POINTS and (term > 0) and (len(steps) <= rate or term > 1e-18):
        term *= rate / len(steps)
        total += term
        steps.append(total)
    return steps


def tempered_weights(docs: DataFrame, exponent: float = 0.7, source_col: str = "source") -> dict[str | None, float]:
    """Each source's document count to a power below 1, which raises the share of small sources.

    One row for each source reaches the driver, as the mixture's weights do.
    """
    return {row[0]: row[1] ** exponent for row in docs.groupBy(source_col).count().collect()}


def repetition_rates(
    counts: Mapping[str | None, int], weights: Mapping[str | None, float], total: float
) -> dict[str | None, float]:
    """Copies per document that give each weighted source its share of ``total`` documents."""
    if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError("weights must not be negative and need a positive sum")
    present = sum(weight for source, weight in weights.items() if counts.get(source))
    rates = {s: total * w / present / counts[s] for s, w in weights.items() if counts.get(s)}
    if rates and max(rates.values()) > MAX_RATE:
        raise ValueError(f"a source would be repeated more than {MAX_RATE:g} times")
    return rates


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    *,
    total: float | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each document so that sources reach their weights, in shuffled order.

    ``weights`` names every source of the mixture, ``None`` standing for NULL;
    others are left out. ``total`` is the mixture's expected number of
    documents, by default the number of those in the named sources. Returns
    the columns of ``docs``, a row for each copy. Equal ids in a source get
    equal numbers of copies. An empty table gives an empty mixture.
    """
    if not weights:
        raise ValueError("weights must name a source")
    named = [s for s in weights if s is not None]
    source = F.col(source_col)
    wanted = source.isin(named) | (source.isNull() if None in weights else F.lit(False))
    chosen = docs.where(F.coalesce(wanted, source.isNull() & F.lit(None in weights)))
    # One number for each named source reaches the driver.
    counts = {row[0]: row[1] for row in chosen.groupBy(source).count().collect()}
    rates = repetition_rates(counts, weights, sum(counts.values()) if total is None else total)

    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) / F.lit(float(_POINTS))
    steps = {name: F.array(*(F.lit(step) for step in poisson_steps(rate))) for name, rate in rates.items()}
    of_source = F.lit(None).cast("array<double>")
    if any(name is not None for name in steps):
        of_source = F.create_map(*(x for n, s in steps.items() if n is not None for x in (F.lit(n), s)))[source]
    if None in steps:
        of_source = F.when(source.isNull(), steps[None]).otherwise(of_source)
    drawn = F.size(F.filter(of_source, lambda step: step <= point))
    copy, place = free_name(docs, "copy"), free_name(docs, "place")
    return (
        chosen.withColumn(copy, F.explode(F.sequence(F.lit(1), F.when(drawn > 0, drawn))))
        .withColumn(place, F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(copy)))
        .repartition(F.col(place))
        .sortWithinPartitions(place)
        .drop(copy, place)
    )
