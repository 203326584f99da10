"""Near-duplicate detection for large record tables on Spark.

The main entry points for any table:

* :func:`duplicate_pairs` - exact near-duplicate pairs (Jaccard distance of
  character shingles below a threshold).
* :func:`cross_match` - the same between two tables.
* :func:`clusters_from_pairs` and :func:`connected_components` - clusters of
  a pair or edge table, labelled by their smallest id.
* :func:`kmeans_labels`, :func:`featurize` - count-vector features and labels.
* :func:`synthetic_records`, :func:`inject_duplicates` - labelled benchmarks.

The packaged jobs over a folder of tables live in :mod:`recordmatch.plans`
and :mod:`recordmatch.streaming`.
"""

from recordmatch.operators.graph import connected_components
from recordmatch.operators.similarity import cross_match, duplicate_pairs
from recordmatch.sources.synthetic import inject_duplicates, synthetic_records

__all__ = [
    "connected_components",
    "cross_match",
    "duplicate_pairs",
    "inject_duplicates",
    "synthetic_records",
]
