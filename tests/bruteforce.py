"""Plain-Python brute-force computations used to check the Spark jobs."""

from __future__ import annotations

import re
from itertools import combinations


def word_text(*fields) -> str:
    joined = "".join(f for f in fields if f is not None)
    return re.sub(r"[^A-Za-z0-9_]", "", joined).lower()


def shingle_set(text: str, n: int = 2) -> set[str]:
    return {text[i : i + n] for i in range(len(text) - n + 1)}


def exact_pairs(records: dict[int, str], threshold: float = 0.1, n: int = 2) -> dict[tuple[int, int], float]:
    """All unordered pairs ``a < b`` with Jaccard distance below ``threshold``."""
    sets = {k: shingle_set(t, n) for k, t in records.items()}
    out = {}
    for a, b in combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        if not sa or not sb:
            continue
        inter = len(sa & sb)
        d = 1 - inter / len(sa | sb)
        if d < threshold:
            out[(a, b)] = d
    return out


def components(edges) -> dict[int, int]:
    """Union-find: vertex -> smallest vertex of its component."""
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}
