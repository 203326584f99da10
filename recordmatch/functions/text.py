"""Column functions that turn record fields into match text, tokens and shingles.

Everything here is a ``Column -> Column`` expression built from Spark's own
string and array functions, so it stays inside whole-stage code generation and
needs no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by each cleanup mode before lower-casing.
#   word    : everything outside ASCII letters, digits and underscore
#   unicode : everything that is not a Unicode letter, Unicode number or underscore
#   compat  : only lower-case 's' and upper-case 'W' (the effect of an
#             under-escaped '[\s\W]' pattern in older pipelines)
CLEANUP_PATTERNS = {
    "word": r"[^A-Za-z0-9_]",
    "unicode": r"[^\p{L}\p{N}_]",
    "compat": r"[sW]",
}

MODES = tuple(CLEANUP_PATTERNS)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_fields(cols: Sequence[str | Column]) -> Column:
    """Join the fields in order with no separator; a NULL field counts as empty.

    Without a separator, shingles can span two fields, which is what makes
    ``("ab", "cd")`` and ``("a", "bcd")`` the same text.
    """
    return F.concat_ws("", *[_col(c).cast("string") for c in cols])


def normalize_text(text: str | Column, mode: str = "word") -> Column:
    """Delete the mode's character class, then lower-case.

    ``compat`` additionally turns every white-space character into one space
    and drops trailing white space, as a whitespace tokenizer followed by a
    space join does.
    """
    if mode not in CLEANUP_PATTERNS:
        raise ValueError(f"unknown cleanup mode {mode!r}; expected one of {MODES}")
    cleaned = F.lower(F.regexp_replace(_col(text), CLEANUP_PATTERNS[mode], ""))
    if mode == "compat":
        cleaned = F.regexp_replace(F.regexp_replace(cleaned, r"\s+$", ""), r"\s", " ")
    return cleaned


def match_text(cols: Sequence[str | Column], mode: str = "word") -> Column:
    """Normalized match text of a record: never NULL, possibly empty."""
    return normalize_text(concat_fields(cols), mode)


def word_tokens(text: str | Column) -> Column:
    """Lower-case and split at every single white-space character.

    Leading and inner empty tokens stay, trailing ones are dropped, an empty
    text gives ``[""]`` and an all-white-space text gives ``[]``.
    """
    lowered = F.lower(_col(text))
    stripped = F.regexp_replace(lowered, r"\s+$", "")
    tokens = F.split(stripped, r"\s", -1)
    return F.when((F.length(lowered) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>")).otherwise(
        tokens
    )


def join_tokens(tokens: str | Column) -> Column:
    """Rejoin tokens with single spaces."""
    return F.concat_ws(" ", _col(tokens))


def char_tokens(text: str | Column) -> Column:
    """One lower-case token per character, spaces included; ``""`` gives ``[]``."""
    return F.array_remove(F.split(F.lower(_col(text)), "", -1), "")


def char_ngrams(text: str | Column, n: int = 2) -> Column:
    """Every substring of ``n`` consecutive characters, in order, repeats kept.

    A look-ahead captures the window and the match itself takes one character,
    which keeps characters above U+FFFF whole; texts shorter than ``n`` give ``[]``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return F.regexp_extract_all(_col(text), F.lit(f"(?s)(?=(.{{{n}}}))."), 1)


def spaced_ngrams(tokens: str | Column, n: int = 2) -> Column:
    """Sliding n-grams of a token array joined by one space (``"a b"``)."""
    arr = _col(tokens)
    count = F.size(arr) - n + 1
    idx = F.sequence(F.lit(1), F.greatest(count, F.lit(1)))
    grams = F.transform(idx, lambda i: F.array_join(F.slice(arr, i, n), " "))
    return F.when(count >= 1, grams).otherwise(F.array().cast("array<string>"))


def shingles(text: str | Column, n: int = 2) -> Column:
    """The set of distinct ``n``-character shingles, in order of first occurrence."""
    return F.array_distinct(char_ngrams(text, n))


def sorted_shingles(text: str | Column, n: int = 2) -> Column:
    """The set of distinct ``n``-character shingles, sorted by code point."""
    return F.sort_array(F.array_distinct(char_ngrams(text, n)))


def spaced_bigrams(text: str | Column) -> Column:
    """Character bigrams written ``"a b"``, the term form of hashed counts.

    Each bigram's two characters are split by one space. Built from the
    look-ahead bigrams with a per-element expression, which works for any
    text, including spaces and punctuation.
    """
    return F.transform(char_ngrams(text, 2), lambda g: F.concat(F.substring(g, 1, 1), F.lit(" "), F.substring(g, 2, 1)))


def spaced_word_bigrams(text: str | Column) -> Column:
    """``"a b"`` bigram terms of a text made only of ``[A-Za-z0-9_]`` (a
    ``word``-mode match text), without any per-element function: the bigrams
    are joined by commas, a space is put inside each, and the result split."""
    joined = F.array_join(char_ngrams(text, 2), ",")
    spaced = F.regexp_replace(joined, r"(\w)(\w)", "$1 $2")
    return F.when(F.length(joined) > 0, F.split(spaced, ",", -1)).otherwise(F.array().cast("array<string>"))
