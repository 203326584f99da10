"""Column functions that alter contact fields the way real duplicates differ.

Every random choice is an input column (usually a hash of a seed, the row id
and a purpose), so an alteration is a pure expression: the same inputs give
the same output on any partitioning, with no Python in the loop. NULL inputs
stay NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five name alterations, in the order a uniform draw picks them.
NAME_ALTERATIONS = ("middle_initial", "prefix", "typo", "reverse", "case")

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_hash(seed: int, key: str | Column, purpose: str) -> Column:
    """A 64-bit hash of ``(seed, key, purpose)``: the source of every draw."""
    return F.xxhash64(F.lit(seed), _col(key), F.lit(purpose))


def uniform_int(seed: int, key: str | Column, purpose: str, n: int | Column) -> Column:
    """A draw in ``0..n-1``."""
    return F.pmod(seeded_hash(seed, key, purpose), n if isinstance(n, Column) else F.lit(n))


def pick_char(alphabet: str, index: Column) -> Column:
    """The character of ``alphabet`` at 0-based ``index``."""
    return F.substring(F.lit(alphabet), (index + 1).cast("int"), 1)


def _words(name: Column) -> Column:
    return F.split(F.trim(name), r"\s+", -1)


def _unless_blank(name: Column, altered: Column) -> Column:
    return F.when(F.length(F.trim(name)) == 0, name).otherwise(altered)


def name_middle_initial(name: str | Column, letter: Column) -> Column:
    """Two words become ``First X. Last``; other names get `` X.`` appended."""
    n = _col(name)
    words = _words(n)
    two = F.concat(F.element_at(words, 1), F.lit(" "), letter, F.lit(". "), F.element_at(words, 2))
    other = F.concat(n, F.lit(" "), letter, F.lit("."))
    return _unless_blank(n, F.when(F.size(words) == 2, two).otherwise(other))


def name_prefix(name: str | Column, honorific: Column) -> Column:
    """An honorific, a space, then the name (even if it already has one)."""
    n = _col(name)
    return _unless_blank(n, F.concat(honorific, F.lit(" "), n))


def name_typo(name: str | Column, position_hash: Column, letter: Column) -> Column:
    """One character position, possibly a space, overwritten by ``letter``."""
    n = _col(name)
    length = F.greatest(F.length(n), F.lit(1))
    pos = (F.pmod(position_hash, length) + 1).cast("int")
    return _unless_blank(n, F.overlay(n, letter, pos, F.lit(1)))


def name_reverse(name: str | Column) -> Column:
    """All words in reverse order, joined by ``", "``."""
    n = _col(name)
    return _unless_blank(n, F.array_join(F.reverse(_words(n)), ", "))


def name_case(name: str | Column, upper: Column) -> Column:
    """All upper case or all lower case."""
    n = _col(name)
    return _unless_blank(n, F.when(upper, F.upper(n)).otherwise(F.lower(n)))


def alter_name(name: str | Column, kind: Column, letter: Column, honorific: Column, position_hash: Column, upper: Column) -> Column:
    """Apply the alteration named by ``kind`` (one of :data:`NAME_ALTERATIONS`)."""
    n = _col(name)
    return (
        F.when(kind == "middle_initial", name_middle_initial(n, letter))
        .when(kind == "prefix", name_prefix(n, honorific))
        .when(kind == "typo", name_typo(n, position_hash, F.lower(letter)))
        .when(kind == "reverse", name_reverse(n))
        .otherwise(name_case(n, upper))
    )


def email_swap_domain(email: str | Column, domain: Column) -> Column:
    """Keep the part before the only '@' and put ``domain`` after it; emails
    without exactly one '@' are returned unchanged."""
    e = _col(email)
    one_at = F.size(F.split(e, "@", -1)) == 2
    return F.when(one_at, F.concat(F.substring_index(e, "@", 1), F.lit("@"), domain)).otherwise(e)


def address_swap_street(address: str | Column, street: Column) -> Column:
    """Replace everything before the first ``", "`` with ``street``; an
    address without one becomes ``street + ", "``."""
    a = _col(address)
    cut = F.instr(a, ", ")
    rest = F.substring(a, (cut + 2).cast("int"), F.greatest(F.length(a), F.lit(1)))
    return F.when(a.isNull(), a).when(cut > 0, F.concat(street, F.lit(", "), rest)).otherwise(F.concat(street, F.lit(", ")))


def phone_swap_digit(phone: str | Column, pick_hash: Column, new_digit: Column) -> Column:
    """Pick one of the phone's digit characters, then replace the first
    occurrence of that digit value with ``new_digit`` (which may be equal).
    A phone without digits is unchanged."""
    p = _col(phone)
    digits = F.regexp_extract_all(p, F.lit("[0-9]"), 0)
    n = F.size(digits)
    chosen = F.element_at(digits, (F.pmod(pick_hash, F.greatest(n, F.lit(1))) + 1).cast("int"))
    return F.when(n > 0, F.overlay(p, new_digit, F.instr(p, chosen), F.lit(1))).otherwise(p)
