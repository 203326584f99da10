"""Repeatable synthetic contacts and labelled duplicates, built as Spark jobs.

Values are drawn from a ``vocab`` table ``(kind, value, weight)`` by weight.
Each kind's weights are laid out over :data:`SLOTS` equal slots (a value owns
the slots whose centre falls in its share of the cumulative weight), and a
draw is an equi-join of ``hash(seed, id, purpose) mod SLOTS`` against that
slot table. The slot table has exactly ``SLOTS`` rows per kind whatever the
data size, so it is broadcast.

Duplicates follow four tiers ``(d0, d1, d2, d3)``: the original at 0-based
position ``i < d0`` gets ``1 + [i<d1] + [i<d2] + d3*[i=0]`` copies, each made
from the original, with 0, 1 or 2 of its four text fields altered (odds
0.4, 0.4, 0.2). Copies take the ids after the largest existing id, in order
of position and copy number, and carry the original's id as ``duplicate_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordmatch.functions.corrupt import (
    NAME_ALTERATIONS,
    UPPER,
    address_swap_street,
    alter_name,
    email_swap_domain,
    phone_swap_digit,
    pick_char,
    seeded_hash,
    uniform_int,
)

# Slots per vocabulary kind: the resolution of weighted draws.
SLOTS = 1 << 14

CONTACT_COLUMNS = (
    "client_id",
    "client_name",
    "address",
    "email",
    "phone_number",
    "duplicate_id",
    "num_modifications",
)
FIELDS = ("client_name", "address", "email", "phone_number")


def vocab_slots(vocab: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``(kind, slot, value)`` with exactly ``slots`` rows per kind.

    The vocabulary has a fixed, small size, so ranking it per kind is cheap.
    """
    v = vocab.select("kind", "value", "weight").where(F.col("weight") > 0).distinct()
    order = Window.partitionBy("kind").orderBy("value")
    cum = v.withColumn("hi", F.sum("weight").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cum = cum.withColumn("lo", F.lag("hi", 1, 0.0).over(order)).withColumn(
        "total", F.max("hi").over(Window.partitionBy("kind"))
    )
    lo = F.ceil(F.col("lo") / F.col("total") * slots - 0.5).cast("int")
    hi = F.when(F.col("hi") >= F.col("total"), F.lit(slots)).otherwise(
        F.ceil(F.col("hi") / F.col("total") * slots - 0.5).cast("int")
    )
    spans = cum.select("kind", "value", lo.alias("lo"), hi.alias("hi")).where(F.col("hi") > F.col("lo"))
    return spans.select("kind", "value", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("slot"))


def draw(df: DataFrame, slots: DataFrame, kind: str, key: str | Column, seed: int, purpose: str, out: str) -> DataFrame:
    """Add column ``out``: a ``kind`` value drawn by weight for each row."""
    slot_col = f"_slot_{purpose}"
    table = slots.where(F.col("kind") == kind).select(F.col("slot").alias(slot_col), F.col("value").alias(out))
    keyed = df.withColumn(slot_col, uniform_int(seed, key, purpose, SLOTS).cast("int"))
    # Exactly SLOTS rows per kind: a bounded table, safe to broadcast.
    return keyed.join(F.broadcast(table), slot_col, "left").drop(slot_col)


def _ascii_local(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), "[^a-z0-9]", "")


def contact_fields(ids: DataFrame, vocab: DataFrame, seed: int = 1, names: str | None = None) -> DataFrame:
    """Fake name, address, email and phone for every ``client_id`` of ``ids``.

    ``names``, if given, is a column of ``ids`` used as the name instead of a
    drawn one.
    """
    slots = vocab_slots(vocab)
    key = F.col("client_id")
    df = ids
    for kind, purpose in (
        ("first_name", "first"),
        ("last_name", "last"),
        ("street_name", "street"),
        ("street_suffix", "suffix"),
        ("city", "city"),
        ("region_code", "region"),
        ("free_mail_domain", "free_domain"),
        ("mail_domain", "org_domain"),
    ):
        df = draw(df, slots, kind, key, seed, purpose, f"_{purpose}")
    first, last = F.col("_first"), F.col("_last")
    name = F.col(names) if names else F.concat_ws(" ", first, last)
    number = (uniform_int(seed, key, "house", 9999) + 1).cast("string")
    postcode = F.lpad(uniform_int(seed, key, "postcode", 100000).cast("string"), 5, "0")
    address = F.concat(
        number, F.lit(" "), F.col("_street"), F.lit(" "), F.col("_suffix"), F.lit(", "),
        F.col("_city"), F.lit(", "), F.col("_region"), F.lit(" "), postcode,
    )
    if names:  # the email is built from the given name's first and last word
        words = F.split(F.trim(name), r"\s+")
        first = F.coalesce(F.get(words, F.lit(0)), F.lit(""))
        last = F.when(F.size(words) > 1, F.element_at(words, -1)).otherwise("")
    fa, la = _ascii_local(first), _ascii_local(last)
    style = uniform_int(seed, key, "email_style", 3)
    local = (
        F.when(style == 0, F.concat_ws(".", fa, F.nullif(la, F.lit(""))))
        .when(style == 1, F.when(F.length(la) > 0, F.concat(F.substring(fa, 1, 1), la)).otherwise(fa))
        .otherwise(F.concat(fa, (uniform_int(seed, key, "email_num", 90) + 10).cast("string")))
    )
    local = F.when(F.length(F.regexp_replace(local, "[^a-z0-9]", "")) > 0, local).otherwise(
        F.concat(F.lit("user"), key.cast("string"))
    )
    domain = F.when(uniform_int(seed, key, "domain_kind", 2) == 0, F.col("_free_domain")).otherwise(
        F.col("_org_domain")
    )
    area = (uniform_int(seed, key, "area", 800) + 200).cast("string")
    line = F.lpad(uniform_int(seed, key, "line", 10000).cast("string"), 4, "0")
    phone_style = uniform_int(seed, key, "phone_style", 3)
    phone = (
        F.when(phone_style == 0, F.concat(area, F.lit("-555-"), line))
        .when(phone_style == 1, F.concat(F.lit("("), area, F.lit(") 555-"), line))
        .otherwise(F.concat(area, F.lit(".555."), line))
    )
    keep = [c for c in ids.columns if c not in ("client_id", names)]
    return df.select(
        F.col("client_id").cast("bigint").alias("client_id"),
        name.alias("client_name"),
        address.alias("address"),
        F.concat(local, F.lit("@"), domain).alias("email"),
        phone.alias("phone_number"),
        *keep,
    )


def generate_contacts(spark: SparkSession, vocab: DataFrame, n: int, seed: int = 1) -> DataFrame:
    """``n`` fake originals with ids ``1..n`` (the seven-column contact table)."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("client_id"))
    return contact_fields(ids, vocab, seed).select(
        "client_id", *FIELDS, F.col("client_id").alias("duplicate_id"), F.lit(0).cast("bigint").alias("num_modifications")
    )


def tier_row_count(n: int, d0: int, d1: int, d2: int, d3: int) -> int:
    """Rows produced by the tier rule for ``n`` originals."""
    return n + d0 + min(d0, d1) + min(d0, d2) + (d3 if d0 > 0 else 0)


def _copies(positioned: DataFrame, max_id: Column, tiers: Sequence[int]) -> DataFrame:
    """Copy rows for originals with a 0-based ``pos`` below ``d0``.

    Position i has a copy, one more below ``d1`` and one below ``d2``; position
    0 has ``d3`` more. Copies are numbered in order of position, and each works
    out its position from its number, so those of position 0 start out spread
    over all tasks.
    """
    d0, d1, d2, d3 = tiers
    low, high = min(d1, d2), max(d1, d2)
    number = F.col("id")
    rest = number - d3  # its number if position 0 had no extra copies
    pos = (
        F.when(number < 1 + (d1 > 0) + (d2 > 0) + d3, F.lit(0))
        .when(rest < 3 * low, F.floor(rest / 3))
        .when(rest < 2 * high + low, F.floor((rest - low) / 2))
        .otherwise(rest - low - high)
    )
    copies = positioned.sparkSession.range(tier_row_count(0, *tiers)).select(number, pos.cast("bigint").alias("pos"))
    return copies.join(positioned.where(F.col("pos") < d0), "pos").select(
        (max_id + number + 1).cast("bigint").alias("copy_id"),
        F.col("client_id").alias("duplicate_id"),
        *FIELDS,
    )


def alter_copies(copies: DataFrame, vocab: DataFrame, seed: int = 1) -> DataFrame:
    """Alter 0, 1 or 2 distinct fields of each copy (odds 0.4, 0.4, 0.2).

    ``num_modifications`` counts the fields chosen for alteration, even if an
    alteration happens to leave the value unchanged.
    """
    slots = vocab_slots(vocab)
    key = F.col("client_id")
    df = copies.withColumnRenamed("copy_id", "client_id")
    df = draw(df, slots, "honorific", key, seed, "honorific", "_honorific")
    df = draw(df, slots, "free_mail_domain", key, seed, "new_domain", "_new_domain")
    df = draw(df, slots, "street_name", key, seed, "new_street", "_new_street")
    df = draw(df, slots, "street_suffix", key, seed, "new_suffix", "_new_suffix")
    u = uniform_int(seed, key, "mod_count", 10)
    k = F.when(u < 4, 0).when(u < 8, 1).otherwise(2)
    ranked = F.array_sort(
        F.array(*[F.struct(seeded_hash(seed, key, f"pick_{f}").alias("h"), F.lit(f).alias("f")) for f in FIELDS])
    )
    chosen = F.slice(F.transform(ranked, lambda s: s["f"]), 1, 2)
    df = df.withColumn("_k", k).withColumn("_chosen", F.slice(chosen, 1, F.greatest(F.col("_k"), F.lit(1))))

    def picked(f: str) -> Column:
        return (F.col("_k") > 0) & F.array_contains("_chosen", f)

    kind = F.element_at(F.array(*[F.lit(a) for a in NAME_ALTERATIONS]), (uniform_int(seed, key, "name_kind", 5) + 1).cast("int"))
    letter = pick_char(UPPER, uniform_int(seed, key, "letter", 26))
    street = F.concat(
        (uniform_int(seed, key, "new_house", 9999) + 1).cast("string"), F.lit(" "),
        F.col("_new_street"), F.lit(" "), F.col("_new_suffix"),
    )
    name = alter_name(
        "client_name", kind, letter, F.col("_honorific"), seeded_hash(seed, key, "typo_pos"),
        uniform_int(seed, key, "upper", 2) == 0,
    )
    digit = pick_char("0123456789", uniform_int(seed, key, "new_digit", 10))
    return df.select(
        "client_id",
        F.when(picked("client_name"), name).otherwise(F.col("client_name")).alias("client_name"),
        F.when(picked("address"), address_swap_street("address", street)).otherwise(F.col("address")).alias("address"),
        F.when(picked("email"), email_swap_domain("email", F.col("_new_domain"))).otherwise(F.col("email")).alias("email"),
        F.when(picked("phone_number"), phone_swap_digit("phone_number", seeded_hash(seed, key, "digit_pick"), digit))
        .otherwise(F.col("phone_number"))
        .alias("phone_number"),
        "duplicate_id",
        F.col("_k").cast("bigint").alias("num_modifications"),
    )


def _check_tiers(tiers: Sequence[int], n: int | None = None) -> tuple[int, int, int, int]:
    if len(tiers) != 4 or any(t < 0 for t in tiers):
        raise ValueError("tiers are four non-negative counts (d0, d1, d2, d3)")
    if n is not None and tiers[0] > n:
        raise ValueError(f"d0 = {tiers[0]} exceeds the {n} originals")
    return tuple(int(t) for t in tiers)


def synthetic_records(
    spark: SparkSession, vocab: DataFrame, n: int, tiers: Sequence[int] = (0, 0, 0, 0), seed: int = 1
) -> DataFrame:
    """Originals ``1..n`` plus labelled, altered copies in four tiers, in a
    seeded shuffled order."""
    tiers = _check_tiers(tiers, n)
    originals = generate_contacts(spark, vocab, n, seed)
    positioned = originals.select("*", (F.col("client_id") - 1).alias("pos"))
    copies = alter_copies(_copies(positioned, F.lit(n), tiers), vocab, seed)
    rows = originals.unionByName(copies)
    return shuffle_rows(rows, seed)


def inject_duplicates(records: DataFrame, vocab: DataFrame, tiers: Sequence[int] = (50, 30, 20, 10), seed: int = 1) -> DataFrame:
    """Append altered copies of some rows of a contact table (``client_id``
    and the four text fields) in four tiers.

    Positions are the rank of ``client_id``; only the ``d0`` smallest ids are
    ranked (a top-k of ``d0`` rows), never the whole table.
    """
    tiers = _check_tiers(tiers)
    base = records.select("client_id", *FIELDS)
    stats = base.agg(F.count(F.lit(1)).alias("n"), F.max("client_id").alias("m")).first()
    if tiers[0] > stats["n"]:
        raise ValueError(f"d0 = {tiers[0]} exceeds the {stats['n']} originals")
    head = base.orderBy("client_id").limit(tiers[0]) if tiers[0] else base.limit(0)
    positioned = head.select("*", (F.row_number().over(Window.orderBy("client_id")) - 1).alias("pos"))
    copies = alter_copies(_copies(positioned, F.lit(stats["m"] or 0), tiers), vocab, seed)
    originals = base.select(
        "client_id", *FIELDS, F.col("client_id").alias("duplicate_id"), F.lit(0).cast("bigint").alias("num_modifications")
    )
    return originals.unionByName(copies)


def shuffle_rows(df: DataFrame, seed: int = 1, key: str = "client_id") -> DataFrame:
    """A seeded random order that does not depend on partitioning."""
    return df.orderBy(seeded_hash(seed, key, "order"), F.col(key))
