"""Labelled benchmark jobs: generated contacts, injected duplicates, the
single-field alterations, and the recall a matcher reaches on them.

The generator's size follows the stored tables: ``n`` is the number of
distinct contacts in the folder, and the duplicate tiers keep the ratio
5% / 3% / 2% / 1% of ``n``, so the generated benchmark grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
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
from recordmatch.operators.similarity import self_match
from recordmatch.plans.evaluation import score_pairs
from recordmatch.sources import synthetic
from recordmatch.sources.tables import contacts, read_table, unique_contacts

SEED = 1


def scaled_size(spark: SparkSession, folder: str) -> tuple[int, tuple[int, int, int, int]]:
    """``n`` = distinct contacts in the folder, tiers = 5/3/2/1 % of ``n``."""
    n = unique_contacts(spark, folder, ["client_id"]).count()
    return n, (n * 5 // 100, n * 3 // 100, n * 2 // 100, n // 100)


def generate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Fake contact originals ``1..n`` drawn from the word lists by weight."""
    n, _ = scaled_size(spark, folder)
    return synthetic.generate_contacts(spark, read_table(spark, folder, "vocab"), n, SEED)


def synthetic_records(spark: SparkSession, folder: str) -> DataFrame:
    """A shuffled benchmark table: originals plus altered copies in four tiers."""
    n, tiers = scaled_size(spark, folder)
    return synthetic.synthetic_records(spark, read_table(spark, folder, "vocab"), n, tiers, SEED)


def generated_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Truth-group sizes of a generated benchmark, to check against the tier rule."""
    records = synthetic_records(spark, folder)
    sizes = records.groupBy("duplicate_id").agg(F.count(F.lit(1)).alias("group_size"))
    return sizes.groupBy(F.col("group_size").cast("bigint").alias("group_size")).agg(
        F.count(F.lit(1)).cast("bigint").alias("groups")
    )


def customer_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts built from the customer table: id ``c_custkey + 1``, the
    customer's name, and generated address, email and phone."""
    ids = read_table(spark, folder, "customer").select(
        (F.col("c_custkey") + 1).cast("bigint").alias("client_id"), F.col("c_name").alias("_name")
    )
    return synthetic.contact_fields(ids, read_table(spark, folder, "vocab"), SEED, names="_name")


def inject_duplicates(spark: SparkSession, folder: str, tiers: tuple[int, int, int, int] = (50, 30, 20, 10)) -> DataFrame:
    """The customer-based contacts with altered copies appended in four tiers."""
    base = customer_contacts(spark, folder)
    return synthetic.inject_duplicates(base, read_table(spark, folder, "vocab"), tiers, SEED)


def customer_benchmark_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the matcher on the customer-based benchmark."""
    bench = inject_duplicates(spark, folder)
    groups, rep_pairs = self_match(bench, "client_id", list(synthetic.FIELDS))
    return score_pairs(groups, rep_pairs, bench).select("true_pairs", "found_pairs", "true_found", "precision", "recall")


def _unique(spark: SparkSession, folder: str, field: str) -> DataFrame:
    return unique_contacts(spark, folder, ["client_id", field]).where(F.col(field).isNotNull())


def corrupt_names(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Each contact name with one alteration applied, and which one."""
    recs = _unique(spark, folder, "client_name")
    slots = synthetic.vocab_slots(read_table(spark, folder, "vocab"))
    recs = synthetic.draw(recs, slots, "honorific", F.col("client_id"), seed, "honorific", "_honorific")
    key = F.col("client_id")
    kind = F.element_at(F.array(*[F.lit(a) for a in NAME_ALTERATIONS]), (uniform_int(seed, key, "name_kind", 5) + 1).cast("int"))
    letter = pick_char(UPPER, uniform_int(seed, key, "letter", 26))
    altered = alter_name(
        "client_name", F.col("kind"), letter, F.col("_honorific"), seeded_hash(seed, key, "typo_pos"),
        uniform_int(seed, key, "upper", 2) == 0,
    )
    return recs.withColumn("kind", kind).select(
        "client_id", F.col("client_name").alias("original"), altered.alias("altered"), "kind"
    )


def corrupt_emails(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Each email with its domain swapped for a free-mail domain."""
    recs = _unique(spark, folder, "email")
    slots = synthetic.vocab_slots(read_table(spark, folder, "vocab"))
    recs = synthetic.draw(recs, slots, "free_mail_domain", F.col("client_id"), seed, "new_domain", "_domain")
    return recs.select("client_id", F.col("email").alias("original"), email_swap_domain("email", F.col("_domain")).alias("altered"))


def corrupt_addresses(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Each address with the street before the first ', ' replaced."""
    recs = _unique(spark, folder, "address")
    slots = synthetic.vocab_slots(read_table(spark, folder, "vocab"))
    key = F.col("client_id")
    recs = synthetic.draw(recs, slots, "street_name", key, seed, "new_street", "_street")
    recs = synthetic.draw(recs, slots, "street_suffix", key, seed, "new_suffix", "_suffix")
    street = F.concat(
        (uniform_int(seed, key, "new_house", 9999) + 1).cast("string"), F.lit(" "), F.col("_street"), F.lit(" "), F.col("_suffix")
    )
    return recs.select("client_id", F.col("address").alias("original"), address_swap_street("address", street).alias("altered"))


def corrupt_phones(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Each phone with the first occurrence of one of its digits replaced."""
    recs = _unique(spark, folder, "phone_number")
    key = F.col("client_id")
    digit = pick_char("0123456789", uniform_int(seed, key, "new_digit", 10))
    altered = phone_swap_digit("phone_number", seeded_hash(seed, key, "digit_pick"), digit)
    return recs.select("client_id", F.col("phone_number").alias("original"), altered.alias("altered"))


def shuffled_contacts(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Every contact row with a seeded sort key; ordering by ``(sort_key,
    client_id)`` gives the same shuffle on any partitioning.

    Repeated deliveries are identical rows, so the copies of a row are
    counted (an aggregation, combined map-side) and numbered 1..m by
    ``explode``; copy ``k`` gets the key ``hash(seed, client_id, k)``. No
    window has to hold all copies of a client in one task.
    """
    cols = ["client_id", "client_name", "address", "email", "phone_number", "duplicate_id", "num_modifications"]
    copies = contacts(spark, folder).groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    numbered = copies.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_m").cast("int"))).alias("_k"))
    return numbered.select(*cols, F.xxhash64(F.lit(seed), "client_id", "_k").alias("sort_key"))
