"""Contact clusters by a matcher that learned from labelled duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmatch.functions.contact import email_key, phone_key
from recordmatch.functions.text import normalize_text, shingles
from recordmatch.operators.graph import connected_components
from recordmatch.operators.pair_model import fit_pairs, paired, star_candidates
from recordmatch.operators.similarity import jaccard_distance, materialize
from recordmatch.sources.store import write_result
from recordmatch.sources.tables import CONTACT_FIELDS, unique_contacts

#: A pair counts as one person from this probability on; wrong links join whole clusters, missed ones often don't matter.
MATCH_PROBABILITY = 0.9


def comparable_fields(contacts: DataFrame) -> DataFrame:
    """Contact fields as they are compared, NULL where nothing is given."""
    filled = lambda text: F.when(F.length(text) > 0, text)
    email = email_key("email")
    return contacts.select(
        "client_id",
        filled(normalize_text("client_name", "unicode")).alias("name"),
        filled(normalize_text("address", "unicode")).alias("address"),
        filled(normalize_text(F.regexp_extract("address", r",([^,]*,[^,]*)$", 1), "unicode")).alias("town"),
        email.alias("email"),
        F.regexp_extract(email, "^([^@]*)", 1).alias("mailbox"),
        phone_key("phone_number").alias("phone"),
    )


def with_sharing(fields: DataFrame) -> DataFrame:
    """Add under how many names an email and a phone number stand: many for a placeholder, few for a person's own."""
    for field in ("email", "phone"):
        names = fields.where(F.col(field).isNotNull()).groupBy(field).agg(F.approx_count_distinct("name").alias(f"{field}_names"))
        fields = fields.join(names, field, "left")
    return fields


def comparisons() -> dict[str, Column]:
    """How the fields of a pair of contacts compare, all from 0 to 1 or a logarithm."""
    a, b = (lambda name: F.col(f"a.{name}")), (lambda name: F.col(f"b.{name}"))
    both = lambda name: a(name).isNotNull() & b(name).isNotNull()
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    far = lambda name: F.when(both(name), jaccard_distance(shingles(a(name)), shingles(b(name))))
    distance = lambda name: F.coalesce(F.when(a(name) == b(name), 0.0).otherwise(far(name)), F.lit(0.5))
    digits = F.levenshtein(a("phone"), b("phone")) / F.greatest(F.length(a("phone")), F.length(b("phone")))
    names = lambda name: F.log(F.greatest(F.coalesce(a(name), F.lit(1)), F.lit(1)).cast("double"))
    found = {
        "name": distance("name"),
        "address": distance("address"),
        "town": flag(a("town") == b("town")),
        "email": flag(a("email") == b("email")),
        "mailbox": distance("mailbox"),
        "phone": F.when(both("phone"), digits).otherwise(0.5),
        "same_phone": flag(a("phone") == b("phone")),
        "shared_email": flag(a("email") == b("email")) * names("email_names"),
        "shared_phone": flag(a("phone") == b("phone")) * names("phone_names"),
    }
    return found | {f"no_{name}": (~both(name)).cast("double") for name in ("name", "address", "email", "phone")}


def learned_person_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every contact's person, by a model fitted on the labelled records with an odd ``duplicate_id``.

    Labels take part in the fit only.
    """
    contacts = materialize(unique_contacts(spark, folder, ["client_id", *CONTACT_FIELDS, "duplicate_id"]))
    fields = materialize(with_sharing(comparable_fields(contacts)))
    keys = {
        "email": F.col("email"),
        "phone": F.col("phone"),
        "address": F.col("address"),
        "name and town": F.concat("name", F.lit("|"), "town"),
    }
    found = comparisons()
    pairs = paired(star_candidates(fields, "client_id", keys), fields, "client_id")
    compared = materialize(pairs.select("id_a", "id_b", *(value.cast("double").alias(name) for name, value in found.items())))
    named = {name: F.col(name) for name in found}

    learnt = contacts.where("duplicate_id % 2 != 0").select("client_id", "duplicate_id")
    labelled = compared.join(learnt.toDF("id_a", "of_a"), "id_a").join(learnt.toDF("id_b", "of_b"), "id_b")
    model = fit_pairs(labelled, named, F.col("of_a") == F.col("of_b"))
    matched = compared.where(model.probability(list(named.values())) >= MATCH_PROBABILITY)
    persons = connected_components(matched, "id_a", "id_b").toDF("client_id", "min_id")
    clusters = contacts.select("client_id").join(persons, "client_id", "left").select("client_id", F.coalesce("min_id", "client_id").alias("min_id"))
    return write_result(spark, clusters, "learned_person_clusters")
