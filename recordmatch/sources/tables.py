"""Readers for the tables the jobs run on.

Every reader takes the folder that holds the tables as an argument; each
table is one Parquet dataset named ``<table>.parquet`` inside it. Column
selection and filters written downstream are pushed into the Parquet scan by
Spark, so readers return the whole declared schema and let the optimizer
prune.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONTACT_FIELDS = ("client_name", "address", "email", "phone_number")

CONTACTS_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("duplicate_id", T.LongType()),
        T.StructField("num_modifications", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CONTACT_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("closed_at", T.TimestampType()),
    ]
)

CONTACT_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

SIGNUP_FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

DECLARED_SCHEMAS = {
    "contacts": CONTACTS_SCHEMA,
    "contact_batches": CONTACT_BATCHES_SCHEMA,
    "contact_changes": CONTACT_CHANGES_SCHEMA,
    "signup_feed": SIGNUP_FEED_SCHEMA,
}


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Fail unless every declared column is present with the declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def read_declared(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and check it against its declared schema."""
    return check_schema(read_table(spark, folder, name), DECLARED_SCHEMAS[name], name)


def contacts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contacts")


def one_per_key(df: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per key for tables whose rows with an equal key are copies.

    Because repeated rows are identical in every column, a plain ``distinct``
    over the needed columns removes them: it is a hash aggregate with
    map-side combine, and only the named columns are read from storage.
    """
    return (df.select(*columns) if columns else df).distinct()


def unique_contacts(spark: SparkSession, folder: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Contacts with one row per client_id (repeated deliveries are copies)."""
    return one_per_key(contacts(spark, folder), columns)
