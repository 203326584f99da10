"""One text under very many records on both sides of a match costs rows, not pairs of rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordmatch.functions.text import match_text
from recordmatch.operators.graph import connected_components
from recordmatch.plans.changes import _changed_edges

MANY = 100_000
NAME = "The Placeholder Company"


@pytest.fixture(scope="module")
def contacts(spark):
    """Contacts made up for the test: all but one carry one text."""
    shared = spark.range(1, MANY + 1).selectExpr("id AS client_id", f"'{NAME}' AS client_name")
    other = spark.createDataFrame([(MANY + 1, "Somebody Else Entirely")], "client_id long, client_name string")
    return shared.unionByName(other).selectExpr("*", "'1 High Street' AS address", "NULL AS email", "'555 0100' AS phone_number")


def test_changed_records(contacts):
    changed = contacts.where(f"client_id % 2 = 0 OR client_id > {MANY}")
    components = connected_components(_changed_edges(changed, contacts))
    assert components.agg(F.count("*"), F.max("component"), F.max("id")).first()[:] == (MANY, 1, MANY)
