from __future__ import annotations

import os

from recordmatch.plans import benchmark
from recordmatch.sources.tables import contacts


def test_shuffle_keeps_every_row_and_ignores_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    a = benchmark.shuffled_contacts(spark, folder)
    cols = [c for c in a.columns if c != "sort_key"]
    base = contacts(spark, folder).select(*cols)
    assert a.drop("sort_key").exceptAll(base).count() == 0 and base.exceptAll(a.drop("sort_key")).count() == 0
    order1 = [tuple(r) for r in a.orderBy("sort_key", "client_id").collect()]
    order2 = [tuple(r) for r in benchmark.shuffled_contacts(spark, folder).repartition(7).orderBy("sort_key", "client_id").collect()]
    assert order1 == order2
