"""Pairs of a group with very many records are made by many tasks."""

from pyspark.sql import functions as F

from recordmatch.operators.similarity import duplicate_pairs
from recordmatch.plans.review import cluster_spread


def _largest_share(pairs):
    made = [row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()]
    return sum(made), max(made) / sum(made)


def test_pairs_of_one_text_and_its_near_texts_are_spread(spark):
    # 1,500 invented records carry one text, and 20 others texts that match it.
    name = F.when(F.col("id") < 1500, "mariana delacroix north harbour road").otherwise(
        F.concat(F.lit("mariana delacroix north harbour road"), F.col("id") % 10)
    )
    pairs = duplicate_pairs(spark.range(1520).select("id", name.alias("name")), "id", ["name"], symmetric=False)
    found, share = _largest_share(pairs)
    assert found == 1520 * 1519 // 2
    assert share < 0.7
    assert pairs.where("id_a >= id_b").isEmpty() and pairs.distinct().count() == found


def _contacts(spark, folder, rows):
    # Invented copies of one person; every third has a house number of its own.
    number = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.lit(7)).cast("string")
    spark.range(rows).select(
        F.col("id").alias("client_id"),
        F.lit("Mariana Delacroix").alias("client_name"),
        F.concat(number, F.lit(" North Harbour Road")).alias("address"),
        F.lit("mariana@mail.example").alias("email"),
        F.lit("555-0100").alias("phone_number"),
        F.lit(0).cast("bigint").alias("duplicate_id"),
        (F.col("id") % 3).alias("num_modifications"),
    ).write.parquet(f"{folder}/contacts.parquet")
