from __future__ import annotations

from pyspark.sql import functions as F

from recordmatch.functions import text as T


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_word_tokens_keep_leading_and_inner_empties(spark):
    assert one(spark, T.word_tokens("t"), " A  b\tc  ") == ["", "a", "", "b", "c"]
    assert one(spark, T.join_tokens(T.word_tokens("t")), " A  b\tc  ") == " a  b c"
    assert one(spark, T.word_tokens("t"), "") == [""]
    assert one(spark, T.word_tokens("t"), "   ") == []


def test_cleanup_modes(spark):
    sample = "Wes Sims_2, é.@x"
    assert one(spark, T.normalize_text("t", "word"), sample) == "wessims_2x"
    assert one(spark, T.normalize_text("t", "compat"), sample) == "e sim_2, é.@x"
    assert one(spark, T.normalize_text("t", "unicode"), sample) == "wessims_2éx"


def test_concat_treats_null_as_empty(spark):
    df = spark.createDataFrame([("ab", None, "cd")], "a string, b string, c string")
    assert df.select(T.match_text(["a", "b", "c"]).alias("r")).first()["r"] == "abcd"
    nulls = spark.createDataFrame([(None, None)], "a string, b string")
    assert nulls.select(T.match_text(["a", "b"]).alias("r")).first()["r"] == ""


def test_ngrams_and_shingles(spark):
    assert one(spark, T.char_ngrams("t", 2), "abab") == ["ab", "ba", "ab"]
    assert one(spark, T.sorted_shingles("t", 2), "abab") == ["ab", "ba"]
    assert one(spark, T.char_ngrams("t", 5), "abcd") == []
    assert one(spark, T.spaced_ngrams(T.char_tokens("t"), 2), "abc") == ["a b", "b c"]
    assert one(spark, T.char_tokens("t"), "") == []


def test_spaced_bigram_forms_agree(spark):
    df = spark.createDataFrame([("abca_9",), ("a",), ("",)], "t string")
    rows = df.select(T.spaced_bigrams("t").alias("x"), T.spaced_word_bigrams("t").alias("y"),
                     T.spaced_ngrams(T.char_tokens("t"), 2).alias("z")).collect()
    for r in rows:
        assert r["x"] == r["y"] == r["z"]
    assert rows[0]["x"] == ["a b", "b c", "c a", "a _", "_ 9"]


def test_ngrams_keep_characters_above_the_basic_plane_whole(spark):
    row = spark.createDataFrame([("a\U0001f600b\nc",)], "t string").select(T.char_ngrams("t", 2).alias("g")).first()
    assert row.g == ["a\U0001f600", "\U0001f600b", "b\n", "\nc"]
