import pytest
from pyspark.sql import functions as F

from streamlens.functions.text import NON_WORD_RUN, WHITESPACE, java_split
from streamlens.plans import corpus, corpus_sql
from tests.oracle import assert_same

JOBS = ["word_count", "word_count_lower", "top_words", "corpus_tokens", "corpus_second_word",
        "corpus_window_concat", "sample_first_lines", "text_roundtrip"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(corpus, name)(spark, sf001),
                getattr(corpus_sql, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("name", ["word_count", "corpus_tokens", "corpus_second_word"])
def test_odd_rows(spark, odd, name):
    assert_same(getattr(corpus, name)(spark, odd), getattr(corpus_sql, f"{name.upper()}_SQL"), odd)


def test_java_split_rules(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), (" ",), ("a",), ("\tx\t",)], "s string")
    got = [r.t for r in df.select(java_split(F.col("s"), WHITESPACE).alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a"], ["", "x"]]
    got = [r.t for r in df.select(java_split(F.lower(F.lit("Café, ß!x")), NON_WORD_RUN)
                                  .alias("t")).limit(1).collect()]
    assert got == [["caf", "x"]]


def test_line_case_uses_full_unicode_mapping(spark, sf001):
    got = {r.line_id: tuple(r)[1:] for r in corpus.corpus_line_case(spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/corpus_lines.parquet").collect()
    for r in lines:
        up = r.line.upper()
        assert got[r.line_id] == (up, r.line.lower(), len(r.line), up + corpus.TAG_SUFFIX)
