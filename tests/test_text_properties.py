"""Property tests: text expressions against straightforward Python versions."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamlens.functions.text import NON_WORD_RUN, WHITESPACE, java_split, mask_description

# Made-up text over an alphabet with the awkward cases: separators of every
# kind, accents, sharp s, CJK, digits, punctuation and x runs.
ALPHABET = [" ", "\t", "\n", "\x0b", "\f", "\r", "a", "B", "é", "ß", "窗", "1", ".", "-", "#", "x", "X", "*", "/"]
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=60)


def python_java_split(s, pattern):
    """Java's String.split: trailing empty strings removed, "" gives [""]."""
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_mask(s):
    s = re.sub(r"[0-9.,/#!$%^&*;:=_`~()\-]", " ", s)
    s = re.sub(r"x{4,}", "", s)
    s = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)
    return re.sub(r" {2,}", " ", s)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_java_split_matches_java_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", java_split(F.col("s"), WHITESPACE).alias("ws"),
                    java_split(F.col("s"), NON_WORD_RUN).alias("nw")).collect()
    for r in got:
        assert r.ws == python_java_split(r.s, r"[ \t\n\x0b\f\r]"), r.s
        assert r.nw == python_java_split(r.s, r"[^A-Za-z0-9_]+"), r.s


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_mask_matches_reference_steps(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", mask_description(F.col("s")).alias("m")).collect():
        assert r.m == python_mask(r.s), r.s
