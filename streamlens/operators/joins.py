"""Join helpers: outer joins with an explicit side
marker, a token-anchored phrase join and an n-gram-anchored substring join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def phrase_matches(texts: DataFrame, phrases: DataFrame, *, text_id: str, text: str,
                   phrase: str) -> DataFrame:
    """Pairs where ``' ' + text + ' '`` contains ``' ' + phrase + ' '``.

    Texts are split at single spaces and joined on the phrase's first token,
    so only texts containing that token are ever compared; the padded
    ``contains`` then confirms the whole phrase. ``phrases`` carries any
    extra columns through.
    """
    tokens = texts.select(text_id, text, F.explode(F.array_distinct(F.split(F.col(text), " ")))
                          .alias("_tok"))
    keyed = phrases.withColumn("_tok", F.split(F.col(phrase), " ").getItem(0))
    cand = tokens.join(keyed, "_tok")
    padded = F.concat(F.lit(" "), F.col(text), F.lit(" "))
    return cand.filter(F.contains(padded, F.concat(F.lit(" "), F.col(phrase), F.lit(" ")))).drop("_tok")


def substring_matches(texts: DataFrame, needles: DataFrame, *, text_id: str, text: str,
                      needle: str, anchor: int = 3) -> DataFrame:
    """Pairs where ``text`` contains ``needle`` as a plain substring.

    Each needle is keyed by its first ``min(anchor, len)`` characters; each
    text is expanded into its substrings of those lengths (one row per
    position) and equi-joined on them, so the check runs only on candidates
    that share the anchor.
    """
    keyed = (needles.filter(F.length(needle) > 0)
             .withColumn("_len", F.least(F.length(needle), F.lit(anchor)))
             .withColumn("_gram", F.substring(F.col(needle), 1, anchor)))
    lengths = [r[0] for r in keyed.select("_len").distinct().collect()]
    grams = []
    for n in sorted(lengths):
        pos = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        grams.append(texts.filter(F.length(text) >= n).select(
            text_id, text, F.lit(n).alias("_len"),
            F.explode(F.array_distinct(F.transform(pos, lambda p: F.substring(F.col(text), p, n))))
            .alias("_gram")))
    if not grams:
        return texts.join(keyed, F.lit(False)).drop("_len", "_gram")
    exploded = grams[0]
    for g in grams[1:]:
        exploded = exploded.unionByName(g)
    cand = exploded.join(keyed, ["_len", "_gram"])
    return cand.filter(F.contains(F.col(text), F.col(needle))).drop("_len", "_gram")


def outer_join_with_fill(left: DataFrame, right: DataFrame, on: list[str], how: str,
                         fill: dict[str, object] | None = None) -> DataFrame:
    """Outer join that fills columns only when a whole side is missing.

    A side-present marker decides, so real NULLs in matched rows stay NULL.
    """
    l = left.withColumn("_left_present", F.lit(True))
    r = right.withColumn("_right_present", F.lit(True))
    joined = l.join(r, on, how)
    fill = fill or {}
    cols: list[Column] = []
    for c in joined.columns:
        if c in ("_left_present", "_right_present"):
            continue
        if c in fill:
            side = "_left_present" if c in left.columns and c not in on else "_right_present"
            cols.append(F.when(F.col(side).isNull(), F.lit(fill[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
