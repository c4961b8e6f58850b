"""Mixing sources to target weights by weighted sampling without replacement.

A source that is to give more than it holds is taken whole as often as it fits
in its target. The rest is a sample by the keys of Efraimidis and Spirakis:
every document draws an exponential waiting time, shorter for better documents,
and those that come first are taken until the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.running import running_total
from streamlens.session import checkpointed
from streamlens.tables import read_table

#: A word is a run of characters other than space and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Characters that count against the quality of a text.
SYMBOLS = "#*$%&|<>!"


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A sampling weight from 0.1 to 1: how free a text is of symbols and of
    repeated lines. A null or empty text has 1."""
    lines = F.split(text, "\n")
    plain = F.try_divide(F.length(F.translate(text, SYMBOLS, "")), F.length(text))
    fresh = F.size(F.array_distinct(lines)) / F.size(lines)
    return F.greatest(F.lit(0.1), F.coalesce(plain * plain * fresh, F.lit(1.0)))


def waiting_time(key: Column, quality: Column, seed: int) -> Column:
    """An exponential variate of rate ``quality`` that depends on ``key`` and
    ``seed`` alone, so reruns draw the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / quality


def capped_targets(sizes: DataFrame, repeats: float) -> DataFrame:
    """Share the total of ``source_size`` among sources by ``weight``: adds
    ``target``, at most ``repeats`` times a source's size. What a source can't
    take is shared again among the others.

    A source is full if its limit is reached at the common level (target per
    weight). The level only rises from step to step, and each step reads back
    one row of sums.
    """
    limit = F.lit(float(repeats)) * F.col("source_size")
    level, full = 0.0, -1
    while True:
        over = limit <= F.lit(level) * F.col("weight")
        total, capped, weight, found = sizes.agg(
            F.sum("source_size"), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight"))),
            F.count(F.when(over, 1))).first()
        if found == full or not weight:
            break
        full, level = found, (total - (capped or 0.0)) / weight
    return sizes.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))


def source_plan(sized: DataFrame, weighted: DataFrame, repeats: float = 3.0, near: float = 0.01) -> DataFrame:
    """How to take each source: ``(source, source_size, target, epochs, extra)``.

    ``sized`` has ``source, size, wait`` for each document, ``weighted`` has
    ``source, source_size, weight``. All documents are taken ``epochs`` times,
    and those that a rule in ``extra`` admits once more: they fit in what the
    target still lacks and come early enough. The first document that doesn't
    fit ends a pass. Sources that then lack more than the share ``near`` of
    their target get another pass over shorter documents, until none of these
    is left that fits.
    """
    rules = "array<struct<size: double, wait: double>>"
    plan = (capped_targets(weighted, repeats)
            .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .withColumn("lacks", F.col("target") - F.col("epochs") * F.col("source_size"))
            .withColumns({"extra": F.array().cast(rules), "open": F.lit(True)})).transform(checkpointed)
    while True:
        short = (plan.where(F.col("open") & (F.col("lacks") > near * F.col("target")))
                 .withColumnRenamed("source", "_source"))
        if short.isEmpty():
            break
        waiting = (sized.join(short, sized["source"].eqNullSafe(short["_source"]))
                   .where((F.col("size") <= F.col("lacks")) & ~admitted("size", "wait"))
                   .select("source", "size", "wait", "lacks"))
        ends = (running_total(waiting, ["source"], [F.col("wait")], "size", "upto")
                .where(F.col("upto") <= F.col("lacks")).groupBy(F.col("source").alias("_source"))
                .agg(F.max("wait").alias("_wait"), F.max("upto").alias("_upto")))
        rule = F.array(F.struct(F.col("lacks").alias("size"), F.col("_wait").alias("wait"))).cast(rules)
        plan = (plan.join(ends, plan["source"].eqNullSafe(ends["_source"]), "left")
                .withColumn("extra", F.when(F.col("_wait").isNull(), F.col("extra"))
                            .otherwise(F.concat("extra", rule)))
                .withColumns({"lacks": F.col("lacks") - F.coalesce("_upto", F.lit(0)),
                              "open": F.col("_wait").isNotNull()})
                .drop("_source", "_wait", "_upto")).transform(checkpointed)
    return plan.drop("lacks", "weight", "open")


def admitted(size: str, wait: str) -> Column:
    """A rule of the source's plan takes the document once more."""
    return F.exists("extra", lambda rule: (F.col(size) <= rule["size"]) & (F.col(wait) <= rule["wait"]))


def times_taken(size: str, wait: str) -> Column:
    """How often a document is taken under its source's plan."""
    return F.col("epochs") + admitted(size, wait).cast("long")


def cycled_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, ... ``cycle``, repeating over the sources by code
    point, null last."""
    keyed = sizes.withColumns({"_all": F.lit(0), "_last": F.col("source").isNull(), "_one": F.lit(1)})
    ranked = running_total(keyed, ["_all"], [F.col("_last"), F.col("source")], "_one", "_rank")
    return ranked.select("source", "source_size", (F.pmod(F.col("_rank") - 1, F.lit(cycle)) + 1).alias("weight"))


def size_and_wait(seed: int, id_col: str, text_col: str) -> tuple[Column, Column]:
    """A document's size in words and its draw."""
    text = F.col(text_col)
    return (word_count(text).alias("size"),
            waiting_time(F.struct(id_col, text_col), text_quality(text), seed).alias("wait"))


def mix_sources(docs: DataFrame, seed: int = 0, repeats: float = 3.0, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and draws, and the plan for each source; see
    :func:`source_plan`.

    A document's draw depends on its id and text: rows equal in both are taken
    or left together. Null sources are a source of their own. Other columns are
    ignored, whatever their names.
    """
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), *size_and_wait(seed, id_col, text_col)
    ).transform(checkpointed)
    weighted = cycled_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).transform(checkpointed)
    return sized, source_plan(sized, weighted, repeats)


def take_mix(docs: DataFrame, seed: int = 0, repeats: float = 3.0, id_col: str = "doc_id",
             source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents of a mix, with all their columns, each as often as it is
    taken. Draws are made again where the documents lie; only the plan, a row
    for each source, is joined to them."""
    _, plan = mix_sources(docs, seed, repeats, id_col, source_col, text_col)
    drawn = docs.select(F.struct("*").alias("document"), F.col(source_col).alias("_source"),
                        *size_and_wait(seed, id_col, text_col))
    taken = drawn.join(plan, drawn["_source"].eqNullSafe(plan["source"]))
    copies = F.explode(F.array_repeat("document", times_taken("size", "wait").cast("int")))
    return taken.select(copies.alias("document")).select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of the table ``documents`` takes of each document, sources
    weighing 1, 2 and 3 in turn and no document taken more than three times."""
    sized, plan = mix_sources(read_table(spark, folder, "documents"))
    plan = plan.withColumnRenamed("source", "_source")
    return (sized.join(plan, sized["source"].eqNullSafe(plan["_source"]))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * times_taken("size", "wait")).alias("taken")))
