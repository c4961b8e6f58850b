"""What each quality filter does at each place of each order of filters.

Filters overlap: what one removes depends on those that ran before it. A
document's outcome in every order follows from which filters it fails, so each
such set of failures has one big integer, made of 64-bit counters for all steps
of all orders. Adding up the integers of a part's documents counts everything
at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.texts import map_texts, release_memory, split_words, text_buffer
from streamlens.session import checkpointed
from streamlens.tables import read_table

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = len(ORDERS) * len(FILTERS)
#: What is counted at each step, in the order of the counters.
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
#: Bytes of all counters. One has 64 bits, more than any number of documents needs.
WIDTH = 8 * STEPS * len(COUNTS)
#: Parts whose sums a task holds at once, of 29 kB each.
HELD_PARTS = 1000
#: Symbols that text has little use for.
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(c) for c in "#$%&*|"]] = True


def outcome(fails: int, good: bool, toxic: bool) -> int:
    """The counters of one document that fails the filters whose bits are set."""
    counts = np.zeros((len(COUNTS), len(ORDERS), len(FILTERS)), "<u8")
    for i, order in enumerate(ORDERS):
        removed = False
        for step, name in enumerate(order):
            bit = 1 << FILTERS.index(name)
            here = bool(fails & bit) and not removed
            again = bool(fails & bit) and removed
            removed |= here
            counts[:, i, step] = [not removed, here, again, fails == bit, here and good, here and toxic]
    return int.from_bytes(counts.tobytes(), "little")


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             part_col: str = "source") -> DataFrame:
    """Which filters each document fails: ``(id, part, fails)``, where the lowest
    bit of ``fails`` stands for the first filter.

    A: under 50 words. B: under 65% of the words are distinct. C: capitals A to Z
    are over 5% of the characters. D: any of ``#$%&*|``. E: the text is the same
    as that of a smaller id. A null text is empty, a null part an empty string,
    and a row without an id never fails E.
    """
    def kernel():
        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            texts = part.column("text")
            words, first = split_words(texts)
            codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            n_words = np.diff(first)
            row = np.repeat(np.arange(len(texts)), n_words)
            distinct = np.bincount(np.unique(row * (len(words) + 1) + codes) // (len(words) + 1), minlength=len(texts))
            data, offsets = text_buffer(texts)

            def count(chosen: np.ndarray) -> np.ndarray:
                return np.diff(np.searchsorted(np.flatnonzero(chosen), offsets))

            fails = ((n_words < 50) + 2 * (100 * distinct < 65 * n_words)
                     + 4 * (100 * count((data >= 0x41) & (data <= 0x5A)) > 5 * count((data & 0xC0) != 0x80))
                     + 8 * (count(SYMBOLS[data]) > 0))
            return pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("part"), part.column("digest"), pa.array(fails.astype(np.int32))],
                ["id", "part", "digest", "fails"])
        return work

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(f"`{part_col}`", F.lit("")).alias("part"),
                        F.coalesce(f"`{text_col}`", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    kind = docs.schema[id_col].dataType.simpleString()
    judged = map_texts(texts, "text", kernel, f"id {kind}, part string, digest binary, fails int",
                       {c: c for c in ("id", "part", "digest", "text")}).transform(checkpointed)
    # The smallest id of each text is joined by id too: copies of a text, however many, don't meet in one task.
    original = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("original", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("original").isNull()
    return judged.join(original, ["id", "digest"], "left").select(
        "id", "part", (F.col("fails") + F.when(copy, 16).otherwise(0)).alias("fails"))


def add_up(rows: Iterator[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Sum integers by part; a task that meets very many parts passes sums on early."""
    def batch(sums: dict[str, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.string()), pa.array([x.to_bytes(WIDTH, "little") for x in sums.values()], pa.binary())],
            ["part", "total"])

    sums: dict[str, int] = {}
    for part, value in rows:
        if part not in sums and len(sums) == HELD_PARTS:
            yield batch(sums)
            sums = {}
        sums[part] = sums.get(part, 0) + value
    yield batch(sums)


def audit_filters(judged: DataFrame) -> DataFrame:
    """Count what happens at every step of every order of the filters, by part:
    ``(part, filter_order, step)`` with :data:`COUNTS` and ``shapley``.

    ``judged`` has ``part``, ``fails`` (see :func:`failures`), ``good`` and
    ``toxic``. A step's ``kept`` documents pass it and all before it; it removes
    those that fail it first, and is redundant for those removed earlier.
    ``unique_fails`` fail no other filter. ``shapley`` sums what a filter
    removes over all orders. An empty table has no parts and gives no rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outcomes = [outcome(code & 31, bool(code & 32), bool(code & 64)) for code in range(128)]
        yield from add_up((part, outcomes[code]) for batch in batches
                          for part, code in zip(*(column.to_pylist() for column in batch.columns)))
        release_memory()

    def total(table: pa.Table) -> Iterator[pa.RecordBatch]:
        return add_up((part.as_py(), int.from_bytes(value.as_py(), "little"))
                      for part, value in zip(table["part"], table["total"]))

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(total(table))

    def unpack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        packed = next(total(table)).column("total")[0].as_py()
        counts = np.frombuffer(packed, "<u8").astype(np.int64).reshape(len(COUNTS), STEPS)
        names = np.array(list("".join(ORDERS)))
        shapley = np.zeros(STEPS, np.int64)
        for name in FILTERS:
            shapley[names == name] = counts[COUNTS.index("removed")][names == name].sum()
        return pa.table({"part": pa.array([key[0].as_py()] * STEPS, pa.string()),
                         "filter_order": np.repeat(ORDERS, len(FILTERS)).tolist(),
                         "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)), pa.int32()),
                         **dict(zip(COUNTS, counts)), "shapley": shapley})

    code = F.col("fails") + F.when(F.col("good"), 32).otherwise(0) + F.when(F.col("toxic"), 64).otherwise(0)
    sums = judged.select("part", code.alias("code")).mapInArrow(count, "part string, total binary")
    # Each task has a sum for a part; they are merged in two steps, so that no task reads those of all tasks.
    sums = (sums.groupBy("part", (F.spark_partition_id() % 64).alias("some"))
            .applyInArrow(merge, "part string, total binary"))
    longs = ", ".join(f"{name} long" for name in [*COUNTS, "shapley"])
    return sums.groupBy("part").applyInArrow(unpack, f"part string, filter_order string, step int, {longs}")


def with_labels(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` and ``toxic``: whether any label of a document says so."""
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return judged.join(known, "id", "left")


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All orders of the five filters over the table ``documents``, by source."""
    judged = failures(read_table(spark, folder, "documents"))
    return audit_filters(with_labels(judged, read_table(spark, folder, "labels")))
