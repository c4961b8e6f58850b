"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join is exact. It cuts the order of all n-grams into fragments, and each
fragment sees what share of every document lies in it:

1. Fragments find the n-grams that more than one set of them has. A document of
   which too few are shared can't be similar to any other, and most end there.
   There are as many fragments as the corpus has millions of n-grams to fill.
2. The others are compared if they share one of their rarest n-grams. A group
   around a common n-gram is first compared with its plainest member; only what
   this leaves apart is compared with the rest of the group.
3. Overlaps are counted for each fragment by itself and added up for each pair.

Documents with equal sets of n-grams are one set throughout, so exact copies
cost no comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components
from streamlens.llm.running import with_values
from streamlens.llm.texts import map_texts, release_memory, slices, split_words
from streamlens.session import checkpointed
from streamlens.tables import read_table

#: N-grams are known by checksums of so many bits. Only pairs of sets are ever
#: compared by them, for which a clash is beyond all odds.
BITS = 48
#: N-grams in a fragment, on average, while shared ones are looked for.
FRAGMENT_GRAMS = 2_000_000
#: Fragments in which the overlaps of pairs are counted. Each makes a row for
#: every pair.
PARTS = 4


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of each text in ascending order, the text of each,
    and for every text the checksum of its set and the set's size.

    A text of fewer than ``size`` words has all of them as its only n-gram."""
    words, first = split_words(texts, lower=True)
    coded = words.dictionary_encode()
    hashes = pd.util.hash_array(np.array([*coded.dictionary.to_pylist(), b""], dtype=object), categorize=False)
    hashes = hashes[coded.indices.to_numpy(zero_copy_only=False)]
    count = np.diff(first)
    text = np.repeat(np.arange(len(texts)), count)
    found = []
    for n in range(1, size + 1):  # whole texts of 1 to size - 1 words, and all windows of size
        at = first[:-1][count == n] if n < size else np.flatnonzero(text[:max(0, len(text) - n + 1)] == text[n - 1:])
        gram = np.full(len(at), n, np.uint64)
        for i in range(n):
            gram = mix(gram * np.uint64(0x9E3779B97F4A7C15) + hashes[at + i])
        found.append((text[at].astype(np.uint64) << np.uint64(BITS)) | (gram >> np.uint64(64 - BITS)))
    keys = np.unique(np.concatenate(found))
    text = (keys >> np.uint64(BITS)).astype(np.int64)
    grams = keys & np.uint64((1 << BITS) - 1)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    with np.errstate(over="ignore"):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64)])[bounds]
    return grams, text, np.diff(total).view(np.int64), np.diff(bounds)


def set_members(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """The n-gram set of every document: ``(id, version, gram_set, n_shingles)``.
    ``version`` is a checksum of the text and tells rows with one id apart."""
    def kernel():
        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            _, _, sets, n = gram_sets(part.column("text"), size)
            return pa.RecordBatch.from_arrays([part.column("id"), part.column("version"), pa.array(sets), pa.array(n)],
                                              ["id", "version", "gram_set", "n_shingles"])
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    return map_texts(texts, "text", kernel, f"id {kind}, version long, gram_set long, n_shingles long",
                     {c: c for c in ("id", "version", "text")})


def packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``values`` as binary rows that begin at ``starts``."""
    data = np.ascontiguousarray(values)
    width = data.nbytes // max(1, len(data))
    return pa.array([data[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary()) if width else \
        pa.array([b""] * (len(starts) - 1), pa.binary())


def unpacked(table: pa.Table, name: str, kind: str) -> np.ndarray:
    """All values of a column that :func:`packed` made."""
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def shared_grams(docs: DataFrame, size: int, text_col: str, fragments: int) -> DataFrame:
    """Sets of which at least four fifths of the n-grams are in other sets too:
    ``(gram_set, n, shared, rarest, parts)``.

    ``rarest`` are the n-grams of which a similar set must have one, ``parts``
    all shared ones, cut into fragments of their order. N-grams travel in
    blocks, one for each slice of text and fragment: six bytes each, and their
    set once. A fragment's n-grams must fit in a task's memory, as a partition
    of a shuffle must.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, text, sets, n = gram_sets(part.column("text"), size)
                fresh = np.zeros(part.num_rows, dtype=bool)
                fresh[np.unique(sets, return_index=True)[1]] = True
                grams, text = grams[fresh[text]], text[fresh[text]]
                fragment = ((grams >> np.uint64(BITS - 24)) * np.uint64(fragments) >> np.uint64(24)).astype(np.int32)
                order = np.argsort(fragment, kind="stable")
                grams, text, fragment = grams[order], text[order], fragment[order]
                begins = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(fragment) != 0))[:len(text)])
                heads = np.stack([sets[text[begins]], n[text[begins]], np.diff(np.append(begins, len(text)))], axis=1)
                used = np.unique(fragment)
                yield pa.RecordBatch.from_arrays([
                    pa.array(used), packed(heads, np.append(np.searchsorted(fragment[begins], used), len(begins))),
                    packed(grams.view(np.uint8).reshape(-1, 8)[:, :BITS // 8],
                           np.append(np.searchsorted(fragment, used), len(grams)))], ["fragment", "heads", "grams"])
        release_memory()

    def share(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        heads = unpacked(table, "heads", np.int64).reshape(-1, 3)
        raw = unpacked(table, "grams", np.uint8).reshape(-1, BITS // 8)
        grams = np.zeros((len(raw), 8), np.uint8)
        grams[:, :BITS // 8] = raw
        del raw
        grams = grams.view(np.int64).ravel()
        once = np.zeros(len(heads), dtype=bool)  # copies come from several slices
        once[np.unique(heads[:, 0], return_index=True)[1]] = True
        owner = np.repeat(np.arange(len(heads), dtype=np.int32), heads[:, 2])
        if not once.all():
            grams, owner = grams[once[owner]], owner[once[owner]]
        order = np.argsort(grams)
        grams, owner = grams[order], owner[order]
        del order
        begins = np.flatnonzero(np.append(True, np.diff(grams) != 0)[:len(grams)])
        times = np.diff(np.append(begins, len(grams)))
        shared = np.repeat(times > 1, times)
        grams, owner, times = grams[shared], owner[shared], np.repeat(times[times > 1], times[times > 1])
        rows = np.stack([heads[owner, 0], heads[owner, 1], grams, times], axis=1)
        bucket = (rows[:, 0].view(np.uint64) % np.uint64(fragments)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        used, starts = np.unique(bucket[order], return_index=True)
        blocks = pa.table({"bucket": pa.array(used), "rows": packed(rows[order], np.append(starts, len(rows)))})
        del heads, once, grams, owner, shared, times, rows, bucket, order
        release_memory()
        return blocks

    def gather(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = unpacked(table, "rows", np.int64).reshape(-1, 4)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        bounds = np.append(np.flatnonzero(np.append(True, np.diff(rows[:, 0]) != 0)[:len(rows)]), len(rows))
        found = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            n, shared = int(rows[a, 1]), b - a
            if 5 * shared < 4 * n:
                continue
            grams, times = rows[a:b, 2], rows[a:b, 3]
            prefix = n - -(-4 * n // 5) + 1 - (n - shared)
            ascending = np.sort(grams)
            cuts = np.searchsorted(ascending, np.arange(1, PARTS) * ((1 << BITS) // PARTS))
            found.append((int(rows[a, 0]), n, shared, grams[np.lexsort([grams, times])[:prefix]],
                          np.split(ascending, cuts)))
        del rows
        release_memory()
        longs = pa.list_(pa.int64())
        return pa.table({name: pa.array([f[i] for f in found], kind) for i, (name, kind) in enumerate([
            ("gram_set", pa.int64()), ("n", pa.int64()), ("shared", pa.int64()), ("rarest", longs),
            ("parts", pa.list_(longs))])})

    return (docs.select(F.col(text_col).alias("text"))
            .mapInArrow(cut, "fragment int, heads binary, grams binary").repartition(fragments, "fragment")
            .groupBy("fragment").applyInArrow(share, "bucket int, rows binary").repartition(fragments, "bucket")
            .groupBy("bucket").applyInArrow(
                gather, "gram_set long, n long, shared long, rarest array<long>, parts array<array<long>>"))


def enough(overlap: Column) -> Column:
    """So many common n-grams make a similarity of 0.8 or more."""
    return 9 * overlap >= 4 * (F.col("a_n") + F.col("b_n"))


def overlaps(pairs: DataFrame, near: DataFrame) -> DataFrame:
    """Add ``overlap``, the number of common n-grams, to pairs with ``a`` and ``b``.

    Each fragment of ``near`` (id, parts) counts the overlaps of its n-grams by
    itself; then they are summed for each pair.
    """
    parts = near.select("id", F.posexplode("parts").alias("part", "grams"))
    left, right = (parts.select(F.col("id").alias(x), "part", F.col("grams").alias(f"{x}_grams")) for x in "ab")
    common = F.size(F.array_intersect("a_grams", "b_grams"))
    return (pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
            .join(left, ["a", "part"]).join(right, ["b", "part"])
            .groupBy(*pairs.columns).agg(F.sum(common).alias("overlap")))


def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
    """One side of a comparison: its columns are named after it."""
    return rows.select("gram", *(F.col(c).alias(name if c == "id" else f"{name}_{c}")
                                 for c in ("id", "n", "shared", *more)))


def similar_sets(docs: DataFrame, grams: int, size: int, text_col: str) -> DataFrame:
    """Sets linked by a similarity of 0.8 or more: ``(gram_set, component)``, in
    which a component is one of its sets. ``grams`` is the number of n-grams."""
    near = shared_grams(docs, size, text_col, max(1, -(-grams // FRAGMENT_GRAMS)))
    near = near.withColumnRenamed("gram_set", "id").transform(checkpointed)
    rows = near.select(F.explode("rarest").alias("gram"), "id", "n", "shared")
    possible = enough(F.least("a_shared", "b_shared"))

    plainest = F.min(F.struct((1 - F.col("shared") / F.col("n")).alias("own"), "id", "n", "shared")).alias("p")
    middle = rows.groupBy("gram").agg(plainest, F.count("*").alias("times")).where("times > 1").select("gram", "p.*")
    stars = (side(middle, "a").join(side(rows, "b"), "gram").where((F.col("a") != F.col("b")) & possible)
             .select("a", "a_n", "b", "b_n").distinct())
    compared = overlaps(stars, near).transform(checkpointed)
    links = compared.where(enough(F.col("overlap"))).select("a", "b")

    # What is still apart within a group: all but the component of its middle
    # is compared with every other component there. Two members have at most so
    # much in common as each has with the middle, and besides that at most the
    # shared n-grams that the middle lacks. A pair counts where it meets first.
    joined = connected_components(links)
    placed = rows.join(joined, "id", "left").withColumn("at", F.coalesce("component_id", "id"))
    middle = middle.select("gram", F.col("id").alias("middle"))
    mixed = (placed.join(middle, "gram").groupBy("gram", "middle")
             .agg(F.max(F.when(F.col("id") == F.col("middle"), F.col("at"))).alias("main"),
                  F.min("at").alias("low"), F.max("at").alias("high")).where("low < high").drop("low", "high"))
    common = compared.select(F.col("a").alias("middle"), F.col("b").alias("id"), "overlap")
    known = F.when(F.col("id") == F.col("middle"), F.col("n")).otherwise(F.col("overlap"))
    placed = (placed.join(mixed, "gram").join(common, ["middle", "id"], "left")
              .withColumns({"main": F.col("at") == F.col("main"), "inside": F.coalesce(known, "n"),
                            "outside": F.col("shared") - F.coalesce(known, F.lit(0))})
              .drop("component_id", "overlap", "middle").transform(checkpointed))
    placed = placed.join(placed.groupBy("id").agg(F.sort_array(F.collect_set("gram")).alias("meets")), "id")
    reach = F.least("a_inside", "b_inside") + F.least("a_outside", "b_outside")
    met = F.element_at(F.array_intersect("a_meets", "b_meets"), 1) == F.col("gram")
    rest = (side(placed.where("not main"), "a", "at", "inside", "outside", "meets")
            .join(side(placed, "b", "at", "inside", "outside", "meets", "main"), "gram")
            .where((F.col("a_at") != F.col("b_at")) & (F.col("b_main") | (F.col("a") < F.col("b"))) & possible
                   & enough(reach) & met).select("a", "a_n", "b", "b_n"))
    links = links.unionByName(overlaps(rest, near).where(enough(F.col("overlap"))).select("a", "b"))

    return connected_components(links).select(F.col("id").alias("gram_set"), F.col("component_id").alias("component"))


def grouped_rows(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Every row's set, and the first row of all that links hold together with it:
    ``(id, version, n_shingles, first)``, with the ``id`` and ``version`` of that
    row, the smallest id and null last; null for a row without n-grams."""
    members = set_members(docs, size, id_col, text_col).transform(checkpointed)
    known = members.where("n_shingles > 0")
    place = F.struct(F.col("id").isNull().alias("nameless"), "id", "version")
    sets = known.groupBy("gram_set").agg(F.min(place).alias("first"), F.count("*").alias("times"),
                                         F.first("n_shingles").alias("n")).transform(checkpointed)
    total, grams = sets.agg(F.sum("times"), F.sum("n")).first()
    if not total:
        return members.select("id", "version", "n_shingles", F.lit(None).cast(sets.schema["first"].dataType).alias("first"))
    linked = sets.join(similar_sets(docs, grams, size, text_col), "gram_set", "left")
    firsts = linked.where("component is not null").groupBy("component").agg(F.min("first").alias("least"))
    linked = (linked.join(firsts, "component", "left")
              .select("gram_set", "times", F.coalesce("least", "first").alias("first")).transform(checkpointed))
    rows = ["id", "version", "n_shingles", "first"]
    return with_values(known, linked, "gram_set", "times", total).select(rows).unionByName(
        members.where("n_shingles = 0").withColumn("first", F.lit(None).cast(sets.schema["first"].dataType)).select(rows))


def near_duplicates(docs: DataFrame, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that links of similarity 0.8 or more hold together:
    ``(doc_id, n_shingles, component_id)``.

    Texts are taken as lower-case words; ``component_id`` is the smallest id
    that a document reaches. Without words a document has no n-grams and is
    linked with nothing. One without an id has no component. Repeated rows come
    out as often as they went in; other columns of ``docs`` are ignored.
    """
    component = F.when(F.col("id").isNotNull(), F.coalesce("first.id", "id"))
    return grouped_rows(docs, size, id_col, text_col).select(F.col("id").alias(id_col), "n_shingles",
                                                             component.alias("component_id"))


def keep_distinct(docs: DataFrame, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, less near-duplicates: of each
    group the one with the smallest id stays.

    Rows are judged by their own text: one that shares its id with another row
    goes only if it is a copy itself, and one without an id stays only if no
    copy has one. Texts without words are copies of nothing and all stay.
    """
    rows = grouped_rows(docs, size, id_col, text_col)
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    verdicts = (rows.where("first is not null").groupBy("id", "version")
                .agg(F.first(stays).alias("stays"), F.count("*").alias("times"))
                .where("not stays or times > 1").transform(checkpointed))
    version = "checksum of the text"

    def joined(left: DataFrame, verdict: DataFrame, how: str) -> DataFrame:
        same = left[id_col].eqNullSafe(verdict["id"]) & (left[version] == verdict["version"])
        return left.join(verdict, same, how)

    marked = docs.withColumn(version, F.xxhash64(text_col))
    left = joined(marked, verdicts, "left_anti")
    repeated = verdicts.where("stays")
    if not repeated.isEmpty():  # whole rows given more than once, of which one stays
        left = left.unionByName(joined(marked, repeated, "left_semi").dropDuplicates([id_col, version]))
    return left.drop(version)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
