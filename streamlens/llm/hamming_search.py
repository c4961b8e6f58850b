"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into segments of 16 bits, with an index of the codes by each. If
two codes differ in at most ``m * r + s`` bits, then one of the segments 0 to
``s`` differs in at most ``r`` bits, or one of the others in fewer. A search
looks up ever more distant segments and ends once that bound reaches its kth
neighbour.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.tables import read_table

#: Codes and queries that meet in one task.
CODE_BLOCK = 16_384
QUERY_BLOCK = 4_096
#: Queries searched side by side.
TOGETHER = 128
MASKS = [np.array([sum(1 << b for b in bits) for bits in combinations(range(16), r)], np.uint16) for r in range(17)]


def sign_code(vector: Column) -> Column:
    """A bit for each number of a vector, set if it is above 0, in words of 64
    bits. A null or NaN number gives 0; a null or empty vector has no code."""
    def word(i: Column) -> Column:
        part = F.slice(vector, i * 64 + 1, F.lit(64))
        return F.aggregate(part, F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1).bitwiseOR(
            F.when((x > 0) & ~F.isnan(x), 1).otherwise(0).cast("long")))
    words = F.sequence(F.lit(0), F.ceil(F.size(vector) / 64).cast("int") - 1)
    return F.when(F.size(vector) > 0, F.transform(words, word))


def search_codes(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each query, the ``k`` codes at the smallest distance, the smaller id
    first among equals: positions of query and code, and the distance.

    Codes are rows of 64-bit words.
    """
    segments, wanted = codes.view(np.uint16), queries.view(np.uint16)
    m = segments.shape[1]
    orders = [np.argsort(segments[:, s], kind="stable") for s in range(m)]
    starts = [np.searchsorted(segments[o, s], np.arange(65537)) for s, o in enumerate(orders)]
    results = []
    for begin in range(0, len(queries), TOGETHER):
        open_queries = np.arange(begin, min(begin + TOGETHER, len(queries)))
        count = np.zeros((len(queries), 16 * m + 1), np.int64)
        found: list[np.ndarray] = []
        for radius in range(17):
            for s in range(m):
                if not len(open_queries):
                    break
                values = (wanted[open_queries, s, None] ^ MASKS[radius]).ravel().astype(np.int64)
                first = starts[s][values]
                size = starts[s][values + 1] - first
                query = np.repeat(np.repeat(open_queries, len(MASKS[radius])), size)
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                code = orders[s][at]
                apart = np.bitwise_count(segments[code] ^ wanted[query]).astype(np.int64)
                # Each code counts where it is found first.
                fresh = (apart[:, :s] > radius).all(axis=1) & (apart[:, s + 1:] >= radius).all(axis=1)
                query, code, distance = query[fresh], code[fresh], apart[fresh].sum(axis=1)
                np.add.at(count, (query, distance), 1)
                found.append(np.stack([query, code, distance]))
                proven = count[open_queries, :m * radius + s + 1].sum(axis=1) >= k
                open_queries = open_queries[~proven]
        query, code, distance = np.concatenate(found, axis=1)
        order = np.lexsort([ids[code], distance, query])
        query, code, distance = query[order], code[order], distance[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        results.append(np.stack([query, code, distance])[:, rank < k])
    return tuple(np.concatenate(results, axis=1))


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of each query by Hamming distance:
    ``(query_id, id, distance, rank)``, the smaller id first among equals.

    Both tables have ``id`` (long) and ``code`` (words of 64 bits). Rows without
    an id or code are left out, as are a query's own id and codes of another
    length. An id with several codes is found by each of them, and as a query
    has ``k`` results for each. With fewer than ``k`` others there are fewer. Blocks of rows meet
    blocks of queries, each pair in a task of its own, so neither table has to
    fit in one; a query's results from all blocks are then merged.
    """
    rows, queries = (x.select("id", "code").where("id is not null and code is not null").distinct()
                     for x in (rows, queries))
    code_blocks = max(1, -(-rows.count() // CODE_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    keys = ["row_block", "query_block", "words"]

    def spread(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (table.withColumn("words", F.size("code")).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))
                .repartition(blocks * others, *keys).groupBy(*keys))

    def search(codes: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(codes) or not len(wanted):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "query_code", "id", "distance")})
        words = [np.array(t["code"].combine_chunks().flatten()).reshape(len(t), -1) for t in (codes, wanted)]
        ids, query_ids = codes["id"].to_numpy(), wanted["id"].to_numpy()
        own = int(np.unique(ids, return_counts=True)[1].max())  # so many may be the query itself
        query, code, distance = search_codes(words[0], ids, words[1], k + own)
        other = query_ids[query] != ids[code]
        return pa.table({"query_id": query_ids[query[other]], "query_code": wanted["query_code"].to_numpy()[query[other]],
                         "id": ids[code[other]], "distance": distance[other]})

    near = (spread(rows, "row_block", code_blocks, "query_block", query_blocks)
            .cogroup(spread(queries.withColumn("query_code", F.xxhash64("code")), "query_block", query_blocks, "row_block", code_blocks))
            .applyInArrow(search, "query_id long, query_code long, id long, distance long"))
    rank = F.row_number().over(Window.partitionBy("query_id", "query_code").orderBy("distance", "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).drop("query_code")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The ten nearest vectors, by their sign codes, of each vector in the table
    ``embeddings`` whose id is a multiple of ``every``."""
    codes = read_table(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("id"),
                                                           sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % every == 0))
