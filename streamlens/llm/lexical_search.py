"""Exact ranked search over all documents for a set of items, by document trees.

A document is reduced to its terms that any item asks for, the most frequent
term of the corpus first. In that order documents share beginnings, so a block
of them makes a tree (an FP-tree of documents). Every node knows the largest
count of each term and the smallest length penalty below it, hence a score that
nothing below can exceed. Each item searches the tree depth-first and skips
what can't reach its best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.texts import map_texts, release_memory, split_words
from streamlens.session import checkpointed
from streamlens.tables import read_table

#: Terms end at ASCII characters other than digits and letters.
BREAKS = np.ones(256, dtype=bool)
BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
#: Characters of items searched for together. More items take further passes
#: over the documents, so memory doesn't grow with them.
ITEM_CHARS = 4 << 20
#: Documents that a node without branches holds, and the branchings below which
#: a node is cut into such leaves whatever its terms.
LEAF = 64
DEEPEST = 64


def item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[Row]]:
    """The items with a text, in blocks of about :data:`ITEM_CHARS` characters."""
    block: list[Row] = []
    held = 0
    rows = items.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{text_col}`").alias("text"))
    for row in rows.where("text is not null").toLocalIterator():
        block.append(row)
        held += len(row.text)
        if held >= ITEM_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def term_vectors(docs: DataFrame, terms: pa.Array, id_col: str, text_col: str) -> DataFrame:
    """How often each document has each of ``terms``: ``(id, n, codes, counts)``.

    ``n`` is the number of all its terms; ``codes`` are places in ``terms``.
    """
    def kernel():
        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            words, first = split_words(part.column("text"), lower=True, breaks=BREAKS)
            n = np.diff(first)
            code = pc.fill_null(pc.index_in(words, value_set=terms), -1).to_numpy()
            row = np.repeat(np.arange(len(n)), n)[code >= 0]
            keys, counts = np.unique(row * len(terms) + code[code >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(n) + 1) * len(terms)).astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n), pa.ListArray.from_arrays(ends, (keys % len(terms)).astype(np.int32)),
                 pa.ListArray.from_arrays(ends, counts)], ["id", "n", "codes", "counts"])
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, "text", kernel, f"id {kind}, n long, codes array<int>, counts array<long>",
                     {"id": id_col, "text": text_col})


def part_score(weight: np.ndarray, count: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What a term adds to a score. It grows with the count and falls with the penalty."""
    return weight * (1_000_000_000 * count // (1000 * count + 8 * penalty))


def most_by_term(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms in order, each with its largest count."""
    order = np.argsort(terms, kind="stable")
    terms, counts = terms[order], counts[order]
    begins = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[:len(terms)])
    return terms[begins], np.maximum.reduceat(counts, begins)


class DocumentTree:
    """Documents by shared beginnings of their terms, the most frequent first.

    ``starts`` cuts ``terms`` (ascending ranks) and ``counts`` into documents,
    none of them empty.
    """

    def __init__(self, ids: np.ndarray, penalty: np.ndarray, starts: np.ndarray,
                 terms: np.ndarray, counts: np.ndarray, n_terms: int) -> None:
        raw = terms.astype(">u4").tobytes()
        order = sorted(range(len(ids)), key=lambda i: raw[4 * starts[i]:4 * starts[i + 1]])
        size = np.diff(starts)[order]
        ends = np.cumsum(size)
        moved = np.repeat(starts[:-1][order] - (ends - size), size) + np.arange(ends[-1])
        self.ids, self.penalty, self.n_terms = ids[order], penalty[order], n_terms
        self.starts, self.terms, self.counts = np.append(0, ends), terms[moved], counts[moved]
        self.children: list[np.ndarray] = []
        self.least: list[int] = []
        bounds: list[tuple[np.ndarray, np.ndarray]] = []
        leaves: list[np.ndarray] = []
        self._grow(0, len(ids), 0, 0, bounds, leaves)
        # All nodes' terms in one sorted run, to look up many nodes at once.
        sizes = [len(t) for t, _ in bounds]
        self.bound_keys = np.concatenate([t for t, _ in bounds]) + np.repeat(np.arange(len(sizes)), sizes) * n_terms
        self.bound_counts = np.concatenate([c for _, c in bounds])
        self.entries = np.concatenate(leaves)  # places of a leaf's terms, by term
        owner = np.repeat(np.arange(len(ids)), size)
        node = np.repeat([i for i, c in enumerate(self.children) if not len(c)], [len(x) for x in leaves])
        self.entry_keys = self.terms[self.entries] + node * n_terms
        self.entry_docs = owner[self.entries]

    def _grow(self, low: int, high: int, depth: int, branchings: int, bounds: list, leaves: list) -> int:
        """Add the node of documents ``low`` to ``high``, below its children; give its number."""
        if high - low <= LEAF:
            inside = np.arange(self.starts[low], self.starts[high])
            inside = inside[np.argsort(self.terms[inside], kind="stable")]
            leaves.append(inside)
            children: list[int] = []
            bounds.append(most_by_term(self.terms[inside], self.counts[inside]))
        else:
            cuts, depth = self._branches(low, high, depth, branchings)
            children = [self._grow(a, b, depth, branchings + 1, bounds, leaves) for a, b in zip(cuts[:-1], cuts[1:])]
            below = [bounds[c] for c in children]
            bounds.append(most_by_term(np.concatenate([t for t, _ in below]), np.concatenate([c for _, c in below])))
        self.children.append(np.array(children, np.int64))
        self.least.append(int(self.penalty[low:high].min()))
        return len(self.children) - 1

    def _branches(self, low: int, high: int, depth: int, branchings: int) -> tuple[list[int], int]:
        """Where the documents of a node part ways, and at which term. Neighbouring
        branches with few documents stay together."""
        begins, size = self.starts[low:high], np.diff(self.starts[low:high + 1])
        while branchings < DEEPEST and depth < size.max():
            at = np.where(depth < size, self.terms[np.minimum(begins + depth, len(self.terms) - 1)], -1)
            edges = np.flatnonzero(np.diff(at)) + 1
            depth += 1
            if len(edges):
                cuts = [low]
                for a, b in zip(edges.tolist(), [*edges[1:].tolist(), high - low]):
                    if low + b - cuts[-1] > LEAF:
                        cuts.append(low + a)
                return [*cuts, high], depth
        return [*range(low, high, LEAF), high], depth  # copies, or documents that part one by one

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int,
               best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of ``best`` and this tree, as (scores, ids), best first."""
        scores, ids = best
        stack = [(np.iinfo(np.int64).max, len(self.children) - 1)]
        while stack:
            bound, node = stack.pop()
            # An equal score may still win by a smaller id.
            if bound < (scores[-1] if len(scores) == k else 1):
                continue
            if len(children := self.children[node]):
                keys = children[:, None] * self.n_terms + terms
                at = np.minimum(np.searchsorted(self.bound_keys, keys), len(self.bound_keys) - 1)
                most = np.where(self.bound_keys[at] == keys, self.bound_counts[at], 0)
                limits = part_score(weights, most, np.array(self.least)[children][:, None]).sum(axis=1)
                order = np.argsort(limits, kind="stable")
                stack += zip(limits[order].tolist(), children[order].tolist())
                continue
            keys = node * self.n_terms + terms
            first, last = (np.searchsorted(self.entry_keys, keys, side) for side in ("left", "right"))
            size = last - first
            if not size.any():
                continue
            at = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
            docs = self.entry_docs[at]
            low = docs.min()
            found = np.zeros(docs.max() - low + 1, np.int64)
            np.add.at(found, docs - low, part_score(np.repeat(weights, size), self.counts[self.entries[at]],
                                                    self.penalty[docs]))
            hits = np.flatnonzero(found)
            scores, ids = np.append(scores, found[hits]), np.append(ids, self.ids[low + hits])
            order = np.lexsort([ids, -scores])[:k]
            scores, ids = scores[order], ids[order]
        return scores, ids


def search_block(docs: DataFrame, block: list[Row], k: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents for each item of a block, before tasks are compared."""
    words, first = split_words(pa.array([row.text for row in block]), lower=True, breaks=BREAKS)
    coded = words.dictionary_encode()
    terms, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
    vectors = term_vectors(docs, terms, id_col, text_col).where("n > 0").transform(checkpointed)
    n_docs, total = vectors.agg(F.count("*"), F.sum("n")).first()
    having = np.zeros(len(terms), np.int64)
    for code, found in vectors.select(F.explode("codes").alias("code")).groupBy("code").count().collect():
        having[code] = found  # one row for each term of the block
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in having.tolist()], np.int64)
    rank = np.empty(len(terms), np.int64)
    rank[np.argsort(-having, kind="stable")] = np.arange(len(terms))
    asked = []
    for a, b in zip(first[:-1], first[1:]):
        times = Counter(codes[a:b].tolist())
        asked.append((rank[list(times)], np.array([n * weight[c] for c, n in times.items()], np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked)
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.column("n").to_numpy()
            lists, counts = batch.column("codes"), batch.column("counts").flatten().to_numpy()
            starts = lists.offsets.to_numpy().astype(np.int64)
            starts -= starts[0]
            ranks = rank[lists.flatten().to_numpy()]
            order = np.lexsort([ranks, np.repeat(np.arange(len(n)), np.diff(starts))])
            tree = DocumentTree(batch.column("id").to_numpy(), 25 + 75 * n * n_docs // total, starts,
                                ranks[order], counts[order], len(terms))
            best = [tree.search(*item, k, found) for item, found in zip(asked, best)]
        sizes = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(np.concatenate([ids for _, ids in best])),
             pa.array(np.concatenate([scores for scores, _ in best]))], ["place", "doc", "score"])
        release_memory()

    found = vectors.where("size(codes) > 0 and id is not null").select(F.col("id").cast("long").alias("id"), "n",
                                                                       "codes", "counts")
    found = found.mapInArrow(search, "place long, doc long, score long")
    named = docs.sparkSession.createDataFrame([(i, row.item) for i, row in enumerate(block)], "place long, item long")
    return found.join(F.broadcast(named), "place")  # a block of items is small by its making


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for the text of every item: ``(item_id, rank, doc_id, score)``.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A to Z in lower case. Rare terms count more, repeats less
    and less, and long documents are marked down; scores are whole numbers.
    Equal scores rank by the smaller id, and a score of 0 isn't returned.

    Ids are whole numbers. Null and empty texts have no terms. Documents without
    an id count in the statistics only. Repeated rows of documents or items are
    ranked one by one. Other columns are ignored.
    """
    found = None
    for number, block in enumerate(item_blocks(items, item_col, item_text_col)):
        part = search_block(docs, block, k, id_col, text_col).withColumn("block", F.lit(number))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame(
            [], f"`{item_col}` long, rank int, `{id_col}` long, score long")
    best = Window.partitionBy("block", "place").orderBy(F.desc("score"), "doc")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each item of the table ``benchmark``."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
