"""Packing documents into token sequences of one length.

Documents become pieces of at most ``capacity`` tokens. Pieces are spread
evenly over blocks; in each block a best-fit start is improved by exchanges
between underfull sequences until no further sequence can be emptied.
"""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.pieces import piece_encoder
from streamlens.llm.texts import binary_array, map_texts
from streamlens.session import checkpointed
from streamlens.tables import read_table

#: Pieces packed together. A block leaves at most about one sequence more than
#: the best packing of all pieces would, one in several thousand.
BLOCK_PIECES = 20_000


def encode_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, followed by ``end_id``, in pieces of at
    most ``capacity`` tokens: ``(doc_id, piece, start, length, ids)``.

    Only longer documents are cut; their first piece takes the remainder, so
    all others are full. ``ids`` holds little-endian unsigned 32-bit integers.
    A null or empty text is a single piece with ``end_id`` alone. Other columns
    of ``docs`` are ignored, whatever their names.
    """
    def kernel():
        encode = piece_encoder(tokenizer, "ids")

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            values, codes, first = encode(part.column("text"))
            joined = values.take(pa.array(codes))
            _, offsets, data = joined.buffers()
            upto = np.frombuffer(offsets, np.int64)[first] // 4 if len(joined) else np.zeros(len(first), np.int64)
            found = np.frombuffer(data, "<u4")[:upto[-1]] if upto[-1] else np.zeros(0, "<u4")
            lengths = np.diff(upto) + 1
            ends = np.cumsum(lengths)
            ids = np.full(ends[-1], end_id, "<u4")
            inside = np.ones(ends[-1], dtype=bool)
            inside[ends - 1] = False
            ids[inside] = found

            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = lengths - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, head[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, head[row], capacity)
            cuts = np.append((ends - lengths)[row] + start, ends[-1]) * 4
            return pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                pa.array(length), binary_array(ids.view(np.uint8), cuts).cast(pa.binary())],
                ["id", "piece", "start", "length", "ids"])
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, "text", kernel, f"id {kind}, piece int, start long, length long, ids binary",
                     {"id": id_col, "text": text_col}).withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each length: longest first, each into the fullest bin with room."""
    bins = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has r tokens free
    opened = 0
    order = np.argsort(-lengths, kind="stable")
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            found = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, found, opened = capacity, opened, opened + 1
        bins[i] = found
        if room > n:
            with_room[room - n].append(found)
            rooms |= 1 << (room - n)
    return bins


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below: lengths over half the
    capacity lie apart, and shorter ones fill at best what those leave."""
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    half = capacity // 2
    k = np.arange(half + 1)  # lengths below k, and those that only they could join, are left aside
    paired = number[capacity - k] - number[half]
    left = paired * capacity - (total[capacity - k] - total[half])
    short = total[half] - np.concatenate([[0], total[:half]])
    return int((number[-1] - number[half] + np.maximum(0, -(-(short - left) // capacity))).max())


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Exchange lengths between underfull bins until no exchange helps.

    The fullest bins come first. Each gives up one or two lengths, or none, for a
    single length of another bin that fills it better, taken from the emptiest
    that has one. An exchange must raise the sum of squared fills, so the search
    ends. Free space gathers in the emptiest bins until they have nothing left.
    It also ends at the fewest bins possible.
    """
    bins = bins.copy()
    fill = np.bincount(bins, weights=lengths).astype(np.int64).tolist()
    surplus = sum(f > 0 for f in fill) - fewest_bins(lengths, capacity)
    size = lengths.tolist()
    inside: dict[int, set[int]] = {b: set() for b, f in enumerate(fill) if 0 < f < capacity}
    offered: list[set[int]] = [set() for _ in range(capacity + 1)]
    on_offer = 0  # bit n is set while a length n is offered

    def offer(items: set[int]) -> None:
        nonlocal on_offer
        for i in items:
            offered[size[i]].add(i)
            on_offer |= 1 << size[i]

    def withdraw(items: set[int]) -> None:
        nonlocal on_offer
        for i in items:
            offered[size[i]].discard(i)
            if not offered[size[i]]:
                on_offer &= ~(1 << size[i])

    for i, b in enumerate(bins.tolist()):
        if b in inside:
            inside[b].add(i)
    for items in inside.values():
        offer(items)

    def exchange(target: int) -> bool:
        """Make the best exchange for a bin whose own lengths aren't on offer."""
        nonlocal surplus
        room = capacity - fill[target]
        own = {size[i]: i for i in inside[target]}  # equal lengths serve alike
        given = {0: (), **{m + n: (i, j) for (m, i), (n, j) in combinations(own.items(), 2)}, **{n: (i,) for n, i in own.items()}}
        gains = ((on_offer & ((2 << min(n + room, capacity)) - 1)).bit_length() - 1 - n for n in given)
        for gain, n in sorted(zip(gains, given), reverse=True):
            if gain <= 0:
                return False
            taken = min(offered[n + gain], key=lambda i: fill[bins[i]])
            source = int(bins[taken])
            if gain > fill[source] - fill[target]:
                withdraw({taken})
                offer(set(given[n]))
                inside[source] = inside[source] - {taken} | set(given[n])
                inside[target] = inside[target] - set(given[n]) | {taken}
                bins[taken], bins[list(given[n])] = target, source
                fill[target] += gain
                fill[source] -= gain
                surplus -= fill[source] == 0
                return True
        return False

    changed = True
    while changed and surplus > 0:
        changed = False
        for target in sorted(inside, key=lambda b: -fill[b]):
            if surplus > 0 and 0 < fill[target] < capacity:
                withdraw(inside[target])
                while surplus > 0 and fill[target] < capacity and exchange(target):
                    changed = True
                if fill[target] < capacity:
                    offer(inside[target])
    return bins


def place_pieces(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces of a sequence lie side by side from offset 0. The table is written
    to the checkpoint folder first: that fixes which rows a block holds, so a
    task that runs again after a lost executor packs the same rows. Blocks are
    dealt in turn, so equal or null ids don't gather in one. An empty table
    gives an empty result.
    """
    fixed = pieces.drop("sequence_id", "offset").transform(checkpointed)
    blocks = max(1, -(-fixed.count() // BLOCK_PIECES))
    names = fixed.columns

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table.column(length_col).to_numpy().astype(np.int64)
        bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        new = np.append(True, np.diff(bins[order]) != 0)
        before = np.maximum.accumulate(np.where(new, ends - lengths[order], 0))
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = ends - lengths[order] - before
        return (table.select(names).append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
                .append_column("offset", pa.array(offsets)))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fixed.schema)
    block = F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).alias("packing block")
    return (fixed.select("*", block).repartition(blocks, "packing block").groupBy("packing block")
            .applyInArrow(pack, f"{kinds}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a
    checksum of its ids; see :func:`encode_documents` and :func:`place_pieces`."""
    pieces = encode_documents(docs, tokenizer, capacity, end_id)
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The table ``documents`` packed into sequences of 2048 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
