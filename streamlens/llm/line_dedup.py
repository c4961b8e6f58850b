"""Removing lines that many documents share, such as menus and notices.

Lines are compared by a key: white space at both ends is taken off and A to Z
are put in lower case. Keys travel as checksums with their places; texts are
only joined with the places of the lines that go.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.texts import SPACE, binary_array, lower_ascii, map_texts, text_buffer
from streamlens.session import checkpointed
from streamlens.tables import read_table

#: A key in more than this share of all lines is looked up by broadcast. There
#: can be no more than 1000 such keys, however large the corpus.
HEAVY = 1000


def line_keys(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The keys of all lines that aren't blank, the text of each and its place there."""
    data, offsets = text_buffer(texts)
    breaks = np.flatnonzero(data == 0x0A)
    lines = np.diff(np.searchsorted(breaks, offsets)) + 1
    text = np.repeat(np.arange(len(lines)), lines)
    place = np.arange(len(text)) - np.repeat(np.cumsum(lines) - lines, lines)
    before = np.arange(len(text)) - text  # line breaks ahead of a line's end
    edges = np.append(breaks, len(data))
    starts = np.where(place == 0, offsets[text], edges[before - 1] + 1)
    ends = np.where(place == lines[text] - 1, offsets[text + 1], edges[before])

    solid = np.flatnonzero(~SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = first < last
    starts, ends = solid[first[full]], solid[last[full] - 1] + 1
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    keys = lower_ascii(data[np.cumsum(inside[:-1], dtype=np.int8) > 0])
    return binary_array(keys, np.concatenate([[0], np.cumsum(ends - starts)])), text[full], place[full]


def shared_lines(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """Places of the lines to drop: ``(id, version, places)`` for each text, of
    ``docs`` with ``id``, ``version`` and ``text``."""
    def kernel():
        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            keys, text, place = line_keys(part.column("text"))
            coded = keys.dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False)
            long_enough = pc.utf8_length(coded.dictionary.cast(pa.large_string())).to_numpy() >= min_chars
            sums = pa.array([hashlib.blake2b(k, digest_size=16).digest() for k in coded.dictionary.to_pylist()],
                            pa.binary())
            first = np.zeros(len(codes), dtype=bool)
            first[np.unique(text * (len(sums) + 1) + codes, return_index=True)[1]] = True
            kept = long_enough[codes]
            rows = pa.array(text[kept])
            return pa.RecordBatch.from_arrays(
                [part.column("id").take(rows), part.column("version").take(rows),
                 pa.array(place[kept].astype(np.int32)), sums.take(pa.array(codes[kept])), pa.array(first[kept])],
                ["id", "version", "place", "key", "first"])
        return work

    kind = docs.schema["id"].dataType.simpleString()
    lines = map_texts(docs, "text", kernel, f"id {kind}, version long, place int, key binary, first boolean",
                      {c: c for c in ("id", "version", "text")}).transform(checkpointed)
    common = (lines.where("first").groupBy("key").agg(F.count("*").alias("docs"))
              .where(F.col("docs") >= min_docs).transform(checkpointed))
    heavy = common.where(F.col("docs") * HEAVY > lines.count()).select("key")
    found = lines.join(F.broadcast(heavy), "key", "left_semi").unionByName(
        lines.join(F.broadcast(heavy), "key", "left_anti").join(common, "key", "left_semi"))
    return found.groupBy("id", "version").agg(F.collect_set("place").alias("places"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the lines that at least ``min_docs`` documents have:
    ``(doc_id, text, n_lines, n_dropped)``.

    Texts are split at line feeds; the lines that stay are joined by them again,
    unchanged. Keys shorter than ``min_chars`` characters are never dropped, so
    blank lines stay. A null text is an empty one and has one empty line, as has
    a text of which every line goes. Each row counts as a document, repeated
    rows and those without an id included. Other columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(f"`{text_col}`", F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))  # tells rows with one id apart
    places = shared_lines(texts, min_docs, min_chars)
    places = places.select(F.col("id").alias("of"), F.col("version").alias("of_version"), "places")
    texts = texts.join(places, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")

    def kernel():
        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            text, places = part.column("text"), part.column("places")
            lines = pc.add(pc.count_substring(text, "\n"), 1).cast(pa.int64())
            dropped = pc.fill_null(pc.list_value_length(places), 0).cast(pa.int64())
            if places.null_count < len(places):
                kept = text.to_pylist()
                for row in np.flatnonzero(dropped.to_numpy()).tolist():
                    gone = set(places[row].as_py())
                    kept[row] = "\n".join(x for i, x in enumerate(kept[row].split("\n")) if i not in gone)
                text = pa.array(kept, pa.string())
            return pa.RecordBatch.from_arrays([part.column("id"), text, lines, dropped],
                                              ["id", "text", "n_lines", "n_dropped"])
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(texts, "text", kernel, f"id {kind}, text string, n_lines long, n_dropped long",
                     {c: c for c in ("id", "text", "places")}).select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), "n_lines", "n_dropped")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` less lines that ten or more of them have, each
    remaining text as its checksum."""
    left = drop_shared_lines(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
