"""Content and boilerplate lines, and documents with enough content.

Every line of a text is described by a few shares (symbols, capitals, repeated
words and the like). A linear-chain conditional random field, learned from
documents labelled good or bad, marks each line as content or boilerplate, with
an eye on its neighbours. A document is kept if four fifths of its words are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.texts import SPACE, Kernel, binary_array, keep_texts, map_texts, text_buffer
from streamlens.tables import read_table

SYMBOLS, CAPITALS, SMALL, DIGITS, STOPS = (np.isin(np.arange(256), list(x)) for x in (
    b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".!?:;"))
FEATURES = 12
#: Lines learned from at a time; longer texts are cut for learning only.
WINDOW = 64


class Texts(NamedTuple):
    """Counts of each text, and its lines with words: the text they belong to,
    their number of words and their features."""

    counts: dict[str, np.ndarray]
    text: np.ndarray
    words: np.ndarray
    features: np.ndarray


class LineModel(NamedTuple):
    """Weights of the features for a content line, and the score of each pair
    of neighbours (0: boilerplate, 1: content)."""

    weights: np.ndarray
    pairs: np.ndarray


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between neighbouring bounds."""
    if not len(values):
        return np.zeros(len(bounds) - 1, np.int64)
    upto = np.cumsum(values, dtype=np.int32)
    return np.diff(np.where(bounds > 0, upto[bounds - 1], 0).astype(np.int64))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    found = np.zeros(len(keys), dtype=bool)
    found[order] = np.append(same, False) | np.append(False, same)[:len(keys)]
    return found


def repeated_words(codes: np.ndarray, text: np.ndarray, size: int = 5) -> np.ndarray:
    """Which words lie in a window of ``size`` words that their text has twice."""
    n = len(codes) - size + 1
    covered = np.zeros(len(codes) + 1, np.int64)
    if n > 0:
        key = (text[:n].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        for i in range(size):
            key = (key ^ codes[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        at = np.flatnonzero(text[:n] == text[size - 1:])
        at = at[repeated(key[at])]
        covered[:n] += np.bincount(at, minlength=n)
        covered[size:] -= np.bincount(at, minlength=n)
    return np.cumsum(covered)[:-1] > 0


def describe(texts: pa.Array) -> Texts:
    """Counts and line features of whole texts; see :class:`Texts`."""
    data, offsets = text_buffer(texts)
    solid = ~SPACE[data]
    begins = solid & ~np.append(False, solid[:-1])[:len(data)]
    inner = offsets[offsets < len(data)]
    begins[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    packed = data[solid]
    cuts = np.append(np.flatnonzero(begins[solid]), len(packed))
    codes = binary_array(packed, cuts).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    again = repeated_words(codes, text)

    # Lines end at a line feed or with their text. Those without a word go.
    breaks = data == 0x0A
    new = np.zeros(len(data) + 1, dtype=bool)
    new[1:] = breaks
    new[offsets] = True
    bounds = np.flatnonzero(new)
    of_line = np.searchsorted(starts, bounds)
    ends = np.cumsum(~breaks)
    lines = binary_array(data[~breaks], np.append(0, ends)[bounds]).dictionary_encode().indices
    full = np.diff(of_line) > 0
    words = np.diff(of_line)[full]
    line_text = text[of_line[:-1][full]]
    line = lines.to_numpy(zero_copy_only=False)[full].astype(np.int64)
    key = line_text * (len(lines) + 1) + line
    distinct = np.bincount(np.unique(key) // (len(lines) + 1), minlength=len(texts))

    def share(mask: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return sums(mask, bounds)[full] / np.maximum(1, whole)

    size = sums(solid, bounds)[full]
    capitals, small = sums(CAPITALS[data], bounds)[full], sums(SMALL[data], bounds)[full]
    twice = np.append(False, (codes[1:] == codes[:-1]) & (text[1:] == text[:-1]))[:len(codes)]
    lengths = np.diff(cuts)
    signs = (lengths == 1) & SYMBOLS[packed[cuts[:-1]]]  # words that are a symbol
    ended = packed[cuts[of_line[1:][full]] - 1]
    features = np.stack([
        np.ones(len(words)), 5 * share(SYMBOLS[data], size), 5 * share(data == 0x21, size),
        capitals / np.maximum(1, capitals + small), 5 * share(DIGITS[data], size), repeated(key),
        *(5 * sums(x, of_line)[full] / words for x in (again, twice, signs, lengths > 20)), STOPS[ended],
        np.log1p(words) / 5], axis=1)
    counts = {
        "n_words": np.diff(first), "word_chars": sums(solid & (data & 0xC0 != 0x80), offsets),
        "n_symbols": sums(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_text, minlength=len(texts)) - distinct, "n_repeat_words": sums(again, first)}
    return Texts(counts, line_text, words, features)


def mark_content(model: LineModel, features: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each line is content, on the best path through its text's lines.

    The texts are decoded side by side, longest first, a line of each at a step.
    """
    starts = np.flatnonzero(np.append(True, np.diff(text) != 0)[:len(text)])
    lengths = np.diff(np.append(starts, len(text)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    labels = np.zeros(len(text), dtype=np.int64)
    if not len(text):
        return labels > 0
    emitted = np.stack([np.zeros(len(text)), features @ model.weights], axis=1)
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    value = emitted[starts]
    back = []
    for t in range(1, lengths[0]):
        a = active[t]
        paths = value[:a, :, None] + model.pairs
        back.append(paths.argmax(axis=1))
        value[:a] = paths.max(axis=1) + emitted[starts[:a] + t]
    state = value.argmax(axis=1)
    for t in range(lengths[0] - 1, 0, -1):
        a = active[t]
        labels[starts[:a] + t] = state[:a]
        state[:a] = np.take_along_axis(back[t - 1], state[:a, None], 1)[:, 0]
    labels[starts] = state
    return labels > 0


def fit_chain(features: np.ndarray, text: np.ndarray, content: np.ndarray, steps: int = 150) -> LineModel:
    """Maximise the likelihood of the marks ``content`` given the features.

    Each step runs forward and backward through windows of lines, side by side
    and longest first, and moves the weights by the difference between the
    marks and what the model expects.
    """
    bounds = np.append(np.flatnonzero(np.append(True, np.diff(text) != 0)), len(text))
    starts = np.concatenate([np.arange(a, b, WINDOW) for a, b in zip(bounds[:-1], bounds[1:])])
    lengths = np.diff(np.append(starts, len(text)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    at = [starts[:a] + t for t, a in enumerate(active)]
    marks = content.astype(int)
    seen = np.zeros((2, 2))
    for rows in at[1:]:
        np.add.at(seen, (marks[rows - 1], marks[rows]), 1)
    weights = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        pairs = np.exp(weights[-4:].reshape(2, 2))
        odds = np.exp(np.clip(features @ weights[:-4], -30, 30))
        emitted = np.stack([np.ones(len(odds)), odds], axis=1)
        ahead = [emitted[at[0]] / emitted[at[0]].sum(axis=1, keepdims=True)]
        scale = [None]
        for t in range(1, len(at)):
            new = (ahead[-1][:active[t]] @ pairs) * emitted[at[t]]
            scale.append(new.sum(axis=1, keepdims=True))
            ahead.append(new / scale[-1])
        chance = np.zeros(len(text))
        joint = np.zeros((2, 2))
        behind = np.ones((len(starts), 2))
        for t in range(len(at) - 1, -1, -1):
            a = active[t]
            chance[at[t]] = ahead[t][:, 1] * behind[:a, 1]
            if t:
                onward = emitted[at[t]] * behind[:a] / scale[t]
                joint += (ahead[t - 1][:a].T @ onward) * pairs
                behind[:a] = onward @ pairs.T
        slope = np.append(features.T @ (marks - chance), seen - joint) / len(text) - 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights += 0.2 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(weights[:-4], weights[-4:].reshape(2, 2))


def train_lines(docs: DataFrame, labels: DataFrame, sample: int = 2_000, rounds: int = 3) -> LineModel | None:
    """Learn which lines are boilerplate from ``labels`` (doc_id, quality).

    All lines of a good document are content. Those of a bad one start as
    boilerplate; after each fit, the ones that look like content become it,
    unless none would be left. The first fit leaves neighbours aside. Of more than ``sample`` labelled documents about
    that many are used, picked by their ids. Without both kinds there is no
    model.
    """
    labels = (labels.where("quality is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    share = min(1.0, sample / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64(F.lit("lines"), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def kernel():
        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            found = describe(part.column("text"))
            rows, features = pa.array(found.text), pa.array(found.features.ravel())
            return pa.RecordBatch.from_arrays(
                [part.column("id").take(rows), part.column("quality").take(rows).cast(pa.int64()),
                 pa.FixedSizeListArray.from_arrays(features, FEATURES).cast(pa.list_(pa.float64()))],
                ["id", "quality", "features"])
        return work

    lines = map_texts(known, "text", kernel, f"id {docs.schema['doc_id'].dataType.simpleString()}, quality long, "
                      "features array<double>", {"id": "doc_id", "text": "text", "quality": "quality"}).toPandas()
    if lines["quality"].nunique() < 2:
        return None
    lines = lines.sort_values("id", kind="stable")
    features, text = np.stack(lines["features"]), np.unique(lines["id"], return_inverse=True)[1]
    good = lines["quality"].to_numpy() > 0
    content = good.copy()
    for step in range(rounds):
        chain = text if step else np.arange(len(text))  # at first, each line for itself
        model = fit_chain(features, chain, content)
        looks = mark_content(model, features, chain)
        some = np.bincount(text, ~looks) > 0
        content = good | (looks & some[text])
    return model


def line_kernel(model: LineModel | None, least_content: float) -> Kernel:
    """What :func:`mark_lines` does with a slice of ``id`` and ``text``."""
    def kernel():
        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            found = describe(part.column("text"))
            content = (np.ones(len(found.text), dtype=bool) if model is None
                       else mark_content(model, found.features, found.text))
            n = found.counts["n_words"]
            share = np.bincount(found.text, found.words * content, part.num_rows) / np.maximum(1, n)
            failed = (n < 10) | (100 * found.counts["n_repeat_words"] > 20 * n)
            bounds = pa.array(np.searchsorted(found.text, np.arange(part.num_rows + 1)).astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(c.astype(np.int64)) for c in found.counts.values()), pa.array(failed),
                 pa.array(share), pa.array(~failed & (share >= least_content)),
                 pa.ListArray.from_arrays(bounds, pa.array(content))],
                ["id", *found.counts, "base_failed", "content_share", "kept", "content"])
        return work

    return kernel


def mark_lines(docs: DataFrame, model: LineModel | None, least_content: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Counts, line marks and the verdict on every text: ``(doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    content_share, kept, content)``.

    ``content`` has a mark for each line with a word; ``content_share`` is the
    share of words in lines marked true. A text fails at once with under 10
    words, or with over a fifth of them in repeated five-word windows; so does
    a null or empty one. Without a model all lines are content. Other columns
    of ``docs`` are ignored, whatever their names.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, "text", line_kernel(model, least_content), (
        f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, content_share double, kept boolean, content array<boolean>"),
        {"id": id_col, "text": text_col}).withColumnRenamed("id", id_col)


def keep_content(docs: DataFrame, model: LineModel | None, least_content: float = 0.8,
                 text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that :func:`mark_lines` keeps."""
    return keep_texts(docs, text_col, line_kernel(model, least_content), lambda found: found.column("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts for the table ``documents``, learned from ``labels``."""
    docs = read_table(spark, folder, "documents")
    return mark_lines(docs, train_lines(docs, read_table(spark, folder, "labels"))).drop("content")
