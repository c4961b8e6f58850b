"""Languages of documents and of the passages in them.

Words are scored by their letter triples, as counted in documents of known
language. A word's script leaves only the languages written in it. The best
sequence of languages for a text is then found by the Viterbi algorithm, which
charges for every change of language, so single odd words don't start a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.texts import Kernel, keep_texts, map_texts, process_store, slices, split_words
from streamlens.tables import read_table

#: First code point of each range of scripts, and the script's number. Scripts
#: that share their languages, as kana and Han do, share a number.
SCRIPTS = ((0x0000, 1), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0700, 7), (0x0900, 8),
           (0x0980, 9), (0x0E00, 10), (0x0E80, 11), (0x10A0, 12), (0x1100, 13), (0x1200, 14), (0x1E00, 1),
           (0x1F00, 2), (0x2000, 1), (0x2E80, 15), (0x3130, 13), (0x3190, 15), (0xA000, 16), (0xAC00, 13),
           (0xD7B0, 16), (0xF900, 15), (0xFB00, 1), (0xFB1D, 5), (0xFB50, 6), (0xFE70, 6), (0xFF00, 1),
           (0xFF66, 15), (0xFFA0, 13), (0x10000, 16), (0x20000, 15))
BUCKETS = 1 << 16
#: Words labelled at a time; a longer text is cut. Each cut is decoded from both
#: sides with so many words around it that the path has settled there.
WINDOW = 4096
MARGIN = 512
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Log probabilities of letter triples and of scripts, by language."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the script's number for letters, 0 for all else, and the
    letter in lower case, where that is a single one."""
    store = process_store("letters")
    if "tables" not in store:
        points = [*map(chr, range(0x110000))]
        starts, numbers = np.array(SCRIPTS).T
        scripts = numbers[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]
        scripts = np.where([c.isalpha() for c in points], scripts, 0).astype(np.int8)
        lower = np.array([ord(x) if len(x := c.lower()) == 1 else ord(c) for c in points], np.uint32)
        store["tables"] = scripts, lower
    return store["tables"]


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For distinct words: the bucket of each letter triple, the word it is in,
    and every word's script (0: no letter) and number of letters.

    A triple is a letter with its neighbours in lower case; all that isn't a
    letter counts as the word's edge.
    """
    table, lower = letter_tables()
    joined = " " + " ".join(words.cast(pa.large_string()).to_pylist()) + " "
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    word = np.cumsum(points == 0x20) - 1
    script = table[points]
    edged = np.where(script > 0, lower[points], 0x20).astype(np.uint64)
    at = np.flatnonzero(script)
    mixed = (edged[at - 1] << np.uint64(42)) ^ (edged[at] << np.uint64(21)) ^ edged[at + 1]
    buckets = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 16)
    letters = np.bincount(word[at], minlength=len(words) + 1)[:len(words)]
    scripts = np.zeros(len(words), np.int8)
    scripts[word[at][::-1]] = script[at][::-1]  # that of the first letter
    return buckets.astype(np.int64), word[at], scripts, letters


def train_languages(docs: DataFrame, sample: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Learn a model from documents whose language is known.

    Of a language with more than ``sample`` such documents, about that many are
    used, picked by their ids; a rarer one is learned from all it has. Counts are added up by Spark; the driver gets one number for
    each language and bucket. Rows without a language or text are left out.
    """
    known = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    draw = F.pmod(F.xxhash64(F.lit("language"), "id"), F.lit(1 << 20)) / (1 << 20)
    known = known.join(F.broadcast(sizes), "lang").where(draw * F.col("size") < sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                coded = part.column("lang").dictionary_encode()
                words, first = split_words(part.column("text"))
                distinct = words.dictionary_encode()
                buckets, owner, scripts, _ = word_features(distinct.dictionary)
                codes = distinct.indices.to_numpy(zero_copy_only=False)
                lang = np.repeat(coded.indices.to_numpy(), np.diff(first))
                for i, name in enumerate(coded.dictionary.to_pylist()):
                    times = np.bincount(codes[lang == i], minlength=len(distinct.dictionary))
                    found = np.concatenate([np.bincount(buckets, times[owner], BUCKETS),
                                            np.bincount(scripts, times, 32)]).astype(np.int64)
                    at = np.flatnonzero(found)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at),
                                                      pa.array(found[at])], ["lang", "at", "n"])

    counted = (known.select("lang", "text")
               .mapInArrow(count, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n"))
               .toPandas())
    languages = sorted(set(counted["lang"]))
    counts = np.zeros((BUCKETS + 32, len(languages)))
    counts[counted["at"], np.searchsorted(languages, counted["lang"])] = counted["n"]
    triples, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    used = scripts / np.maximum(1, scripts[1:].sum(axis=0)) >= 0.001
    used[~used.any(axis=1)] = True  # a script never seen rules nothing out
    used[0] = True
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32),
                         np.where(used, 0, -30).astype(np.float32))


def word_scores(words: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct word's log probability by language, and its letters.
    Words without a letter score 0 for all languages."""
    buckets, owner, scripts, letters = word_features(words)
    scores = np.stack([np.bincount(owner, model.triples[buckets, k], len(words))[:len(words)]
                       for k in range(len(model.languages))], axis=1) + model.scripts[scripts]
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    scores[letters == 0] = 0
    return scores, letters


def best_path(scores: np.ndarray, codes: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word on its text's best path.

    ``first`` bounds the texts in ``codes``. Windows of all texts are decoded
    side by side, longest first, one word of each at a step. They overlap, and
    each gives the labels of its middle.
    """
    cuts = np.concatenate([np.arange(a, b, WINDOW) for a, b in zip(first[:-1], first[1:])] or [np.zeros(0, int)])
    cuts = cuts.astype(np.int64)
    if not len(cuts):
        return np.zeros(len(codes), np.int32)
    after = np.searchsorted(first, cuts, side="right")
    starts = np.maximum(first[after - 1], cuts - MARGIN)
    lengths = np.minimum(first[after], cuts + WINDOW + MARGIN) - starts
    places = np.cumsum(lengths) - lengths  # of each window's labels
    middle = np.arange(len(codes)) + np.repeat(places - starts, np.diff(np.append(cuts, len(codes))))
    labels = np.zeros(lengths.sum(), np.int32)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, places = starts[order], lengths[order], places[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    value = scores[codes[starts]]
    own = np.arange(scores.shape[1])
    back = []
    for t in range(1, lengths[0]):
        held = value[:active[t]]
        best = held.argmax(axis=1)[:, None]
        changed = np.take_along_axis(held, best, 1) - penalty
        stay = held >= changed
        back.append(np.where(stay, own, best).astype(np.int16))
        value[:active[t]] = np.where(stay, held, changed) + scores[codes[starts[:active[t]] + t]]
    state = value.argmax(axis=1)
    for t in range(lengths[0] - 1, 0, -1):
        now = state[:active[t]]
        labels[places[:active[t]] + t] = now
        state[:active[t]] = np.take_along_axis(back[t - 1], now[:, None], 1)[:, 0]
    labels[places] = state
    return labels[middle]


def language_kernel(model: LanguageModel, penalty: float) -> Kernel:
    """What :func:`identify_languages` does with a slice of ``id`` and ``text``.
    ``certainty`` is the mean probability of all words in their own span's
    language, weighted by letters."""
    def kernel():
        names = pa.array([*model.languages, UNKNOWN])
        count = len(model.languages)

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            words, first = split_words(part.column("text"))
            n = part.num_rows
            distinct = words.dictionary_encode()
            codes = distinct.indices.to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(n), np.diff(first))
            if count:
                scores, letters = word_scores(distinct.dictionary, model)
                labels = best_path(scores, codes, first, penalty)
                weight = letters[codes]
                shares = np.bincount(text * count + labels, weight, n * count).reshape(n, count)
                sure = np.bincount(text * count + labels, weight * np.exp(scores[codes, labels]), n * count)
                main = shares.argmax(axis=1)
                total = shares.sum(axis=1)
                sure = sure.reshape(n, count) / np.maximum(total, 1)[:, None]
                score, certainty = sure[np.arange(n), main], sure.sum(axis=1)
                none = total == 0
            else:
                labels, main, none = codes * 0, np.zeros(n, int), np.ones(n, bool)
                score = certainty = np.zeros(n)
            kept = np.flatnonzero(~none[text])
            begins = np.append(True, (np.diff(labels[kept]) != 0) | (np.diff(text[kept]) != 0))[:len(kept)]
            at = np.flatnonzero(begins)
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(labels[kept][at])), pa.array(np.diff(np.append(at, len(kept))))],
                ["lang", "words"])
            bounds = np.searchsorted(text[kept][at], np.arange(n + 1)).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [part.column("id"), names.take(pa.array(np.where(none, count, main))),
                 pa.array(np.where(none, 0.0, np.clip(score, 0, 1))),
                 pa.ListArray.from_arrays(pa.array(bounds), spans), pa.array(np.where(none, 0.0, certainty))],
                ["id", "lang_pred", "score", "spans", "certainty"])
        return work

    return kernel


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The main language of every text and its spans:
    ``(doc_id, lang_pred, score, spans)``.

    ``spans`` lists language and number of words from the text's begin to its
    end. The main language has the most letters; ``score`` is its share of them
    times the mean probability of its words, weighted by letters. A null text,
    or one without a letter, has ``und``, 0 and no spans; so has every text if
    nothing was learned. ``penalty`` is what a change of language costs, in log
    probability. Other columns of ``docs`` are ignored, whatever their names.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, "text", language_kernel(model, penalty),
                     f"id {kind}, lang_pred string, score double, spans array<struct<lang: string, words: long>>, "
                     "certainty double", {"id": id_col, "text": text_col}
                     ).drop("certainty").withColumnRenamed("id", id_col)


def keep_languages(docs: DataFrame, model: LanguageModel, least: float = 0.3, penalty: float = 12.0,
                   text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose words have a mean probability
    of at least ``least`` in the language of their span. How many languages share
    a text doesn't matter."""
    return keep_texts(docs, text_col, language_kernel(model, penalty), lambda found: pc.greater_equal(
        found.column("certainty"), pc.if_else(pc.equal(found.column("lang_pred"), UNKNOWN), 2.0, least)))


def held_out(key: Column, folds: int = 5) -> Column:
    """One document in ``folds`` is never learned from, by its id's checksum."""
    return F.crc32(key.cast("string").cast("binary")) % folds == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the table ``documents``, learned from four fifths of it."""
    docs = read_table(spark, folder, "documents")
    model = train_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                                  "lang_pred", "score")
