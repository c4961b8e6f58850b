"""Licence notices in documents, by patience alignment with known wording.

Words that occur once in a passage and once in a notice are anchors. The longest
run of anchors in the same order is kept, and the gaps between them are aligned
in the same way. The share of the notice's words that find a partner is its
coverage, so notices with changed, missing or added words are found too. Only the
words that tell licences apart, such as a name or a version, must all be there.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from streamlens.llm.license_texts import NOTICES, Notice
from streamlens.llm.texts import map_texts, split_words
from streamlens.tables import read_table

#: Taken off both ends of a word before it is compared.
EDGES = ".,;:!?\"'()[]<>*/#"
#: Codes of words that no notice has, and of those without a letter or digit, such
#: as the mark before each line of a comment.
OTHER, BLANK = -1, -2


def notice_words(text: str) -> list[str]:
    """A notice's words as they are compared: lower case, without punctuation
    around them."""
    return [w for x in text.split() if (w := x.lower().strip(EDGES))]


def telling_runs(notice: Notice) -> list[range]:
    """Where a notice has the phrases that tell its licence from others."""
    words = notice_words(notice.text)
    phrases = [notice_words(x) for x in notice.telling]
    return [range(i, i + len(x)) for x in phrases for i in range(len(words)) if words[i:i + len(x)] == x]


def longest_rise(values: list[int]) -> list[int]:
    """Positions of a longest ascending subsequence of distinct values."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, v in enumerate(values):
        at = bisect_left(tails, v)
        before.append(ends[at - 1] if at else -1)
        tails[at:at + 1] = [v]
        ends[at:at + 1] = [i]
    path, i = [], ends[-1] if ends else -1
    while i >= 0:
        path.append(i)
        i = before[i]
    return path[::-1]


def align(left: list, right: list) -> list[tuple[int, int]]:
    """Pairs of positions with equal words, ascending on both sides."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and left[a] == right[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        once = Counter(left[a:b])
        place = {w: i for i, w in enumerate(right[c:d], c)}
        times = Counter(right[c:d])
        anchors = [(i, place[w]) for i, w in enumerate(left[a:b], a) if once[w] == 1 and times[w] == 1]
        kept = [anchors[i] for i in longest_rise([y for _, y in anchors])]
        if kept:
            found += kept
            edges = [(a - 1, c - 1), *kept, (b, d)]
            gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:]) if x + 1 < u and y + 1 < v]
    return sorted(found)


def keeps_runs(words: list[int], pairs: list[tuple[int, int]], runs: list[range]) -> bool:
    """All of each run of a notice is paired, with nothing but blanks in between."""
    place = {j: i for i, j in pairs}
    return all(j in place for run in runs for j in run) and all(
        w == BLANK for run in runs for i, j in pairwise(run) for w in words[place[i] + 1:place[j]])


def find_notice(words: list[int], notice: list[int], runs: list[range], seeds: list[int],
                least: float) -> list[tuple[int, int, int]]:
    """Occurrences of a notice around the seeds: aligned words, first and last word.

    For every place that the seed's word has in the notice, the passage there
    is aligned, first at the notice's own length, so that the same notice on
    either side doesn't interfere, and then with a quarter more on both sides."""
    slack = 2 + len(notice) // 4
    found = []
    for seed in seeds:
        for place in (i for i, w in enumerate(notice) if w == words[seed]):
            for more in (0, slack):
                begin = max(0, seed - place - more)
                passage = words[begin:seed + len(notice) - place + more]
                pairs = align(passage, notice)
                if pairs and len(pairs) >= least * len(notice) and keeps_runs(passage, pairs, runs):
                    found.append((len(pairs), begin + pairs[0][0], begin + pairs[-1][0]))
                    if len(pairs) == len(notice):
                        break
    return found


def best_apart(hits: list[tuple]) -> list[tuple]:
    """Of hits (notice, coverage, aligned words, first, last) that overlap, the
    one with the most words, then the one with the best coverage."""
    best: list[tuple] = []
    for hit in sorted(hits, key=lambda x: (-x[2], -x[1], x[4] - x[3], x[3], x[0])):
        if all(hit[4] < other[3] or hit[3] > other[4] for other in best):
            best.append(hit)
    return best


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every occurrence of a known notice in whole texts: ``(doc_id, license,
    notice, coverage, first_word, last_word)``.

    ``notice`` is its place in ``notices``; words count from 0. An occurrence
    covers at least the share ``least`` of a notice's words, and all of its
    telling phrases without a word in between; where several overlap, the longest
    stands. Of a notice's rarest words, more than it may lack, a text must then
    have one, and only passages around these are aligned. A null or empty text has no rows; repeated rows
    have theirs as often; other columns of ``docs`` are ignored.
    """
    names = ["id", "license", "notice", "coverage", "first_word", "last_word"]

    def kernel():
        wording = [notice_words(x.text) for x in notices]
        known = {w: i for i, w in enumerate(dict.fromkeys(w for x in wording for w in x))}
        coded = [[known[w] for w in x] for x in wording]
        telling = [telling_runs(x) for x in notices]

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            words, first = split_words(part.column("text"), lower=True)
            distinct = words.dictionary_encode()
            plain = pc.utf8_trim(distinct.dictionary.cast(pa.large_string()), EDGES)
            blank = pc.if_else(pc.match_substring_regex(plain, r"^[^\pL\pN]*$"), BLANK, OTHER)
            number = pc.coalesce(pc.index_in(plain, pa.array([*known], pa.large_string())),
                                 blank.cast(pa.int32())).to_numpy()
            codes = number[distinct.indices.to_numpy(zero_copy_only=False)]
            at = np.flatnonzero(codes >= 0)
            text = np.searchsorted(first, at, side="right") - 1
            times = np.zeros((part.num_rows, len(known)), np.int32)
            np.add.at(times, (text, codes[at]), 1)
            hits: dict[int, list[tuple]] = {}
            for k, notice in enumerate(coded):
                need = Counter(notice)
                have = np.minimum(times[:, [*need]], [*need.values()]).sum(axis=1)
                told = (times[:, [notice[i] for run in telling[k] for i in run]] > 0).all(axis=1)
                for row in np.flatnonzero(told & (have >= least * len(notice))).tolist():
                    own = codes[first[row]:first[row + 1]].tolist()
                    spare, rare = int(len(notice) - least * len(notice)) + 1, set()
                    for w in sorted(need, key=lambda w: times[row, w]):
                        if spare <= 0:
                            break
                        rare.add(w)
                        spare -= need[w]
                    seeds = [i for i, w in enumerate(own) if w in rare]
                    hits.setdefault(row, []).extend(
                        (k, n / len(notice), n, a, b) for n, a, b in find_notice(own, notice, telling[k], seeds, least))
            rows = [(row, notices[k].license, k, share, a, b) for row in sorted(hits)
                    for k, share, _, a, b in best_apart(hits[row])]
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)]
            return pa.RecordBatch.from_arrays([part.column("id").take(columns[0]), *columns[1:]], names)
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, "text", kernel, f"id {kind}, license string, notice int, coverage double, first_word long, "
                     "last_word long", {"id": id_col, "text": text_col}).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the table ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
