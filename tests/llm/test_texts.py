"""Operators that judge single texts, on small rows and odd ones."""

import re
from collections import Counter

import numpy as np

from streamlens.llm import language, license_scan, license_texts, line_quality, site_quality
from streamlens.llm.license_texts import NOTICES
from tests.llm.rows import ODD_TEXTS, documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_languages_and_their_spans(spark):
    langs = ["en", "de", "ru"] * 20
    known = documents(spark, [sentence(i, 60, x) for i, x in enumerate(langs)], lang=langs)
    model = language.train_languages(known)
    assert model.languages == ["de", "en", "ru"]
    texts = [sentence(500, 40, "de"), sentence(501, 30, "en") + " " + sentence(502, 50, "ru"), *ODD_TEXTS]
    found = {r.doc_id: r for r in language.identify_languages(documents(spark, texts), model).collect()}
    assert found[0].lang_pred == "de" and [s.lang for s in found[0].spans] == ["de"]
    assert found[1].lang_pred == "ru" and [tuple(s) for s in found[1].spans] == [("en", 30), ("ru", 50)]
    for i, text in enumerate(texts):
        if not any(c.isalpha() for c in text or ""):
            assert (found[i].lang_pred, found[i].score, found[i].spans) == ("und", 0.0, [])
        else:
            assert found[i].lang_pred in model.languages and 0 < found[i].score <= 1
            assert sum(s.words for s in found[i].spans) == len(WORD.findall(text))
    kept = language.keep_languages(documents(spark, texts), model)
    assert kept.schema == known.schema and {0} <= {r.doc_id for r in kept.collect()} <= set(found)


def test_texts_in_many_languages_are_kept(spark):
    langs = ["en", "de", "fr", "el", "ru"] * 12
    model = language.train_languages(documents(spark, [sentence(i, 60, x) for i, x in enumerate(langs)], lang=langs))
    mixed = [" ".join(sentence(600 + i, 40, x) for i, x in enumerate(langs[:n])) for n in (4, 5)]
    found = language.identify_languages(documents(spark, mixed), model).orderBy("doc_id").collect()
    assert [[s.lang for s in r.spans] for r in found] == [langs[:4], langs[:5]]
    assert language.keep_languages(documents(spark, mixed), model).count() == 2


def test_rare_languages_are_learned_from_all_their_documents(spark):
    langs = ["en"] * 400 + ["ru"] * 5
    docs = documents(spark, [sentence(i, 20, x) for i, x in enumerate(langs)], lang=langs)
    few, all_docs = (language.train_languages(docs, sample) for sample in (20, 1000))
    assert few.languages == ["en", "ru"]
    assert (few.triples[:, 1] == all_docs.triples[:, 1]).all() and (few.triples[:, 0] != all_docs.triples[:, 0]).any()


def test_long_texts_are_labelled_as_if_uncut(monkeypatch):
    pick = np.random.default_rng(5)
    lengths = [0, 1, 4096, 4097, 0, 9000, 13_000]
    first = np.cumsum([0, *lengths])
    scores = np.log(pick.dirichlet([1, 1, 1], 3000))
    codes = pick.integers(0, 1000, first[-1]) + 1000 * (np.arange(first[-1]) // 700 % 3)
    scores[np.arange(3000), np.arange(3000) // 1000] += 1
    found = language.best_path(scores, codes, first, 12.0)
    monkeypatch.setattr(language, "WINDOW", 1 << 20)
    assert (found == language.best_path(scores, codes, first, 12.0)).all()
    assert len(set(found)) == 3


def test_nothing_learned_means_no_language(spark):
    model = language.train_languages(documents(spark, ["some text"]))
    assert [r.lang_pred for r in language.identify_languages(documents(spark, ["some text"]), model).collect()] == ["und"]


def expected_counts(text):
    words, seen, twice = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            twice += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), twice, len(covered)


def test_line_counts_equal_a_plain_count(spark):
    texts = [*ODD_TEXTS, "a b c d e f a b c d e", "x y\nx y\n\n\nx y ", "a b c d e", "b c d e a", "a a a a a a",
             "one two three four five", "one two three four five"]
    for r in line_quality.mark_lines(documents(spark, texts), None).collect():
        expected = expected_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0]) == (not r.kept)


def mixed_quality(spark):
    """Good documents, and bad ones whose lines end every word in a symbol."""
    junk = [" ".join(w + "%%%" for w in sentence(900 + i, 12).split()) for i in range(120)]
    good = ["\n".join(sentence(10 * i + j, 12) + "." for j in range(4)) for i in range(40)]
    bad = ["\n".join([sentence(10 * i, 12) + ".", *junk[3 * i:3 * i + 3]]) for i in range(40)]
    docs = documents(spark, good + bad, source=[f"s{i % 3}" for i in range(80)])
    return docs, spark.createDataFrame([(i, int(i < 40)) for i in range(0, 80, 2)], "doc_id long, quality int")


def test_boilerplate_lines_decide(spark):
    docs, labels = mixed_quality(spark)
    model = line_quality.train_lines(docs, labels)
    found = {r.doc_id: r for r in line_quality.mark_lines(docs, model).collect()}
    assert all(found[i].kept and found[i].content == [True] * 4 for i in range(40))
    assert all(not found[i].kept and found[i].content == [True] + [False] * 3 for i in range(40, 80))
    assert {r.doc_id for r in line_quality.keep_content(docs, model).collect()} == set(range(40))
    assert line_quality.train_lines(docs, labels.where("quality = 1")) is None


def test_site_posteriors_shift_a_document(spark):
    docs, labels = mixed_quality(spark)
    found = site_quality.judge_documents(docs, labels, ["source", "lang"]).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(40)) and len(found) == 80
    rows = [("x", "bad", 0.1)] * 50 + [("y", "bad", 0.5), ("z", "good", 0.5), ("w", "new", 0.5), ("v", None, 0.5)]
    rows += [("x", "good", 0.9)] * 50
    scored = spark.createDataFrame(rows, "id string, level_0 string, evidence double")
    quality = {r.id: r.quality for r in site_quality.site_posteriors(scored, 1).collect()}
    assert quality["y"] < 0.3 < 0.7 < quality["z"]
    assert abs(quality["w"] - 0.5) < 0.05 and abs(quality["v"] - 0.5) < 0.05  # a site of one says nothing
    empty = site_quality.judge_documents(documents(spark, []), labels, ["source"])
    assert empty.count() == 0


def test_licence_notices_with_changes(spark):
    mit = NOTICES[3][1]
    changed = mit.replace("free of charge,", "free,").replace("Software", "SOFTWARE").replace("publish, ", "")
    texts = [*ODD_TEXTS, sentence(1, 300) + "\n" + changed + "\n" + sentence(2, 300),
             "All rights reserved.\n" * 3, "Licensed under CC BY-NC 4.0.", "all the rights of the reserved water"]
    found = license_scan.scan_licenses(documents(spark, texts)).collect()
    hits = {i: [r.license for r in found if r.doc_id == i] for i in {r.doc_id for r in found}}
    n = len(ODD_TEXTS)
    assert hits == {n: ["MIT"], n + 1: ["LicenseRef-all-rights-reserved"] * 3, n + 2: ["CC-BY-NC-4.0"]}
    span = next(r for r in found if r.doc_id == n)
    assert (span.first_word, 0.95 < span.coverage < 1) == (300, True)


def licences(spark, texts):
    """The licences found in each text, in order."""
    found = license_scan.scan_licenses(documents(spark, texts)).orderBy("doc_id", "first_word").collect()
    return [[r.license for r in found if r.doc_id == i] for i in range(len(texts))]


def test_telling_words_of_a_notice_must_be_there(spark):
    assert all(len(license_scan.telling_runs(x)) == len(x.telling) > 0 for x in NOTICES)
    others = ["Released under the Zlib License.", "Licensed under the Eclipse Public License, Version 2.0.",
              "Licensed under CC BY-XY 4.0.", "Licensed under CC BY XY 4.0.",
              "This work is licensed under the GNU General Public License, version 7.",
              "This work is licensed under the GNU Other General Public License, version 3."]
    assert licences(spark, others) == [[]] * len(others)
    wrapped = "# This code is licensed under the GNU General\n# Public License, version 3."
    assert licences(spark, [wrapped, "Licensed under the Apache License 2.0"]) == [["GPL-3.0-only"], ["Apache-2.0"]]


def test_every_notice_is_told_from_its_neighbours(spark):
    assert licences(spark, [x.text for x in NOTICES]) == [[x.license] for x in NOTICES]
    expected = {
        "Released under the BSD License.": "LicenseRef-BSD",
        "Licensed under the Mozilla Public License, Version 2.0.": "MPL-2.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.": "LGPL-2.1-or-later",
        license_texts.BSD_SOURCE.replace("Redistributions", "1. Redistributions")
        + license_texts.BSD_BINARY.replace("Redistributions", "2. Redistributions")
        + "\n *\n * " + license_texts.BSD_DISCLAIMER: "BSD-2-Clause",
        license_texts.BSD_SOURCE + license_texts.BSD_BINARY + " 3. Neither the name of the University nor the names of "
        "its contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission." + license_texts.BSD_DISCLAIMER: "BSD-3-Clause",
    }
    assert licences(spark, [*expected]) == [[x] for x in expected.values()]


def test_alignment_keeps_order():
    left, right = list("abcXdefg"), list("abcdeYfg")
    pairs = license_scan.align(left, right)
    assert [left[i] for i, _ in pairs] == list("abcdefg") == [right[j] for _, j in pairs]
    assert pairs == sorted(pairs) and license_scan.align([], right) == []
