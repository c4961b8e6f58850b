"""Lines, filters and terms counted over all documents, against plain Python."""

import hashlib
import math
import re
from collections import Counter
from itertools import permutations

import pytest

from streamlens.llm import filter_audit, lexical_search, line_dedup
from tests.llm.rows import ODD_TEXTS, documents, sentence

BLANK = " \t\n\v\f\r"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def without_shared_lines(texts, min_docs, min_chars=1):
    split = [(t or "").split("\n") for t in texts]
    keys = [[ascii_lower(x.strip(BLANK)) for x in lines] for lines in split]
    times = Counter(k for found in keys for k in set(found))
    gone = {k for k, n in times.items() if n >= min_docs and len(k) >= min_chars}
    return [("\n".join(x for x, k in zip(a, b) if k not in gone), len(a), sum(k in gone for k in b))
            for a, b in zip(split, keys)]


@pytest.mark.parametrize("min_docs, min_chars", [(10, 1), (2, 1), (3, 8)])
def test_shared_lines_go(spark, min_docs, min_chars):
    menu = ["Home | About", "  home | ABOUT\t", "É menu", "\v\fHome | About\r"]
    texts = [*ODD_TEXTS, "\n", "\n\n", "x\n", "\nx", "ab\nAB \nab", "é menu",
             *(f"{menu[i % 4]}\n{sentence(i, 5)}\n\n{menu[i % 3]}\n" for i in range(24)), "\n".join(["Home | About"] * 500)]
    ids = [i if i % 7 else None for i in range(len(texts) - 1)] + [1]
    found = line_dedup.drop_shared_lines(documents(spark, texts, doc_id=ids), min_docs, min_chars)
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(
        ((i, *row) for i, row in zip(ids, without_shared_lines(texts, min_docs, min_chars))), key=key)


def test_shared_lines_of_repeated_rows_and_none(spark):
    rows = line_dedup.drop_shared_lines(documents(spark, ["a\nb"] * 3 + ["c\nb"], doc_id=[1, 1, None, 1]), 4).collect()
    assert sorted((str(r.doc_id), r.text, r.n_dropped) for r in rows) == [
        ("1", "a", 1), ("1", "a", 1), ("1", "c", 1), ("None", "a", 1)]
    assert line_dedup.drop_shared_lines(documents(spark, [])).count() == 0


def test_line_digests_of_a_folder(spark, tmp_path):
    documents(spark, ["a\nb", None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r.kept_sha256 for r in line_dedup.documents_without_shared_lines(spark, str(tmp_path)).collect()}
    assert rows == {0: hashlib.sha256(b"a\nb").hexdigest(), 1: hashlib.sha256(b"").hexdigest()}


def expected_audit(rows, labels):
    """Run every order of the filters over the documents, one by one."""
    seen, judged = {}, []
    for i, text, _ in rows:
        if i is not None:
            seen[text or ""] = min(i, seen.get(text or "", i))
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {name for name, bad in zip("ABCDE", [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text),
            i is not None and seen[text] < i]) if bad}
        judged.append((part or "", fails, *labels.get(i, (0, 0))))
    found = {}
    for part in {p for p, *_ in judged}:
        mine = [x[1:] for x in judged if x[0] == part]
        removed = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                here = [x for x in left if name in x[0]]
                earlier = [x for x in mine if name in x[0] and x[0] & set(order[:step - 1])]
                left = [x for x in left if name not in x[0]]
                removed[name] += len(here)
                found[part, order, step] = [len(left), len(here), len(earlier), sum(x[0] == {name} for x in mine),
                                            sum(x[1] == 1 for x in here), sum(x[2] == 1 for x in here)]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(removed[order[step - 1]])
    return found


def test_filter_orders_equal_running_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filter_audit, "HELD_PARTS", 2)
    plain = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(12)]
    texts = [*ODD_TEXTS, *plain, plain[0], plain[0], plain[1] + " #", plain[2].upper(), "a b " * 40, "A $ " * 40, None]
    ids = [*range(len(texts) - 2), None, 3]
    sources = [["a", "b", None, "", "c"][i % 5] for i in range(len(texts))]
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 30, 2)}
    folder = str(tmp_path)
    documents(spark, texts, doc_id=ids, source=sources).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(2, None, None), (2, 0, 0)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = {tuple(r[:3]): list(r[3:]) for r in filter_audit.audited_documents(spark, folder).collect()}
    assert found == expected_audit(list(zip(ids, texts, sources)), labels)


def test_filter_audit_without_rows(spark):
    judged = spark.createDataFrame([], "part string, fails int, good boolean, toxic boolean")
    assert filter_audit.audit_filters(judged).count() == 0
    assert filter_audit.failures(documents(spark, [])).count() == 0


def best_documents(ids, texts, items, k):
    terms = [Counter(TERM.findall(ascii_lower(t or ""))) for t in texts]
    n_docs, total = sum(map(bool, terms)), sum(sum(t.values()) for t in terms)
    having = Counter(x for t in terms for x in t)
    found = []
    for item, text in items:
        scores = []
        for i, tf in zip(ids, terms):
            m = 25 + 75 * sum(tf.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[x] + 1)))
                        * (10**9 * tf[x] // (1000 * tf[x] + 8 * m)) for x in TERM.findall(ascii_lower(text or "")))
            if score and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("leaf, deepest, item_chars", [(64, 64, 1 << 20), (2, 64, 300), (1, 2, 1 << 20)])
def test_ranked_search_equals_scoring_all(spark, monkeypatch, leaf, deepest, item_chars):
    for name, value in (("LEAF", leaf), ("DEEPEST", deepest), ("ITEM_CHARS", item_chars)):
        monkeypatch.setattr(lexical_search, name, value)
    base = sentence(9, 40)
    texts = [*ODD_TEXTS, *(sentence(i, 5 + i % 40) for i in range(150)), *[base] * 30,
             *(" ".join(base.split()[:i]) for i in range(40)), *(sentence(i, 20, "ru") for i in range(20))]
    ids = [1000 - i if i % 50 else None for i in range(len(texts))]
    ids[-1] = ids[-2]
    items = [(0, base), (1, sentence(4, 12)), (2, None), (3, "!!"), (4, "the THE night, the end"), (5, "absent-word"),
             (6, sentence(3, 9, "ru")), (1, "one"), (7, "x" * 5000)]
    wanted = best_documents(ids, texts, items, 10)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.rank_documents(documents(spark, texts, doc_id=ids), table)
    assert sorted(tuple(r) for r in found.collect()) == wanted


def test_ranked_search_without_rows(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.rank_documents(documents(spark, ["one"]), none).count() == 0
    assert lexical_search.rank_documents(documents(spark, []), one).count() == 0
