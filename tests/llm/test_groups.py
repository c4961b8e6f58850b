"""Operators that set documents, vectors or pages against each other."""

import base64
import hashlib
import re

import numpy as np
import pytest

from streamlens.llm import hamming_search, mixing, near_duplicates, warc
from streamlens.llm.components import connected_components
from streamlens.session import scratch_path
from tests.llm.rows import ODD_TEXTS, documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def gram_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def expected_groups(texts):
    sets, root = [gram_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def edited(text, seed, every):
    words = text.split()
    for i in range(seed % every, len(words), every):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def test_near_duplicates_equal_all_pairs(spark):
    base, passage = sentence(1, 200), sentence(2, 60)
    texts = [*ODD_TEXTS, *(edited(base, i, 60) for i in range(30)), *(edited(base, 100 + i, 45) for i in range(20)),
             *(edited(base, i, 60).upper() for i in range(5)), *(passage + " " + sentence(50 + i, 40) for i in range(20)),
             *(edited(base, 7, 60) + " " + passage[:50 + 20 * i] for i in range(12)),
             "one two three four", "One two three four", "a b c d e", "a b c d e f"]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    root = expected_groups(texts)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {
        i: (len(gram_set(t)), root[i]) for i, t in enumerate(texts)}
    kept = near_duplicates.keep_distinct(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and len(kept.columns) == 11


def test_near_duplicates_without_ids_or_rows(spark):
    texts = [sentence(3, 20)] * 4
    docs = documents(spark, texts, doc_id=[None, None, 5, 5])
    assert [r.component_id for r in near_duplicates.near_duplicates(docs).collect()].count(5) == 2
    assert [r.doc_id for r in near_duplicates.keep_distinct(docs).collect()] == [5]
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_mix_comes_near_targets(spark):
    texts = [sentence(i, 5 + i % 90) for i in range(600)] + [None, ""]
    sources = ["a" if i % 2 else "b" if i % 3 else "c" if i % 9 else None for i in range(602)]
    docs = documents(spark, texts, source=sources)
    sized, plan = mixing.mix_sources(docs)
    plan = {r.source: r for r in plan.collect()}
    total = sum(len(WORD.findall(t or "")) for t in texts)
    assert sum(r.target for r in plan.values()) == pytest.approx(total)
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in plan.values())
    assert plan["a"].target * 2 == pytest.approx(plan["b"].target)  # neither is at its limit
    taken = mixing.take_mix(docs)
    assert taken.schema == docs.schema
    words = {}
    for r in taken.collect():
        words[r.source] = words.get(r.source, 0) + len(WORD.findall(r.text or ""))
    assert all(abs(words[s] - plan[s].target) <= max(0.01 * plan[s].target, 5) for s in plan)
    assert sorted(map(str, taken.collect())) == sorted(map(str, mixing.take_mix(docs).collect()))
    assert mixing.take_mix(documents(spark, [])).count() == 0


def test_long_documents_do_not_keep_a_source_short(spark):
    sizes = [n for i in range(8) for n in (1, 100 - i)] + [1] * 100  # each long one ends a pass
    rows = [("a", n, float(i)) for i, n in enumerate(sizes, 1)] + [("b", 1000, 1.0)]
    weights = [("a", sum(sizes), 100), ("b", 1000, sum(sizes) + 900)]
    sized = spark.createDataFrame(rows, "source string, size long, wait double")
    plan = mixing.source_plan(sized, spark.createDataFrame(weights, "source string, source_size long, weight long"))
    taken = sized.join(plan, "source").where("source = 'a'").select("size", mixing.times_taken("size", "wait").alias("n"))
    assert 99 <= sum(r.size * r.n for r in taken.collect()) <= 100


def test_better_documents_are_drawn_first(spark):
    texts = [sentence(i, 20) if i % 2 else " ".join(w + "###" for w in sentence(i, 20).split()) for i in range(800)]
    sized, _ = mixing.mix_sources(documents(spark, texts, source=["a"] * 800))
    first = sized.orderBy("wait").limit(200).collect()
    assert sum(r.id % 2 for r in first) > 120


@pytest.mark.parametrize("width", [40, 64, 130])
def test_nearest_codes_equal_brute_force(spark, width):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(300, width))
    vectors[50:120] = vectors[50]  # many at the same distance
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, []), (None, [1.0] * width)]
    codes = spark.createDataFrame(rows, "id long, vector array<double>").select(
        "id", hamming_search.sign_code("vector").alias("code"))
    found = hamming_search.nearest_codes(codes, codes.where("id % 25 = 0"), k=7).collect()
    for query in range(0, 300, 25):
        distance = ((vectors > 0) != (vectors[query] > 0)).sum(axis=1)
        nearest = [i for i in np.lexsort([np.arange(300), distance]) if i != query][:7]
        own = sorted((r.rank, r.id, r.distance) for r in found if r.query_id == query)
        assert own == [(n + 1, i, distance[i]) for n, i in enumerate(nearest)]
    assert hamming_search.nearest_codes(codes.where("id < 0"), codes).count() == 0


def test_archives_hold_every_page(spark):
    pages = [(1, "http://a.example/ü?x=1", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b.example/", None),
             (4, "http://c.example/\r\nX: y", ""), (5, "u", "line\r\n\r\nWARC/1.1\r\n\r\n" * 50), (6, "u", "日本" * 9000),
             (None, "u", "<p>same</p>"), (9, "u", "<p>same</p>")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, archive string")
    root = scratch_path(spark, "archives")
    records = warc.write_archives(table, f"{root}/raw")
    done = warc.normalise_archives(records, warc.find_revisits(records), f"{root}/raw", f"{root}/new")
    found = {r.page: r for r in warc.read_archives(done, f"{root}/new").collect()}
    for page, _, html in pages:
        r, payload = found[None if page is None else str(page)], (html or "").encode()
        refers = {1: "9", 2: "9", 3: "4"}.get(page)
        assert (r.payload_bytes, r.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == ("revisit" if refers else "response", refers)
        assert r.payload == (None if refers else payload)
    assert len(found) == len(pages)
    none = warc.write_archives(table.where("page_id < 0"), f"{root}/none")
    assert warc.normalise_archives(none, warc.find_revisits(none), f"{root}/none", f"{root}/none2").count() == 0


def test_rows_are_copies_by_their_own_text(spark):
    """Rows that share an id, or have none, are judged one by one."""
    a, b, c = (sentence(i, 30) for i in (1, 2, 3))
    rows = [(1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (3, ""), (3, ""), (None, None)]
    docs = documents(spark, [t for _, t in rows], doc_id=[i for i, _ in rows])
    kept = near_duplicates.keep_distinct(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in kept.collect()) == sorted(
        [("1", a), ("2", b), ("None", c), ("3", ""), ("3", ""), ("None", "None")])


def test_archives_tell_payloads_of_one_id_apart(spark):
    table = spark.createDataFrame([(5, "u", "same"), (5, "u", "other"), (9, "u", "same")], "page_id long, url string, html string")
    root = scratch_path(spark, "one-id")
    records = warc.write_archives(table, f"{root}/raw")
    done = warc.normalise_archives(records, warc.find_revisits(records), f"{root}/raw", f"{root}/new")
    found = sorted((r.page, r.record_type, str(r.payload and bytes(r.payload))) for r in warc.read_archives(done, f"{root}/new").collect())
    assert found == [("5", "response", "b'other'"), ("5", "revisit", "None"), ("9", "response", "b'same'")]


def test_ids_with_several_codes_keep_all_neighbours(spark):
    rows = [(1, [0]), (1, [1]), (2, [3]), (3, [7]), (4, [15]), (5, [0, 0])]
    codes = spark.createDataFrame(rows, "id long, code array<long>")
    found = hamming_search.nearest_codes(codes, codes.where("id in (1, 5)"), k=2).collect()
    assert sorted((r.query_id, r.rank, r.id, r.distance) for r in found) == [
        (1, 1, 2, 1), (1, 1, 2, 2), (1, 2, 3, 2), (1, 2, 3, 3)]
