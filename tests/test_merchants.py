import pytest

from streamlens.plans import merchants, merchants_sql
from tests.oracle import assert_same

JOBS = ["masked_descriptions", "merchant_description_counts", "merchant_keywords",
        "merchant_keyword_rules", "merchant_tagging", "merchant_substring_matches",
        "description_tokens", "sql_transactions_view", "txn_rule_inner", "txn_rule_left",
        "rule_txn_right", "merchant_coverage_full", "merchant_cogroup", "pipe_csv_roundtrip"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(merchants, name)(spark, sf001),
                getattr(merchants_sql, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("name", ["merchant_tagging", "merchant_substring_matches",
                                  "merchant_cogroup", "masked_descriptions"])
def test_odd_rows(spark, odd, name):
    assert_same(getattr(merchants, name)(spark, odd),
                getattr(merchants_sql, f"{name.upper()}_SQL"), odd)


def test_mask_examples(spark):
    from pyspark.sql import functions as F
    from streamlens.functions.text import mask_description
    merchants.register_mask_function(spark)
    df = spark.createDataFrame([("POS xxxx1234 ACME-MART #55",), ("xx1xx XXXX a",), ("12.50",),
                                ("\tA\tB  ",)], "d string")
    got = df.select(mask_description(F.col("d")).alias("a"),
                    F.call_function("mask_description", F.col("d")).alias("b")).collect()
    assert [r.a for r in got] == ["POS ACME MART", "xx xx XXXX a", "", "A\tB"]
    assert [r.b for r in got] == [r.a for r in got]


def test_phrase_and_substring_joins(spark):
    from streamlens.operators.joins import phrase_matches, substring_matches
    texts = spark.createDataFrame([(1, "ACME MARTIN"), (2, "MY ACME  MART")], "id int, d string")
    kws = spark.createDataFrame([("ACME",), ("MART",), ("ACME MART",)], "k string")
    phrase = {(r.id, r.k) for r in phrase_matches(texts, kws, text_id="id", text="d",
                                                  phrase="k").collect()}
    assert phrase == {(1, "ACME"), (2, "ACME"), (2, "MART")}
    sub = {(r.id, r.k) for r in substring_matches(texts, kws, text_id="id", text="d",
                                                  needle="k").collect()}
    assert sub == {(1, "ACME"), (1, "MART"), (1, "ACME MART"), (2, "ACME"), (2, "MART")}


def test_side_file_map(spark, sf001):
    out = merchants.side_file_map(spark, sf001)
    rows = out.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/card_transactions.parquet").count()
    assert any(r.has_rule for r in rows)


def test_description_counts_from_pipe_export(spark, sf001, tmp_path):
    export, out = str(tmp_path / "export"), str(tmp_path / "counts")
    tx = spark.read.parquet(f"{sf001}/card_transactions.parquet")
    merchants.write_pipe_csv(tx, export)
    merchants.description_counts_from_export(spark, export, out)
    back = merchants.read_pipe_csv(spark, out, "merchant_name_v4 string, merchant_name_v2 string, "
                                               "description_unmasked string, masked string, count long")
    want = merchants.merchant_description_counts(spark, sf001)
    # Empty strings and NULLs are both written as empty fields in pipe files.
    def norm(df):
        return sorted((tuple(v if v != "" else None for v in r) for r in df.collect()), key=repr)
    assert norm(back) == norm(want)


def test_side_file_is_no_folder(spark, sf001, monkeypatch):
    context, added = spark.sparkContext, []
    add = context.addFile
    monkeypatch.setattr(context, "addFile", lambda path, recursive=False: (added.append((path, recursive)), add(path, recursive)))
    assert merchants.side_file_map(spark, sf001).where("has_rule").count() > 0
    assert [(path.endswith(".csv"), recursive) for path, recursive in added] == [(True, False)]
