"""Field catalogue of the archive, and merchants learned from descriptions."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from streamlens.operators.routing import read_branches, set_apart, write_branches
from streamlens.plans import merchants
from streamlens.plans.merchant_model import merchant_prediction, predict_merchants


def test_predicted_merchants_are_those_of_the_matcher(spark, sf001):
    tx = merchants.distinct_transactions(merchants.read_transactions(spark, sf001))
    found = merchant_prediction(spark, sf001).join(tx, "unique_transaction_id").cache()
    unmatched = merchants.merchant_assignment(spark, sf001).where("status = 'unmatched'").join(
        tx.where("description_unmasked is not null"), "unique_transaction_id")
    assert found.count() == unmatched.count() > 100
    learned = merchants.merchant_assignment(spark, sf001).where("merchant is not null").select("merchant").distinct()
    name = F.trim("merchant_name_v2").alias("name")
    known = found.select("merchant", name).join(learned.withColumnRenamed("merchant", "name"), "name")
    right = known.where("merchant = name").count()
    assert right >= 0.9 * known.count(), (right, known.count())
    assert found.where("confidence is null or confidence < 0 or confidence > 1").count() == 0


def test_merchants_of_few_descriptions(spark):
    known = spark.createDataFrame([("ACME TOOLS", "POS ACME TOOLS 12"), ("RIVER CAFE", "RIVER CAFE")],
                                  "merchant string, description_unmasked string")
    unknown = spark.createDataFrame([("1", "pos*acme tools/7"), ("2", "RIVERCAFÉ"), ("3", "RIVERCAFÉ"), ("4", ""), ("5", "12")],
                                    "unique_transaction_id string, description_unmasked string")
    found = {r.unique_transaction_id: r for r in predict_merchants(known, unknown).collect()}
    assert [found[i].merchant for i in "123"] == ["ACME TOOLS", "RIVER CAFE", "RIVER CAFE"]
    assert found["2"].confidence == found["3"].confidence
    assert {found[i].merchant for i in "45"} <= {"ACME TOOLS", "RIVER CAFE"}
    assert predict_merchants(known.where("false"), unknown).count() == 0
    assert predict_merchants(known.limit(1), unknown).count() == 5


def test_each_branch_has_an_output_of_its_own(spark, tmp_path):
    rows = [(1, "A/B"), (2, ""), (3, "a=b c"), (4, "x" * 300), (5, "A/B"), (6, "07"), (7, None)]
    write_branches(spark.createDataFrame(rows, "id int, branch string"), "branch", str(tmp_path / "out"))
    assert sorted(map(tuple, read_branches(spark, str(tmp_path / "out")).collect())) == rows
    assert len(glob.glob(str(tmp_path / "out" / "folder=*"))) == 5


def test_rejected_rows_are_set_apart(spark, tmp_path):
    rows = [(1, None), (2, "bad"), (3, None)]
    path = str(tmp_path / "out")
    assert sorted(map(tuple, set_apart(spark.createDataFrame(rows, "id int, reason string"), path).collect())) == rows
    assert [r.id for r in spark.read.parquet(f"{path}/folder=quarantine").collect()] == [2]


def test_a_large_branch_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("streamlens.operators.routing.ROWS_PER_TASK", 10)
    rows = spark.range(0, 100, 1, 2).select("id", F.lit("A").alias("branch"))
    write_branches(rows, "branch", str(tmp_path / "out"))
    assert len(glob.glob(str(tmp_path / "out" / "folder=A" / "*.parquet"))) > 5
    assert sorted(r.id for r in read_branches(spark, str(tmp_path / "out")).collect()) == list(range(100))


def test_descriptions_are_taken_apart_once_to_learn(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def description(name):
        read.add(1)
        return f"POS {name}"

    known = spark.createDataFrame([("ACME",), ("RIVER",), ("HILL",)], "merchant string").withColumn(
        "description_unmasked", description("merchant"))
    unknown = spark.createDataFrame([("1", "RIVER 7")], "unique_transaction_id string, description_unmasked string")
    assert [r.merchant for r in predict_merchants(known, unknown).collect()] == ["RIVER"]
    assert read.value == 3
