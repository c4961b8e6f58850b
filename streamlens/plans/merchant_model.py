"""Likely merchants of card transactions that no keyword reaches.

A naive Bayes model learns from the descriptions of transactions that keywords
assign. It sees words, pairs of words and three-letter sequences, so a name is
also recognised in another case, with accents or joined to something else. Each
merchant is weighed against all others together (the complement form), as most
merchants have few transactions and some have very many.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.plans.merchants import distinct_transactions, merchant_assignment, read_transactions
from streamlens.session import checkpointed

#: Columns into which the parts of descriptions are hashed. The model has this
#: many numbers for each merchant of the rule file.
FEATURES = 1 << 14


def name_parts(text: Column) -> Column:
    """Distinct words of a description, pairs of neighbouring words, and
    three-letter sequences with the words' edges."""
    letters = F.trim(F.regexp_replace(F.lower(text), "[^a-z]+", " "))
    words = F.split(letters, " ")
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    padded = F.concat(F.lit(" "), letters, F.lit(" "))
    triples = F.regexp_extract_all(padded, F.lit("(?=(.{3}|^  $))"), F.lit(1))  # at every position; "  " without letters
    return F.array_distinct(F.concat(words, pairs, triples))


def predict_merchants(known: DataFrame, unknown: DataFrame) -> DataFrame:
    """``(unique_transaction_id, merchant, confidence)`` for the transactions of
    ``unknown``, learned from ``known``; both have ``description_unmasked``, and
    ``known`` has ``merchant``. Equal descriptions get equal merchants. Without
    anything to learn from, nothing is predicted."""
    parts = name_parts(F.col("description_unmasked"))
    known = known.select("merchant", parts.alias("parts"))
    unknown = unknown.select("unique_transaction_id", parts.alias("parts"))
    if known.isEmpty():
        return unknown.where("false").select("unique_transaction_id", F.lit("").alias("merchant"),
                                             F.lit(0.0).alias("confidence"))
    names = StringIndexer(inputCol="merchant", outputCol="label", stringOrderType="alphabetAsc").fit(known)
    hashed = HashingTF(inputCol="parts", outputCol="present", numFeatures=FEATURES, binary=True)
    # Learning reads the descriptions more than once; their parts are found once.
    examples = hashed.transform(names.transform(known)).select("label", "present").persist()
    try:
        model = Pipeline(stages=[
            IDF(inputCol="present", outputCol="features"),
            NaiveBayes(modelType="complement", smoothing=0.1),
            IndexToString(inputCol="prediction", outputCol="merchant", labels=names.labels),
        ]).fit(examples)
    finally:
        examples.unpersist()
    return model.transform(hashed.transform(unknown)).select("unique_transaction_id", "merchant",
                                                             F.array_max(vector_to_array("probability")).alias("confidence"))


def merchant_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """The likely merchant of every described transaction without a keyword."""
    described = distinct_transactions(read_transactions(spark, folder)).where("description_unmasked is not null")
    judged = (merchant_assignment(spark, folder)
              .join(described.select("unique_transaction_id", "description_unmasked"), "unique_transaction_id")
              .transform(checkpointed))
    return predict_merchants(judged.where("status = 'assigned'"), judged.where("status = 'unmatched'"))
