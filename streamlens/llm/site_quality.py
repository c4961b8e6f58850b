"""Document quality from a text's own evidence and from its neighbours on a site.

A classifier gives each document a chance of being good. Hosts, and the paths on
them, are then judged by all their documents: a posterior that starts from the
level above and moves away from it as documents add up. Few documents hardly
move it. What the path says about documents in general shifts each document's
own chance.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.line_quality import FEATURES, describe
from streamlens.llm.texts import map_texts
from streamlens.session import checkpointed
from streamlens.tables import read_table


def text_features(texts: pa.Array) -> np.ndarray:
    """For each text, the mean of its lines' features, weighted by words, and
    the highest of each; zeros without a word."""
    found = describe(texts)
    total = np.zeros((len(texts), FEATURES))
    np.add.at(total, found.text, found.features * found.words[:, None])
    most = np.zeros((len(texts), FEATURES))
    np.maximum.at(most, found.text, found.features)
    return np.hstack([total / np.maximum(1, found.counts["n_words"])[:, None], np.minimum(most, 5)])


def fit_logistic(features: np.ndarray, good: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression with a weak penalty, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (good - chance) - weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def train_classifier(docs: DataFrame, labels: DataFrame, sample: int = 5_000) -> np.ndarray:
    """Weights of :func:`text_features`, learned from ``labels`` (doc_id,
    quality 0 or 1).

    Of more than ``sample`` labelled documents about that many are used, picked
    by their ids. Without labels all weights are 0, and every chance a half.
    """
    labels = (labels.where("quality is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    share = min(1.0, sample / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64(F.lit("sites"), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def kernel():
        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            features = text_features(part.column("text"))
            rows = pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), features.shape[1])
            return pa.RecordBatch.from_arrays(
                [part.column("quality").cast(pa.int64()), rows.cast(pa.list_(pa.float64()))], ["quality", "features"])
        return work

    known = map_texts(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "text", kernel,
                      "quality long, features array<double>", {"text": "text", "quality": "quality"}).toPandas()
    if not len(known):
        return np.zeros(2 * FEATURES)
    return fit_logistic(np.stack(known["features"]), (known["quality"] > 0).to_numpy(float))


def score_texts(docs: DataFrame, weights: np.ndarray, levels: list[str], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The classifier's chance that each document is good: ``(id, level_0, ...,
    evidence)``. A text without a word has 0.001, the least that any gets."""
    names = [f"level_{i}" for i in range(len(levels))]

    def kernel():
        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            features = text_features(part.column("text"))
            chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
            chance = np.where(features.any(axis=1), np.clip(chance, 0.001, 0.999), 0.001)
            return pa.RecordBatch.from_arrays([part.column("id"), *(part.column(n) for n in names), pa.array(chance)],
                                              ["id", *names, "evidence"])
        return work

    kinds = [docs.schema[c].dataType.simpleString() for c in (id_col, *levels)]
    return map_texts(docs, "text", kernel, ", ".join(f"{n} {k}" for n, k in zip(["id", *names], kinds))
                     + ", evidence double", {"id": id_col, "text": text_col, **dict(zip(names, levels))})


def log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def site_strength(sites: DataFrame, overall: float) -> float:
    """How many documents the level above counts for, from how much sites differ.

    The spread of site means beyond what chance gives makes the prior weak; it
    lies between 1 and 1000 documents."""
    spread, noise = sites.where("n > 1").agg(
        F.sum(F.col("n") * (F.col("total") / F.col("n") - overall) ** 2) / F.sum("n"),
        F.sum((F.col("squares") - F.col("total") ** 2 / F.col("n")) / (F.col("n") - 1)) / F.sum("n")).first()
    if spread is None:
        return 1000.0
    real = max(spread - max(noise, 0.0), 1e-9)
    return float(min(1000.0, max(1.0, overall * (1 - overall) / real - 1)))


def site_posteriors(scored: DataFrame, depth: int) -> DataFrame:
    """Add each document's quality, given its text and its site:
    ``level_<i>_quality`` for each level and ``quality``.

    A document doesn't count towards the sites it is judged by. Sites are
    aggregated where their documents lie, so a large one is a single row for
    each task, and only those rows are joined back. Null is a site like others.
    """
    overall = scored.agg(F.avg("evidence")).first()[0]
    if overall is None:
        return scored.withColumns({**{f"level_{i}_quality": F.lit(0.0) for i in range(depth)}, "quality": F.lit(0.0)})
    above = F.lit(overall)
    for i in range(depth):
        keys = [f"level_{j}" for j in range(i + 1)]
        sites = scored.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(
            F.count("*").alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares"))
        strength = site_strength(sites, overall)
        here = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
        others = (F.col("total") - F.col("evidence") + strength * above) / (F.col("n") - 1 + strength)
        bounded = F.least(F.lit(0.999), F.greatest(F.lit(0.001), others))
        scored = (scored.join(sites, here).withColumn(f"level_{i}_quality", bounded)
                  .drop("n", "total", "squares", *(f"_{k}" for k in keys)))
        above = F.col(f"level_{i}_quality")
    odds = log_odds(F.col("evidence")) + log_odds(above) - log_odds(F.lit(min(0.999, max(0.001, overall))))
    return scored.withColumn("quality", 1 / (1 + F.exp(-odds)))


def judge_documents(docs: DataFrame, labels: DataFrame, levels: list[str], least: float = 0.5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every document, by its text and its site: ``(doc_id, evidence,
    level_0_quality, ..., quality, kept)``.

    ``levels`` names the columns from host to path. A null or empty text is not
    kept. Repeated rows are judged alike; other columns are ignored.
    """
    scored = score_texts(docs, train_classifier(docs, labels), levels, id_col, text_col).transform(checkpointed)
    judged = site_posteriors(scored, len(levels)).withColumn("kept", F.col("quality") >= least)
    return judged.drop(*(f"level_{i}" for i in range(len(levels)))).withColumnRenamed("id", id_col)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the table ``documents``: sources are hosts, and the languages
    of a source its paths."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return judge_documents(docs, labels, ["source", "lang"])
