"""Dense description vectors: a few numbers per listing that bring related descriptions close together.

The TF-IDF table of the training listings (listings x words) is reduced to the orthogonal
directions that keep most of its squared length, a truncated singular value decomposition. It is found by
subspace iteration in joins and sums: random directions are multiplied by the table and its
transpose and made orthogonal again, a few times over, which turns them towards the strongest ones. Directions
are a table with one row per word, never held by one machine; the driver sees only matrices
of ``DIRECTIONS + SPARE`` squared numbers.

Weights and directions depend on training listings alone. They are saved, so new
descriptions can be turned into vectors later.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.plans.text_features import TERM_PATTERN, latest_descriptions
from rentscope.session import new_folder
from rentscope.sources.tables import read_table

DIRECTIONS = 32
# More directions than wanted are carried along, as the last ones settle slowly.
SPARE = 16
STEPS = 6
_COLUMNS = [f"d{i}" for i in range(DIRECTIONS + SPARE)]
_DOUBLES = ", ".join(f"{c} double" for c in _COLUMNS)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each lower-cased word occurs in each document (listing_id, doc)."""
    words = F.explode(F.regexp_extract_all("doc", F.lit(TERM_PATTERN), F.lit(0)))
    return docs.select("listing_id", words.alias("raw")).groupBy("listing_id", F.lower("raw").alias("token")).agg(
        F.count("*").alias("tf"))


def word_weights(train_docs: DataFrame) -> DataFrame:
    """(token, idf) from training documents; words that all of them hold weigh nothing and are left out."""
    n = train_docs.agg(F.count("*")).scalar()
    idf = F.log((n + 1) / (F.count("*") + 1))
    return word_counts(train_docs).groupBy("token").agg(idf.alias("idf")).where("idf > 0")


def unit_weights(docs: DataFrame, idf: DataFrame) -> DataFrame:
    """(listing_id, token, weight) of the known words, each document scaled to length 1."""
    raw = word_counts(docs).join(idf, "token").select("listing_id", "token", (F.col("tf") * F.col("idf")).alias("raw"))
    lengths = raw.groupBy("listing_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length"))
    return raw.join(lengths, "listing_id").select("listing_id", "token", (F.col("raw") / F.col("length")).alias("weight"))


def _multiplied(weights: DataFrame, table: DataFrame, along: str, into: str) -> DataFrame:
    """The weights as a matrix times ``table``: joined on ``along``, added up per ``into``."""
    return weights.join(table, along).groupBy(into).agg(*[F.sum(F.col("weight") * F.col(c)).alias(c) for c in _COLUMNS])


def _products(table: DataFrame) -> np.ndarray:
    """Scalar products of all pairs of columns."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(_COLUMNS), len(_COLUMNS)))
        for batch in batches:
            values = batch.to_numpy()
            total += values.T @ values
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = table.select(*_COLUMNS).mapInPandas(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = np.zeros(len(_COLUMNS) ** 2)
    for cell, value in cells.collect():  # 48 x 48 numbers
        found[cell] = value
    return found.reshape(len(_COLUMNS), -1)


def _turned(table: DataFrame, key: str, matrix: np.ndarray) -> DataFrame:
    """The columns of ``table`` times a small matrix."""
    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turned = pd.DataFrame(batch[_COLUMNS].to_numpy() @ matrix, columns=_COLUMNS)
            turned.insert(0, key, batch[key].to_numpy())
            yield turned

    return table.select(key, *_COLUMNS).mapInPandas(turn, f"{key} {dict(table.dtypes)[key]}, {_DOUBLES}")


def _orthogonal(products: np.ndarray) -> np.ndarray:
    """The matrix that makes columns with these scalar products orthogonal and of length 1, the strongest first.
    Directions that the table doesn't have become zeros."""
    strength, sides = np.linalg.eigh(products)
    strength, sides = strength[::-1], sides[:, ::-1]
    real = strength > max(strength[0], 0) * 1e-10
    return sides * np.where(real, 1 / np.sqrt(np.where(real, strength, 1)), 0)


def fit_directions(weights: DataFrame, steps: int = STEPS) -> DataFrame:
    """(token, d0, d1, ...): orthogonal directions that keep most of the documents' squared length, the best first."""
    signs = [F.when(F.xxhash64(F.lit(c), "token") % 2 == 0, 1.0).otherwise(-1.0).alias(c) for c in _COLUMNS]
    basis = weights.select("token").distinct().select("token", *signs)
    for _ in range(steps):
        basis = _multiplied(weights, _multiplied(weights, basis, "token", "listing_id"), "listing_id", "token").checkpoint()
        basis = _turned(basis, "token", _orthogonal(_products(basis)))
    kept = _products(_multiplied(weights, basis, "token", "listing_id"))
    return _turned(basis, "token", np.linalg.eigh(kept)[1][:, ::-1])


def topic_vectors(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Vectors of documents (listing_id, doc) along saved directions: unit length, and the squared length kept.

    ``model`` has the columns token, idf, d0, d1, ... Documents without a known word have no row.
    """
    places = _multiplied(unit_weights(docs, model.select("token", "idf")), model.drop("idf"), "token", "listing_id")
    first = F.array(*_COLUMNS[:DIRECTIONS])
    kept = F.aggregate(first, F.lit(0.0), lambda total, x: total + x * x)
    length = F.when(F.col("kept") > 0, F.sqrt("kept")).otherwise(1.0)
    return places.select("listing_id", first.alias("along"), F.least(kept, F.lit(1.0)).alias("kept")).withColumn("length", length) \
        .select("listing_id", F.transform("along", lambda x: x / F.col("length")).cast("array<float>").alias("vector"), "kept")


def description_topic_vectors(snapshots: DataFrame, scores: DataFrame, model_path: str) -> DataFrame:
    """Fit word weights and directions on training listings, save them at ``model_path``, and apply them to all listings."""
    spark = snapshots.sparkSession
    docs = latest_descriptions(snapshots).checkpoint()
    train = docs.join(scores.where(F.col("split") == "train").select("listing_id").distinct(), "listing_id", "left_semi")
    idf = word_weights(train).checkpoint()
    directions = fit_directions(unit_weights(train, idf).checkpoint())
    idf.join(directions, "token").write.mode("overwrite").parquet(os.path.join(model_path, "words"))
    return topic_vectors(docs, spark.read.parquet(os.path.join(model_path, "words")))


def run_description_topic_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_folder(spark, "topics")  # also sets the checkpoint folder
    return description_topic_vectors(read_table(spark, data_dir, "listing_snapshots"),
                                     read_table(spark, data_dir, "listing_scores"), path)
