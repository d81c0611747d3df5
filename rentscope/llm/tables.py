"""Reading corpus tables and cutting lineage, shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.session import checkpoint_dir

# The ASCII white space that separates words: space, tab, line feeds, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str | Column = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(column if isinstance(column, Column) else F.col(column), F.lit(""))


def with_own_ids(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with numbers of their own, from the largest long down, where the long column ``key`` is null or
    holds an id that other rows have too.

    Such rows are written once, so that their numbers are the same each time they are read.
    """
    shared = settled(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key))
    some_shared, nameless = not shared.isEmpty(), rows.where(F.col(key).isNull())
    never_null = F.coalesce(key, F.lit(0))  # known to the planner, so that joins share one shuffle of the rows
    if not some_shared and nameless.isEmpty():
        return rows.withColumn(key, never_null)
    named = rows.where(F.col(key).isNotNull())
    if some_shared:
        nameless = nameless.unionByName(named.join(shared, key, "left_semi"))
        named = named.join(shared, key, "left_anti")
    numbered = settled(nameless.withColumn(key, F.lit((1 << 63) - 1) - F.monotonically_increasing_id()))
    return named.unionByName(numbered).withColumn(key, never_null)


def settled(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the cluster's checkpoint folder and read from there.

    Later steps then neither recompute them nor depend on the executors that
    made them. Meant for narrow rows (keys, sizes, hashes).
    """
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
