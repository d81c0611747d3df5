"""Readers for the published raw files: listing snapshots and reviews.

The files are CSV with quoted multi-line text (or Parquet copies). Every
field is read as text and the columns the jobs use are then typed with
``try_cast`` to the declared schema, so a malformed value becomes null
instead of failing the job, and no schema inference pass is made.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.sources.tables import GUEST_REVIEWS, LISTING_SNAPSHOTS


def _files(spark: SparkSession, path: str) -> list[str]:
    """The CSV files that ``path`` (a file, a folder or a pattern) stands for, in order of their names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status for match in system.globStatus(hadoop_path) or []
             for status in (system.listStatus(match.getPath()) if match.isDirectory() else [match])]
    return sorted(str(status.getPath()) for status in found
                  if status.isFile() and not status.getPath().getName().startswith(("_", ".")))


def _read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """All files of a table, with columns matched by name.

    Monthly CSV files differ in the number and order of their columns. Spark takes the
    header of one file for all, so each is read with its own.
    """
    if path.endswith(".parquet"):
        return spark.read.option("mergeSchema", "true").parquet(path)
    reader = (spark.read.option("header", "true").option("multiLine", "true").option("quote", '"')
              .option("escape", '"').option("inferSchema", "false"))
    files = _files(spark, path)
    if len(files) < 2:
        return reader.csv(path)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(reader.csv, files))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, typed with ``try_cast``; absent columns are null."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name) if df.schema[f.name].dataType != f.dataType
                        else F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Listing snapshot rows from CSV or Parquet, conformed to the snapshot schema."""
    df = _read_text_table(spark, path)
    if "id" not in df.columns and "listing_id" in df.columns:
        df = df.withColumnRenamed("listing_id", "id")
    return conform(df, LISTING_SNAPSHOTS)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Review rows from CSV or Parquet, conformed to the review schema."""
    return conform(_read_text_table(spark, path), GUEST_REVIEWS)
