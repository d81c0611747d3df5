"""Quality filter by importance resampling.

Two bag-of-n-gram models over hashed words and word pairs are compared: one of
documents labelled as good (the target) and one of the whole corpus (the raw
text). A document's log importance weight is the sum of the log ratios of its n-grams.
Adding Gumbel noise to the log weights and keeping the k largest draws k
documents without replacement in proportion to their weights.

``k`` follows from the labels: good documents that the target model has not seen are
scored, and as many documents of the corpus are kept as lie above all but
``GOOD_LOST`` of those. Counts of the raw model cover every document; only the
labelled rows are bounded, at ``MAX_LABELLED``.

Both models are tables of ``BUCKETS`` numbers whatever the corpus, and scoring
reads a document once, where it lies.

Results on odd input: a null, empty or blank text has log weight 0; a null id
gets noise like any other; repeated rows get equal weights and stay or go together;
without any labelled good document everything is kept; an empty table gives an
empty result; texts are read whole, however long; all columns of the input are returned by
``keep_good``, whatever their names.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.tables import read_corpus_table, settled, text_or_empty

BUCKETS = 1 << 16
MAX_LABELLED = 20_000
GOOD_LOST = 0.002
# Weight of the raw model in the target model, against one for the target's own n-grams.
SMOOTHING = 0.1


def gram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the words and word pairs of a text (letters A-Z lowered)."""
    words = text.encode().lower().split()
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B1) + one[1:]
    mixed = np.concatenate([one, two]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(np.int64)


def labelled_good(labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """At most ``MAX_LABELLED`` ids labelled good and not toxic; half of them are held out of the target model."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col(key).isNotNull())
    picked = good.select(key).distinct().orderBy(F.xxhash64(key), key).limit(MAX_LABELLED)
    return picked.withColumn("held_out", F.pmod(F.xxhash64(F.lit("fold"), key), F.lit(2)) == 1)


def log_ratios(documents: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log ratio of the target and raw probabilities of each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value, is_target in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = np.bincount(gram_buckets(value.as_py()), minlength=BUCKETS)
                raw += counts
                if is_target:
                    target += counts
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])],
                                         ["bucket", "raw", "target"])

    marked = documents.select(key, text).join(F.broadcast(good.where("not held_out")), key, "left") \
        .select(text_or_empty(text), F.col("held_out").isNotNull())
    counts = marked.mapInArrow(count, "bucket long, raw long, target long") \
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    ratios = np.zeros(BUCKETS)
    if counts["target"].sum():
        raw = counts["raw"] / counts["raw"].sum()
        target = (counts["target"] / counts["target"].sum() + SMOOTHING * raw) / (1 + SMOOTHING)
        ratios[counts["bucket"]] = np.log(target / raw)
    return ratios


def with_log_weight(documents: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """``documents`` with their log importance weight in ``_log_weight``."""
    at = documents.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(ratios[gram_buckets(value.as_py() or "")].sum()) for value in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights, pa.float64())],
                                             [*batch.schema.names, "_log_weight"])

    # columns travel under numbers, as their names may hold anything
    numbered = documents.toDF(*[f"c{i}" for i in range(len(documents.columns))])
    return numbered.mapInArrow(score, T.StructType([*numbered.schema.fields, T.StructField("_log_weight", T.DoubleType())])) \
        .toDF(*documents.columns, "_log_weight")


def gumbel_noise(key: str) -> Column:
    """Standard Gumbel noise that depends on the id alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), key), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def draw(weights: DataFrame, good: DataFrame, key: str = "doc_id") -> tuple[DataFrame, Column]:
    """Rank documents by noisy weight: the ranked table, and the smallest noisy weight that is kept.

    Ranks are counted within ranges of the noisy weight and added up over the ranges, one row each.
    """
    cut = weights.join(F.broadcast(good.where("held_out")), key) \
        .agg(F.percentile_approx("_log_weight", GOOD_LOST, 100_000)).scalar()
    k = weights.agg(F.count_if(F.col("_log_weight") >= F.coalesce(cut, F.lit(float("-inf"))))).first()[0]
    ranges = settled(weights.withColumn("noisy", F.col("_log_weight") + gumbel_noise(key))
                     .repartitionByRange(F.desc("noisy")).withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.count("*").alias("n")) \
        .select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.rank().over(Window.partitionBy("range").orderBy(F.desc("noisy")))
    ranked = ranges.join(F.broadcast(starts), "range").withColumn("place", F.col("before") + rank).drop("range", "before")
    return ranked, F.lit(ranked.where(F.col("place") <= k).agg(F.min("noisy")).first()[0])


def judge(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its log weight, its place by noisy weight, and whether it is kept."""
    good = settled(labelled_good(labels, key))
    ratios = log_ratios(documents, good, key, text)
    weights = settled(with_log_weight(documents.select(key, text), ratios, text).drop(text))
    ranked, least = draw(weights, good, key)
    return ranked.select(key, F.col("_log_weight").alias("log_weight"), "place", (F.col("noisy") >= least).alias("kept"))


def keep_good(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that the draw keeps, all columns unchanged. Texts are scored again rather than moved."""
    good = settled(labelled_good(labels, key))
    ratios = log_ratios(documents, good, key, text)
    weights = settled(with_log_weight(documents.select(key, text), ratios, text).drop(text))
    least = draw(weights, good, key)[1]
    return with_log_weight(documents, ratios, text) \
        .where(F.col("_log_weight") + gumbel_noise(key) >= least).drop("_log_weight")


def run_judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by importance resampling towards the documents labelled good."""
    return judge(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))
