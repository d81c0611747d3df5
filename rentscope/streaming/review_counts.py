"""Monthly review counts per listing, maintained from the review feed as a stream.

The feed is a folder where review files land (read with the declared review
schema). Counts are exact whatever the lateness: a review dated years ago that
arrives today still counts for its month, and a repeated review counts once.
That needs the set of review ids seen so far, which ``dropDuplicates`` keeps
in the streaming state (RocksDB-backed, partitioned by id across the shuffle
partitions, stored in the checkpoint). The aggregation runs in update mode and
every micro-batch upserts the changed (listing, month) counts into a
versioned Parquet table (``streaming.upsert_log``), one version per batch id,
so a batch replayed after a failure rewrites its own version: the result is
exactly-once and a restart from the checkpoint gives the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentscope.functions.text import parse_iso_date, year_month
from rentscope.sources.tables import GUEST_REVIEWS
from rentscope.streaming import upsert_log

KEY = ["listing_id", "year_month"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def monthly_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per listing and month over a (streaming or static) review frame."""
    d = parse_iso_date("date")
    rows = reviews.select("listing_id", "id", year_month(d).alias("year_month")).where(F.col("year_month").isNotNull())
    return rows.dropDuplicates(["id"]).groupBy(*KEY).agg(F.count("*").alias("reviews_in_month"))


def start_review_counts(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source_dir`` into the table at ``table_path``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running on the default trigger.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(GUEST_REVIEWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = monthly_counts(reader.parquet(source_dir))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_log.write_version(batch.select(*KEY, F.col("reviews_in_month").cast("bigint")), table_path, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_review_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The counts table as it stands."""
    table = upsert_log.current(spark, table_path, KEY)
    if table is None:
        return spark.createDataFrame([], "listing_id bigint, year_month string, reviews_in_month bigint")
    return table.select(*KEY, "reviews_in_month")
