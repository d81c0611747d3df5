"""Sharding a corpus by fixed virtual slots and a versioned slot-to-shard map.

Every document hashes to one of a few thousand slots, for good. What moves
when shards fill up, or when one is added, is not the hash but the small map
from slots to shards:

* ``slot_loads`` adds up the bytes of each slot (one row per slot);
* ``first_map`` deals the slots out, largest first, each to the shard that
  holds the fewest bytes so far;
* ``rebalanced_map`` edits a map: slots leave the fullest shard for the emptiest one
  until shards are even, and all other slots stay where they are;
* ``save_map`` and ``load_map`` keep the versions as partitions of a table.

The map has one row per slot, however many documents there are, so it is
broadcast and folded in one expression. Everything runs as DataFrame and SQL
functions.

Results on odd input: a null text has no bytes and counts one byte of
overhead like any other; a null id hashes like a value of its own; repeated
rows are placed one by one; an empty table gives an empty result; other
columns are ignored by ``place`` unless asked for in ``keep``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.tables import read_corpus_table, settled, text_or_empty
from rentscope.session import checkpoint_dir

SLOTS = 4096


def slot_of(key: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record: it depends on the key alone."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_loads(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each slot in use."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def first_map(loads: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the map: slots in order of falling size, each to the emptiest shard.

    Shards end up within the size of one small slot of each other.
    """
    largest_first = F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), asc=False)  # at most SLOTS entries
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("held"),
                     F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))

    def deal(state: Column, slot: Column) -> Column:
        emptiest = F.array_position(state["held"], F.array_min(state["held"])).cast("int") - 1
        held = F.transform(state["held"], lambda b, i: b + F.when(i == emptiest, slot["bytes"]).otherwise(0))
        placed = F.array_append(state["placed"], F.struct(slot["virtual_slot"].alias("virtual_slot"),
                                                          emptiest.alias("shard")))
        return F.struct(held.alias("held"), placed.alias("placed"))

    dealt = loads.agg(F.aggregate(largest_first, start, deal)["placed"].alias("placed"))
    return dealt.select(F.inline("placed")).withColumn("version", F.lit(1))


def rebalanced_map(current: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of ``current`` for new loads or another number of shards.

    A shard over its even share gives up its smallest slots beyond that share;
    those slots, the slots of removed shards and slots not seen before go, largest first, into
    the room below the share. All other slots keep their shard.
    """
    share = loads.agg((F.sum("bytes") / F.lit(shards)).alias("share")).scalar()
    known = loads.join(F.broadcast(current.drop("version")), "virtual_slot", "left")
    from_largest = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    filled = known.withColumn("filled", F.sum("bytes").over(from_largest)) \
        .withColumn("stays", F.coalesce((F.col("shard") < shards) & (F.col("filled") <= share), F.lit(False)))
    slots = F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "virtual_slot"))), asc=False)
    held = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        F.collect_list(F.when(F.col("stays"), F.struct("shard", "bytes"))), F.lit(0).cast("long"),
        lambda total, kept: total + F.when(kept["shard"] == s, kept["bytes"]).otherwise(0)))
    start = F.struct(F.col("held"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))

    def deal(state: Column, slot: Column) -> Column:
        emptiest = F.array_position(state["held"], F.array_min(state["held"])).cast("int") - 1
        return F.struct(
            F.transform(state["held"], lambda b, i: b + F.when(i == emptiest, slot["bytes"]).otherwise(0)).alias("held"),
            F.array_append(state["placed"], F.struct(slot["virtual_slot"].alias("virtual_slot"),
                                                     emptiest.alias("shard"))).alias("placed"))

    moved = filled.agg(slots.alias("slots"), held.alias("held")) \
        .select(F.inline(F.aggregate("slots", start, deal)["placed"]))
    stays = filled.where("stays").select("virtual_slot", "shard")
    version = current.agg(F.max("version") + 1).scalar()
    return stays.unionByName(moved).withColumn("version", version)


def save_map(slot_map: DataFrame, path: str) -> None:
    """Add a version to the table of maps at ``path``; writing a version again replaces it."""
    slot_map.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("version").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the map at ``path``, the latest by default."""
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    wanted = versions.agg(F.max("version")).scalar() if version is None else F.lit(version)
    return versions.where(F.col("version") == wanted)


def sized(documents: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS,
          keep: Sequence[str] = ()) -> DataFrame:
    """Narrow rows of a corpus: key, virtual slot, size in bytes and CRC-32 of the text."""
    return documents.select(
        F.col(key), *keep, slot_of(key, slots).alias("virtual_slot"),
        (F.octet_length(text_or_empty(text)) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty(text)).alias("text_crc32"))


def place(rows: DataFrame, slot_map: DataFrame, key: str = "doc_id") -> DataFrame:
    """Give each row of ``sized`` its shard and its place there, numbered from 0 without gaps.

    A row is numbered within its virtual slot, and each slot starts where the
    slot before it in the same shard ends, so no task orders a whole shard.
    """
    counts = rows.groupBy("virtual_slot").agg(F.count("*").alias("rows")).join(F.broadcast(slot_map), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", "version",
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("starts_at"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key, "text_crc32")) - 1
    return rows.withColumn("within", within).join(F.broadcast(starts), "virtual_slot") \
        .withColumn("slot", (F.col("starts_at") + F.col("within")).cast("long")).drop("within", "starts_at")


def run_shard_corpus(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes."""
    rows = settled(sized(read_corpus_table(spark, data_dir, "documents")))
    maps = f"{checkpoint_dir(spark)}/slot-maps-{uuid.uuid4().hex}"
    save_map(first_map(slot_loads(rows), shards), maps)
    placed = place(rows, load_map(spark, maps))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
                         F.col("version").alias("map_version"))
