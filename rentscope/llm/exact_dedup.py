"""Exact deduplication in two passes over a Bloom filter.

Texts count as equal when they are the same after all ASCII white space is
deleted; their SHA-256 stands for them. Most documents are unique, so the aim
is not to move them:

1. Every hash sets three bits in one 64-bit word of a filter. Bits that are set
   at least twice are kept (``repeated_bits``).
2. A row whose three bits were all set at least twice may be repeated, and
   goes on to the exact step. Any other row is surely unique and passes straight through, unshuffled.
3. The exact step groups the remaining rows by hash; counting starts before
   the shuffle, so thousands of copies leave a task as one row.

Of equal texts the longest original stays (most code points), then the one with the smallest id.
The filter has one word per row up to ``MAX_WORDS`` (a power of two), which
bounds what is broadcast to some 80 MB. A fuller filter lets more unique rows
into the exact step and never changes the result.

Results on odd input: a null text counts as empty, and all texts without a
visible character are equal to each other; a null id loses against any other;
of fully repeated rows one is kept; an empty table gives an empty result; texts are hashed whole,
however long; all columns of the input are returned, whatever their names. Columns made here
start with ``_copy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import WHITE_SPACE, read_corpus_table, settled, text_or_empty

MAX_WORDS = 1 << 21


def text_hash(text: str = "text") -> Column:
    """SHA-256 (lowercase hex) of the text without its ASCII white space."""
    return F.sha2(F.translate(text_or_empty(text), WHITE_SPACE, ""), 256)


def _word(hashed: str, words: int) -> Column:
    return F.pmod(F.xxhash64(hashed), F.lit(words))


def _bits(hashed: str) -> list[Column]:
    """Three positions within a 64-bit word, from other digits of the hash than Spark's partitioning uses."""
    other = F.xxhash64(F.lit("bits"), hashed)
    return [F.shiftright(other, 6 * i).bitwiseAND(63).cast("int") for i in range(3)]


def repeated_bits(hashes: DataFrame, hashed: str, words: int) -> DataFrame:
    """First pass: per filter word, the bits that at least two rows set."""
    bits = hashes.select(_word(hashed, words).alias("_copy_word"),
                         F.explode(F.array_distinct(F.array(*_bits(hashed)))).alias("bit"))
    twice = bits.groupBy("_copy_word", "bit").agg(F.count("*").alias("n")).where("n > 1")
    return twice.groupBy("_copy_word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("_copy_mask"))


def _filter_words(rows: int) -> int:
    return min(MAX_WORDS, 1 << max(10, int(rows).bit_length()))


def flag_possible_copies(rows: DataFrame, filter_table: DataFrame, hashed: str, words: int) -> DataFrame:
    """Second pass: add ``_copy_possible``, false only for rows that are surely unique."""
    mask = F.lit(0).cast("long")
    for bit in _bits(hashed):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return rows.withColumn("_copy_word", _word(hashed, words)) \
        .join(F.broadcast(filter_table), "_copy_word", "left") \
        .withColumn("_copy_possible", F.coalesce(F.col("_copy_mask").bitwiseAND(mask) == mask, F.lit(False))) \
        .drop("_copy_word", "_copy_mask")


def _rank(length: Column, key: str, *more: str) -> Column:
    """Largest for the row that stays."""
    return F.struct(length, (-F.col(key)).alias("key"), *more)


def label_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the id that stays for its text, the number of equal texts, and the hash."""
    # the row number tells repeated rows apart; it is written, so it stays the same
    rows = settled(documents.select(F.col(key), F.char_length(text_or_empty(text)).alias("length"),
                                    text_hash(text).alias("text_sha256"), F.monotonically_increasing_id().alias("row")))
    words = _filter_words(rows.count())
    flagged = flag_possible_copies(rows, repeated_bits(rows, "text_sha256", words), "text_sha256", words)
    unique = flagged.where(~F.col("_copy_possible")).select(
        key, F.col(key).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    possible = flagged.where("_copy_possible")
    groups = possible.groupBy("text_sha256").agg(
        F.max_by(F.struct(F.col(key).alias("id"), "row"), _rank(F.col("length"), key, "row")).alias("keep"),
        F.count("*").alias("group_size"))
    repeated = possible.select(key, "row", "text_sha256").join(groups, "text_sha256").select(
        key, F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
    return unique.unionByName(repeated)


def drop_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns unchanged."""
    hashes = settled(documents.select(text_hash(text).alias("_copy_hash")))
    words = _filter_words(hashes.count())
    bits = settled(repeated_bits(hashes, "_copy_hash", words))
    flagged = flag_possible_copies(documents.withColumn("_copy_hash", text_hash(text)), bits, "_copy_hash", words)
    possible = flagged.where("_copy_possible")
    best = possible.groupBy("_copy_hash").agg(F.max_by(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]),
        _rank(F.char_length(text_or_empty(text)), key)).alias("_copy_row"))
    return flagged.where(~F.col("_copy_possible")).select(*[F.col(f"`{c}`") for c in documents.columns]) \
        .unionByName(best.select("_copy_row.*"))


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by equal text and say which one of each group stays."""
    return label_copies(read_corpus_table(spark, data_dir, "documents"))
