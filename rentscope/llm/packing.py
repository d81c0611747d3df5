"""Packing documents into sequences of fixed length by hierarchical best fit.

Each document's token ids, with an end id, form one item; longer ones are cut
into full sequences and one shorter first piece. Items then meet in rounds:

1. Items are dealt into groups of bounded size. Each group packs best fit:
   largest items first, each into the fullest bin that still has room.
2. Nearly full bins are final. All others go on as items, in fewer groups.
3. Rounds end with a single group, or when a round joins nothing any more.

A bin carries its pieces along, at most as many as a sequence has tokens, so
nothing is looked up again and no task sees more than one group.

Results on odd input: a null or empty text is one piece holding the end id
alone; repeated rows are packed one by one; an empty table gives an empty
result; only the key and text columns are used.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import read_corpus_table, settled, text_or_empty, tokenizer_file
from rentscope.llm.tokens import byte_level_encoder

SEQUENCE_TOKENS = 1024
END_ID = 2
GROUP_ITEMS = 50_000
# Bins with less room than this share of a sequence are final.
NEARLY_FULL = 1 / 64

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
BIN = f"load long, pieces array<struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long>>"


def cut_points(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document of ``tokens`` ids begin and the last one ends."""
    return [0, *range(tokens % capacity or capacity, tokens + 1, capacity)]


def pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id",
           text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode whole documents (``tokenizer``: a byte-level tokenizer file every worker can open) and cut them."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encoder(value.as_py()), end_id], "<u4")
                cuts = cut_points(len(ids), capacity)
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), *[pa.int64()] * 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(key).cast("long"), text_or_empty(text)).mapInArrow(encode, PIECE)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: items in order of falling length, each into the fullest bin with room for it."""
    bins = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room for exactly r more
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, opened = capacity, opened, opened + 1
        bins[item] = at
        if room > length:
            with_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return bins


def _pack_group(items: pa.Table, capacity: int) -> pa.Table:
    """Join the bins of one group, keeping each bin's pieces together."""
    loads = items["load"].to_numpy()
    bins = best_fit(loads, capacity)
    order = np.argsort(bins, kind="stable")
    held = items["pieces"].combine_chunks().take(pa.array(order))
    ends = np.cumsum(np.bincount(bins, held.value_lengths().to_numpy()[np.argsort(order)]).astype(np.int64))
    return pa.table({"load": pa.array(np.bincount(bins, loads).astype(np.int64)),
                     "pieces": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), held.flatten())})


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack rows of ``pieces`` into sequences: adds ``sequence_id`` and ``offset``, the piece's first token there."""
    room = int(capacity * NEARLY_FULL)
    bins = items.select(F.col("length").alias("load"), F.array(F.struct(*items.columns)).alias("pieces"))
    final = bins.where(F.col("load") >= capacity - room)
    waiting = settled(bins.where(F.col("load") < capacity - room))
    count = waiting.count()
    while count:
        groups = -(-count // GROUP_ITEMS)
        first = F.col("pieces")[0]
        dealt = waiting.withColumn("group", F.pmod(F.xxhash64(first["doc_id"], first["piece"], F.lit(count)), F.lit(groups)))
        packed = settled(dealt.groupBy("group").applyInArrow(
            lambda table: _pack_group(table, capacity), BIN))
        full = F.col("load") >= capacity - room
        before, (count, total) = count, packed.agg(F.count_if(~full), F.count("*")).first()
        if groups == 1 or total == before:
            final, count = final.unionByName(packed), 0
        else:
            final, waiting = final.unionByName(packed.where(full)), packed.where(~full)
    placed = final.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    return placed.mapInArrow(_unpack, f"{PIECE}, sequence_id long, offset long")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece, each where the piece before it ends."""
    for batch in batches:
        held = batch.column(1)
        counts = held.value_lengths().to_numpy()
        rows = held.flatten()
        columns = {field.name: rows.field(i) for i, field in enumerate(rows.type)}
        lengths = columns["length"].to_numpy()
        before = np.cumsum(lengths) - lengths
        firsts = np.cumsum(counts) - counts
        columns["sequence_id"] = pa.array(np.repeat(batch.column(0).to_numpy(), counts))
        columns["offset"] = pa.array(before - np.repeat(before[firsts] if len(before) else before, counts))
        yield pa.RecordBatch.from_pydict(columns)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Where each piece of each document lies in as few sequences of ``capacity`` tokens as best fit finds."""
    return pack(settled(pieces(documents, tokenizer, capacity, key, text)), capacity)


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
