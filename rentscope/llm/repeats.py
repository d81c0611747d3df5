"""Removal of long passages that occur more than once in a corpus.

Every byte goes that is covered by a string of ``WINDOW`` bytes which also starts anywhere
else, in the same document or another. Strings are judged on the input.

A suffix order of the whole corpus would settle this, but inserting one symbol per document a
round takes as many rounds as the longest document has bytes. So the corpus is
first cut down to short aligned excerpts that may hold an end of a repeat:

1. In every window the 32-byte string with the smallest hash is its anchor.
   Equal windows have equal anchors at equal places, and only one byte in some
   seventy begins an anchor. An anchor that occurs once ends the matter for its windows.
2. The surroundings of an anchor are all bytes that its windows can reach. If
   the same surroundings occur twice, all their windows are repeated.
3. What remains are anchors in differing surroundings: there a repeat begins
   or ends. One excerpt of each is lined up by its anchor, and the suffix order
   of the excerpts is built column by column, from the right: each round inserts one symbol
   per excerpt and updates the order and whether neighbours have a window in common.
   Anchors with more than ``CROWDED`` differing surroundings count their windows by hash instead.

Results on odd input: null and short texts lose nothing; documents without an id, or
with one that others have too, are compared like all others; repeated rows are repeats of each other; an empty table gives an empty result.
Ids must be unique for the rest (rows that share an id are judged as one place).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.tables import read_corpus_table, text_or_empty, with_own_ids
from rentscope.session import checkpoint_dir

WINDOW = 200
ANCHOR = 32
REACH = WINDOW - ANCHOR
CROWDED = 100_000
# Excerpts per task, and bytes hashed at once.
TASK_EXCERPTS = 50_000
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)
    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


class RollingHash:
    """Hashes of any substring of some bytes, equal for equal substrings wherever they stand."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers(1 << max(20, len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[end] - self._sums[start]) * self._inverse[start])

    def all_of(self, size: int) -> np.ndarray:
        """The hash of every substring of ``size`` bytes."""
        sums = self._sums[size:] - self._sums[:-size]
        return _mixed(sums * self._inverse[:len(sums)])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _sliding(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``combine`` over every run of ``width`` values."""
    size, found = 1, values
    while size * 2 <= width:
        found, size = combine(found[:-size], found[size:]), size * 2
    count = len(values) - width + 1
    return combine(found[:count], found[width - size:width - size + count])


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """For every anchor of the texts: number of its text, place there, hash, and hash of its surroundings."""
    sizes = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(sizes)
    if not len(texts) or ends[-1] < WINDOW:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    hashed = RollingHash(np.frombuffer(b"".join(texts), np.uint8))
    grams = hashed.all_of(ANCHOR)
    smallest = _sliding(np.minimum, grams, REACH + 1)
    for end in ends[:-1]:  # windows that reach into the next text don't count
        smallest[max(0, end - WINDOW + 1):end] = 0
    edge = np.zeros(REACH, np.uint64)
    places = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, smallest, edge]), REACH + 1) == grams)
    text = np.searchsorted(ends, places, side="right")
    first = ends[text] - sizes[text]
    start, end = np.maximum(places - REACH, first), np.minimum(places + WINDOW, ends[text])
    surroundings = _mixed(hashed(start, end) + (places - start).astype(np.uint64))
    return text, places - first, grams[places].view(np.int64), surroundings.view(np.int64)


def find_anchors(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, at, anchor, around) for documents (doc_id, text)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            texts = [value.as_py().encode() for value in batch.column(1)]
            bounds = np.searchsorted(np.cumsum([len(text) for text in texts]),
                                     np.arange(0, sum(map(len, texts)) + CHUNK_BYTES, CHUNK_BYTES))
            for a, b in zip(bounds, [*bounds[1:], len(texts)]):
                text, at, anchor, around = anchors(texts[a:b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a:b][text]), pa.array(at.astype(np.int32)), pa.array(anchor), pa.array(around)],
                    ["doc_id", "at", "anchor", "around"])

    return documents.mapInArrow(find, "doc_id long, at int, anchor long, around long")


def cut_excerpts(documents: DataFrame) -> DataFrame:
    """From documents with ``places`` (at, anchor, alone), the bytes around each place, aligned by the anchor.

    All columns are taken in, though three are needed: so this join and the one that shortens the texts
    read the same shuffled documents.
    """
    names = documents.columns
    doc_ids, texts, places = (names.index(name) for name in ("doc_id", "text", "places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value, held in zip(*(batch.column(i).to_pylist() for i in (doc_ids, texts, places))):
                text = value.encode()
                rows += [(p["anchor"], doc_id, p["at"], p["alone"], min(p["at"], REACH),
                          text[max(0, p["at"] - REACH):p["at"] + WINDOW]) for p in held]
            columns = zip(*rows) if rows else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                             ["anchor", "doc_id", "at", "alone", "before", "excerpt"])

    return documents.mapInArrow(
        cut, "anchor long, doc_id long, at int, alone boolean, before int, excerpt binary")


def shared_windows(excerpts: list[bytes], before: np.ndarray) -> np.ndarray:
    """For excerpts aligned by their anchor: whether the window at each column also stands in another excerpt there.

    Builds the order of all suffixes column by column from the right.
    """
    width, count = REACH + WINDOW, len(excerpts)
    shift = REACH - before
    symbols = np.zeros((width, count), np.uint8)  # one row per column of the alignment
    lengths = np.array([len(excerpt) for excerpt in excerpts])
    for i, (excerpt, at) in enumerate(zip(excerpts, shift)):
        symbols[at:at + len(excerpt), i] = np.frombuffer(excerpt, np.uint8)
    base, leaving = np.uint64(_BASE), np.uint64(pow(_BASE, WINDOW, 1 << 64))
    hashed = np.zeros(count, np.uint64)  # of the window that begins at the column
    shared = np.zeros((REACH + 1, count), bool)
    order = np.arange(count)
    for column in range(width - 1, -1, -1):
        order = order[np.argsort(symbols[column][order], kind="stable")]
        hashed = hashed * base + symbols[column]
        if column <= REACH:
            if column < REACH:
                hashed -= symbols[column + WINDOW] * leaving
            window = hashed[order]
            whole = ((shift <= column) & (shift + lengths >= column + WINDOW))[order]
            same = (window[1:] == window[:-1]) & whole[1:] & whole[:-1]
            shared[column, order[1:]] |= same
            shared[column, order[:-1]] |= same
    return shared


def _repeats_in(group: pa.Table) -> pa.Table:
    """Spans (doc_id, start, end) covered by shared windows around the anchors that stand alone."""
    before = group["before"].to_numpy()
    shared = shared_windows(group["excerpt"].to_pylist(), before)
    shared &= group["alone"].to_numpy(zero_copy_only=False)
    edges = np.diff(np.pad(shared, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
    row, first = np.nonzero(edges == 1)
    last = np.nonzero(edges == -1)[1]
    start = group["at"].to_numpy()[row] - REACH
    return pa.table({"doc_id": group["doc_id"].to_numpy()[row], "start": (start + first).astype(np.int32),
                     "end": (start + last - 1 + WINDOW).astype(np.int32)})


def _repeats_in_crowds(excerpts: DataFrame) -> DataFrame:
    """The same spans, by counting equal windows; takes any number of excerpts of one anchor."""
    places = F.sequence(F.lit(0), F.octet_length("excerpt") - WINDOW)
    windows = excerpts.select("anchor", "doc_id", "at", "alone", "before", F.explode(F.transform(
        places, lambda i: F.struct(i.alias("i"), F.xxhash64(F.substring("excerpt", i + 1, F.lit(WINDOW)), i - F.col("before"))
                                   .alias("hash")))).alias("w")).select("doc_id", "at", "alone", "before", "w.*")
    often = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    start = (F.col("at") - F.col("before") + F.col("i")).cast("int")
    return windows.where("alone").join(often, "hash", "left_semi") \
        .select("doc_id", start.alias("start"), (start + WINDOW).alias("end"))


def repeated_spans(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """One row per ``doc_id`` with repeats: ``spans``, which may overlap and reach past its ends.

    ``documents`` has a ``doc_id`` that is never null, a ``text``, and any other columns.
    """
    path = f"{checkpoint_dir(documents.sparkSession)}/anchors-{uuid.uuid4().hex}"
    find_anchors(documents.select("doc_id", "text")).write.parquet(path)
    found = documents.sparkSession.read.parquet(path)

    # half of all anchors occur once: they leave before the others move; very frequent ones are dealt out by surroundings too
    repeated = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most")) \
        .where("n > 1").select("anchor", (F.col("least") != F.col("most")).alias("differing"), (F.col("n") > crowded).alias("crowded"))
    members = found.join(repeated, "anchor")
    same = Window.partitionBy("anchor", "around")
    members = members.withColumn("first", F.row_number().over(same.orderBy("doc_id", "at")) == 1) \
        .withColumn("alone", F.count("*").over(same) == 1)
    whole = members.where("not alone") \
        .select("doc_id", (F.col("at") - REACH).alias("start"), (F.col("at") + WINDOW).alias("end"))
    places = members.where("first and differing").select("doc_id", "crowded", F.struct("at", "anchor", "alone").alias("place"))

    def excerpts(of: DataFrame) -> DataFrame:
        return cut_excerpts(documents.join(of.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "doc_id"))

    groups = max(1, found.count() // 5 // TASK_EXCERPTS)
    partly = excerpts(places.where("not crowded")).groupBy(F.pmod("anchor", F.lit(groups))) \
        .applyInArrow(_repeats_in, "doc_id long, start int, end int") \
        .unionByName(_repeats_in_crowds(excerpts(places.where("crowded"))))
    return whole.unionByName(partly).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merged(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """Spans in order, joined where they touch, within a text of ``size`` bytes."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((max(0, s["start"]), min(size, s["end"])) for s in spans or []):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def _kept(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    return b"".join(text[a:b] for a, b in zip([0, *[end for _, end in runs]], [*[start for start, _ in runs], len(text)]))


def _with_id(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``doc_id`` (never null) and ``text`` (never null) first, then all original columns as one."""
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text"),
                            F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text]).alias("others"))
    return with_own_ids(rows, "doc_id")


def describe_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its bytes, how many of them are repeats, in how many runs, and the hash of the rest."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, spans in zip(batch.column(1), batch.column(3)):
                data = value.as_py().encode()
                runs = merged(spans.as_py(), len(data))
                rows.append((len(data), sum(b - a for a, b in runs), len(runs), hashlib.sha256(_kept(data, runs)).hexdigest()))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), *[pa.array(c, kind) for c, kind in zip(columns, [*[pa.int64()] * 3, pa.string()])]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = _with_id(documents, key, text).select("doc_id", "text", F.col(f"others.`{key}`").cast("long").alias("given_id"))
    found = rows.join(repeated_spans(rows), "doc_id", "left").select("doc_id", "text", "given_id", "spans").mapInArrow(
        describe, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return found.withColumnRenamed("doc_id", key)


def drop_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without their repeated bytes, other columns unchanged; a null text becomes empty.
    A character that is cut in two goes as a whole."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, spans in zip(batch.column(0).to_pylist(), batch.column(2)):
                data = value.encode()
                texts.append(_kept(data, merged(spans.as_py(), len(data))).decode(errors="ignore"))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column(1)], ["text", "others"])

    rows = _with_id(documents, key, text)
    joined = rows.join(repeated_spans(rows), "doc_id", "left").select("text", "others", "spans")
    shorter = joined.mapInArrow(shorten, T.StructType([T.StructField("text", T.StringType()), rows.schema["others"]]))
    return shorter.select(*[F.col("text").alias(c) if c == text else F.col(f"others.`{c}`") for c in documents.columns])


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all bytes of the documents that belong to passages of 200 bytes or more that repeat."""
    return describe_repeats(read_corpus_table(spark, data_dir, "documents"))
