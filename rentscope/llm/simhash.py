"""Near-duplicate documents by SimHash, found with a generalised pigeonhole search.

A document's fingerprint has 64 bits; a bit is set when it is set in over half of
the hashes of the document's word shingles. Documents are linked when their
fingerprints differ in at most ``distance`` bits. Only different fingerprints are compared:

1. The bits are grouped into parts so that correlated bits share a part.
2. Every part gets a threshold of its own. If the thresholds plus one add up
   to ``distance`` + 1, two fingerprints within ``distance`` agree within the
   threshold in at least one part (a part with threshold -1 is never looked at).
   Dynamic programming picks the thresholds, and the number of parts, with the
   fewest candidates, estimated from how often each bit is set in the whole corpus.
3. Fingerprints look each other up by part, with up to threshold bits flipped,
   and candidates are verified on all bits. Where many fingerprints share a
   part, they look each other up by a second part as well.

Results on odd input: a text without words (or null) has fingerprint zero and is linked
like any other; a text shorter than a shingle is hashed whole; a null id joins
its group and links others, but is never its name (a group without any id has none); repeated rows share a
component; an empty table gives an empty result. ``drop_near_copies`` returns all columns unchanged; of a group,
a row without an id of its own stays only if no row has one, and then one stays. Texts are read whole, however long.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.components import smallest_reachable
from rentscope.llm.tables import read_corpus_table, settled, text_or_empty, with_own_ids

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 2
# Fingerprints that may share a part before a second part is asked for.
CROWDED = 200


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text, as a signed 64-bit number."""
    import xxhash

    found = text.encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*[found[i:] for i in range(words)])) if len(found) >= words else [b" ".join(found)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(shingle, 42) for shingle in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(value.as_py(), words) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], [key, "print"])

    return documents.select(F.col(key).cast("long"), text_or_empty(text)).mapInArrow(hashed, f"`{key}` long, print long")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together in all fingerprints (the diagonal: each bit)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS)), pa.array(together.ravel())], ["cell", "n"])

    cells = prints.select("print").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS)
    for cell, n in cells.collect():  # 4096 numbers
        together[cell] = n
    return together.reshape(BITS, BITS)


def group_bits(together: np.ndarray, count: int, parts: int) -> list[list[int]]:
    """Split the bits into parts of even size; each part grows by the bit most correlated with it."""
    share = together / max(count, 1)
    rate = np.diag(share)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-9))
    related = np.abs(share - np.outer(rate, rate)) / np.outer(spread, spread)
    left, grouped = set(range(BITS)), []
    for size in [len(x) for x in np.array_split(np.arange(BITS), parts)]:
        part = [min(left)]
        left -= set(part)
        while len(part) < size:
            part.append(max(left, key=lambda bit: (related[bit, part].sum(), -bit)))
            left.remove(part[-1])
        grouped.append(sorted(part))
    return grouped


def expected_work(part: list[int], rate: np.ndarray, count: int, distance: int) -> list[float]:
    """Lookups and estimated candidates of a part for the thresholds -1, 0, ..., ``distance``."""
    differing = np.zeros(distance + 1)  # probability that so many bits of the part differ between two fingerprints
    differing[0] = 1
    for bit in part:
        differs = 2 * rate[bit] * (1 - rate[bit])
        differing = differing * (1 - differs) + np.append(0, differing[:-1]) * differs
    lookups = np.cumsum([comb(len(part), flipped) for flipped in range(distance + 1)])
    return [0.0, *(count * lookups + count * count / 2 * np.cumsum(differing)).tolist()]


def thresholds(parts: list[list[int]], rate: np.ndarray, count: int, distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds whose values plus one add up to ``distance`` + 1, and their work."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        work = expected_work(part, rate, count, distance)
        extended: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for more in range(distance + 2 - used):
                option = (total + work[more], [*chosen, more - 1])
                extended[used + more] = min(extended.get(used + more, option), option)
        best = extended
    return best[distance + 1]


def _signed(bits: list[int] | tuple[int, ...]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_pairs(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs (a, b) of ids from rows (id, print) of different fingerprints within ``distance`` bits."""
    count = prints.count()
    together = bit_counts(prints)
    rate = np.diag(together) / max(count, 1)
    options = [group_bits(together, count, parts) for parts in range(2, distance + 3)]
    parts = min(options, key=lambda grouped: thresholds(grouped, rate, count, distance)[0])
    looked_at = [(part, t) for part, t in zip(parts, thresholds(parts, rate, count, distance)[1]) if t >= 0]

    def places(number: int, part: list[int], flips: list[int]) -> Column:
        own = F.col("print").bitwiseAND(F.lit(_signed(part)))
        return F.transform(F.array(*map(F.lit, flips)), lambda flip: F.struct(
            F.lit(number).alias("part"), own.bitwiseXOR(flip).alias("bits")))

    def keyed(masks: list[list[int]]) -> DataFrame:
        """Rows by part and the part's bits, once for every mask that flips some of them."""
        keys = [places(i, part, flips) for i, ((part, _), flips) in enumerate(zip(looked_at, masks))]
        return prints.select("id", "print", F.explode(F.concat(*keys)).alias("key")).select("id", "print", "key.*")

    index = keyed([[0]] * len(looked_at))
    probes = keyed([[_signed(flipped) for n in range(t + 1) for flipped in combinations(part, n)]
                    for part, t in looked_at])
    crowded = settled(index.groupBy("part", "bits").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED).drop("n"))

    def refined(rows: DataFrame) -> DataFrame:
        """In crowded places, one row for each of ``distance`` + 1 groups of the other bits: one of them must agree."""
        second = []
        for g in range(distance + 1):
            mask = F.lit(0).cast("long")
            for i, (part, _) in enumerate(looked_at):
                rest = [bit for bit in range(BITS) if bit not in part]
                mask = F.when(F.col("part") == i, F.lit(_signed(rest[g::distance + 1]))).otherwise(mask)
            second.append(F.struct(F.lit(g).alias("group"), F.col("print").bitwiseAND(mask).alias("more")))
        none = F.array(F.struct(F.lit(-1).alias("group"), F.lit(0).cast("long").alias("more")))
        marked = rows.join(crowded.withColumn("crowded", F.lit(True)), ["part", "bits"], "left")
        return marked.withColumn("second", F.explode(F.when(F.col("crowded"), F.array(*second)).otherwise(none))) \
            .select("id", "print", "part", "bits", "second.*")

    a, b = refined(probes).alias("a"), refined(index).alias("b")
    same_place = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("part", "bits", "group", "more")]
    near = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= distance
    condition = (F.col("a.id") < F.col("b.id")) & near
    for same in same_place:
        condition = condition & same
    return a.join(b, condition).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                distance: int = DISTANCE) -> DataFrame:
    """One row per document: its fingerprint and the smallest id that links lead to."""
    prints = settled(fingerprints(documents, key, text, words))
    different = settled(prints.groupBy("print").agg(F.min(key).alias("id")))
    links = near_pairs(different.select(F.col("print").alias("id"), "print"), distance)
    groups = smallest_reachable(links).withColumnRenamed("id", "print")
    grouped = different.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    named = grouped.join(names, "component").select("print", "component_id")
    return prints.join(named, "print").select(key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                     distance: int = DISTANCE) -> DataFrame:
    """``documents`` with only the smallest id of each group, all columns unchanged."""
    rows = with_own_ids(documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"),
                                         F.struct("*").alias("document")), "doc_id")
    groups = near_groups(rows, words=words, distance=distance)
    dropped = settled(groups.where("doc_id <> component_id").select("doc_id").distinct())
    return rows.join(dropped, "doc_id", "left_anti").select("document.*")


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked by steps of at most two bits."""
    return near_groups(read_corpus_table(spark, data_dir, "documents"))
