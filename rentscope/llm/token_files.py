"""Token ids of a corpus as ORC files, ordered by document id.

Documents are dealt out by ranges of their id and sorted, so every file and
every stripe covers a narrow range. ORC keeps the ids of a document as an
integer list (run-length and bit packed), with row indexes and a Bloom filter on the
document id: a reader of a few documents skips all other stripes, and stripes
of one file can be read by different tasks.

``write_tokens`` writes the files, ``read_tokens`` reads them back (all, or
given documents), and ``token_spans`` derives where each document starts in the
corpus: ids are added up within a file, and files, one row each, among themselves.

Results on odd input: a null or empty text has the end id alone; a null document id comes
first; repeated ids stay separate rows in any order; an empty table gives empty files;
only the key and text columns are used.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.tables import read_corpus_table, settled, text_or_empty, tokenizer_file
from rentscope.llm.tokens import word_tokenizer
from rentscope.session import checkpoint_dir

END_ID = 2


def write_tokens(documents: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID) -> None:
    """Encode ``documents`` with the tokenizer file ``tokenizer`` (readable by every worker) and write ORC files.

    Columns: ``doc_id``, ``ids`` and ``part``, the number of the range the document is in.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            texts = [np.append(ids, end_id).astype(np.int32) for ids in encoder(batch.column(1).to_pylist())]
            ends = np.cumsum([0, *map(len, texts)], dtype=np.int32)
            ids = np.concatenate(texts) if texts else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, ids)], ["doc_id", "ids"])

    ordered = documents.select(F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "doc_id long, ids array<int>").withColumn("part", F.spark_partition_id()) \
        .write.option("compression", "zstd").option("orc.bloom.filter.columns", "doc_id") \
        .option("orc.row.index.stride", 10_000).option("orc.stripe.size", 64 << 20).orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """The documents in ``path``; given ids are looked up through the files' indexes."""
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(list(doc_ids)))


def token_spans(tokens: DataFrame) -> DataFrame:
    """Per document: where it starts among all ids of the corpus, its number of ids and their CRC-32."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            ends = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "part", "n_tokens", "ids_crc32"])

    rows = settled(tokens.select("doc_id", "ids", "part")
                   .mapInArrow(measure, "doc_id long, part int, n_tokens long, ids_crc32 long"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files, and report each document from the files."""
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(read_corpus_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_spans(read_tokens(spark, path))
