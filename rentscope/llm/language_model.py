"""Scoring texts with a probabilistic suffix tree learnt from the corpus.

The tree predicts a token from the last one to three before it: a context of
common words is extended by the word before, and all lengths are counted. A context stays in the
tree only if what follows it diverges from what follows the next shorter one; for a single word, that
is the corpus as a whole. The test compares how often two draws coincide: among the tokens seen after
the context, and among those after the shorter one. A token is scored with its longest kept context. That gives its own
counts the share c / (c + d) for c tokens, d of them different, and leaves the rest to the next
shorter kept context, and the last of them to the base distribution of single tokens,
which also scores every token without a kept context.

The model grows with the corpus, so no task holds it. Documents are dealt into
chunks. Each chunk asks for the words and context pairs it holds, sorted
and without repeats; buckets of the model, each fed by all chunks, send back
the numbers asked for; and the chunk scores its texts with them.

Documents with crc32(id) divisible by 10 are held out: they are scored, but not learnt from.

Results on odd input: a null or empty text is one end token; a null id counts as the text 'null';
repeated rows are scored and learnt from one by one; an empty table gives an empty
result; only the id and text columns are used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import read_corpus_table, text_or_empty

# A word is common, and no context by itself, from this share of all tokens on.
COMMON = 1e-4
# How many times as often two followers of a kept context coincide as two of the next shorter one.
DIVERGENCE = 2.0
CHUNK_DOCUMENTS = 2_000
# Pairs of a bucket that wait before they are merged.
MERGED_PAIRS = 4_000_000
PRIOR = 0.1
END = b" "  # no word holds a space

# What chunks ask and are answered. The numbers travel as packed binaries.
ASKED = "bucket long, chunk long, words binary, word_counts binary, contexts binary, followers binary, " \
        "follower_counts binary"
ANSWERED = "chunk long, bucket long, word_totals binary, repeating binary, seen binary, total binary, " \
           "different binary, repeats binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _packed(values: np.ndarray) -> bytes:
    """The numbers compressed, their first bytes together, then their second bytes, and so on."""
    import zstandard

    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, which are shuffled."""
    import zstandard

    packer = zstandard.ZstdCompressor()
    for batch in batches:
        texts = pa.array([packer.compress(text.encode()) for text in batch["text"].to_pylist()], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rising hashes of the different tokens, the place among them of each token, and the number of tokens of
    each text. Every text has an end token."""
    import xxhash

    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    words = words.flatten().dictionary_encode()
    different = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    found = words.indices.to_numpy()
    if b"" in different:  # left by white space at either end of a text
        filled = found != different.index(b"")
        lengths = np.bincount(np.repeat(np.arange(len(lengths)), lengths)[filled], minlength=len(lengths))
        found = found[filled]
        different[different.index(b"")] = END
    else:
        different.append(END)
    found = np.insert(found, np.cumsum(lengths), different.index(END))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, different), np.uint64, len(different))
    order = np.argsort(hashes)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return hashes[order], place[found], lengths + 1


class Chunk:
    """The different words and (context, follower) pairs of some texts, in the order of the model's 2**bits buckets.

    The first bits of a hash name its bucket. Of a context, the next 32 bits are kept, so that a few contexts
    in ten thousand share their counts with another, at any corpus size; of a follower, 32 bits, or its place among
    the common words, which packs better.
    """

    def __init__(self, texts: pa.Array, learnt: np.ndarray, common: np.ndarray, bits: int):
        self.words, self.word_of, self.lengths = tokens_of(texts)
        learnt = np.repeat(learnt, self.lengths)
        self.word_counts = np.bincount(self.word_of, learnt, len(self.words)).astype(np.int32)
        is_common = np.isin(self.words, common)
        self.tokens, hashes = zip(*self._contexts(is_common))  # by length of the context
        lengths_end = np.cumsum([len(held) for held in hashes])[:-1]
        contexts, context_at = np.unique(np.concatenate(hashes) >> np.uint64(32 - bits), return_inverse=True)
        self.shorter = np.full(len(contexts), -1)  # the next shorter context of each; -1: the whole corpus
        by_length = np.split(context_at, lengths_end)
        for back in (1, 2):
            self.shorter[by_length[back]] = by_length[back - 1][np.searchsorted(self.tokens[back - 1], self.tokens[back])]
        codes = np.where(is_common, np.searchsorted(common, self.words).astype(np.uint32), self.words.astype(np.uint32))
        by_code = np.argsort(codes)
        place = np.empty_like(by_code)
        place[by_code] = np.arange(len(by_code))
        token = np.concatenate(self.tokens)
        pairs, pair_at = np.unique(context_at * len(self.words) + place[self.word_of[token]], return_inverse=True)
        self.pair_of = np.split(pair_at, lengths_end)
        self.context_of, follower = np.divmod(pairs, len(self.words))
        self.contexts = contexts[self.context_of]
        self.followers = codes[by_code][follower]
        self.pair_counts = np.bincount(pair_at, learnt[token], len(pairs)).astype(np.int32)
        edges = np.arange(2 ** bits + 1, dtype=np.uint64)
        self.word_edges = np.searchsorted(self.words >> np.uint64(64 - bits), edges)
        self.pair_edges = np.searchsorted(self.contexts >> np.uint64(32), edges)

    def _contexts(self, is_common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one, two and three words: the tokens with a context of that length, and its hash. The token
        before is a context of every token; it grows while its words are common."""
        tokens, common = self.words[self.word_of], is_common[self.word_of]
        first = np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        end = tokens[-1]
        growing, found = np.arange(len(tokens)), np.zeros(len(tokens), np.uint64)
        for back in (1, 2, 3):
            before = growing - back
            outside = before < first[growing]
            found = _mixed(found + np.where(outside, end, tokens[before]))
            yield growing, found
            grows = common[before] & ~outside
            growing, found = growing[grows], found[grows]

    def questions(self, number: int) -> Iterator[dict]:
        for bucket, (a, b, c, d) in enumerate(zip(self.word_edges, self.word_edges[1:], self.pair_edges, self.pair_edges[1:])):
            if b > a or d > c:
                steps = np.diff(self.contexts[c:d].astype(np.uint32), prepend=np.uint32(0))
                followers = np.diff(self.followers[c:d], prepend=np.uint32(0))
                followers = np.where(steps == 0, followers, self.followers[c:d])  # of one context, they rise
                yield {"bucket": bucket, "chunk": number, "words": _packed(self.words[a:b]),
                       "word_counts": _packed(self.word_counts[a:b]), "contexts": _packed(steps),
                       "followers": _packed(followers), "follower_counts": _packed(self.pair_counts[c:d])}


def _pairs(steps: bytes, followers: bytes) -> np.ndarray:
    """The pairs of one question, context first."""
    steps, followers = _unpacked(steps, np.uint32), _unpacked(followers, np.uint32)
    sums = np.cumsum(followers, dtype=np.uint32)
    starts = np.flatnonzero(np.append(True, steps[1:] != 0)) if len(steps) else np.empty(0, np.int64)
    followers = sums - np.repeat((sums - followers)[starts], np.diff(np.append(starts, len(steps))))
    return np.cumsum(steps, dtype=np.uint32).astype(np.uint64) << np.uint64(32) | followers


def _different(parts: Iterator[np.ndarray]) -> np.ndarray:
    """The different values of all parts, rising. Holds little more than those at a time."""
    found, waiting, size = np.empty(0, np.uint64), [], 0
    for part in parts:
        waiting.append(part)
        size += len(part)
        if size > len(found) + MERGED_PAIRS:
            found, waiting, size = np.unique(np.concatenate([found, *waiting])), [], 0
    return np.unique(np.concatenate([found, *waiting]))


def _answer(asked: pa.Table) -> pa.Table:
    """Add up one bucket of the model over all chunks. Each chunk gets the totals of its words and whether any follower
    of each of its contexts repeats; for contexts where one does, also their counts and those of the pairs in them.
    All is in the order it asked."""
    lists = lambda name, kind: [_unpacked(row, kind) for row in asked[name].to_pylist()]
    asked_words = lists("words", np.uint64)
    words, word = np.unique(np.concatenate(asked_words), return_inverse=True)
    totals = np.bincount(word, np.concatenate(lists("word_counts", np.int32)), len(words)).astype(np.int64)[word]
    questions = list(zip(asked["contexts"].to_pylist(), asked["followers"].to_pylist()))
    pairs = _different(_pairs(*question) for question in questions)
    seen, places = np.zeros(len(pairs), np.int64), []
    for question, counts in zip(questions, asked["follower_counts"].to_pylist()):
        places.append(np.searchsorted(pairs, _pairs(*question)).astype(np.int32))
        np.add.at(seen, places[-1], _unpacked(counts, np.int32).astype(np.int64))
    _, context = np.unique(pairs >> np.uint64(32), return_inverse=True)
    starts = np.flatnonzero(np.diff(context, prepend=-1))
    total, different, repeats = (np.add.reduceat(values, starts) if len(starts) else values
                                 for values in (seen, (seen > 0).astype(np.int64), seen * (seen - 1)))
    rows, word_end = [], 0
    for chunk, bucket, own_words, place in zip(asked["chunk"].to_pylist(), asked["bucket"].to_pylist(), asked_words, places):
        word_start, word_end = word_end, word_end + len(own_words)
        of_pairs = context[place]
        own = of_pairs[np.diff(of_pairs, prepend=-1) != 0]
        repeating = repeats[own] > 0
        own_repeating = own[repeating]
        rows.append((chunk, bucket, *map(_packed, (
            totals[word_start:word_end], repeating, seen[place][repeats[of_pairs] > 0],
            total[own_repeating], different[own_repeating], repeats[own_repeating]))))
    names = ["chunk", "bucket", "word_totals", "repeating", "seen", "total", "different", "repeats"]
    return pa.table(dict(zip(names, map(list, zip(*rows)))))


def corpus_counts(documents: DataFrame) -> tuple[int, int, float, np.ndarray]:
    """Of the documents learnt from: number of tokens, of different tokens, the chance that two tokens
    coincide, and the hashes of the common words (at most 1 / ``COMMON``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, word_of, _ = tokens_of(batch.column(0))
            counts = np.bincount(word_of, minlength=len(words))
            held = counts > 0
            yield pa.RecordBatch.from_arrays([pa.array(words[held].view(np.int64)), pa.array(counts[held])], ["word", "n"])

    words = documents.where("not held_out").select("text").mapInArrow(count, "word long, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).persist()
    total, different, squares = words.agg(F.sum("n"), F.count("*"), F.sum(F.col("n").cast("double") ** 2)).first()
    common = [row.word for row in words.where(F.col("n") >= COMMON * (total or 0)).select("word").collect()]
    words.unpersist()
    return total or 0, different, (squares or 0.0) / max(total or 0, 1) ** 2, np.sort(np.array(common, np.int64).view(np.uint64))


def score_texts(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its tokens, how many are known, and its log10 probability by base and tree."""
    identity = F.coalesce(F.col(key).cast("string"), F.lit("null"))
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text"),
                            (F.crc32(identity) % 10 == 0).alias("held_out"))
    total, different, coincidence, common = corpus_counts(rows)
    chunks = -(-documents.count() // CHUNK_DOCUMENTS) or 1
    bits = max(1, (chunks // 2).bit_length())
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64(F.lit("chunk"), "doc_id"), F.lit(chunks)).cast("long")) \
        .mapInArrow(_packed_texts, "doc_id long, text binary, held_out boolean, chunk long").repartition("chunk")

    def chunk_of(table: pa.Table) -> Chunk:
        import zstandard

        unpacker = zstandard.ZstdDecompressor()
        texts = pa.array([unpacker.decompress(text) for text in table["text"].to_pylist()], pa.string())
        return Chunk(texts, ~table["held_out"].to_numpy(), common, bits)

    def ask(table: pa.Table) -> pa.Table:
        questions = list(chunk_of(table).questions(table["chunk"][0].as_py()))
        return pa.table({name: [question[name] for question in questions] for name in questions[0]})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = chunk_of(table)
        answers = answers.sort_by("bucket")
        flat = lambda name, kind: np.concatenate([_unpacked(row, kind) for row in answers[name].to_pylist()])
        known, repeating = flat("word_totals", np.int64), flat("repeating", bool)
        of, different_of, alike = np.zeros((3, len(repeating)))
        of[repeating], different_of[repeating] = flat("total", np.int64), flat("different", np.int64)
        alike[repeating] = flat("repeats", np.int64) / (of[repeating] * (of[repeating] - 1))
        kept = alike > DIVERGENCE * np.where(chunk.shorter < 0, coincidence, alike[chunk.shorter])
        seen = np.zeros(len(chunk.contexts))
        seen[repeating[chunk.context_of]] = flat("seen", np.int64)
        base = (known + PRIOR) / (total + PRIOR * (different + 1))
        by_tree = base[chunk.word_of]
        for tokens, pair in zip(chunk.tokens, chunk.pair_of):  # from the shortest contexts to the longest
            context = chunk.context_of[pair]
            tokens, pair, context = (values[kept[context]] for values in (tokens, pair, context))
            by_tree[tokens] = (seen[pair] + different_of[context] * by_tree[tokens]) / (of + different_of)[context]
        starts = np.cumsum(chunk.lengths) - chunk.lengths
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": chunk.lengths,
            "n_known": np.add.reduceat((known > 0)[chunk.word_of].astype(np.int64), starts),
            "train_tokens": np.full(len(starts), total, np.int64),
            "base_score": np.add.reduceat(np.log10(base)[chunk.word_of], starts),
            "score": np.add.reduceat(np.log10(by_tree), starts)})

    answers = dealt.groupBy("chunk").applyInArrow(ask, ASKED) \
        .groupBy("bucket").applyInArrow(_answer, ANSWERED)
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double").withColumnRenamed("doc_id", key)


def run_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree learnt from nine tenths of them."""
    return score_texts(read_corpus_table(spark, data_dir, "documents"))
