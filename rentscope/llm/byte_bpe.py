"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Texts are split by the vocabulary's pattern. In each piece, neighbouring
tokens merge in order of rank, leftmost first. All different pieces of a batch lie
end to end in one linked list of tokens, and are merged together:

* Possible merges wait in one bucket of list positions per rank. A three-level
  bitmap marks the buckets in use, so three find-first-set steps give the
  lowest rank, however many merges wait.
* A bucket is merged as a whole. Each merge changes the pairs beside it;
  their old entries stay in their buckets and are skipped when they come up.

The work grows with the number of merges, not with the square of a piece's
length, which keeps pieces of a hundred thousand bytes harmless.

Results on odd input: a null text counts as empty and has no tokens; an empty
table gives an empty result; repeated rows are encoded one by one; only the
key and text columns are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rentscope.llm.tables import read_corpus_table, text_or_empty, tokenizer_file
from rentscope.llm.tokens import BYTE_LEVEL_PATTERN, Parts, read_ranks


class RankQueue:
    """Buckets of positions by rank; ``pop`` empties the bucket of the lowest rank."""

    def __init__(self, ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._low = [0] * (ranks // 64 + 1)
        self._middle = [0] * (ranks // 4096 + 1)
        self._top = 0

    def __bool__(self) -> bool:
        return self._top != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            bucket = self._buckets.get(rank)
            if bucket is None:
                self._buckets[rank] = [positions[start:end]]
                self._low[rank >> 6] |= 1 << (rank & 63)
                self._middle[rank >> 12] |= 1 << (rank >> 6 & 63)
                self._top |= 1 << (rank >> 12)
            else:
                bucket.append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        high = (self._top & -self._top).bit_length() - 1
        middle = self._middle[high]
        word = high << 6 | (middle & -middle).bit_length() - 1
        low = self._low[word]
        rank = word << 6 | (low & -low).bit_length() - 1
        self._low[word] = low & (low - 1)
        if not self._low[word]:
            self._middle[high] = middle & (middle - 1)
            if not self._middle[high]:
                self._top &= self._top - 1
        bucket = self._buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))


class ByteBpe:
    """Encodes and decodes texts by a table of merge ranks, numbered in the order they were learnt."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = BYTE_LEVEL_PATTERN):
        import regex

        self._split = regex.compile(pattern).findall
        self._size = max(ranks.values()) + 1
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._tokens = [b""] * self._size
        pairs = {}
        for token, rank in ranks.items():
            self._tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self._size + right] = rank
        self._pairs = np.array(sorted(pairs), np.int64)
        self._pair_ranks = np.array([pairs[p] for p in self._pairs.tolist()], np.int64)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        parts = Parts(map(self._split, texts))
        return parts.joined(*self._merged([piece.encode() for piece in parts.different]))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two tokens merge, -1 if they don't."""
        pair = left * self._size + right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._pair_ranks[at], -1)

    def _merged(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and the number of ids of each."""
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        size = int(sizes.sum())
        if not size:
            return np.empty(0, np.int64), sizes
        token = np.append(self._bytes[np.frombuffer(b"".join(pieces), np.uint8)], 0)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        closes = np.zeros(size + 1, bool)  # whether a token is the last of its piece
        closes[np.cumsum(sizes) - 1] = True
        waiting = np.append(np.where(closes[:-1], -1, self._ranks_of(token[:-1], token[1:])), -1)
        queue = RankQueue(self._size)
        first = np.flatnonzero(waiting >= 0)
        queue.push(waiting[first], first)
        while queue:
            rank, left = queue.pop()
            left = left[waiting[left] == rank]
            if len(left) > 1:
                left = _leftmost(left, after[left])
            if not len(left):
                continue
            right = after[left]
            end = after[right]
            token[left] = rank
            token[right] = -1
            waiting[right] = -1
            after[left] = end
            before[end] = left
            closes[left] = closes[right]
            # the pairs that the new tokens make with their neighbours
            beside = before[left]
            beside = beside[(beside >= 0) & ~closes[beside]]
            open_ended = left[~closes[left]]
            waiting[left] = -1
            changed = np.concatenate([beside, open_ended])
            ranks = self._ranks_of(token[changed], token[after[changed]])
            waiting[changed] = ranks
            merge = ranks >= 0
            if merge.any():
                queue.push(ranks[merge], changed[merge])
        left_over = np.flatnonzero(token[:-1] >= 0)
        piece = np.repeat(np.arange(len(sizes)), sizes)[left_over]
        return token[left_over], np.bincount(piece, minlength=len(sizes))


def _leftmost(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a row, every other one from the left."""
    overlaps = np.append(False, left[1:] == right[:-1])
    if not overlaps.any():
        return left
    place = np.arange(len(left))
    return left[(place - np.maximum.accumulate(np.where(overlaps, 0, place))) % 2 == 0]


@cache
def bpe(path: str) -> ByteBpe:
    """One encoder per worker process."""
    return ByteBpe(read_ranks(path))


def encode_digests(documents: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its number of tokens and the hashes of its ids and of the bytes they decode to.

    ``ranks_path`` is a rank file that every worker can open.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe(ranks_path)
        for batch in batches:
            counts, ids_hash, decoded_hash = [], [], []
            for ids in coder.encode(batch.column(1).to_pylist()):
                counts.append(len(ids))
                ids_hash.append(hashlib.sha256(ids.astype("<u4")).hexdigest())
                decoded_hash.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()),
                 pa.array(decoded_hash, pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(documents[key].cast("long"), text_or_empty(text))
    return rows.mapInArrow(encode, f"`{key}` long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_byte_bpe_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every whole document with the byte-level vocabulary."""
    return encode_digests(read_corpus_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
