"""Token ids of whole texts inside Spark tasks.

A corpus repeats most of its words, so a batch of texts is first cut into
parts that no token can cross; each different part is encoded once, and the
texts are put together from the parts' ids. Nothing is kept between batches.
"""

from __future__ import annotations

import base64
import json
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np

# The split pattern of the byte-level vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Parts:
    """The different parts of a batch of texts, and each text as a row of part numbers."""

    def __init__(self, texts: Iterable[list]):
        number: dict = defaultdict()
        number.default_factory = number.__len__
        self.texts = [np.fromiter(map(number.__getitem__, parts), np.int32, len(parts)) for parts in texts]
        self.different = list(number)

    def joined(self, ids: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text, from the parts' ids end to end and their lengths."""
        starts = np.cumsum(lengths) - lengths
        for text in self.texts:
            taken = lengths[text]
            shift = starts[text] - (np.cumsum(taken) - taken)
            yield ids[np.repeat(shift, taken) + np.arange(taken.sum())]


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their merge ranks from a rank file (base64 and number on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


@cache
def byte_level_encoder(path: str) -> Callable[[str], list[int]]:
    """Encoder of a byte-level vocabulary given as a tokenizer file, one per worker process.

    The file numbers its tokens in the order of their merges, so they can serve
    as merge ranks, and the faster of two public libraries does the encoding.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    to_byte = {c: b for b, c in byte_characters().items()}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items() if all(c in to_byte for c in token)}
    return tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class WordTokenizer:
    """Encodes texts for a vocabulary that lowers letters, drops white space and marks the ends of words.

    Words are remembered from batch to batch, ``remembered`` at most (some 150 MB), then afresh.
    Two shortcuts give the tokenizer's own ids for less work: a word of letters
    only is already one unit for its model, and a full stop or comma after a
    letter or digit is a unit of its own.
    """

    def __init__(self, path: str, remembered: int = 700_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._model = self._tokenizer.model
        self._characters = byte_characters()
        self._known: dict[bytes, bytes] = {}
        self._remembered = remembered

    def __call__(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        parts = Parts((text.encode().lower() if text.isascii() else text.encode()).split() for text in texts)
        if len(self._known) > self._remembered:
            self._known.clear()
        ids = list(map(self._word, parts.different))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return parts.joined(np.frombuffer(b"".join(ids), "<u4"), lengths)

    def _word(self, word: bytes) -> bytes:
        ids = self._known.get(word)
        if ids is None:
            if word[-1:] in b".," and word[-2:-1].isalnum():
                return self._word(word[:-1]) + self._word(word[-1:])
            ids = self._known[word] = np.array(self._encoded(word.decode()), "<u4").tobytes()
        return ids

    def _encoded(self, word: str) -> list[int]:
        lower = word.lower()
        if word.isalpha() and lower.isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word):
            shown = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self._characters)
            return [token.id for token in self._model.tokenize(shown)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process."""
    return WordTokenizer(path)
