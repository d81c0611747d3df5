"""Language identification by sparse multinomial logistic regression on character n-grams.

A text is read as letters (lower case) with one space for whatever stands between them.
Its runs of one to three characters are hashed to ``BUCKETS`` features, weighted by TF-IDF and
scaled to length 1. The weights of each language are learnt document by
document with follow-the-regularised-leader: every weight keeps its own step size, and the
elastic-net penalties ``L1`` and ``L2`` hold weights that don't pay at exactly zero. A last part of
the sample, kept out of the weights, sets the temperature by which all scores are divided,
so that a score of 0.9 is right nine times in ten.

Document frequencies are counted over every labelled document. The weights are
learnt in one task from at most ``MAX_LEARNT`` labelled documents, drawn by
id so that languages count by the square root of their frequency; a hundred times more
text therefore makes neither the sample nor the model larger. Prediction reads
each document once, where it lies.

Results on odd input: a null text or one without any letter is ``und`` with score 0, and so
is every text if nothing is labelled; equally likely languages give the first by name;
repeated rows get equal answers; an empty table gives an empty result; other
columns are ignored. Long texts are read whole, ``PIECE`` characters at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import read_corpus_table, settled

BUCKETS = 1 << 16
MAX_LEARNT = 8_000
PIECE = 1 << 20
UNDETERMINED = "und"
# Step size of the learner, its offset, and the elastic-net penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.02
# One document in so many of the sample sets the temperature.
CALIBRATE = 5


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of a text, and how often each occurs; none if it has no letter."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start:start + PIECE].lower().encode("utf-32-le"), "<u4")
        codes = np.where(_letters()[codes], codes, 32)
        letter = codes != 32
        if not letter.any():
            continue
        codes = codes[letter | np.append(True, letter[:-1])].astype(np.uint64)  # one space between words
        grams = codes
        for order in range(3):
            if order:
                grams = grams[:-1] * np.uint64(0x100000001B3) + codes[order:]
            counts += np.bincount(((grams + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64),
                                  minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used]


def document_frequencies(labelled: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """In how many documents each bucket occurs, and the number of documents that have a letter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS + 1, np.int64)  # the last one counts documents
        for batch in batches:
            for value in batch.column(0):
                used = gram_counts(value.as_py())[0]
                held[used] += 1
                held[BUCKETS] += len(used) > 0
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["bucket", "n"])

    found = labelled.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(BUCKETS + 1, np.int64)
    frequencies[found["bucket"]] = found["n"]
    return frequencies[:BUCKETS], int(frequencies[BUCKETS])


@dataclass
class LanguageIdentifier:
    """Languages in order of name, inverse document frequencies, and one row of weights per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Feature places and values: TF-IDF of unit length, then a constant."""
        used, counts = gram_counts(text)
        values = (1 + np.log(counts)) * self.idf[used]
        return np.append(used, BUCKETS), np.append(values / max(np.linalg.norm(values), 1e-12), 0.1)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The most likely language of a text and its probability."""
        used, values = self.features(text or "")
        if len(used) == 1 or not self.languages:
            return UNDETERMINED, 0.0
        chances = softmax(self.weights[:, used] @ values)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=0))
    return raised / raised.sum(axis=0)


class ProximalLearner:
    """Follow-the-regularised-leader for a softmax over sparse features, with elastic-net penalties."""

    def __init__(self, classes: int, width: int):
        self.pull, self.squares = np.zeros((classes, width)), np.zeros((classes, width))

    def weights(self, used: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, root = self.pull[:, used], np.sqrt(self.squares[:, used])
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - L1, 0)
        return -shrunk / ((BETA + root) / ALPHA + L2)

    def learn(self, used: np.ndarray, values: np.ndarray, target: int) -> None:
        weights = self.weights(used)
        off = softmax(weights @ values)
        off[target] -= 1
        slope = off[:, None] * values
        before = self.squares[:, used]
        after = before + slope ** 2
        self.pull[:, used] += slope - (np.sqrt(after) - np.sqrt(before)) / ALPHA * weights
        self.squares[:, used] = after


def best_temperature(scores: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the scores (classes x documents) under which the targets are most likely."""
    choices = np.geomspace(0.02, 20, 200)
    losses = [-np.log(np.maximum(softmax(scores / t)[targets, np.arange(len(targets))], 1e-12)).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def learning_sample(labelled: DataFrame, key: str, lang: str) -> DataFrame:
    """Ids of at most ``MAX_LEARNT`` labelled documents; a language counts by the square root of its frequency."""
    counts = labelled.groupBy(lang).agg(F.sqrt(F.count("*")).alias("_share"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) + 0.5) / float(1 << 53)
    return labelled.select(key, lang).distinct().join(counts, lang) \
        .orderBy(-F.log(uniform) * F.col("_share"), key, lang).limit(MAX_LEARNT).select(key, lang)


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageIdentifier:
    """Learn from documents whose language is known; rows without a text or language are left out."""
    labelled = labelled.select(key, text, lang).dropna(subset=[text, lang])
    sample = settled(learning_sample(labelled, key, lang))
    languages = sorted(row[0] for row in sample.select(lang).distinct().collect())
    frequencies, total = document_frequencies(labelled, text)
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    blank = LanguageIdentifier(languages, idf, np.zeros((len(languages), BUCKETS + 1)))
    if not languages:
        return blank

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, kept, seen = ProximalLearner(len(languages), BUCKETS + 1), [], 0
        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1).to_pylist()):
                used, values = blank.features(value.as_py())
                if len(used) == 1:
                    continue
                seen += 1
                if seen % CALIBRATE:
                    learner.learn(used, values, languages.index(name))
                else:
                    kept.append((used.astype(np.int32), values.astype(np.float32), languages.index(name)))
        weights = learner.weights()
        if kept:
            scores = np.stack([weights[:, used] @ values for used, values, _ in kept], axis=1)
            weights = weights / best_temperature(scores, np.array([target for *_, target in kept]))
        for at, row in enumerate(weights):
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([used.tolist()], pa.list_(pa.int64())),
                                              pa.array([row[used].tolist()], pa.list_(pa.float64()))], ["at", "used", "weights"])

    chosen = labelled.join(F.broadcast(sample), [key, lang]).select(text, lang).repartition(1) \
        .sortWithinPartitions(F.xxhash64(text), lang)
    for row in chosen.mapInArrow(learn, "at long, used array<long>, weights array<double>").toLocalIterator():
        blank.weights[row.at, row.used] = row.weights
    return blank


def identify(documents: DataFrame, model: LanguageIdentifier, text: str = "text") -> DataFrame:
    """``documents`` without the text, with ``lang_pred`` and its probability ``score``."""
    at = documents.columns.index(text)
    others = [i for i in range(len(documents.columns)) if i != at]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = zip(*(model.identify(value.as_py()) for value in batch.column(at))) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in others), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*(batch.schema.names[i] for i in others), "lang_pred", "score"])

    schema = documents.drop(text).schema.add("lang_pred", "string").add("score", "double")
    return documents.mapInArrow(predict, schema)


def identify_unlabelled(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Learn from three quarters of the labelled documents, chosen by a checksum of the id, and identify all.

    ``held_out`` marks the quarter that nothing was learnt from, so accuracy can be measured there.
    """
    held_out = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit(documents.where(~held_out), key, text, lang)
    return identify(documents.select(key, held_out.alias("held_out"), text), model, text)


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document."""
    return identify_unlabelled(read_corpus_table(spark, data_dir, "documents"))
