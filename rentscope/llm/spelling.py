"""Spelling variants: the more frequent form that each rare word is probably meant to be.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A word's form is its most frequent near word, if that is frequent
enough against the word itself; following forms to the last gives its root.

Near words are found with a bit-sliced position index. For each position and
letter it holds one long integer in which bit i says whether word i has that letter
there. Reading a word letter by letter, a few AND and OR operations then keep
track, for all words of the index at once, of which ones agree so far without an
error and which ones with a single error (a replaced letter, or one letter more or less,
seen by looking one position ahead or behind). Bits are numbered by
falling frequency, so the lowest bit left is the form and the bits left are counted,
never listed.

One index over all words would make the work grow with the square of the
vocabulary. A single edit leaves the first or the last half of the shorter word as it
was, so words are indexed in groups that share such a half. A group with more than
``CROWD`` words is halved again, until at most one letter of the shorter word is open:
no group grows with the corpus, and each pair meets in exactly one.

Results on odd input: null and empty texts have no words; repeated rows count
each time; of equally frequent near words the smallest in code-point order is the
form; an empty table gives an empty result; other columns are ignored. Texts are read
whole, and counts are handed on whenever ``HELD_WORDS`` distinct ones are held.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.tables import settled, text_or_empty

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 5
MIN_COUNT = 3
# A form must be this many times as frequent as the word itself.
MORE_FREQUENT = 2
CROWD = 1 << 14
HELD_WORDS = 1 << 18


def word_counts(documents: DataFrame, text: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``MIN_LETTERS`` letters (A-Z lowered) that occur ``min_count`` times or more."""
    runs = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for value in batch.column(0):
                held.update(runs.findall(value.as_py().encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield _table(["word", "n"], zip(*held.items()))
                    held.clear()
        if held:
            yield _table(["word", "n"], zip(*held.items()))

    return documents.select(text_or_empty(text)).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _table(names: list[str], columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(column)) for column in columns], names)


def _whole_words(words: DataFrame) -> DataFrame:
    """Each word twice: as the shorter (or equally long) one of a pair, and as the longer one.

    ``rest`` holds the letters still to be compared, ``size`` how many of them the
    shorter word has, and ``unlike`` how many at their start must not all be equal (0: no such rule).
    """
    letters = F.length("word")
    size = F.explode(F.when(letters > MIN_LETTERS, F.array(letters, letters - 1)).otherwise(F.array(letters)))
    return words.withColumn("size", size).select(
        "word", "n", F.col("size").cast("string").alias("key"), F.col("word").alias("rest"), "size", F.lit(0).alias("unlike"))


def _halved(words: DataFrame) -> DataFrame:
    """Each row twice: grouped by the first half of what is open, and by the last half.

    Pairs with equal first halves are left to the first kind of group.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    first = F.struct(F.concat("key", F.lit("<"), F.expr("left(rest, half)")).alias("key"),
                     F.expr("substring(rest, half + 1)").alias("rest"), (F.col("size") - half).alias("size"),
                     F.greatest(F.col("unlike") - F.col("half"), F.lit(0)).alias("unlike"))
    last = F.struct(F.concat("key", F.lit(">"), F.expr("right(rest, half)")).alias("key"),
                    F.expr("left(rest, length(rest) - half)").alias("rest"), (F.col("size") - half).alias("size"),
                    F.when(F.col("unlike") > 0, F.least("unlike", "half")).otherwise(F.col("half")).alias("unlike"))
    # letters that must differ cannot lie in a half that is equal
    possible = F.when((F.col("unlike") == 0) | (F.col("unlike") > F.col("half")), F.array(first, last)).otherwise(F.array(last))
    return words.withColumn("half", half).select("word", "n", F.explode(possible).alias("part")).select("word", "n", "part.*")


def grouped_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """The rows of all groups in which near words meet, none with more than ``crowd`` words that can be halved."""
    groups, ready = _halved(_whole_words(words)), []
    while True:
        # one row for each crowded group: at most a crowd-th of the rows
        crowded = settled(groups.groupBy("key").agg(F.count("*").alias("n"), F.first("size").alias("size"))
                          .where((F.col("n") > crowd) & (F.col("size") > 1)).select("key"))
        if crowded.isEmpty():
            break
        ready.append(groups.join(F.broadcast(crowded), "key", "left_anti"))
        groups = _halved(groups.join(F.broadcast(crowded), "key", "left_semi"))
    for part in ready:
        groups = groups.unionByName(part)
    return groups


def near_bits(rests: list[str], size: int, unlike: int = 0) -> Iterator[int]:
    """For each word of a group, the bits of those one edit away from it; words of equal length above ``size`` don't meet."""
    index, longer = defaultdict(int), 0
    for i, rest in enumerate(rests):
        for place in enumerate(rest):
            index[place] |= 1 << i
        longer |= (len(rest) > size) << i
    everyone = (1 << len(rests)) - 1
    shorter = everyone ^ longer
    for rest in rests:
        same, replaced, more, less, alike = everyone, 0, 0, 0, 0
        for at, letter in enumerate(rest):
            here = index.get((at, letter), 0)
            replaced = replaced & here | same & ~here
            more = (more | same) & index.get((at + 1, letter), 0)
            less = less & index.get((at - 1, letter), 0) | same
            same &= here
            if at + 1 == unlike:
                alike = same
        found = less & shorter if len(rest) > size else replaced & shorter | (more | same) & longer
        yield found & ~alike


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of near words and the most frequent one, for rows sorted by group, falling frequency and word."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        _, words, counts, rests, sizes, unlike = zip(*group)
        if len(words) > 1:
            for word, bits in zip(words, near_bits(rests, sizes[0], unlike[0])):
                if bits:
                    best = (bits & -bits).bit_length() - 1
                    found.append((word, bits.bit_count(), words[best], counts[best]))
        if len(found) > 50_000:
            yield _table(["word", "n_near", "near", "near_n"], zip(*found))
            found = []
    if found:
        yield _table(["word", "n_near", "near", "near_n"], zip(*found))


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` (word, form) with the last word that is reached by following forms; the word itself if it has none.

    Every step doubles the length of the path that a word has covered. Frequency
    doubles with each form, so few steps are needed.
    """
    steps = settled(words.where("form is not null").select("word", F.col("form").alias("root"), F.lit(False).alias("last")))
    while not steps.where("not last").isEmpty():
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"), F.col("last").alias("next_last"))
        moved = steps.where("not last").join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.coalesce("next_last", F.lit(True)).alias("last"))
        steps = settled(steps.where("last").unionByName(moved))
    return words.join(steps.drop("last"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(documents: DataFrame, text: str = "text", crowd: int = CROWD) -> DataFrame:
    """One row per word: its form, its root, how often it occurs, how many words are near, and how often the form occurs."""
    words = settled(word_counts(documents, text))
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # groups are small in bytes but not in work, so they are spread over all partitions
    near = grouped_words(words, crowd).select("key", "word", "n", "rest", "size", "unlike").repartition(tasks, "key") \
        .sortWithinPartitions("key", F.desc("n"), "word") \
        .mapInArrow(_search, "word string, n_near long, near string, near_n long")
    alone = words.select("word", "n", F.lit(0).alias("n_near"), F.lit(None).cast("string").alias("near"),
                         F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    judged = near.withColumn("n", F.lit(None).cast("long")).unionByName(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= MORE_FREQUENT * F.col("n")
    formed = settled(judged.select("word", "n", "n_near", F.when(is_form, F.col("best.word")).alias("form"),
                                   F.when(is_form, -F.col("best.n")).alias("form_n")))
    return with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
