"""Corpus operators on rows that share an id, repeat, or have clashing column names, and against plain recomputation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rentscope.llm import exact_dedup, neighbours, packing, quality, repeats, sharding, simhash
from rentscope.llm.tables import tokenizer_file


def _words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    return [_words(i, 30 + i) for i in range(40)] + [None, "", " ", "ü" * 700, "One two", "tie " * 900]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    long_text, lone = _words(1, 120), _words(2, 90)
    rows = [(1, long_text), (2, long_text), (2, lone), (3, _words(3, 90))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(r.text for r in repeats.drop_repeats(documents).collect()) == {"": 2, lone: 1, rows[3][1]: 1}
    assert Counter((r.doc_id, r.n_removed) for r in repeats.describe_repeats(documents).collect()) \
        == {(1, len(long_text)): 1, (2, len(long_text)): 1, (2, 0): 1, (3, 0): 1}
    assert Counter(map(tuple, simhash.drop_near_copies(documents).collect())) == {rows[0]: 1, rows[2]: 1, rows[3]: 1}


def test_of_a_repeated_row_one_is_kept(spark):
    rows = [(1, "same"), (1, "same"), (2, "s a me"), (2, "s a me"), (3, "other")]
    found = exact_dedup.label_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) \
        == {(1, 2, 4, False): 2, (2, 2, 4, True): 1, (2, 2, 4, False): 1, (3, 3, 1, True): 1}


def test_other_columns_may_have_any_name(spark, documents):
    named = documents.withColumns({"held_out": F.lit(True), "a.b": F.lit(1), "n": F.lit("x"), "print": F.lit(2.0)})
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    for result in (quality.keep_good(named, labels), exact_dedup.drop_copies(named), simhash.drop_near_copies(named),
                   repeats.drop_repeats(named)):
        assert result.columns == named.columns and result.count() > 0


def test_vectors_with_tiny_components_are_searched(spark):
    rows = [(i, [(i + 1) * 1e-200, 1e-200]) for i in range(5)]
    usable = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert neighbours.nearest(usable, usable.where("vec_id = 0"), 3).count() == 3


def test_sizes_and_checksums_of_sharded_rows(documents, texts):
    for r in sharding.sized(documents).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_packed_ids_are_those_of_the_tokenizer(documents, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for r in packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), capacity=64).collect():
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4"))


def test_fingerprints_follow_their_definition(documents, texts):
    for r in simhash.fingerprints(documents).collect():
        words = (texts[r.doc_id] or "").encode().lower().decode().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
        assert r.print % (1 << 64) == expected


def test_quality_weights_and_places(spark, documents, texts):
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(30)], "doc_id long, quality int, toxic int")
    good = {r.doc_id for r in quality.labelled_good(labels).where("not held_out").collect()}
    grams = {i: Counter(quality.gram_buckets(text or "").tolist()) for i, text in enumerate(texts)}
    raw, target = sum(grams.values(), Counter()), sum((grams[i] for i in good), Counter())
    share = {g: n / raw.total() for g, n in raw.items()}
    ratio = {g: math.log((target[g] / target.total() + quality.SMOOTHING * share[g]) / (1 + quality.SMOOTHING) / share[g]) for g in raw}
    noise = {r.doc_id: r.noise for r in documents.select("doc_id", quality.gumbel_noise("doc_id").alias("noise")).collect()}
    found = quality.judge(documents, labels).collect()
    weights = {i: sum(ratio[g] * n for g, n in held.items()) for i, held in grams.items()}
    order = sorted(weights, key=lambda i: -weights[i] - noise[i])
    for r in found:
        assert math.isclose(r.log_weight, weights[r.doc_id], rel_tol=1e-9, abs_tol=1e-9)
        assert order[r.place - 1] == r.doc_id
    places = [r.place for r in found if r.kept]
    assert sorted(places) == list(range(1, len(places) + 1))
