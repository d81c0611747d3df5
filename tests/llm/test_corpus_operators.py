"""The corpus operators on small tables made up for these tests, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.llm import (
    byte_bpe, exact_dedup, language_model, neighbours, packing, quality, repeats, sharding, simhash, token_files,
)
from rentscope.llm.tables import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, spans string, words int"  # two names that the operators use inside


def _words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(count))


PASSAGE = _words(99, 60)
TEXTS = [
    _words(1, 300), _words(1, 300), _words(1, 300) + " \n", _words(2, 80) + " " + PASSAGE, PASSAGE + " " + _words(3, 90),
    PASSAGE + PASSAGE, "a", "a", " a\t", "", "  \n", None, None, "é" * 3000, "ab" * 5000, "Ünïcödé  ΣΑΣ　x \x1c y", "x" * 199, "x" * 201,
    *[_words(i, 40) for i in range(20, 60)],
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en", "s", i % 3) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("doc_id < 0")


def test_every_operator_takes_an_empty_table(spark, empty):
    byte_level = tokenizer_file("byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (exact_dedup.label_copies(empty), exact_dedup.drop_copies(empty), simhash.near_groups(empty),
                   simhash.drop_near_copies(empty), repeats.describe_repeats(empty), repeats.drop_repeats(empty),
                   packing.pack_documents(empty, byte_level), quality.keep_good(empty, labels),
                   byte_bpe.encode_digests(empty, tokenizer_file("byte_bpe_50k.tiktoken")),
                   language_model.score_texts(empty)):
        assert result.count() == 0


def test_filters_keep_all_columns(spark, documents):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    for result in (exact_dedup.drop_copies(documents), simhash.drop_near_copies(documents),
                   repeats.drop_repeats(documents), quality.keep_good(documents, labels)):
        assert result.schema.names == documents.schema.names
        assert result.count() > 0


def test_equal_texts_share_the_longest_then_smallest(documents):
    found = {r.doc_id: r for r in exact_dedup.label_copies(documents).collect()}
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault("".join((text or "").split(" ")).translate(dict.fromkeys(range(9, 14))), []).append(i)
    for normal, members in groups.items():
        keep = min(members, key=lambda i: (-len(TEXTS[i] or ""), i))
        for i in members:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(members), i == keep)
            assert found[i].text_sha256 == hashlib.sha256(normal.encode()).hexdigest()
    assert {r.doc_id for r in exact_dedup.drop_copies(documents).collect()} == {r.keep_id for r in found.values()}


def test_repeated_rows_leave_one(documents):
    assert exact_dedup.drop_copies(documents.unionByName(documents)).count() == exact_dedup.drop_copies(documents).count()


def _repeated(texts: list[str | None], window: int) -> list[np.ndarray]:
    """Whether each byte is in a window that starts at two places or more, by looking at all windows."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    marks = []
    for d in data:
        mark = np.zeros(len(d), bool)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                mark[i:i + window] = True
        marks.append(mark)
    return marks


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 1])
def test_repeated_bytes_match_a_search_of_all_windows(documents, crowded, monkeypatch):
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (crowded,))
    found = {r.doc_id: r for r in repeats.describe_repeats(documents).collect()}
    for i, mark in enumerate(_repeated(TEXTS, repeats.WINDOW)):
        data = np.frombuffer((TEXTS[i] or "").encode(), np.uint8)
        assert (found[i].n_bytes, found[i].n_removed) == (len(data), mark.sum())
        assert found[i].n_spans == (np.diff(np.append(0, mark.astype(int))) == 1).sum()
        assert found[i].kept_sha256 == hashlib.sha256(data[~mark].tobytes()).hexdigest()


def test_documents_without_an_id_lose_their_repeats(documents):
    nameless = documents.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    marks = _repeated(TEXTS, repeats.WINDOW)
    found = repeats.describe_repeats(nameless).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed) for r in found) == Counter(
        (None if i % 2 else i, len(mark), mark.sum()) for i, mark in enumerate(marks))
    left = repeats.drop_repeats(nameless).where("doc_id is null").select(F.octet_length("text")).collect()
    whole = [i for i in range(1, len(TEXTS), 2) if (TEXTS[i] or "").isascii()]
    assert not Counter(int((~marks[i]).sum()) for i in whole) - Counter(r[0] for r in left)


def test_byte_bpe_equals_the_tokenizer_and_decodes(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for row in byte_bpe.encode_digests(documents, tokenizer_file("byte_bpe_50k.tiktoken")).collect():
        text = TEXTS[row.doc_id] or ""
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_sequences_hold_whole_documents_without_gaps(documents):
    rows = packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), capacity=256).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for held in sequences.values():
        ends = np.cumsum([0, *[length for _, length in sorted(held)]])
        assert [offset for offset, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 256
    assert sorted(pieces) == list(range(len(TEXTS)))
    for held in pieces.values():
        held.sort()
        assert [start for _, start, _ in held] == np.cumsum([0, *[length for *_, length in held]])[:-1].tolist()
        assert all(length == 256 for *_, length in held[1:])
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 1


def test_token_files_are_ordered_and_searchable(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    path, name = str(tmp_path / "tokens"), tokenizer_file("word_bpe_49k.json")
    token_files.write_tokens(documents, path, name)
    tokenizer = Tokenizer.from_file(name)
    tokenizer.encode_special_tokens = True
    start = 0
    for i, row in enumerate(sorted(token_files.token_spans(token_files.read_tokens(spark, path)).collect())):
        ids = np.array([*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert [r.doc_id for r in token_files.read_tokens(spark, path, [7]).collect()] == [7]


def test_near_copies_match_all_pairs(spark):
    pick = random.Random(5)
    prints = [pick.getrandbits(64) for _ in range(300)]
    prints += [p ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for p in prints[:150] for _ in range(3)]
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    pairs = simhash.near_pairs(spark.createDataFrame(list(enumerate(prints)), "id long, print long"))
    near = {(a, b) for b in range(len(prints)) for a in range(b) if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2}
    assert {tuple(row) for row in pairs.collect()} == near


def test_near_groups_name_the_smallest_id(documents):
    found = {r.doc_id: r.component_id for r in simhash.near_groups(documents).collect()}
    assert found[1] == found[2] == 0 and found[7] == found[8] == 6
    assert {found[i] for i in (9, 10, 11, 12)} == {9}


def test_near_copies_without_an_id_link_others_and_go(spark):
    base = _words(7, 400).split()
    texts = [" ".join([*base[:-n], *_words(8, n).split()]) for n in range(1, 60)]
    prints = [simhash.fingerprint(text) for text in texts]
    near = lambda a, b: ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2
    a, b, c = next((a, b, c) for b in range(59) for a in range(59) for c in range(59)
                   if near(a, b) and near(b, c) and not near(a, c))
    lone = _words(9, 50)
    rows = [(5, texts[a]), (None, texts[b]), (6, texts[c]), (None, lone), (None, lone)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id) for r in simhash.near_groups(documents).collect())
    assert found == {(5, 5): 1, (None, 5): 1, (6, 5): 1, (None, None): 2}
    assert Counter(map(tuple, simhash.drop_near_copies(documents).collect())) == {(5, texts[a]): 1, (None, lone): 1}


def test_nearest_vectors_match_brute_force(spark):
    vectors = np.random.default_rng(3).standard_normal((400, 16))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [None] * 16), (1003, [float("nan")] * 16), (1004, [float("inf")] * 16)]
    usable = neighbours.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found, hits = neighbours.nearest(usable, usable.where("vec_id % 20 = 0")).collect(), 0
    for query in range(0, 400, 20):
        exact = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        exact[query] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert all(math.isclose(score, exact[vec_id]) for _, vec_id, score in own) and len(own) == 10
        hits += len({vec_id for _, vec_id, _ in own} & set(np.argsort(exact, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 200


def test_shards_are_even_and_the_map_changes_little(spark, documents, tmp_path):
    rows = sharding.sized(spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text")))
    loads = sharding.slot_loads(rows)
    first = sharding.first_map(loads, 4)
    placed = sharding.place(rows, first)
    per_shard = placed.groupBy("shard").agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.max("slot").alias("m"),
                                            F.countDistinct("slot").alias("d")).collect()
    assert max(r.b for r in per_shard) < 1.01 * min(r.b for r in per_shard)
    assert all(r.m == r.n - 1 == r.d - 1 for r in per_shard)
    path = str(tmp_path / "maps")
    sharding.save_map(first, path)
    second = sharding.rebalanced_map(sharding.load_map(spark, path), loads, 5)
    moved = second.alias("b").join(first.alias("a"), "virtual_slot").where("a.shard <> b.shard").join(loads, "virtual_slot")
    assert moved.agg(F.sum("bytes")).first()[0] < 0.25 * loads.agg(F.sum("bytes")).first()[0]
    assert second.select("shard").distinct().count() == 5


def test_language_scores_have_an_exact_base_and_a_better_tree(spark):
    texts = {i: " ".join(f"w{random.Random(i // 4).randrange(500)}" for _ in range(60)) + f" {_words(i // 4, 50)}" for i in range(200)}
    found = language_model.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    tokens = {i: [*text.split(), None] for i, text in texts.items()}
    learnt = Counter(t for i, ts in tokens.items() if zlib.crc32(str(i).encode()) % 10 for t in ts)
    total = sum(learnt.values())
    for r in found:
        base = sum(math.log10((learnt[t] + 0.1) / (total + 0.1 * (len(learnt) + 1))) for t in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (111, sum(learnt[t] > 0 for t in tokens[r.doc_id]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_scores_back_off_to_the_longest_kept_context(spark):
    phrases = [" ".join(random.Random(i).choices([f"w{n}" for n in range(60)], k=5)) for i in range(40)]
    texts = {i: " ".join(random.Random(1000 + i).choices([*phrases, "w1", "w2", f"rare{i}"], k=25)) for i in range(150)}
    tokens = {i: [*text.split(), None] for i, text in texts.items()}
    learnt = {i for i in texts if zlib.crc32(str(i).encode()) % 10}
    words = Counter(t for i in learnt for t in tokens[i])
    total = sum(words.values())
    common = {t for t, n in words.items() if n >= language_model.COMMON * total}

    def contexts(held, at):
        """The contexts of one token, the shortest first."""
        found = [(held[at - 1] if at else None,)]
        while len(found) < 3 and at - len(found) >= 0 and found[-1][0] in common:
            found.append((held[at - len(found) - 1] if at > len(found) else None, *found[-1]))
        return found

    followers = {}
    for i in learnt:
        for at, token in enumerate(tokens[i]):
            for context in contexts(tokens[i], at):
                followers.setdefault(context, Counter())[token] += 1

    def alike(context):
        counts = followers.get(context, {}).values()
        return sum(n * (n - 1) for n in counts) / max(sum(counts) * (sum(counts) - 1), 1)

    corpus, lengths = sum(n * n for n in words.values()) / total ** 2, Counter()
    for r in language_model.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        score = 0
        for at, token in enumerate(tokens[r.doc_id]):
            chance, used = (words[token] + 0.1) / (total + 0.1 * (len(words) + 1)), 0
            for context in contexts(tokens[r.doc_id], at):
                if alike(context) > language_model.DIVERGENCE * (alike(context[1:]) if context[1:] else corpus):
                    own, used = followers[context], len(context)
                    chance = (own[token] + len(own) * chance) / (own.total() + len(own))
            score, lengths[used] = score + math.log10(chance), lengths[used] + 1
        assert math.isclose(r.score, score, rel_tol=1e-9)
    assert min(lengths[n] for n in range(4)) > 0


def test_quality_draw_separates_unseen_documents(spark):
    good = [(i, " ".join(random.Random(i).choices("the of and to in is was for on with".split(), k=80))) for i in range(300)]
    junk = [(i, " ".join(random.Random(i).choices("win!!! $$$ click @@ free### now%%".split(), k=80))) for i in range(300, 400)]
    documents = spark.createDataFrame(good + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.judge(documents, labels).where("kept").collect()}
    assert len(kept & set(range(1, 300, 2))) >= 145 and not kept & set(range(301, 400, 2))
