"""The corpus pipeline from end to end on a small table, made up for this test, with known answers."""

from __future__ import annotations

import random

import corpus_pipeline
from rentscope.llm import simhash


def _prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    common = "the of and to in is was for on with as by at from".split()
    return " ".join(pick.choice(common) if pick.random() < 0.5 else "".join(pick.choices("aeiorstln", k=6)) for _ in range(count))


def test_each_stage_removes_what_it_should(spark, tmp_path):
    texts = {i: _prose(i, 150) for i in range(200)}
    junk = {i: " ".join(random.Random(i).choices("win!!! $$$ click @@ free### now%%".split(), k=150)) for i in range(300, 340)}
    passage = _prose(999, 70)
    texts[400], texts[401] = _prose(400, 100) + " " + passage, passage + " " + _prose(401, 100)
    texts[500] = texts[7] + " \n"  # the longest of equal texts stays
    base = _prose(600, 600).split()
    near = next(text for n in range(600) if (text := " ".join([*base[:n], "changed", *base[n + 1:]]))
                and (simhash.fingerprint(text) ^ simhash.fingerprint(" ".join(base))).bit_count() <= 2)
    texts[600], texts[601] = " ".join(base), near
    rows = [(i, text, "en", "made up", len(text)) for i, text in (texts | junk).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 300), 0) for i in [*range(0, 200, 2), *range(300, 340, 2)]],
                          "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{number}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{number}"))
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, exact, different, cut = kept
    assert not set(good) & set(junk) and len(good) >= 0.95 * len(texts)
    assert set(good) - set(exact) == ({7} if {7, 500} <= set(good) else set())
    assert set(exact) - set(different) == ({601} if {600, 601} <= set(exact) else set())
    assert set(cut) == set(different)
    if {400, 401} <= set(cut):
        assert passage not in cut[400] + cut[401] and len(cut[400]) < len(texts[400]) - 300
    assert {i: text for i, text in cut.items() if i not in (400, 401)} == {i: text for i, text in different.items() if i not in (400, 401)}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(cut)
