"""Dense description vectors: as good as a full decomposition, related texts near, only training texts count."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rentscope.plans import topic_vectors

SNAPSHOTS = "id long, scrape_id long, last_scraped string, description string"
THEMES = {"beach": "sea sand waves surf dune shells tide".split(), "city": "metro museum tower tram office square market".split(),
          "hills": "hike trail cabin stove pine snow lake".split()}


def _text(theme: str, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choices(THEMES[theme], k=8) + pick.choices("a nice place to stay with friends".split(), k=6) + [f"w{seed % 90}"])


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    # made-up descriptions on three themes; every tenth listing is not a training one
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    texts = {i: _text(list(THEMES)[i % 3], i) for i in range(300)}
    texts |= {900: None, 901: "...", 902: "unheard words only", 903: texts[1]}
    scores = spark.createDataFrame([(i, "val" if i % 10 == 0 or i > 300 else "train") for i in texts], "listing_id long, split string")

    def run(texts, path):
        snapshots = spark.createDataFrame([(i, 1, "2025-01-01", text) for i, text in texts.items()], SNAPSHOTS)
        return {r.listing_id: r for r in topic_vectors.description_topic_vectors(snapshots, scores, path).collect()}

    path = str(tmp_path_factory.mktemp("topics"))
    return texts, run(texts, path), run(texts | {i: "other text sea" for i in range(0, 300, 10)}, path + "-other"), path


def test_directions_keep_as_much_as_a_full_decomposition(found):
    texts, vectors, *_ = found
    train = [i for i in range(300) if i % 10]
    counts = [{w: texts[i].split().count(w) for w in texts[i].split()} for i in train]
    words = sorted({w for held in counts for w in held})
    df = {w: sum(w in held for held in counts) for w in words}
    table = np.array([[held.get(w, 0) * np.log((len(train) + 1) / (df[w] + 1)) for w in words] for held in counts])
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    best = (np.linalg.svd(table, compute_uv=False)[:topic_vectors.DIRECTIONS] ** 2).sum() / len(train)
    kept = np.mean([vectors[i].kept for i in train])
    assert 0.99 * best <= kept <= best + 1e-6


def test_related_descriptions_are_nearer(found):
    _, vectors, *_ = found
    held_out = [(i % 3, np.array(vectors[i].vector)) for i in range(0, 300, 10)]
    same, other = ([float(a @ b) for n, (s, a) in enumerate(held_out) for t, b in held_out[:n] if (s == t) == alike] for alike in (True, False))
    assert np.mean(same) > np.mean(other) + 0.2
    assert all(abs(np.linalg.norm(v) - 1) < 1e-5 for _, v in held_out)


def test_odd_descriptions(found):
    _, vectors, *_ = found
    assert not {900, 901, 902} & set(vectors)
    assert vectors[903].vector == vectors[1].vector and all(0 <= r.kept <= 1 for r in vectors.values())


def test_only_training_descriptions_have_influence(found, spark):
    _, vectors, changed, path = found
    same = [i for i in vectors if i % 10]
    for i in same[:50]:
        assert np.allclose(vectors[i].vector, changed[i].vector, atol=1e-4)
    model = spark.read.parquet(f"{path}/words")
    new = spark.createDataFrame([(1, "surf and sand"), (2, "sand, waves"), (3, "pine and snow")],
                                "listing_id long, doc string")
    beach, shore, hills = (np.array(r.vector) for r in topic_vectors.topic_vectors(new, model).orderBy("listing_id").collect())
    assert beach @ shore > beach @ hills + 0.2
