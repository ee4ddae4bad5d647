"""Toxicity scores: the index against a plain comparison with all examples, and held-out quality."""

from __future__ import annotations

import random

import numpy as np

from viewsight.llm.toxicity import Examples, calibration, copied, toxicity, toxicity_at, unit_vector


def test_nearest_examples_equal_a_comparison_with_all():
    rng = np.random.default_rng(1)
    rarity = rng.uniform(0.5, 6, 50)

    def sparse():
        terms = np.sort(rng.choice(50, rng.integers(1, 12), replace=False))
        return terms, rng.integers(1, 9, len(terms))

    vectors = {(tuple(t.tolist()), tuple(c.tolist())) for t, c in (sparse() for _ in range(700))}
    rows = [([*t], [*c], i, 1, 0) for i, (t, c) in enumerate(vectors)]
    index = Examples.of(rows, rarity)
    dense = np.zeros((len(rows), 50))
    by_id = {i: (t, c) for t, c, i, *_ in rows}
    for place, i in enumerate(index.ids):
        t, c = map(np.array, by_id[i])
        dense[place, t] = unit_vector(t, c, rarity)
    for _ in range(200):
        t, c = sparse()
        asked = np.zeros(50)
        asked[t] = unit_vector(t, c, rarity)
        cosines = dense @ asked
        want = np.lexsort((np.arange(len(rows)), -np.round(cosines, 9)))[:10]
        want = want[cosines[want] > 0]
        best, found = index.nearest(t, c, 10)
        assert best.tolist() == want.tolist()
        np.testing.assert_allclose(found, cosines[want])
    assert 3 not in index.nearest(*map(np.array, by_id[index.ids[3]]), 10, without=3)[0]


def test_calibrated_votes_match_the_share_of_labels():
    votes = np.array([0.1, 0.4, 0.9])
    labels = np.array([[980.0, 20.0], [300.0, 100.0], [50.0, 450.0]])
    slope, offset = calibration(votes, labels)
    shares = 1 / (1 + np.exp(-slope * np.log(votes / (1 - votes)) - offset))
    assert (np.diff(shares) > 0).all()
    np.testing.assert_allclose(shares @ labels.sum(1), labels[:, 1].sum(), rtol=0.01)


def test_insults_in_any_ending_are_found(spark):
    # Made-up words; "grumph..." marks the toxic texts.
    random.seed(2)
    plain = ["".join(random.choices("abcdeilnorst", k=random.randint(2, 9))) for _ in range(300)]
    docs, labels = [], []
    for i in range(600):
        words = random.choices(plain, k=random.randint(5, 60))
        toxic = i % 5 == 0
        if toxic:
            words[2] = words[-1] = "Grumph" + random.choice(["", "ed", "ing", "er"])
        docs.append((i, " ".join(words), 7))
        labels.append((i, int(toxic)))
    docs += [(1000, None, 7), (1001, "", 7), (1002, "word " * 400_000 + "grumphable", 7), (1003, "grumphs", 7), (1003, "grumphs", 7)]
    labels = labels[:400] + [(1001, None), (5000, 1), (None, 1), (3, 0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(4)
    rows = toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(rows) == 605
    scores = {r.doc_id: r.score for r in rows}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(600))
    assert scores[1000] == scores[1001] < 0.1 and scores[1002] > 0.7 and scores[1003] > 0.7
    proof = next(r.evidence for r in rows if r.doc_id == 405)
    assert proof[0].cosine > 0.9 and proof[0].toxic == 1 and proof[0].id % 5 == 0


def test_near_copies_are_known(spark):
    random.seed(6)
    words = [f"w{i}" for i in range(500)]
    original = random.choices(words, k=100)
    texts = [" ".join(original[:i] + ["new"] + original[i + 1 :]) for i in range(20)]
    texts += [" ".join(random.choices(words, k=100)) for _ in range(20)] + ["", "two words", "two words", None]
    found = copied(spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3))
    assert 0 not in found and len(found) >= 18 and max(found) < 20


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity(docs, labels).collect()] == [0.5]
    assert toxicity(docs.where("false"), labels).collect() == []


def test_held_out_documents_are_judged_well(spark, sf01):
    scores = toxicity_at(spark, sf01).where("held_out").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    rows = scores.where("toxic is not null").collect()
    assert len({r.toxic for r in rows}) == 2
    caught = [r.predicted for r in rows if r.toxic]
    wrong = [r.predicted for r in rows if not r.toxic]
    assert np.mean(caught) > 0.6 and np.mean(wrong) < 0.02
