"""Near-duplicate components equal a comparison of all pairs, on small made-up texts."""

import random
import re

from pyspark.sql import functions as F

from viewsight.llm import similar_texts as st
from viewsight.llm.components import components


def sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def roots(links, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [None, "", " \t", "Two words", "two  WORDS", "one"]
    for size in (5, 12, 40, 90, 90, 400):
        text = rng.choices(vocabulary, k=size)
        texts.append(" ".join(text))
        for edits in (1, 1, 2, 3, 5, 8):
            text = list(text)
            for _ in range(edits):
                text[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(text))
    original = rng.choices(vocabulary, k=120)
    for _ in range(70):  # a large group of near copies
        text = list(original)
        text[rng.randrange(120)] = rng.choice(vocabulary)
        texts.append(" ".join(text))
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=30)) for _ in range(50)]
    return texts


def test_components_equal_all_pairs(spark):
    texts = made_up_texts()
    known = {i: sets(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in known for b in known if a < b and known[a] & known[b] and 100 * len(known[a] & known[b]) >= 85 * len(known[a] | known[b])]
    expected = roots(links, known)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(None, texts[6], 0)], "doc_id long, text string, component_id long")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in st.similar_texts(docs).collect()}
    assert found.pop(None) == (len(known[6]), None)
    assert found == {i: (len(known[i]), expected[i]) for i in known}
    kept = st.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(expected.values()))


def test_large_blocks_are_split_from_the_start(spark, monkeypatch):
    monkeypatch.setattr(st, "CELL_ROWS", 16)
    search, largest = st.candidate_pairs, []

    def watched(rows, percent, leaders):
        if leaders:
            largest.append(rows.groupBy("cell").count().agg(F.max("count")).first()[0])
        return search(rows, percent, leaders)

    monkeypatch.setattr(st, "candidate_pairs", watched)
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(100)] + ["something else"]  # one block, as all share the same words
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in st.similar_texts(docs).collect()} == {i: 0 for i in range(100)} | {100: 100}
    assert len(largest) > 1 and max(largest) <= 2 * 16


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 250)]
    nodes = {n for link in links for n in link}
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == roots(links, nodes)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert st.similar_texts(docs.where(F.lit(True))).count() == 0


def test_texts_around_one_passage_are_not_paired(spark, monkeypatch):
    # 60 common and 9 own words: no two texts share 80 % of their shingles.
    search, candidates = st.candidate_pairs, []

    def watched(rows, percent, leaders):
        pairs = search(rows, percent, leaders)
        candidates.append(pairs.count())
        return pairs

    monkeypatch.setattr(st, "candidate_pairs", watched)
    common = " ".join(f"w{i}" for i in range(60))
    texts = [common + "".join(f" own{i}x{k}" for k in range(9)) for i in range(8000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    assert st.similar_texts(docs, 5, 80).where("doc_id <> component_id").count() == 0
    assert sum(candidates) < 8000


def test_rows_without_a_partner_leave_their_cell(spark):
    rng = random.Random(3)
    rows = []
    for node in range(600):
        n = rng.randrange(1, 60)
        rows.append((rng.randrange(90), rng.randrange(n - -(-85 * n // 100) + 1), node, n))

    def fit(a, b):
        return 100 * min(a[3], b[3]) >= 85 * max(a[3], b[3]) and min(a[3] - a[1], b[3] - b[1]) >= st.needed_overlap(a[3], b[3], 85)

    partners = {a[2] for a in rows for b in rows if a[0] == b[0] and a[2] != b[2] and fit(a, b)}
    keys = spark.createDataFrame(rows, "cell long, place int, node long, n long")
    left = [tuple(r) for r in st.with_partners(keys, 85).collect()]
    assert partners <= {r[2] for r in left}
    assert len(left) < len(rows) / 2
    assert set(left) <= set(rows) and len(set(left)) == len(left)


def test_texts_of_unlike_sizes_are_not_compared(spark, monkeypatch):
    search, compared = st.candidate_pairs, []

    def watched(rows, percent, leaders):
        compared.append(rows.count())
        return search(rows, percent, leaders)

    monkeypatch.setattr(st, "candidate_pairs", watched)
    common = " ".join(f"w{i}" for i in range(60))
    texts = [common + "".join(f" own{i}x{k}" for k in range(40 * 2**i)) for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in st.similar_texts(docs).collect()} == {i: i for i in range(5)}
    assert sum(compared) == 0
