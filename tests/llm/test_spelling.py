"""Spelling variants against plain Python, on small invented words."""

from __future__ import annotations

import random
import re
from collections import Counter

from viewsight.llm.spelling import spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int], min_count=2, ratio=10) -> set[tuple]:
    words = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    random.seed(5)
    counts = {}
    for _ in range(40):
        word = "".join(random.choices("abé", k=random.randint(5, 12)))
        counts[word] = random.choice([3, 40, 500])
        for _ in range(12):
            at = random.randrange(len(word))
            word = random.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1 :]])
            counts.setdefault(word, random.choice([1, 2, 3, 40, 500, 6000]))
            if len(word) < 5:
                break
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = spelling_variants(table)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    want = plain_variants(counts)
    assert len(rows) == len(want) and set(rows) == want
    # The words above hold chains of forms and words with many near ones.
    assert any(form and form != root for _, form, root, *_ in want) and max(r[4] for r in want) > 3


def test_words_of_odd_texts(spark):
    texts = [None, "", "  ", "Straßen STRASSEN Éclaires éclaires x", "straßen", "ab-cdefghi_Lettering9lettering", "lettering " * 300_000]
    docs = spark.createDataFrame([(t, "kept out", 1) for t in texts], "text string, word string, n int")
    want = Counter()
    for t in texts:
        want.update(re.findall("[A-Za-zÀ-ÿ]{7,}", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")))
    assert {r.word: r.n for r in word_counts(docs).collect()} == dict(want)
    assert want["lettering"] == 300_002 and want["Éclaires"] == want["éclaires"] == 1


def test_no_words_give_no_rows(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling_variants(word_counts(empty)).collect() == []
    nulls = spark.createDataFrame([(None, 5), ("alone", None), ("lonely", 2)], "word string, n long")
    assert [tuple(r) for r in spelling_variants(nulls).collect()] == [("lonely", None, "lonely", 2, 0, None)]
