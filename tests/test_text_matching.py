"""Keyword normalisation and fuzzy matching against brute-force Python versions."""

from __future__ import annotations

import unicodedata
from random import Random

import pytest

from tests.conftest import duck_rows
from viewsight.functions.text import fold_one, normalize_one
from viewsight.operators.fuzzy import nearest_within
from viewsight.plans import search as Q
from viewsight.plans import search_sql


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_normalise_and_fold():
    decomposed = unicodedata.normalize("NFD", "Tình  Yêu ")
    assert normalize_one(decomposed) == "tình yêu"
    assert normalize_one("  A\tB ") == "a b"
    assert fold_one("Đêm Tình") == "dem tinh"
    assert normalize_one("tình") != normalize_one("tinh")


def _kept_and_dictionary(data_dir):
    kept = duck_rows(data_dir, search_sql.SEARCH_KEPT + "SELECT period, user_id, keyword FROM kept")[1]
    dictionary = duck_rows(data_dir, "SELECT keyword, Category FROM keyword_genres")[1]
    return kept, dictionary


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_normalized_trending_and_category_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    kept, dictionary = _kept_and_dictionary(data_dir)
    counts: dict = {}
    per_user: dict = {}
    for period, user, kw in kept:
        n = normalize_one(kw)
        if not n:
            continue
        counts[(period, n)] = counts.get((period, n), 0) + 1
        per_user.setdefault((period, user), {}).setdefault(n, 0)
        per_user[(period, user)][n] += 1
    want_trend = []
    for period in sorted({p for p, _ in counts}):
        ranked = sorted(((-c, k) for (p, k), c in counts.items() if p == period))[:10]
        want_trend += [(period, i + 1, k, -c) for i, (c, k) in enumerate(ranked)]
    got_trend = sorted(tuple(r) for r in Q.normalized_trending_at(spark, data_dir).collect())
    assert got_trend == sorted(want_trend)

    genres: dict = {}
    for k, c in dictionary:
        if c is not None:
            nk = normalize_one(k)
            genres[nk] = min(genres.get(nk, c), c)
    want_cat = []
    for (period, user), kws in per_user.items():
        best = min(kws.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        want_cat.append((period, user, best, genres.get(best, "Other")))
    got_cat = sorted(tuple(r) for r in Q.normalized_search_category_at(spark, data_dir).collect())
    assert got_cat == sorted(want_cat)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fuzzy_match_equals_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    kept, dictionary = _kept_and_dictionary(data_dir)
    keys: dict = {}
    for k, c in dictionary:
        nk = normalize_one(k)
        if c is not None and nk:
            keys[nk] = min(keys.get(nk, c), c)
    searched = {normalize_one(kw) for _, _, kw in kept} - {""}
    want = []
    for q in sorted(searched - set(keys)):
        fq = fold_one(q)
        best = min(((levenshtein(fq, fold_one(k)), k) for k in keys), default=None)
        if best and best[0] <= 2:
            want.append((q, best[1], best[0], keys[best[1]]))
    got = sorted(tuple(r) for r in Q.fuzzy_keyword_match_at(spark, data_dir).collect())
    assert got == sorted(want)


def test_pieces_find_every_close_pair_of_random_strings(spark):
    random = Random(5)
    word = lambda: "".join(random.choices("ab", k=random.randint(0, 9)))
    queries, keys = [(f"q{i:03d}", word()) for i in range(150)], [(f"k{i:03d}", word()) for i in range(25)]
    qdf, kdf = spark.createDataFrame(queries, "query string, query_form string"), spark.createDataFrame(keys, "key string, key_form string")
    for limit in (0, 1, 2, 3):
        nearest = [(q, *min((levenshtein(qf, kf), k) for k, kf in keys)) for q, qf in queries]
        want = [(q, k, d) for q, d, k in nearest if d <= limit]
        assert sorted(tuple(r) for r in nearest_within(qdf, kdf, limit).collect()) == want


def test_every_close_pair_of_titles_is_found(spark):
    # Made-up titles: typos, a swap, an insertion, a too-distant one and an empty form.
    queries = [("q1", "mat biec"), ("q2", "mt biec"), ("q3", "mat bicee"), ("q4", "zzz"), ("q5", ""), ("q6", "ab")]
    keys = [("k1", "mat biec"), ("k2", "mat bie"), ("k3", "a"), ("k4", "abc")]
    qdf = spark.createDataFrame(queries, "query string, query_form string")
    kdf = spark.createDataFrame(keys, "key string, key_form string")
    got = sorted(tuple(r) for r in nearest_within(qdf, kdf, 2).collect())
    want = []
    for q, qf in queries:
        best = min((levenshtein(qf, kf), k) for k, kf in keys)
        if best[0] <= 2:
            want.append((q, best[1], best[0]))
    assert got == sorted(want)
