"""Related titles and suggestions against plain Python, and suggestions against what came next."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, duck_rows
from viewsight.functions.text import normalize_one
from viewsight.operators.grouping import number_rows
from viewsight.plans import search_sql, titles


def titles_of_users(data_dir: str, period: str | None = None) -> dict[str, set[str]]:
    users = defaultdict(set)
    for p, user, keyword in duck_rows(data_dir, search_sql.SEARCH_KEPT + "SELECT period, user_id, keyword FROM kept")[1]:
        if (keyword := normalize_one(keyword)) and period in (None, p):
            users[user].add(keyword)
    return users


@pytest.mark.parametrize("folder, support", [("sf001", 1000), ("odd", 1000), ("odd", 50)])
def test_affinity_matches_all_pairs(spark, request, folder, support):
    data_dir = request.getfixturevalue(folder)
    users = titles_of_users(data_dir)
    n = Counter(t for mine in users.values() for t in mine)
    both = Counter(pair for mine in users.values() for pair in combinations(sorted(mine), 2))
    want = {
        (a, b): (n[a], n[b], m, m * len(users) / (n[a] * n[b])) for (a, b), m in both.items() if support * m >= len(users)
    }
    kept = titles.search_periods(titles.search_logs_at(spark, data_dir))
    rows = titles.title_affinity(kept, support).collect()
    assert len(rows) == len(want) > 0
    for a, b, *numbers in rows:
        assert tuple(numbers) == pytest.approx(want[a, b])


def test_rows_are_numbered_in_order(spark):
    rows = [(i * 7919 % 1000, i % 3) for i in range(1000)]
    table = number_rows(spark.createDataFrame(rows, "v int, w int").repartition(7), [F.desc("v")])
    assert sorted((r.rank, r.v) for r in table.collect()) == [(i + 1, 999 - i) for i in range(1000)]


def test_everyone_gets_ten_new_titles_while_there_are_any(spark, odd):
    first = titles_of_users(odd, "p1")
    all_titles = set().union(*first.values())
    given = defaultdict(list)
    for r in titles.title_recommendations_at(spark, odd).orderBy("user_id", "rank").collect():
        assert r.rank == len(given[r.user_id]) + 1
        given[r.user_id].append(r.keyword)
    for user, seen in first.items():
        mine = given.pop(user, [])
        assert len(mine) == len(set(mine)) == min(10, len(all_titles - seen))
        assert set(mine) <= all_titles - seen
    assert not given


def test_suggestions_beat_the_popular_titles(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    first, second = titles_of_users(data_dir, "p1"), titles_of_users(data_dir, "p2")
    n = Counter(t for mine in first.values() for t in mine)
    ranked = sorted(n, key=lambda t: (-n[t], t))
    popular = 0
    for user in first.keys() & second.keys():
        new = (t for t in ranked if t not in first[user])
        popular += sum(t in second[user] for t, _ in zip(new, range(10)))
    rows = titles.title_recommendations_at(spark, data_dir).collect()
    hits = sum(r.keyword in second.get(r.user_id, ()) for r in rows)
    assert hits > 1.3 * popular, (hits, popular)


def test_genres_of_held_out_keywords_are_found(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    rows = titles.keyword_genre_inference_at(spark, data_dir).collect()
    genres = defaultdict(set)
    for keyword, genre in duck_rows(data_dir, "SELECT keyword, Category FROM keyword_genres WHERE Category IS NOT NULL")[1]:
        genres[normalize_one(keyword)].add(genre)
    genres = {k: min(v) for k, v in genres.items()}
    judged = {r.keyword: r for r in rows if r.held_out}
    searched = set().union(*titles_of_users(data_dir).values())
    assert {r.keyword for r in rows} == (searched - genres.keys()) | judged.keys() and len({r.keyword for r in rows}) == len(rows)
    assert all(r.true_category == genres.get(r.keyword) and r.category for r in rows)
    assert 0.2 <= len(judged) / len(searched & genres.keys()) <= 0.4
    common = Counter(g for k, g in genres.items() if k not in judged).most_common(1)[0][0]
    right = sum(r.category == r.true_category for r in judged.values())
    assert right >= 4 * sum(r.true_category == common for r in judged.values())


def test_genres_of_odd_inputs(spark, odd):
    kept = titles.search_periods(titles.search_logs_at(spark, odd))
    words = titles.keyword_dictionary_at(spark, odd)
    nothing = titles.keyword_genre_inference(kept, words.where("category is null"))
    assert nothing.columns == ["keyword", "category", "held_out", "true_category"] and nothing.collect() == []
    assert titles.keyword_genre_inference(kept.where("false"), words).collect() == []
