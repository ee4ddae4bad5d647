"""Search suggestions against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from viewsight.functions.text import normalize_one, plain_one
from viewsight.plans.search import search_periods
from viewsight.plans.suggestions import search_suggestions, search_suggestions_at
from viewsight.sources.readers import search_logs_at


def plain_suggestions(searches: list[tuple[str, str]], k: int = 10, longest: int = 20) -> set[tuple]:
    titles, spellings = defaultdict(set), defaultdict(set)
    for user, keyword in searches:
        if plain_one(keyword):
            titles[plain_one(keyword)].add(user)
            spellings[plain_one(keyword), normalize_one(keyword)].add(user)
    best = {}
    for (title, spelling), users in sorted(spellings.items(), key=lambda s: (-len(s[1]), s[0][1])):
        best.setdefault(title, spelling)
    under = defaultdict(list)
    for title, users in sorted(titles.items(), key=lambda t: (-len(t[1]), t[0])):
        for n in range(1, min(longest, len(title)) + 1):
            under[title[:n]].append((best[title], len(users)))
    return {(p, i + 1, *t) for p, found in under.items() for i, t in enumerate(found[:k])}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    kept = search_periods(search_logs_at(spark, data_dir)).select("user_id", "keyword").collect()
    got = search_suggestions_at(spark, data_dir).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_suggestions(kept)


def test_accents_case_and_repeats_change_only_the_spelling(spark):
    # Made-up searches; the third title is Hangul, whose syllables are typed in parts.
    searches = [("u", "Đêm  Hội"), ("v", "dem hoi"), ("w", "đêm hội"), ("w", "dem hoi"), ("u", "dem"), ("x", "한국"), ("x", " ́ ")]
    table = spark.createDataFrame(searches * 2, "user_id string, keyword string")
    got = set(map(tuple, search_suggestions(table, k=2, longest=5).collect()))
    assert got == plain_suggestions(searches, 2, 5)
    assert ("dem h", 1, "dem hoi", 3) in got and ("d", 2, "dem", 1) in got and ("ᄒ", 1, "한국", 1) in got
