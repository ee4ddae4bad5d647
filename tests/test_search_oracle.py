"""Each search query equals its reference SQL on the stored tables, dirty ones included."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from viewsight.plans import search as Q
from viewsight.plans import search_sql as S

CASES = [
    (Q.clean_search_at, S.CLEAN_SEARCH),
    (Q.search_periods_at, S.SEARCH_PERIODS),
    (Q.most_searched_at, S.MOST_SEARCHED),
    (Q.most_searched_ties_at, S.MOST_SEARCHED_TIES),
    (Q.search_category_at, S.SEARCH_CATEGORY),
    (Q.search_category_all_at, S.SEARCH_CATEGORY_ALL),
    (Q.behavior_change_at, S.BEHAVIOR_CHANGE),
    (Q.behavior_change_ties_at, S.BEHAVIOR_CHANGE_TIES),
    (Q.search_profile_at, S.SEARCH_PROFILE),
    (Q.trending_at, S.TRENDING),
    (Q.trending_distinct_users_at, S.TRENDING_DISTINCT_USERS),
    (Q.trending_movers_at, S.TRENDING_MOVERS),
    (Q.genre_transition_matrix_at, S.GENRE_TRANSITION_MATRIX),
    (Q.genre_share_by_period_at, S.GENRE_SHARE_BY_PERIOD),
    (Q.genre_trending_at, S.GENRE_TRENDING),
    (Q.platform_search_share_at, S.PLATFORM_SEARCH_SHARE),
    (Q.user_keyword_diversity_at, S.USER_KEYWORD_DIVERSITY),
    (Q.period_presence_at, S.PERIOD_PRESENCE),
    (Q.keyword_transition_counts_at, S.KEYWORD_TRANSITION_COUNTS),
    (Q.unmapped_keywords_at, S.UNMAPPED_KEYWORDS),
    (Q.dictionary_conflicts_at, S.DICTIONARY_CONFLICTS),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(fn(spark, data_dir), data_dir, sql)
