"""Each viewing query equals its reference SQL on the stored tables, dirty ones included."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from viewsight.plans import viewing as V
from viewsight.plans import viewing_sql as S

CASES = [
    (V.classify_apps_at, S.CLASSIFY_APPS),
    (V.clean_viewing_at, S.CLEAN_VIEWING),
    (V.clean_viewing_lenient_at, S.CLEAN_VIEWING_LENIENT),
    (V.unbound_viewing_at, S.UNBOUND_VIEWING),
    (V.usage_by_type_at, S.USAGE_BY_TYPE),
    (V.fading_contracts_at, S.FADING_CONTRACTS),
    (V.most_watched_at, S.MOST_WATCHED),
    (V.most_watched_ties_at, S.MOST_WATCHED_TIES),
    (V.usage_matrix_at, S.USAGE_MATRIX),
    (V.taste_at, S.TASTE),
    (V.quartile_bounds_at, S.QUARTILE_BOUNDS),
    (V.usage_band_at, S.USAGE_BAND),
    (V.usage_band_by_type_at, S.USAGE_BAND_BY_TYPE),
    (V.active_days_at, S.ACTIVE_DAYS),
    (V.engagement_tier_at, S.ENGAGEMENT_TIER),
    (V.engagement_tier_by_type_at, S.ENGAGEMENT_TIER_BY_TYPE),
    (V.viewing_profile_at, S.VIEWING_PROFILE),
    (V.daily_usage_by_type_at, S.DAILY_USAGE_BY_TYPE),
    (V.app_usage_summary_at, S.APP_USAGE_SUMMARY),
    (V.top_contracts_by_usage_at, S.TOP_CONTRACTS_BY_USAGE),
    (V.band_tier_crosstab_at, S.BAND_TIER_CROSSTAB),
    (V.contract_first_last_seen_at, S.CONTRACT_FIRST_LAST_SEEN),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(fn(spark, data_dir), data_dir, sql)
