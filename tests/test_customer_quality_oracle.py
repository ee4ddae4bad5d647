"""Identity, customer 360 and feed-health queries equal their reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from viewsight.plans import customer as CU
from viewsight.plans import customer_sql as CS
from viewsight.plans import quality as QU
from viewsight.plans import quality_sql as QS

CASES = [
    (CU.identity_links_at, CS.IDENTITY_LINKS),
    (CU.customer_360_at, CS.CUSTOMER_360),
    (CU.attach_trending_at, CS.ATTACH_TRENDING),
    (QU.dedupe_view_logs_at, QS.DEDUPE_VIEW_LOGS),
    (QU.quarantine_view_rows_at, QS.QUARANTINE_VIEW_ROWS),
    (QU.quarantine_search_rows_at, QS.QUARANTINE_SEARCH_ROWS),
    (QU.unmapped_apps_at, QS.UNMAPPED_APPS),
    (QU.late_rows_report_at, QS.LATE_ROWS_REPORT),
    (QU.daily_quality_summary_at, QS.DAILY_QUALITY_SUMMARY),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(fn(spark, data_dir), data_dir, sql)
