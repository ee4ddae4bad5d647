"""Plan shape of the main queries: the properties that keep them fast on a large cluster.

No query pairs every row with every row, none sends rows through Python on its main path,
none runs a Spark job while it is being built, scans read only the columns and row ranges
they need, and per-group top lists are cut before their shuffle.
"""

from __future__ import annotations

import contextlib
import io
import re
import uuid

import pytest

from viewsight.plans import approx, customer, journeys, quality, search, viewing

CORE = {
    "viewing_profile": viewing.viewing_profile_at,
    "usage_band": viewing.usage_band_at,
    "engagement_tier": viewing.engagement_tier_at,
    "engagement_tier_by_type": viewing.engagement_tier_by_type_at,
    "most_watched_ties": viewing.most_watched_ties_at,
    "top_contracts_by_usage": viewing.top_contracts_by_usage_at,
    "search_profile": search.search_profile_at,
    "behavior_change_ties": search.behavior_change_ties_at,
    "most_searched_ties": search.most_searched_ties_at,
    "trending": search.trending_at,
    "trending_movers": search.trending_movers_at,
    "identity_links": customer.identity_links_at,
    "customer_360": customer.customer_360_at,
    "attach_trending": customer.attach_trending_at,
    "daily_quality_summary": quality.daily_quality_summary_at,
    "late_rows_report": quality.late_rows_report_at,
    "usage_band_approx": approx.usage_band_approx_at,
}

PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def operators(plan: str) -> set[str]:
    return set(re.findall(r"^\(\d+\) (\w+)", plan, re.M))


@pytest.mark.parametrize("name", sorted(CORE))
def test_no_pairwise_join_and_no_python(spark, sf01, name):
    ops = operators(plan_text(CORE[name](spark, sf01)))
    assert not ops & set(PAIRWISE), ops
    assert not ops & set(PYTHON), ops


@pytest.mark.parametrize("name", sorted(CORE))
def test_building_a_query_runs_no_job(spark, sf01, name):
    sc = spark.sparkContext
    group = f"build-{uuid.uuid4().hex}"
    sc.setJobGroup(group, "building a query")
    try:
        CORE[name](spark, sf01)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(group) == []


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (.*)", plan)


def test_viewing_scan_reads_only_what_the_profile_uses(spark, sf01):
    plan = plan_text(viewing.viewing_profile_at(spark, sf01))
    schemas = read_schemas(plan)
    assert schemas
    for s in schemas:
        assert "Mac" not in s and "ingested_at" not in s, s
    assert "Not(EqualTo(_source.Contract,0))" in plan


def test_search_scan_pushes_the_event_kind_and_the_months(spark, sf01):
    plan = plan_text(search.search_profile_at(spark, sf01))
    for s in read_schemas(plan):
        for unused in ("platform", "networkType", "userPlans", "log_date"):
            assert unused not in s, s
    pushed = " ".join(re.findall(r"PushedFilters: (.*)", plan))
    assert "EqualTo(category,enter)" in pushed
    assert "GreaterThanOrEqual(datetime,2024-06-01T00:00)" in pushed
    assert "LessThan(datetime,2024-08-01T00:00)" in pushed


def test_top_lists_are_cut_before_the_shuffle(spark, sf01):
    plan = plan_text(search.trending_at(spark, sf01), mode="simple")
    limit = re.search(r"WindowGroupLimit .*Partial", plan)
    assert limit, plan
    # The partial limit sits below (after, in the text) the shuffle on the period.
    shuffle = re.search(r"Exchange hashpartitioning\(period#\d+, \d+\)", plan)
    assert shuffle and shuffle.start() < limit.start(), plan


def test_favourites_take_no_window_over_users(spark, sf01):
    # A window partitioned by user would put an automated account's whole history in one
    # sorted task; the favourites are aggregates instead.
    for build in (search.search_profile_at, search.most_searched_at, viewing.most_watched_at):
        assert "Window" not in operators(plan_text(build(spark, sf01)))


def test_usage_of_unique_documents_shuffles_only_sums(spark):
    # Made-up records, each document once.
    views = spark.createDataFrame(
        [("d1", "A", "CHANNEL", 5, None), ("d2", "A", "CHANNEL", 7, None), ("d3", "B", "SPORT", 1, None)],
        "doc_id string, contract string, app_name string, total_duration bigint, log_date date",
    )
    usage = viewing.usage_by_type(views, unique=True)
    assert sorted(usage.collect()) == sorted(viewing.usage_by_type(views).collect())
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_text(viewing.usage_by_type(views, unique=True), "simple"))
    assert len(keys) == 1 and "doc_id" not in keys[0]


def test_visits_shuffle_whole_events_once(spark, sf01):
    # Event ids are long and all different, and only needed to drop copies. The plan has two such
    # shuffles, which are alike, so one of them runs.
    plan = plan_text(journeys.search_sessions_at(spark, sf01))
    shuffles = re.findall(r"Exchange\nInput \[\d+\]: (.*)\nArguments: (.*?\))", plan)
    whole = {re.sub(r"#\d+", "", f"{columns} {dealt}") for columns, dealt in shuffles if "event_id" in columns}
    assert len(whole) == 1 and "(user_id, _hour" in whole.pop(), plan
