"""Shared logs keep no id and no rare text; erasure removes the customers asked for and nobody else."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalise
from viewsight.functions.text import normalize_one
from viewsight.plans import privacy
from viewsight.plans.customer import identity_links
from viewsight.plans.jobs import Inputs
from viewsight.plans.search import search_periods
from viewsight.plans.viewing import clean_viewing
from viewsight.sources.readers import contract_users_at, search_logs_at, view_logs_at

SECRET = b"made up for this test, 32 bytes."


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shared_logs_equal_plain_python(spark, request, scratch_dir, folder):
    data_dir = request.getfixturevalue(folder)
    key = lambda kind, i: None if i is None else hmac.new(SECRET, f"{kind}:{i}".encode(), hashlib.sha256).hexdigest()
    searches = search_logs_at(spark, data_dir)
    kept = search_periods(searches).join(searches.select("event_id", F.to_date("event_time").alias("day")).distinct(), "event_id")
    kept = kept.collect()
    contracts = {r.user_id: r.contract for r in identity_links(contract_users_at(spark, data_dir)).collect()}
    users = defaultdict(set)
    for r in kept:
        users[normalize_one(r.keyword)].add(r.user_id)
    text = lambda k: normalize_one(k) if normalize_one(k) and len(users[normalize_one(k)]) >= 10 else None
    want = Counter((key("user", r.user_id), key("contract", contracts.get(r.user_id)), r.day, text(r.keyword)) for r in kept)
    got = privacy.run_shareable_logs_job(spark, Inputs.in_folder(data_dir), SECRET, scratch_dir)
    assert got.columns == ["user_key", "contract_key", "event_date", "keyword"]
    assert Counter(map(tuple, got.collect())) == want
    views = clean_viewing(view_logs_at(spark, data_dir)).collect()
    want = Counter((key("contract", r.contract), r.type, r.total_duration, r.log_date) for r in views)
    assert Counter(map(tuple, spark.read.parquet(f"{scratch_dir}/viewing").collect())) == want


def test_the_secret_decides_the_keys_and_stands_in_no_plan(spark):
    ids = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    keys = lambda secret: [r[0] for r in ids.select(privacy.keyed(secret, "user")("id")).collect()]
    assert keys(SECRET) == keys(SECRET) and len({*keys(SECRET), *keys(SECRET[::-1])}) == 5
    plan = ids.select(privacy.keyed(SECRET, "user")("id"))._jdf.queryExecution().toString()
    assert "made up" not in plan and SECRET.hex() not in plan
    with pytest.raises(ValueError):
        privacy.keyed(b"short", "user")


def test_erasure_keeps_all_other_rows_and_a_second_one_finds_nothing(spark, odd, scratch_dir):
    links = contract_users_at(spark, odd).where("contract is not null and contract <> '0'")
    asked = [r.contract for r in links.orderBy("contract").limit(3).collect()]
    # The placeholder and NULL are nobody's contract.
    requests = spark.createDataFrame([(f"  {c.upper()}\t",) for c in asked] + [("0",), (None,)], "contract string")
    codes = {c.strip().lower() for c in asked}
    tidy = lambda c: c is not None and c.strip().lower() in codes
    users = {r.user_id for r in links.collect() if tidy(r.contract)}
    report = privacy.erase_customers(spark, Inputs.in_folder(odd), requests, f"{scratch_dir}/first").collect()
    rules = {
        "view_logs": lambda r: tidy(r["_source"] and r["_source"]["Contract"]),
        "search_logs": lambda r: r["user_id"] in users,
        "contract_users": lambda r: tidy(r["contract"]) or r["user_id"] in users,
    }
    for name, erased in rules.items():
        before = spark.read.parquet(f"{odd}/{name}.parquet")
        after = spark.read.parquet(f"{scratch_dir}/first/{name}.parquet")
        rows = before.collect()
        assert after.schema == before.schema
        assert normalise(after.collect()) == normalise(r for r in rows if not erased(r))
        counted = [(r.n_rows, r.n_erased) for r in report if r.source == name]
        assert tuple(map(sum, zip(*counted))) == (len(rows), sum(map(bool, map(erased, rows))))
    again = privacy.erase_customers(spark, Inputs.in_folder(f"{scratch_dir}/first"), requests, f"{scratch_dir}/second")
    assert sum(r.n_erased for r in again.collect()) == 0
    with pytest.raises(Exception, match="(?i)exists"):
        privacy.erase_customers(spark, Inputs.in_folder(odd), requests, f"{scratch_dir}/first")
