"""Customer 360 on small hand-built profiles equals a plain-Python reading of its rule:
each user joins the contract of their latest link (ties to the smallest contract), and
every contract and user without a partner still appears once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from viewsight.plans import customer

T1 = datetime(2022, 4, 1, 8, 0, 0)
T2 = datetime(2022, 4, 2, 8, 0, 0)

# Viewing profiles: contract and one feature standing for all viewing columns.
VIEWING = [("C1", 10), ("C2", 20), ("C3", 30)]
# Search profiles: user and one feature standing for all search columns.
SEARCHING = [("u1", "a"), ("u2", "b"), ("u3", "c"), ("u4", "d"), ("u5", "e"), ("u6", "f")]
LINKS = [
    ("u1", "C3", T1, "app"),  # u1 moved from C3 to C1: the later link counts
    ("u1", "C1", T2, "app"),
    ("u1", "C1", T2, "app"),  # repeated line
    ("u2", "C2", T1, "app"),  # u2 and u3 share C2
    ("u3", "C2", T1, "web"),
    ("u4", "C9", T1, "app"),  # C9 has no viewing profile
    ("u5", None, T2, "app"),  # link without contract is ignored: u5 is unlinked
    ("u6", "C2", T1, "app"),  # two links at the same time: the smaller contract wins
    ("u6", "C1", T1, "app"),
    ("u7", "C3", T1, "app"),  # a user without a search profile
]


def brute_force(viewing, searching, links):
    current = {}
    for user, contract, at, _ in links:
        if contract is None:
            continue
        key = (-at.timestamp(), contract)
        if user not in current or key < current[user][0]:
            current[user] = (key, contract)
    link = {u: c for u, (_, c) in current.items()}
    contracts = dict(viewing)
    rows, matched = [], set()
    for contract, v in viewing:
        users = [(u, s) for u, s in searching if link.get(u) == contract]
        rows += [(contract, u, v, s) for u, s in users] or [(contract, None, v, None)]
        matched |= {u for u, _ in users}
    rows += [(None, u, None, s) for u, s in searching if u not in matched]
    assert all(link.get(u) in contracts for u in matched)
    return sorted(rows, key=repr)


def test_customer_360_matches_rule(spark, monkeypatch):
    monkeypatch.setattr(customer, "VIEWING_COLUMNS", ("dur_tv",))
    monkeypatch.setattr(customer, "SEARCH_COLUMNS", ("most_searched_p1",))
    viewing = spark.createDataFrame(VIEWING, "contract string, dur_tv long")
    searching = spark.createDataFrame(SEARCHING, "user_id string, most_searched_p1 string")
    links = spark.createDataFrame(
        LINKS, "user_id string, contract string, linked_at timestamp, link_source string"
    ).withColumn("linked_at", F.col("linked_at").cast("timestamp_ntz"))

    got = customer.customer_360(viewing, searching, links).collect()

    assert sorted((tuple(r) for r in got), key=repr) == brute_force(VIEWING, SEARCHING, LINKS)
    assert [r.user_id for r in got if r.contract is None and r.user_id in ("u4", "u5")]
