"""Household components equal a brute-force union-find over the same links."""

from __future__ import annotations

import pytest

from tests.conftest import duck_rows
from viewsight.operators import graph
from viewsight.plans import customer


def union_find_components(edges):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, u in edges:
        a, b = find(("contract", c)), find(("user", u))
        if a != b:
            parent[a] = b
    groups: dict = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = []
    for members in groups.values():
        label = min(n for k, n in members if k == "contract")
        out += [(k, n, label) for k, n in members]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_components_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = duck_rows(data_dir, "SELECT contract, user_id FROM contract_users WHERE contract IS NOT NULL")[1]
    got = sorted(tuple(r) for r in customer.identity_components_at(spark, data_dir).collect())
    assert got == union_find_components(edges)


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    # Made-up chains in falling, rising and mixed order, so that the smallest label must travel far.
    n, rows = 200, [("x1", "lonely"), ("x1", "lonely")]
    for name, at in (("a", lambda i: i), ("b", lambda i: n - i), ("c", lambda i: i * 77 % 211)):
        rows += [(f"{name}{at(i + step):03d}", f"{name}{i}") for i in range(n) for step in (0, 1)]
    links = spark.createDataFrame(rows, "contract string, user_id string")
    rounds, one_round = [], graph._round
    monkeypatch.setattr(graph, "_round", lambda *a: rounds.append(1) or one_round(*a))
    got = sorted(tuple(r) for r in customer.identity_components(links).collect())
    assert got == union_find_components(rows)
    assert len(rounds) <= 12
