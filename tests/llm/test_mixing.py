"""The mixture keeps to budgets worked out in plain Python, on small made-up tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from viewsight.llm import mixing


def fill(given, children):
    """Share ``given`` by weight, nobody over its room: (room, weight) for each child."""
    got, open_ = [0.0] * len(children), set(range(len(children)))
    while open_ and given > 1e-9:
        total = sum(children[i][1] for i in open_)
        full = {i for i in open_ if children[i][0] <= given * children[i][1] / total + 1e-12}
        for i in full or open_:
            got[i] = children[i][0] if full else given * children[i][1] / total
        if not full:
            break
        given -= sum(got[i] for i in full)
        open_ -= full
    return got


def test_share_out_fills_siblings_first(spark):
    children = [(100.0, 1.0), (5.0, 2.0), (40.0, 1.0), (7.0, 0.5), (1000.0, 3.0)]
    for given in (3.0, 60.0, 300.0, 5000.0):
        rows = spark.createDataFrame([("p", i, r, w, given) for i, (r, w) in enumerate(children)], "p string, branch long, room double, weight double, given double")
        found = {r.branch: r.budget for r in mixing.share_out(rows, ["p"]).collect()}
        assert [found[i] for i in range(len(children))] == pytest.approx(fill(given, children))


@pytest.mark.parametrize("budget", [0.1, 0.7, 2.5, 9.0])
def test_leaves_meet_their_budgets(spark, budget):
    rows = [(i, "w " * (1 + i % 7), "en" if i % 3 else "fr", f"s{i * i % 5}", i) for i in range(900)]
    rows += [(2000, None, "en", "s1", 0), (2001, "", "en", "s1", 0), (None, "no id", None, None, 0), (2002, "x y", None, "s1", 0), (2002, "x y", None, "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch long")
    branches = {"lang": docs.lang, "source": docs.source}
    weights = {"lang": {"en": 0.5, "fr": 0.5}}
    size = defaultdict(int)
    for _, text, lang, source, _ in rows:
        size[lang or "", source or ""] += len((text or "").split())
    size = {k: v for k, v in size.items() if v}
    leaves = spark.createDataFrame([(*k, v) for k, v in size.items()], "lang string, source string, tokens long")
    wanted = {(r.lang, r.source): r.budget for r in mixing.budgets(leaves, list(branches), weights, budget, 3).collect()}
    assert sum(wanted.values()) == pytest.approx(min(budget, 3) * sum(size.values()))
    taken = mixing.mixture(docs, branches, weights, budget, 3).select("doc.doc_id", "lang", "source", "tokens", "epoch").collect()
    got = defaultdict(int)
    for r in taken:
        got[r.lang, r.source] += r.tokens
    for leaf, tokens in wanted.items():
        assert -1 <= got[leaf] - tokens < 7 + 2
    assert len({(r.doc_id, r.epoch) for r in taken if r.doc_id != 2002}) == sum(r.doc_id != 2002 for r in taken)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.where(F.lit(False))).count() == 0


def test_a_mixture_has_as_many_tokens_as_its_documents(spark):
    rows = [(i, "w " * (1 + i % 7), "en" if i % 3 else "fr", f"s{i % 2}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    branches, weights = {"source": docs.source}, {"source": {"s0": 0.5, "s1": 0.5}}
    taken = mixing.mixture(docs, branches, weights).agg(F.sum("tokens")).first()[0]
    assert abs(taken - sum(len(text.split()) for _, text, *_ in rows)) < 2 * 7
    taken = mixing.mixed_documents(docs).agg(F.sum(mixing.n_tokens(F.col("text")))).first()[0]
    assert abs(taken - sum(len(text.split()) for _, text, *_ in rows)) < 4 * 7


def test_domains_come_from_the_caller(spark):
    rows = [(i, "w " * (1 + i % 7 + (i % 2) * 900), "en", f"s{i % 4}") for i in range(400)] + [(1000, "two words", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    words = lambda table: {r.source: r.n for r in table.groupBy("source").agg(F.sum(mixing.n_tokens(F.col("text"))).alias("n")).collect()}
    all_of_them = sum(words(docs).values())
    domains, weights = {"s1": "books", "s3": "web"}, {"domain": {"books": 0.2, "web": 0.6, "other": 0.2}}
    taken = words(mixing.mixed_documents(docs, 0.5, 4, domains, weights))
    # Domain "other" is too small for its share, which the two others take.
    assert taken["s3"] == pytest.approx(3 * taken["s1"], rel=0.05)
    assert sum(taken.values()) == pytest.approx(0.5 * all_of_them, abs=3 * 907)
