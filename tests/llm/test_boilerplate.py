"""Lines of enough sites go, all others stay, against plain counting on made-up texts."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from viewsight.llm.boilerplate import without_shared_lines


def test_equals_plain_counting(spark):
    rng = random.Random(2)
    lines = [f"line number {i} of this test" for i in range(40)] + ["too short", "", "  ", "ünï code łine four"]
    weights = [1 / (i + 1) for i in range(len(lines))]
    rows = [(i, "\n".join(rng.choice(["", " "]) + x for x in rng.choices(lines, weights, k=rng.randint(0, 6))), f"s{rng.randrange(12)}", 0) for i in range(150)]
    rows += [(200, None, "s1", 0), (201, "", "s1", 0), (202, lines[0], None, 0), (None, lines[0], "s1", 0), (202, lines[0], None, 0)]
    rows += [(300 + i, f"All rights reserved.\npage {i}\n Menu", f"s{i}", 0) for i in range(5)]
    sites = defaultdict(set)
    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            if line.strip():
                sites[line.strip()].add(site)
    shared = {line for line, found in sites.items() if len(found) >= 5}
    assert {"All rights reserved.", "Menu"} <= shared and len(shared) < 40
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line int").repartition(5)
    found = without_shared_lines(docs).collect()
    assert len(found) == len(rows)
    expected = {i: t for i, t, _, _ in rows}
    for r in found:
        text = expected[r.doc_id]
        kept = text if text is None or r.doc_id is None else "\n".join(x for x in text.split("\n") if x.strip() not in shared)
        assert r.text == kept, (r, text)
    assert without_shared_lines(docs.where("false")).count() == 0


def test_sites_that_look_alike_to_a_sketch_are_counted(spark):
    names = spark.range(2000).select(F.concat(F.lit("s"), "id").alias("site"))
    alike = [r.site for r in names.where(F.shiftrightunsigned(F.xxhash64("site"), 58) == 0).limit(5).collect()]
    docs = spark.createDataFrame([(i, f"a line of five sites\npage {i}", site) for i, site in enumerate(alike)], "doc_id long, text string, source string")
    assert docs.agg(F.approx_count_distinct("source", 0.14)).first()[0] <= 2
    assert {r.doc_id: r.text for r in without_shared_lines(docs).collect()} == {i: f"page {i}" for i in range(5)}
