"""The quality ledger equals a plain-Python count on small rows made up for the test."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from viewsight.llm import quality_rules as quality

WORD = r"[^\x20\x09-\x0D]+"
PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    PROSE,
    PROSE,
    PROSE + "\n" + PROSE,
    "same same " * 30,
    "a line\na line\n\n\nother\r\nother\r\n" * 3,
    "über straße Čaj 日本語   x " * 9 + PROSE,
    "word*** more$$$ " * 20,
    "EVERY WORD IS SHOUTED!! " * 20,
    " ".join(str(i) for i in range(50_000)),
]


def plain(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    found = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if found[w] > 1 for j in range(i, i + 8)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(repeated)


@pytest.fixture
def docs(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(4, PROSE, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, failed string")


def test_measures_equal_plain_counts(docs):
    for row in quality.rule_ledger(docs).collect():
        m = row.measured
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain(TEXTS[row.doc_id])


def test_policies_keep_clean_prose_and_reject_junk(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 4, 5, 12]


def test_ablations_count_what_only_one_rule_rejects(docs):
    ledger = quality.rule_ledger(docs)
    masks = [r.failed for r in ledger.collect()]
    for row in quality.ablations(ledger, "v1").collect():
        bit = quality.mask((row.rule,))
        assert (row.n_failed, row.n_only) == (sum(bool(m & bit) for m in masks), masks.count(bit))


def test_empty_table(docs):
    assert quality.rule_ledger(docs.where(F.lit(False))).count() == 0
