"""Packed words and token files give back what was put in."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from viewsight.llm import token_files
from viewsight.llm.arrays import text_blocks
from viewsight.llm.packing import BLOCK, pack, unpack
from viewsight.llm.token_files import read_token_files, token_stream, tokenizer_json, write_token_files


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300), st.integers(1, 12))
def test_round_trip(values, times):
    values = np.array(values * times, np.uint64)
    assert (unpack(*pack(values), len(values)) == values).all()


@pytest.mark.parametrize("size", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 5 * BLOCK])
def test_zeros_take_a_word_for_sixty(size):
    words, blocks = pack(np.zeros(size))
    assert len(blocks) == -(-size // BLOCK) and len(words) <= size / 60 + len(blocks)
    assert (unpack(words, blocks, size) == 0).all()


def test_files_equal_plain_encoding(spark, tmp_path):
    texts = [
        None, "", " \n ", "Hello  WORLD, it's 2024!\n\tTabs", "naïve Café ÉCOLE", "a<|endoftext|>b <|startoftext|> c",
        "nbsp between wide", "é ́x", "日本語 テキスト", "ΣΑΣ ΟΔΟΣ", "control\x1cone\x85two", "word " * 30_000, "🙂🙂 emoji👩‍👩‍👧",
    ]
    rows = [(100 - i, t, i) for i, t in enumerate(texts)] + [(5, "twice", 1), (5, "twice", 1), (None, "nobody", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(5)
    tokenizer = Tokenizer.from_str(tokenizer_json())
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_stream(docs, tokenizer_json()).orderBy("start").collect()] == expected
    folder = str(tmp_path / "files")
    write_token_files(docs, folder, tokenizer_json())
    read = {r.doc_id: r.ids for r in read_token_files(spark, folder).collect()}
    assert read[97] == [*tokenizer.encode(texts[3], add_special_tokens=False).ids, 1]
    assert token_stream(docs.where("false"), tokenizer_json()).count() == 0


@pytest.mark.parametrize("texts", [["<|ENDOFTEXT|> a", "<|endoftext|> b"], ["<|endoftext|> b", "x<|EndOfText|>", "<|ENDOFTEXT|> a"]])
def test_special_tokens_have_a_case(spark, texts):
    tokenizer = Tokenizer.from_str(tokenizer_json())
    rows = token_stream(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), tokenizer_json())
    for r in rows.collect():
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("remembered", [0, 3, 1 << 21])
def test_remembered_words_keep_their_ids(monkeypatch, remembered):
    monkeypatch.setattr(token_files, "REMEMBERED", remembered)
    encoder, tokenizer = token_files.WordEncoder(tokenizer_json()), Tokenizer.from_str(tokenizer_json())
    for batch in (["one two", "", "Two three"], ["three one four", "5 6 7"], ["four", "zero one two three " * 3], [""]):
        for texts in text_blocks(pa.array(batch)):
            ids, sizes = encoder.encode(texts, 1)
            want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in batch[texts.first : texts.first + len(texts)]]
            assert sizes.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_words_encoded_together_have_their_own_ids():
    encoder, tokenizer = token_files.WordEncoder(tokenizer_json()), Tokenizer.from_str(tokenizer_json())
    plain = ["one", "it's", "naïve,", "\u0301x", "a<|endoftext|>b", "日本語", "🙂"] * 40
    for words, calls in ((plain, 1), (["\0"], 2), ([*plain, "a\0b", "\0\0"], 2), ([], 1)):
        taken = []
        ids_of = token_files.WordEncoder.ids_of
        encoder.ids_of = lambda texts: taken.append(len(texts)) or ids_of(encoder, texts)
        ids, sizes = encoder.ids_of_words(words)
        want = [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        assert ids.tolist() == sum(want, []) and sizes.tolist() == list(map(len, want))
        assert len(taken) == calls and taken[0] == -(-len(words) // token_files.TOGETHER)


def test_reading_leaves_records_in_place(spark, tmp_path):
    write_token_files(spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string"), str(tmp_path / "files"), tokenizer_json())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_token_files(spark, str(tmp_path / "files"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
