"""Snapshots of longer conversations go, all else is rendered. The chats are made up."""

from viewsight.llm.conversations import TURN, chat_texts

A = [("user", "Hello"), ("assistant", "Hi, what is it?"), ("user", "A question"), ("assistant", "An answer")]
LONG = [("user", f"line {i}") for i in range(700)]
CHATS = {
    1: A[:2],
    2: A,
    3: A,
    4: A[:1] + [("assistant", "Another reply")],
    5: A[1:],
    6: LONG[:300],
    7: LONG,
    8: [(None, None)],
    9: [("user", "")],
    10: A[:3] + [("assistant", "A different answer")],
}


def test_only_maximal_conversations_are_rendered(spark):
    rows = [(c, i, role, text, c) for c, turns in CHATS.items() for i, (role, text) in enumerate(turns)]
    rows += rows[:5] + [(None, 0, "user", "lost", 0), (11, None, "user", "no number", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part long").repartition(7)
    found = chat_texts(turns).collect()
    texts = {r.conv_id: r.text for r in found}
    assert len(found) == len(texts)
    plain = {c: "".join(TURN.format(role=r or "", text=t or "") for r, t in turns) for c, turns in CHATS.items()}
    assert texts == {c: plain[c] for c in (2, 4, 5, 7, 8, 9, 10)} | {11: TURN.format(role="user", text="no number")}
    assert [r.n_turns for r in found if r.conv_id == 7] == [700]
    assert chat_texts(turns.where("false")).count() == 0
