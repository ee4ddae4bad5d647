"""Benchmark leaks: exact and re-parameterised questions, made up for the test."""

import random

from viewsight.llm.benchmark_leaks import benchmark_leaks, without_leaks

QUESTION = "Yesterday the baker Maria sold 12 loaves for 3 euros each, then Maria gave 12 more away. How much money did the baker earn in total?"
ITEMS = [
    (1, QUESTION),
    (2, "A river flows slowly through seven quiet valleys before it finally reaches the old harbour town near the sea."),
    (3, "Too short."),
    (4, None),
    (None, QUESTION),
    (5, "Every morning 20 boats leave the harbour and every evening only 20 boats return."),
]
FILL = "some other words that fill the page with nothing of note at all"


def test_leaks(spark):
    other = QUESTION.replace("Maria", "Jonas").replace("12", "45").replace("3 euros", "8 dollars")
    torn = QUESTION.replace("12 loaves", "45 loaves")
    docs = [
        (10, f"{FILL}. {QUESTION} {FILL}", "x"),
        (11, f"{FILL}\n{other}\n{FILL}", "x"),
        (12, f"{FILL}. {torn}", "x"),  # 12 became 45 in one place only
        (19, ITEMS[5][1].replace("20 boats leave", "30 boats leave"), "x"),  # no long piece is consistent
        (13, f"{FILL} {ITEMS[1][1].upper()}", "x"),
        (14, ITEMS[1][1].lower(), "x"),
        (15, FILL * 3, "x"),
        (16, None, "x"),
        (17, "", None),
        (18, "Too short.", "x"),
        (10, f"{FILL}. {QUESTION} {FILL}", "x"),
        (None, QUESTION, "x"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed_slots for r in benchmark_leaks(docs, items).collect()}
    assert found == {(10, 1): 0, (11, 1): 6, (12, 1): 0, (18, 3): 0, (13, 2): 0, (14, 2): 0}
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 15, 16, 17, 19]
    assert benchmark_leaks(docs.where("false"), items).count() == 0
    assert benchmark_leaks(docs, items.where("false")).count() == 0


def found(spark, items, docs):
    """Which documents leak which items, by their places in the lists."""
    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaks = benchmark_leaks(table(docs), table(items).withColumnRenamed("doc_id", "item_id"))
    return {(r.doc_id, r.item_id) for r in leaks.collect()}


def test_names_at_any_place_and_in_any_case(spark):
    items = [
        "Tom has 12 red apples. Tom gives 5 apples to Anna. How many apples does Tom have left?",
        "Rivers carry sand and mud from hills to the sea.",
        "In spring Clara and Hugo plant 40 young trees along the road behind the old mill near Lyon.",
    ]
    docs = [items[0].replace("Tom", "Ben"), f"{FILL} {items[1]}", items[2].lower().replace("40", "70"), items[2].upper(), f"{FILL} {items[0]}"]
    assert found(spark, items, docs) == {(0, 0), (1, 1), (2, 2), (3, 2), (4, 0)}


def test_short_items_and_items_of_numbers(spark):
    items = ["What is the capital of France?", "Continue: 3 9 27 81 243 729 2187 6561 19683", "7 8 9", "Add 5 apples to 12 apples."]
    docs = [f"{FILL} {items[0]} {FILL}", f"{FILL} {items[1]}", "see 7, 8, 9.", "Add 6 apples to 13 apples.", "Paris is the capital of France.", "Continue: 3 9 27 81 244", "7 8 10"]
    assert found(spark, items, docs) == {(0, 0), (1, 1), (2, 2), (3, 3)}


def test_single_words_remove_no_documents(spark):
    items = spark.createDataFrame(list(enumerate(["the", "open", "Yes.", "What is the capital of France?"])), "item_id long, text string")
    texts = ["The shop is open and the door, too.", "Is it open? Yes. It opens at nine.", f"{FILL}. What is the capital of France? {FILL}", "Yes."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()} == {(1, 2), (2, 3), (3, 2)}
    assert sorted(r.doc_id for r in without_leaks(docs, items).collect()) == [0, 1]


def test_leaks_of_plain_words_equal_a_search_of_all_pairs(spark):
    # Without numbers and names, an item leaks where 13 of its words in a row, or all of them, occur.
    random.seed(8)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "so", "ti", "vu")]
    items = [random.choices(words, k=random.choice([3, 5, 8, 12, 13, 14, 20, 40])) for _ in range(40)]
    docs = []
    for _ in range(400):
        text = random.choices(words, k=random.randint(0, 60))
        item = random.choice(items)
        begin = random.randint(0, max(0, len(item) - 5))
        docs.append(text + item[begin : begin + random.randint(3, 20)] + random.choices(words, k=5))

    def leaks(doc: list[str], item: list[str]) -> bool:
        size = min(13, len(item))
        runs = {tuple(doc[i : i + size]) for i in range(len(doc) - size + 1)}
        return any(tuple(item[i : i + size]) in runs for i in range(len(item) - size + 1))

    want = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if leaks(doc, item)}
    assert len(want) > 50
    assert found(spark, [" ".join(i) for i in items], [" ".join(d) for d in docs]) == want
