"""Benchmark questions made mostly of values. All texts are made up for the tests."""

from orderlake.llm import decontaminate


def found(spark, questions, texts):
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted((r.doc_id, r.item_id) for r in decontaminate.contaminated(rows, items).collect())


def test_questions_made_of_values_are_found_by_them(spark):
    sums = "Compute 12 + 7 * 3 - 45 / 9 + 8"
    names = "Who came first: Anna Berta Carla Dora Emma Frieda Greta Hanna Ida Jana Karla Lena"
    texts = [f"Before that. {sums} and on", sums.replace("45", "46"), f"We ask this. {names}?"]
    assert found(spark, [sums, names], texts) == [(0, 0), (2, 1)]


def test_a_number_with_separators_is_one_value(spark):
    question = "A shop sells 900 red apples at a price of 3 coins for every bag"
    assert found(spark, [question], [question.replace("900", "1,200").replace("3 coins", "3.5 coins")]) == [(0, 0)]
    assert found(spark, ["they paid 1,200.50 for it"], ["then they paid 7 for it"]) == [(0, 0)]


def test_short_questions_are_found_as_a_line_or_sentence_of_their_own(spark):
    items = ["Who was Ada Lovelace?", "What is 12 + 7?", "Why?", "...", None]
    texts = [
        "A list.\nWho was Ada Lovelace\nAnd more.",
        "We asked who was Ada Lovelace and left.",
        "First sum: what is 12 + 7? It is 19.",
        "First sum: what is 13 + 7? It is 20.",
        "Nobody knows why it is so. Or why?",
        "Why? Nobody knows.",
        "why",
        "",
        None,
    ]
    assert found(spark, items, texts) == [(0, 0), (2, 1), (5, 2), (6, 2)]


def test_questions_of_all_sizes_are_found_together_and_in_several_passes(spark, monkeypatch):
    words = "the old ferry leaves its harbour every morning before any other boat has raised a sail".split()
    items = [" ".join(words[:size]) for size in range(1, len(words) + 1)]
    documents = [f"Once more. {item.capitalize()}. That was it." for item in items]
    # a document holds every question of five words or more that begins like it, and of the shorter ones only its own
    want = [(d, i) for d in range(len(items)) for i in range(len(items)) if i == d or i >= 4 and d > i or i > d >= 9]
    assert found(spark, items, documents) == want
    monkeypatch.setattr(decontaminate, "PASS", 3)
    assert found(spark, items, documents) == want


def test_an_empty_benchmark_finds_nothing(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    rows = spark.createDataFrame([(1, "Some text.")], "doc_id long, text string")
    assert decontaminate.contaminated(rows, items).collect() == []
    assert decontaminate.without_benchmark(rows, items).collect() == rows.collect()
