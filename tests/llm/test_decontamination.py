"""Benchmark items in documents; all texts are made up for the tests."""

from turnstile.llm.decontamination import benchmark_matches, without_benchmark

ITEMS = [
    (1, "A train leaves Lyon at 9 and drives 120 km before it meets Anna, who left Lyon at 10."),
    (2, "Which of the seven small rivers in the old valley never reaches the open sea in summer?"),
    (3, "Too short"),
    (4, None),
]


def found(spark, texts, items=ITEMS, **options):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_matches(docs, bench, **options).collect()
    clean = {r.doc_id for r in without_benchmark(docs, bench, **options).collect()}
    assert clean == set(range(len(texts))) - {r.doc_id for r in rows}
    return {(r.doc_id, r.item_id): r.changed for r in rows}


def test_copies_and_changed_values_are_found_but_inconsistent_ones_are_not(spark):
    texts = [
        f"Some words before. {ITEMS[0][1]} And some after it.",
        "A train leaves Bonn at 7 and drives 95 miles before it meets Omar, who left Bonn at 8.",
        "A train leaves Bonn at 7 and drives 95 miles before it meets Omar, who left Kiel at 8.",
        f"mid sentence {ITEMS[1][1].upper()}",
        "A train leaves in summer and the open sea is far from the old valley of seven rivers.",
        None, "", "Too short", "x " * 50000 + ITEMS[1][1],
    ]
    assert found(spark, texts) == {(0, 1): False, (1, 1): True, (3, 2): False, (7, 3): False, (8, 2): False}


def test_any_consistent_passage_counts_and_only_where_it_agrees(spark):
    inconsistent = "A train leaves Bonn at 7 and drives 95 miles before it meets Omar, who left Kiel at 8."
    texts = [
        f"{inconsistent} {ITEMS[0][1]}",
        f"{ITEMS[0][1]} {inconsistent}",
        f"{inconsistent} {inconsistent}",
        "A train leaves Lyon at 9 and drives 120 km before it slowly meets Anna, who left Lyon at 10.",
        "A train leaves Lyon at 9 and drives 120 km before it meets Anna, who left. In Kiel at 11 Omar met Lena.",
    ]
    assert found(spark, texts) == {(0, 1): False, (1, 1): False, (3, 1): False, (4, 1): False}


def test_items_of_mostly_slots_and_short_ones_are_found_by_their_words(spark):
    items = [(1, "Compute 12 + 7 * 3 - 5"), (2, "Anna, Omar, Lena, Paul, Maria, Ivan"), (3, "Who wrote Faust?"), (4, "3 5 7 9 11 13 15 17"),
             (5, "Solve 3 + 4 = x now"), (6, "?")]
    texts = ["Now please Compute 12 + 7 * 3 - 5 and write it down", "They are Anna, Omar, Lena, Paul, Maria, Ivan.", "Tell me: who wrote Faust?",
             "3 5 7 9 11 13 15 17", "Compute 11 + 8 * 2 - 6", "3 5 8 10 12 14 16 18", "please Solve 3 + 4 = x now", "who wrote it?"]
    assert found(spark, texts, items) == {(0, 1): False, (1, 2): False, (2, 3): False, (3, 4): False, (6, 5): False}


def test_a_changed_word_and_a_long_excerpt_are_found(spark):
    long = " ".join(f"{a}{b}" for a in "bcdfghklmnprst" for b in ("ana", "elo", "iru", "omi", "ute", "ysa", "avo", "eki", "ina", "olu", "uba", "yde", "aro", "esi"))
    items = [*ITEMS, (5, long)]
    words = ITEMS[1][1].split()
    texts = [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in range(len(words))]
    texts += [" ".join([*words[:8], "added", *words[8:]]), "Before it. " + " ".join(long.split()[50:150]) + " and after", " ".join(long.split()[50:60]),
              " ".join(words[:8]) + " and nothing else of it"]
    n = len(words)
    assert found(spark, texts, items) == {(i, 2): False for i in range(n + 1)} | {(n + 1, 5): False}


def test_repeated_ids_and_passages_give_one_row(spark):
    docs = spark.createDataFrame([(1, ITEMS[1][1] * 3), (1, ITEMS[1][1]), (None, ITEMS[1][1])], "doc_id long, text string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()] == [(1, 2)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert benchmark_matches(none, bench).count() == 0
    some = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    assert without_benchmark(some, bench.limit(0)).count() == 1
