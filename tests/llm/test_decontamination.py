"""Edit distance against brute force, recall on edited items, and clean documents."""

import random

import numpy as np

from salesmart.llm.decontamination import closest, drop_contaminated, find_benchmark_passages


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def test_closest_part_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item, text = rng.integers(0, 4, rng.integers(1, 6)), rng.integers(0, 4, rng.integers(0, 9))
        parts = [edit_distance(item, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1)]
        edits, start, end = closest(item, text)
        assert edits == min(parts) == edit_distance(item, text[start:end])


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = [] if rng.random() < 0.3 else [f"new{rng.getrandbits(40)}"]
    return words


def test_recall_on_edited_items_and_clean_documents(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "and", *(f"word{k}" for k in range(9000))]
    prose = lambda n: [rng.choice(vocabulary[:3] if rng.random() < 0.4 else vocabulary) for _ in range(n)]
    items = [prose(rng.randint(8, 60)) for _ in range(100)]
    docs, planted = [], set()
    for i in range(600):
        words = prose(rng.randint(0, 300))
        if i % 2:
            item = rng.randrange(100)
            at = rng.randint(0, len(words))
            words[at:at] = edited(rng, items[item], int(0.2 * len(items[item])))
            planted.add((i, item))
        docs.append((i, " ".join(words).upper() if i % 3 else ", ".join(words), "x"))
    docs += [(1000, None, "x"), (1001, "", "x"), (None, " ".join(items[0]), "x"), (1002, "of the " * 50_000, "x")]
    items = [(i, " ".join(w), 1) for i, w in enumerate(items)] + [(100, None, 1), (101, "", 1), (102, "of the and", 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string, doc_id int")
    rows = find_benchmark_passages(table, benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert len(found & planted) >= 0.97 * len(planted)
    assert found - planted == {(None, 0)}
    kept = drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs} - {r.doc_id for r in rows}
    assert find_benchmark_passages(table, benchmark.limit(0)).collect() == []
    assert find_benchmark_passages(table.limit(0), benchmark).collect() == []


def test_recall_on_long_items(spark):
    rng = random.Random(5)
    prose = lambda n: [f"word{rng.randrange(9000)}" for _ in range(n)]
    items = [prose(size) for size in (200, 500, 1000) for _ in range(20)]
    docs = [(i, " ".join(prose(50) + edited(rng, item, int(0.2 * len(item))) + prose(50))) for i, item in enumerate(items)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in find_benchmark_passages(table, benchmark).collect()]
    assert len(found) == len(set(found)) and all(doc == item for doc, item in found)
    for size in range(3):
        assert sum(doc // 20 == size for doc, _ in found) >= 19


def test_short_unspaced_and_repeated_items(spark):
    items = [(0, "Which planet is largest?"), (1, "人工智能正在改变我们的世界"), (2, "one two three four five six seven eight nine ten"), (3, "only three words")]
    docs = [
        (0, "He asked: which planet is LARGEST, and left."), (1, "which planet was largest"), (2, "有人说人工智能正在改变我们的世界。真的吗"),
        (3, "人工智能改变了我们的生活方式"), (4, ("one two three four five six seven eight nine ten. " * 3)), (5, "only three words"),
    ]
    found = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (2, 1), (4, 2), (4, 2), (4, 2)]
    assert sorted(r.start for r in found if r.doc_id == 4) == [0, 10, 20]
