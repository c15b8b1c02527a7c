"""Passage removal against a brute-force comparison of all word runs."""

import random

import pyarrow as pa

from salesmart.llm.substring_dedup import _dealt_runs, remove_repeated_passages


def brute_force(rows, window):
    key = lambda i: float("inf") if i is None else i
    words = [(key(i), (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            run = tuple(w[k : k + window])
            first[run] = min(first.get(run, i), i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out)


def result(spark, rows, window, partitions=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, hashes int")
    found = remove_repeated_passages(docs.repartition(partitions), window).collect()
    key = lambda i: float("inf") if i is None else i
    for r in found:
        assert all(a["end"] < b["start"] for a, b in zip(r.removed, r.removed[1:])), "intervals are maximal"
    return sorted((key(r.doc_id), r.n_words, sum(x["end"] - x["start"] for x in r.removed), r.kept_text) for r in found)


def test_matches_brute_force_on_shared_passages(spark):
    rng = random.Random(1)
    passages = [[rng.choice("a b c é x dd ee".split(" ")) for _ in range(rng.randint(2, 9))] for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [w for _ in range(rng.randint(0, 5)) for w in rng.choice(passages)]
        rows.append((i, rng.choice([" ", "\n", "  \t"]).join(parts)))
    # odd rows: null and empty texts, a missing id, a repeated row, one very long text
    rows += [(150, None), (151, ""), (152, "  \n"), (None, rows[7][1]), rows[9], (153, "a b c dd " * 30_000)]
    for window in (1, 4, 6):
        assert result(spark, [(*r, "x", 1) for r in rows], window) == brute_force(rows, window)


def test_exact_copies_and_empty_table(spark):
    text = " ".join(f"w{k}" for k in range(20))
    found = result(spark, [(i, text, "x", 1) for i in range(300)], 13, partitions=5)
    assert [r[2] for r in found] == [0] + [20] * 299
    assert result(spark, [], 13) == []


def test_copies_of_a_common_passage_are_spread_over_the_groups():
    text = " ".join(f"w{k}" for k in range(13))
    docs = pa.RecordBatch.from_pydict({"key": list(range(3000)), "text": [text] * 3000})
    (dealt,) = _dealt_runs([docs], 13, 5, 30)
    assert sum(len(ids) for ids in dealt.column("ids").to_pylist()) == 1
    sizes = [len(ids) for ids in dealt.column("later_ids").to_pylist()]
    assert sum(sizes) == 2999 and max(sizes) < 200
