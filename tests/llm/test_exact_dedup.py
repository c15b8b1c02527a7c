"""The cuckoo index against a set, and duplicate groups against brute force."""

import random
from hashlib import sha256

import numpy as np

from salesmart.llm.exact_dedup import CuckooIndex, exact_duplicates


def test_index_behaves_like_a_set():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, (6000, 4), dtype=np.uint64)
    keys[:, 0] &= np.uint64(0xFFFFFFFFFFFF000F)  # few fingerprints, so that most hits need verification
    index, live = CuckooIndex(buckets=4), set()
    for step in range(60):
        some = rng.choice(6000, 300, replace=False)
        found = index.find(keys[some])
        assert {int(k) for k in some[found >= 0]} == live & {int(k) for k in some}
        assert (index.digests[found[found >= 0]] == keys[some[found >= 0]]).all()
        if step % 3 == 2:
            index.delete(keys[some])
            live -= {int(k) for k in some}
        else:
            index.insert(keys[some[found < 0]])
            live |= {int(k) for k in some}
    assert index.live.sum() == len(live)


def brute_force(rows):
    key = lambda i: float("-inf") if i is None else i
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(lower(t), []).append(key(i))
    return sorted(
        (key(i), max(groups[lower(t)]), len(groups[lower(t)]), key(i) == max(groups[lower(t)]),
         sha256(lower(t).encode()).hexdigest())
        for i, t in rows
    )


def test_documents(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a B", "A b", "É", "é", "", None, f"own {i}"])) for i in range(2000)]
    rows += [(None, "a b"), (None, "alone"), rows[3], (5000, "x" * 3_000_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    key = lambda i: float("-inf") if i is None else i
    found = exact_duplicates(docs.repartition(5)).collect()
    assert sorted((key(r[0]), key(r[1]), *r[2:]) for r in found) == brute_force(rows)
    assert exact_duplicates(docs.limit(0)).collect() == []


def test_withdrawn_texts_are_not_kept(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], "doc_id long, text string")
    found = exact_duplicates(docs, withdrawn=spark.createDataFrame([("A",), ("none",)], "text string"))
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in found.collect()) == [(1, None, False), (2, None, False), (3, 3, True)]
