"""Fingerprints, BK-tree links and groups against brute force."""

import random

import numpy as np
from xxhash import xxh64

from salesmart.llm.graph import components
from salesmart.llm.simhash import BKTree, _links, fingerprint, fingerprint_links, near_duplicates


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxh64(b" ".join(s), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(points, linked):
    root = list(range(len(points)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(points)):
        for j in range(i):
            if linked(points[i], points[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return [top(i) for i in range(len(points))]


def near_points(rng, count):
    """Fingerprints scattered around a few centres, so that chains and dense clusters arise."""
    centres = [rng.getrandbits(64) for _ in range(count // 40)]
    points = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(40)}
    return sorted(points | {0, 1, 2**64 - 1})


def test_tree_finds_every_neighbour():
    points = np.array(near_points(random.Random(2), 600), np.uint64)
    found = {(int(a), int(b)) for q, p in BKTree(points).within(3) for a, b in zip(q, p)}
    apart = np.bitwise_count(points[:, None] ^ points[None, :])
    assert found == set(zip(*map(lambda x: x.tolist(), np.nonzero(apart <= 3))))


def test_links_connect_exactly_the_near_points():
    points = near_points(random.Random(3), 400)
    near, lead = _links(np.array(points, np.uint64), 3)
    root = list(range(len(points)))
    for a, b in zip(near, lead):
        root[a] = b
    assert root == groups(points, lambda a, b: (a ^ b).bit_count() <= 3)


def test_shards_and_components_lose_no_link(spark):
    points = near_points(random.Random(4), 400)
    signed = [p - 2**64 if p >= 2**63 else p for p in points]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"), 3)
    root = {r.node: r.root for r in components(links).collect()}
    ordered = sorted(signed)
    expected = groups(ordered, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    assert [root.get(p, p) for p in ordered] == [ordered[i] for i in expected]


def test_components_of_a_long_chain(spark):
    nodes = list(range(200))
    random.Random(5).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    assert sorted(map(tuple, components(links).collect())) == [(n, 0) for n in range(1, 200)]


def test_documents(spark):
    rng = random.Random(6)
    words = [f"W{rng.randint(0, 999)}É" for _ in range(400)]
    near = words.copy()
    near[200] = "other"
    rows = [(5, " ".join(words)), (3, " ".join(near)), (9, "\n".join(words).replace("W", "w")), (4, None), (8, " \t"),
            (None, "one two"), (7, "one TWO"), (2, "a b c d"), (2, "a b c d"), (1, "long words " * 50_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, print string")
    found = near_duplicates(docs.repartition(3)).collect()
    assert len(found) == len(rows)
    for i, text in rows[:-1]:
        assert (i, f"{slow_fingerprint(text):016x}") in {(r.doc_id, r.fingerprint) for r in found}
    group = {r.doc_id: r.component_id for r in found}
    assert (group[5], group[3], group[9]) == (3, 3, 3)
    assert (group[4], group[8], group[7], group[None], group[2], group[1]) == (4, 4, 7, 7, 2, 1)
    assert near_duplicates(docs.limit(0)).collect() == []
    assert fingerprint("a b c d e") == slow_fingerprint("a b c d e")
