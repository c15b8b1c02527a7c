"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from salesmart.llm.spelling_variants import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def brute_force(texts, ratio=10):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return rows


def test_all_words(spark):
    rng = random.Random(4)
    texts = [None, "", "...", "x" * 100_000]
    for size in (7, 7, 8, 9, 13, 20):
        word, uses = "".join(rng.choice("abÉé") for _ in range(size)), 2000
        while uses >= 2:  # a chain of ever rarer variants, and others around each of them
            texts += [word + " "] * uses
            for _ in range(12):
                at, letter = rng.randrange(len(word) + 1), rng.choice("abÉé")
                changed = word[:at] + rng.choice(["", letter]) + word[at + rng.randint(0, 1):]
                texts += [changed.title() + ", " + changed] * rng.randint(1, 3)
            word, uses = changed, uses // rng.choice([3, 12])
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    expected = brute_force(texts)
    assert any(form and form != root for _, form, root, *_ in expected)
    found = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "text string")).collect() == []
