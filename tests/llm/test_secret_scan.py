"""Pattern spans against Python's matcher, and random keys told from ordinary strings."""

import random
import re
import string

from salesmart.llm.secret_scan import KINDS, find_secrets

PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def base_spans(text):
    found = [
        (m.start(), k, m.end()) for k, (_, p, keep) in enumerate(PATTERNS) for m in re.finditer(p, text or "") if keep(m)
    ]
    return sorted(found)


def test_patterns(spark):
    # Credentials and fragments of them, made up for the test.
    parts = ["token", "secret: token", " = abcdefgh", 'Api_Key="', "PASSWORD:", "x.y=z-1", "é😀", " ", "\n", "AKIA", "AKIA" + "Q7" * 9,
             "0f" * 12, "0f" * 11 + "x", "password='hunter22'", "passwd=ab", "'", ":", "=", "deadbeef" * 5, "AKIAAKIA" + "Z" * 15]
    rng = random.Random(1)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(1500)] + [None, "", "a " * 500_000 + "token=abcdef1"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "token=abcdefg", 1)] * 2, "doc_id long, text string, base int")
    found = find_secrets(docs).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        text = "token=abcdefg" if r.doc_id is None else texts[r.doc_id]
        assert [(s.start, s.kind, s.end) for s in r.base] == base_spans(text)
        assert {(s.start, s.kind) for s in r.base} <= {(s.start, s.kind) for s in r.spans}
    assert find_secrets(docs.limit(0)).collect() == []


def test_random_keys(spark):
    rng = random.Random(2)
    letters = string.ascii_letters + string.digits
    keys = ["".join(rng.choice(letters) for _ in range(rng.choice([32, 40, 64]))) for _ in range(300)]
    words = ["reader", "window", "table", "update", "section", "letter", "inner", "user"]
    plain = ["_".join(rng.choice(words) for _ in range(6)) + "_2" for _ in range(300)]
    rows = [(i, f"see {k} there") for i, k in enumerate(keys + plain)]
    found = {r.doc_id for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
             if any(KINDS[s.kind] == "random" for s in r.spans)}
    assert sum(i in found for i in range(300)) >= 0.9 * 300
    assert sum(i in found for i in range(300, 600)) <= 0.1 * 300
