"""Token counts against the tokenizer itself, run on every whole text."""

import os
import random

import pytest

from salesmart.llm.token_counts import load_tokenizer, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD = [
    None, "", " \n\t ", "It's the boys' 42nd, they'll go.", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "é ́e ≠",
    "one two three\x1cfour\x85five", "ΑΣ ΣΑΣ İstanbul ǅ", "漢字とかな 한국어 \U0001f600‍\U0001f525", "x" * 50_000, "word " * 3000, "\x00 ﻿",
]


@pytest.mark.parametrize("common", [0, 5, 1000])
def test_counts_equal_the_tokenizer(spark, common):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab'é.,1 \n<|>") for _ in range(rng.randint(0, 60))) for _ in range(200)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(3, texts[3], "x"), (None, "no id", "x"), (None, "no id", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pretoken string").repartition(4)
    found = token_counts(docs, FILE, limit=100, common=common)
    key = lambda row: (row[0] is None, *(value or 0 for value in row))
    tokenizer = load_tokenizer(FILE)
    slow = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    sizes = [(i, len((t or "").encode()), slow(t)) for i, t, _ in rows]
    assert sorted(map(tuple, found.collect()), key=key) == sorted([(*s, s[2] > 100) for s in sizes], key=key)


def test_no_documents(spark):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


def test_refuses_a_tokenizer_that_keeps_white_space():
    with pytest.raises(ValueError):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
