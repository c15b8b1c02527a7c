"""Viterbi segmentation against brute force over all segmentations, and exact round trips."""

import os
import random

import pytest

from salesmart.llm import sentencepiece_codec as codec

TEXTS = ["", " ", "plain words", "  two  spaces ", "tab\tand\nline\r\n", "mark ▁▁ in text", "Ünïcödé 漢字 😀",
         "ends with space   ", "<s> </s> <0x41>", "\u0000 zero", "a" * 5000, "it's 100% sure."]


@pytest.fixture(scope="module")
def known():
    return codec.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_round_trip(known, monkeypatch):
    for size in (codec._TABLE_CHARS, 7):
        monkeypatch.setattr(codec, "_TABLE_CHARS", size)
        for text, ids in zip(TEXTS, codec.encode_texts(TEXTS, known)):
            assert codec.decode_pieces(ids.tolist(), known) == text


def test_best_segmentation_matches_brute_force():
    rng = random.Random(1)
    pieces = sorted({"".join(rng.choice("ab▁c") for _ in range(rng.randint(1, 4))) for _ in range(60)})
    pieces = [p for p in pieces if "▁" not in p.lstrip("▁")]
    scores = [-rng.random() * 9 for _ in pieces]
    bytes_ = list(range(len(pieces), len(pieces) + 256))
    known = codec.vocabulary(pieces + [f"<{b}>" for b in range(256)], scores + [-9.0] * 256, bytes_)
    value = dict(zip(pieces, scores))
    unknown = min(scores + [-9.0]) - 10

    def best(word):
        options = [0.0]
        for end in range(1, len(word) + 1):
            options.append(max(
                options[start] + value.get(word[start:end], unknown if end - start == 1 else float("-inf")) for start in range(end)
            ))
        return options[-1]

    words = ["".join(rng.choice("abcd") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    for word, ids in zip(words, codec.encode_texts(words, known)):
        total = sum(known.scores[i] if i < len(pieces) else unknown for i in ids)
        assert abs(total - best("▁" + word)) < 1e-3


def test_documents(spark, known):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (99, None, 1), (98, "word " * 300_000, 1), (98, "again", 1)]
    docs = spark.createDataFrame([r for r in rows if r[1] != "\u0000 zero"], "doc_id long, text string, pieces int")
    coded = codec.tokenized(docs, model)
    found = coded.collect()
    texts = [r.text for r in coded.select(codec.decoded(spark, coded["pieces"], known).alias("text")).collect()]
    assert sorted(texts, key=str) == sorted((r.text for r in docs.collect()), key=str)
    assert len(found) == docs.count()
    assert {r.exact for r in found if r.doc_id != 99} == {True}
    assert [tuple(r)[1:] for r in found if r.doc_id == 99] == [(None, None, None)]
    assert codec.tokenized(docs.limit(0), model).collect() == []
