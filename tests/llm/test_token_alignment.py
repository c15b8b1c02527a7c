"""Token alignment against both tokenizers run on whole texts, with all links counted one by one."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from salesmart.llm.token_alignment import aligned_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

ODD = [
    None, "", " ", "  ", " \n ", "a", "a ", "a  \n  b \t c", "<|endoftext|> x<|endoftext|>", "a▁b", "<0x41> <s> </s> <unk>",
    "漢字とかな 한국어 \U0001f600‍\U0001f525 ﷽", "x\x00y \x1c z", "aaaa" * 500, "don't we'll I'M", "{\r\n} );\r", "\xa0 \xa0a  b　 c",
]


def slow(rows):
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    spelled = lambda piece: bytes([int(piece[3:5], 16)]) if piece[:3] == "<0x" and len(piece) == 6 else piece.replace("▁", " ").encode()
    documents, counts = [], Counter()
    for i, text in rows:
        whole, groups = " " + (text or ""), []
        if text:
            a = first.encode(whole, add_special_tokens=False)
            b = second.encode(text)
            b_ends, a_ends, at = [], [], 0
            for piece in b:
                at += len(spelled(second.id_to_piece(piece)))
                b_ends.append(at)
            if b"".join(spelled(second.id_to_piece(p)) for p in b) == whole.encode():
                at = 0
                for token in a.tokens:  # one letter for every byte
                    at += len(token)
                    a_ends.append(at)
                assert at == len(whole.encode())
                last = 0
                for end in sorted(set(a_ends) & set(b_ends)):
                    groups.append(([t for t, e in zip(a.ids, a_ends) if last < e <= end], [p for p, e in zip(b, b_ends) if last < e <= end]))
                    last = end
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        documents.append((i, groups, links))
        counts.update(links.keys())
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    return [
        (
            i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
            sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]]),
            sum(n * counts[pair] for pair, n in links.items()),
            sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups).encode()).hexdigest() if groups else "",
        )
        for i, groups, links in documents
    ]


@pytest.mark.parametrize("parts", [1, 64])
def test_alignment(spark, parts):
    rng = random.Random(5)
    parts_of_text = ["the", "token", "izers", " ", " ", "  ", "\n", "é", "Übermut", ",", ".", "'s", "12", "▂", "un", "likely"]
    texts = ODD + ["".join(rng.choices(parts_of_text, k=rng.randint(1, 40))) for _ in range(300)]
    rows = list(enumerate(texts)) + [(20, texts[20]), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, slice string").repartition(4)
    key = lambda row: (row[0] is None, row[0] or 0, row[1:])
    found = aligned_tokens(docs, *FILES, parts=parts).collect()
    for got, expected in zip(sorted(map(tuple, found), key=key), sorted(slow(rows), key=key), strict=True):
        assert got == expected


def test_no_documents(spark):
    assert aligned_tokens(spark.createDataFrame([], "doc_id string, text string"), *FILES).collect() == []
