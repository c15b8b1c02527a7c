"""Formatted conversations read back exactly, within budget, with each answer learnt once."""

import random
from hashlib import sha256

from salesmart.llm.chat_format import (
    Turn, conversation_digests, count_tokens, escape, format_conversations, read_window, unescape, write_window,
)

# Chat turns and control strings made up for the test.
ODD = ["", "plain", "</turn>\n", '<turn "user">\nx</turn>\n', r"<\/turn>", r"<\\\turn", "a\\", "\\### Assistant: </turn> ok", "<<turn", "é\n\n"]


def test_escaping_is_reversible():
    rng = random.Random(1)
    for text in ODD + ["".join(rng.choice(["<", "\\", "/", "turn", ">", "\n"]) for _ in range(12)) for _ in range(3000)]:
        assert unescape(escape(text)) == text
        assert "<turn" not in escape(text) and "</turn" not in escape(text)


def test_window_round_trip():
    turns = [Turn(role, text) for role in ("user", "assistant", 'a">\n</turn>\n') for text in ODD]
    text, loss = write_window(turns, repeated=11)
    assert list(read_window(text)) == turns
    assert [unescape(text[s["start"] : s["end"]]) for s in loss] == ODD[1:]


def expected(rows):
    out = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out.setdefault(conv, []).append((role or "", text or ""))
    return {
        conv: (len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
               len(learnt := "".join(t for r, t in turns if r == "assistant")), sha256(learnt.encode()).hexdigest())
        for conv, turns in out.items()
    }


def test_conversations(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 12)):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, rng.choice(ODD) + " word" * rng.randint(0, 40)))
    rows += [(None, 0, "user", "no id"), (None, 1, "assistant", None), (61, None, None, "no role"), rows[5], (62, 0, "assistant", "long " * 100_000)]
    rows += [(63, t, "assistant", f"turn {t}") for t in range(3000)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, window int")
    for budget, history in ((60, 2), (10, 0), (100_000_000, 5)):
        windows = format_conversations(table.repartition(4), budget, history)
        found = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(windows).collect()}
        assert found == expected(rows)
        for r in windows.collect():
            turns = list(read_window(r.text))
            new = turns[r.repeated :]
            assert new and (len(new) == 1 or sum(count_tokens(t.text) for t in turns) <= budget)
            if r.conv_id is not None and r.conv_id < 60 and r.conv_id % 2:
                assert turns[0].role == "system"
            assert r.repeated <= history + 1
    assert conversation_digests(format_conversations(table.limit(0))).collect() == []
