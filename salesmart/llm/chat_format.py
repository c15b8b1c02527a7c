r"""Training windows of conversations, with a mask over the text that is learnt.

A conversation becomes one or more windows of whole turns that fit a token
budget.  Prefix sums of the turns' tokens decide where a window ends.  Every
window starts with the system turns that open the conversation, then repeats a
limited number of earlier turns as history, and continues with new turns.  Only
new assistant turns are under the loss mask, so each is learnt once.  A turn
that is longer than the budget gets a window of its own and stays whole.

A turn is written as ``<turn "role">\ntext</turn>\n``.  Where a text itself has
``<turn`` or ``</turn``, a backslash is put after the ``<``; if there are
backslashes already, one more is added.  Reading back takes one away, so every
text returns unchanged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_BUDGET = 2048
HISTORY_TURNS = 2
_MARK = re.compile(r"<(\\*/?turn)")
_ESCAPED = re.compile(r"<\\(\\*/?turn)")
_END = "</turn>\n"
_WORDS = re.compile(r"\w+|[^\w\s]")
_WINDOWS = "conv_id {kind}, window long, repeated long, text string, loss array<struct<start: long, end: long>>"


class Turn(NamedTuple):
    """One message of a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    """Make a text safe to stand inside a turn."""
    return _MARK.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"<\1", text)


def count_tokens(text: str) -> int:
    """Words and punctuation marks, with the turn's two marks."""
    return sum(1 for _ in _WORDS.finditer(text)) + 2


def write_window(turns: list[Turn], repeated: int) -> tuple[str, list[dict]]:
    """The text of a window and the spans of its new assistant texts."""
    parts, spans, at = [], [], 0
    for number, turn in enumerate(turns):
        head, body = f"<turn {json.dumps(turn.role)}>\n", escape(turn.text)
        if turn.role == "assistant" and number >= repeated:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, _END]
        at += len(head) + len(body) + len(_END)
    return "".join(parts), spans


def read_window(text: str) -> Iterator[Turn]:
    """The turns of a window's text."""
    at, decoder = 0, json.JSONDecoder()
    while at < len(text):
        role, at = decoder.raw_decode(text, at + len("<turn "))
        end = text.index(_END, at)
        yield Turn(role, unescape(text[at + len(">\n") : end]))
        at = end + len(_END)


class _Windows:
    """Cuts one conversation's turns into windows as they arrive; holds about one window of them."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: list[Turn] = []
        self.turns: list[Turn] = []
        self.sums = [0]  # tokens of the system turns and of self.turns, summed up to each turn
        self.repeated = 0

    def add(self, turn: Turn) -> Iterator[tuple[int, list[Turn]]]:
        tokens = count_tokens(turn.text)
        if self.sums[-1] + tokens > self.budget and len(self.turns) > self.repeated:
            yield self.flush()
            self._restart(tokens)
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + tokens)

    def flush(self) -> tuple[int, list[Turn]]:
        return self.repeated, self.turns

    def _restart(self, tokens: int) -> None:
        """Keep the opening system turns and as much history as leaves room for the next turn."""
        opening = next((i for i, t in enumerate(self.turns) if t.role != "system"), len(self.turns))
        room = self.budget - self.sums[opening] - tokens
        sums = np.array(self.sums)
        first = max(opening, len(self.turns) - self.history, int(np.searchsorted(sums, sums[-1] - room)))
        first = min(first, len(self.turns))
        kept = [*range(opening), *range(first, len(self.turns))]
        sizes = np.diff(sums)[kept]
        self.turns = [self.turns[i] for i in kept]
        self.sums = [0, *np.cumsum(sizes).tolist()]
        self.repeated = len(kept)


def format_conversations(
    turns: DataFrame, budget: int = TOKEN_BUDGET, history: int = HISTORY_TURNS
) -> DataFrame:
    """Training windows of all conversations, in order within each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    ordered by number, then role and text; a null number comes first, null
    texts and roles are empty, and repeated rows are turns of their own.  Rows
    with a null ``conv_id`` form one conversation.  Other columns are ignored.

    Returns ``conv_id``, ``window`` (from 0), ``repeated`` (how many turns the
    window repeats from earlier ones), ``text`` and ``loss`` (character spans
    to learn from, end exclusive).  A task reads a conversation turn by turn
    and never holds more than about a window of it.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, open_, number, out, size = None, None, 0, [], 0

        def written(window: tuple[int, list[Turn]]) -> None:
            nonlocal number, size
            repeated, found = window
            text, loss = write_window(found, repeated)
            out.append((current, number, repeated, text, loss))
            number, size = number + 1, size + len(text)

        def ready() -> pd.DataFrame:
            nonlocal out, size
            frame = pd.DataFrame(out, columns=["conv_id", "window", "repeated", "text", "loss"], dtype=object)
            out, size = [], 0
            return frame

        for batch in batches:
            ids = batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None)
            for id_, role, text in zip(ids, batch["role"], batch["text"]):
                if open_ is None or id_ != current:
                    if open_:
                        written(open_.flush())
                    current, open_, number = id_, _Windows(budget, history), 0
                for window in open_.add(Turn(role, text)):
                    written(window)
                if size > 4 << 20:
                    yield ready()
        if open_:
            written(open_.flush())
        yield ready()

    kind = dict(rows.dtypes)["conv_id"]
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInPandas(cut, _WINDOWS.format(kind=kind))
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: one row per conversation with digests of its turns and learnt texts.

    ``windows`` comes straight from ``format_conversations``, so that each
    conversation's windows follow one another.  Returns ``conv_id``,
    ``n_turns``, ``turns_sha256`` (role, newline, text, newline per turn),
    ``loss_chars``, ``loss_sha256`` (all text under the mask) and
    ``formatted_chars``.
    """

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        state, out = None, []

        def close() -> None:
            if state:
                out.append((state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]))

        for batch in batches:
            ids = batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None)
            for id_, window, repeated, text, loss in zip(ids, batch["window"], batch["repeated"], batch["text"], batch["loss"]):
                if window == 0:
                    close()
                    state = [id_, 0, sha256(), 0, sha256(), 0]
                for turn in list(read_window(text))[repeated:]:
                    state[1] += 1
                    state[2].update(f"{turn.role}\n{turn.text}\n".encode())
                for span in loss:
                    learnt = unescape(text[span["start"] : span["end"]])
                    state[3] += len(learnt)
                    state[4].update(learnt.encode())
                state[5] += len(text)
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=columns, dtype=object)
                out = []
        close()
        yield pd.DataFrame(out, columns=columns, dtype=object)

    kind = dict(windows.dtypes)["conv_id"]
    return windows.mapInPandas(
        read,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
