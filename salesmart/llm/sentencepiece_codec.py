"""Encoding text into SentencePiece pieces by Viterbi search, and decoding it exactly.

A text is cut into words, each a run of spaces and what follows it; no piece
of the supported vocabularies continues past that.  The distinct words of a
slice of texts are encoded together: hashes of all their substrings probe the
sorted piece keys, and words of equal length advance through the search side
by side, one character at a time, with the best last piece stored per position.

The segmentation has the highest sum of piece scores.  For a vocabulary that
was built by merges this can differ from the order in which merges would apply.
Characters without a piece become byte pieces, so decoding always returns the
original text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import mix, slices
from salesmart.sources.tables import read_table

_SPACE = "▁"
_WORD = re.compile(" +[^ ]*|[^ ]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
_SLICE_BYTES = 8 << 20
_TABLE_CHARS = 1 << 18
_NOTHING = np.iinfo(np.int32).min
#: A character without a piece costs this much more than the least likely piece.
_UNKNOWN_COST = 10.0
_RANK_SHIFT = 500


class Vocabulary(NamedTuple):
    """What each id spells and scores, piece hashes in order with their ids, and the ids of the 256 byte pieces."""

    spelled: list[bytes]
    scores: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    known: np.ndarray
    byte_ids: np.ndarray
    longest: int


def _extend(total: np.ndarray, letters: np.ndarray) -> np.ndarray:
    return total * _FACTOR + letters + np.uint64(1)


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def vocabulary(pieces: list[str], scores: list[float], byte_ids: list[int], skipped: Iterable[int] = ()) -> Vocabulary:
    """Prepare a vocabulary; ``skipped`` ids (control pieces) are never produced."""
    bad = [p for p in pieces if _SPACE in p.lstrip(_SPACE)]
    if bad:
        raise ValueError(f"pieces that continue past a word are not supported: {bad[:3]}")
    left_out = {*byte_ids, *skipped}
    ids = np.array([i for i in range(len(pieces)) if i not in left_out and pieces[i]], np.int64)
    keys = np.zeros(len(ids), np.uint64)
    for k, i in enumerate(ids):
        total = np.zeros(1, np.uint64)
        for letter in _letters(pieces[i]).astype(np.uint64):
            total = _extend(total, letter)
        keys[k] = total[0]
    keys = mix(keys)
    order = np.argsort(keys)
    known = np.zeros(1 << _FILTER_BITS, bool)
    known[keys >> np.uint64(64 - _FILTER_BITS)] = True
    spelled = [p.replace(_SPACE, " ").encode() for p in pieces]
    for b, i in enumerate(byte_ids):
        spelled[i] = bytes([b])
    return Vocabulary(
        spelled, np.array(scores, float), keys[order], ids[order], known, np.array(byte_ids), max(len(pieces[i]) for i in ids)
    )


def load_vocabulary(model_file: str, ranked: bool = True) -> Vocabulary:
    """Read a SentencePiece model with byte pieces.

    The scores of a vocabulary built by merges are negative ranks.  With
    ``ranked`` they become log-likelihoods that fall off as word frequencies do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    every = range(model.vocab_size())
    return vocabulary(
        [model.id_to_piece(i) for i in every],
        [-log(_RANK_SHIFT - model.get_score(i)) if ranked else model.get_score(i) for i in every],
        [i for i in every if model.is_byte(i)],
        [i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)],
    )


def _substring_pieces(letters: np.ndarray, room: np.ndarray, known: Vocabulary) -> np.ndarray:
    """The piece that starts at each character, by length - 1; -1 where there is none."""
    found = np.full((len(letters), known.longest), -1, np.int32)
    total = np.zeros(len(letters), np.uint64)
    for size in range(min(known.longest, int(room.max(initial=0)))):
        total = _extend(total[: len(letters) - size], letters[size:])
        key = mix(total)
        at = np.flatnonzero((room[: len(key)] > size) & known.known[key >> np.uint64(64 - _FILTER_BITS)])
        slot = np.minimum(np.searchsorted(known.keys, key[at]), len(known.keys) - 1)
        hit = known.keys[slot] == key[at]
        found[at[hit], size] = known.ids[slot[hit]]
    return found


def encode_words(words: list[str], known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece ids of distinct words, one word after the other: ids, and each word's first one and count.

    Words of equal length are worked on together, as many at a time as fit a work table.
    """
    sizes = np.array([len(w) for w in words], np.int64)
    order = np.argsort(sizes, kind="stable")
    ends = np.cumsum(sizes[order])
    ids, counts, at = [np.zeros(0, np.int32)], np.zeros(len(words), np.int64), 0
    while at < len(order):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _TABLE_CHARS, "right")))
        some = order[at:stop]
        for members, found, count in _encode_some([words[i] for i in some], sizes[some], known):
            ids.append(found)
            counts[some[members]] = count
        at = stop
    begins = np.zeros(len(words), np.int64)
    begins[order] = np.cumsum(counts[order]) - counts[order]
    return np.concatenate(ids), begins, counts


def _encode_some(
    words: list[str], sizes: np.ndarray, known: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Encode words that are ordered by length; yields the words of each length, their ids and counts."""
    raw = _letters("".join(words))
    # a space is written as its mark; the mark itself has no piece and is written as bytes
    letters = np.where(raw == ord(" "), ord(_SPACE), np.where(raw == ord(_SPACE), 0x110000, raw)).astype(np.uint64)
    ends = np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(len(letters))
    piece = _substring_pieces(letters, room, known)
    cost = np.where(piece >= 0, known.scores[piece], -np.inf).astype(np.float32)
    missing = piece[:, 0] < 0
    cost[missing, 0] = known.scores.min() - _UNKNOWN_COST
    piece[missing, 0] = -1 - raw[missing].astype(np.int32)
    for size in np.unique(sizes):
        members = np.flatnonzero(sizes == size)
        first, each = ends[members] - size, np.arange(len(members))
        # words of one length lie side by side: cost by start, length and word
        steps_cost = np.ascontiguousarray(cost[first[0] : ends[members[-1]]].reshape(len(members), size, -1).transpose(1, 2, 0))
        usable = np.isfinite(steps_cost).any(axis=2)
        best = np.zeros((size + 1, len(members)), np.float32)
        last = np.ones((size + 1, len(members)), np.int8)
        for end in range(1, size + 1):
            best[end] = best[end - 1] + steps_cost[end - 1, 0]
            for length in range(2, min(end, known.longest) + 1):
                if usable[end - length, length - 1]:
                    total = best[end - length] + steps_cost[end - length, length - 1]
                    better = total > best[end]
                    np.copyto(best[end], total, where=better)
                    np.copyto(last[end], length, where=better)
        # follow the stored lengths back from the end of all words at once
        steps, end = [], np.full(len(members), size)
        while (end > 0).any():
            length = last[end, each]
            at = np.maximum(end - length, 0)
            steps.append(np.where(end > 0, piece[first + at, length - 1], _NOTHING))
            end = np.where(end > 0, at, 0)
        ids = np.stack(steps[::-1], axis=1)
        filled = ids != _NOTHING
        yield members, *_with_bytes(ids[filled], filled.sum(axis=1), known)


def _with_bytes(ids: np.ndarray, counts: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace each negative id, a character without a piece, by the pieces of its bytes."""
    if not (ids < 0).any():
        return ids, counts
    letters, which = np.unique(ids[ids < 0], return_inverse=True)
    spelled = [known.byte_ids[list(chr(-1 - i).encode("utf-8", "surrogatepass"))] for i in letters]
    size = np.ones(len(ids), np.int64)
    size[ids < 0] = np.array([len(b) for b in spelled])[which]
    out = np.repeat(ids, size)
    out[out < 0] = np.concatenate([spelled[i] for i in which])
    owner = np.repeat(np.arange(len(counts)), counts)
    return out, np.bincount(owner, size, len(counts)).astype(np.int64)


def encode_texts(texts: list[str], known: Vocabulary) -> list[np.ndarray]:
    """Piece ids of each text.  As the vocabularies expect, a text is encoded with one space before it."""
    number: dict[str, int] = {}
    cut = [[number.setdefault(w, len(number)) for w in _WORD.findall(" " + t)] if t else [] for t in texts]
    ids, begins, counts = encode_words(list(number), known)
    out = []
    for words in cut:
        size = counts[words]
        offsets = np.repeat(begins[words] - np.cumsum(size) + size, size) + np.arange(size.sum())
        out.append(ids[offsets])
    return out


def decode_pieces(ids: Iterable[int], known: Vocabulary) -> str:
    """The text that was encoded as these pieces."""
    return b"".join([known.spelled[i] for i in ids]).decode("utf-8", "surrogatepass")[1:]


def decoded(spark: SparkSession, ids: Column, known: Vocabulary) -> Column:
    """The text column behind a column of piece ids."""
    shared = spark.sparkContext.broadcast(known)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else decode_pieces(r.tolist(), shared.value) for r in rows], index=rows.index, dtype=object)

    return decode(ids)


def tokenized(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Piece ids of every document, read back into text as a check.

    Returns the id, ``pieces``, ``n_pieces`` and ``exact`` (the decoded text
    equals the original).  An empty text has no pieces.  All but the id are
    null for a null text.  Repeated rows each get a row; other columns are
    ignored.  A task works on a few megabytes of text, or one text, at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part, _, _ in slices(batches, limit=_SLICE_BYTES):
            texts = part.column("text").to_pylist()
            ids = encode_texts([t or "" for t in texts], known)
            exact = [None if t is None else decode_pieces(i.tolist(), known) == t for t, i in zip(texts, ids)]
            missing, sizes = part.column("text").is_null(), np.array([len(i) for i in ids])
            pieces = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(ids), pa.int32()), mask=missing
            )
            counts = pa.array(sizes, pa.int32(), mask=missing.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pieces, counts, pa.array(exact, pa.bool_())], ["id", "pieces", "n_pieces", "exact"]
            )

    schema = f"id {dict(rows.dtypes)['id']}, pieces array<int>, n_pieces int, exact boolean"
    return rows.mapInArrow(code, schema).withColumnRenamed("id", id_column)


def tokenized_job(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document; the model defaults to the 32k vocabulary in the folder TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokenized(read_table(spark, tables_dir, "documents"), model_file)
