"""Align the tokens of two tokenizers, and count how many documents link each pair of token ids.

Tokens of both sides end at the same byte now and then.  These places cut a
document into groups, and all tokens of a group are linked to each other.
Counting the linked pairs needs more room than a task has, so it works with
compressed runs on disk and in the shuffle:

1. Documents are taken in slices of a few megabytes.  A slice reduces its
   pair-document records to one entry per pair, in the order of the first
   side's ids, and cuts them by radix into compressed runs.
2. Each partition merges its runs with a heap.  All entries of one id of the
   first side arrive together, which gives the totals of its pairs and their
   maximum.  They go back to every run at once.
3. Each slice adds up the totals that its documents ask for.

A run holds one entry per pair, however many documents of the slice share it,
so pairs that occur everywhere cost a few bytes per slice.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import merge
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.words import slices
from salesmart.session import fresh_run_dir
from salesmart.sources.tables import read_table

_SPACE = "▁"
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
# Neither side has a token that goes on over the first space after other text, so texts may be cut there.
_STRETCH = re.compile(r" [^ ]*+(?:(?<=\s) [^ ]*+)*+")
#: Stretches whose alignment a task remembers.
_REMEMBERED = 200_000
_FEW_LINKS = 64
#: Ids with their bits in reverse, so that the leading bits deal neighbouring ids to different parts.
_REVERSED = np.array([int(f"{i:016b}"[::-1], 2) for i in range(1 << 16)], np.uint32)


class Aligned(NamedTuple):
    """Alignment of one stretch of text; pairs and how often each is linked are packed as 32-bit numbers."""

    groups: str
    n_a: int
    n_b: int
    n_groups: int
    pairs: bytes
    times: bytes


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Aligner:
    """A byte-level tokenizer (side A) and a SentencePiece model (side B) over the same text."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        if max(self.a.get_vocab_size(), self.b.vocab_size()) > 1 << 16:
            raise ValueError("only vocabularies of up to 65,536 tokens can be aligned")
        letters = _byte_letters()
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(letters[c] for c in entry if c in letters) for entry in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        spelled = [_BYTE_PIECE.fullmatch(piece) for piece in pieces]
        self.b_bytes = [
            bytes([int(byte[1], 16)]) if byte else piece.replace(_SPACE, " ").encode() for piece, byte in zip(pieces, spelled)
        ]
        self.known: dict[str, Aligned | None] = {}

    def align(self, stretches: list[str]) -> list[Aligned | None]:
        """Alignment of each stretch, which starts with a space; None where the tokens do not spell it."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = [text for text in stretches if text not in self.known]
        first = self.a.encode_batch_fast(new, add_special_tokens=False)
        second = self.b.encode([text[1:] for text in new], num_threads=1)  # the model adds the space itself
        for text, a, b in zip(new, first, second):
            self.known[text] = self._link(text.encode(), a.ids, b if text != " " else [self.b.piece_to_id(_SPACE)])
        return [self.known[text] for text in stretches]

    def _link(self, text: bytes, a: list[int], b: list[int]) -> Aligned | None:
        a_bytes, b_bytes = self.a_bytes, self.b_bytes
        if b"".join([a_bytes[i] for i in a]) != text or b"".join([b_bytes[i] for i in b]) != text:
            return None
        groups, pairs, times = [], [], []
        a_from = b_from = b_to = a_end = b_end = 0
        for a_to, token in enumerate(a, 1):
            a_end += len(a_bytes[token])
            while b_end < a_end:
                b_end += len(b_bytes[b[b_to]])
                b_to += 1
            if a_end == b_end:
                if a_to - a_from == b_to - b_from == 1:
                    groups.append(f"{token}|{b[b_from]}")
                    pairs.append(token << 16 | b[b_from])
                    times.append(1)
                else:
                    left, right = a[a_from:a_to], b[b_from:b_to]
                    groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                    # long groups repeat their tokens, and all their links one by one could be too many
                    many = len(left) * len(right) > _FEW_LINKS
                    left, right = [Counter(side).items() if many else [(i, 1) for i in side] for side in (left, right)]
                    for i, n in left:
                        for j, m in right:
                            pairs.append(i << 16 | j)
                            times.append(n * m)
                a_from, b_from = a_to, b_to
        return Aligned(";".join(groups), len(a), len(b), len(groups), array("I", pairs).tobytes(), array("I", times).tobytes())


def _pack(*columns: np.ndarray) -> bytes:
    """Compress columns of natural numbers, each in the smallest type that holds it."""
    small = [c.astype(np.min_scalar_type(int(c.max()) if len(c) else 0)) for c in columns]
    head = "".join(c.dtype.char for c in small).encode()
    return head + zstandard.compress(b"".join(c.tobytes() for c in small))


def _unpack(data: bytes, count: int) -> list[np.ndarray]:
    """The ``count`` columns that :func:`_pack` compressed; all have the same length."""
    kinds = [np.dtype(chr(c)) for c in data[:count]]
    raw = zstandard.decompress(data[count:])
    length = len(raw) // sum(kind.itemsize for kind in kinds)
    columns, at = [], 0
    for kind in kinds:
        columns.append(np.frombuffer(raw, kind, length, at).astype(np.int64))
        at += length * kind.itemsize
    return columns


class Records(NamedTuple):
    """Linked pairs of a slice in ascending order, the documents of each, and how often these link it."""

    pairs: np.ndarray
    spread: np.ndarray
    docs: np.ndarray
    times: np.ndarray


def _records(known: list[Aligned], used: np.ndarray, owner: np.ndarray) -> Records:
    """Reduce the links of the stretches ``used`` by the documents ``owner`` to one record per pair and document."""
    sizes = np.array([len(k.pairs) // 4 for k in known], np.int64)
    begins = np.cumsum(sizes) - sizes
    pairs = np.frombuffer(b"".join([k.pairs for k in known]), np.uint32)
    pairs = _REVERSED[pairs >> np.uint32(16)] << np.uint32(16) | pairs & np.uint32(0xFFFF)
    times = np.frombuffer(b"".join([k.times for k in known]), np.uint32)
    size = sizes[used]
    link = np.repeat(begins[used] - np.cumsum(size) + size, size) + np.arange(size.sum())
    key = pairs[link].astype(np.uint64) << np.uint64(32) | np.repeat(owner, size).astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    total = np.add.reduceat(times[link[order]].astype(np.int64), starts) if len(key) else np.zeros(0, np.int64)
    distinct, spread = np.unique(key[starts] >> np.uint64(32), return_counts=True)
    return Records(distinct.astype(np.int64), spread, (key[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64), total)


def _runs(found: Records, bits: int) -> Iterator[tuple[int, bytes]]:
    """Cut the pairs of a slice, with the number of documents of each, into one compressed run per part."""
    parts, begins = np.unique(found.pairs >> (32 - bits), return_index=True)
    for part, begin, end in zip(parts.tolist(), begins, np.append(begins[1:], len(found.pairs))):
        yield part, _pack(found.pairs[begin:end], found.spread[begin:end])


def _align_slices(docs: DataFrame, byte_file: str, piece_file: str, bits: int) -> DataFrame:
    """For every slice of ``docs`` (id, text) one row with its documents, and one row for each of its runs."""
    kind = dict(docs.dtypes)["id"]

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, piece_file)
        for number, (rows, _, _) in enumerate(slices(batches)):
            numbers: dict[str, int] = {}
            cut = [
                [numbers.setdefault(s, len(numbers)) for s in _STRETCH.findall(" " + text)] if text else []
                for text in rows.column("text").to_pylist()
            ]
            known = aligner.align(list(numbers))
            broken = {i for i, stretch in enumerate(known) if stretch is None}
            if broken:
                cut = [[] if broken.intersection(c) else c for c in cut]
                known = [stretch or Aligned("", 0, 0, 0, b"", b"") for stretch in known]
            used = np.fromiter((i for c in cut for i in c), np.int64)
            owner = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
            found = _records(known, used, owner)
            sums = {
                name: np.bincount(owner, np.array([getattr(k, name) for k in known], float)[used], len(cut)).astype(int).tolist()
                for name in ("n_a", "n_b", "n_groups")
            }
            lists = pa.list_(pa.int64())
            schema = pa.schema([
                ("slice", pa.int64()), ("part", pa.int32()), ("run", pa.binary()), ("id", pa.list_(rows.schema.field("id").type)),
                *[(name, lists) for name in sums], ("n_links", lists), ("groups_sha256", pa.list_(pa.string())),
                ("spread", pa.binary()), ("links", pa.binary()),
            ])
            place = TaskContext.get().partitionId() << 32 | number
            documents = sums | {
                "slice": place,
                "id": rows.column("id").to_pylist(),
                "n_links": np.bincount(found.docs, found.times, len(cut)).astype(int).tolist(),
                "groups_sha256": [sha256(";".join([known[i].groups for i in c]).encode()).hexdigest() if c else "" for c in cut],
                "spread": _pack(found.spread),
                "links": _pack(found.docs, found.times),
            }
            runs = [{"slice": place, "part": part, "run": run} for part, run in _runs(found, bits)]
            yield pa.RecordBatch.from_pylist([documents, *runs], schema)

    return docs.mapInArrow(
        align,
        f"slice long, part int, run binary, id array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>,"
        " n_links array<long>, groups_sha256 array<string>, spread binary, links binary",
    )


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of a partition; answer each with the totals of its pairs, and which are their first id's highest."""
    places, pairs, spread = [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            places.append((row["slice"], row["part"]))
            for column, values in zip((pairs, spread), _unpack(row["run"], 2)):
                column.append(values)
    totals = [np.zeros(len(p), np.int64) for p in pairs]
    highest = [np.zeros(len(p), np.int64) for p in pairs]

    def sides(run: int) -> Iterator[tuple[int, int, int, int]]:
        side = pairs[run] >> 16
        begins = np.flatnonzero(np.append(True, side[1:] != side[:-1]))
        yield from zip(side[begins].tolist(), [run] * len(begins), begins.tolist(), [*begins[1:].tolist(), len(side)])

    for _, entries in groupby(merge(*map(sides, range(len(pairs)))), itemgetter(0)):
        entries = list(entries)
        _, which = np.unique(np.concatenate([pairs[run][i:j] for _, run, i, j in entries]), return_inverse=True)
        total = np.zeros(which.max() + 1, np.int64)
        np.add.at(total, which, np.concatenate([spread[run][i:j] for _, run, i, j in entries]))
        best, at = (total == total.max()).astype(np.int64), 0
        for _, run, i, j in entries:
            mine = which[at : at + j - i]
            totals[run][i:j], highest[run][i:j] = total[mine], best[mine]
            at += j - i
    for (place, part), total, best in zip(places, totals, highest):
        yield pa.RecordBatch.from_pydict({"slice": [place], "part": pa.array([part], pa.int32()), "totals": [_pack(total, best)]})


def _add_up(documents: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of one slice, one a row, with the sums over their links."""
    answers = answers.sort_by("part").column("totals").to_pylist()
    total, best = np.concatenate([np.zeros((2, 0), np.int64), *[_unpack(a, 2) for a in answers]], axis=1)
    (row,) = documents.to_pylist()
    (spread,), (docs, times) = _unpack(row["spread"], 1), _unpack(row["links"], 2)
    sums = np.zeros((2, len(row["id"])), np.int64)
    np.add.at(sums[0], docs, times * np.repeat(best, spread))
    np.add.at(sums[1], docs, times * np.repeat(total, spread))
    columns = {name: documents.column(name).combine_chunks().flatten() for name in ("id", "n_a", "n_b", "n_groups", "n_links")}
    columns |= {"n_best": sums[0], "count_sum": sums[1], "groups_sha256": documents.column("groups_sha256").combine_chunks().flatten()}
    return pa.table(columns)


def aligned_tokens(
    docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text", parts: int | None = None
) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) line up in every document.

    Both encode the text with one space before it.  Returns the id, the
    numbers of tokens ``n_a`` and ``n_b``, of groups ``n_groups`` and of links
    ``n_links``.  An id pair's count is the number of documents that link it.
    ``n_best`` counts the links whose pair has the highest count of its A id,
    ``count_sum`` adds the counts up over all links.  ``groups_sha256`` is the
    digest of the groups, written as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that the tokens do not spell exactly, get
    zeros and an empty digest.  Repeated rows count as documents of their own;
    other columns are ignored.  ``parts`` (as many as shuffle partitions by
    default) is rounded up to a power of two; more parts mean smaller merges.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = min(16, max(1, (parts - 1).bit_length()))
    path = f"{fresh_run_dir(spark, 'token-alignment')}/slices"
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    _align_slices(rows, byte_file, piece_file, bits).write.parquet(path)
    stored = spark.read.parquet(path)
    runs = stored.where("part IS NOT NULL").select("slice", "part", "run")
    answers = runs.repartition(1 << bits, "part").mapInArrow(_count_pairs, "slice long, part int, totals binary")
    kind = dict(rows.dtypes)["id"]
    return (
        stored.where("part IS NULL").drop("part", "run").groupBy("slice")
        .cogroup(answers.groupBy("slice"))
        .applyInArrow(
            _add_up,
            f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
        )
        .withColumnRenamed("id", id_column)
    )


def aligned_tokens_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the 50k byte-level and the 32k piece vocabulary; their folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return aligned_tokens(
        read_table(spark, tables_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
