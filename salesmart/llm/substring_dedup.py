"""Removal of passages that an earlier document already contains.

Every run of ``window`` consecutive words is hashed.  A word is removed if it
lies in a run that also starts in a document with a smaller id; runs are
judged on the input, so a removal never hides another.  Overlapping repeated
runs merge into maximal intervals.

The hashes travel once.  Runs are dealt to groups by the smallest hash of the
short phrases inside them: equal runs hold equal phrases and meet in one
group, and neighbouring runs mostly share the phrase and travel together.
Each task first reduces equal runs of its own texts to the smallest document,
so a passage that a third of all documents contain sends one entry per slice
of text instead of one per document.  The other entries are later copies for
certain; they are dealt by document, so no group grows with a common passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import hash_words, mix, owners, ragged, roll, slices, window_starts
from salesmart.sources.tables import read_table

_LAST = np.iinfo(np.int64).max  # stands for a missing id, which follows all others


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    count = len(values) - size + 1
    least = values[:count].copy()
    for k in range(1, size):
        np.minimum(least, values[k : k + count], out=least)
    return least


def _later_copies(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Marks entries whose hash also occurs with a smaller id."""
    order = np.lexsort((ids, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    least = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else ids
    later = np.zeros(len(order), bool)
    later[order] = ids[order] > least
    return later


def _by_group(group: np.ndarray, groups: int, *columns: np.ndarray) -> list[pa.Array]:
    order = np.argsort(group, kind="stable")
    offsets = np.searchsorted(group[order], np.arange(groups + 1))
    return [ragged(c[order], offsets) for c in columns]


def _dealt_runs(batches: Iterable[pa.RecordBatch], window: int, phrase: int, groups: int) -> Iterator[pa.RecordBatch]:
    """Runs to compare, dealt by their phrase, and known later copies, dealt by their document."""
    for rows, data, bounds in slices(batches):
        words = hash_words(data, bounds)
        inside = window_starts(words, window)
        if not inside.any():
            continue
        runs = roll(words.hashes, window)[inside].view(np.int64)
        phrases = _smallest(roll(words.hashes, phrase), window - phrase + 1)[inside]
        group = (mix(phrases) % np.uint64(groups)).astype(np.int32)
        ids = rows.column("key").to_numpy()[owners(words)[: len(inside)][inside]]
        later = _later_copies(runs, ids)
        kept = ~later
        kept[kept] = _first_of_each(runs[kept])
        found = _by_group(group[kept], groups, runs[kept], ids[kept])
        document = (mix(ids[later].view(np.uint64)) % np.uint64(groups)).astype(np.int32)
        again = _by_group(document, groups, runs[later], ids[later])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(groups, dtype=np.int32)), *found, *again],
            ["part", "runs", "ids", "later_runs", "later_ids"],
        )


def repeated_runs(docs: DataFrame, window: int, phrase: int = 5) -> DataFrame:
    """One row per document with the hashes of its runs that a smaller id also has: key, hashes."""
    groups = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    phrase = min(phrase, window)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _dealt_runs(batches, window, phrase, groups)

    def compare(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        runs, ids = column("runs"), column("ids")
        later = _later_copies(runs, ids)
        runs = np.concatenate([runs[later], column("later_runs")])
        ids = np.concatenate([ids[later], column("later_ids")])
        order = np.argsort(ids, kind="stable")
        keys, offsets = np.unique(ids[order], return_index=True)
        hashes = ragged(runs[order], np.append(offsets, len(ids)))
        return pa.table({"key": pa.array(keys, pa.int64()), "hashes": hashes})

    lists = "runs array<long>, ids array<long>, later_runs array<long>, later_ids array<long>"
    return (
        docs.mapInArrow(deal, f"part int, {lists}")
        .groupBy("part")
        .applyInArrow(compare, "key long, hashes array<long>")
        .groupBy("key")
        .agg(F.flatten(F.collect_list("hashes")).alias("hashes"))
    )


def _first_of_each(values: np.ndarray) -> np.ndarray:
    first = np.zeros(len(values), bool)
    first[np.unique(values, return_index=True)[1]] = True
    return first


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut passages of ``window`` or more words that a document with a smaller id contains.

    Returns per input row the id, ``n_words``, ``removed`` (maximal intervals
    of word positions, end exclusive) and ``kept_text`` (the words that stay,
    joined by one space).  A null text has no words.  A null id counts as
    larger than every other id.  Rows that repeat an id never remove each
    other's words.  Other columns are ignored.
    """
    rows = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)).alias("key"),
        F.col(text_column).alias("text"),
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in slices(batches):
            words = hash_words(data, bounds)
            runs = roll(words.hashes, window).view(np.int64)
            inside = window_starts(words, window)
            repeated = part.column("hashes")
            counts, spans, kept = np.diff(words.first), [], []
            for i, text in enumerate(part.column("text")):
                own = (text.as_py() or "").encode().split()
                intervals: list[dict] = []
                if repeated[i].is_valid and counts[i] >= window:
                    at = slice(words.first[i], words.first[i] + counts[i] - window + 1)
                    hits = np.flatnonzero(
                        inside[at] & np.isin(runs[at], repeated[i].values.to_numpy())
                    )
                    breaks = np.flatnonzero(np.diff(hits) > window)
                    starts = hits[np.append(0, breaks + 1)] if len(hits) else hits
                    ends = hits[np.append(breaks, len(hits) - 1)] + window if len(hits) else hits
                    intervals = [{"start": int(s), "end": int(e)} for s, e in zip(starts, ends)]
                    for s, e in zip(starts[::-1], ends[::-1]):
                        del own[s:e]
                spans.append(intervals)
                kept.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key"),
                    pa.array(counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.string()),
                ],
                ["key", "n_words", "removed", "kept_text"],
            )

    spans = "array<struct<start: long, end: long>>"
    return (
        rows.join(repeated_runs(rows, window), "key", "left")
        .mapInArrow(cut, f"key long, n_words long, removed {spans}, kept_text string")
        .select(
            F.when(F.col("key") < _LAST, F.col("key")).alias(id_column),
            "n_words",
            "removed",
            "kept_text",
        )
    )


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and the digest of what stays of each document: doc_id, n_words, n_removed, kept_sha256."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return cleaned.select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256")
    )
