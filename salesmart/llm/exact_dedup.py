"""Exact duplicates through a cuckoo-filter index of live digests.

Texts count as equal if they are identical after lower-casing A-Z.  Each
document is reduced to the SHA-256 of its text.  Every task merges the equal
digests of its own batches first, so a text that a third of all documents
share arrives at the index as a few rows.  The digests are then dealt to
shards, and each shard keeps a cuckoo filter in front of its stored digests: a
miss is a new text for certain, and a hit is verified against the full digests
stored with the slots of its two buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.graph import join_spread
from salesmart.llm.words import mix
from salesmart.session import materialize
from salesmart.sources.tables import read_table

_SLOTS = 4
_KICKS = 200
_NO_ID = np.iinfo(np.int64).min  # stands for a missing id, which every other id exceeds


class CuckooIndex:
    """Live 32-byte digests behind a cuckoo filter of 16-bit fingerprints.

    ``digests`` holds the stored keys in order of arrival; a digest's position
    there is its number.  Each filter slot keeps a fingerprint and the number
    of the key it stands for.
    """

    def __init__(self, buckets: int = 1024):
        """``buckets`` is a power of two."""
        self.digests = np.zeros((0, 4), np.uint64)
        self.live = np.zeros(0, bool)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.prints = np.zeros((buckets, _SLOTS), np.uint16)
        self.numbers = np.zeros((buckets, _SLOTS), np.int64)

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = np.maximum(digests[:, 0] & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
        return prints, (digests[:, 1] % np.uint64(len(self.prints))).astype(np.int64)

    def _other(self, buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(prints.astype(np.uint64)) % np.uint64(len(self.prints))).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The number of each digest, or -1 where it is not live."""
        found = np.full(len(digests), -1)
        prints, buckets = self._places(digests)
        for at in (buckets, self._other(buckets, prints)):
            asked, slot = np.nonzero(self.prints[at] == prints[:, None])
            number = self.numbers[at[asked], slot]
            same = (self.digests[number] == digests[asked]).all(axis=1)
            found[asked[same]] = number[same]
        return found

    def insert(self, digests: np.ndarray) -> np.ndarray:
        """Store digests that are distinct and not live; returns their numbers."""
        numbers = np.arange(len(digests)) + len(self.digests)
        self.digests = np.concatenate([self.digests, digests])
        self.live = np.append(self.live, np.ones(len(digests), bool))
        if not self._place(numbers):
            self._resize()
        return numbers

    def delete(self, digests: np.ndarray) -> None:
        """Remove digests; those that are not live are ignored."""
        found = self.find(digests)
        digests, found = digests[found >= 0], found[found >= 0]
        prints, buckets = self._places(digests)
        for at in (buckets, self._other(buckets, prints)):
            asked, slot = np.nonzero((self.prints[at] > 0) & (self.numbers[at] == found[:, None]))
            self.prints[at[asked], slot] = 0
        self.live[found] = False

    def _resize(self) -> None:
        """Rebuild a larger filter from the stored keys."""
        buckets = len(self.prints)
        while True:
            buckets *= 2
            self._clear(buckets)
            if self._place(np.flatnonzero(self.live)):
                return

    def _place(self, numbers: np.ndarray) -> bool:
        """Put keys into the filter, moving others to their second bucket; False if it overflows."""
        if self.live.sum() > 0.9 * self.prints.size:
            return False
        prints, at = self._places(self.digests[numbers])
        for kick in range(_KICKS):
            if not len(numbers):
                return True
            free = self.prints[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), kick % _SLOTS)
            first = np.unique(at, return_index=True)[1]  # one key enters a bucket at a time
            rest = np.ones(len(at), bool)
            rest[first] = False
            where = (at[first], slot[first])
            out_prints, out_numbers = self.prints[where], self.numbers[where]
            self.prints[where], self.numbers[where] = prints[first], numbers[first]
            moved = out_prints > 0
            to = self._other(at[first][moved], out_prints[moved])
            numbers = np.concatenate([numbers[rest], out_numbers[moved]])
            prints = np.concatenate([prints[rest], out_prints[moved]])
            at = np.concatenate([at[rest], to])
        return False


def text_digest(text: str | None) -> bytes:
    """SHA-256 of a text with A-Z lower-cased; a missing text counts as empty."""
    return sha256((text or "").encode().lower()).digest()  # lower() on bytes changes ASCII only


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby("digest", as_index=False, sort=False).agg(
        newest=("newest", "max"), copies=("copies", "sum"), withdrawn=("withdrawn", "max")
    )


def live_texts(entries: DataFrame) -> DataFrame:
    """Run (digest, newest, copies, withdrawn) rows through the index: one row per live digest."""
    schema = "digest binary, newest long, copies long, withdrawn boolean"

    def merge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(_merge, batches)

    def index(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        live, newest, copies = CuckooIndex(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        withdrawn = [np.zeros((0, 4), np.uint64)]
        for batch in map(_merge, batches):
            keys = np.frombuffer(b"".join(batch["digest"]), "<u8").reshape(-1, 4)
            number = live.find(keys)
            new = number < 0
            number[new] = live.insert(keys[new])
            newest = np.append(newest, np.full(new.sum(), _NO_ID))
            copies = np.append(copies, np.zeros(new.sum(), np.int64))
            newest[number] = np.maximum(newest[number], batch["newest"])
            copies[number] += batch["copies"]
            withdrawn.append(keys[batch["withdrawn"].to_numpy(bool)])
        live.delete(np.concatenate(withdrawn))
        numbers = np.flatnonzero(live.live)
        for at in np.array_split(numbers, len(numbers) // 10_000 + 1):
            yield pd.DataFrame(
                {"digest": [d.tobytes() for d in live.digests[at]], "newest": newest[at], "copies": copies[at]}
            )

    return (
        entries.mapInPandas(merge, schema)
        .repartition("digest")
        .mapInPandas(index, "digest binary, newest long, copies long")
    )


def exact_duplicates(
    docs: DataFrame,
    withdrawn: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find for every document the one that stays of its group of equal texts.

    The largest id of a group stays.  A null text counts as empty; a null id
    is smaller than any other.  Rows that repeat the id that stays are all
    marked as kept, because nothing tells them apart.  Texts in ``withdrawn``
    (a table with the same text column) are deleted from the index: no
    document with such a text is kept, and its ``keep_id`` is null.

    Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  Other columns are ignored.
    """

    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "digest": [text_digest(t) for t in batch["text"]]})

    def digests(rows: DataFrame, id_) -> DataFrame:
        rows = rows.select(id_.cast("long").alias("id"), F.col(text_column).alias("text"))
        return rows.mapInPandas(digest, "id long, digest binary")

    read = materialize(digests(docs, F.coalesce(F.col(id_column), F.lit(_NO_ID))))
    entries = read.select("digest", F.col("id").alias("newest"), F.lit(1).alias("copies"), F.lit(False).alias("withdrawn"))
    if withdrawn is not None:
        entries = entries.union(
            digests(withdrawn, F.lit(_NO_ID)).select("digest", "id", F.lit(0), F.lit(True))
        )
    found = join_spread(read, live_texts(entries), "digest")
    id_or_null = lambda c: F.when(F.col(c) > _NO_ID, F.col(c))
    return found.select(
        id_or_null("id").alias(id_column),
        id_or_null("newest").alias("keep_id"),
        F.coalesce("copies", F.lit(0)).alias("group_size"),
        F.col("id").eqNullSafe(F.col("newest")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
