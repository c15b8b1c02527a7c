"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

Copies are reduced to one row per distinct fingerprint before anything is
compared.  Two fingerprints at most ``distance`` bits apart agree in all but
``distance`` of their blocks, so they meet in the shard of at least one
combination of agreeing blocks.  Each shard builds a BK-tree whose children
are keyed by their distance to the parent; a search follows only the edges
within the radius.  A shard emits one link per fingerprint that found a
neighbour, never all pairs, and the links' components give the groups.

A shard's tree is built where its fingerprints are shuffled to.  It is not
broadcast, because all trees together grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.graph import components, join_spread
from salesmart.session import materialize
from salesmart.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_PIECE = 1 << 16


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit majority of the hashes of all word shingles; 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes, both treat ASCII only
    count = max(len(words) - size + 1, min(len(words), 1))
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _PIECE):
        piece = words[at : at + _PIECE + size - 1]
        if len(piece) < size:
            shingles = [b" ".join(piece)]
        else:
            shingles = map(b" ".join, zip(*(piece[k:] for k in range(size))))
        hashes = np.fromiter((xxh64_intdigest(s, _SEED) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    bits = np.packbits(ones * 2 > count, bitorder="little")
    return int(bits.view("<u8")[0])


class BKTree:
    """Fingerprints below a root, with the rest keyed by its distance to it.

    Small sets stay in a leaf and are compared directly.
    """

    LEAF = 32

    def __init__(self, points: np.ndarray):
        """``points`` are distinct unsigned 64-bit fingerprints; results refer to their positions."""
        self.points = points
        self.root = self._grow(np.arange(len(points)))

    def _grow(self, at: np.ndarray):
        if len(at) <= self.LEAF:
            return at
        parent, rest = at[0], at[1:]
        apart = np.bitwise_count(self.points[rest] ^ self.points[parent])
        return parent, {int(d): self._grow(rest[apart == d]) for d in np.unique(apart)}

    def within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Position pairs (searched point, found point) within the radius, in bounded pieces."""
        for start in range(0, len(self.points), 4096):
            stack = [(self.root, np.arange(start, min(start + 4096, len(self.points))))]
            while stack:
                node, asked = stack.pop()
                if isinstance(node, np.ndarray):
                    apart = np.bitwise_count(self.points[asked][:, None] ^ self.points[node][None, :])
                    found, near = np.nonzero(apart <= radius)
                    yield asked[found], node[near]
                    continue
                parent, children = node
                apart = np.bitwise_count(self.points[asked] ^ self.points[parent]).astype(np.int16)
                near = asked[apart <= radius]
                yield near, np.full(len(near), parent)
                for edge, child in children.items():
                    follow = asked[np.abs(apart - edge) <= radius]
                    if len(follow):
                        stack.append((child, follow))


def _links(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each point with the smallest position that its neighbours lead to, where that is another one."""
    tree, lead = BKTree(points), np.arange(len(points))
    while True:
        before = lead.copy()
        for asked, found in tree.within(radius):
            np.minimum.at(lead, asked, lead[found])
            np.minimum.at(lead, found, lead[asked])
        lead = lead[lead]
        if (lead == before).all():
            at = np.flatnonzero(lead != np.arange(len(points)))
            return at, lead[at]


def _shard_keys(column: Column, distance: int) -> Column:
    """One key for every choice of blocks that may agree; blocks split the 64 bits evenly."""
    blocks = distance + 2
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - distance)):
        mask = reduce(int.__or__, chosen)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), column.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def fingerprint_links(points: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints (column ``print``, signed) that connect all within ``distance`` bits."""

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for prints in batch["prints"]:
                prints = np.sort(np.asarray(prints, np.int64))
                near, lead = _links(prints.view(np.uint64), distance)
                found.append(np.stack([prints[near], prints[lead]]))
            near, lead = np.concatenate(found, axis=1)
            yield pd.DataFrame({"a": near, "b": lead})

    return (
        points.select("print", F.explode(_shard_keys(F.col("print"), distance)).alias("shard"))
        .groupBy("shard")
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select("prints")
        .mapInPandas(link, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Give every document its fingerprint and the smallest id it is linked to, directly or not.

    Words are runs between ASCII white space with A-Z lower-cased.  Texts
    without words (null, empty, blank) have fingerprint zero and are linked
    like any other.  Rows with a null id take part; their component is the
    smallest id of the group, or null if it has none.  Repeated rows each get
    a row.  Other columns are ignored.

    Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``.
    """

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "print": prints.view(np.int64)})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = dict(rows.dtypes)["id"]
    prints = materialize(rows.mapInPandas(read, f"id {kind}, print long"))
    points = prints.groupBy("print").agg(F.min("id").alias("first"))
    stars = components(fingerprint_links(points, distance))
    groups = points.join(stars.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    least = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = join_spread(groups, least, "root").select("print", "component_id")
    return join_spread(prints, named, "print").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
