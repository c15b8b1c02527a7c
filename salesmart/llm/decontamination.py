"""Benchmark passages in documents, found by edit distance on words.

Windows of a benchmark item's size are compared through the CGK random walk:
it reads a sequence word by word and, at each step, a random bit of the word
decides whether to move on.  Sequences a few edits apart fall back into step,
so their walks agree in most steps.  Sampling a few steps per table gives keys
under which a window meets the items it resembles; several walks and samples
bring the recall up.  Every pair found is verified by its exact edit distance.

Long walks spend less time in step, so long items are searched by their parts:
if the edits of an item are spread over its parts, one part has no more than
its share of them, and is found as surely as a short item.

Before that, a count bound skips windows that cannot match any item: a window
within k edits of an item shares all but 2k of its word pairs.

Benchmarks are read in blocks of bounded size, and each block is broadcast
once, so the size of a broadcast does not depend on the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import FOLDED, Words, hash_words, mix, owners, roll, slices, text_bytes, window_starts
from salesmart.sources.tables import read_table

MIN_SIMILARITY = 0.8
#: Items of four words must occur exactly; shorter ones would match ordinary text.
MIN_WORDS = 4
#: Scripts written without spaces: Thai to Khmer, kana, Han and their extensions. Each character counts as a word.
_UNSPACED = r"([\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}])"
#: Walks, samples per walk and steps per sample; found 97 of 100 items or more with a fifth of their words edited.
WALKS, SAMPLES, STEPS = 6, 8, 3
#: Words of an item that are searched as one part at most.
PART_WORDS = 60
#: Characters of benchmark text in one broadcast block.
BLOCK_CHARS = 20_000_000
_PAIR_BITS = 23


class ItemGroup(NamedTuple):
    """Parts of items of about one size, which their windows have, too.

    ``members`` has the item of each part and ``offsets`` the part's place in
    it; ``beginnings`` has the first ``size`` words of each part; ``keys`` are
    the sampled keys in order, and ``rows`` the part each belongs to.
    """

    size: int
    edits: int
    members: np.ndarray
    offsets: np.ndarray
    beginnings: np.ndarray
    keys: np.ndarray
    rows: np.ndarray


class Benchmark(NamedTuple):
    """A searchable block of benchmark items."""

    ids: list
    words: list[np.ndarray]
    pairs: np.ndarray
    groups: list[ItemGroup]


def _allowed(words: int, similarity: float) -> int:
    return int(words * (1 - similarity) + 1e-9)


def sampled_walks(windows: np.ndarray) -> np.ndarray:
    """Keys of each window (a row of word hashes), one per walk and sample."""
    count, size = windows.shape
    rng = np.random.default_rng(size)
    steps = 2 * size  # a step moves on with probability one half
    keys, rows = [], np.arange(count)
    for walk in range(WALKS):
        at, read = np.zeros(count, np.int64), np.zeros((steps, count), np.uint64)
        for step, factor in enumerate(rng.integers(1, 2**63, steps, dtype=np.uint64) | np.uint64(1)):
            word = np.where(at < size, windows[rows, np.minimum(at, size - 1)], np.uint64(0))
            read[step] = word
            at += ((word * factor) >> np.uint64(63)).astype(np.int64)
        for sample in range(SAMPLES):
            key = np.full(count, walk * SAMPLES + sample, np.uint64)
            for step in rng.choice(steps, STEPS, replace=False):
                key = mix(key + read[step])
            keys.append(key)
    return np.stack(keys, axis=1)


def _spaced(texts: pa.Array) -> pa.Array:
    """Put spaces around the characters of scripts that have none."""
    return pc.replace_substring_regex(texts, _UNSPACED, r" \1 ") if pc.any(pc.match_substring_regex(texts, _UNSPACED)).as_py() else texts


def _spaced_slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the rows with the bytes and bounds of their spaced texts."""
    for part, _, _ in slices(batches, column):
        yield part, *text_bytes(_spaced(part.column(column)))


def index_items(ids: list, texts: list[str], similarity: float = MIN_SIMILARITY) -> Benchmark:
    """Prepare items for the search; those under four words are left out."""
    data, bounds = text_bytes(_spaced(pa.array(texts, pa.string())))
    words = hash_words(data, bounds, FOLDED)
    split = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
    pairs = np.zeros(1 << _PAIR_BITS, bool)
    sizes: dict[int, list[tuple[int, int, int]]] = {}
    for i, item in enumerate(split):
        if len(item) >= MIN_WORDS:
            pairs[roll(item, 2) >> np.uint64(64 - _PAIR_BITS)] = True
            parts = -(-len(item) // PART_WORDS)
            step = int(np.log(len(item) // parts / MIN_WORDS) / np.log(1.25) + 1e-9)
            edits = _allowed(len(item), similarity) // parts
            sizes.setdefault(int(MIN_WORDS * 1.25**step), []).extend(
                (i, part * len(item) // parts, edits) for part in range(parts)
            )
    groups = []
    for size, parts in sorted(sizes.items()):
        members, offsets, edits = np.array(parts).T
        beginnings = np.stack([split[i][at : at + size] for i, at, _ in parts])
        keys = sampled_walks(beginnings)
        rows = np.repeat(np.arange(len(members)), keys.shape[1])
        order = np.argsort(keys, axis=None, kind="stable")
        groups.append(ItemGroup(size, int(edits.max()), members, offsets, beginnings, keys.ravel()[order], rows[order]))
    return Benchmark(ids, split, pairs, groups)


def _edits(item: np.ndarray, text: np.ndarray, anywhere: bool) -> np.ndarray:
    """Edits between the item and the text up to each position, from its start or from anywhere before."""
    at = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64) if anywhere else at.copy()
    for word in item:
        step = np.minimum(row + 1, np.append(row[0] + 1, row[:-1] + (text != word)))
        row = np.minimum.accumulate(step - at) + at  # words of the text that the item lacks
    return row


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits between the item and any part of the text, with that part's start and end."""
    row = _edits(item, text, anywhere=True)
    end = int(row.argmin())
    start = end - int(_edits(item[::-1], text[:end][::-1], anywhere=False).argmin())
    return int(row[end]), start, end


def search(
    data: np.ndarray, bounds: np.ndarray, benchmark: Benchmark, similarity: float = MIN_SIMILARITY
) -> list[tuple[int, int, int, int, int]]:
    """Matches as (text, item, first word, end, edits), for the texts that ``bounds`` marks in ``data``."""
    words = hash_words(data, bounds, FOLDED)
    text_of = owners(words)
    shared = benchmark.pairs[roll(words.hashes, 2) >> np.uint64(64 - _PAIR_BITS)]
    before = np.append(0, np.cumsum(shared))
    hits = []
    for group in benchmark.groups:
        inside = window_starts(words, group.size)
        at = np.arange(len(inside))
        needed = max(1, group.size - 1 - 2 * group.edits)
        starts = np.flatnonzero(inside & (before[at + group.size - 1] - before[at] >= needed))
        # equal windows are compared once
        _, first, which = np.unique(roll(words.hashes, group.size, starts), return_index=True, return_inverse=True)
        order = np.argsort(which, kind="stable")
        edges = np.searchsorted(which[order], np.arange(len(first) + 1))
        begin, part = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for some in np.array_split(np.arange(len(first)), len(first) // 10_000 + 1):
            window, row = _resembling(words.hashes[starts[first[some]][:, None] + np.arange(group.size)], group)
            same, repeats = _ranges(edges[some[window]], edges[some[window] + 1])
            begin.append(starts[order[same]])
            part.append(np.repeat(row, repeats))
        at, row = np.concatenate(begin), np.concatenate(part)
        hits.append((text_of[at], at - group.offsets[row], group.members[row]))
    if not hits:
        return []
    return list(_verified(*(np.concatenate(column) for column in zip(*hits)), words, benchmark, similarity))


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each low to its high, one after the other, and how many each gives."""
    counts = high - low
    return np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts), counts


def _resembling(windows: np.ndarray, group: ItemGroup) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (window, member) that share a key and enough words for the allowed edits."""
    keys = sampled_walks(windows)
    at, counts = _ranges(np.searchsorted(group.keys, keys, "left").ravel(), np.searchsorted(group.keys, keys, "right").ravel())
    window = np.repeat(np.repeat(np.arange(len(windows)), keys.shape[1]), counts)
    pairs = np.unique(window * len(group.members) + group.rows[at])
    kept = [np.zeros(0, np.int64)]
    for some in np.array_split(pairs, len(pairs) * group.size**2 // 20_000_000 + 1):
        window, row = np.divmod(some, len(group.members))
        present = (group.beginnings[row][:, :, None] == windows[window][:, None, :]).any(axis=2).sum(axis=1)
        kept.append(some[present >= group.size - 2 * group.edits])
    return np.divmod(np.concatenate(kept), len(group.members))


def _verified(
    text: np.ndarray, begin: np.ndarray, item: np.ndarray, words: Words, benchmark: Benchmark, similarity: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Align each item once with every stretch of neighbouring starts, and keep what is close enough."""
    order = np.lexsort((begin, text, item))
    text, begin, item = text[order], begin[order], item[order]
    length = np.array([len(w) for w in benchmark.words])[item]
    apart = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (begin[1:] - begin[:-1] > length[1:] // 2)
    edges = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(begin)]]) if len(begin) else np.zeros(1, int)
    for a, b in zip(edges, edges[1:]):
        wanted, of = benchmark.words[item[a]], text[a]
        slack = _allowed(len(wanted), similarity)
        shift = slack if len(wanted) > PART_WORDS else 0  # edits before a part move it
        low = max(begin[a] - slack - shift, words.first[of])
        high = min(begin[b - 1] + len(wanted) + 2 * slack + shift, words.first[of + 1])
        stretches = [(low, high)]
        while stretches:  # copies may follow each other, so what lies beside a match is searched, too
            low, high = stretches.pop()
            if high - low < len(wanted) - slack:
                continue
            edits, start, end = closest(wanted, words.hashes[low:high])
            if edits <= slack:
                offset = low - words.first[of]
                yield int(of), int(item[a]), int(offset + start), int(offset + end), edits
                stretches += [(low, low + start), (low + end, high)]


def benchmark_blocks(
    benchmark: DataFrame, similarity: float = MIN_SIMILARITY, id_column: str = "item_id", text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> Iterator[Benchmark]:
    """Index the benchmark in blocks of about ``block_chars`` characters; null texts are left out."""
    items = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield index_items([r.id for r in rows], [r.text for r in rows], similarity)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, similarity: float = MIN_SIMILARITY,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per passage of a document that lies within the allowed edits of a benchmark item.

    Words are compared without case and punctuation; an item of n words may
    differ in n * (1 - similarity) words.  In scripts without spaces every
    character is a word.  Items under four words are not searched.  Returns the document's id,
    ``item_id``, ``start`` and ``end`` (word positions, end exclusive) and
    ``edits``.  Null and empty texts match nothing; repeated documents or
    items each give their rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = dict(benchmark.dtypes)["item_id"] if "item_id" in benchmark.columns else "long"
    results = []
    for block in benchmark_blocks(benchmark, similarity):
        shared = spark.sparkContext.broadcast(block)

        def match(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part, data, bounds in _spaced_slices(batches, "text"):
                found = search(data, bounds, shared.value, similarity)
                if found:
                    text, item, start, end, edits = zip(*found)
                    items = pa.array([shared.value.ids[i] for i in item])
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(text)), items, *(pa.array(c, pa.int64()) for c in (start, end, edits))],
                        ["id", "item_id", "start", "end", "edits"],
                    )

        results.append(rows.mapInArrow(match, f"id {dict(rows.dtypes)['id']}, item_id {kind}, start long, end long, edits long"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found.withColumnRenamed("id", id_column)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, similarity: float = MIN_SIMILARITY, text_column: str = "text"
) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark passage."""
    for block in benchmark_blocks(benchmark, similarity):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part, data, bounds in _spaced_slices(batches, text_column):
                hit = np.zeros(part.num_rows, bool)
                hit[[m[0] for m in search(data, bounds, shared.value, similarity)]] = True
                yield part.filter(pa.array(~hit))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
