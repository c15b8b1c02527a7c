"""Token counts of documents without tokenizing each of them.

The tokenizers meant here drop white space and cut words from the punctuation
behind them, so pre-tokens that are cut there never share a piece.  Each distinct pre-token of the corpus is
split into pieces once.  A document's count is the sum of its pre-tokens'
frequencies times their numbers of pieces, so no document's ids ever exist.

The most frequent pre-tokens make up most of any text.  Their piece counts, a
table of bounded size, are sent to every task, which leaves only rare
pre-tokens to the join.  None of those can be hot.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.words import slices
from salesmart.session import materialize
from salesmart.sources.tables import read_table

#: Pre-tokens whose piece counts every task holds, and the most bytes one of them may have.
COMMON = 1 << 19
COMMON_BYTES = 256
_SLICE_BYTES = 16 << 20
_WORD_END = re.compile(rb"(?<=[A-Za-z])(?=[.,;:!?])")


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a JSON file; refuses one whose tokens span white space or the end of a word."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole, *parts = [tokenizer.encode(text, add_special_tokens=False).ids for text in ("com \n\t .com", "com", ".", "com")]
    if whole != sum(parts, []) or whole != tokenizer.encode("com.com", add_special_tokens=False).ids:
        raise ValueError(f"{path} does not end its tokens where words end, so they cannot be counted one by one")
    return tokenizer


def _pretokens(text: bytes | None) -> list[bytes]:
    return _WORD_END.sub(b" ", text or b"").split()


def pretokens(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every distinct pre-token of the corpus and how often it occurs: pretoken (binary), uses."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in slices(batches, limit=_SLICE_BYTES):
            uses: Counter[bytes] = Counter()
            for text in part.column("text").to_pylist():
                uses.update(_pretokens(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(uses.keys(), pa.binary()), pa.array(uses.values(), pa.int64())], ["pretoken", "uses"]
            )

    texts = docs.select(F.col(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(count, "pretoken binary, uses long").groupBy("pretoken").agg(F.sum("uses").alias("uses"))


def with_pieces(found: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``pieces``, the number of tokens that the tokenizer makes of each pre-token."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for part, _, _ in slices(batches, "pretoken"):
            words = [word.decode("utf-8", "replace") for word in part.column("pretoken").to_pylist()]
            pieces = [len(tokens) for tokens in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            yield part.append_column("pieces", pa.array(pieces, pa.int64()))

    return found.mapInArrow(split, "pretoken binary, uses long, pieces long")


def frequent_pieces(known: DataFrame, common: int) -> dict[bytes, int]:
    """Numbers of pieces of the most frequent pre-tokens, ``common`` at most and none of them long.

    Pre-tokens are ranked by levels of use, so that only a count per level is
    needed to find those that fit.
    """
    ranked = known.where(F.length("pretoken") <= COMMON_BYTES).withColumn("level", F.floor(F.log2("uses") * 16))
    lowest, room = None, common
    for level, size in sorted(ranked.groupBy("level").count().collect(), reverse=True):
        room -= size
        if room < 0:
            break
        lowest = level
    if lowest is None:
        return {}
    table = ranked.where(F.col("level") >= lowest).select("pretoken", "pieces").toArrow()
    return dict(zip(table.column("pretoken").to_pylist(), table.column("pieces").to_pylist()))


def token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    common: int = COMMON,
) -> DataFrame:
    """Size of every document: its id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty and has no tokens.  Repeated rows and rows
    without an id each get a row of their own; other columns are ignored.
    """
    known = materialize(with_pieces(pretokens(docs, text_column), tokenizer_file))
    shared = docs.sparkSession.sparkContext.broadcast(frequent_pieces(known, common))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")
    )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with the tokens counted at once, and one for each rare pre-token in it."""
        pieces = shared.value
        for part, _, _ in slices(batches):
            at, words, times, size = [], [], [], []
            for place, (row, text) in enumerate(zip(part.column("row").to_pylist(), part.column("text").to_pylist())):
                sure, rare = 0, []
                for word, uses in Counter(_pretokens(text)).items():
                    if word in pieces:
                        sure += pieces[word] * uses
                    else:
                        rare.append((word, uses))
                # no pre-token holds a space, so this key meets none and spreads the documents evenly
                for word, uses in [(b" %d" % row, sure), *rare]:
                    at.append(place)
                    words.append(word)
                    times.append(uses)
                    size.append(len(text or b""))
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("row").take(at), part.column("id").take(at), pa.array(size, pa.int64()),
                 pa.array(words, pa.binary()), pa.array(times, pa.int64())],
                ["row", "id", "n_bytes", "pretoken", "uses"],
            )

    kind = dict(rows.dtypes)["id"]
    parts = rows.mapInArrow(count, f"row long, id {kind}, n_bytes long, pretoken binary, uses long")
    tokens = F.col("uses") * F.coalesce("pieces", F.lit(1))
    return (
        parts.join(known.select("pretoken", "pieces"), "pretoken", "left")
        .groupBy("row")
        .agg(F.max("id").alias(id_column), F.max("n_bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens"))
        .select(id_column, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of every document; the tokenizer defaults to the word-based one in the folder TOKENIZER_DIR."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file)
