"""Language identification by multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities with one row per hash bucket and
one column per language.  Its size depends on the number of languages only, so
it is broadcast.  Texts are counted into sparse rows and a batch of rows is
scored with one matrix product.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.tables import read_table

BUCKETS = 1 << 14
LONGEST = 3
#: Labelled rows per language that a model is fitted on at most, chosen by a hash of their id.
ROWS_PER_LANGUAGE = 10_000
UNKNOWN = "und"
_FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_PIECE = 1 << 18
_CELLS = 1 << 22


class LanguageModel(NamedTuple):
    """``weights[bucket, language]`` are log-probabilities, ``prior[language]`` the log share of rows."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket occurs among the 1- to 3-character runs of a text, lower-cased."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), _PIECE):
        piece = text[max(0, at - LONGEST + 1) : at + _PIECE].lower()
        letters = np.frombuffer(piece.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        seen = min(at, LONGEST - 1)  # characters of the piece before
        total = np.zeros(len(letters), np.uint64)
        for size in range(1, LONGEST + 1):
            total = total[: len(total) - (size > 1)] + letters[size - 1 :] * np.uint64(_FACTORS[size - 1])
            grams = (total * np.uint64(_FACTORS[-size])) >> np.uint64(50)
            counts += np.bincount(grams[max(0, seen - size + 1) :].astype(np.int64), minlength=BUCKETS)
    return counts


def learn_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", id_column: str = "doc_id",
    rows_per_language: int = ROWS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on rows with a text and a language; without such rows it knows no language."""
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    # the model has a column per language anyway, so a row per language can be broadcast
    sample = rows.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("id"), F.col("rows")) < F.lit(rows_per_language)
    )

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        texts: dict[str, int] = defaultdict(int)
        for batch in batches:
            for name, value in zip(batch["lang"], batch["text"]):
                totals[name] += gram_counts(value)
                texts[name] += 1
        for name, total in totals.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "bucket": np.append(found, -1), "n": np.append(total[found], texts[name])})

    # at most one row per language and bucket comes back, whatever the size of the corpus
    counted = (
        sample.select("lang", "text")
        .mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counted["lang"].unique())
    totals = np.zeros((BUCKETS + 1, len(languages)))
    totals[counted["bucket"], np.searchsorted(languages, counted["lang"])] = counted["n"]
    grams = totals[:BUCKETS] + 0.5
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)), np.log(totals[BUCKETS] / totals[BUCKETS].sum()))


def score_texts(texts: Iterable[str], model: LanguageModel) -> np.ndarray:
    """Posterior probability of each language for each text."""
    scores, buckets, counts, starts = [], [], [], []
    filled = 0

    def flush() -> None:
        if starts:
            products = np.concatenate(counts)[:, None] * model.weights[np.concatenate(buckets)]
            scores.append(np.add.reduceat(products, starts, axis=0) + model.prior)

    for text in texts:
        total = gram_counts(text)
        found = np.flatnonzero(total)
        starts.append(filled)
        buckets.append(found)
        counts.append(total[found])
        filled += len(found)
        if filled * len(model.languages) > _CELLS:
            flush()
            buckets, counts, starts, filled = [], [], [], 0
    flush()
    if not scores:
        return np.zeros((0, len(model.languages)))
    total = np.concatenate(scores)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A column of (lang, score) for a text column.

    Null texts, texts without a letter, and all texts under a model without
    languages give ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts, readable in batches:
            out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=texts.index)
            if known.languages and readable.any():
                odds = score_texts(texts[readable], known)
                out.loc[readable, "lang"] = np.array(known.languages, object)[odds.argmax(axis=1)]
                out.loc[readable, "score"] = odds.max(axis=1)
            yield out

    return identify(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def held_out(id_column: Column) -> Column:
    """True for the fifth of all ids that no model learns from; a null id is held out."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit(""))) % 5 == 0


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model learnt from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", language_of(spark, F.col("text"), model).alias("found")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"
    )
