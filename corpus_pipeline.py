"""A training corpus from raw documents: five stages, each written to disk before the next reads it.

Every stage takes (spark, docs, tables_dir) and works on what the stage before
kept.  All but the last return the columns of the documents unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.exact_dedup import exact_duplicates
from salesmart.llm.language_id import UNKNOWN, held_out, language_of, learn_languages
from salesmart.llm.sentencepiece_codec import tokenized
from salesmart.llm.simhash import near_duplicates
from salesmart.session import fresh_run_dir
from salesmart.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, as ids may repeat or be missing.

    The stored documents are read in the same order every time, so the
    numbers are the same wherever they are used.
    """
    return docs.withColumn("_row", F.monotonically_increasing_id())


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose row number is among the chosen."""
    return docs.join(chosen.select("_row"), "_row", "left_semi").drop("_row")


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: without text, or without a letter.

    Where no labelled text teaches a language, every text with a letter stays.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(spark, F.col("text"), model)["lang"] != UNKNOWN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the last row of each group of equal texts; null counts as empty text."""
    docs = _numbered(docs)
    return _only(docs, exact_duplicates(docs, id_column="_row").where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies; all texts without words are copies of each other."""
    docs = _numbered(docs)
    return _only(docs, near_duplicates(docs, id_column="_row").where("_row = component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark; null and empty texts stay."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the remaining documents and check that they decode exactly; a null text has null pieces."""
    return tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify_language),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents; results go to a fresh folder below the checkpoint folder."""
    folder = fresh_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
