"""Duplicate removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


LINE_KEY = ("file_name", "line_no")


def one_row_per_line(df: DataFrame, line_key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Keep one row per landed file line.

    Rows that share a file name and line number are copies of one landing, so
    any of them may survive.  The hash shuffle on the line key is uniform.  Few
    lines have copies, so it comes first: a task then sorts the lines of its
    partition, not those of a whole input file.
    """
    return df.repartition(*line_key).dropDuplicates(list(line_key))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``columns``; NULL equals NULL."""
    return df.select(*columns).distinct()
