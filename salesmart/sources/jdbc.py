"""Extracting the increment from a relational landing table over JDBC.

The reads are split into parallel slices by ranges of the period id.  Period
ids are fixed-width text (``DT`` and five digits), so a numeric range of the
digits is also a text range, and every slice's bounds reach the database as a
WHERE clause: each slice reads only its own rows, and together they read
exactly the rows above the mark and at most the newest period, each once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import LANDING_COLUMNS

_PERIOD = re.compile(r"^([A-Z]*)(\d+)$")


def period_slices(low: str, high: str, slices: int) -> list[str]:
    """WHERE clauses covering ``low < date_id <= high`` in at most ``slices`` disjoint ranges."""
    lo, hi = _PERIOD.match(low), _PERIOD.match(high)
    if not lo or not hi or lo.group(1) != hi.group(1):
        raise ValueError(f"cannot slice the periods from {low!r} to {high!r}: they need one prefix and a number")
    prefix, width = hi.group(1), len(hi.group(2))
    start, end = int(lo.group(2)), int(hi.group(2))
    if end <= start:
        return []
    count = max(1, min(slices, end - start))
    bounds = [start + (end - start) * i // count for i in range(count + 1)]
    return [
        f"date_id > '{prefix}{a:0{width}d}' AND date_id <= '{prefix}{b:0{width}d}'"
        for a, b in zip(bounds, bounds[1:])
        if b > a
    ]


def read_increment_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    low: str,
    slices: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``low < date_id <= high`` read in parallel slices.

    ``high`` is the table's greatest period id, read first with a pushed-down
    aggregate.  Values arrive with the landing types.
    """
    props = dict(properties or {})
    high_row = spark.read.jdbc(
        url, f"(SELECT MAX(date_id) AS high FROM {table}) AS newest", properties=props
    ).first()
    high = high_row[0] if high_row else None
    if high is None or high <= low:
        return spark.read.jdbc(url, table, properties=props).where(F.lit(False)).select(*LANDING_COLUMNS)
    predicates = period_slices(low, high, slices)
    rows = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return rows.select(
        F.col("branch_id").cast("string"),
        F.col("dealer_id").cast("string"),
        F.col("model_id").cast("string"),
        F.col("revenue").cast("long"),
        F.col("units_sold").cast("int"),
        F.col("date_id").cast("string"),
        F.col("day").cast("int"),
        F.col("month").cast("int"),
        F.col("year").cast("int"),
        F.col("branch_name").cast("string"),
        F.col("dealer_name").cast("string"),
    )
