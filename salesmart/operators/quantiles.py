"""Exact quantiles of large groups without sorting them.

An approximate summary narrows each wanted rank to a bracket of values.  Only
the distinct values inside the brackets are then counted and put in order;
everything between brackets counts towards the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.prefix import prefix_aggregate


def exact_quantiles(
    rows: DataFrame, group: str, value: str, probabilities: Sequence[float], size_output: str, accuracy: int = 1000
) -> DataFrame:
    """Per group its row count and ``quantiles``, one for each of the ascending ``probabilities``.

    A quantile interpolates linearly at position p * (n - 1) of the ascending
    values.  Rows without a group or value are left out.  The summary is off
    by 1 / ``accuracy`` of a group's rows at most, so a bracket reaches three
    times as far to each side; groups of up to ``accuracy`` rows are ranked
    whole.
    """
    rows = rows.select(group, value).dropna()
    reach = 3 / accuracy
    edges = [min(max(p + side, 0.0), 1.0) for p in probabilities for side in (-reach, reach)]
    brackets = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias(size_output),
        F.percentile_approx(value, edges, accuracy).alias("_edges"),
    )
    rank_whole = F.col(size_output) <= accuracy
    counted_as = F.when(rank_whole, F.col(value))
    for k in range(0, len(edges), 2):
        low, high = F.col("_edges")[k], F.col("_edges")[k + 1]
        counted_as = counted_as.when(F.col(value) <= high, F.greatest(value, low))
    counted = (
        rows.join(brackets, group)
        .select(group, size_output, counted_as.alias("_value"))
        .where(F.col("_value").isNotNull())
        .groupBy(group, size_output, "_value")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    placed = prefix_aggregate(counted, ["_value"], "_rows", "_upto", partition_by=[group])

    def at(position):
        return F.min(F.when(F.col("_upto") > position, F.col("_value")))

    places = [(F.col(size_output) - 1) * p for p in probabilities]
    corners = placed.groupBy(group, size_output).agg(
        *[at(F.floor(h)).alias(f"_low{k}") for k, h in enumerate(places)],
        *[at(F.ceil(h)).alias(f"_high{k}") for k, h in enumerate(places)],
    )
    between = [
        F.col(f"_low{k}") + (h - F.floor(h)) * (F.col(f"_high{k}") - F.col(f"_low{k}")) for k, h in enumerate(places)
    ]
    return corners.select(group, size_output, F.array(*between).alias("quantiles"))
