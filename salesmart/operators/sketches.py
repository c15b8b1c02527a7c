"""Bounded-memory summaries."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import materialize


def heavy_hitters(
    df: DataFrame,
    item: str,
    weight: str,
    support: float,
    capacity: int = 2000,
    estimate_column: str = "estimate",
) -> DataFrame:
    """Items holding at least ``support`` of the total weight, in one bounded-memory pass.

    Each task keeps at most ``capacity`` weighted Misra-Gries counters over its
    rows; the summaries are summed per item.  Estimates undercount by at most
    T / (capacity + 1), T the total weight, so reporting items with an estimate
    of at least support * T minus that bound finds every item at or above the
    support and none below support minus twice the bound.  Weights must be
    non-negative.
    """
    schema = T.StructType(
        [T.StructField(item, df.schema[item].dataType), T.StructField("_w", T.LongType())]
    )

    # Defined inside so that the task function pickles by value and needs no
    # import of this package on the executors.
    def misra_gries(counts: pd.Series) -> pd.Series:
        """Keep at most ``capacity`` counters by subtracting the (capacity + 1)-th largest."""
        if len(counts) <= capacity:
            return counts
        cut = counts.nlargest(capacity + 1).iloc[-1]
        reduced = counts - cut
        return reduced[reduced > 0]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            batch = batch.dropna(subset=[item, weight])
            if batch.empty:
                continue
            seen += int(batch[weight].sum())
            part = batch.groupby(item, sort=False)[weight].sum().astype("int64")
            counters = misra_gries(counters.add(part, fill_value=0).astype("int64"))
        yield pd.DataFrame({item: counters.index, "_w": counters.to_numpy(dtype="int64")})
        # The task's total weight, as a row without an item.
        yield pd.DataFrame({item: pd.Series([None], dtype=object), "_w": [seen]})

    # One pass over the rows; the summaries are small and are read twice.
    summaries = materialize(
        df.select(item, F.col(weight).cast("long").alias(weight)).mapInPandas(summarize, schema)
    )
    total = summaries.where(F.col(item).isNull()).agg(F.sum("_w")).scalar()
    threshold = total * F.lit(support) - total / F.lit(capacity + 1)
    return (
        summaries.where(F.col(item).isNotNull())
        .groupBy(item)
        .agg(F.sum("_w").alias(estimate_column))
        .where(F.col(estimate_column) >= threshold)
    )
