"""Distributed prefix scans: running sums and maxima, row positions and ranks.

A window ordered over a whole group runs in one task, which fails when one
group holds a third of the data.  Here the rows are range-partitioned on
(group, order) into balanced slices, each slice computes its local running
value, and every slice adds the total of the slices before it in the same
group.  The slice table has one row per (slice, group) and stays small.

Range bounds are sampled, so the sliced rows are checkpointed to the reliable
checkpoint folder before they are used twice; a recomputed task then sees the
same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import materialize

_SLICE = "_slice"
_VALUE = "_prefix_value"
_LOCAL = "_prefix_local"
_TOTAL = "_slice_total"
_OFFSET = "_slice_offset"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _slice_count(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_aggregate(
    df: DataFrame,
    order_by: Sequence[str | Column],
    value: str | Column,
    output: str,
    *,
    partition_by: Sequence[str] = (),
    how: str = "sum",
    inclusive: bool = True,
    slices: int | None = None,
    total_output: str | None = None,
) -> DataFrame:
    """Add ``output``: the running ``how`` (sum or max) of ``value`` within ``partition_by``.

    Rows are taken in ``order_by`` order; with ``inclusive`` the current row
    counts.  ``order_by`` should be a total order inside each group so that
    the result is deterministic.  A running sum of an empty prefix is 0, a
    running maximum of one is NULL.  With ``total_output`` each row also gets
    the aggregate over its whole group, taken from the per-slice totals
    without another pass over the rows.
    """
    if how not in ("sum", "max"):
        raise ValueError(f"unsupported prefix aggregate: {how}")
    agg = F.sum if how == "sum" else F.max
    groups = list(partition_by)
    order = [_as_col(c) for c in order_by]

    sliced = materialize(
        df.withColumn(_VALUE, _as_col(value))
        .repartitionByRange(_slice_count(df, slices), *[F.col(g) for g in groups], *order)
        .withColumn(_SLICE, F.spark_partition_id())
    )

    frame_end = Window.currentRow if inclusive else -1
    local_window = (
        Window.partitionBy(_SLICE, *groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local = sliced.withColumn(_LOCAL, agg(_VALUE).over(local_window))

    before = Window.partitionBy(*groups).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = (
        sliced.groupBy(_SLICE, *groups)
        .agg(agg(_VALUE).alias(_TOTAL))
        .withColumn(_OFFSET, agg(_TOTAL).over(before))
    )
    extra = []
    if total_output:
        offsets = offsets.withColumn(total_output, agg(_TOTAL).over(whole))
        extra = [F.col(total_output)]
    renamed = offsets.select(
        F.col(_SLICE).alias("_o" + _SLICE),
        *[F.col(g).alias("_o_" + g) for g in groups],
        F.col(_OFFSET),
        *extra,
    )
    cond = [local[_SLICE] == renamed["_o" + _SLICE]] + [
        local[g].eqNullSafe(renamed["_o_" + g]) for g in groups
    ]
    joined = local.join(renamed, cond, "left")
    if how == "sum":
        result = F.coalesce(F.col(_OFFSET), F.lit(0)) + F.coalesce(F.col(_LOCAL), F.lit(0))
    else:
        result = F.greatest(F.col(_OFFSET), F.col(_LOCAL))
    return joined.withColumn(output, result).drop(
        _SLICE, _VALUE, _LOCAL, _OFFSET, "_o" + _SLICE, *["_o_" + g for g in groups]
    )


def positions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output: str,
    *,
    partition_by: Sequence[str] = (),
    slices: int | None = None,
    size_output: str | None = None,
) -> DataFrame:
    """Add ``output``: the 0-based position of each row within its group in ``order_by`` order.

    With ``size_output`` each row also gets the number of rows of its group.
    """
    return prefix_aggregate(
        df,
        order_by,
        F.lit(1).cast("long"),
        output,
        partition_by=partition_by,
        how="sum",
        inclusive=False,
        slices=slices,
        total_output=size_output,
    )
