"""Dense surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.prefix import positions


def assign_dense_keys(
    members: DataFrame,
    business_key: str,
    key_column: str,
    start_after: Column | int = 0,
) -> DataFrame:
    """Number distinct members ``start_after + 1, + 2, ...`` in code-point order of the business key.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    The numbering is a distributed prefix count, so no single task sees all
    members, and it does not depend on how the input is partitioned.
    """
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    ranked = positions(members, [F.col(business_key)], "_member_position")
    return ranked.withColumn(
        key_column, (start.cast("long") + F.col("_member_position") + F.lit(1)).cast("long")
    ).drop("_member_position")
