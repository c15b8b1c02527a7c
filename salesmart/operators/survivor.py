"""Choosing one attribute value per member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_attribute(
    rows: DataFrame, business_key: str, attribute: str, order_column: str = "date_id"
) -> DataFrame:
    """One row per non-NULL business key with the attribute of its latest row.

    Latest means the greatest ``order_column``; ties go to the greatest
    attribute in code-point order, NULL lowest.  ``max`` over a struct is a
    partial aggregate, so a member holding a third of all rows is reduced on
    the map side before the shuffle.
    """
    return (
        rows.where(F.col(business_key).isNotNull())
        .groupBy(business_key)
        .agg(F.max(F.struct(F.col(order_column), F.col(attribute))).alias("_latest"))
        .select(business_key, F.col(f"_latest.{attribute}").alias(attribute))
    )
