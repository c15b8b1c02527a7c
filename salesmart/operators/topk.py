"""Top-k per group with ties, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    group_by: Sequence[str],
    entity: Sequence[str],
    measure: str,
    k: int,
    rank_column: str = "rank",
    salt_buckets: int | None = None,
) -> DataFrame:
    """Rows whose rank is at most ``k``; rank is 1 plus the rows of the group with a strictly greater measure.

    Every group is first split into salt buckets by a hash of ``entity``, and
    only each bucket's top ``k`` (ties kept) survive.  A row of global rank
    r <= k has at most r - 1 greater rows in its bucket, and every greater row
    also has rank below k, so the candidates hold the whole answer and the
    final ranking over them is exact.  The final window sees at most
    ``salt_buckets * k`` rows per group plus ties.
    """
    buckets = salt_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = list(group_by)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*entity), F.lit(buckets)))
    in_bucket = Window.partitionBy(*groups, "_salt").orderBy(F.col(measure).desc())
    candidates = (
        salted.withColumn("_bucket_rank", F.rank().over(in_bucket))
        .where(F.col("_bucket_rank") <= k)
        .drop("_salt", "_bucket_rank")
    )
    in_group = Window.partitionBy(*groups).orderBy(F.col(measure).desc())
    return candidates.withColumn(rank_column, F.rank().over(in_group)).where(
        F.col(rank_column) <= k
    )
