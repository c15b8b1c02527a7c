"""Upserts without MERGE: joins and unions that rewrite the target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize


class DuplicateMergeKeyError(ValueError):
    """The merge source holds a key combination more than once."""


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise before anything is written when a key combination repeats (NULL equal to NULL)."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateMergeKeyError(
            f"merge source repeats key {[repeated[0][k] for k in keys]}"
        )


def merge_replace(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = True,
    check_source: bool = True,
) -> DataFrame:
    """Update-all / insert-all merge of ``source`` into ``target`` on ``keys``.

    Each target row whose keys match a source row takes that row's other
    columns; other target rows stay as they are, repeats included; source rows
    matching no target row are appended.  Source keys must be unique.  The
    source is computed once and stored, then both sides meet in one join.
    """
    source = materialize(source.select(*target.columns))
    if check_source:
        assert_unique_keys(source, keys)
    incoming = source.select(*[F.col(c).alias(f"_src_{c}") for c in target.columns], F.lit(True).alias("_matched"))

    def same(key: str):
        left, right = target[key], incoming[f"_src_{key}"]
        return left.eqNullSafe(right) if null_safe else left == right

    return target.join(incoming, [same(k) for k in keys], "full_outer").select(
        *[F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) for c in target.columns]
    )
