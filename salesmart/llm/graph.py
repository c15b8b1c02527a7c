"""Connected components of a link table, and joins that spread a hot key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, how: str = "left", salts: int = 8) -> DataFrame:
    """Join ``rows`` to one lookup row per key, dealing each key's rows over ``salts`` partitions.

    The lookup side is copied ``salts`` times, so it should be much smaller
    than ``rows`` or hold one narrow row per key.
    """
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    columns = [c for c in rows.columns if c != key]
    salt = F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int") if columns else F.lit(0)
    return rows.withColumn("_salt", salt).join(copies, [key, "_salt"], how).drop("_salt")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, root (roots themselves are left out).

    ``links`` has two columns of nodes.  Every pass points each node's larger
    neighbours, and then its smaller ones, at the smallest node next to it,
    until the links form stars.  The number of passes grows with the logarithm
    of a component's size.  Each pass is written to the checkpoint folder.
    """
    a, b = links.columns
    stars = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where("node > root")
        .distinct()
    )
    while not _are_stars(stars):
        around = stars.union(stars.select("root", "node"))
        least = around.groupBy("node").agg(F.min("root").alias("near"))
        least = least.select(F.col("node").alias("root"), F.least("node", "near").alias("least"))
        larger = join_spread(stars, least, "root").select("node", F.col("least").alias("root"))
        nearest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = join_spread(larger, nearest, "node")
        stars = materialize(
            smaller.select(F.explode(F.array(
                F.struct("node", F.col("least").alias("root")),
                F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
            )).alias("link"))
            .select("link.*")
            .where("node > root")
            .distinct()
        )
    return stars


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one root, and no root has a root of its own."""
    ends = links.select("node", F.lit(1).alias("roots"), F.lit(0).alias("nodes")).union(
        links.select("root", F.lit(0), F.lit(1))
    )
    ends = ends.groupBy("node").agg(F.sum("roots").alias("roots"), F.max("nodes").alias("nodes"))
    return ends.where("roots > 1 OR (roots = 1 AND nodes = 1)").isEmpty()
