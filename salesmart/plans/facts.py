"""The sales fact: business keys swapped for surrogate keys, loaded by overwrite or merge.

The fact has one row per silver row, is not aggregated, and lists the three
measures followed by the branch, model, dealer and date keys.  A NULL
business key gives a NULL surrogate key and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model import DIMENSIONS, FACT_COLUMNS
from salesmart.operators.merge import merge_replace
from salesmart.sources.store import TableStore

FACT = "fact_sales"
FACT_KEYS = ["dim_branch_key", "dim_model_key", "dim_dealer_key", "dim_date_key"]


def resolve_keys(silver: DataFrame, dimensions: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Left-join each dimension on its business key; the row count is unchanged.

    ``keep`` names further columns to carry along.

    Each dimension holds a business key once, so no join multiplies rows.  No
    broadcast is forced: a dimension whose stored size is under Spark's
    broadcast threshold is broadcast by the planner, and adaptive execution
    converts a shuffle join to a broadcast at run time when the measured size
    allows.  A large dimension (dealers grow with the data) stays a shuffle
    join, where adaptive execution splits the partition of a hot business key.
    """
    fact = silver
    for role in ("branch", "model", "dealer", "date"):
        spec = DIMENSIONS[role]
        lookup = dimensions[role].select(spec.business_key, spec.surrogate_key)
        fact = fact.join(lookup, spec.business_key, "left")
    return fact.select(*FACT_COLUMNS, *keep)


def readable_fact(fact: DataFrame, dimensions: dict[str, DataFrame], *columns: str) -> DataFrame:
    """The fact's measures with its members' business keys and attributes in place of surrogate keys.

    ``columns`` chooses and orders the result; a NULL surrogate key gives NULLs.
    """
    for role, spec in DIMENSIONS.items():
        fact = fact.join(dimensions[role], spec.surrogate_key, "left")
    return fact.select(*columns)


def overwrite_fact(store: TableStore, fact: DataFrame) -> DataFrame:
    """Replace the fact table with ``fact`` and return it as stored."""
    store.write(FACT, fact.select(*FACT_COLUMNS))
    return store.read(FACT)


def merge_fact(store: TableStore, source: DataFrame) -> DataFrame:
    """Merge ``source`` into the stored fact on its four keys, matched null-safely.

    Matching target rows take the source measures, others stay (repeats too),
    unmatched source rows are added.  A source repeating a key combination
    raises before anything is written.  The result is committed as a new
    version, so the job may read the table it replaces.
    """
    target = store.read(FACT)
    if target is None:
        raise ValueError("no fact table to merge into; load it first")
    merged = merge_replace(target, source.select(*FACT_COLUMNS), FACT_KEYS, null_safe=True)
    store.write(FACT, merged.select(*FACT_COLUMNS))
    return store.read(FACT)


def load_fact(store: TableStore, fact: DataFrame, mode: str = "overwrite") -> DataFrame:
    """Replace the stored fact, or with ``mode`` "merge" merge into it; the first load always creates it."""
    if mode == "merge" and store.read(FACT) is not None:
        return merge_fact(store, fact)
    return overwrite_fact(store, fact)


def with_recomputed_rev_per_unit(fact: DataFrame) -> DataFrame:
    from salesmart.functions.columns import rev_per_unit

    return fact.withColumn("rev_per_unit", rev_per_unit("revenue", "units_sold"))


def fact_rows_with_null_keys(fact: DataFrame) -> F.Column:
    return F.count_if(
        F.col("dim_branch_key").isNull()
        | F.col("dim_model_key").isNull()
        | F.col("dim_dealer_key").isNull()
        | F.col("dim_date_key").isNull()
    )
