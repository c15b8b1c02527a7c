"""Repair quarantined sales whose only fault is a missing branch or dealer id or name.

A missing name is that of the stored member.  A missing id is looked up by
name, which answers only where a single member carries the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import trim_spaces
from salesmart.functions.rules import failed_rules, passes_rules
from salesmart.model import BRANCH, DEALER, LANDING_COLUMNS
from salesmart.operators.dedupe import LINE_KEY, one_row_per_line
from salesmart.plans.sales import trim_text
from salesmart.plans.silver import QUARANTINE, quarantine
from salesmart.session import fresh_run_dir
from salesmart.sources.store import TableStore
from salesmart.sources.tables import read_table

VALID = "valid_sales"
LINES = "landed_lines"
#: Columns that can be filled, in the order in which ``repaired`` names them.
REPAIRABLE = ["branch_id", "dealer_id", "branch_name", "dealer_name"]


def _same_name(name: str) -> F.Column:
    """Names are compared without outer spaces and case."""
    return F.lower(trim_spaces(name))


def repaired_sales(rejected: DataFrame, dim_branch: DataFrame, dim_dealer: DataFrame) -> DataFrame:
    """The rows of ``rejected`` that pass every rule once their gaps are filled, with the names of the columns filled.

    Only rows that fail for nothing but NULLs in those columns are looked up.
    Each gap is filled from what the row held before any repair.
    """
    gaps = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REPAIRABLE]), lambda name: name.isNotNull())
    rows = rejected.select(*LANDING_COLUMNS, *LINE_KEY).where(
        (F.size(gaps) > 0) & (F.size(F.array_except(failed_rules(), gaps)) == 0)
    )
    for spec, dimension in ((BRANCH, dim_branch), (DEALER, dim_dealer)):
        key, name = spec.business_key, spec.attribute
        names = dimension.select(F.col(key).alias(f"_{key}"), F.col(name).alias(f"_name_of_{key}"))
        ids = (
            dimension.where(F.col(name).isNotNull())
            .groupBy(_same_name(name).alias(f"_{name}"))
            .agg(F.count(F.lit(1)).alias("_members"), F.min(key).alias(f"_id_of_{name}"))
            .where("_members = 1")
            .drop("_members")
        )
        rows = rows.join(names, F.col(name).isNull() & (F.col(key) == F.col(f"_{key}")), "left").join(
            ids, F.col(key).isNull() & (_same_name(name) == F.col(f"_{name}")), "left"
        )
    found = {
        filled: F.coalesce(filled, source)
        for spec in (BRANCH, DEALER)
        for filled, source in ((spec.business_key, f"_id_of_{spec.attribute}"), (spec.attribute, f"_name_of_{spec.business_key}"))
    }
    # a row passes only if all its gaps were filled, so these are the columns repaired
    filled = rows.withColumn("repaired", gaps).withColumns(found)
    return trim_text(filled).where(passes_rules()).select(*LANDING_COLUMNS, *LINE_KEY, "repaired")


def repair_quarantine(store: TableStore, dim_branch: DataFrame, dim_dealer: DataFrame) -> DataFrame:
    """Move the sales that can be repaired from the store's quarantine to its valid sales; returns them.

    Repaired rows are filed under the version of the quarantine they come
    from.  A repair that stopped before the quarantine was replaced writes them
    to the same place again, so no row is added twice.
    """
    version = store.current_version(QUARANTINE)
    rejected = store.read(QUARANTINE)
    name = f"{VALID}/repaired_from={version:06d}"
    store.write(name, repaired_sales(rejected, dim_branch, dim_dealer))
    recovered = store.read(name)
    store.write(QUARANTINE, rejected.join(recovered.select(*LINE_KEY), list(LINE_KEY), "left_anti"))
    return recovered


def repair_quarantined_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the landed lines into valid sales and a quarantine, repair the quarantine and return what was recovered."""
    store = TableStore(spark, fresh_run_dir(spark, "repair"))
    # both outputs read the stored lines, so copies are dropped once and a line goes to one of them only
    store.write(LINES, one_row_per_line(read_table(spark, tables_dir, "raw_sales").select(*LANDING_COLUMNS, *LINE_KEY)))
    lines = store.read(LINES)
    store.write(QUARANTINE, quarantine(lines, keep=LINE_KEY))
    valid = trim_text(lines).where(passes_rules())
    store.write(f"{VALID}/landed", valid.withColumn("repaired", F.array().cast("array<string>")))
    return repair_quarantine(store, read_table(spark, tables_dir, "dim_branch"), read_table(spark, tables_dir, "dim_dealer"))
