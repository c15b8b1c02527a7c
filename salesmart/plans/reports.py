"""Reports over silver and gold: the units report, table counts and reconciliations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.survivor import latest_attribute
from salesmart.plans.facts import fact_rows_with_null_keys
from salesmart.session import materialize


def units_by_branch_year(silver: DataFrame) -> DataFrame:
    """Total units per year and branch name, by year, then units descending, then name.

    Names are grouped as stored (case and spaces count, NULL is a group), so a
    renamed branch appears under each name in the years it used it.  NULL
    sorts first ascending and last descending.
    """
    return (
        silver.groupBy("year", "branch_name")
        .agg(F.sum("units_sold").cast("long").alias("total_units"))
        .orderBy(
            F.col("year").asc_nulls_first(),
            F.col("total_units").desc_nulls_last(),
            F.col("branch_name").asc_nulls_first(),
        )
    )


def units_by_branch_id_year(silver: DataFrame) -> DataFrame:
    """Units per year and branch id, labelled with the branch's latest name.

    Grouping by id keeps a renamed branch on one row per year.  The rows are
    reduced once, to one per year, branch, period and name; units and names
    both come from that.
    """
    periods = materialize(
        silver.where(F.col("branch_id").isNotNull())
        .groupBy("year", "branch_id", "date_id", "branch_name")
        .agg(F.sum("units_sold").alias("units_sold"))
    )
    totals = periods.groupBy("year", "branch_id").agg(F.sum("units_sold").cast("long").alias("total_units"))
    names = latest_attribute(periods, "branch_id", "branch_name")
    return (
        totals.join(names, "branch_id")
        .select("year", "branch_id", "branch_name", "total_units")
        .orderBy(
            F.col("year").asc_nulls_first(),
            F.col("total_units").desc_nulls_last(),
            F.col("branch_id").asc_nulls_first(),
        )
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table, in the given order."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def fact_silver_reconciliation(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts and sums of silver against the fact, and fact rows with a NULL key.

    Both sides are reduced to one labelled row each and combined by a final
    aggregate over their union, so no join is needed.
    """
    def totals(df: DataFrame, side: str, null_keys: F.Column) -> DataFrame:
        return df.agg(
            F.lit(side).alias("_side"),
            F.count(F.lit(1)).alias("_rows"),
            F.sum("revenue").cast("long").alias("_revenue"),
            F.sum("units_sold").cast("long").alias("_units"),
            null_keys.alias("_null_keys"),
        )

    both = totals(silver, "silver", F.lit(0).cast("long")).unionByName(
        totals(fact, "fact", fact_rows_with_null_keys(fact))
    )

    def pick(side: str, column: str) -> F.Column:
        return F.max(F.when(F.col("_side") == side, F.col(column)))

    return both.agg(
        pick("silver", "_rows").alias("silver_rows"),
        pick("fact", "_rows").alias("fact_rows"),
        pick("silver", "_revenue").alias("silver_revenue"),
        pick("fact", "_revenue").alias("fact_revenue"),
        pick("silver", "_units").alias("silver_units"),
        pick("fact", "_units").alias("fact_units"),
        pick("fact", "_null_keys").alias("null_key_rows"),
    )


def star_revenue_by_category(fact: DataFrame, dim_model: DataFrame) -> DataFrame:
    """Revenue, units and fact rows per model category from the fact joined to the model dimension.

    Fact rows with a NULL model key form one group with a NULL category.
    """
    models = dim_model.select("dim_model_key", "model_category")
    return (
        fact.join(models, "dim_model_key", "left")
        .groupBy("model_category")
        .agg(
            F.sum("revenue").cast("long").alias("revenue"),
            F.sum("units_sold").cast("long").alias("units"),
            F.count(F.lit(1)).alias("fact_rows"),
        )
    )


# DuckDB reference text of the units report over silver (rows with a period id).
UNITS_BY_BRANCH_YEAR_SQL = """
SELECT year, branch_name, CAST(sum(units_sold) AS BIGINT) AS total_units
FROM raw_sales WHERE date_id IS NOT NULL
GROUP BY year, branch_name
ORDER BY year ASC NULLS FIRST, total_units DESC NULLS LAST, branch_name ASC NULLS FIRST
"""

# DuckDB reference text of the units report per branch id, labelled with the latest name.
UNITS_BY_BRANCH_ID_YEAR_SQL = """
WITH silver AS (SELECT * FROM raw_sales WHERE date_id IS NOT NULL AND branch_id IS NOT NULL),
names AS (
  SELECT branch_id, branch_name FROM (
    SELECT branch_id, branch_name, row_number() OVER (
      PARTITION BY branch_id ORDER BY date_id DESC, branch_name DESC NULLS LAST) AS rn
    FROM silver) WHERE rn = 1
)
SELECT t.year, t.branch_id, n.branch_name, t.total_units FROM (
  SELECT year, branch_id, CAST(sum(units_sold) AS BIGINT) AS total_units
  FROM silver GROUP BY year, branch_id) t JOIN names n USING (branch_id)
ORDER BY t.year ASC NULLS FIRST, t.total_units DESC NULLS LAST, t.branch_id ASC NULLS FIRST
"""
