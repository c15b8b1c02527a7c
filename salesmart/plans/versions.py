"""Type 2 dimensions: every name a branch or dealer carried, with the periods in which it was valid.

Sales are first reduced to one row per member and period, so a branch that
holds a tenth of all sales is as small as any other when its names are put in
order.  Sales then find their version by member and period, an equality join,
rather than by comparing them with ranges of validity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.model import BRANCH, DEALER, DimensionSpec
from salesmart.operators.prefix import positions
from salesmart.plans.sales import VALID_SALES_CTE, valid_sales
from salesmart.session import fresh_name, fresh_run_dir, materialize
from salesmart.sources.store import TableStore
from salesmart.sources.tables import read_table

#: Dimension label and the Type 1 dimension whose names are kept in versions.
VERSIONED = {"branch": BRANCH, "dealer": DEALER}
FACT = "fact_sales_by_version"
_MEMBER = ["dimension", "business_key"]


def version_table(spec: DimensionSpec) -> str:
    return f"{spec.name}_versions"


def version_key(spec: DimensionSpec) -> str:
    return f"{spec.surrogate_key.removesuffix('_key')}_version_key"


def named_periods(sales: DataFrame) -> DataFrame:
    """Each member's greatest name, sales and revenue per period, and the first period of the version it belongs to.

    A version starts at the first period, and wherever the name differs from
    the previous period's in more than case.
    """
    entries = F.array(*[
        F.struct(F.lit(label).alias("dimension"), F.col(spec.business_key).alias("business_key"), F.col(spec.attribute).alias("name"))
        for label, spec in VERSIONED.items()
    ])
    periods = (
        sales.select("date_id", "revenue", F.explode(entries).alias("entry"))
        .groupBy("entry.dimension", "entry.business_key", "date_id")
        .agg(F.max("entry.name").alias("name"), F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue"))
    )
    in_order = Window.partitionBy(*_MEMBER).orderBy("date_id")
    starts = ~F.lower("name").eqNullSafe(F.lower(F.lag("name").over(in_order)))
    return periods.withColumn("_start", F.when(starts, F.col("date_id"))).withColumn(
        "valid_from", F.max("_start").over(in_order)
    ).drop("_start")


def name_versions(periods: DataFrame) -> DataFrame:
    """One row per version with its validity, name, sales, revenue and a key of its own per dimension."""
    versions = periods.groupBy(*_MEMBER, "valid_from").agg(
        F.max("name").alias("name"), F.sum("sales").alias("sales"), F.sum("revenue").cast("long").alias("revenue")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*_MEMBER).orderBy("valid_from"))
    numbered = positions(
        versions.withColumn("valid_to", following), [F.col("business_key"), F.col("valid_from")], "_at", partition_by=["dimension"]
    )
    return numbered.select(*_MEMBER, "valid_from", "valid_to", "name", "sales", "revenue", (F.col("_at") + 1).alias("version_key"))


def build_type2_dimensions(store: TableStore, sales: DataFrame) -> DataFrame:
    """Write both versioned dimensions and a fact whose rows point to the versions valid in their period.

    ``sales`` are valid sales rows.  Returns all versions.  The fact comes last,
    and every table is replaced as a whole, so a stopped build can be repeated.
    """
    periods = materialize(named_periods(sales))
    versions = materialize(name_versions(periods))
    fact = sales
    for label, spec in VERSIONED.items():
        mine = versions.where(F.col("dimension") == label)
        store.write(version_table(spec), mine.drop("dimension").withColumnsRenamed(
            {"business_key": spec.business_key, "name": spec.attribute, "version_key": version_key(spec)}
        ))
        valid = periods.where(F.col("dimension") == label).join(mine, ["business_key", "valid_from"]).select(
            F.col("business_key").alias(spec.business_key), "date_id", F.col("version_key").alias(version_key(spec))
        )
        fact = fact.join(valid, [spec.business_key, "date_id"])
    store.write(FACT, fact.select("revenue", "units_sold", "model_id", "date_id", *map(version_key, VERSIONED.values())))
    return versions.drop("version_key")


def build_type2_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the versioned star from all valid sales and return the versions of both dimensions."""
    sales = valid_sales(
        read_table(spark, tables_dir, "raw_sales"),
        "branch_id", "branch_name", "dealer_id", "dealer_name", "model_id", "date_id", "revenue", "units_sold",
    )
    store = TableStore(spark, fresh_run_dir(spark, "type2"), fresh_name("type2"))
    return build_type2_dimensions(store, sales)


# DuckDB reference text of the versions.
NAME_VERSIONS_SQL = VALID_SALES_CTE + """
, entries AS (
  SELECT 'branch' AS dimension, branch_id AS business_key, branch_name AS name, date_id, revenue FROM sales
  UNION ALL SELECT 'dealer', dealer_id, dealer_name, date_id, revenue FROM sales
), periods AS (
  SELECT dimension, business_key, date_id, max(name) AS name, count(*) AS sales, sum(revenue) AS revenue
  FROM entries GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN lower(name) IS DISTINCT FROM lower(lag(name) OVER m) THEN 1 ELSE 0 END AS starts
  FROM periods WINDOW m AS (PARTITION BY dimension, business_key ORDER BY date_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY dimension, business_key ORDER BY date_id) AS version FROM marked
), versions AS (
  SELECT dimension, business_key, min(date_id) AS valid_from, max(name) AS name,
         CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(revenue) AS BIGINT) AS revenue
  FROM numbered GROUP BY dimension, business_key, version
)
SELECT dimension, business_key, valid_from,
       lead(valid_from) OVER (PARTITION BY dimension, business_key ORDER BY valid_from) AS valid_to,
       name, sales, revenue
FROM versions
"""
