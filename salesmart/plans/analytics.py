"""Reports over validated sales: volumes, mixes, rankings, growth and dealer activity.

Every report starts from :func:`salesmart.plans.sales.valid_sales` and is a
composition of partial aggregates, joins of aggregated tables and the
scalable operators of :mod:`salesmart.operators`.  Windows only run over
groups whose size is bounded by the calendar (years, months, periods), never
over all branches or dealers of a year.
"""

from __future__ import annotations

import math
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import model_category, rev_per_unit, sale_date
from salesmart.operators.prefix import positions
from salesmart.operators.quantiles import exact_quantiles
from salesmart.operators.sketches import heavy_hitters
from salesmart.operators.topk import top_k_with_ties
from salesmart.plans.sales import VALID_SALES_CTE, share, valid_sales
from salesmart.session import materialize
from salesmart.sources.tables import read_table


def _sales(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return valid_sales(read_table(spark, tables_dir, "raw_sales"), *columns)


# --- volumes -----------------------------------------------------------------


def average_deal_by_branch_year(sales: DataFrame) -> DataFrame:
    """Sales, units, revenue, price per vehicle and vehicles per sale per branch and year."""
    return (
        sales.groupBy("branch_id", "year")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("units_sold").cast("long").alias("units"),
            F.sum("revenue").cast("long").alias("revenue"),
        )
        .withColumn("price_per_unit", share("revenue", "units"))
        .withColumn("units_per_sale", share("units", "sales"))
    )


def average_deal_by_branch_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_deal_by_branch_year(_sales(spark, tables_dir, "branch_id", "revenue", "units_sold", "year"))


AVERAGE_DEAL_BY_BRANCH_YEAR_SQL = VALID_SALES_CTE + """
SELECT branch_id, year, count(*) AS sales, CAST(sum(units_sold) AS BIGINT) AS units,
       CAST(sum(revenue) AS BIGINT) AS revenue,
       sum(revenue)::DOUBLE / sum(units_sold)::DOUBLE AS price_per_unit,
       sum(units_sold)::DOUBLE / count(*)::DOUBLE AS units_per_sale
FROM sales GROUP BY branch_id, year
"""


def revenue_by_branch_month(sales: DataFrame) -> DataFrame:
    """Revenue, units and sale rows per branch and calendar month."""
    return sales.groupBy("branch_id", "year", "month").agg(
        F.sum("revenue").cast("long").alias("revenue"),
        F.sum("units_sold").cast("long").alias("units"),
        F.count(F.lit(1)).alias("sales"),
    )


def revenue_by_branch_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_branch_month(_sales(spark, tables_dir, "branch_id", "revenue", "units_sold", "month", "year"))


REVENUE_BY_BRANCH_MONTH_SQL = VALID_SALES_CTE + """
SELECT branch_id, year, month, CAST(sum(revenue) AS BIGINT) AS revenue,
       CAST(sum(units_sold) AS BIGINT) AS units, count(*) AS sales
FROM sales GROUP BY branch_id, year, month
"""


def units_by_category_year(sales: DataFrame) -> DataFrame:
    """Units and revenue per model category (case-sensitive) and year."""
    return (
        sales.withColumn("model_category", model_category("model_id"))
        .groupBy("model_category", "year")
        .agg(
            F.sum("units_sold").cast("long").alias("units"),
            F.sum("revenue").cast("long").alias("revenue"),
        )
    )


def units_by_category_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return units_by_category_year(_sales(spark, tables_dir, "model_id", "revenue", "units_sold", "year"))


UNITS_BY_CATEGORY_YEAR_SQL = VALID_SALES_CTE + """
SELECT split_part(model_id, '-', 1) AS model_category, year,
       CAST(sum(units_sold) AS BIGINT) AS units, CAST(sum(revenue) AS BIGINT) AS revenue
FROM sales GROUP BY 1, 2
"""


def units_by_calendar_month(sales: DataFrame) -> DataFrame:
    """Seasonality: units per calendar month over all years, and per year with sales in that month."""
    return (
        sales.groupBy("month")
        .agg(
            F.sum("units_sold").cast("long").alias("units"),
            F.countDistinct("year").alias("year_count"),
        )
        .withColumn("units_per_year", share("units", "year_count"))
    )


def units_by_calendar_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return units_by_calendar_month(_sales(spark, tables_dir, "units_sold", "month", "year"))


UNITS_BY_CALENDAR_MONTH_SQL = VALID_SALES_CTE + """
SELECT month, CAST(sum(units_sold) AS BIGINT) AS units, count(DISTINCT year) AS year_count,
       sum(units_sold)::DOUBLE / count(DISTINCT year) AS units_per_year
FROM sales GROUP BY month
"""


def revenue_by_dealer_year(sales: DataFrame) -> DataFrame:
    """Revenue, units and distinct branches served per dealer and year.

    One pass: sums per (dealer, year, branch) are combined on the map side,
    then summed again per (dealer, year), where each remaining row is one
    branch.
    """
    return (
        sales.groupBy("dealer_id", "year", "branch_id")
        .agg(F.sum("revenue").alias("_revenue"), F.sum("units_sold").alias("_units"))
        .groupBy("dealer_id", "year")
        .agg(
            F.sum("_revenue").cast("long").alias("revenue"),
            F.sum("_units").cast("long").alias("units"),
            F.count(F.lit(1)).alias("branches"),
        )
    )


def revenue_by_dealer_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_dealer_year(_sales(spark, tables_dir, "branch_id", "dealer_id", "revenue", "units_sold", "year"))


REVENUE_BY_DEALER_YEAR_SQL = VALID_SALES_CTE + """
SELECT dealer_id, year, CAST(sum(revenue) AS BIGINT) AS revenue,
       CAST(sum(units_sold) AS BIGINT) AS units, count(DISTINCT branch_id) AS branches
FROM sales GROUP BY dealer_id, year
"""


def distinct_dealers_per_branch_year(sales: DataFrame) -> DataFrame:
    """Exact distinct dealers per branch and year, via a distinct pre-aggregation."""
    return (
        sales.select("branch_id", "year", "dealer_id")
        .distinct()
        .groupBy("branch_id", "year")
        .agg(F.count(F.lit(1)).alias("dealers"))
    )


def distinct_dealers_per_branch_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_dealers_per_branch_year(_sales(spark, tables_dir, "branch_id", "dealer_id", "year"))


DISTINCT_DEALERS_PER_BRANCH_YEAR_SQL = VALID_SALES_CTE + """
SELECT branch_id, year, count(DISTINCT dealer_id) AS dealers FROM sales GROUP BY branch_id, year
"""


def approx_distinct_dealers_by_branch_year(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct dealers per branch and year.

    A sketch has a bounded size, so the hot branch costs no more memory than
    any other, and one of few dealers is small.  Past a fixed number of groups a
    task sorts its rows and holds one sketch at a time, however many groups there
    are.  ``rsd`` is the greatest relative standard deviation.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))  # as a power of two
    sketch = F.hll_sketch_agg("dealer_id", F.lit(min(max(registers, 4), 21)))
    return sales.groupBy("branch_id", "year").agg(
        F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("long").alias("dealers_estimate")
    )


def approx_distinct_dealers_by_branch_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_dealers_by_branch_year(_sales(spark, tables_dir, "branch_id", "dealer_id", "year"))


# --- mixes and shares --------------------------------------------------------


def category_share_by_branch(sales: DataFrame) -> DataFrame:
    """Units per model category of each branch and their share of the branch's units."""
    per = (
        sales.withColumn("model_category", model_category("model_id"))
        .groupBy("branch_id", "model_category")
        .agg(F.sum("units_sold").cast("long").alias("units"))
    )
    totals = per.groupBy("branch_id").agg(F.sum("units").alias("_branch_units"))
    return (
        per.join(totals, "branch_id")
        .withColumn("share", share("units", "_branch_units"))
        .drop("_branch_units")
    )


def category_share_by_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_share_by_branch(_sales(spark, tables_dir, "branch_id", "model_id", "units_sold"))


CATEGORY_SHARE_BY_BRANCH_SQL = VALID_SALES_CTE + """
, per AS (
  SELECT branch_id, split_part(model_id, '-', 1) AS model_category,
         CAST(sum(units_sold) AS BIGINT) AS units
  FROM sales GROUP BY 1, 2
)
SELECT branch_id, model_category, units,
       units::DOUBLE / sum(units) OVER (PARTITION BY branch_id) AS share
FROM per
"""


def dealer_share_within_branch(sales: DataFrame) -> DataFrame:
    """Each dealer's revenue through a branch and its share of the branch's revenue."""
    per = sales.groupBy("branch_id", "dealer_id").agg(
        F.sum("revenue").cast("long").alias("revenue")
    )
    totals = per.groupBy("branch_id").agg(F.sum("revenue").alias("_branch_revenue"))
    return (
        per.join(totals, "branch_id")
        .withColumn("share", share("revenue", "_branch_revenue"))
        .drop("_branch_revenue")
    )


def dealer_share_within_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dealer_share_within_branch(_sales(spark, tables_dir, "branch_id", "dealer_id", "revenue"))


DEALER_SHARE_WITHIN_BRANCH_SQL = VALID_SALES_CTE + """
, per AS (
  SELECT branch_id, dealer_id, CAST(sum(revenue) AS BIGINT) AS revenue
  FROM sales GROUP BY 1, 2
)
SELECT branch_id, dealer_id, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY branch_id) <> 0
            THEN revenue::DOUBLE / sum(revenue) OVER (PARTITION BY branch_id) END AS share
FROM per
"""


# --- rankings ----------------------------------------------------------------


def branch_revenue_rank(sales: DataFrame) -> DataFrame:
    """Dense rank of every branch by revenue within its year, and its share of the year.

    The dense rank of a revenue is its position among the year's distinct
    revenues, found by a distributed prefix count, so a year with millions of
    branches never lands in one task.
    """
    # Used three times below, so the aggregate is materialised once in the
    # reliable checkpoint folder instead of being recomputed from the sales.
    per = materialize(
        sales.groupBy("year", "branch_id").agg(F.sum("revenue").cast("long").alias("revenue"))
    )
    ranked_values = positions(
        per.select("year", "revenue").distinct(),
        [F.col("revenue").desc()],
        "_position",
        partition_by=["year"],
    ).select("year", "revenue", (F.col("_position") + 1).cast("int").alias("dense_rank"))
    totals = per.groupBy("year").agg(F.sum("revenue").alias("_year_revenue"))
    return (
        per.join(ranked_values, ["year", "revenue"])
        .join(totals, "year")
        .withColumn("share", share("revenue", "_year_revenue"))
        .select("year", "branch_id", "revenue", "dense_rank", "share")
    )


def branch_revenue_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_revenue_rank(_sales(spark, tables_dir, "branch_id", "revenue", "year"))


BRANCH_REVENUE_RANK_SQL = VALID_SALES_CTE + """
, per AS (
  SELECT year, branch_id, CAST(sum(revenue) AS BIGINT) AS revenue FROM sales GROUP BY 1, 2
)
SELECT year, branch_id, revenue,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS dense_rank,
       CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
            THEN revenue::DOUBLE / sum(revenue) OVER (PARTITION BY year) END AS share
FROM per
"""


def top_branches_per_year(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` branches with the most units in each year, ties at the cut kept."""
    per = sales.groupBy("year", "branch_id").agg(F.sum("units_sold").cast("long").alias("units"))
    top = top_k_with_ties(per, ["year"], ["branch_id"], "units", k)
    return top.select("year", "branch_id", "units", F.col("rank").cast("int"))


def top_branches_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_branches_per_year(_sales(spark, tables_dir, "branch_id", "units_sold", "year"))


TOP_BRANCHES_PER_YEAR_SQL = VALID_SALES_CTE + """
, per AS (
  SELECT year, branch_id, CAST(sum(units_sold) AS BIGINT) AS units FROM sales GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY units DESC) AS INTEGER) AS rank FROM per
)
SELECT year, branch_id, units, rank FROM ranked WHERE rank <= 10
"""


def top_models_per_category(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` models with the highest revenue in each category over all years, ties kept."""
    per = (
        sales.withColumn("model_category", model_category("model_id"))
        .groupBy("model_category", "model_id")
        .agg(F.sum("revenue").cast("long").alias("revenue"))
    )
    top = top_k_with_ties(per, ["model_category"], ["model_id"], "revenue", k)
    return top.select("model_category", "model_id", "revenue", F.col("rank").cast("int"))


def top_models_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_models_per_category(_sales(spark, tables_dir, "model_id", "revenue"))


TOP_MODELS_PER_CATEGORY_SQL = VALID_SALES_CTE + """
, per AS (
  SELECT split_part(model_id, '-', 1) AS model_category, model_id,
         CAST(sum(revenue) AS BIGINT) AS revenue
  FROM sales GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY model_category ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM per
)
SELECT model_category, model_id, revenue, rank FROM ranked WHERE rank <= 5
"""


# --- growth and running totals -----------------------------------------------


def branch_yoy_growth(sales: DataFrame) -> DataFrame:
    """Revenue per branch and year against the previous calendar year."""
    per = sales.groupBy("branch_id", "year").agg(F.sum("revenue").cast("long").alias("revenue"))
    previous = per.select(
        "branch_id", (F.col("year") + 1).alias("year"), F.col("revenue").alias("prev_revenue")
    )
    return per.join(previous, ["branch_id", "year"], "left").withColumn(
        "growth",
        F.when(
            F.col("prev_revenue") != 0,
            (F.col("revenue") - F.col("prev_revenue")).cast("double")
            / F.col("prev_revenue").cast("double"),
        ),
    )


def branch_yoy_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_yoy_growth(_sales(spark, tables_dir, "branch_id", "revenue", "year"))


BRANCH_YOY_GROWTH_SQL = VALID_SALES_CTE + """
, per AS (
  SELECT branch_id, year, CAST(sum(revenue) AS BIGINT) AS revenue FROM sales GROUP BY 1, 2
)
SELECT c.branch_id, c.year, c.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (c.revenue - p.revenue)::DOUBLE / p.revenue END AS growth
FROM per c LEFT JOIN per p ON c.branch_id = p.branch_id AND c.year = p.year + 1
"""


def running_units_by_branch(sales: DataFrame) -> DataFrame:
    """Units per branch and period with the branch's cumulative units up to that period.

    The running window is per branch over its periods, a group bounded by the
    number of period ids, not by the number of sales.
    """
    per = sales.groupBy("branch_id", "date_id").agg(
        F.sum("units_sold").cast("long").alias("units")
    )
    upto = (
        Window.partitionBy("branch_id")
        .orderBy("date_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per.withColumn("cumulative_units", F.sum("units").over(upto))


def running_units_by_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_units_by_branch(_sales(spark, tables_dir, "branch_id", "units_sold", "date_id"))


RUNNING_UNITS_BY_BRANCH_SQL = VALID_SALES_CTE + """
, per AS (
  SELECT branch_id, date_id, CAST(sum(units_sold) AS BIGINT) AS units FROM sales GROUP BY 1, 2
)
SELECT branch_id, date_id, units,
       CAST(sum(units) OVER (PARTITION BY branch_id ORDER BY date_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_units
FROM per
"""


def trailing_revenue_by_category(sales: DataFrame) -> DataFrame:
    """Monthly revenue per model category with its trailing twelve-month total."""
    monthly = (
        sales.withColumn("model_category", model_category("model_id"))
        .groupBy("model_category", "year", "month")
        .agg(F.sum("revenue").cast("long").alias("revenue"))
        .withColumn("_month_index", F.col("year") * 12 + F.col("month"))
    )
    last_year = Window.partitionBy("model_category").orderBy("_month_index").rangeBetween(-11, 0)
    return monthly.withColumn(
        "trailing_12m", F.sum("revenue").over(last_year).cast("long")
    ).drop("_month_index")


def trailing_revenue_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_revenue_by_category(_sales(spark, tables_dir, "model_id", "revenue", "month", "year"))


TRAILING_REVENUE_BY_CATEGORY_SQL = VALID_SALES_CTE + """
, monthly AS (
  SELECT split_part(model_id, '-', 1) AS model_category, year, month,
         CAST(sum(revenue) AS BIGINT) AS revenue, year * 12 + month AS idx
  FROM sales GROUP BY 1, 2, 3
)
SELECT model_category, year, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY model_category ORDER BY idx
                               RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_12m
FROM monthly
"""


def sales_rollup_year_month_branch(sales: DataFrame) -> DataFrame:
    """Revenue and units by (year, month, branch), rolled up to month, year and grand total."""
    return (
        sales.rollup("year", "month", "branch_id")
        .agg(
            F.sum("revenue").cast("long").alias("revenue"),
            F.sum("units_sold").cast("long").alias("units"),
            F.grouping_id().alias("_grouping"),
        )
        .select(
            "year",
            "month",
            "branch_id",
            (F.lit(3) - F.bit_count("_grouping")).cast("int").alias("level"),
            "revenue",
            "units",
        )
    )


def sales_rollup_year_month_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_rollup_year_month_branch(_sales(spark, tables_dir, "branch_id", "revenue", "units_sold", "month", "year"))


SALES_ROLLUP_YEAR_MONTH_BRANCH_SQL = VALID_SALES_CTE + """
SELECT year, month, branch_id,
       CAST(3 - bit_count(GROUPING(year, month, branch_id)) AS INTEGER) AS level,
       CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units
FROM sales GROUP BY ROLLUP (year, month, branch_id)
"""


def category_year_pivot(sales: DataFrame) -> DataFrame:
    """Units with one row per year and one column per model category sold, in code-point order.

    Columns are named ``units_<category>``.  A name that only differs in case
    from an earlier one gets its place in the order as a suffix, because Spark
    does not tell such columns apart.
    """
    # One row per year and category; read for the categories and again for their units.
    per = materialize(
        sales.groupBy("year", model_category("model_id").alias("model_category"))
        .agg(F.sum("units_sold").cast("long").alias("units"))
    )
    categories = [r.model_category for r in per.select("model_category").distinct().orderBy("model_category").collect()]
    names: list[str] = []
    taken = {f"units_{category}".lower() for category in categories}
    for place, category in enumerate(categories):
        name = f"units_{category}"
        if name.lower() in {n.lower() for n in names}:
            while name.lower() in taken:
                name = f"{name}_{place}"
            taken.add(name.lower())
        names.append(name)
    return per.groupBy("year").pivot("model_category", categories).agg(F.sum("units")).toDF("year", *names).orderBy("year")


def category_year_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_year_pivot(_sales(spark, tables_dir, "model_id", "units_sold", "year"))


# --- dealer activity ---------------------------------------------------------


def dealer_first_last_sale(sales: DataFrame) -> DataFrame:
    """First and last period and calendar date per dealer, with active periods and branches.

    One pass: the sales are first reduced to one row per (dealer, period,
    branch) on the map side, and the distinct counts run over that.
    """
    per = sales.groupBy("dealer_id", "date_id", "branch_id").agg(
        F.min(sale_date("year", "month", "day")).alias("_first"),
        F.max(sale_date("year", "month", "day")).alias("_last"),
    )
    return per.groupBy("dealer_id").agg(
        F.min("date_id").alias("first_date_id"),
        F.max("date_id").alias("last_date_id"),
        F.min("_first").alias("first_sale_date"),
        F.max("_last").alias("last_sale_date"),
        F.countDistinct("date_id").alias("periods"),
        F.countDistinct("branch_id").alias("branches"),
    )


def dealer_first_last_sale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dealer_first_last_sale(_sales(spark, tables_dir, "branch_id", "dealer_id", "date_id", "day", "month", "year"))


DEALER_FIRST_LAST_SALE_SQL = VALID_SALES_CTE + """
SELECT dealer_id, min(date_id) AS first_date_id, max(date_id) AS last_date_id,
       min(make_date(year, month, day)) AS first_sale_date,
       max(make_date(year, month, day)) AS last_sale_date,
       count(DISTINCT date_id) AS periods, count(DISTINCT branch_id) AS branches
FROM sales GROUP BY dealer_id
"""


def _active_dealer_years(sales: DataFrame) -> DataFrame:
    return sales.select("dealer_id", "year").distinct()


def new_dealers_per_year(sales: DataFrame) -> DataFrame:
    """Dealers selling for the first time, and dealers active, per calendar year."""
    active_pairs = _active_dealer_years(sales)
    active = active_pairs.groupBy("year").agg(F.count(F.lit(1)).alias("active_dealers"))
    first = (
        active_pairs.groupBy("dealer_id").agg(F.min("year").alias("year"))
        .groupBy("year").agg(F.count(F.lit(1)).alias("new_dealers"))
    )
    return active.join(first, "year", "left").select(
        "year",
        F.coalesce("new_dealers", F.lit(0)).cast("long").alias("new_dealers"),
        "active_dealers",
    )


def new_dealers_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_dealers_per_year(_sales(spark, tables_dir, "dealer_id", "year"))


NEW_DEALERS_PER_YEAR_SQL = VALID_SALES_CTE + """
, firsts AS (SELECT dealer_id, min(year) AS first_year FROM sales GROUP BY dealer_id)
SELECT a.year,
       (SELECT count(*) FROM firsts f WHERE f.first_year = a.year) AS new_dealers,
       a.active_dealers
FROM (SELECT year, count(DISTINCT dealer_id) AS active_dealers FROM sales GROUP BY year) a
"""


def lapsed_dealers_per_year(sales: DataFrame) -> DataFrame:
    """Active dealers per year and those with no sale in the next calendar year.

    The last year with sales is left out, since its next year is not known yet.
    """
    active_pairs = _active_dealer_years(sales)
    next_year = active_pairs.select("dealer_id", (F.col("year") - 1).alias("year"))
    lapsed = (
        active_pairs.join(next_year, ["dealer_id", "year"], "left_anti")
        .groupBy("year").agg(F.count(F.lit(1)).alias("lapsed_dealers"))
    )
    # One row per calendar year, so the window over all of them stays tiny.
    every_year = Window.partitionBy()
    return (
        active_pairs.groupBy("year")
        .agg(F.count(F.lit(1)).alias("active_dealers"))
        .withColumn("_last_year", F.max("year").over(every_year))
        .where(F.col("year") < F.col("_last_year"))
        .join(lapsed, "year", "left")
        .select(
            "year",
            "active_dealers",
            F.coalesce("lapsed_dealers", F.lit(0)).cast("long").alias("lapsed_dealers"),
        )
        .withColumn("lapse_rate", share("lapsed_dealers", "active_dealers"))
    )


def lapsed_dealers_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lapsed_dealers_per_year(_sales(spark, tables_dir, "dealer_id", "year"))


LAPSED_DEALERS_PER_YEAR_SQL = VALID_SALES_CTE + """
, active AS (SELECT DISTINCT dealer_id, year FROM sales)
SELECT a.year, count(*) AS active_dealers,
       count(*) FILTER (WHERE n.dealer_id IS NULL) AS lapsed_dealers,
       (count(*) FILTER (WHERE n.dealer_id IS NULL))::DOUBLE / count(*) AS lapse_rate
FROM active a LEFT JOIN active n ON a.dealer_id = n.dealer_id AND n.year = a.year + 1
WHERE a.year < (SELECT max(year) FROM active)
GROUP BY a.year
"""


# --- revenue per unit distributions ------------------------------------------


def _rev_per_unit_rows(sales: DataFrame) -> DataFrame:
    """Revenue per unit of every sale, with its model, category and file line."""
    return sales.select(
        "file_name",
        "line_no",
        "model_id",
        model_category("model_id").alias("model_category"),
        rev_per_unit("revenue", "units_sold").alias("rev_per_unit"),
    )


def median_rev_per_unit_by_category(sales: DataFrame) -> DataFrame:
    """Exact median revenue per unit per model category."""
    medians = exact_quantiles(_rev_per_unit_rows(sales), "model_category", "rev_per_unit", [0.5], "sales")
    return medians.select("model_category", "sales", F.col("quantiles")[0].alias("median_rev_per_unit"))


def median_rev_per_unit_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_rev_per_unit_by_category(_sales(spark, tables_dir, "model_id", "revenue", "units_sold"))


MEDIAN_REV_PER_UNIT_BY_CATEGORY_SQL = VALID_SALES_CTE + """
SELECT split_part(model_id, '-', 1) AS model_category, count(*) AS sales,
       median(revenue::DOUBLE / units_sold) AS median_rev_per_unit
FROM sales GROUP BY 1
"""


def approx_rev_per_unit_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of revenue per unit per model category.

    ``percentile_approx`` keeps a fixed-size summary per group; its rank error
    is at most 1 / ``accuracy`` of the group's rows, and it returns values that
    occur in the data.
    """
    rows = _rev_per_unit_rows(sales)
    return (
        rows.groupBy("model_category")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.percentile_approx("rev_per_unit", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
        .select(
            "model_category",
            "sales",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_rev_per_unit_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_rev_per_unit_quantiles(_sales(spark, tables_dir, "model_id", "revenue", "units_sold"))


def rev_per_unit_outliers(sales: DataFrame, min_sales: int = 20, fence: float = 3.0) -> DataFrame:
    """Sales whose revenue per unit lies outside the model's quartile fences.

    Quartiles interpolate linearly at position p * (n - 1) of the model's
    ascending values.  Positions and model sizes come from the distributed
    prefix count in one pass over the sales, so the quartiles are exact
    without collecting a model's values in one task.  There are many models,
    for which this is faster than a quantile summary per model.
    """
    placed = positions(
        _rev_per_unit_rows(sales).select(
            "model_id",
            "rev_per_unit",
            F.xxhash64("file_name", "line_no").alias("_line_hash"),  # only orders equal values
            "file_name",
            "line_no",
        ),
        ["rev_per_unit", "_line_hash"],
        "_position",
        partition_by=["model_id"],
        size_output="_n",
    ).where(F.col("_n") >= min_sales)

    def at(pos: F.Column) -> F.Column:
        return F.max(F.when(F.col("_position") == pos, F.col("rev_per_unit")))

    h1 = (F.col("_n") - 1) * 0.25
    h3 = (F.col("_n") - 1) * 0.75
    corners = placed.groupBy("model_id", "_n").agg(
        at(F.floor(h1)).alias("_q1_lo"),
        at(F.ceil(h1)).alias("_q1_hi"),
        at(F.floor(h3)).alias("_q3_lo"),
        at(F.ceil(h3)).alias("_q3_hi"),
    )
    quartiles = corners.select(
        "model_id",
        (F.col("_q1_lo") + (h1 - F.floor(h1)) * (F.col("_q1_hi") - F.col("_q1_lo"))).alias("q1"),
        (F.col("_q3_lo") + (h3 - F.floor(h3)) * (F.col("_q3_hi") - F.col("_q3_lo"))).alias("q3"),
    )
    spread = F.col("q3") - F.col("q1")
    return (
        placed.join(quartiles, "model_id")
        .where(
            (F.col("rev_per_unit") < F.col("q1") - fence * spread)
            | (F.col("rev_per_unit") > F.col("q3") + fence * spread)
        )
        .select("file_name", "line_no", "model_id", "rev_per_unit", "q1", "q3")
    )


def rev_per_unit_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev_per_unit_outliers(_sales(spark, tables_dir, "model_id", "revenue", "units_sold"))


REV_PER_UNIT_OUTLIERS_SQL = VALID_SALES_CTE + """
, rows AS (SELECT file_name, line_no, model_id, revenue::DOUBLE / units_sold AS rev_per_unit FROM sales)
, q AS (
  SELECT model_id, quantile_cont(rev_per_unit, 0.25) AS q1, quantile_cont(rev_per_unit, 0.75) AS q3
  FROM rows GROUP BY model_id HAVING count(*) >= 20
)
SELECT r.file_name, r.line_no, r.model_id, r.rev_per_unit, q.q1, q.q3
FROM rows r JOIN q USING (model_id)
WHERE r.rev_per_unit < q.q1 - 3 * (q.q3 - q.q1) OR r.rev_per_unit > q.q3 + 3 * (q.q3 - q.q1)
"""


def approx_top_models_by_units(sales: DataFrame, support: float = 0.01) -> DataFrame:
    """Models holding at least ``support`` of all units, from bounded per-task summaries."""
    return heavy_hitters(sales, "model_id", "units_sold", support, estimate_column="units_estimate")


def approx_top_models_by_units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_models_by_units(_sales(spark, tables_dir, "model_id", "units_sold"))


def dealer_churn_by_branch(sales: DataFrame) -> DataFrame:
    """Per branch and year: dealers active there, and those that leave it while staying active.

    A dealer leaves a branch in a year when it sells through the branch that
    year, not the next calendar year, yet sells through another branch in the
    next year.  The last year with sales is left out.
    """
    active = sales.select("branch_id", "dealer_id", "year").distinct()
    next_at_branch = active.select("branch_id", "dealer_id", (F.col("year") - 1).alias("year"))
    dealer_next_year = (
        active.select("dealer_id", (F.col("year") - 1).alias("year")).distinct()
    )
    moved = active.join(next_at_branch, ["branch_id", "dealer_id", "year"], "left_anti").join(
        dealer_next_year, ["dealer_id", "year"], "left_semi"
    )
    counts = active.groupBy("branch_id", "year").agg(F.count(F.lit(1)).alias("active_dealers"))
    # One row per calendar year, so the window over all of them stays tiny;
    # the last year is then removed by an anti join on the year.
    years = counts.select("year").distinct()
    last_year = years.select(F.max("year").over(Window.partitionBy()).alias("year")).distinct()
    left = moved.groupBy("branch_id", "year").agg(F.count(F.lit(1)).alias("dealers_moved"))
    return (
        counts.join(last_year, "year", "left_anti")
        .join(left, ["branch_id", "year"], "left")
        .select(
            "branch_id",
            "year",
            "active_dealers",
            F.coalesce("dealers_moved", F.lit(0)).cast("long").alias("dealers_moved"),
        )
    )


def dealer_churn_by_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dealer_churn_by_branch(_sales(spark, tables_dir, "branch_id", "dealer_id", "year"))


DEALER_CHURN_BY_BRANCH_SQL = VALID_SALES_CTE + """
, active AS (SELECT DISTINCT branch_id, dealer_id, year FROM sales)
SELECT a.branch_id, a.year, count(*) AS active_dealers,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM active n WHERE n.branch_id = a.branch_id AND n.dealer_id = a.dealer_id
             AND n.year = a.year + 1)
         AND EXISTS (SELECT 1 FROM active o WHERE o.dealer_id = a.dealer_id AND o.year = a.year + 1)
       ) AS dealers_moved
FROM active a
WHERE a.year < (SELECT max(year) FROM active)
GROUP BY a.branch_id, a.year
"""
