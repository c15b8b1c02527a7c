"""Data-quality jobs: validation with a quarantine, de-duplication, reject summaries.

Validation trims spaces from every text column and then applies the rules
of :mod:`salesmart.functions.rules`.  Every input row lands in exactly one of
the valid rows and the quarantine; the quarantine records the names of the
rules each row broke.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.rules import failed_rules
from salesmart.model import LANDING_COLUMNS
from salesmart.operators.dedupe import one_row_per_line
from salesmart.plans import silver
from salesmart.plans.sales import trim_text
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.tables import read_table


def split_valid(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Write the failing rows with their reasons to the quarantine table; return the valid rows."""
    warehouse.silver_store.write(silver.QUARANTINE, silver.quarantine(rows))
    return silver.validate(rows)


def validate_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed landing rows passing every rule; failing rows go to the quarantine."""
    warehouse = Warehouse.fresh(spark, "validate_sales")
    return split_valid(warehouse, read_table(spark, tables_dir, "raw_sales"))


def quarantine_invalid_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: trimmed failing rows with the names of the rules they broke."""
    warehouse = Warehouse.fresh(spark, "quarantine_invalid_sales")
    split_valid(warehouse, read_table(spark, tables_dir, "raw_sales"))
    return warehouse.silver_store.read(silver.QUARANTINE)


def deduplicate_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct combination of the eleven landing values."""
    return silver.deduplicate(read_table(spark, tables_dir, "raw_sales"))


def rejects_by_rule_and_file(raw: DataFrame) -> DataFrame:
    """Per file and rule: rows failing the rule, and the file's rows (one per line).

    A row failing several rules counts once under each.
    """
    lines = trim_text(one_row_per_line(raw.select(*LANDING_COLUMNS, "file_name", "line_no")))
    file_rows = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("file_rows"))
    failures = (
        lines.select("file_name", F.explode(failed_rules()).alias("rule"))
        .groupBy("file_name", "rule")
        .agg(F.count(F.lit(1)).alias("failed_rows"))
    )
    return failures.join(file_rows, "file_name").select(
        "file_name", "rule", "failed_rows", "file_rows"
    )


def rejects_by_rule_and_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects_by_rule_and_file(read_table(spark, tables_dir, "raw_sales"))


# DuckDB reference text of the reject summary.
REJECTS_BY_RULE_AND_FILE_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM raw_sales),
t AS (
  SELECT file_name, trim(branch_id, ' ') AS branch_id, trim(dealer_id, ' ') AS dealer_id,
         trim(model_id, ' ') AS model_id, trim(date_id, ' ') AS date_id,
         trim(branch_name, ' ') AS branch_name, trim(dealer_name, ' ') AS dealer_name,
         units_sold, revenue, year, month, day FROM lines
), f AS (
  SELECT file_name, unnest([
      CASE WHEN NOT coalesce(length(branch_id) BETWEEN 1 AND 200, false) THEN 'branch_id' END,
      CASE WHEN NOT coalesce(length(dealer_id) BETWEEN 1 AND 200, false) THEN 'dealer_id' END,
      CASE WHEN NOT coalesce(length(model_id) BETWEEN 1 AND 200, false) THEN 'model_id' END,
      CASE WHEN NOT coalesce(length(date_id) BETWEEN 1 AND 200, false) THEN 'date_id' END,
      CASE WHEN NOT coalesce(length(branch_name) <= 2000, false) THEN 'branch_name' END,
      CASE WHEN NOT coalesce(length(dealer_name) <= 2000, false) THEN 'dealer_name' END,
      CASE WHEN NOT coalesce(units_sold > 0, false) THEN 'units_sold' END,
      CASE WHEN NOT coalesce(revenue >= 0, false) THEN 'revenue' END,
      CASE WHEN NOT coalesce(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1
        AND day <= CASE WHEN month = 2 THEN
                          CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0
                               THEN 29 ELSE 28 END
                        WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END, false)
           THEN 'sale_date' END]) AS rule
  FROM t
)
SELECT f.file_name, f.rule, count(*) AS failed_rows,
       (SELECT count(*) FROM lines l WHERE l.file_name = f.file_name) AS file_rows
FROM f WHERE f.rule IS NOT NULL GROUP BY f.file_name, f.rule
"""
