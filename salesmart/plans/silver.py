"""Bronze to silver: model category and revenue per unit, with optional cleaning.

By default silver keeps every bronze row unchanged and only adds the two
derived columns; the row count does not change.  With cleaning switched on,
text is trimmed, rows failing validation go to a quarantine with the names of
the rules they broke, and repeated rows collapse to one (the feed has no sale
id, so genuinely equal sales collapse too; that is the defined effect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.functions.columns import model_category, rev_per_unit
from salesmart.functions.rules import failed_rules, passes_rules
from salesmart.model import LANDING_COLUMNS, SILVER_COLUMNS
from salesmart.plans.sales import trim_text
from salesmart.sources.store import TableStore

SILVER = "silver"
QUARANTINE = "quarantine"


def refine(bronze: DataFrame) -> DataFrame:
    """Silver rows: the eleven landing columns plus model_category and rev_per_unit."""
    return bronze.select(
        *LANDING_COLUMNS,
        model_category("model_id").alias("model_category"),
        rev_per_unit("revenue", "units_sold").alias("rev_per_unit"),
    )


def validate(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trimmed rows that pass every rule; repeats stay."""
    return trim_text(rows.select(*LANDING_COLUMNS, *keep)).where(passes_rules())


def quarantine(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trimmed rows that fail at least one rule, with ``reasons``: the failed rule names in order."""
    return (
        trim_text(rows.select(*LANDING_COLUMNS, *keep))
        .where(~passes_rules())
        .withColumn("reasons", failed_rules())
    )


def deduplicate(rows: DataFrame) -> DataFrame:
    """One row per distinct combination of the eleven landing values, NULL equal to NULL.

    Few rows repeat, so they are dealt out by value first: a task then holds the
    rows of its partition, not those of a whole input file.
    """
    return rows.select(*LANDING_COLUMNS).repartition(*LANDING_COLUMNS).distinct()


def refine_clean(bronze: DataFrame, validated: bool = True, deduplicated: bool = True) -> DataFrame:
    """Silver with cleaning: trimmed and validated and/or de-duplicated rows plus derived columns."""
    rows = validate(bronze) if validated else bronze.select(*LANDING_COLUMNS)
    return refine(deduplicate(rows) if deduplicated else rows)


def build_silver(
    store: TableStore,
    bronze: DataFrame,
    clean: bool = False,
    *,
    validated: bool | None = None,
    deduplicated: bool | None = None,
) -> DataFrame:
    """Replace the silver dataset with the refinement of ``bronze`` and return it.

    Both cleaning steps are off by default, so silver keeps every bronze row.
    ``clean`` switches on validation and de-duplication together; each can
    also be chosen on its own.  With validation the failing rows are written
    to the quarantine table first.
    """
    validated = clean if validated is None else validated
    deduplicated = clean if deduplicated is None else deduplicated
    if validated:
        store.write(QUARANTINE, quarantine(bronze))
    if validated or deduplicated:
        silver = refine_clean(bronze, validated, deduplicated)
    else:
        silver = refine(bronze)
    store.write(SILVER, silver.select(*SILVER_COLUMNS))
    return store.read(SILVER)


# DuckDB reference text of silver over the raw landing rows (first load from the seed mark).
SILVER_SQL = """
SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id, day, month, year,
       branch_name, dealer_name, split_part(model_id, '-', 1) AS model_category,
       CASE WHEN units_sold <> 0 THEN revenue::DOUBLE / units_sold END AS rev_per_unit
FROM raw_sales WHERE date_id IS NOT NULL
"""

_TRIMMED_SQL = """
WITH trimmed AS (
  SELECT trim(branch_id, ' ') AS branch_id, trim(dealer_id, ' ') AS dealer_id,
         trim(model_id, ' ') AS model_id, revenue, units_sold, trim(date_id, ' ') AS date_id,
         day, month, year, trim(branch_name, ' ') AS branch_name,
         trim(dealer_name, ' ') AS dealer_name
  FROM raw_sales {where}
), checked AS (
  SELECT *,
    list_filter([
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
           THEN 'sale_date' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM trimmed
)
"""

# Reference text: rows of every landed line that pass all rules (trimmed, repeats kept).
VALIDATED_SALES_SQL = _TRIMMED_SQL.format(where="") + """
SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id, day, month, year,
       branch_name, dealer_name
FROM checked WHERE len(reasons) = 0
"""

# Reference text: rows that fail at least one rule, with the failed rule names in order.
QUARANTINED_SALES_SQL = _TRIMMED_SQL.format(where="") + """
SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id, day, month, year,
       branch_name, dealer_name, reasons
FROM checked WHERE len(reasons) > 0
"""

# Reference text: distinct landing rows, NULL equal to NULL.
DEDUPLICATED_SALES_SQL = """
SELECT DISTINCT branch_id, dealer_id, model_id, revenue, units_sold, date_id, day, month, year,
       branch_name, dealer_name
FROM raw_sales
"""

# Reference text: silver with cleaning switched on.
CLEAN_SILVER_SQL = _TRIMMED_SQL.format(where="WHERE date_id IS NOT NULL") + """
SELECT DISTINCT branch_id, dealer_id, model_id, revenue, units_sold, date_id, day, month, year,
       branch_name, dealer_name, split_part(model_id, '-', 1) AS model_category,
       revenue::DOUBLE / units_sold AS rev_per_unit
FROM checked WHERE len(reasons) = 0
"""
