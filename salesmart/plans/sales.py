"""The validated sales relation that most reports start from.

A landed file line can be stored more than once when a file was landed twice;
such rows are copies.  Reports count each file line once, after trimming text
and keeping only rows that pass every validation rule.  A file sent again
under a new name counts as a file of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import trim_spaces
from salesmart.functions.rules import passes_rules
from salesmart.model import TEXT_COLUMNS
from salesmart.operators.dedupe import LINE_KEY, distinct_rows


def trim_text(df: DataFrame) -> DataFrame:
    """Strip leading and trailing spaces from every text column present."""
    return df.withColumns({c: trim_spaces(c) for c in TEXT_COLUMNS if c in df.columns})


def valid_sales(raw: DataFrame, *columns: str) -> DataFrame:
    """One trimmed row per file line that passes every validation rule, with the columns asked for.

    Copies of a line are identical, so distinct rows with the line key are
    distinct lines.  Only those columns are shuffled, and nothing is sorted.
    Nearly all lines are distinct, so they are dealt out by line key first: a
    task then holds the lines of its partition, not those of a whole input file.
    """
    wanted = [*columns, *(c for c in LINE_KEY if c not in columns)]
    lines = trim_text(raw).where(passes_rules()).select(*wanted).repartition(*LINE_KEY)
    return distinct_rows(lines, wanted)


def share(part: str, whole: str) -> F.Column:
    """part / whole as a double, NULL when the whole is 0 or NULL."""
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole).cast("double"))


# DuckDB reference text of the validated sales relation, used by the reference
# queries of the reports: trimmed text, every rule passed, one row per file line.
VALID_SALES_CTE = """
WITH trimmed AS (
  SELECT trim(branch_id, ' ') AS branch_id, trim(dealer_id, ' ') AS dealer_id,
         trim(model_id, ' ') AS model_id, revenue, units_sold, trim(date_id, ' ') AS date_id,
         day, month, year, trim(branch_name, ' ') AS branch_name,
         trim(dealer_name, ' ') AS dealer_name, product_name, file_name, line_no, landed_at
  FROM raw_sales
), sales AS (
  SELECT DISTINCT ON (file_name, line_no) * FROM trimmed
  WHERE coalesce(length(branch_id) BETWEEN 1 AND 200, false)
    AND coalesce(length(dealer_id) BETWEEN 1 AND 200, false)
    AND coalesce(length(model_id) BETWEEN 1 AND 200, false)
    AND coalesce(length(date_id) BETWEEN 1 AND 200, false)
    AND coalesce(length(branch_name) <= 2000, false)
    AND coalesce(length(dealer_name) <= 2000, false)
    AND coalesce(units_sold > 0, false)
    AND coalesce(revenue >= 0, false)
    AND coalesce(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1
        AND day <= CASE WHEN month = 2 THEN
                          CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0
                               THEN 29 ELSE 28 END
                        WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END, false)
)
"""
