"""Validation rules of sales rows.

Each rule is a boolean column over trimmed values; a rule that meets a NULL
fails.  Rule names, in reporting order, name the column each rule checks;
``sale_date`` is the calendar rule on year, month and day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.columns import is_real_date

# Length limits of the landing table: ids up to 200 characters, names up to 2,000.
MAX_ID_LENGTH = 200
MAX_NAME_LENGTH = 2000

# Rule names in the order failures are reported.
RULE_NAMES = [
    "branch_id",
    "dealer_id",
    "model_id",
    "date_id",
    "branch_name",
    "dealer_name",
    "units_sold",
    "revenue",
    "sale_date",
]


def _id_ok(c: str) -> Column:
    return F.length(F.col(c)).between(1, MAX_ID_LENGTH)


def _name_ok(c: str) -> Column:
    return F.length(F.col(c)) <= MAX_NAME_LENGTH


def rule_checks() -> list[tuple[str, Column]]:
    """(name, passes) for every rule; ``passes`` is never NULL."""
    raw = [
        ("branch_id", _id_ok("branch_id")),
        ("dealer_id", _id_ok("dealer_id")),
        ("model_id", _id_ok("model_id")),
        ("date_id", _id_ok("date_id")),
        ("branch_name", _name_ok("branch_name")),
        ("dealer_name", _name_ok("dealer_name")),
        ("units_sold", F.col("units_sold") > 0),
        ("revenue", F.col("revenue") >= 0),
        ("sale_date", is_real_date("year", "month", "day")),
    ]
    return [(name, F.coalesce(check, F.lit(False))) for name, check in raw]


def passes_rules(skip: tuple[str, ...] = ()) -> Column:
    """True when a row passes every rule not listed in ``skip``."""
    checks = [check for name, check in rule_checks() if name not in skip]
    return reduce(lambda a, b: a & b, checks)


def failed_rules() -> Column:
    """Array of the names of the rules a row fails, in reporting order."""
    return F.array_compact(
        F.array(*[F.when(~check, F.lit(name)) for name, check in rule_checks()])
    )
