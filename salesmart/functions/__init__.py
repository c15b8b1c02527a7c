"""Column expressions of the sales domain (all JVM-side built-ins)."""

from salesmart.functions.columns import (
    is_real_date,
    model_category,
    rev_per_unit,
    sale_date,
    trim_spaces,
)
from salesmart.functions.rules import RULE_NAMES, failed_rules, passes_rules, rule_checks

__all__ = [
    "RULE_NAMES",
    "failed_rules",
    "is_real_date",
    "model_category",
    "passes_rules",
    "rev_per_unit",
    "rule_checks",
    "sale_date",
    "trim_spaces",
]
