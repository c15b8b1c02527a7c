"""Reusable DataFrame operators that scale past a single task per group."""

from salesmart.operators.dedupe import distinct_rows, one_row_per_line
from salesmart.operators.keys import assign_dense_keys
from salesmart.operators.merge import assert_unique_keys, merge_replace
from salesmart.operators.prefix import positions, prefix_aggregate
from salesmart.operators.quantiles import exact_quantiles
from salesmart.operators.sketches import heavy_hitters
from salesmart.operators.survivor import latest_attribute
from salesmart.operators.topk import top_k_with_ties

__all__ = [
    "assert_unique_keys",
    "assign_dense_keys",
    "distinct_rows",
    "heavy_hitters",
    "latest_attribute",
    "merge_replace",
    "one_row_per_line",
    "positions",
    "prefix_aggregate",
    "top_k_with_ties",
]
