"""Name versions on built rows, and the fact that points to them."""

from __future__ import annotations

from salesmart.plans.versions import FACT, build_type2_dimensions
from salesmart.sources.store import TableStore


def test_returning_name_and_fact(spark, tmp_path):
    names = [("DT1", "Old"), ("DT1", "OLD"), ("DT2", "old"), ("DT4", "New"), ("DT5", "Old"), ("DT5", "Ola")]
    rows = [("B1", n, "D1", "Ann", "M", d, 10 + i, 1) for i, (d, n) in enumerate(names)] + [("B2", "Old", "D1", "Bea", "M", "DT4", 7, 1)]
    sales = spark.createDataFrame(
        rows, "branch_id string, branch_name string, dealer_id string, dealer_name string, model_id string, date_id string, revenue long, units_sold int"
    )
    store = TableStore(spark, str(tmp_path))
    found = sorted((tuple(r) for r in build_type2_dimensions(store, sales).collect()), key=str)
    assert found == sorted([
        ("branch", "B1", "DT1", "DT4", "old", 3, 33), ("branch", "B1", "DT4", "DT5", "New", 1, 13),
        ("branch", "B1", "DT5", None, "Old", 2, 29), ("branch", "B2", "DT4", None, "Old", 1, 7),
        # in DT4 both names occur, and the greater one counts
        ("dealer", "D1", "DT1", "DT4", "Ann", 3, 33), ("dealer", "D1", "DT4", "DT5", "Bea", 2, 20), ("dealer", "D1", "DT5", None, "Ann", 2, 29),
    ], key=str)
    branches = store.read("dim_branch_versions")
    assert sorted(r.dim_branch_version_key for r in branches.collect()) == [1, 2, 3, 4]
    placed = store.read(FACT).join(branches, "dim_branch_version_key").select("date_id", "valid_from", "valid_to").collect()
    assert len(placed) == len(rows)
    assert all(r.valid_from <= r.date_id and (r.valid_to is None or r.date_id < r.valid_to) for r in placed)
