"""Repair of quarantined sales on built rows, one for each kind of gap."""

from __future__ import annotations


from salesmart.model import LANDING_COLUMNS
from salesmart.plans.repair import VALID, repair_quarantine
from salesmart.plans.silver import QUARANTINE, quarantine
from salesmart.sources.store import TableStore

GOOD = dict(branch_id="B1", dealer_id="D1", model_id="M-1", revenue=5, units_sold=1, date_id="DT00001", day=1, month=1,
            year=2020, branch_name="North", dealer_name="Ann")
#: What is wrong with each row, and the columns that its repair fills (None: it stays in the quarantine).
CASES = [
    (dict(branch_name=None), ["branch_name"]),
    (dict(branch_id=None, branch_name=" NORTH "), ["branch_id"]),
    (dict(branch_id=None, dealer_name=None), ["branch_id", "dealer_name"]),
    (dict(dealer_id=None), None),  # two dealers are called Ann
    (dict(dealer_id=None, dealer_name="Bob"), ["dealer_id"]),
    (dict(branch_id=None, branch_name=None), None),
    (dict(branch_name=None, branch_id="B9"), None),
    (dict(branch_name=None, branch_id="B2"), None),  # the stored name is missing, too
    (dict(branch_name=None, units_sold=0), None),
    (dict(branch_name=None, branch_id="b1"), None),
]


def test_each_gap(spark, tmp_path):
    schema = "branch_id string, dealer_id string, model_id string, revenue long, units_sold int, date_id string, day int, month int, year int, branch_name string, dealer_name string, file_name string, line_no int"
    rows = [tuple((GOOD | wrong)[c] for c in LANDING_COLUMNS) + ("f.csv", i) for i, (wrong, _) in enumerate(CASES)]
    branches = spark.createDataFrame([("B1", "north ", 1), ("B2", None, 2)], "branch_id string, branch_name string, dim_branch_key long")
    dealers = spark.createDataFrame(
        [("D1", "Ann", 1), ("D2", "ann", 2), ("D3", "Bob", 3)], "dealer_id string, dealer_name string, dim_dealer_key long"
    )
    store = TableStore(spark, str(tmp_path))
    store.write(QUARANTINE, quarantine(spark.createDataFrame(rows, schema), keep=("file_name", "line_no")))
    expected = {i: filled for i, (_, filled) in enumerate(CASES) if filled}
    recovered = repair_quarantine(store, branches, dealers).collect()
    assert {r.line_no: r.repaired for r in recovered} == expected
    assert {(r.branch_id, r.branch_name.lower()) for r in recovered} == {("B1", "north")}
    assert {r.line_no for r in store.read(QUARANTINE).collect()} == set(range(len(CASES))) - set(expected)
    assert repair_quarantine(store, branches, dealers).count() == 0
    assert store.read_all(VALID).count() == len(expected)
