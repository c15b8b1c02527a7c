"""One check per semantic decision of the warehouse, on rows built here (odd rows included)."""

from __future__ import annotations

from pyspark.sql import types as T

from salesmart.model import BRANCH, DIMENSIONS, FACT_COLUMNS, LANDING_SCHEMA
from salesmart.plans import dimensions as dims
from salesmart.plans import facts
from salesmart.plans.analytics import category_year_pivot
from salesmart.plans.reports import units_by_branch_year
from salesmart.plans.silver import build_silver, refine
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.store import TableStore


def _landing(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


ROWS = [
    ("B1", "D1", "A-M1", 10, 2, "DT00001", 1, 1, 2021, "One", "Dee"),
    (None, "D1", "A-M1", 7, 1, "DT00001", 1, 1, 2021, "Nobody", "Dee"),
    ("B1", None, None, 5, 0, "DT00002", 2, 1, 2021, None, None),
    (" B1", "D2", "-M2", 3, 3, "DT00002", 3, 1, 2022, "Padded", "Eve"),
    ("B2", "D2", "NOHY", 4, 4, "DT00003", 4, 1, None, None, "Eve"),
]


def test_units_stay_integers_and_rev_per_unit_is_a_double(spark):
    silver = refine(_landing(spark, ROWS))
    types = {f.name: f.dataType for f in silver.schema.fields}
    assert types["units_sold"] == T.IntegerType()
    assert types["rev_per_unit"] == T.DoubleType()
    assert silver.count() == len(ROWS)


def test_dimensions_skip_null_keys_but_keep_padded_ids(spark):
    built = dims.build_dimension(_landing(spark, ROWS), BRANCH)
    got = sorted((r.branch_id, r.branch_name, r.dim_branch_key) for r in built.collect())
    assert got == [(" B1", "Padded", 1), ("B1", None, 2), ("B2", None, 3)]


def test_fact_keeps_rows_with_null_business_keys(spark):
    silver = refine(_landing(spark, ROWS))
    current = {role: dims.build_dimension(silver, spec) for role, spec in DIMENSIONS.items()}
    fact = facts.resolve_keys(silver, current)
    assert fact.columns == FACT_COLUMNS
    assert fact.count() == len(ROWS)
    assert fact.where("dim_branch_key IS NULL").count() == 1
    assert fact.where("dim_dealer_key IS NULL AND dim_model_key IS NULL").count() == 1


def test_report_groups_by_name_and_orders_nulls_and_ties(spark):
    rows = [
        ("B1", "D", "M", 1, 5, "DT1", 1, 1, 2021, "Beta", "d"),
        ("B2", "D", "M", 1, 5, "DT1", 1, 1, 2021, "Alpha", "d"),
        ("B3", "D", "M", 1, None, "DT1", 1, 1, 2021, "Gamma", "d"),
        ("B4", "D", "M", 1, 2, "DT1", 1, 1, None, "Delta", "d"),
        ("B5", "D", "M", 1, 9, "DT1", 1, 1, 2021, None, "d"),
    ]
    got = [tuple(r) for r in units_by_branch_year(refine(_landing(spark, rows))).collect()]
    assert got == [
        (None, "Delta", 2),
        (2021, None, 9),
        (2021, "Alpha", 5),
        (2021, "Beta", 5),
        (2021, "Gamma", None),
    ]


def test_cleaning_switches_are_independent(spark, tmp_path):
    rows = ROWS + [ROWS[0]]
    store = TableStore(spark, str(tmp_path / "s"))
    assert build_silver(store, _landing(spark, rows)).count() == 6
    assert build_silver(store, _landing(spark, rows), deduplicated=True).count() == 5
    validated = build_silver(store, _landing(spark, rows), validated=True)
    assert validated.count() == 3
    assert store.read("quarantine").count() == 3
    assert build_silver(store, _landing(spark, rows), clean=True).count() == 2


def test_upsert_starts_new_keys_above_existing_and_never_renumbers(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"), "decisions")
    current = spark.createDataFrame([("Z9", "Zed", 7), ("A1", "Old", 2)], "branch_id string, branch_name string, dim_branch_key long")
    warehouse.import_dimension("branch", current)
    rows = [("A1", "D", "M", 1, 1, "DT00009", 1, 1, 2021, "New", "d"), ("A0", "D", "M", 1, 1, "DT00009", 1, 1, 2021, "Fresh", "d")]
    once = dims.load_dimension(warehouse.gold, _landing(spark, rows), BRANCH)
    twice = dims.load_dimension(warehouse.gold, _landing(spark, rows), BRANCH)
    expected = [("A0", "Fresh", 8), ("A1", "New", 2), ("Z9", "Zed", 7)]
    assert sorted(tuple(r) for r in once.select(*BRANCH.columns).collect()) == expected
    assert sorted(tuple(r) for r in twice.select(*BRANCH.columns).collect()) == expected


def test_every_category_has_a_column_of_its_own(spark):
    categories = [*(f"C{k}" for k in range(12)), "other", "a", "A", "a_13"]
    rows = [(f"{c}-1", k + 1, 2020 + year) for k, c in enumerate(categories) for year in range(2)]
    sales = spark.createDataFrame([*rows, ("C0-2", 5, 2020)], "model_id string, units_sold int, year int")
    found = category_year_pivot(sales)
    assert len({c.lower() for c in found.columns}) == len(categories) + 1
    first, second = found.collect()
    assert (first.year, first.units_C0, first.units_C11, first.units_other) == (2020, 6, 12, 13)
    assert sorted(second[1:]) == list(range(1, len(categories) + 1))
