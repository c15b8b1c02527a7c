"""Column functions and validation rules on rows built here, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.functions.columns import is_real_date, model_category, rev_per_unit, sale_date
from salesmart.functions.rules import failed_rules
from salesmart.plans.sales import trim_text


def test_model_category(spark):
    df = spark.createDataFrame([("Jee-M1",), ("ZYXM13",), ("-M2",), ("",), (None,), ("a-b-c",)], "m string")
    got = [r[0] for r in df.select(model_category("m")).collect()]
    assert got == ["Jee", "ZYXM13", "", "", None, "a"]


def test_rev_per_unit_guards_zero_and_null(spark):
    df = spark.createDataFrame([(10, 4), (5, 0), (None, 2), (-9, 3), (7, None)], "r long, u int")
    got = [r[0] for r in df.select(rev_per_unit("r", "u")).collect()]
    assert got == [2.5, None, None, -3.0, None]


def test_real_dates(spark):
    rows = [(2024, 2, 29), (2023, 2, 29), (1900, 2, 29), (2000, 2, 29), (2021, 13, 1), (2021, 4, 31), (2021, 12, 31), (None, 1, 1), (2021, 0, 5)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r[0] for r in df.select(F.coalesce(is_real_date("y", "m", "d"), F.lit(False))).collect()]
    assert got == [True, False, False, True, False, False, True, False, False]
    dates = [r[0] for r in df.select(sale_date("y", "m", "d")).collect()]
    assert dates[0].isoformat() == "2024-02-29" and dates[1] is None


def test_trim_strips_only_spaces(spark):
    df = spark.createDataFrame([("  a b  ", "\tx ", None)], "branch_id string, dealer_id string, model_id string")
    row = trim_text(df).first()
    assert (row.branch_id, row.dealer_id, row.model_id) == ("a b", "\tx", None)


def test_failed_rules_in_reporting_order(spark):
    long_name = "n" * 2001
    rows = [
        (None, "D", "M", 5, 1, "DT1", 1, 1, 2021, "b", "d"),
        ("B", "D", "M", -1, 0, "DT1", 30, 2, 2021, long_name, None),
        ("B", "D", "M", 5, 1, "DT1", 1, 1, 2021, "b", "d"),
    ]
    schema = ("branch_id string, dealer_id string, model_id string, revenue long, units_sold int, "
              "date_id string, day int, month int, year int, branch_name string, dealer_name string")
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(failed_rules()).collect()]
    assert got == [["branch_id"], ["branch_name", "dealer_name", "units_sold", "revenue", "sale_date"], []]


def test_period_slices_cover_the_range_once():
    from salesmart.sources.jdbc import period_slices

    clauses = period_slices("DT01200", "DT02400", 8)
    assert len(clauses) == 8
    assert clauses[0] == "date_id > 'DT01200' AND date_id <= 'DT01350'"
    assert clauses[-1].endswith("date_id <= 'DT02400'")
    assert period_slices("DT00005", "DT00005", 4) == []
    assert period_slices("DT00000", "DT00003", 8) == [
        "date_id > 'DT00000' AND date_id <= 'DT00001'",
        "date_id > 'DT00001' AND date_id <= 'DT00002'",
        "date_id > 'DT00002' AND date_id <= 'DT00003'",
    ]


def test_real_date_rule_matches_the_python_calendar_on_a_grid(spark):
    import datetime as dt

    years = [-1, 0, 1, 4, 100, 400, 1900, 2000, 2023, 2024, 9999, 10000]
    grid = [(y, m, d) for y in years for m in range(-1, 15) for d in range(-1, 33)]

    def real(y, m, d):
        try:
            dt.date(y, m, d)
            return True
        except ValueError:
            return False

    df = spark.createDataFrame(grid, "y int, m int, d int")
    got = {
        (r.y, r.m, r.d): r.ok
        for r in df.select("y", "m", "d", F.coalesce(is_real_date("y", "m", "d"), F.lit(False)).alias("ok")).collect()
    }
    assert got == {(y, m, d): real(y, m, d) for y, m, d in grid}


def test_branch_name_history_trims_and_keeps_case(spark):
    from salesmart.plans.audits import branch_name_history

    # made-up branch names for the test
    rows = [
        (" B1", "North ", "DT00002"), ("B1", "North", "DT00001"), ("B1", "NORTH", "DT00003"),
        ("B1", None, "DT00004"), ("B1", "North", None), ("", "Empty", "DT00001"), (None, "X", "DT00001"),
    ]
    df = spark.createDataFrame(rows, "branch_id string, branch_name string, date_id string")
    got = sorted(tuple(r) for r in branch_name_history(df).collect())
    assert got == [("B1", "NORTH", "DT00003", "DT00003", 1), ("B1", "North", "DT00001", "DT00002", 2)]
