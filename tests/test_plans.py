"""Plan shapes the jobs rely on at scale: pushdown, pruning and no pairwise joins."""

from __future__ import annotations

import pytest

from salesmart.model import DIMENSIONS
from salesmart.operators.dedupe import one_row_per_line
from salesmart.plans import analytics, audits, dimensions, quality, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_pushes_the_period_filter_and_prunes_columns(spark, sf0001):
    plan = _plan(warehouse.units_by_branch_year_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(date_id), GreaterThan(date_id,DT00000)]" in plan
    assert "ReadSchema: struct<units_sold:int,date_id:string,year:int,branch_name:string>" in plan


def test_lines_are_dealt_out_before_copies_are_dropped(spark, sf0001):
    for job in (analytics.dealer_first_last_sale_job, analytics.running_units_by_branch_job):
        assert "REPARTITION_BY_COL" in _plan(job(spark, sf0001))


def test_lines_are_dealt_out_before_files_are_counted(spark, sf0001):
    assert "REPARTITION_BY_COL" in _plan(audits.file_row_reconciliation_job(spark, sf0001))


def test_rows_are_dealt_out_before_repeats_are_dropped(spark, sf0001):
    assert "REPARTITION_BY_COL" in _plan(quality.deduplicate_sales_job(spark, sf0001))


def test_dealer_estimates_hold_few_sketches_at_a_time(spark, sf0001):
    plan = _plan(analytics.approx_distinct_dealers_by_branch_year_job(spark, sf0001))
    assert "ObjectHashAggregate" in plan


def test_fact_lookups_are_broadcast_without_a_shuffle_of_silver(spark, sf0001):
    from salesmart.model import DIMENSIONS
    from salesmart.plans import facts

    wh = warehouse.Warehouse.fresh(spark, "plan_check")
    rows = warehouse.silver_rows(spark, sf0001)
    wh.load_dimensions(rows)
    fact = facts.resolve_keys(rows, {role: wh.dimension(role) for role in DIMENSIONS})
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


def test_rows_are_dealt_out_before_members_are_found(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/raw_sales.parquet")
    assert "REPARTITION_BY_COL" in _plan(dimensions.stacked_members(rows, {"dim_dealer": DIMENSIONS["dealer"]}))


def test_lines_are_dealt_out_once_before_they_are_sorted(spark, sf0001):
    plan = _plan(one_row_per_line(spark.read.parquet(f"{sf0001}/raw_sales.parquet")))
    assert plan.count("Exchange ") == 1 and "REPARTITION_BY_COL" in plan


def test_resent_files_are_found_by_dealing_out_hashes(spark, sf0001):
    assert "hashpartitioning(file_name#" in (plan := _plan(audits.resent_file_duplicates_job(spark, sf0001)))
    assert "REPARTITION_BY_COL" in plan
