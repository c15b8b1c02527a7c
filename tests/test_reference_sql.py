"""Each job against its DuckDB reference SQL, over the tables with nulls and repeats."""

from __future__ import annotations

import pytest

from salesmart.model import DIMENSIONS
from salesmart.plans import analytics, audits, dimensions, quality, reports, silver, warehouse
from tests.oracle import assert_same

CASES = {
    "build_silver": (warehouse.build_silver_job, silver.SILVER_SQL),
    "build_silver_clean": (warehouse.build_silver_clean_job, silver.CLEAN_SILVER_SQL),
    "validate_sales": (quality.validate_sales_job, silver.VALIDATED_SALES_SQL),
    "quarantine_invalid_sales": (quality.quarantine_invalid_sales_job, silver.QUARANTINED_SALES_SQL),
    "deduplicate_sales": (quality.deduplicate_sales_job, silver.DEDUPLICATED_SALES_SQL),
    "rejects_by_rule_and_file": (quality.rejects_by_rule_and_file_job, quality.REJECTS_BY_RULE_AND_FILE_SQL),
    "load_bronze_increment": (warehouse.load_bronze_increment_job, warehouse.BRONZE_INCREMENT_SQL),
    "advance_load_mark": (warehouse.advance_load_mark_job, warehouse.ADVANCED_MARK_SQL),
    "classify_incoming_branches": (warehouse.classify_incoming_branches_job, warehouse.CLASSIFIED_BRANCHES_SQL),
    "branch_name_changes": (warehouse.branch_name_changes_job, warehouse.BRANCH_NAME_CHANGES_SQL),
    "load_fact_sales": (warehouse.load_fact_sales_job, warehouse.FACT_SQL),
    "warehouse_table_counts": (warehouse.warehouse_table_counts_job, warehouse.TABLE_COUNTS_SQL),
    "fact_silver_reconciliation": (warehouse.fact_silver_reconciliation_job, warehouse.RECONCILIATION_SQL),
    "star_revenue_by_category": (warehouse.star_revenue_by_category_job, warehouse.STAR_REVENUE_BY_CATEGORY_SQL),
    "average_deal_by_branch_year": (analytics.average_deal_by_branch_year_job, analytics.AVERAGE_DEAL_BY_BRANCH_YEAR_SQL),
    "revenue_by_branch_month": (analytics.revenue_by_branch_month_job, analytics.REVENUE_BY_BRANCH_MONTH_SQL),
    "units_by_category_year": (analytics.units_by_category_year_job, analytics.UNITS_BY_CATEGORY_YEAR_SQL),
    "units_by_calendar_month": (analytics.units_by_calendar_month_job, analytics.UNITS_BY_CALENDAR_MONTH_SQL),
    "revenue_by_dealer_year": (analytics.revenue_by_dealer_year_job, analytics.REVENUE_BY_DEALER_YEAR_SQL),
    "distinct_dealers_per_branch_year": (analytics.distinct_dealers_per_branch_year_job, analytics.DISTINCT_DEALERS_PER_BRANCH_YEAR_SQL),
    "category_share_by_branch": (analytics.category_share_by_branch_job, analytics.CATEGORY_SHARE_BY_BRANCH_SQL),
    "dealer_share_within_branch": (analytics.dealer_share_within_branch_job, analytics.DEALER_SHARE_WITHIN_BRANCH_SQL),
    "branch_revenue_rank": (analytics.branch_revenue_rank_job, analytics.BRANCH_REVENUE_RANK_SQL),
    "top_branches_per_year": (analytics.top_branches_per_year_job, analytics.TOP_BRANCHES_PER_YEAR_SQL),
    "top_models_per_category": (analytics.top_models_per_category_job, analytics.TOP_MODELS_PER_CATEGORY_SQL),
    "branch_yoy_growth": (analytics.branch_yoy_growth_job, analytics.BRANCH_YOY_GROWTH_SQL),
    "running_units_by_branch": (analytics.running_units_by_branch_job, analytics.RUNNING_UNITS_BY_BRANCH_SQL),
    "trailing_revenue_by_category": (analytics.trailing_revenue_by_category_job, analytics.TRAILING_REVENUE_BY_CATEGORY_SQL),
    "sales_rollup_year_month_branch": (analytics.sales_rollup_year_month_branch_job, analytics.SALES_ROLLUP_YEAR_MONTH_BRANCH_SQL),
    "dealer_first_last_sale": (analytics.dealer_first_last_sale_job, analytics.DEALER_FIRST_LAST_SALE_SQL),
    "new_dealers_per_year": (analytics.new_dealers_per_year_job, analytics.NEW_DEALERS_PER_YEAR_SQL),
    "lapsed_dealers_per_year": (analytics.lapsed_dealers_per_year_job, analytics.LAPSED_DEALERS_PER_YEAR_SQL),
    "median_rev_per_unit_by_category": (analytics.median_rev_per_unit_by_category_job, analytics.MEDIAN_REV_PER_UNIT_BY_CATEGORY_SQL),
    "rev_per_unit_outliers": (analytics.rev_per_unit_outliers_job, analytics.REV_PER_UNIT_OUTLIERS_SQL),
    "dealer_churn_by_branch": (analytics.dealer_churn_by_branch_job, analytics.DEALER_CHURN_BY_BRANCH_SQL),
    "branch_name_history": (audits.branch_name_history_job, audits.BRANCH_NAME_HISTORY_SQL),
    "branch_row_share": (audits.branch_row_share_job, audits.BRANCH_ROW_SHARE_SQL),
    "sales_column_profile": (audits.sales_column_profile_job, audits.SALES_COLUMN_PROFILE_SQL),
    "period_calendar_span": (audits.period_calendar_span_job, audits.PERIOD_CALENDAR_SPAN_SQL),
    "relanded_rows_by_file": (audits.relanded_rows_by_file_job, audits.RELANDED_ROWS_BY_FILE_SQL),
    "file_row_reconciliation": (audits.file_row_reconciliation_job, audits.FILE_ROW_RECONCILIATION_SQL),
    "late_arriving_rows": (audits.late_arriving_rows_job, audits.LATE_ARRIVING_ROWS_SQL),
    "resent_file_duplicates": (audits.resent_file_duplicates_job, audits.RESENT_FILE_DUPLICATES_SQL),
    "renamed_branches": (audits.renamed_branches_job, audits.RENAMED_BRANCHES_SQL),
    "renamed_dealers": (audits.renamed_dealers_job, audits.RENAMED_DEALERS_SQL),
    "dimension_key_audit": (audits.dimension_key_audit_job, audits.DIMENSION_KEY_AUDIT_SQL),
    "orphan_dimension_members": (audits.orphan_dimension_members_job, audits.ORPHAN_DIMENSION_MEMBERS_SQL),
    "unknown_members_in_increment": (audits.unknown_members_in_increment_job, audits.UNKNOWN_MEMBERS_IN_INCREMENT_SQL),
}
for _role in ("branch", "dealer", "model", "date"):
    _spec = DIMENSIONS[_role]
    CASES[f"build_{_spec.name}"] = (
        getattr(warehouse, f"build_{_spec.name}_job"), dimensions.first_load_sql(_spec)
    )
    CASES[f"upsert_{_spec.name}"] = (
        getattr(warehouse, f"upsert_{_spec.name}_job"), dimensions.upsert_sql(_spec)
    )

ORDERED = {
    "units_by_branch_year": (warehouse.units_by_branch_year_job, reports.UNITS_BY_BRANCH_YEAR_SQL),
    "units_by_branch_id_year": (warehouse.units_by_branch_id_year_job, reports.UNITS_BY_BRANCH_ID_YEAR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_report_matches_reference_sql(spark, odd, name):
    job, sql = ORDERED[name]
    assert_same(job(spark, odd), sql, odd, ordered=True)


@pytest.mark.parametrize("name", ["units_by_branch_year", "top_branches_per_year", "median_rev_per_unit_by_category"])
def test_results_do_not_depend_on_partition_count(spark, sf0001, name):
    job, sql = {**CASES, **ORDERED}[name]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert_same(job(spark, sf0001), sql, sf0001, ordered=name in ORDERED)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
