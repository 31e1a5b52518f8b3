"""Physical plans of the jobs stay free of the slow or unbounded operators."""

import contextlib
import io
import os

import pytest

from ledgerstar import jobs

# Jobs that write tables or run streams when called; their building blocks are planned here too.
JOBS = [
    "daily_sales_vs_target", "yearly_store_contribution", "weekday_sales_trends",
    "quantity_vs_target", "top_products_per_store", "store_sales_rank",
    "location_sales_by_state", "basket_size_distribution", "basket_summary_per_store",
    "product_profitability", "margin_by_type_and_channel", "price_realization_by_product",
    "daily_sales_anomalies", "moving_average_store_sales", "monthly_store_attainment",
    "ytd_store_attainment", "channel_yearly_attainment", "reseller_yearly_attainment",
    "product_monthly_attainment", "target_coverage_gaps", "sales_rollup_by_period_and_category",
    "store_year_over_year", "product_type_year_over_year", "channel_mix_per_store",
    "customer_rfm", "customer_cohort_retention", "distinct_shoppers_per_store_month",
    "approx_distinct_shoppers_per_store_month", "new_vs_returning_customers",
    "line_amount_quantiles", "approx_line_amount_quantiles", "approx_top_products",
    "sales_sample_by_store", "product_pair_affinity", "sales_trend_fit",
    "daily_sales_forecast", "store_bonus_recommendation", "next_year_target_suggestion",
    "audit_duplicate_keys", "audit_orphan_keys", "empty_sales_headers",
    "undated_sales_lines", "late_sales_rows", "sale_line_measures", "targets_spread_exact",
    "unmatched_target_names", "latest_header_versions", "shopper_current_versions",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython")


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_slow_operators(spark, data_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_fact_lookups_are_broadcast_and_scans_are_pruned(spark, data_dir):
    from ledgerstar.plans import facts
    from ledgerstar.plans.warehouse import Warehouse

    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    rows = facts.sales_rows(wh.extract("sales_header"), wh.extract("sales_detail"), wh.dims(),
                            sizes=wh.sizes())
    plan = physical_plan(rows)
    assert plan.count("BroadcastHashJoin") >= 6
    report = physical_plan(jobs.daily_sales_vs_target(spark, os.path.join(data_dir, "sf0.001")))
    # The fact scan reads only the columns the report uses.
    assert "ReadSchema: struct<store_key:bigint,channel_key:bigint,date_key:int,sale_amount" in report
