"""Entry points: one function per warehouse job or report, taking ``(spark, source_dir)``.

``source_dir`` holds the operational extracts (one Parquet file per table,
named like the table). Every job reads the extracts, or the saved star built
from them by :class:`~ledgerstar.plans.warehouse.Warehouse`, and returns a
DataFrame; nothing is collected. Saved tables go under the session's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import analytics, history, insights, reports, staging
from .plans.facts import spread_exact
from .plans.strict import strict_load
from .plans.warehouse import Warehouse, publish_views as _publish_views


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


def _published(report: DataFrame, view: str, default: bool) -> DataFrame:
    """``report``, also readable as the session view ``view`` if it has its default parameters."""
    if default:
        report.createOrReplaceTempView(view)
    return report


def _table(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return warehouse(spark, source_dir).table(name)

    job.__name__ = name
    job.__doc__ = f"The saved ``{name}`` table, built from the extracts if missing."
    return job


# -- staging ----------------------------------------------------------------------

def stage_extracts(spark, source_dir):
    """Write the twelve staging tables under declared schemas; row count per table."""
    return warehouse(spark, source_dir).stage()


def validate_staging(spark, source_dir):
    """Null counts of the required columns of every extract."""
    return staging.validate_staging(warehouse(spark, source_dir))


def audit_duplicate_keys(spark, source_dir):
    """Repeated or null natural keys per extract."""
    return staging.audit_duplicate_keys(warehouse(spark, source_dir))


def audit_orphan_keys(spark, source_dir):
    """Foreign keys of the extracts that point to no parent row."""
    return staging.audit_orphan_keys(warehouse(spark, source_dir))


def latest_header_versions(spark, source_dir):
    """One current row per sales header id."""
    return staging.latest_header_versions(warehouse(spark, source_dir))


def shopper_current_versions(spark, source_dir):
    """One current row per customer id."""
    return staging.shopper_current_versions(warehouse(spark, source_dir))


def empty_sales_headers(spark, source_dir):
    """Sales headers without sales lines."""
    return staging.empty_sales_headers(warehouse(spark, source_dir))


def undated_sales_lines(spark, source_dir):
    """Sales lines whose sale date cannot be placed in the calendar."""
    return staging.undated_sales_lines(warehouse(spark, source_dir))


def late_sales_rows(spark, source_dir, lag_days: int = 30):
    """Sales headers created more than ``lag_days`` after the sale."""
    return staging.late_sales_rows(warehouse(spark, source_dir), lag_days)


def surrogate_keys(spark, source_dir):
    """Dense keys from 1 for the distinct customer ids of the shopper extract."""
    return staging.surrogate_keys(warehouse(spark, source_dir))


def sale_line_measures(spark, source_dir):
    """Measures of each current sales line."""
    return staging.sale_line_measures(warehouse(spark, source_dir))


def targets_spread_exact(spark, source_dir):
    """Annual product targets spread over the real days of their year, adding back exactly."""
    return spread_exact(warehouse(spark, source_dir).extract("product_target"))


# -- star tables --------------------------------------------------------------------

dim_channel = _table("dim_channel")
dim_location = _table("dim_location")
dim_store = _table("dim_store")
dim_customer = _table("dim_customer")
dim_reseller = _table("dim_reseller")
dim_product = _table("dim_product")
dim_date = _table("dim_date")
fact_sales = _table("fact_sales")
fact_sales_rejects = _table("fact_sales_rejects")
fact_sales_target = _table("fact_sales_target")
fact_product_target = _table("fact_product_target")


def publish_views(spark, source_dir):
    """Register the ten star views and return their row counts."""
    return _publish_views(warehouse(spark, source_dir))


def publish_report_views(spark, source_dir):
    """Register the four sales reports as named views and return the rows read through each."""
    names = reports.publish_report_views(warehouse(spark, source_dir))
    return reduce(DataFrame.union, [
        spark.table(name).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
        for name in names])


def warehouse_full_refresh(spark, source_dir):
    """Rebuild every staging and star table in order; row count per star table."""
    return warehouse(spark, source_dir).refresh()


def warehouse_refresh_resume(spark, source_dir):
    """Continue an unfinished refresh (or run a new one); row count per star table."""
    return warehouse(spark, source_dir).refresh(resume=True)


def strict_warehouse_load(spark, source_dir):
    """Load each star table whole or, when a row lacks a required column, not at all; one row per table."""
    wh = warehouse(spark, source_dir)
    return strict_load(wh, f"{wh.root}/strict")[0]


# -- published reports ---------------------------------------------------------------------

def daily_sales_vs_target(spark, source_dir, stores=reports.DEFAULT_STORES):
    """Daily sales of the listed store numbers per channel beside the store's daily target."""
    return _published(reports.daily_sales_vs_target(warehouse(spark, source_dir), stores), "daily_sales_target_v",
                      stores == reports.DEFAULT_STORES)


def yearly_store_contribution(spark, source_dir, product_types=reports.DEFAULT_TYPES):
    """Each store and product type's yearly amount and quantity and its share of the year."""
    return _published(reports.yearly_store_contribution(warehouse(spark, source_dir), product_types), "yearly_contribution_per_store_v",
                      product_types == reports.DEFAULT_TYPES)


def weekday_sales_trends(spark, source_dir, stores=reports.DEFAULT_STORES):
    """Total and mean amount and quantity per store, product type, weekday and quarter."""
    return _published(reports.weekday_sales_trends(warehouse(spark, source_dir), stores), "day_week_trends_per_store_v",
                      stores == reports.DEFAULT_STORES)


def quantity_vs_target(spark, source_dir, product_types=reports.DEFAULT_TYPES):
    """Yearly actual and target quantity per product type, with a Total row per year."""
    return _published(reports.quantity_vs_target(warehouse(spark, source_dir), product_types), "qty_target_w_m_casual_v",
                      product_types == reports.DEFAULT_TYPES)


def store_targets(spark, source_dir, names=("Store Number 5", "Store Number 8")):
    """Staged annual target rows of the named stores."""
    return reports.store_targets(warehouse(spark, source_dir), names)


def store_sales_sample(spark, source_dir, store_ids=(5, 8), n=10):
    """A few staged sales lines of the listed store ids."""
    return reports.store_sales_sample(warehouse(spark, source_dir), store_ids, n)


def product_count_by_type(spark, source_dir):
    """Number of products per product category and type."""
    return reports.product_count_by_type(warehouse(spark, source_dir))


def channel_listing(spark, source_dir):
    """Channels with their category id and name."""
    return reports.channel_listing(warehouse(spark, source_dir))


# -- analytics -----------------------------------------------------------------------------

def _report(fn):
    def job(spark: SparkSession, source_dir: str, **params) -> DataFrame:
        return fn(warehouse(spark, source_dir), **params)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


top_products_per_store = _report(analytics.top_products_per_store)
store_sales_rank = _report(analytics.store_sales_rank)
location_sales_by_state = _report(analytics.location_sales_by_state)
basket_size_distribution = _report(analytics.basket_size_distribution)
basket_summary_per_store = _report(analytics.basket_summary_per_store)
product_profitability = _report(analytics.product_profitability)
margin_by_type_and_channel = _report(analytics.margin_by_type_and_channel)
price_realization_by_product = _report(analytics.price_realization_by_product)
daily_sales_anomalies = _report(analytics.daily_sales_anomalies)
moving_average_store_sales = _report(analytics.moving_average_store_sales)
monthly_store_attainment = _report(analytics.monthly_store_attainment)
ytd_store_attainment = _report(analytics.ytd_store_attainment)
channel_yearly_attainment = _report(analytics.channel_yearly_attainment)
reseller_yearly_attainment = _report(analytics.reseller_yearly_attainment)
product_monthly_attainment = _report(analytics.product_monthly_attainment)
target_coverage_gaps = _report(analytics.target_coverage_gaps)
sales_rollup_by_period_and_category = _report(analytics.sales_rollup_by_period_and_category)
store_year_over_year = _report(analytics.store_year_over_year)
product_type_year_over_year = _report(analytics.product_type_year_over_year)
channel_mix_per_store = _report(analytics.channel_mix_per_store)
customer_rfm = _report(analytics.customer_rfm)
customer_cohort_retention = _report(analytics.customer_cohort_retention)
distinct_shoppers_per_store_month = _report(analytics.distinct_shoppers_per_store_month)
approx_distinct_shoppers_per_store_month = _report(
    analytics.approx_distinct_shoppers_per_store_month)
new_vs_returning_customers = _report(analytics.new_vs_returning_customers)
line_amount_quantiles = _report(analytics.line_amount_quantiles)
approx_line_amount_quantiles = _report(analytics.approx_line_amount_quantiles)
approx_top_products = _report(analytics.approx_top_products)
sales_sample_by_store = _report(analytics.sales_sample_by_store)
frequent_product_sets = _report(analytics.frequent_product_sets)
product_association_rules = _report(analytics.product_association_rules)
sales_trend_fit = _report(insights.sales_trend_fit)
daily_sales_forecast = _report(insights.daily_sales_forecast)
customer_segments = _report(insights.customer_segments)
store_bonus_recommendation = _report(insights.store_bonus_recommendation)
next_year_target_suggestion = _report(insights.next_year_target_suggestion)
sales_change_drivers = _report(insights.sales_change_drivers)
customer_history = _report(history.customer_history)
customer_sales_by_home_city = _report(history.customer_sales_by_home_city)
sales_load_reconciliation = _report(staging.sales_load_reconciliation)


def product_pair_affinity(spark, source_dir, min_support: int = 5):
    """Product pairs bought together in at least ``min_support`` sales."""
    return analytics.product_pair_affinity(warehouse(spark, source_dir), min_support)


def unmatched_target_names(spark, source_dir):
    """Target rows whose party or channel name matches no dimension member."""
    return staging.unmatched_target_names(warehouse(spark, source_dir))


def reject_summary(spark, source_dir):
    """Rows held back from each dimension and the sales fact, per reason."""
    return staging.reject_summary(warehouse(spark, source_dir))
