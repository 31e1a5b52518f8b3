"""Queries without one fixed answer, checked against exact results and invariants."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerstar import jobs
from ledgerstar.plans.insights import store_bonus_recommendation
from ledgerstar.plans.warehouse import Warehouse

from .handworked import extracts, write_extracts


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_within_stated_error(spark, source):
    exact = {(r.store_key, r.year, r.month): r.distinct_customers
             for r in jobs.distinct_shoppers_per_store_month(spark, source).collect()}
    approx = {(r.store_key, r.year, r.month): r.approx_customers
              for r in jobs.approx_distinct_shoppers_per_store_month(spark, source).collect()}
    assert set(approx) == set(exact)
    outside = sum(1 for k, v in exact.items()
                  if (v == 0 and approx[k] != 0) or (v and abs(approx[k] - v) > 0.05 * v))
    assert outside <= len(exact) / 100


def test_approx_quantiles_rank_within_one_percent(spark, source):
    wh = Warehouse(spark, source)
    fact = wh.table("fact_sales").join(wh.table("dim_date").select("date_key", "year"), "date_key")
    amounts = {}
    for r in fact.where("store_key > -1").select("store_key", "year", "sale_amount").collect():
        amounts.setdefault((r.store_key, r.year), []).append(r.sale_amount)
    for r in jobs.approx_line_amount_quantiles(spark, source).collect():
        values = sorted(amounts[(r.store_key, r.year)])
        n = len(values)
        assert r.line_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the value returned is one of the group's amounts"
            # Within one percent of the group, or one rank where that is less than a rank.
            slack = max(0.01 * n, 1) + 1e-9
            allowed = [k for k in range(1, n + 1) if abs(k - q * n) <= slack]
            assert set(ranks) & set(allowed)


def test_top_products_bounds(spark, source):
    lines = spark.read.parquet(os.path.join(source, "sales_detail.parquet"))
    n = lines.count()
    counts = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()
              if r.product_id is not None}
    got = {r.product_id: r.approx_lines for r in jobs.approx_top_products(spark, source).collect()}
    for pid, c in counts.items():
        if c >= 0.011 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_store_sales_sample_is_a_subset(spark, source):
    sample = jobs.store_sales_sample(spark, source).collect()
    headers = spark.read.parquet(os.path.join(source, "sales_header.parquet"))
    lines = spark.read.parquet(os.path.join(source, "sales_detail.parquet"))
    candidates = lines.join(headers.where(F.col("store_id").isin(5, 8)), "sales_header_id").select(
        "product_id", "sales_quantity", "sales_amount", "date", "store_id")
    pool = [tuple(r) for r in candidates.collect()]
    assert len(sample) == min(10, len(pool))
    for r in sample:
        assert tuple(r) in pool


def test_recommendations_are_consistent(spark, source):
    bonus = jobs.store_bonus_recommendation(spark, source).collect()
    assert bonus and all((r.bonus_amount > 0) == bool(r.target_met) or r.bonus_amount == 0
                         for r in bonus)
    assert all(r.bonus_amount == 0 for r in bonus if not r.target_met)
    seg = jobs.customer_segments(spark, source)
    assert seg.count() == jobs.customer_rfm(spark, source).count()
    assert seg.where("r_score < 1 OR r_score > 4 OR f_score < 1 OR f_score > 4").count() == 0
    nxt = jobs.next_year_target_suggestion(spark, source).collect()
    assert all(r.suggested_target >= (r.basis_target or 0) - 0.5 for r in nxt)
    fc = jobs.daily_sales_forecast(spark, source)
    assert fc.where("forecast_amount < 0").count() == 0
    assert fc.groupBy("store_key").count().where("count <> 28").count() == 0


def test_bonus_compares_the_same_days(spark, tmp_path):
    wh = Warehouse(spark, write_extracts(spark, str(tmp_path / "in"), extracts()), root=str(tmp_path / "wh"), years=(2013,))
    got = {r.store_number: (r.target_amount, r.target_met, str(r.bonus_amount)) for r in store_bonus_recommendation(wh).collect()}
    # Sales end on the third day: 3 x 100 is missed with 240.00, 3 x 3 is met with 20.97 (1% of 9 and 5% of 11.97).
    assert got == {5: (300, False, "0.00"), 8: (9, True, "0.69")}
