from decimal import Decimal as D

import pytest

from ledgerstar.plans import reports
from ledgerstar.plans.warehouse import Warehouse

from .handworked import write_extracts


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    src = write_extracts(spark, str(tmp_path_factory.mktemp("extracts")))
    return Warehouse(spark, src, root=str(tmp_path_factory.mktemp("warehouse")), years=(2013,))


def test_fact_rows_and_profit(wh):
    fact = {r.sales_detail_id: r for r in wh.table("fact_sales").collect()}
    assert set(fact) == {11, 21, 31, 41, 51}
    assert fact[11].sale_total_profit == D("60.00")     # retail price: retail unit profit
    assert fact[21].sale_total_profit == D("80.00")     # other price: unit cost, as the source defines it
    assert fact[31].sale_total_profit == D("14.97")     # 6.99 x 3 matches only in decimals
    assert fact[41].sale_total_profit == D("200.00")
    assert fact[41].store_key == -1 and fact[41].location_key > 0   # reseller's location
    assert fact[51].location_key == -1                   # a customer's location is not used
    assert fact[11].date_key == 20130101
    rejects = wh.table("fact_sales_rejects").collect()
    assert [(r.sales_header_id, r.reason) for r in rejects] == [
        (6, "sale_total_profit,sales_detail_id")]


def test_daily_targets_are_rounded(wh):
    t = wh.table("fact_sales_target").groupBy("store_key").agg({"sales_target_amount": "max"})
    assert sorted(r[1] for r in t.collect()) == [3, 100]   # 1000 / 365 rounds to 3
    assert wh.table("fact_sales_target").count() == 2 * 365


def test_daily_sales_vs_target(wh):
    rows = reports.daily_sales_vs_target(wh).collect()
    got = [(r.store_number, r.month, r.day, r.daily_sale_amount, r.sales_target_amount, r.target_met)
           for r in rows]
    assert sorted(got) == sorted([(5, 1, 1, D("100.00"), 100, 0), (5, 1, 2, D("140.00"), 100, 1),
                                  (8, 1, 1, D("20.97"), 3, 1)])
    assert [(r.month, r.day) for r in rows] == sorted((r.month, r.day) for r in rows)


def test_yearly_store_contribution(wh):
    rows = reports.yearly_store_contribution(wh, ("A", "B")).collect()
    got = {r.store_number: r for r in rows}
    assert got[5].yearly_sale_amount == D("240.00") and got[5].yearly_sale_qty == 30
    assert got[5].sale_amount_pct == pytest.approx(91.9646, abs=1e-4)
    assert got[8].sale_amount_pct == pytest.approx(8.0354, abs=1e-4)
    assert got[5].sale_qty_pct == pytest.approx(90.9091, abs=1e-4)
    assert sum(r.sale_amount_pct for r in rows) == pytest.approx(100.0)


def test_weekday_sales_trends_order(wh):
    rows = reports.weekday_sales_trends(wh).collect()
    assert [(r.day, r.store_number) for r in rows] == [
        ("Tuesday", 5), ("Tuesday", 8), ("Wednesday", 5)]
    assert all(r.avg_sale_amount == float(r.total_sale_amount) for r in rows)


def test_quantity_vs_target_with_totals(wh):
    rows = {r.product_type: (r.actual_qty, r.target_qty)
            for r in reports.quantity_vs_target(wh, ("A", "B")).collect()}
    assert rows == {"A": (31, 1095), "B": (103, 365), "Total": (134, 1460)}


def test_rebuild_is_repeatable(wh):
    before = sorted(tuple(r) for r in wh.table("fact_sales").collect())
    wh.refresh()
    assert sorted(tuple(r) for r in wh.table("fact_sales").collect()) == before


def test_empty_days_and_date_range_options(wh):
    import datetime as dt

    rows = reports.daily_sales_vs_target(wh, include_empty_days=True).collect()
    assert len(rows) == 2 * 365
    empty = [r for r in rows if r.daily_sale_amount == 0]
    assert all(r.target_met == 0 and r.channel_key is None for r in empty)
    limited = {r.product_type: (r.actual_qty, r.target_qty) for r in reports.quantity_vs_target(
        wh, ("A", "B"), start=dt.date(2013, 1, 1), end=dt.date(2013, 1, 2)).collect()}
    assert limited == {"A": (30, 6), "B": (3, 2), "Total": (33, 8)}
