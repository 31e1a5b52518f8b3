"""Incremental merge, customer upsert, sampling and table visibility on the hand-worked case."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from ledgerstar import jobs
from ledgerstar.plans import analytics, facts
from ledgerstar.plans.incremental import merge_customers, with_source_ids
from ledgerstar.plans.strict import strict_load
from ledgerstar.plans.warehouse import Warehouse
from ledgerstar.sources.schemas import SCHEMAS
from ledgerstar.sources.tables import TableStore

from .handworked import A, LATER, extracts, later_rows, write_extracts


def test_merge_equals_full_rebuild(spark, tmp_path):
    first = write_extracts(spark, str(tmp_path / "first"))
    wh = Warehouse(spark, first, root=str(tmp_path / "wh"), years=(2013,))
    wh.table("fact_sales")
    headers, lines = later_rows()
    new_h = spark.createDataFrame(headers, SCHEMAS["sales_header"])
    new_d = spark.createDataFrame(lines, SCHEMAS["sales_detail"])
    merged = sorted(tuple(r) for r in wh.merge_sales(new_h, new_d).collect())
    again = sorted(tuple(r) for r in wh.merge_sales(new_h, new_d).collect())   # idempotent

    tables = extracts()
    tables["sales_header"] = tables["sales_header"] + headers
    tables["sales_detail"] = tables["sales_detail"] + lines
    full_src = write_extracts(spark, str(tmp_path / "all"), tables)
    full = Warehouse(spark, full_src, root=str(tmp_path / "wh-all"), years=(2013,))
    want = sorted(tuple(r) for r in full.table("fact_sales").collect())
    assert merged == want == again
    assert sorted(tuple(r) for r in wh.table("fact_sales_rejects").collect()) == sorted(
        tuple(r) for r in full.table("fact_sales_rejects").collect())


def test_customer_upsert_keeps_unchanged_keys(spark, tmp_path):
    wh = Warehouse(spark, write_extracts(spark, str(tmp_path / "src")),
                   root=str(tmp_path / "wh"), years=(2013,))
    before = {r.customer_id: r.customer_key for r in wh.table("dim_customer").collect()}
    shopper = extracts()["shopper"] + [
        ("C2", 1, "Eve", "Newer", "F", None, "9 Oak Road", "Springfield", "IL", "USA", 62701,
         None, LATER, "corp\\crm", None, None)]
    merged = merge_customers(wh, spark.createDataFrame(shopper, SCHEMAS["shopper"])).collect()
    keys = {r.customer_id: r.customer_key for r in merged}
    assert keys["C1"] == before["C1"] and keys["Unknown"] == -1
    assert keys["C2"] > max(before.values())


def test_stratified_sample_sizes(spark, tmp_path):
    wh = Warehouse(spark, write_extracts(spark, str(tmp_path / "src")),
                   root=str(tmp_path / "wh"), years=(2013,))
    fact = wh.table("fact_sales")
    sizes = {r.store_key: r["count"] for r in fact.groupBy("store_key").count().collect()}
    for f in (0.1, 0.5, 1.0):
        a = analytics.sales_sample_by_store(wh, f, seed=3)
        got = {r.store_key: r["count"] for r in a.groupBy("store_key").count().collect()}
        assert got == {k: math.ceil(f * n) for k, n in sizes.items()}
        assert sorted(map(tuple, a.collect())) == sorted(
            map(tuple, analytics.sales_sample_by_store(wh, f, seed=3).collect()))


def test_partial_table_is_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    store.write(spark.range(3), "numbers")
    partial = tmp_path / "t" / "numbers" / "a99999999999999999999-stopped"
    partial.mkdir(parents=True)
    (partial / "part-0.parquet").write_bytes(b"not a finished file")
    assert store.read("numbers").count() == 3
    assert store.rows("numbers") == 3


def test_views_are_published_by_a_refresh(spark, sample_dir):
    wh = Warehouse(spark, sample_dir)
    wh.refresh()
    for name in ("dim_store_v", "fact_sales_v", "daily_sales_target_v", "yearly_contribution_per_store_v",
                 "day_week_trends_per_store_v", "qty_target_w_m_casual_v"):
        assert spark.table(name).count() > 0


def test_saved_fact_equals_the_one_plan_build(spark, sample_dir):
    wh = Warehouse(spark, sample_dir)
    accepted, rejected = facts.split_sales(facts.sales_rows(
        wh.extract("sales_header"), wh.extract("sales_detail"), wh.dims()))
    for name, want in (("fact_sales", accepted), ("fact_sales_rejects", rejected)):
        saved = wh.table(name)
        assert saved.count() > 0
        assert saved.exceptAll(want).count() == want.exceptAll(saved).count() == 0


def test_exact_spread_of_very_large_quantities(spark):
    whole = 2**62 + 3
    targets = spark.createDataFrame([(1, 2013, whole)], "product_id long, year int, target_sales_qty long")
    days = [r.target_qty for r in facts.spread_exact(targets).collect()]
    assert len(days) == 365 and sum(days) == whole and max(days) - min(days) <= 1


def test_one_incomplete_row_refuses_its_table(spark, tmp_path):
    tables = extracts()
    scarf = list(tables["product"][1])
    scarf[7] = None  # no price: the product, and the sales of it, are incomplete
    tables["product"] = [tables["product"][0], tuple(scarf)]
    wh = Warehouse(spark, write_extracts(spark, str(tmp_path / "src"), tables), root=str(tmp_path / "wh"), years=(2013,))
    outcome, failing = strict_load(wh, str(tmp_path / "strict"))
    rows = {r.table_name: (r.candidate_count, r.null_count, r.loaded) for r in outcome.collect()}
    assert rows["dim_product"] == (2, 1, False) and rows["dim_channel"] == (2, 0, True)
    assert rows["fact_sales"] == (6, 3, False)  # two scarf sales and a sale without lines
    named = {(r.table_name, r.column_name): r.null_count for r in failing.collect()}
    assert named["dim_product", "retail_price"] == 1 and named["fact_sales", "sale_total_profit"] == 3
    store = TableStore(spark, str(tmp_path / "strict"))
    assert not store.exists("dim_product") and not store.exists("fact_sales")
    assert store.read("dim_channel").count() == 3


def test_delivery_equals_full_build(spark, tmp_path):
    """Earlier sales follow a customer who moved and one who was unknown; untouched months stay where they are."""
    tables = extracts()
    # A sale in February of a customer who is delivered later, and one in March that nothing touches.
    tables["sales_header"] += [(8, dt.date(13, 2, 5), 2, None, "C2", None, *A), (9, dt.date(13, 3, 5), 1, 1, None, None, *A)]
    tables["sales_detail"] += [(81, 8, 1, 1, Decimal("10.00"), *A), (91, 9, 1, 2, Decimal("20.00"), *A)]
    wh = Warehouse(spark, write_extracts(spark, str(tmp_path / "first"), tables), root=str(tmp_path / "wh"), years=(2013,), monthly=True)
    keys = {r.customer_id: r.customer_key for r in wh.table("dim_customer").collect()}
    wh.table("fact_sales")
    march = month_folders(wh)[201303]
    headers, lines = later_rows()
    moved = ("C1", 1, "Dee", "Buyer", "F", "dee@example.test", "7 Hill Lane", "Ogdenville", "IL", "USA", 62000, "558",
             A[0], A[1], LATER, "corp\\crm")
    known = ("C2", 1, "Eve", "Newer", "F", None, "9 Oak Road", "Springfield", "IL", "USA", 62701, None, LATER, "corp\\crm", None, None)
    rows = {"shopper": [moved, known], "sales_header": headers, "sales_detail": lines}
    delivery = {name: spark.createDataFrame(new, SCHEMAS[name]) for name, new in rows.items()}
    wh.load_delivery(delivery)
    loaded = sorted(map(tuple, with_source_ids(wh).collect()), key=str)

    everything = {name: tables[name] + rows.get(name, []) for name in tables}
    full = Warehouse(spark, write_extracts(spark, str(tmp_path / "all"), everything), root=str(tmp_path / "wh-all"), years=(2013,))
    assert loaded == sorted(map(tuple, with_source_ids(full).collect()), key=str)
    assert {r[5] for r in loaded} == {"C1", "C2", "Unknown"}
    assert month_folders(wh)[201303] == march and month_folders(wh)[201302] != march
    assert sorted(map(tuple, wh.table("fact_sales_rejects").collect())) == sorted(map(tuple, full.table("fact_sales_rejects").collect()))
    after = {r.customer_id: r.customer_key for r in wh.table("dim_customer").collect()}
    assert after["C1"] > keys["C1"] and after["C2"] > keys["C1"]

    version = wh.store.committed_path("fact_sales")
    wh.load_delivery(delivery)
    assert wh.store.committed_path("fact_sales") == version
    wh.refresh()  # a refresh keeps what was delivered
    assert loaded == sorted(map(tuple, with_source_ids(wh).collect()), key=str)


def month_folders(wh):
    return wh.store.partitions("fact_sales")


def test_other_parameters_leave_the_published_view(spark, sample_dir):
    published = jobs.daily_sales_vs_target(spark, sample_dir).count()
    assert jobs.daily_sales_vs_target(spark, sample_dir, stores=(-5,)).count() == 0 < published
    assert spark.table("daily_sales_target_v").count() == published
