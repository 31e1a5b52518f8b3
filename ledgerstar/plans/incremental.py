"""Incremental maintenance: merging new sales rows into the fact and upserting dimensions.

Only the sales that new rows touch are rebuilt. A sale (header id) is
touched when a new header version or a new line version names it, or when a
line that moved to another sale used to belong to it. Its fact rows are then
recomputed from every version of its header and lines, and replace the old
ones; all other rows are kept as they are. The result equals a full rebuild
over all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import SALE_YEARS
from ..operators.checks import content_fingerprint, split_required
from ..operators.keys import surrogate_key
from ..operators.lookups import bounded_broadcast
from ..runtime import fingerprint
from ..sources.schemas import SCHEMAS
from . import dimensions, facts


def touched_sales(all_detail: DataFrame, new_header: DataFrame, new_detail: DataFrame) -> DataFrame:
    """Distinct header ids whose fact rows new header or line versions can change."""
    named = new_header.select("sales_header_id").unionByName(new_detail.select("sales_header_id"))
    moved_lines = new_detail.select("sales_detail_id").where(F.col("sales_detail_id").isNotNull())
    former = all_detail.join(moved_lines, "sales_detail_id", "left_semi").select("sales_header_id")
    return named.unionByName(former).where(F.col("sales_header_id").isNotNull()).distinct()


def lines_of(all_detail: DataFrame, touched: DataFrame) -> DataFrame:
    """Ids of the lines that any version puts into a touched sale."""
    named = all_detail.join(bounded_broadcast(touched), "sales_header_id", "left_semi").select("sales_detail_id")
    return named.where(F.col("sales_detail_id").isNotNull()).distinct()


def rebuild_sales(all_header: DataFrame, all_detail: DataFrame, touched: DataFrame,
                  dims: dict[str, DataFrame], sale_years=SALE_YEARS, corrected: bool = False,
                  sizes: dict[str, int | None] | None = None, customer_location: bool = False):
    """Fact rows and rejects of the touched sales, from every version of their rows."""
    headers = all_header.join(bounded_broadcast(touched), "sales_header_id", "left_semi")
    lines = all_detail.join(bounded_broadcast(lines_of(all_detail, touched)), "sales_detail_id", "left_semi")
    return facts.split_sales(facts.sales_rows(headers, lines, dims, sale_years, corrected, sizes,
                                              customer_location))


def merge_dimension(old: DataFrame, members: DataFrame, key: str,
                    attributes: list[str]) -> DataFrame:
    """Upsert ``members`` (rows without keys) into the dimension ``old``.

    A member whose attributes all equal an existing member's keeps that key;
    any other member gets a new key above the largest existing one, in
    attribute order. Members no longer present are dropped; the Unknown
    member (key -1) is kept. Identical attribute rows pair up one to one.
    """
    same = Window.partitionBy(*attributes).orderBy(key)
    old_real = old.where(F.col(key) > 0).select(
        key, *attributes, F.row_number().over(same).alias("_dup"))
    incoming = members.select(
        *attributes,
        F.row_number().over(Window.partitionBy(*attributes).orderBy(*attributes)).alias("_dup"))
    cond = F.col("_dup") == F.col("_odup")
    renamed = old_real.select(key, *[F.col(a).alias(f"_o_{a}") for a in attributes],
                              F.col("_dup").alias("_odup"))
    for a in attributes:
        cond = cond & F.col(a).eqNullSafe(F.col(f"_o_{a}"))
    paired = incoming.join(renamed, cond, "left")
    kept = paired.where(F.col(key).isNotNull()).select(key, *attributes)
    fresh = paired.where(F.col(key).isNull()).select(*attributes, "_dup")
    top = old.agg(F.max(key)).first()[0] or 0
    numbered = surrogate_key(fresh, attributes + ["_dup"], "_new").select(
        (F.col("_new") + F.lit(max(int(top), 0))).alias(key), *attributes)
    unknown = old.where(F.col(key) == -1).select(key, *attributes)
    return kept.unionByName(numbered).unionByName(unknown)


PARTIES = {
    # dimension: its key, its source id (also that of the sales headers) and its attributes
    "dim_customer": ("customer_key", "customer_id", dimensions.CUSTOMER_ATTRIBUTES),
    "dim_store": ("store_key", "store_id", dimensions.STORE_ATTRIBUTES),
    "dim_reseller": ("reseller_key", "reseller_id", dimensions.RESELLER_ATTRIBUTES),
}


def merge_parties(wh, run: str) -> DataFrame:
    """Bring the dimensions of locations, customers, stores and resellers up to all rows received.

    Addresses and members that stay as they were keep their keys; new and changed
    ones get keys above the previous largest. Returns the parties whose members
    changed (``party``: the source id column, ``id``), which earlier sales must follow.
    Everything is saved under ``run`` before the first dimension is replaced, so
    a stopped merge goes on where it was.
    """
    store = wh.store
    if not store.exists("changed_parties", run):
        shopper, shops, resellers = wh.received("shopper"), wh.extract("store"), wh.extract("reseller")
        repeated = wh.repeated(shopper, "customer_id")
        found, rejects = dimensions.location_members(shops, shopper, resellers, repeated=repeated)
        wh.save(rejects, "next_dim_location_rejects", run)
        wh.save(merge_dimension(wh.table("dim_location"), found, "location_key", dimensions.ADDRESS), "next_dim_location", run)
        places = wh.table("next_dim_location")
        customers, rejects = dimensions.customer_members(shopper, places, repeated=repeated)
        wh.save(rejects, "next_dim_customer_rejects", run)
        resellers = resellers.withColumnRenamed("contact", "contact_name")
        rows = {
            "dim_customer": customers,
            "dim_store": dimensions.store_members(split_required(shops, dimensions.STORE_REQUIRED)[0], places),
            "dim_reseller": dimensions.reseller_members(split_required(resellers, dimensions.RESELLER_REQUIRED)[0], places),
        }
        changed = []
        for dim, (key, source_id, attributes) in PARTIES.items():
            old = wh.table(dim)
            wh.save(merge_dimension(old, rows[dim], key, attributes), f"next_{dim}", run)
            old, new = (df.select(source_id, key, "location_key") for df in (old, wh.table(f"next_{dim}")))
            differing = old.exceptAll(new).union(new.exceptAll(old))
            changed.append(differing.select(F.lit(source_id).alias("party"), F.col(source_id).cast("string").alias("id")))
        wh.save(reduce(DataFrame.union, changed).distinct(), "changed_parties", run)
    for table in ("dim_location_rejects", "dim_customer_rejects", "dim_location", *PARTIES):
        if not store.exists(table, run):
            wh.save(wh.table(f"next_{table}"), table, run)
    return wh.table("changed_parties")


def sales_of(headers: DataFrame, changed: DataFrame) -> DataFrame:
    """Ids of the sales that name a changed party in any version of their header."""
    found = []
    for _, source_id, _ in PARTIES.values():
        ids = changed.where(F.col("party") == source_id).select(F.col("id").alias("_id"))
        named = headers.select("sales_header_id", F.col(source_id).cast("string").alias("_id"))
        found.append(named.join(bounded_broadcast(ids), "_id", "left_semi").select("sales_header_id"))
    return reduce(DataFrame.union, found)


def load_delivery(wh, delivery: dict[str, DataFrame]) -> DataFrame:
    """Bring one delivery of customers and sales into a standing warehouse and return the sales fact.

    ``delivery`` has the new and changed rows of ``shopper``, ``sales_header`` and
    ``sales_detail``; any of them may be missing. Customers and their locations are
    updated first. Then the sales that the delivery names, and earlier sales of
    customers who were unknown or have changed, are rebuilt from every version of
    their rows. Only months with such sales are written again. The result equals a
    build from all rows. A delivery is known by its content: loading it again
    changes nothing, and a load that stopped goes on where it was.
    """
    run = fingerprint(*(content_fingerprint(delivery[name]) for name in sorted(delivery)))
    if wh.store.exists("fact_sales", run):
        return wh.table("fact_sales")
    for table in ("fact_sales", *PARTIES):
        wh.table(table)  # the standing warehouse, before it knows the delivery
    new = {}
    for name, schema in ((n, SCHEMAS[n]) for n in ("shopper", "sales_header", "sales_detail")):
        new[name] = delivery.get(name, wh.spark.createDataFrame([], schema)).select(*schema.names)
        if name in delivery and not wh.store.exists(f"{name}_delivered", run):
            wh.save(new[name], f"{name}_delivered", run)

    headers, lines = wh.received("sales_header"), wh.received("sales_detail")
    touched = touched_sales(lines, new["sales_header"], new["sales_detail"])
    if "shopper" in delivery:
        touched = touched.union(sales_of(headers, merge_parties(wh, run))).distinct()
    wh.save(touched, "touched_sales", run)
    touched = bounded_broadcast(wh.table("touched_sales"))
    wh.save(lines_of(lines, touched), "touched_lines", run)
    named = bounded_broadcast(wh.table("touched_lines"))
    rebuilt = wh.current_sales(headers.join(touched, "sales_header_id", "left_semi"), lines.join(named, "sales_detail_id", "left_semi"))
    for table, rows in zip(("rebuilt_sales", "rebuilt_rejects"), rebuilt):
        wh.save(rows, table, run)

    month = facts.sale_month("date_key")
    before, after = wh.table("fact_sales"), wh.table("rebuilt_sales")
    months = None
    if wh.store.partitions("fact_sales") is not None:
        replaced = before.join(touched, "sales_header_id", "left_semi").select(month.alias("m"))
        months = {row.m for row in replaced.union(after.select(month)).distinct().collect()}  # one row a month
        before = wh.store.read("fact_sales", months)
    if not wh.store.exists("fact_sales_rejects", run):
        kept = wh.table("fact_sales_rejects").join(touched, "sales_header_id", "left_anti")
        wh.save(kept.unionByName(wh.table("rebuilt_rejects")), "fact_sales_rejects", run)
    kept = before.join(touched, "sales_header_id", "left_anti").select(*facts.FACT_SALES_COLUMNS)
    with wh.run(run):
        wh.write_months(kept.unionByName(after), months)
    return wh.table("fact_sales")


def merge_customers(wh, shopper: DataFrame) -> DataFrame:
    """Upsert the delivered ``shopper`` rows into ``dim_customer`` and return it.

    Customers whose columns are unchanged keep their keys. Earlier sales follow
    the changed ones. A merge of the same rows again changes nothing.
    """
    load_delivery(wh, {"shopper": shopper})
    return wh.table("dim_customer")


def with_source_ids(wh) -> DataFrame:
    """The sales fact with each key replaced by its member's source id, which no load changes."""
    fact = wh.table("fact_sales")
    for dim, key, source_id in (("dim_product", "product_key", "product_id"), ("dim_store", "store_key", "store_id"),
                                ("dim_reseller", "reseller_key", "reseller_id"), ("dim_customer", "customer_key", "customer_id"),
                                ("dim_channel", "channel_key", "channel_id")):
        fact = fact.join(wh.small(dim, wh.table(dim).select(key, source_id)), key, "left")
    return fact.select("sales_header_id", "sales_detail_id", "product_id", "store_id", "reseller_id", "customer_id", "channel_id",
                       "date_key", "sale_amount", "sale_qty", "sale_total_profit")
