"""Queries over the staging extracts: version reduction, audits and validation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import duplicate_keys, null_counts, orphan_keys
from ..operators.keys import distinct_keys
from ..operators.lookups import bounded_broadcast
from ..operators.versions import latest_version
from ..runtime import checkpoint_dir
from ..sources.extracts import read_csv_extracts
from ..sources.schemas import EXTRACTS, NATURAL_KEYS
from ..sources.tables import TableStore
from .dimensions import members
from .facts import AUDIT, current_lines, line_measures
from .warehouse import Warehouse

# Columns the warehouse requires of each extract.
REQUIRED_COLUMNS = {
    "channel": ("channel_id", "channel_category_id", "channel"),
    "channel_category": ("channel_category_id", "channel_category"),
    "product": ("product_id", "product_type_id", "product", "price", "cost", "wholesale_price"),
    "product_type": ("product_type_id", "product_category_id", "product_type"),
    "product_category": ("product_category_id", "product_category"),
    "store": ("store_id", "store_number", "store_manager", "address", "city", "postal_code",
              "state_province", "country"),
    "reseller": ("reseller_id", "reseller_name", "contact", "phone", "email", "address", "city",
                 "postal_code", "state_province", "country"),
    "shopper": ("customer_id", "first_name", "last_name", "gender", "address", "city",
                "postal_code", "state_province", "country"),
    "sales_header": ("sales_header_id",),
    "sales_detail": ("sales_detail_id", "sales_quantity"),
    "sales_target": ("year", "target_sales_amount"),
    "product_target": ("year", "target_sales_qty"),
}

# Foreign keys between extracts: (child, column, parent, parent column).
FOREIGN_KEYS = (
    ("sales_detail", "sales_header_id", "sales_header", "sales_header_id"),
    ("sales_detail", "product_id", "product", "product_id"),
    ("sales_header", "store_id", "store", "store_id"),
    ("sales_header", "channel_id", "channel", "channel_id"),
    ("sales_header", "customer_id", "shopper", "customer_id"),
    ("sales_header", "reseller_id", "reseller", "reseller_id"),
    ("product", "product_type_id", "product_type", "product_type_id"),
    ("product_type", "product_category_id", "product_category", "product_category_id"),
    ("channel", "channel_category_id", "channel_category", "channel_category_id"),
    ("product_target", "product_id", "product", "product_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column, in one scan: rows of the table, nulls and summed text length (null for other types)."""
    texts = [c for c, kind in df.dtypes if kind == "string"]
    sums = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in df.columns],
        *[F.coalesce(F.sum(F.length(c)), F.lit(0)).cast("long").alias(f"text_{c}") for c in texts],
    )
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("null_count"),
                 (F.col(f"text_{c}") if c in texts else F.lit(None).cast("long")).alias("text_length"))
        for c in df.columns
    ]
    return sums.select("row_count", F.inline(F.array(*columns))).select(
        F.lit(table).alias("table_name"), "column_name", "row_count", "null_count", "text_length")


def load_csv_extracts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the twelve extracts from comma-separated files into staging tables and profile what was staged.

    ``folder`` has one file, or folder of files, ``<table>.csv`` for each extract.
    Each staging table under ``root`` is replaced by a new version once all its
    files have been read; a field that doesn't fit its declared type stops the
    load and leaves the older version. Returns one row per table and column
    (see :func:`column_profile`).
    """
    store = TableStore(spark, root or f"{checkpoint_dir(spark)}/ledgerstar-staging")
    files = {name: f"{folder.rstrip('/')}/{name}.csv" for name in EXTRACTS}
    with ThreadPoolExecutor(max_workers=4) as pool:
        loads = [pool.submit(store.write, df, name) for name, df in read_csv_extracts(spark, files).items()]
        for load in loads:
            load.result()
    return _union([column_profile(store.read(name), name) for name in EXTRACTS])


def validate_staging(wh: Warehouse) -> DataFrame:
    """Null counts of every required column and the row count of its extract (report only)."""
    return _union([null_counts(wh.extract(t), t, list(cols))
                   for t, cols in REQUIRED_COLUMNS.items()])


def audit_duplicate_keys(wh: Warehouse) -> DataFrame:
    """Repeated and null natural keys of every extract."""
    return _union([duplicate_keys(wh.extract(t), t, list(NATURAL_KEYS[t])) for t in EXTRACTS])


def audit_orphan_keys(wh: Warehouse) -> DataFrame:
    """Foreign-key values of the extracts that point to no parent row."""
    return _union([
        orphan_keys(wh.extract(c), col, wh.extract(p), pcol, f"{c}.{col}", f"{p}.{pcol}")
        for c, col, p, pcol in FOREIGN_KEYS
    ])


def latest_header_versions(wh: Warehouse) -> DataFrame:
    """One current row per sales header id, all columns as given."""
    return latest_version(wh.extract("sales_header"), "sales_header_id")


SHOPPER_COLUMNS = ["customer_id", "first_name", "last_name", "gender", "email", "address", "city",
                   "state_province", "country", "postal_code", "modified_date"]


def shopper_current_versions(wh: Warehouse) -> DataFrame:
    """One current row per customer id."""
    return latest_version(wh.extract("shopper"), "customer_id").select(*SHOPPER_COLUMNS)


def empty_sales_headers(wh: Warehouse) -> DataFrame:
    """Sales headers that no sales line refers to, from the header's latest version."""
    headers = latest_version(wh.extract("sales_header"), "sales_header_id")
    line_ids = wh.extract("sales_detail").select("sales_header_id")
    return headers.join(line_ids, "sales_header_id", "left_anti").select(
        "sales_header_id", "date", "store_id", "channel_id")


def undated_sales_lines(wh: Warehouse) -> DataFrame:
    """Current sales lines whose header's date cannot be placed in the calendar."""
    lines = current_lines(wh.extract("sales_header"), wh.extract("sales_detail"))
    year = F.year("date")
    return lines.where(F.col("sales_detail_id").isNotNull()
                       & (F.col("date").isNull() | ~year.isin(13, 14))).select(
        "sales_detail_id", "sales_header_id", "date")


def late_sales_rows(wh: Warehouse, lag_days: int) -> DataFrame:
    """Headers created more than ``lag_days`` after the sale date, with the delay in days.

    The sale date reads years 13 and 14 as 2013 and 2014; other years stay
    as given.
    """
    d = F.col("date")
    fixed = (F.when(F.year(d) == 13, F.add_months(d, 2000 * 12))
             .when(F.year(d) == 14, F.add_months(d, 2000 * 12)).otherwise(d))
    h = wh.extract("sales_header").where(d.isNotNull()).distinct()
    h = h.select("sales_header_id", fixed.alias("sale_date"), "created_date")
    limit = F.date_add("sale_date", lag_days).cast("timestamp_ntz")
    return h.where(F.col("created_date") > limit).select(
        "sales_header_id", "sale_date", "created_date",
        F.datediff(F.to_date("created_date"), "sale_date").cast("int").alias("delay_days"))


def surrogate_keys(wh: Warehouse) -> DataFrame:
    """A dense key from 1 for every distinct customer id, in binary string order."""
    return distinct_keys(wh.extract("shopper"), "customer_id", "surrogate_key")


def sale_line_measures(wh: Warehouse) -> DataFrame:
    """Per current sales line: defaulted amount and quantity, unit price, extended cost, profit.

    Profit is null when the product has no member or an input is null.
    """
    lines = latest_version(wh.extract("sales_detail"), "sales_detail_id").drop(*AUDIT)
    prod = wh.small("dim_product", members(wh.table("dim_product"), "product_key").select(
        "product_key", F.col("product_id").alias("_pid"), "retail_price", "retail_profit",
        "wholesale_unit_profit", "cost"))
    j = lines.join(prod, lines["product_id"] == prod["_pid"], "left")
    m = line_measures(j)
    inputs_missing = (F.col("product_key").isNull() | F.col("sales_amount").isNull()
                      | F.col("sales_quantity").isNull())
    return m.select("sales_detail_id", "sale_amount", "sale_qty", "sale_unit_price",
                    "sale_extended_cost",
                    F.when(inputs_missing, F.lit(None)).otherwise(F.col("sale_total_profit"))
                    .cast("decimal(18,2)").alias("sale_total_profit"))


def unmatched_target_names(wh: Warehouse) -> DataFrame:
    """Target rows whose party name matches no store or reseller, or whose channel matches no channel.

    Party names are compared with store names (``Store Number N``) and
    reseller names, channel names with the channel dimension's names with
    hyphens removed; matching is exact. Repeated rows appear once.
    """
    stores = members(wh.table("dim_store"), "store_key").select(F.col("store_name").alias("_p"))
    resellers = members(wh.table("dim_reseller"), "reseller_key").select(
        F.col("reseller_name").alias("_p"))
    known = [wh.rows("dim_store"), wh.rows("dim_reseller")]
    parties = bounded_broadcast(stores.unionByName(resellers).distinct(),
                                known_rows=None if None in known else sum(known))
    channels = wh.small("dim_channel", members(wh.table("dim_channel"), "channel_key").select(
        F.replace(F.col("channel_name"), F.lit("-"), F.lit("")).alias("_c")).distinct())
    targets = wh.extract("sales_target").select("year", "channel_name", "target_name").distinct()
    flagged = (targets
               .join(parties, targets["target_name"] == parties["_p"], "left")
               .join(channels, targets["channel_name"] == channels["_c"], "left")
               .select("year", "channel_name", "target_name",
                       F.col("_p").isNotNull().alias("party_matched"),
                       F.col("_c").isNotNull().alias("channel_matched")))
    return flagged.where(~F.col("party_matched") | ~F.col("channel_matched"))


REJECT_TABLES = ("dim_channel", "dim_location", "dim_store", "dim_customer", "dim_reseller",
                 "dim_product", "fact_sales")


def reject_summary(wh: Warehouse) -> DataFrame:
    """Rows held back from each dimension and the sales fact, per reason, with their count.

    Reads the quarantine tables written beside each table: one row per table
    and reason (the comma-joined names of the missing required columns).
    """
    parts = [wh.table(f"{t}_rejects").groupBy("reason").agg(
        F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "reason", "row_count") for t in REJECT_TABLES]
    return _union(parts)


def sales_load_reconciliation(wh: Warehouse) -> DataFrame:
    """What became of every delivered sales line, per delivering system.

    A line is ``repeated`` (a further copy of a line), else without a header
    (``no_header``), else ``rejected`` or ``loaded``; ``warehouse_rows`` counts the
    rows that it has in the reject table or the fact. The copy that goes on is the
    latest version; repeated ones are what is delivered beyond these, so no copies
    of a line are ever gathered.
    """
    delivered = wh.received("sales_detail").select("created_by", "sales_amount")
    lines = latest_version(wh.received("sales_detail"), "sales_detail_id").select(
        "sales_detail_id", "sales_header_id", "created_by", "sales_amount")
    headers = wh.received("sales_header").select("sales_header_id").distinct().withColumn("_known", F.lit(True))
    counted = reduce(DataFrame.union, [
        wh.table(table).groupBy("sales_detail_id").agg(F.count("*").alias("_rows")).withColumn("_outcome", F.lit(outcome))
        for table, outcome in (("fact_sales", "loaded"), ("fact_sales_rejects", "rejected"))
    ])
    traced = lines.join(headers, "sales_header_id", "left").join(counted, "sales_detail_id", "left")
    outcome = F.when(F.col("_known").isNull(), "no_header").otherwise(F.coalesce("_outcome", F.lit("loaded")))
    amount = F.sum(F.coalesce("sales_amount", F.lit(0))).alias("amount")
    found = traced.groupBy("created_by", outcome.alias("outcome")).agg(
        F.count("*").alias("line_count"), amount, F.sum(F.coalesce("_rows", F.lit(0))).alias("warehouse_rows"))
    found = found.select("created_by", "outcome", "line_count", "amount", "warehouse_rows")
    # Delivered lines less those that went on leaves the repeated ones.
    everything = delivered.groupBy("created_by").agg(F.count("*").alias("n"), amount)
    went_on = found.select("created_by", (-F.col("line_count")).alias("n"), (-F.col("amount")).alias("amount"))
    repeated = everything.union(went_on).groupBy("created_by").agg(F.sum("n").alias("line_count"), F.sum("amount").alias("amount"))
    repeated = repeated.where("line_count > 0").select(
        "created_by", F.lit("repeated").alias("outcome"), "line_count", "amount", F.lit(0).cast("long").alias("warehouse_rows"))
    return found.union(repeated).withColumn("amount", F.col("amount").cast("decimal(28,2)"))
