"""Declared schemas of the twelve operational extracts.

Every staging column is nullable and no key is declared; schemas are fixed
here and never inferred. Columns are listed in extract order because
extracts bind to them by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Audit columns set by the source systems, shared by every master and
# transaction extract.
AUDIT = [
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("modified_date", T.TimestampNTZType()),
    T.StructField("modified_by", T.StringType()),
]


def _struct(fields, audit=True, after_audit=()):
    cols = [T.StructField(n, t) for n, t in fields]
    if audit:
        cols += AUDIT
    cols += [T.StructField(n, t) for n, t in after_audit]
    return T.StructType(cols)


L, S, D = T.LongType(), T.StringType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "channel_category": _struct([("channel_category_id", L), ("channel_category", S)]),
    "channel": _struct([("channel_id", L), ("channel_category_id", L), ("channel", S)]),
    "product_category": _struct([("product_category_id", L), ("product_category", S)]),
    "product_type": _struct(
        [("product_type_id", L), ("product_category_id", L), ("product_type", S)]
    ),
    "product": _struct(
        [
            ("product_id", L), ("product_type_id", L), ("product", S), ("color", S),
            ("style", S), ("unit_of_measure_id", L), ("weight", MONEY), ("price", MONEY),
            ("cost", MONEY),
        ],
        after_audit=[("wholesale_price", MONEY)],
    ),
    "store": _struct(
        [
            ("store_id", L), ("sub_segment_id", L), ("store_number", L), ("store_manager", S),
            ("address", S), ("city", S), ("state_province", S), ("country", S),
            ("postal_code", L), ("phone", S),
        ]
    ),
    "reseller": _struct(
        [
            ("reseller_id", S), ("contact", S), ("email", S), ("address", S), ("city", S),
            ("state_province", S), ("country", S), ("postal_code", L), ("phone", S),
        ],
        after_audit=[("reseller_name", S)],
    ),
    "shopper": _struct(
        [
            ("customer_id", S), ("sub_segment_id", L), ("first_name", S), ("last_name", S),
            ("gender", S), ("email", S), ("address", S), ("city", S), ("state_province", S),
            ("country", S), ("postal_code", L), ("phone", S),
        ]
    ),
    "sales_header": _struct(
        [
            ("sales_header_id", L), ("date", D), ("channel_id", L), ("store_id", L),
            ("customer_id", S), ("reseller_id", S),
        ]
    ),
    "sales_detail": _struct(
        [
            ("sales_detail_id", L), ("sales_header_id", L), ("product_id", L),
            ("sales_quantity", L), ("sales_amount", MONEY),
        ]
    ),
    "sales_target": _struct(
        [("year", L), ("channel_name", S), ("target_name", S), ("target_sales_amount", L)],
        audit=False,
    ),
    "product_target": _struct(
        [("product_id", L), ("product", S), ("year", L), ("target_sales_qty", L)],
        audit=False,
    ),
}

EXTRACTS = tuple(SCHEMAS)

# Natural key of each extract, used by the duplicate-key audit.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "channel_category": ("channel_category_id",),
    "channel": ("channel_id",),
    "product_category": ("product_category_id",),
    "product_type": ("product_type_id",),
    "product": ("product_id",),
    "store": ("store_id",),
    "reseller": ("reseller_id",),
    "shopper": ("customer_id",),
    "sales_header": ("sales_header_id",),
    "sales_detail": ("sales_detail_id",),
    "sales_target": ("year", "channel_name", "target_name"),
    "product_target": ("product_id", "year"),
}
