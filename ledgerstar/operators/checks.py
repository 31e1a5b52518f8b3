"""Required-column checks, key audits and null profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reject_reason(columns: list[str]):
    """Comma-joined, alphabetical names of the null columns among ``columns``."""
    return F.concat_ws(
        ",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(columns)]
    )


def any_null(columns: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns], F.lit(False))


def split_required(df: DataFrame, required: list[str], reason_columns: list[str] | None = None):
    """Split ``df`` into rows with every required column set, and the rest.

    Returns ``(accepted, rejected)``; ``rejected`` carries a ``reason`` column
    naming the null columns among ``reason_columns`` (default: ``required``).
    Both are plain filters of the same input, so accepted and rejected rows
    add up to the input exactly.
    """
    bad = any_null(required)
    accepted = df.where(~bad)
    rejected = df.where(bad).withColumn("reason", reject_reason(reason_columns or required))
    return accepted, rejected


def require_not_null(df: DataFrame, required: list[str], what: str = "row") -> DataFrame:
    """Fail the job on the first row with a null required column.

    Each required column carries its own check, so a write of the column can't
    skip it, and the check costs no extra scan.
    """
    kinds = dict(df.dtypes)
    return df.withColumns({
        c: F.coalesce(
            F.col(c),
            F.raise_error(F.lit(f"{what} has a null required column: {c}")).cast(kinds[c]),
        )
        for c in required
    })


def duplicate_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values held by more than one row, and the rows with a null key part.

    Returns ``table_name, key_value, row_count, distinct_versions``; the key is
    rendered as text with parts joined by ``|``; all null-key rows of the
    table form one row with ``key_value`` null.
    """
    null_key = any_null(key)
    parts = [f"_k{i}" for i in range(len(key))]
    # Only the key and a hash of the row are shuffled. The hash skips nulls, so it
    # also takes in which columns are null.
    version = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    counted = (
        df.select(*[F.when(~null_key, F.col(c)).alias(p) for c, p in zip(key, parts)],
                  null_key.alias("_null"), version.alias("_version"))
        .groupBy(*parts, "_null", "_version")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(*parts, "_null")
        .agg(F.sum("_rows").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
    )
    rendered = F.when(~F.col("_null"), F.concat_ws("|", *[F.col(p).cast("string") for p in parts]))
    return counted.where(F.col("_null") | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"), rendered.alias("key_value"), "row_count", "distinct_versions"
    )


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                child_name: str, parent_name: str) -> DataFrame:
    """Distinct non-null child values with no parent row, and their child row counts."""
    parents = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull())
    values = child.select(F.col(column).alias("_fk")).where(F.col("_fk").isNotNull())
    counted = values.groupBy("_fk").agg(F.count(F.lit(1)).alias("row_count"))
    orphans = counted.join(parents, counted["_fk"] == parents["_pk"], "left_anti")
    return orphans.select(
        F.lit(child_name).alias("child"),
        F.lit(parent_name).alias("parent"),
        F.col("_fk").cast("string").alias("orphan_value"),
        "row_count",
    )


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: its null count and the table's row count, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(F.col(c).isNull().cast("long")).alias(f"_n{i}") for i, c in enumerate(columns)
    ]
    stacked = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return df.agg(*aggs).selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(columns)}, {stacked}) AS (column_name, null_count)",
        "_rows AS row_count",
    ).select(
        "table_name", "column_name",
        F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count"),
        F.col("row_count").cast("long"),
    )


def content_fingerprint(df: DataFrame) -> list:
    """Row count and an order-independent hash sum of all rows (one small aggregation)."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s")).first()
    return [int(row["n"]), str(row["s"])]
