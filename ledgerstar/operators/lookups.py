"""Dimension lookups that stay fast when a dimension or a key is large or skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions at or below this many rows are broadcast to every task. The
# bound is checked by counting the (saved) dimension, so a broadcast never
# grows with the facts.
DEFAULT_BROADCAST_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    A plain count: each task counts its own rows and only one number per task
    moves. (``limit(n).count()`` would instead gather up to n rows from every
    partition into one task.)
    """
    return df.count() <= limit


def is_small(df: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
             known_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``broadcast_rows`` rows.

    ``known_rows`` is an upper bound already proven (for example the recorded
    row count of the saved table ``df`` was filtered from); without it the
    rows are counted.
    """
    if known_rows is not None:
        return known_rows <= broadcast_rows
    return row_count_at_most(df, broadcast_rows)


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: dict[str, str],
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Left-join ``dim`` to ``facts`` on ``fact_key = dim_key``.

    ``columns`` maps dimension columns to output names. Every fact row is
    kept; a key matching several members yields one row per member; a miss
    gives nulls, which callers turn into the Unknown key where wanted.

    A dimension with a proven size bound is broadcast. A larger one is joined
    by shuffle, and fact rows with a null key bypass that join: they can
    never match, and in a shuffle they would all hash to the same task.
    """
    right = dim.select(F.col(dim_key).alias("_lk"), *[F.col(c).alias(a) for c, a in columns.items()])
    if is_small(dim, broadcast_rows, known_rows):
        right = F.broadcast(right)
        return facts.join(right, facts[fact_key] == right["_lk"], "left").drop("_lk")
    keyed = facts.where(F.col(fact_key).isNotNull())
    unkeyed = facts.where(F.col(fact_key).isNull())
    joined = keyed.join(right, keyed[fact_key] == right["_lk"], "left").drop("_lk")
    filler = unkeyed.select(
        "*", *[F.lit(None).cast(right.schema[a].dataType).alias(a) for a in columns.values()]
    )
    return joined.unionByName(filler)


def bounded_broadcast(df: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                      known_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``broadcast_rows`` rows, else unchanged."""
    return F.broadcast(df) if is_small(df, broadcast_rows, known_rows) else df
