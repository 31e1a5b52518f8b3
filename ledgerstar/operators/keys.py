"""Distributed row numbering, surrogate keys and Unknown members."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import checkpoint_dir
from .lookups import bounded_broadcast


def number_within(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[str],
    name: str = "row_number",
    partitions: int | None = None,
    with_group_size: str | None = None,
) -> DataFrame:
    """``row_number() OVER (PARTITION BY partition_by ORDER BY order_by)``, without hot tasks.

    A plain window puts each group -- or, without groups, the whole table --
    into one task. Here the rows are range-partitioned on the group and
    ordering columns, so even a group holding a third of all rows is spread
    over many partitions:

    1. range-partition and sort within partitions, then checkpoint to the
       shared checkpoint folder, which fixes each row's partition and place;
    2. per partition and group, count rows and note the first position
       (small: at most one row per partition plus one per group);
    3. prefix-sum those counts over partitions within each group;
    4. number = rows of the group in earlier partitions + place within the
       partition, with the place taken from ``monotonically_increasing_id``
       over the checkpointed partitions.

    Rows that tie on every ordering column are ordered by their remaining
    columns, so the numbering does not depend on how the input was split.
    ``with_group_size`` also adds each group's row count under that name.
    """
    groups = list(partition_by)
    ties = [c for c in df.columns if c not in groups and c not in order_by]
    checkpoint_dir(df.sparkSession)
    ordering = [F.col(c).asc_nulls_first() for c in groups + list(order_by) + ties]
    # Without a fixed number, adaptive execution merges small neighbouring ranges.
    fixed = [max(1, partitions)] if partitions else []
    ranged = df.repartitionByRange(*fixed, *ordering).sortWithinPartitions(*ordering)
    ranged = ranged.checkpoint(eager=True)
    pid = F.spark_partition_id()
    placed = ranged.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_pos"),
    )
    stats = placed.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    cols = [F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), "_first"]
    if with_group_size:
        cols.append(F.sum("_n").over(Window.partitionBy(*groups)).alias(with_group_size))
    offsets = bounded_broadcast(stats.select(*cols))
    cond = reduce(lambda a, b: a & b,
                  [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)],
                  F.col("_pid") == F.col("_opid"))
    out = [F.col(c) for c in df.columns]
    out.append((F.col("_start") + F.col("_pos") - F.col("_first") + 1).cast("long").alias(name))
    if with_group_size:
        out.append(F.col(with_group_size).cast("long").alias(with_group_size))
    return placed.join(offsets, cond, "inner").select(*out)


def surrogate_key(df: DataFrame, order_by: list[str], name: str = "surrogate_key",
                  partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 1, 2, 3 ... in ascending order of ``order_by``.

    Equal to a global ``row_number() OVER (ORDER BY ...)``, computed without
    funnelling a large table through one task (see :func:`number_within`).
    """
    return number_within(df, [], order_by, name, partitions)


def distinct_keys(df: DataFrame, key: str, name: str = "surrogate_key") -> DataFrame:
    """One row per distinct non-null ``key`` with a dense key from 1 in ascending key order.

    Strings compare as binary UTF-8; nulls are left out.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return surrogate_key(keys, [key], name)


def unknown_member(schema: T.StructType, overrides: dict | None = None) -> dict:
    """Values of the Unknown member: -1 for numbers, 'Unknown' for text."""
    row = {}
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.StringType):
            row[f.name] = "Unknown"
        elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                            T.DoubleType, T.DecimalType)):
            row[f.name] = -1
        elif isinstance(t, T.BooleanType):
            row[f.name] = False
        else:
            row[f.name] = None
    row.update(overrides or {})
    return row


def with_unknown_member(dim: DataFrame, overrides: dict | None = None) -> DataFrame:
    """Append the Unknown member (one literal row) to ``dim``."""
    values = unknown_member(dim.schema, overrides)
    literal = dim.sparkSession.range(1).select(
        *[F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    )
    return dim.unionByName(literal)
