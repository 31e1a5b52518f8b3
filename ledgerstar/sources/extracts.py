"""Reading operational extracts under declared schemas.

Extracts arrive as Parquet (one file or folder per table) or as CSV files
with one header row. Either way the declared schema is imposed by
*position*: source headers are informal and may differ from the warehouse's
names, so the i-th source column becomes the i-th declared column and is
cast to its declared type. A value that does not fit its type fails the
read (ANSI casts), and a file with the wrong number of columns is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import EXTRACTS, SCHEMAS


class ExtractShapeError(ValueError):
    """An extract does not have the declared number of columns."""


def bind_by_position(df: DataFrame, schema: T.StructType, name: str = "extract") -> DataFrame:
    """Rename and cast the columns of ``df`` to ``schema`` by position."""
    if len(df.columns) != len(schema.fields):
        raise ExtractShapeError(
            f"{name}: expected {len(schema.fields)} columns, found {len(df.columns)}"
        )
    return df.select(
        *[
            _fitting(F.col(f"`{src}`"), kind, field, name).alias(field.name)
            for (src, kind), field in zip(df.dtypes, schema.fields)
        ]
    )


def _fitting(column: Column, kind: str, field: T.StructField, name: str) -> Column:
    """``column`` as the declared type; a value that the type would change fails the read."""
    cast = column.cast(field.dataType)
    if kind == field.dataType.simpleString():
        return cast
    if kind == "string":
        if not isinstance(field.dataType, T.DecimalType):
            return cast  # text that is no such value fails in the cast itself
        back, column = cast.cast("decimal(38,12)"), column.cast("decimal(38,12)")
    else:
        back = cast.cast(kind)
    refused = F.raise_error(F.lit(f"{name}: a value of {field.name} does not fit {field.dataType.simpleString()}"))
    return F.when(back != column, refused.cast(field.dataType)).otherwise(cast)


def read_parquet_extract(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Read one Parquet extract and bind it to ``schema`` by position."""
    return bind_by_position(spark.read.parquet(path), schema, name)


#: Stands for an empty field while a file is parsed, so that a quoted empty text stays a text.
_EMPTY_FIELD = "\x00"


def csv_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read comma-separated files with one header row and optional double quotes.

    A doubled quote inside a quoted field stands for one quote, so the escape
    character is the quote itself (the default backslash escape would corrupt
    such values and would swallow literal backslashes). A quoted field may hold
    line breaks. An empty field is NULL, a quoted empty one is an empty text;
    blanks are kept. Malformed rows, and fields that don't fit their declared
    type, fail the read.

    Since only the quotes tell whether a line break ends a row, each file is read
    by one task: large extracts should be delivered as folders of many files.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _EMPTY_FIELD)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the extract ``name`` from ``source_dir`` under its declared schema."""
    return read_parquet_extract(spark, extract_path(source_dir, name), SCHEMAS[name], name)


def read_extracts(spark: SparkSession, source_dir: str, names=EXTRACTS) -> dict[str, DataFrame]:
    """Read several extracts; nothing is scanned until a query runs."""
    return {n: read_extract(spark, source_dir, n) for n in names}


def read_csv_extracts(spark: SparkSession, files: dict[str, str]) -> dict[str, DataFrame]:
    """Read CSV extracts, ``{table name: file or folder}``, under their declared schemas.

    Columns bind by position (headers are informal), so a file whose header
    names differ from the warehouse's still loads into the right columns.
    """
    return {name: csv_source(spark, path, SCHEMAS[name]) for name, path in files.items()}


def write_parquet_extracts(extracts: dict[str, DataFrame], folder: str) -> None:
    """Save extracts as ``<folder>/<table>.parquet``, the layout the warehouse reads."""
    for name, df in extracts.items():
        df.write.mode("errorifexists").parquet(extract_path(folder, name))
