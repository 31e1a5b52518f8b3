"""Versioned Parquet tables that are never visible half-written.

Each write goes to a fresh attempt folder ``<root>/<build>/<table>/<attempt>``.
Spark's file committer leaves a ``_SUCCESS`` marker only when the whole job
has committed, so a table is visible exactly when one of its attempts carries
the marker; the newest committed attempt wins. A stopped job leaves an
attempt without the marker, which readers ignore and a rerun never appends
to. Replacing a table means committing a newer attempt, so nothing is ever
deleted and readers always see a whole table.

A partitioned table can be replaced in part: the new attempt holds only the
partitions that changed, and a note written before it names the folders of
the others. The version becomes visible at once, with the marker.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import list_dirs, path_exists, read_text, write_text

#: Codec of saved tables; they take about a third less room than with Spark's default.
COMPRESSION = "zstd"


class TableStore:
    """Named tables of one warehouse build under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_path(self, name: str, run: str | None = None) -> str | None:
        """Folder of the newest fully written attempt of ``name`` (of ``run`` if given)."""
        base = self._table_dir(name)
        for attempt in reversed(list_dirs(self.spark, base)):
            if run is not None and not attempt.endswith(f"-{run}"):
                continue
            path = f"{base}/{attempt}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def exists(self, name: str, run: str | None = None) -> bool:
        return self.committed_path(name, run) is not None

    def write(self, df: DataFrame, name: str, run: str | None = None,
              partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as a new attempt of ``name`` (tagged with ``run``) and return its folder."""
        attempt = f"a{time.time_ns():020d}-{run or uuid.uuid4().hex[:8]}"
        path = f"{self._table_dir(name)}/{attempt}"
        # The row count is gathered by the write job itself, at no extra scan,
        # and kept beside the data as a proven size bound for later joins.
        observed = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        writer = counted.write.mode("errorifexists").format("parquet").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        write_text(self.spark, f"{path}/_ROWS", str(int(observed.get["rows"])))
        return path

    def rows(self, name: str) -> int | None:
        """Row count of the committed ``name``, as recorded when it was written."""
        path = self.committed_path(name)
        if not path:
            return None
        text = read_text(self.spark, f"{path}/_ROWS")
        # A stop between the commit and the note leaves a whole table without a count,
        # and a table replaced in part has none: Parquet footers give it.
        return int(text) if text else self.read(name).count()

    def committed_paths(self, prefix: str) -> list[str]:
        """Committed folders of every table whose name starts with ``prefix``, in name order."""
        paths = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith(prefix):
                path = self.committed_path(name)
                if path:
                    paths.append(path)
        return paths

    def read(self, name: str, partitions: set[int] | None = None) -> DataFrame:
        """The newest version of ``name``; of a partitioned table only ``partitions``, if given."""
        path = self.committed_path(name)
        if path is None:
            raise KeyError(f"table {name} has not been written under {self.root}")
        note = self._note(path)
        if note is None:
            return self.spark.read.parquet(path)
        folders = [f for value, f in self.partitions(name).items() if partitions is None or value in partitions]
        schema = T.StructType.fromJson(note["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read_all(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows of every committed attempt of ``name``: a table that deliveries are added to."""
        base = self._table_dir(name)
        paths = [f"{base}/{a}" for a in list_dirs(self.spark, base) if path_exists(self.spark, f"{base}/{a}/_SUCCESS")]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # -- partitioned tables -------------------------------------------------
    def _note(self, path: str) -> dict | None:
        folder, attempt = path.rsplit("/", 1)
        text = read_text(self.spark, f"{folder}/_partitions-{attempt}")
        return json.loads(text) if text else None

    def partitions(self, name: str) -> dict[int, str] | None:
        """Folder of each partition of the newest version of ``name``; None if it isn't partitioned."""
        path = self.committed_path(name)
        note = self._note(path) if path else None
        if note is None:
            return None
        own = {int(d.split("=")[1]): f"{path}/{d}" for d in list_dirs(self.spark, path) if "=" in d}
        return {int(value): folder for value, folder in note["kept"].items()} | own

    def replace_partitions(self, df: DataFrame, name: str, by: str, touched: set[int] | None = None,
                           run: str | None = None) -> str:
        """Commit a version of ``name`` that has ``df`` for the partitions ``touched`` and all others unchanged.

        ``by`` is a column of whole numbers, which is not stored in the rows. Without
        ``touched``, or if the table isn't partitioned yet, ``df`` is the whole table.
        """
        before = self.partitions(name) if touched is not None else None
        kept = {value: folder for value, folder in (before or {}).items() if value not in touched}
        attempt = f"a{time.time_ns():020d}-{run or uuid.uuid4().hex[:8]}"
        note = {"kept": kept, "schema": df.drop(by).schema.jsonValue()}
        write_text(self.spark, f"{self._table_dir(name)}/_partitions-{attempt}", json.dumps(note))
        path = f"{self._table_dir(name)}/{attempt}"
        df.write.mode("errorifexists").partitionBy(by).parquet(path, compression=COMPRESSION)
        return path
