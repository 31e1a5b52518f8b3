"""The warehouse: staging, star schema and published views over saved tables.

A :class:`Warehouse` reads the operational extracts of one source folder and
saves every table it builds under a build folder named by a fingerprint of
those extracts and the build options. Reports read the saved tables, so the
star is computed once per input and never rebuilt by each report; a table
is built on first use together with the tables it depends on.

A full refresh writes every table again in dependency order. Each written
table is recorded by its committed attempt, so a refresh that stopped part
way can be resumed: finished tables are skipped, and a half-written table is
never visible or appended to (see :mod:`ledgerstar.sources.tables`).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__
from ..functions.dates import SALE_YEARS
from ..operators.lookups import is_small
from ..operators.versions import repeated_keys
from ..runtime import checkpoint_dir, file_stamp, fingerprint, read_text, write_text
from ..sources.extracts import bind_by_position, extract_path, read_extract
from ..sources.schemas import EXTRACTS, SCHEMAS
from ..sources.tables import TableStore
from . import calendar, dimensions, facts

DIMENSIONS = ("dim_channel", "dim_location", "dim_store", "dim_customer", "dim_reseller",
              "dim_product", "dim_date")
FACTS = ("fact_sales", "fact_sales_rejects", "fact_sales_target", "fact_product_target")
STAR_TABLES = DIMENSIONS + FACTS

# Extract each table is built from, for building only what a report needs.
SOURCES = {
    "dim_channel": ("channel", "channel_category"),
    "dim_location": ("store", "shopper", "reseller"),
    "dim_store": ("store",),
    "dim_customer": ("shopper",),
    "dim_reseller": ("reseller",),
    "dim_product": ("product", "product_type", "product_category"),
}

# The step that writes each table (rejects are written with their table).
STEP_OF = {"fact_sales_rejects": "fact_sales"}
for _d in ("dim_channel", "dim_location", "dim_store", "dim_customer", "dim_reseller",
           "dim_product"):
    STEP_OF[f"{_d}_rejects"] = _d

# Steps of a full refresh in levels: a step reads only tables of earlier levels,
# so the steps of one level run as concurrent Spark jobs.
REFRESH_LEVELS = (
    tuple(f"stage_{n}" for n in EXTRACTS)
    + ("dim_date", "dim_channel", "dim_product", "dim_location"),
    ("dim_store", "dim_customer", "dim_reseller"),
    ("fact_sales", "fact_sales_target", "fact_product_target"),
)
REFRESH_ORDER = tuple(step for level in REFRESH_LEVELS for step in level)


def _code_stamp() -> str:
    """Fingerprint of the source that builds the star, so saved tables never outlive the code that built them."""
    import hashlib
    from pathlib import Path

    root = Path(__file__).resolve().parents[1]
    digest = hashlib.sha256()
    parts = ("functions", "operators", "plans", "sources")
    for path in sorted(path for part in parts for path in (root / part).rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


class Warehouse:
    """The star schema built from the extracts in ``source_dir``.

    ``root`` is the folder for saved tables (default: a sub-folder of the
    session's shared checkpoint folder). ``years`` are the calendar years of
    ``dim_date``; ``sale_years`` maps two-digit sale years to calendar years.
    ``corrected`` uses wholesale price minus cost as the wholesale unit profit
    and cost times quantity as the extended cost; ``customer_location`` lets a
    customer's location stand in when a sale has neither reseller nor store.
    ``monthly`` stores the sales fact by month from the start, so that deliveries
    rewrite only the months that they touch (without it, the first one rewrites all).
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 years: tuple[int, ...] = calendar.DEFAULT_YEARS,
                 sale_years: dict[int, int] = SALE_YEARS, corrected: bool = False,
                 customer_location: bool = False, parallelism: int = 4, monthly: bool = False):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.years = tuple(years)
        self.sale_years = dict(sale_years)
        self.corrected = corrected
        self.customer_location = customer_location
        self.monthly = monthly
        self.parallelism = max(1, parallelism)
        base = (root or f"{checkpoint_dir(spark)}/ledgerstar-warehouse").rstrip("/")
        stamps = [file_stamp(spark, extract_path(self.source_dir, n)) for n in EXTRACTS]
        build = fingerprint(stamps, self.years, sorted(self.sale_years.items()), corrected,
                            customer_location, monthly, __version__, _code_stamp())
        self.root = f"{base}/{build}"
        self.store = TableStore(spark, self.root)
        self._tables: dict[str, DataFrame] = {}
        self._rows: dict[str, int | None] = {}
        self._run: str | None = None

    # -- inputs ---------------------------------------------------------
    def extract(self, name: str) -> DataFrame:
        """An extract under its declared schema, as delivered (every row kept)."""
        return read_extract(self.spark, self.source_dir, name)

    def received(self, name: str) -> DataFrame:
        """All rows of an extract received so far: those of the extract and of later deliveries."""
        delivered = self.store.read_all(f"{name}_delivered", SCHEMAS[name])
        return self.extract(name).unionByName(delivered)

    # -- saved tables ---------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """A saved table, built first (with what it depends on) if it is missing."""
        if name in self._tables:
            return self._tables[name]
        if not self.store.exists(name):
            self._build(STEP_OF.get(name, name))
        df = self.store.read(name)
        self._tables[name] = df
        return df

    def dims(self) -> dict[str, DataFrame]:
        self.ensure(DIMENSIONS)
        return {n: self.table(n) for n in DIMENSIONS}

    def ensure(self, names) -> None:
        """Build the missing tables among ``names`` (steps of one level run concurrently)."""
        wanted = {STEP_OF.get(n, n) for n in names}
        for level in REFRESH_LEVELS:
            missing = [s for s in level if s in wanted and not self.store.exists(s)]
            if len(missing) > 1:
                run_before = self._run
                self._run = self._run or uuid.uuid4().hex[:12]
                try:
                    self._run_concurrently(missing)
                finally:
                    self._run = run_before

    def _run_concurrently(self, steps) -> None:
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            for future in [pool.submit(self._build_step, s) for s in steps]:
                future.result()

    def rows(self, name: str) -> int | None:
        """Recorded row count of a saved table (building it if missing)."""
        if name not in self._rows:
            self.table(name)
            self._rows[name] = self.store.rows(name)
        return self._rows[name]

    def sizes(self) -> dict[str, int | None]:
        """Recorded row counts of the dimensions."""
        return {n: self.rows(n) for n in DIMENSIONS}

    def small(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """``df`` (the table ``name`` or rows derived from it by filters and projections)
        marked for broadcast when the table's recorded row count is within the bound."""
        from ..operators.lookups import bounded_broadcast

        return bounded_broadcast(self.table(name) if df is None else df,
                                 known_rows=self.rows(name))

    @contextmanager
    def run(self, name: str | None):
        """Tag the tables written inside with the run ``name``."""
        before = self._run
        self._run = name or before
        try:
            yield
        finally:
            self._run = before

    def save(self, df: DataFrame, name: str, run: str | None = None) -> None:
        """Write ``df`` as the new version of table ``name`` (tagged with ``run``)."""
        with self.run(run):
            self._write(df, name)

    def _write(self, df: DataFrame, name: str) -> None:
        self.store.write(df, name, run=self._run)
        self._tables.pop(name, None)
        self._rows.pop(name, None)

    def _build(self, step: str) -> None:
        run_before = self._run
        if self._run is None:
            self._run = uuid.uuid4().hex[:12]
        try:
            self._build_step(step)
        finally:
            self._run = run_before

    def _build_step(self, step: str) -> None:
        x = self.extract
        if step.startswith("stage_"):
            name = step[len("stage_"):]
            self._write(x(name), step)
            return
        if step == "dim_date":
            self._write(calendar.dim_date(self.spark, years=self.years), step)
            return
        cache: list[DataFrame] = []
        if step == "dim_channel":
            dim, rej = dimensions.dim_channel(x("channel"), x("channel_category"), cache)
        elif step == "dim_location":
            shopper = self.received("shopper")
            dim, rej = dimensions.dim_location(x("store"), shopper, x("reseller"), cache,
                                               self.repeated(shopper, "customer_id"))
        elif step == "dim_store":
            dim, rej = dimensions.dim_store(x("store"), self.table("dim_location"), cache)
        elif step == "dim_customer":
            shopper = self.received("shopper")
            dim, rej = dimensions.dim_customer(shopper, self.table("dim_location"), cache,
                                               self.repeated(shopper, "customer_id"))
        elif step == "dim_reseller":
            dim, rej = dimensions.dim_reseller(x("reseller"), self.table("dim_location"), cache)
        elif step == "dim_product":
            dim, rej = dimensions.dim_product(x("product"), x("product_type"),
                                              x("product_category"), self.corrected, cache)
        elif step == "fact_sales":
            self._build_fact_sales(self.received("sales_header"), self.received("sales_detail"))
            return
        elif step == "fact_sales_target":
            self._write(facts.fact_sales_target(x("sales_target"), self.dims(), sizes=self.sizes())
                        .sortWithinPartitions("date_key"), step)
            return
        elif step == "fact_product_target":
            self._write(facts.fact_product_target(x("product_target"), self.dims(),
                                                  sizes=self.sizes())
                        .sortWithinPartitions("date_key"), step)
            return
        else:
            raise KeyError(f"unknown warehouse table {step}")
        try:
            self._write(rej, f"{step}_rejects")
            self._write(dim, step)
        finally:
            for df in cache:
                df.unpersist()

    def _build_fact_sales(self, header: DataFrame, detail: DataFrame) -> None:
        """Write the sales fact and its rejects."""
        accepted, rejected = self.current_sales(header, detail)
        self._write(rejected, "fact_sales_rejects")
        if self.monthly:
            self.write_months(accepted)
            return
        self._write(accepted, "fact_sales")

    def current_sales(self, header: DataFrame, detail: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Fact rows and rejects of the current versions of ``header`` and ``detail`` rows.

        Current headers are looked up once and saved, since the join reads them
        twice. The joined rows are saved before measures widen them, as the fact
        and its rejects are both filters of them. Saved tables outlive a lost
        executor, which cached rows don't.
        """
        dims, sizes = self.dims(), self.sizes()
        headers = facts.current_headers(header, self.repeated(header, "sales_header_id"))
        headers = facts.resolve_headers(headers, dims, self.sale_years, sizes, self.customer_location)
        headers = headers.drop("date", "channel_id", "store_id", "customer_id", "reseller_id")
        lines = facts.current_details(detail, self.repeated(detail, "sales_detail_id"))
        rows = facts.join_lines(self._saved(headers, "sales_header_current"), lines)
        # Sorted by day within each task (no shuffle), which the tables read from
        # these rows keep: Parquet statistics then let date-restricted reads skip pages.
        rows = self._saved(rows.sortWithinPartitions("date_key"), "sales_rows_joined")
        return facts.split_sales(facts.resolve_products(rows, dims, self.corrected, sizes, self.customer_location))

    def repeated(self, df: DataFrame, key: str) -> DataFrame | None:
        """Values of ``key`` that several rows of ``df`` have, saved; None if they are too many to broadcast."""
        name = f"repeated_{key}"
        keys = self._saved(repeated_keys(df, key), name)
        return keys if is_small(keys, known_rows=self.store.rows(name)) else None

    def _saved(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as table ``name`` and read back."""
        return self.spark.read.parquet(self.store.write(df, name, run=self._run))

    def write_months(self, fact: DataFrame, months: set[int] | None = None) -> None:
        """Write the sales fact by month; with ``months``, ``fact`` replaces only these.

        Rows are dealt to tasks by range of day and sale, so each task writes few
        months, and a busy month is written by many tasks.
        """
        rows = fact.withColumn("sale_month", facts.sale_month("date_key"))
        rows = rows.repartitionByRange("date_key", "sales_header_id").sortWithinPartitions("date_key")
        self.store.replace_partitions(rows, "fact_sales", "sale_month", months, run=self._run)
        self._tables.pop("fact_sales", None)
        self._rows.pop("fact_sales", None)

    # -- incremental loads -------------------------------------------------
    def merge_sales(self, new_header: DataFrame, new_detail: DataFrame) -> DataFrame:
        """Merge newly received header and line rows into ``fact_sales`` and its rejects."""
        return self.load_delivery({"sales_header": new_header, "sales_detail": new_detail})

    def load_delivery(self, delivery: dict[str, DataFrame]) -> DataFrame:
        """Bring new ``shopper``, ``sales_header`` and ``sales_detail`` rows into the warehouse.

        See :func:`ledgerstar.plans.incremental.load_delivery`. Returns the sales fact.
        """
        from .incremental import load_delivery

        return load_delivery(self, delivery)

    # -- full refresh ----------------------------------------------------
    def refresh(self, resume: bool = False, stop_after: str | None = None) -> DataFrame:
        """Rebuild every table in dependency order and return their row counts.

        With ``resume=True`` an unfinished earlier refresh is continued: the
        tables it already committed are kept and the rest are built.
        ``stop_after`` ends the refresh after the level holding that step (to
        stage a restart). Steps of one level are submitted concurrently.
        """
        marker = f"{self.root}/_refresh"
        previous = read_text(self.spark, marker)
        if resume and previous and not previous.endswith(":finished"):
            run = previous.split(":")[0]
        else:
            run = uuid.uuid4().hex[:12]
        write_text(self.spark, marker, f"{run}:running")
        self._run = run
        self._tables.clear()
        self._rows.clear()
        try:
            for level in REFRESH_LEVELS:
                self._run_concurrently([s for s in level if not self.store.exists(s, run)])
                if stop_after in level:
                    return None
        finally:
            self._run = None
            self._tables.clear()
            self._rows.clear()
        write_text(self.spark, marker, f"{run}:finished")
        # Views read the version that was current when they were registered.
        publish_views(self)
        self._publish_reports()
        return self.row_counts()

    def _publish_reports(self) -> None:
        from .reports import publish_report_views

        publish_report_views(self)

    def row_counts(self, names=STAR_TABLES) -> DataFrame:
        """One row per star table with its row count."""
        rows = [(n, self.rows(n)) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def stage(self) -> DataFrame:
        """Write the twelve staging tables and return their row counts."""
        for name in EXTRACTS:
            self._build(f"stage_{name}")
        counts = [(n, self.rows(f"stage_{n}")) for n in EXTRACTS]
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Bind an arbitrary DataFrame to the declared schema of extract ``name``."""
    return bind_by_position(df, SCHEMAS[name], name)


def daily_sales_frame(wh: Warehouse) -> DataFrame:
    """Sales fact rows with their calendar day, store, channel and product members.

    Members are joined by their unique surrogate keys (every dimension is
    master data or a calendar with a checked bound, broadcast to the fact
    scan), so each fact row appears once. Catalyst prunes the columns a
    report does not use.
    """
    fact = wh.table("fact_sales")
    cal = wh.small("dim_date", wh.table("dim_date").select(
        "date_key", "date", "year", "month", "quarter", "year_quarter", "day_name",
        "day_number_in_week", F.dayofmonth("date").alias("day")))
    store = wh.small("dim_store", wh.table("dim_store").select(
        "store_key", "store_name", "store_number", F.col("location_key").alias("store_location_key")))
    channel = wh.small("dim_channel", wh.table("dim_channel").select("channel_key", "channel_name"))
    product = wh.small("dim_product", wh.table("dim_product").select(
        "product_key", "product_id", "product_name", "product_type", "product_category"))
    return (fact.join(cal, "date_key", "left")
            .join(store, "store_key", "left")
            .join(channel, "channel_key", "left")
            .join(product, "product_key", "left"))


# Columns each published view shows, in order.
VIEW_COLUMNS = {
    "dim_channel": ["channel_key", "channel_id", "channel_category_id", "channel_name",
                    "channel_category"],
    "dim_location": ["location_key", "address", "city", "postal_code", "state_province",
                     "country"],
    "dim_store": ["store_key", "location_key", "store_id", "store_name", "store_number",
                  "store_manager"],
    "dim_customer": ["customer_key", "location_key", "customer_id", "full_name", "first_name",
                     "last_name", "gender"],
    "dim_reseller": ["reseller_key", "location_key", "reseller_id", "reseller_name",
                     "contact_name", "phone", "email"],
    "dim_product": list(dimensions.PRODUCT_COLUMNS),
    "dim_date": list(calendar.COLUMNS),
    "fact_sales_target": ["store_key", "reseller_key", "channel_key", "date_key",
                          "sales_target_amount"],
    "fact_product_target": ["product_key", "date_key", "product_target_qty"],
    "fact_sales": list(facts.FACT_SALES_COLUMNS),
}


def publish_views(wh: Warehouse, suffix: str = "_v") -> DataFrame:
    """Register the seven dimensions and three facts as named views with fixed columns.

    Views are session views over the saved tables (read-only by nature) and
    replace older views of the same name. Returns each view's row count.
    """
    counts = []
    for table, cols in VIEW_COLUMNS.items():
        name = f"{table}{suffix}"
        wh.table(table).select(*cols).createOrReplaceTempView(name)
        counts.append((name, wh.rows(table)))
    return wh.spark.createDataFrame(counts, "view_name string, row_count bigint")
