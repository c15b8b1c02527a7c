"""The warehouse flow: landing to bronze, silver and the gold star schema.

:class:`Warehouse` holds the versioned store of one warehouse and runs its
steps in order: load the increment above the mark into accumulating bronze,
replace silver from all of bronze, upsert the four dimensions from the
increment, then overwrite (or merge) the fact.  Dimensions are published
before the fact; keys are never reassigned, so an old fact stays valid
against newer dimensions if a run stops in between.  Every step commits a
new table version, so rerunning a stopped run repeats no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import DIMENSIONS, SEED_MARK
from salesmart.plans import dimensions as dims
from salesmart.plans import facts, incremental, reports, silver
from salesmart.session import fresh_name, fresh_run_dir
from salesmart.sources.landing import land_files, read_landing
from salesmart.sources.store import TableStore
from salesmart.sources.tables import read_table

_APPLIED = "state/applied_to_dimensions"


class Warehouse:
    """One warehouse: bronze, silver and gold tables below ``root``.

    ``schema_prefix`` names the catalog schemas ``<prefix>_silver`` and
    ``<prefix>_gold``, created when absent.

    By default every run replaces silver from all of bronze and overwrites the
    fact from all of silver.  With ``per_batch`` the same tables are kept per
    bronze batch instead: silver is a row-by-row refinement of bronze, and a
    fact row depends only on key mappings that never change once assigned,
    so each batch is refined and resolved once, when it is committed, and a
    run costs the size of its increment rather than of the whole history.
    Derived tables are named after the bronze batch version they come from,
    so a batch that is committed again after a stop is derived again and the
    old derivation is no longer read.  Both modes give the same tables.

    With ``clean``, silver holds only valid, trimmed rows without repeats, the
    other rows go to a quarantine, and the dimensions and the fact are built
    from what silver keeps.  A batch covers periods of its own, so rows repeat
    within a batch only and both modes clean alike.

    With ``fact_mode`` "merge", a run merges the resolved rows into the stored
    fact on their four keys instead of overwriting it.  That needs rows whose
    keys occur once; others stop the run before the fact changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema_prefix: str | None = None,
        per_batch: bool = False,
        clean: bool = False,
        fact_mode: str = "overwrite",
    ):
        if fact_mode not in ("overwrite", "merge"):
            raise ValueError(f"unknown fact mode: {fact_mode}")
        if per_batch and fact_mode == "merge":
            raise ValueError("a per-batch warehouse keeps its fact by batch and cannot merge it")
        self.fact_mode = fact_mode
        self.spark = spark
        self.clean = clean
        self.root = root.rstrip("/")
        self.per_batch = per_batch
        prefix = schema_prefix or "sales"
        self.silver_store = TableStore(spark, f"{self.root}/silver", f"{prefix}_silver")
        self.gold = TableStore(spark, f"{self.root}/gold", f"{prefix}_gold")
        self.raw = TableStore(spark, f"{self.root}/raw")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, per_batch: bool = False, clean: bool = False) -> Warehouse:
        """A new, empty warehouse in a fresh folder below the checkpoint folder."""
        return cls(spark, fresh_run_dir(spark, label), fresh_name(label), per_batch, clean)

    # -- bronze
    def mark(self) -> str:
        return incremental.read_mark(self.raw)

    def set_mark(self, value: str) -> None:
        incremental.write_mark(self.raw, value)

    def load_increment(self, landing: DataFrame) -> incremental.LoadResult:
        return incremental.load_increment(self.raw, landing)

    def bronze(self) -> DataFrame:
        return incremental.read_bronze(self.raw)

    def _bronze_batches(self) -> list[tuple[str, int, str]]:
        """(batch folder, newest committed version, its location) of every bronze batch."""
        found = []
        for name in self.raw.children(incremental.BRONZE):
            version = self.raw.current_version(name)
            if version is not None:
                found.append((name.rsplit("/", 1)[-1], version, f"{self.raw.location(name)}/v{version:06d}"))
        return found

    def _per_batch(self, store: TableStore, kind: str, derive=None) -> DataFrame | None:
        """Union of the ``kind`` tables derived from each bronze batch's newest version.

        With ``derive`` a missing derivation is written first; without it,
        batches not derived yet are left out.
        """
        paths = []
        for batch, version, location in self._bronze_batches():
            name = f"{kind}/{batch}/from=v{version:06d}"
            current = store.current_location(name)
            if current is None and derive is not None:
                store.write(name, derive(self.spark.read.parquet(location)))
                current = store.current_location(name)
            if current is not None:
                paths.append(current)
        return self.spark.read.parquet(*paths) if paths else None

    # -- silver
    def _refine(self, bronze_rows: DataFrame) -> DataFrame:
        return silver.refine_clean(bronze_rows) if self.clean else silver.refine(bronze_rows)

    def build_silver(self) -> DataFrame:
        if not self.per_batch:
            return silver.build_silver(self.silver_store, self.bronze(), clean=self.clean)
        if self.clean:
            self._per_batch(self.silver_store, "quarantine_batches", silver.quarantine)
        return self._per_batch(self.silver_store, "silver_batches", self._refine) or self._refine(self.bronze())

    def silver(self) -> DataFrame | None:
        if self.per_batch:
            return self._per_batch(self.silver_store, "silver_batches") or self._refine(self.bronze())
        return self.silver_store.read(silver.SILVER)

    # -- gold
    def import_dimension(self, role: str, table: DataFrame) -> DataFrame:
        """Adopt an existing dimension table as the current gold version."""
        spec = DIMENSIONS[role]
        return dims.publish_dimension(self.gold, spec, table)

    def dimension(self, role: str) -> DataFrame | None:
        return self.gold.read(DIMENSIONS[role].name)

    def load_dimensions(self, rows: DataFrame) -> dict[str, DataFrame]:
        """Create or upsert all four dimensions from ``rows`` in one pass over them."""
        specs = {spec.name: spec for spec in DIMENSIONS.values()}
        stored = dims.load_dimensions(self.gold, rows, specs)
        return {role: stored[spec.name] for role, spec in DIMENSIONS.items()}

    def update_dimensions(self) -> None:
        """Apply the bronze batches that the dimensions have not seen, one at a time in mark order.

        The last batch applied is recorded after all dimensions are published.
        A run that stopped before that applies the batch again, which changes
        nothing for the dimensions that already have it.
        """
        record = self.gold.read(_APPLIED)
        applied = tuple(record.first()) if record is not None else ("", 0)
        for batch, version, location in sorted(self._bronze_batches()):
            if (batch, version) > applied:
                rows = self.spark.read.parquet(location)
                self.load_dimensions(silver.validate(rows) if self.clean else rows)
                done = self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(version).alias("version"))
                self.gold.write(_APPLIED, done)
        if any(self.dimension(role) is None for role in DIMENSIONS):
            self.load_dimensions(self.bronze().where(F.lit(False)))

    def overwrite_fact(self, silver_rows: DataFrame) -> DataFrame:
        current = {role: self.dimension(role) for role in DIMENSIONS}
        return facts.overwrite_fact(self.gold, facts.resolve_keys(silver_rows, current))

    def load_fact(self, silver_rows: DataFrame) -> DataFrame:
        """Resolve the keys of silver rows and load the fact in this warehouse's mode."""
        current = {role: self.dimension(role) for role in DIMENSIONS}
        return facts.load_fact(self.gold, facts.resolve_keys(silver_rows, current), self.fact_mode)

    def merge_fact(self, fact_rows: DataFrame) -> DataFrame:
        return facts.merge_fact(self.gold, fact_rows)

    def fact(self) -> DataFrame | None:
        if self.per_batch:
            return self._per_batch(self.gold, "fact_batches")
        return self.gold.read(facts.FACT)

    def refresh_fact_batches(self) -> DataFrame | None:
        """Resolve the fact rows of every bronze batch not resolved yet (per-batch mode)."""
        current = {role: self.dimension(role) for role in DIMENSIONS}

        def resolve(bronze_rows: DataFrame) -> DataFrame:
            return facts.resolve_keys(self._refine(bronze_rows), current)

        return self._per_batch(self.gold, "fact_batches", resolve)

    # -- whole runs
    def run(self, landing: DataFrame) -> None:
        """One arrival: increment, silver, dimensions from the new batches, then the fact.

        A run that stopped at any step is completed by the next one.
        """
        self.load_increment(landing)
        current_silver = self.build_silver()
        self.update_dimensions()
        if self.per_batch:
            self.refresh_fact_batches()
        else:
            self.load_fact(current_silver)

    def _tagged(self, store: TableStore, kind: str) -> DataFrame | None:
        """The per-batch tables of ``kind`` for current bronze versions, tagged with their batch."""
        paths = []
        for batch, version, location in self._bronze_batches():
            if kind == "bronze":
                paths.append(location)
                continue
            current = store.current_location(f"{kind}/{batch}/from=v{version:06d}")
            if current is not None:
                paths.append(current)
        if not paths:
            return None
        return self.spark.read.parquet(*paths).withColumn(
            "batch_after", F.regexp_extract(F.col("_metadata.file_path"), r"batch_after=([^/]+)/", 1)
        )

    def batch_reconciliation(self) -> DataFrame:
        """Per bronze batch: rows, revenue and units of bronze against the fact rows resolved from it.

        Only per-batch warehouses keep the fact by batch.  All batches are
        read in one job and grouped by the batch folder of each file.
        """
        if not self.per_batch:
            raise ValueError("batch reconciliation needs a per-batch warehouse")
        bronze = self._tagged(self.raw, "bronze")
        fact = self._tagged(self.gold, "fact_batches")
        if bronze is None or fact is None:
            raise ValueError("no loaded batches to reconcile")
        b = bronze.groupBy("batch_after").agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.sum("revenue").cast("long").alias("bronze_revenue"),
            F.sum("units_sold").cast("long").alias("bronze_units"),
        )
        f = fact.groupBy("batch_after").agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum("revenue").cast("long").alias("fact_revenue"),
            F.sum("units_sold").cast("long").alias("fact_units"),
            facts.fact_rows_with_null_keys(fact).alias("null_key_rows"),
        )
        return b.join(f, "batch_after", "full_outer").select(
            "batch_after",
            "bronze_rows",
            "fact_rows",
            "bronze_revenue",
            "fact_revenue",
            "bronze_units",
            "fact_units",
            "null_key_rows",
        )

    def counts(self, with_bronze: bool = True) -> DataFrame:
        tables: dict[str, DataFrame] = {}
        if with_bronze:
            tables["bronze"] = self.bronze()
        tables["silver"] = self.silver()
        for role in ("branch", "dealer", "model", "date"):
            tables[DIMENSIONS[role].name] = self.dimension(role)
        tables["fact_sales"] = self.fact()
        return reports.table_counts(tables)


def run_pipeline(
    spark: SparkSession,
    csv_path: str,
    root: str,
    per_batch: bool = False,
    clean: bool = False,
    fact_mode: str = "overwrite",
) -> Warehouse:
    """Land the CSV files below ``csv_path`` and run the whole flow into the warehouse at ``root``."""
    land_files(spark, csv_path, f"{root}/landing")
    warehouse = Warehouse(spark, root, per_batch=per_batch, clean=clean, fact_mode=fact_mode)
    warehouse.run(read_landing(spark, f"{root}/landing"))
    return warehouse


# --- jobs over a folder of input tables ---------------------------------------


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_sales")


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of a first load, computed without writing (for read-only reports)."""
    landing = _landing(spark, tables_dir)
    return silver.refine(incremental.increment_above_mark(landing, SEED_MARK))


def build_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load from the seed mark into bronze, then replace silver."""
    warehouse = Warehouse.fresh(spark, "build_silver")
    warehouse.load_increment(_landing(spark, tables_dir))
    return warehouse.build_silver()


def build_silver_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with cleaning on: quarantine, trim, validate and de-duplicate."""
    warehouse = Warehouse.fresh(spark, "build_silver_clean", clean=True)
    warehouse.load_increment(_landing(spark, tables_dir))
    return warehouse.build_silver()


def _first_dimension(spark: SparkSession, tables_dir: str, role: str) -> DataFrame:
    """First load of one dimension from silver rows, written and registered in a fresh gold."""
    warehouse = Warehouse.fresh(spark, f"build_dim_{role}")
    return dims.load_dimension(warehouse.gold, silver_rows(spark, tables_dir), DIMENSIONS[role])


def build_dim_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first_dimension(spark, tables_dir, "branch")


def build_dim_dealer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first_dimension(spark, tables_dir, "dealer")


def build_dim_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first_dimension(spark, tables_dir, "model")


def build_dim_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first_dimension(spark, tables_dir, "date")


def _initial_gold(spark: SparkSession, tables_dir: str, label: str) -> tuple[Warehouse, DataFrame]:
    """The four dimensions, then the fact, of a first load from silver rows.

    Silver is a projection of the landing rows, computed where it is read;
    only the gold tables are written, dimensions before the fact.
    """
    warehouse = Warehouse.fresh(spark, label)
    rows = silver_rows(spark, tables_dir)
    warehouse.load_dimensions(rows)
    warehouse.overwrite_fact(rows)
    return warehouse, rows


def load_fact_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _initial_gold(spark, tables_dir, "load_fact_sales")[0].fact()


def warehouse_table_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of silver and the gold tables, taken after the fact load."""
    warehouse, rows = _initial_gold(spark, tables_dir, "table_counts")
    tables = {"silver": rows}
    for role in ("branch", "dealer", "model", "date"):
        tables[DIMENSIONS[role].name] = warehouse.dimension(role)
    tables["fact_sales"] = warehouse.fact()
    return reports.table_counts(tables)


def fact_silver_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse, rows = _initial_gold(spark, tables_dir, "reconciliation")
    return reports.fact_silver_reconciliation(rows, warehouse.fact())


def star_revenue_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse, _ = _initial_gold(spark, tables_dir, "star_by_category")
    return reports.star_revenue_by_category(warehouse.fact(), warehouse.dimension("model"))


def units_by_branch_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.units_by_branch_year(silver_rows(spark, tables_dir))


def units_by_branch_id_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.units_by_branch_id_year(silver_rows(spark, tables_dir))


def _with_existing_state(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    """A warehouse whose mark comes from the stored ``load_mark`` table."""
    warehouse = Warehouse.fresh(spark, label)
    incremental.seed_mark_state(warehouse.raw, read_table(spark, tables_dir, "load_mark"))
    return warehouse


def load_bronze_increment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the rows above the stored mark into a bronze batch and advance the mark."""
    warehouse = _with_existing_state(spark, tables_dir, "load_bronze_increment")
    result = warehouse.load_increment(_landing(spark, tables_dir))
    if result.batch is None:
        return warehouse.bronze()
    return result.batch


def advance_load_mark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the increment and return the stored mark afterwards (one row)."""
    warehouse = _with_existing_state(spark, tables_dir, "advance_load_mark")
    warehouse.load_increment(_landing(spark, tables_dir))
    return warehouse.raw.read(incremental.MARK_TABLE)


def _upsert(spark: SparkSession, tables_dir: str, role: str) -> DataFrame:
    """Type 1 upsert of the rows above the stored mark into the stored dimension."""
    spec = DIMENSIONS[role]
    warehouse = Warehouse.fresh(spark, f"upsert_{spec.name}")
    warehouse.import_dimension(role, read_table(spark, tables_dir, spec.name))
    mark = incremental.stored_mark(read_table(spark, tables_dir, "load_mark"))
    increment = incremental.increment_above_mark(_landing(spark, tables_dir), mark)
    return dims.load_dimension(warehouse.gold, increment, spec)


def upsert_dim_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert(spark, tables_dir, "branch")


def upsert_dim_dealer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert(spark, tables_dir, "dealer")


def upsert_dim_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert(spark, tables_dir, "model")


def upsert_dim_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert(spark, tables_dir, "date")


def _increment_members(spark: SparkSession, tables_dir: str, role: str) -> DataFrame:
    mark = incremental.stored_mark(read_table(spark, tables_dir, "load_mark"))
    increment = incremental.increment_above_mark(_landing(spark, tables_dir), mark)
    return dims.dimension_members(increment, DIMENSIONS[role])


def classify_incoming_branches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches of the increment, split into existing members (with key) and new ones."""
    members = _increment_members(spark, tables_dir, "branch")
    current = read_table(spark, tables_dir, "dim_branch")
    return dims.classify_members(members, current, DIMENSIONS["branch"]).select(
        "branch_id", "branch_name", "dim_branch_key", "status"
    )


def branch_name_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored branch names that the increment's Type 1 load overwrites, old and new."""
    members = _increment_members(spark, tables_dir, "branch").withColumnRenamed(
        "branch_name", "new_name"
    )
    current = read_table(spark, tables_dir, "dim_branch").select(
        "branch_id", "dim_branch_key", F.col("branch_name").alias("old_name")
    )
    return (
        current.join(members, "branch_id")
        .where(~F.col("old_name").eqNullSafe(F.col("new_name")))
        .select("branch_id", "dim_branch_key", "old_name", "new_name")
    )


# DuckDB reference texts of the mark-based increment.
BRONZE_INCREMENT_SQL = """
SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id, day, month, year,
       branch_name, dealer_name
FROM raw_sales
WHERE date_id > coalesce((SELECT max(last_load) FROM load_mark), 'DT00000')
  AND date_id <= (SELECT max(date_id) FROM raw_sales)
"""

ADVANCED_MARK_SQL = """
SELECT greatest(coalesce((SELECT max(last_load) FROM load_mark), 'DT00000'),
                coalesce((SELECT max(date_id) FROM raw_sales), 'DT00000')) AS last_load
"""

CLASSIFIED_BRANCHES_SQL = """
WITH inc AS (SELECT * FROM raw_sales WHERE date_id > (SELECT max(last_load) FROM load_mark)),
m AS (
  SELECT branch_id, branch_name FROM (
    SELECT branch_id, branch_name, row_number() OVER (
      PARTITION BY branch_id ORDER BY date_id DESC, branch_name DESC NULLS LAST) AS rn
    FROM inc WHERE branch_id IS NOT NULL) WHERE rn = 1
)
SELECT m.branch_id, m.branch_name, d.dim_branch_key,
       CASE WHEN d.dim_branch_key IS NOT NULL THEN 'existing' ELSE 'new' END AS status
FROM m LEFT JOIN dim_branch d USING (branch_id)
"""

BRANCH_NAME_CHANGES_SQL = """
WITH inc AS (SELECT * FROM raw_sales WHERE date_id > (SELECT max(last_load) FROM load_mark)),
m AS (
  SELECT branch_id, branch_name FROM (
    SELECT branch_id, branch_name, row_number() OVER (
      PARTITION BY branch_id ORDER BY date_id DESC, branch_name DESC NULLS LAST) AS rn
    FROM inc WHERE branch_id IS NOT NULL) WHERE rn = 1
)
SELECT d.branch_id, d.dim_branch_key, d.branch_name AS old_name, m.branch_name AS new_name
FROM dim_branch d JOIN m USING (branch_id)
WHERE d.branch_name IS DISTINCT FROM m.branch_name
"""

FACT_SQL = """
WITH silver AS (SELECT *, CASE WHEN units_sold <> 0 THEN revenue::DOUBLE / units_sold END AS rpu
                FROM raw_sales WHERE date_id IS NOT NULL),
b AS (SELECT branch_id, row_number() OVER (ORDER BY branch_id) AS k
      FROM (SELECT DISTINCT branch_id FROM silver WHERE branch_id IS NOT NULL)),
mo AS (SELECT model_id, row_number() OVER (ORDER BY model_id) AS k
       FROM (SELECT DISTINCT model_id FROM silver WHERE model_id IS NOT NULL)),
de AS (SELECT dealer_id, row_number() OVER (ORDER BY dealer_id) AS k
       FROM (SELECT DISTINCT dealer_id FROM silver WHERE dealer_id IS NOT NULL)),
da AS (SELECT date_id, row_number() OVER (ORDER BY date_id) AS k
       FROM (SELECT DISTINCT date_id FROM silver))
SELECT s.revenue, s.units_sold, s.rpu AS rev_per_unit,
       CAST(b.k AS BIGINT) AS dim_branch_key, CAST(mo.k AS BIGINT) AS dim_model_key,
       CAST(de.k AS BIGINT) AS dim_dealer_key, CAST(da.k AS BIGINT) AS dim_date_key
FROM silver s LEFT JOIN b USING (branch_id) LEFT JOIN mo USING (model_id)
LEFT JOIN de USING (dealer_id) LEFT JOIN da USING (date_id)
"""

TABLE_COUNTS_SQL = """
WITH silver AS (SELECT * FROM raw_sales WHERE date_id IS NOT NULL)
SELECT 'silver' AS table_name, count(*) AS row_count FROM silver
UNION ALL SELECT 'dim_branch', count(DISTINCT branch_id) FROM silver
UNION ALL SELECT 'dim_dealer', count(DISTINCT dealer_id) FROM silver
UNION ALL SELECT 'dim_model', count(DISTINCT model_id) FROM silver
UNION ALL SELECT 'dim_date', count(DISTINCT date_id) FROM silver
UNION ALL SELECT 'fact_sales', count(*) FROM silver
"""

RECONCILIATION_SQL = """
WITH silver AS (SELECT * FROM raw_sales WHERE date_id IS NOT NULL)
SELECT count(*) AS silver_rows, count(*) AS fact_rows,
       CAST(sum(revenue) AS BIGINT) AS silver_revenue, CAST(sum(revenue) AS BIGINT) AS fact_revenue,
       CAST(sum(units_sold) AS BIGINT) AS silver_units, CAST(sum(units_sold) AS BIGINT) AS fact_units,
       count(*) FILTER (WHERE branch_id IS NULL OR model_id IS NULL OR dealer_id IS NULL)
         AS null_key_rows
FROM silver
"""

STAR_REVENUE_BY_CATEGORY_SQL = """
SELECT CASE WHEN model_id IS NULL THEN NULL ELSE split_part(model_id, '-', 1) END AS model_category,
       CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units,
       count(*) AS fact_rows
FROM raw_sales WHERE date_id IS NOT NULL GROUP BY 1
"""
