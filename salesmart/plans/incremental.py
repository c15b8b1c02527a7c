"""Incremental loading: the stored high-water mark and the bronze batches.

Landing rows whose period id lies above the stored mark, up to the newest
period, are copied unchanged into a bronze batch named after the old mark;
only after that write has committed does the mark advance.  Period ids are
fixed-width text, so comparing them as text orders them.  A run that stops
between the two commits is repaired by running it again: the retry commits a
newer version of the same batch, which replaces the interrupted one, and the
mark advances once.  Rows at or below the mark, or with no period, are never
loaded, even when they land late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model import LANDING_COLUMNS, LANDING_SCHEMA, SEED_MARK
from salesmart.sources.store import TableStore

MARK_TABLE = "state/load_mark"
BRONZE = "bronze"


def read_mark(store: TableStore, seed: str = SEED_MARK) -> str:
    """The stored mark; the seed when the state is empty or holds only NULL."""
    state = store.read(MARK_TABLE)
    if state is None:
        return seed
    value = state.agg(F.max("last_load")).first()[0]
    return value if value is not None else seed


def write_mark(store: TableStore, value: str) -> None:
    """Replace the one-row mark state in a single commit."""
    one_row = store.spark.range(1).select(F.lit(value).cast("string").alias("last_load"))
    store.write(MARK_TABLE, one_row)


def seed_mark_state(store: TableStore, marks: DataFrame) -> None:
    """Initialise the mark state from an existing one-row ``last_load`` table."""
    value = marks.agg(F.max("last_load")).first()[0]
    write_mark(store, value if value is not None else SEED_MARK)


def high_watermark(landing: DataFrame, column: str = "date_id") -> str | None:
    """Greatest non-NULL period id of the landing rows."""
    return landing.agg(F.max(column)).first()[0]


def extract_increment(landing: DataFrame, low: str, high: str | None) -> DataFrame:
    """Landing rows with ``low < date_id <= high``, unchanged; both bounds reach the scan."""
    if high is None:
        return landing.select(*LANDING_COLUMNS).where(F.lit(False))
    return landing.where((F.col("date_id") > low) & (F.col("date_id") <= high)).select(
        *LANDING_COLUMNS
    )


def batch_name(low: str) -> str:
    return f"{BRONZE}/batch_after={low}"


def write_bronze_batch(store: TableStore, increment: DataFrame, low: str) -> str:
    """Commit the increment as the batch named after the old mark (a retry replaces it)."""
    return store.write(batch_name(low), increment)


def read_bronze(store: TableStore) -> DataFrame:
    """All bronze batches, each at its newest committed version."""
    bronze = store.read_all(BRONZE)
    if bronze is None:
        return store.spark.createDataFrame([], LANDING_SCHEMA)
    return bronze.select(*LANDING_COLUMNS)


@dataclass
class LoadResult:
    low: str
    high: str
    batch: DataFrame | None

    @property
    def loaded(self) -> bool:
        return self.batch is not None


def load_increment(store: TableStore, landing: DataFrame) -> LoadResult:
    """Copy the rows above the mark into a bronze batch, then advance the mark.

    The new mark is the greatest period id of the batch just committed, so
    the landing is scanned once, and only the part above the mark: the
    ``date_id > mark`` filter reaches the Parquet scan and skips row groups
    whose statistics lie below it.  Rows that land while the batch is being
    written either make it into the batch, and the mark covers them, or wait
    for the next run.  If no row qualifies nothing is written and the mark
    stays; the mark never moves back.
    """
    low = read_mark(store)
    increment = landing.where(F.col("date_id") > low).select(*LANDING_COLUMNS)
    if not increment.limit(1).collect():
        return LoadResult(low, low, None)
    location = write_bronze_batch(store, increment, low)
    batch = store.spark.read.parquet(location)
    high = high_watermark(batch)
    write_mark(store, high)
    return LoadResult(low, high, batch)


def increment_above_mark(landing: DataFrame, mark: str) -> DataFrame:
    """Rows with a period id greater than ``mark``, as an upsert sees them."""
    return landing.where(F.col("date_id") > mark)


def stored_mark(marks: DataFrame) -> str:
    """Mark value of an existing ``last_load`` table, the seed when NULL or missing."""
    value = marks.agg(F.max("last_load")).first()[0]
    return value if value is not None else SEED_MARK
