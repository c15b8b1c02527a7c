"""Streaming jobs over landed sales rows.

Sources: either a folder of arriving CSV files (:func:`ingest_new_files`) or
a streaming DataFrame of landed rows with their ``file_name``, ``line_no`` and
``landed_at`` lineage.  A landed line may arrive more than once when a file
is landed twice; it counts once, however much later its copy lands.

Results that are updated in place (running totals, dimensions) are written
with ``foreachBatch`` into a versioned :class:`~salesmart.sources.store.TableStore`
table: a batch that is replayed after a failure commits the same rows again
as a newer version, so results never double count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesmart.functions.columns import sale_date
from salesmart.functions.rules import failed_rules, passes_rules
from salesmart.model import LANDING_COLUMNS, LANDING_SCHEMA
from salesmart.operators.keys import assign_dense_keys
from salesmart.plans.sales import trim_text
from salesmart.sources.landing import CSV_OPTIONS, CSV_TEXT_SCHEMA, split_by_header
from salesmart.sources.store import TableStore, hadoop_path

CONTENT_COLUMNS = [
    "line_no",
    "branch_id",
    "dealer_id",
    "model_id",
    "revenue",
    "units_sold",
    "date_id",
    "day",
    "month",
    "year",
    "branch_name",
    "dealer_name",
    "product_name",
]


@contextmanager
def _held(batch: DataFrame) -> Iterator[DataFrame]:
    """Keep a micro-batch while several outputs are written from it."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


_STATE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
_BY_FILE_SYSTEM = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


@contextmanager
def _state_settings(spark: SparkSession, checkpoint: str, in_memory: bool = False) -> Iterator[None]:
    """Session settings that a new query copies when it starts; the session has its own again afterwards.

    Every micro-batch opens and commits each partition of the state, however few
    rows it has, so there is one partition per core and not one per shuffle
    partition of a large batch job.  The state lies in RocksDB on the executors'
    disks and a commit writes only its changes, so state may outgrow memory.
    It does not count its rows, which would take a lookup for every row written.
    State that a watermark keeps small can lie ``in_memory``, where small
    micro-batches commit faster.  A query that resumes keeps the partitions and
    the store of its checkpoint.

    On a mounted folder, Spark's usual way to write checkpoint files starts a
    process for each file to set its permissions.  The other way needs none, and
    a rename there replaces a file as safely; other file systems keep the usual one.
    """
    shuffle = "spark.sql.shuffle.partitions"
    wanted = {
        shuffle: str(min(int(spark.conf.get(shuffle)), max(spark.sparkContext.defaultParallelism, 2))),
        f"{_STATE}.providerClass": _IN_MEMORY if in_memory else _ROCKSDB,
        f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
    }
    if hadoop_path(spark, checkpoint)[0].getUri().getScheme() == "file":
        wanted[_FILE_MANAGER] = _BY_FILE_SYSTEM
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _run(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool, state_in_memory: bool = False
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    with _state_settings(spark, checkpoint, state_in_memory):
        return writer.start()


def unique_lines(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Take each landed line once, whenever it arrives.

    The state holds every line seen.  With ``lateness`` it is bounded instead,
    and rows that landed that much before the newest landing are dropped.
    """
    if lateness is None:
        return stream.dropDuplicates(["file_name", "line_no"])
    return stream.withWatermark("landed_at", lateness).dropDuplicates(["file_name", "line_no", "landed_at"])


# --- arriving CSV files ------------------------------------------------------


def ingest_new_files(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Load each newly arrived CSV file once into a streaming bronze.

    Files are read whole as text with a fixed schema.  In each micro-batch a
    file with another header or with unreadable values is refused (its name
    and the reason are recorded) instead of stopping the stream.  Rows are kept whatever their period, so rows a
    mark-based load skips as late are loaded here, and a resent file is a
    new file.  Each micro-batch commits one table named after its batch id; a
    replayed batch commits a newer version of the same table.  ``bronze_dir`` must be used by no batch job.
    """
    stream = (
        spark.readStream.schema(CSV_TEXT_SCHEMA)
        .options(header="false", **CSV_OPTIONS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .csv(source_dir)
        .withColumn("file_name", F.col("_metadata.file_name"))
    )
    store = TableStore(spark, bronze_dir)

    def land(batch: DataFrame, batch_id: int) -> None:
        with _held(batch) as held:
            read = split_by_header(held)
            store.write(f"files/batch_{batch_id:010d}", read.rows.select(*LANDING_COLUMNS, "file_name"))
            store.write(f"refused/batch_{batch_id:010d}", read.refused_files)

    return _run(spark, stream.writeStream.foreachBatch(land), checkpoint, available_now)


def read_ingested(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows loaded by :func:`ingest_new_files` so far."""
    rows = TableStore(spark, bronze_dir).read_all("files")
    if rows is None:
        return spark.createDataFrame([], T.StructType([*LANDING_SCHEMA.fields, T.StructField("file_name", T.StringType())]))
    return rows.select(*LANDING_COLUMNS, "file_name")


def refused_files(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Names of arrived files that :func:`ingest_new_files` refused, with the reason."""
    names = TableStore(spark, bronze_dir).read_all("refused")
    if names is None:
        return spark.createDataFrame([], "file_name string, reason string")
    return names


# --- running aggregates ------------------------------------------------------


def _replace_table(store: TableStore, table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink of a complete result: each batch commits it as the next version of ``table``."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        store.write(table, batch)

    return replace


def units_by_branch_year(
    stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep total units per (year, branch_name) current; every batch commits them all."""
    totals = (
        unique_lines(stream)
        .where(F.col("date_id").isNotNull())
        .groupBy("year", "branch_name")
        .agg(F.sum("units_sold").cast("long").alias("total_units"))
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_replace_table(store, "units_by_branch_year"))
    return _run(stream.sparkSession, writer, checkpoint, available_now)


UNITS_BY_BRANCH_ID_YEAR = "units_by_branch_id_year"


def units_by_branch_id_year(
    stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True, combine_every: int = 50
) -> StreamingQuery:
    """Keep total units and the latest name per (year, branch_id); each batch writes only the rows it changed.

    A year's state holds its total and its latest name with the period of that
    name.  Every ``combine_every`` batches, all rows so far are written together,
    and reading starts there.  A replayed batch replaces its own rows.  Read the
    report with :func:`read_units_by_branch_id_year`.
    """
    totals = (
        unique_lines(stream)
        .where(F.col("date_id").isNotNull() & F.col("branch_id").isNotNull())
        .groupBy("year", "branch_id")
        .agg(F.sum("units_sold").cast("long").alias("total_units"), F.max(F.struct("date_id", "branch_name")).alias("named"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch", F.lit(batch_id).cast("long"))
        kind = "changed"
        if batch_id % combine_every == combine_every - 1:
            kind, earlier = "whole", _branch_year_rows(store, before=batch_id)
            batch = batch if earlier is None else earlier.unionByName(batch)
        store.write(f"{UNITS_BY_BRANCH_ID_YEAR}/{batch_id:010d}_{kind}", batch)

    return _run(stream.sparkSession, totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def _branch_year_rows(store: TableStore, before: int | None = None) -> DataFrame | None:
    """The last row written for every branch id and year, by batches earlier than ``before``."""
    written = [name for name in store.children(UNITS_BY_BRANCH_ID_YEAR) if store.exists(name)]
    if before is not None:
        written = [name for name in written if int(name.rsplit("/", 1)[1].split("_")[0]) < before]
    whole = [at for at, name in enumerate(written) if name.endswith("_whole")]
    paths = [store.current_location(name) for name in written[whole[-1] if whole else 0 :]]
    if not paths:
        return None
    rows = store.spark.read.parquet(*paths)
    last = F.max_by(F.struct("total_units", "named", "batch"), "batch").alias("last")
    return rows.groupBy("year", "branch_id").agg(last).select("year", "branch_id", "last.*")


def read_units_by_branch_id_year(store: TableStore) -> DataFrame | None:
    """The current report: total units per year and branch id, all years under the branch's latest name."""
    rows = _branch_year_rows(store)
    if rows is None:
        return None
    names = rows.groupBy("branch_id").agg(F.max("named").alias("latest"))
    return rows.join(names, "branch_id").select("year", "branch_id", F.col("latest.branch_name").alias("branch_name"), "total_units")


def sales_by_landing_hour(
    stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Rows and revenue landed per UTC hour; hour windows are event-time windows on landed_at."""
    hourly = (
        unique_lines(stream)
        .groupBy(F.window("landed_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("revenue").cast("long").alias("revenue"))
        .select(F.col("w.start").alias("window_start"), "row_count", "revenue")
    )
    writer = hourly.writeStream.outputMode("complete").foreachBatch(_replace_table(store, "sales_by_landing_hour"))
    return _run(stream.sparkSession, writer, checkpoint, available_now)


def revenue_by_sale_day(
    stream: DataFrame,
    output_dir: str,
    checkpoint: str,
    lateness: str = "7 days",
    days_ahead: int = 31,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily revenue of valid sales by sale date, each day closed after ``lateness``.

    A day is emitted once the watermark on the sale date passes its end plus
    the allowance; rows for a closed day arrive too late and are dropped.  A
    sale dated more than ``days_ahead`` after its own landing would close the
    days before it, so :func:`sales_dated_ahead` holds such sales until their own
    day closes.  Read both together with :func:`read_revenue_by_sale_day`.
    """
    valid = trim_text(stream).where(passes_rules()).where(
        sale_date() <= F.date_add(F.to_date("landed_at"), days_ahead)
    )
    daily = (
        valid.withColumn("_sale_ts", F.to_timestamp(sale_date()))
        .withWatermark("_sale_ts", lateness)
        .dropDuplicates(["file_name", "line_no", "_sale_ts"])
        .groupBy(F.window("_sale_ts", "1 day").alias("w"))
        .agg(F.sum("revenue").cast("long").alias("revenue"), F.count(F.lit(1)).alias("sales"))
        .select(F.to_date(F.col("w.start")).alias("sale_date"), "revenue", "sales")
    )
    writer = daily.writeStream.outputMode("append").format("parquet").option("path", output_dir)
    return _run(stream.sparkSession, writer, checkpoint, available_now, state_in_memory=True)


def sales_dated_ahead(
    stream: DataFrame, output_dir: str, checkpoint: str, days_ahead: int = 31, available_now: bool = True
) -> StreamingQuery:
    """Hold the valid sales dated more than ``days_ahead`` after their landing: sale_date, revenue."""
    ahead = trim_text(stream).where(passes_rules()).where(sale_date() > F.date_add(F.to_date("landed_at"), days_ahead))
    held = unique_lines(ahead).select(sale_date().alias("sale_date"), "revenue")
    return _run(stream.sparkSession, held.writeStream.outputMode("append").format("parquet").option("path", output_dir), checkpoint, available_now)


def read_revenue_by_sale_day(spark: SparkSession, output_dir: str, ahead_dir: str) -> DataFrame:
    """Revenue and sales of all closed days, including the sales that were dated ahead."""
    closed = spark.read.schema("sale_date date, revenue long, sales long").parquet(output_dir)
    held = spark.read.schema("sale_date date, revenue long").parquet(ahead_dir)
    due = held.where(F.col("sale_date") <= closed.agg(F.max("sale_date")).scalar())
    return (
        closed.unionByName(due.withColumn("sales", F.lit(1).cast("long")))
        .groupBy("sale_date")
        .agg(F.sum("revenue").alias("revenue"), F.sum("sales").alias("sales"))
    )


# --- de-duplication and validation ------------------------------------------


def dedupe_content(
    stream: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep track of each distinct line content and where it landed first.

    The checkpointed state holds the earliest landing of every content, ties
    to the least file name.  Each micro-batch writes the contents it touched as
    a table of its own below ``output_dir``; a replayed batch commits a newer
    version of the same table.  Read the result with :func:`first_contents`.
    """
    store = TableStore(stream.sparkSession, output_dir)
    firsts = stream.groupBy(*CONTENT_COLUMNS).agg(F.min(F.struct("landed_at", "file_name")).alias("first"))

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(f"firsts/batch_{batch_id:010d}", batch)

    return _run(stream.sparkSession, firsts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def first_contents(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per content seen by :func:`dedupe_content`, with its first file and landing time."""
    written = TableStore(spark, output_dir).read_all("firsts")
    firsts = written.groupBy(*CONTENT_COLUMNS).agg(F.min("first").alias("first"))
    return firsts.select(*CONTENT_COLUMNS, "first.file_name", "first.landed_at")


def validate_and_quarantine(
    stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write each batch's valid rows to bronze and its failing rows, with reasons, to a quarantine.

    Both outputs of a batch are tables named after the batch id; a replayed
    batch commits newer versions of the same two tables, so every streamed
    row ends up exactly once in one of them.
    """
    lines = unique_lines(stream).select(*LANDING_COLUMNS, "file_name", "line_no")

    def split(batch: DataFrame, batch_id: int) -> None:
        with _held(trim_text(batch)) as trimmed:
            store.write(f"valid/batch={batch_id:08d}", trimmed.where(passes_rules()))
            store.write(
                f"quarantine/batch={batch_id:08d}",
                trimmed.where(~passes_rules()).withColumn("reasons", failed_rules()),
            )

    return _run(stream.sparkSession, lines.writeStream.foreachBatch(split), checkpoint, available_now)


# --- dimension maintenance ---------------------------------------------------

STREAM_DIM_BRANCH = "dim_branch_stream"


def seed_branch_dimension(store: TableStore, dim_branch: DataFrame) -> None:
    """Start the streamed branch dimension from a stored one; stored names carry no period."""
    store.write(
        STREAM_DIM_BRANCH,
        dim_branch.select(
            "branch_id", "branch_name", "dim_branch_key",
            F.lit(None).cast("string").alias("name_date_id"), F.lit(False).alias("name_streamed"),
        ),
    )


def latest_branch_rows(batch: DataFrame) -> DataFrame:
    """The highest-ranked row (period id, then name, NULL lowest) of every branch id in a batch."""
    return (
        batch.where(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.max(F.struct("date_id", "branch_name")).alias("_s"))
        .select("branch_id", "_s.date_id", "_s.branch_name")
    )


def upsert_branch_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Type 1 upsert of one batch where a late row never overwrites a newer name.

    A member's name changes only when the batch's surviving row is at least
    as recent (period id, then name, NULL lowest) as the row that set it.
    New ids get keys above the current maximum in code-point order.
    """
    members = latest_branch_rows(batch).select(
        F.col("branch_id").alias("_in_id"), F.col("date_id").alias("_in_date"), F.col("branch_name").alias("_in_name")
    )
    joined = current.join(members, current["branch_id"] == members["_in_id"], "left")
    # periods and then names compare with NULL lowest; a stored row that no stream row has set gives way
    rank = lambda date_id, name: F.struct(date_id.isNotNull(), date_id, name.isNotNull(), name)
    newer = F.col("_in_id").isNotNull() & (
        ~F.col("name_streamed")
        | (rank(F.col("_in_date"), F.col("_in_name")) >= rank(F.col("name_date_id"), F.col("branch_name")))
    )
    kept = joined.select(
        "branch_id",
        F.when(newer, F.col("_in_name")).otherwise(F.col("branch_name")).alias("branch_name"),
        "dim_branch_key",
        F.when(newer, F.col("_in_date")).otherwise(F.col("name_date_id")).alias("name_date_id"),
        (newer | F.col("name_streamed")).alias("name_streamed"),
    )
    fresh = members.join(current, members["_in_id"] == current["branch_id"], "left_anti").select(
        F.col("_in_id").alias("branch_id"),
        F.col("_in_name").alias("branch_name"),
        F.col("_in_date").alias("name_date_id"),
        F.lit(True).alias("name_streamed"),
    )
    if fresh.isEmpty():
        return kept
    greatest_key = F.coalesce(current.agg(F.max("dim_branch_key")).scalar(), F.lit(0))
    added = assign_dense_keys(fresh, "branch_id", "dim_branch_key", greatest_key)
    return kept.unionByName(added.select(*kept.columns))


def upsert_dim_branch(
    stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the branch dimension from streamed rows, one Type 1 upsert per batch."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with _held(latest_branch_rows(batch)) as held:
            store.write(STREAM_DIM_BRANCH, upsert_branch_batch(store.read(STREAM_DIM_BRANCH), held))

    lines = unique_lines(stream).select("branch_id", "branch_name", "date_id")
    return _run(stream.sparkSession, lines.writeStream.foreachBatch(upsert), checkpoint, available_now)
