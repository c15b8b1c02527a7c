"""Versioned tables, the load mark, and a streaming job stopped and resumed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from salesmart.model import LANDING_COLUMNS
from salesmart.plans import incremental
from salesmart.sources.store import TableStore
from salesmart.streaming import jobs as streaming


def test_uncommitted_versions_are_ignored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(3))
    os.makedirs(tmp_path / "store" / "t" / "v000002")
    assert store.read("t").count() == 3
    store.write("t", spark.range(5))
    assert store.committed_versions("t") == [1, 3]
    assert store.read("t").count() == 5


def test_versions_may_have_more_digits(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    spark.range(1).write.parquet(str(tmp_path / "store" / "t" / "v999999"))
    for rows in (2, 3):
        store.write("t", spark.range(rows))
        assert store.read("t").count() == rows


def test_replacing_a_table_that_the_job_reads(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), "replace_test")
    store.write("t", spark.range(4))
    store.write("t", store.read("t").where("id > 1"))
    assert sorted(r.id for r in spark.table("replace_test.t").collect()) == [2, 3]


def _landing_rows(spark, rows):
    schema = ("branch_id string, dealer_id string, model_id string, revenue long, units_sold int, "
              "date_id string, day int, month int, year int, branch_name string, dealer_name string")
    return spark.createDataFrame(rows, schema)


def test_mark_never_moves_back_and_empty_loads_write_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    row = ("B", "D", "M-1", 1, 1, "DT00005", 1, 1, 2021, "b", "d")
    first = incremental.load_increment(store, _landing_rows(spark, [row]))
    assert first.loaded and incremental.read_mark(store) == "DT00005"
    older = row[:5] + ("DT00003",) + row[6:]
    again = incremental.load_increment(store, _landing_rows(spark, [older]))
    assert not again.loaded and incremental.read_mark(store) == "DT00005"
    assert incremental.read_bronze(store).select(*LANDING_COLUMNS).count() == 1


def test_stream_totals_survive_a_restart(spark, tmp_path):
    raw_schema = ("branch_name string, year int, units_sold int, date_id string, "
                  "file_name string, line_no int, landed_at timestamp")
    source = tmp_path / "source"
    batches = [
        [("North", 2021, 3, "DT1", "f1", 2, "2021-01-01 00:00:00"), ("North", 2021, 3, "DT1", "f1", 2, "2021-01-01 00:00:00")],
        [("North", 2021, 4, "DT2", "f2", 2, "2021-02-01 00:00:00"), (None, 2021, None, "DT2", "f2", 3, "2021-02-01 00:00:00")],
    ]
    store = TableStore(spark, str(tmp_path / "results"))
    checkpoint = str(tmp_path / "checkpoint")
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, raw_schema.replace("landed_at timestamp", "landed_at string"))
        df.withColumn("landed_at", F.to_timestamp("landed_at")).coalesce(1).write.parquet(str(source / f"b{i}"))
        stream = spark.readStream.schema(
            spark.read.parquet(str(source / "b0")).schema
        ).parquet(str(source / "*"))
        query = streaming.units_by_branch_year(stream, store, checkpoint)
        query.awaitTermination()
    got = {(r.year, r.branch_name, r.total_units) for r in store.read("units_by_branch_year").collect()}
    assert got == {(2021, None, None), (2021, "North", 7)}


def _landed_stream(spark, folder, batches, schema):
    """Start a stream over batches of made-up landed rows, one file each."""
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema.replace("landed_at timestamp", "landed_at string"))
        df.withColumn("landed_at", F.to_timestamp("landed_at")).coalesce(1).write.parquet(f"{folder}/b{i}")
    landed = spark.read.parquet(f"{folder}/b0").schema
    return spark.readStream.schema(landed).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_rows_that_land_days_late_still_count(spark, tmp_path):
    schema = "branch_name string, year int, units_sold int, date_id string, file_name string, line_no int, landed_at timestamp"
    batches = [[("North", 2021, 3, "DT1", "f1", 2, "2021-02-10 00:00:00")], [("North", 2021, 3, "DT1", "f2", 2, "2021-02-01 00:00:00")]]
    store = TableStore(spark, str(tmp_path / "results"))
    stream = _landed_stream(spark, tmp_path / "source", batches, schema)
    streaming.units_by_branch_year(stream, store, str(tmp_path / "checkpoint")).awaitTermination()
    assert [r.total_units for r in store.read("units_by_branch_year").collect()] == [6]


SALE = "branch_id string, dealer_id string, model_id string, revenue long, units_sold int, date_id string, day int, " \
       "month int, year int, branch_name string, dealer_name string, product_name string, file_name string, line_no int, " \
       "landed_at timestamp"


def _sale(day, month, year, file_name, landed_at, units=1):
    return ("B", "D", "M-1", 10, units, "DT00001", day, month, year, "b", "d", "p", file_name, 2, landed_at)


def test_first_landing_of_a_content_is_kept(spark, tmp_path):
    batches = [
        [_sale(1, 1, 2021, "z", "2021-01-02 00:00:00"), _sale(1, 1, 2021, "b", "2021-01-03 00:00:00"), _sale(1, 1, 2021, "c", "2021-01-02 00:00:00")],
        [_sale(1, 1, 2021, "a", "2021-01-05 00:00:00"), _sale(2, 1, 2021, "a", "2021-01-05 00:00:00")],
    ]
    stream = _landed_stream(spark, tmp_path / "source", batches, SALE)
    streaming.dedupe_content(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    found = streaming.first_contents(spark, str(tmp_path / "out")).collect()
    assert sorted((r.day, r.file_name) for r in found) == [(1, "c"), (2, "a")]


def test_a_far_future_sale_closes_no_day(spark, tmp_path):
    batches = [[_sale(1, 1, 2021, "a", "2021-01-01 09:00:00")], [_sale(1, 1, 2099, "b", "2021-01-02 09:00:00")],
               [_sale(2, 1, 2021, "c", "2021-01-02 09:00:00")], [_sale(1, 3, 2021, "d", "2021-03-01 09:00:00")]]
    stream = _landed_stream(spark, tmp_path / "source", batches, SALE)
    streaming.revenue_by_sale_day(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    days = [str(r.sale_date) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert sorted(days) == ["2021-01-01", "2021-01-02"]


def test_a_sale_dated_ahead_counts_when_its_day_closes(spark, tmp_path):
    batches = [[_sale(1, 1, 2021, "a", "2021-01-01 09:00:00"), _sale(1, 3, 2021, "b", "2021-01-01 09:00:00"), _sale(1, 1, 2099, "c", "2021-01-01 09:00:00")],
               [_sale(1, 3, 2021, "d", "2021-03-01 09:00:00")], [_sale(1, 5, 2021, "e", "2021-05-01 09:00:00")]]
    stream = _landed_stream(spark, tmp_path / "source", batches, SALE)
    out, ahead = str(tmp_path / "out"), str(tmp_path / "ahead")
    streaming.sales_dated_ahead(stream, ahead, str(tmp_path / "checkpoint_ahead")).awaitTermination()
    streaming.revenue_by_sale_day(stream, out, str(tmp_path / "checkpoint")).awaitTermination()
    days = {str(r.sale_date): (r.revenue, r.sales) for r in streaming.read_revenue_by_sale_day(spark, out, ahead).collect()}
    assert days == {"2021-01-01": (10, 1), "2021-03-01": (20, 2)}


def test_valid_and_failing_rows_are_split(spark, tmp_path):
    batches = [[_sale(1, 1, 2021, "a", "2021-01-01 09:00:00"), _sale(1, 1, 2021, "b", "2021-01-01 09:00:00", units=0)]]
    store = TableStore(spark, str(tmp_path / "results"))
    stream = _landed_stream(spark, tmp_path / "source", batches, SALE)
    streaming.validate_and_quarantine(stream, store, str(tmp_path / "checkpoint")).awaitTermination()
    assert [r.file_name for r in store.read_all("valid").collect()] == ["a"]
    assert [r.file_name for r in store.read_all("quarantine").collect()] == ["b"]


def test_late_rows_never_overwrite_newer_branch_names(spark):
    current = spark.createDataFrame(
        [("B1", "Stored", 1, None, False), ("B2", "Two", 5, "DT00010", True)],
        "branch_id string, branch_name string, dim_branch_key long, name_date_id string, name_streamed boolean",
    )
    first = spark.createDataFrame(
        [("B1", "New", "DT00008"), ("B2", "Older", "DT00009"), ("B3", "Third", "DT00001"), ("B0", None, "DT00002")],
        "branch_id string, branch_name string, date_id string",
    )
    after_first = streaming.upsert_branch_batch(current, first)
    got = {r.branch_id: (r.branch_name, r.dim_branch_key, r.name_date_id) for r in after_first.collect()}
    assert got == {
        "B1": ("New", 1, "DT00008"),
        "B2": ("Two", 5, "DT00010"),
        "B0": (None, 6, "DT00002"),
        "B3": ("Third", 7, "DT00001"),
    }
    late = spark.createDataFrame(
        [("B1", "Late", "DT00007"), ("B1", "Alpha", "DT00008"), ("B2", "Zed", "DT00010")],
        "branch_id string, branch_name string, date_id string",
    )
    got = {r.branch_id: r.branch_name for r in streaming.upsert_branch_batch(after_first, late).collect()}
    assert got["B1"] == "New"
    assert got["B2"] == "Zed"


def test_branch_names_without_a_period_compare_by_name(spark):
    current = spark.createDataFrame(
        [("B1", "Stored", 1, None, False)],
        "branch_id string, branch_name string, dim_branch_key long, name_date_id string, name_streamed boolean",
    )
    for name in ("Zed", "Alpha"):
        batch = spark.createDataFrame([("B1", name, None)], "branch_id string, branch_name string, date_id string")
        current = streaming.upsert_branch_batch(current, batch)
    assert [r.branch_name for r in current.collect()] == ["Zed"]


def test_file_stream_loads_each_file_once_across_restarts(spark, tmp_path):
    # made-up sales lines for the test
    header = "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name"
    files = {
        "a.csv": ['B1,D1,M-1,10,1,DT00002,1,1,2021,"North, East",Dee,Prod'],
        "b.csv": ["B2,D2,M-2,20,2,DT00001,2,1,2021,South,,Prod", "B3,D3,M-3,30,3,DT00003,3,1,2021,West,Eve,Prod"],
    }
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    bronze, checkpoint = str(tmp_path / "bronze"), str(tmp_path / "checkpoint")
    for name in ("a.csv", "b.csv"):
        (inbox / name).write_bytes(("\r\n".join([header, *files[name]]) + "\r\n").encode())
        streaming.ingest_new_files(spark, str(inbox), bronze, checkpoint).awaitTermination()
    bad_header = header.replace("Units_Sold", "Units")
    (inbox / "c.csv").write_bytes(("\r\n".join([bad_header, files["a.csv"][0]]) + "\r\n").encode())
    streaming.ingest_new_files(spark, str(inbox), bronze, checkpoint).awaitTermination()
    streaming.ingest_new_files(spark, str(inbox), bronze, checkpoint).awaitTermination()
    assert [r.file_name for r in streaming.refused_files(spark, bronze).collect()] == ["c.csv"]
    rows = sorted(
        (r.file_name, r.branch_id, r.branch_name, r.dealer_name, r.date_id)
        for r in streaming.read_ingested(spark, bronze).collect()
    )
    assert rows == [
        ("a.csv", "B1", "North, East", "Dee", "DT00002"),
        ("b.csv", "B2", "South", None, "DT00001"),
        ("b.csv", "B3", "West", "Eve", "DT00003"),
    ]


def test_totals_take_the_place_of_what_the_table_held(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "results"))
    store.write("units_by_branch_year", spark.sql("SELECT 2020 AS year, 'Gone' AS branch_name, 5L AS total_units"))
    stream = _landed_stream(spark, tmp_path / "source", [[_sale(1, 1, 2021, "a", "2021-01-01 09:00:00")]], SALE)
    streaming.units_by_branch_year(stream, store, str(tmp_path / "checkpoint")).awaitTermination()
    assert [tuple(r) for r in store.read("units_by_branch_year").collect()] == [(2021, "b", 1)]


def test_hours_take_the_place_of_what_the_table_held(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "results"))
    store.write("sales_by_landing_hour", spark.sql("SELECT timestamp '2020-01-01 00:00:00' AS window_start, 1L AS row_count, 5L AS revenue"))
    stream = _landed_stream(spark, tmp_path / "source", [[_sale(1, 1, 2021, "a", "2021-01-01 09:00:00")]], SALE)
    streaming.sales_by_landing_hour(stream, store, str(tmp_path / "checkpoint")).awaitTermination()
    assert [(r.row_count, r.revenue) for r in store.read("sales_by_landing_hour").collect()] == [(1, 10)]
