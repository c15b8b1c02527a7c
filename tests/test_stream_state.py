"""State of the streams: few partitions, however many a batch job shuffles to."""

from __future__ import annotations

import pytest

from salesmart.sources.store import TableStore
from salesmart.streaming import jobs as streaming

SALE = "branch_id string, dealer_id string, model_id string, revenue long, units_sold int, date_id string, day int, " \
       "month int, year int, branch_name string, dealer_name string, product_name string, file_name string, line_no int, " \
       "landed_at timestamp"


def _upsert_dim_branch(stream, store, checkpoint):
    streaming.seed_branch_dimension(store, stream.sparkSession.sql("SELECT 'A' AS branch_id, 'a' AS branch_name, 1L AS dim_branch_key"))
    return streaming.upsert_dim_branch(stream, store, checkpoint)


STREAMS = {
    "dedupe_content": lambda stream, root, checkpoint: streaming.dedupe_content(stream, f"{root}/out", checkpoint),
    "revenue_by_sale_day": lambda stream, root, checkpoint: streaming.revenue_by_sale_day(stream, f"{root}/out", checkpoint),
    "sales_by_landing_hour": lambda stream, root, checkpoint: streaming.sales_by_landing_hour(stream, TableStore(stream.sparkSession, f"{root}/out"), checkpoint),
    "units_by_branch_year": lambda stream, root, checkpoint: streaming.units_by_branch_year(stream, TableStore(stream.sparkSession, f"{root}/out"), checkpoint),
    "upsert_dim_branch": lambda stream, root, checkpoint: _upsert_dim_branch(stream, TableStore(stream.sparkSession, f"{root}/out"), checkpoint),
    "validate_and_quarantine": lambda stream, root, checkpoint: streaming.validate_and_quarantine(stream, TableStore(stream.sparkSession, f"{root}/out"), checkpoint),
    "units_by_branch_id_year": lambda stream, root, checkpoint: streaming.units_by_branch_id_year(stream, TableStore(stream.sparkSession, f"{root}/out"), checkpoint),
}


@pytest.mark.parametrize("name", STREAMS)
def test_state_has_a_partition_per_core(spark, tmp_path, name):
    rows = spark.sql("SELECT 'B', 'D', 'M-1', 10L, 1, 'DT00001', 1, 1, 2021, 'b', 'd', 'p', 'a.csv', 2, timestamp '2021-01-02 00:00:00'")
    rows.toDF(*[field.split()[0] for field in SALE.split(", ")]).write.parquet(str(tmp_path / "source"))
    stream = spark.readStream.schema(SALE).parquet(str(tmp_path / "source"))
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    try:
        STREAMS[name](stream, str(tmp_path), str(tmp_path / "checkpoint")).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(partitions) == max(cores, 2)


def test_small_state_is_in_memory_and_all_settings_return(spark, tmp_path):
    names = [f"spark.sql.streaming.{name}" for name in (
        "stateStore.providerClass", "stateStore.rocksdb.trackTotalNumberOfRows", "checkpointFileManagerClass")]
    before = [spark.conf.get(name, None) for name in names]
    with streaming._state_settings(spark, str(tmp_path), in_memory=True):
        store, counted, files = [spark.conf.get(name) for name in names]
    assert store.endswith("HDFSBackedStateStoreProvider") and counted == "false" and "FileSystemBased" in files
    assert [spark.conf.get(name, None) for name in names] == before


def test_a_batch_without_new_branches_numbers_none(spark, monkeypatch):
    current = spark.sql("SELECT 'A' AS branch_id, 'a' AS branch_name, 4L AS dim_branch_key, 'DT00001' AS name_date_id, true AS name_streamed")
    batch = spark.sql("SELECT 'A' AS branch_id, 'b' AS branch_name, 'DT00002' AS date_id")
    monkeypatch.setattr(streaming, "assign_dense_keys", lambda *args: pytest.fail("keys were assigned without new members"))
    assert [tuple(row) for row in streaming.upsert_branch_batch(current, batch).collect()] == [("A", "b", 4, "DT00002", True)]
