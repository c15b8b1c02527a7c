"""A run that stops at any step is completed by the next one; refused and emptied files."""

from __future__ import annotations

import pytest

from salesmart.model import CSV_HEADER, DIMENSIONS
from salesmart.operators.merge import DuplicateMergeKeyError
from salesmart.plans import dimensions, facts
from salesmart.plans.warehouse import Warehouse, run_pipeline
from salesmart.sources.store import TableStore

SCHEMA = ("branch_id string, dealer_id string, model_id string, revenue long, units_sold int, "
          "date_id string, day int, month int, year int, branch_name string, dealer_name string")
# Sales made up for the test.
FIRST = [("B2", "D1", "M-1", 10, 1, "DT00001", 1, 1, 2021, "two", "one"), ("B3", "D1", "M-1", 10, 1, "DT00002", 1, 1, 2021, "three", "one")]
SECOND = [("B1", "D0", "A-1", 10, 1, "DT00003", 1, 1, 2021, "one", "nil"), ("B2", "D1", "M-1", 10, 1, "DT00004", 1, 1, 2021, "new", "one")]


def tables(warehouse):
    found = {role: sorted(map(tuple, warehouse.dimension(role).collect())) for role in DIMENSIONS}
    return found | {"fact": sorted(map(tuple, warehouse.fact().collect()))}


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("unbroken")), "unbroken")
    warehouse.run(spark.createDataFrame(FIRST, SCHEMA))
    warehouse.run(spark.createDataFrame(FIRST + SECOND, SCHEMA))
    return tables(warehouse)


@pytest.mark.parametrize(
    "step, per_batch",
    [("after_mark", True), ("dim_date", False), (facts.FACT, False)],
)
def test_stopped_runs_are_completed(spark, tmp_path, monkeypatch, unbroken, step, per_batch):
    warehouse = Warehouse(spark, str(tmp_path), f"stop_{tmp_path.name}".replace("-", "_"), per_batch=per_batch)
    write = TableStore.write
    for rows in (FIRST, FIRST + SECOND):
        def stop(store, name, df):
            if step == name or (step == "after_mark" and name.startswith("silver")) or (step == facts.FACT and name.startswith("fact")):
                raise Stopped(name)
            return write(store, name, df)

        monkeypatch.setattr(TableStore, "write", stop)
        with pytest.raises(Stopped):
            warehouse.run(spark.createDataFrame(rows, SCHEMA))
        monkeypatch.setattr(TableStore, "write", write)
        warehouse.run(spark.createDataFrame(rows, SCHEMA))
    assert tables(warehouse) == unbroken


LINE = "B1,D1,M-1,10,1,DT00002,1,1,2021,b,d,p"


def _write(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\r\n".join(lines) + "\r\n")


@pytest.mark.parametrize("per_batch", [False, True])
def test_clean_run_from_files(spark, tmp_path, per_batch):
    _write(tmp_path / "inbox", "a.csv", ",".join(CSV_HEADER), LINE, LINE.replace("B1", " B1"), LINE.replace(",1,DT", ",0,DT"))
    raw = run_pipeline(spark, str(tmp_path / "inbox"), str(tmp_path / "all"), per_batch)
    clean = run_pipeline(spark, str(tmp_path / "inbox"), str(tmp_path / "clean"), per_batch, clean=True)
    assert (raw.fact().count(), raw.dimension("branch").count()) == (3, 2)
    assert (clean.fact().count(), clean.dimension("branch").count(), clean.silver().count()) == (1, 1, 1)


def test_runs_can_merge_the_fact(spark, tmp_path, unbroken):
    warehouse = Warehouse(spark, str(tmp_path), "merged", fact_mode="merge")
    warehouse.run(spark.createDataFrame(FIRST, SCHEMA))
    warehouse.run(spark.createDataFrame(FIRST + SECOND, SCHEMA))
    assert tables(warehouse) == unbroken
    twice = [(*SECOND[0][:5], "DT00009", *SECOND[0][6:])] * 2
    with pytest.raises(DuplicateMergeKeyError):
        warehouse.run(spark.createDataFrame(twice, SCHEMA))
    assert tables(warehouse)["fact"] == unbroken["fact"]
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "merged", per_batch=True, fact_mode="merge")


def test_dimension_members_keep_their_keys(spark):
    rows = spark.createDataFrame(FIRST, SCHEMA)
    once = dimensions.build_dimension(rows, DIMENSIONS["branch"])
    again = dimensions.upsert_dimension(once, rows, DIMENSIONS["branch"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))
