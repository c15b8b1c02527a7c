"""Loads that stop at any write are completed by the next one, and reloads touch only their periods."""

from __future__ import annotations

import pytest

from salesmart.model import LANDING_SCHEMA
from salesmart.plans.arrivals import ArrivalWarehouse
from salesmart.plans.facts import readable_fact
from salesmart.sources.store import TableStore


def sale(branch, period, revenue, units=1, name="North"):
    return (branch, "D1", "M-1", revenue, units, f"DT{period:05d}", 1, 1, 2020, name, "Ann")


FIRST = [sale("B1", 1, 10), sale("B1", 1, 20), sale("B1", 150, 30), sale("B2", 150, 40), sale(None, 150, 50)]
SECOND = [sale("B1", 1, 99), sale("B3", 20, 5), sale("B1", 220, 7), sale("B1", 220, 7)]


def frame(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def contents(warehouse):
    fact = readable_fact(warehouse.fact(), warehouse.dimensions(), "branch_id", "date_id", "revenue", "units_sold")
    return sorted((tuple(r) for r in fact.collect()), key=str)


MERGED = sorted([("B1", "DT00001", 99, 1), ("B1", "DT00150", 30, 1), ("B2", "DT00150", 40, 1), ("B3", "DT00020", 5, 1), ("B1", "DT00220", 7, 1)], key=str)


def stop_at(monkeypatch, number):
    """Let the store fail at its ``number``-th write from now on; returns the count of writes so far."""
    write, done = TableStore.write, [0]

    def limited(self, name, df):
        done[0] += 1
        if done[0] == number:
            raise OSError("stopped for the test")
        return write(self, name, df)

    monkeypatch.setattr(TableStore, "write", limited)
    return done


@pytest.mark.parametrize("number", [2, 6, 9, 11])
def test_stopped_arrival(spark, tmp_path, monkeypatch, number):
    warehouse = ArrivalWarehouse(spark, str(tmp_path), f"stopped_{number}", clean=True, merged=True)
    warehouse.apply("first", frame(spark, FIRST))
    with monkeypatch.context() as patch:
        stop_at(patch, number)
        with pytest.raises(OSError):
            warehouse.apply("second", frame(spark, SECOND))
    warehouse.apply("second", frame(spark, SECOND))
    assert contents(warehouse) == MERGED
    assert not warehouse.apply("first", frame(spark, FIRST)) and contents(warehouse) == MERGED
    assert warehouse.quarantine.read().count() == 1
    assert {r.branch_id: r.dim_branch_key for r in warehouse.dimensions()["branch"].collect()} == {"B1": 1, "B2": 2, "B3": 3}


def test_reload(spark, tmp_path, monkeypatch):
    warehouse = ArrivalWarehouse(spark, str(tmp_path), "reloaded")
    warehouse.apply("all", frame(spark, FIRST + SECOND))
    untouched = {f for _, r, f in warehouse.fact_table._folders() if r == 2}
    corrected = [sale("B1", 150, 31), sale("B9", 150, 1), sale("B1", 20, 1_000)]  # the last lies outside the periods
    with monkeypatch.context() as patch:
        stop_at(patch, 4)
        with pytest.raises(OSError):
            warehouse.reload("DT00101", "DT00190", frame(spark, corrected))
    warehouse.complete()
    kept = [r for r in FIRST + SECOND if r[5] != "DT00150"]
    expected = sorted([(r[0], r[5], r[3], r[4]) for r in kept + corrected[:2]], key=str)
    assert contents(warehouse) == expected
    assert {f for _, r, f in warehouse.fact_table._folders() if r == 2} == untouched
    warehouse.reload("DT00101", "DT00190", frame(spark, corrected))
    assert contents(warehouse) == expected
    warehouse.reload("DT00101", "DT00200", frame(spark, []))
    assert contents(warehouse) == sorted([(r[0], r[5], r[3], r[4]) for r in kept], key=str)
    assert {r.branch_id for r in warehouse.dimensions()["branch"].collect()} == {"B1", "B2", "B3", "B9"}
