"""A warehouse that takes arrivals in any order of periods, and reloads closed periods.

A high-water mark skips rows that land late.  This warehouse remembers which
arrivals it has applied instead, so a row counts however old its period.
Bronze, silver and the fact are kept by ranges of periods; an arrival or a
reload rewrites only the ranges that its rows fall in.

Every load is announced before its first write and derives all later layers
from bronze.  The next load first completes one that stopped halfway.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import rev_per_unit
from salesmart.model import DIMENSIONS, FACT_COLUMNS, LANDING_COLUMNS, SILVER_COLUMNS
from salesmart.operators.merge import merge_replace
from salesmart.plans import dimensions as dims
from salesmart.plans import facts, silver
from salesmart.session import fresh_name, fresh_run_dir
from salesmart.sources.periods import RANGE, PeriodTable, period_range
from salesmart.sources.store import TableStore

_OPEN = "state/open_load"
_APPLIED = "state/applied"


class ArrivalWarehouse:
    """Bronze, silver, quarantine and the star schema below ``root``, loaded arrival by arrival.

    With ``clean``, silver holds each arrival's valid, trimmed rows without
    repeats, and the others go to the quarantine.  With ``merged``, the fact has
    one row per branch, model, dealer and period, and an arrival's sums replace
    what the fact held for the same four.  Otherwise it has one row per silver row.
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str, clean: bool = False, merged: bool = False):
        self.spark = spark
        self.clean = clean
        self.merged = merged
        self.state = TableStore(spark, root.rstrip("/"))
        self.gold = TableStore(spark, f"{self.state.root}/gold", f"{schema_prefix}_gold")
        self.bronze, self.silver, self.quarantine, self.fact_table = (
            PeriodTable(self.state, name) for name in ("bronze", "silver", "quarantine", "fact")
        )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, **modes: bool) -> ArrivalWarehouse:
        """A new, empty warehouse in a fresh folder below the checkpoint folder."""
        return cls(spark, fresh_run_dir(spark, label), fresh_name(label), **modes)

    def dimensions(self) -> dict[str, DataFrame]:
        return {role: self.gold.read(spec.name) for role, spec in DIMENSIONS.items()}

    def fact(self) -> DataFrame:
        return self.fact_table.read().select(*FACT_COLUMNS)

    # -- loads
    def apply(self, arrival: str, rows: DataFrame) -> bool:
        """Load the landed ``rows`` of an arrival once; False if it had been applied before."""
        self.complete()
        if self.state.exists(f"{_APPLIED}/{arrival}"):
            return False
        self._announce(arrival=arrival)
        self.bronze.write(self._in_ranges(rows), part=arrival)
        self.complete()
        return True

    def reload(self, first: str, last: str, rows: DataFrame) -> None:
        """Replace all rows of the periods ``first`` to ``last`` by ``rows`` in every layer.

        Rows of other periods stay, as do the dimensions' members and keys;
        members that only the corrected rows name are added.
        """
        self.complete()
        inside = F.col("date_id").between(first, last)
        ends = self.spark.range(1).select(period_range(F.lit(first)).alias("low"), period_range(F.lit(last)).alias("high")).first()
        ranges = list(range(ends.low, ends.high + 1))
        corrected = self._in_ranges(rows.where(inside))
        stored = self.bronze.read(ranges)
        if stored is not None:
            corrected = corrected.unionByName(stored.where(~inside))
        self._announce(ranges=ranges)
        self.bronze.write(corrected, part=f"{first}-{last}", ranges=ranges)
        self.complete()

    def complete(self) -> None:
        """Bring silver, the dimensions and the fact up to the bronze of a load that is still open."""
        announced = self.state.read(_OPEN)
        load = announced.first() if announced is not None else None
        if load is None or load.done:
            return
        if load.ranges is not None:
            self._refresh(load.ranges)
        elif self.bronze.read(part=load.arrival) is not None:
            self._add(load.arrival)
            self.state.write(f"{_APPLIED}/{load.arrival}", self.spark.range(1).select(F.current_timestamp().alias("applied_at")))
        self._announce(done=True)

    def _announce(self, arrival: str | None = None, ranges: list[int] | None = None, done: bool = False) -> None:
        row = self.spark.createDataFrame([(arrival, ranges, done)], "arrival string, ranges array<int>, done boolean")
        self.state.write(_OPEN, row.coalesce(1))

    # -- layers
    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        return rows.select(*LANDING_COLUMNS).withColumn(RANGE, period_range())

    def _refine(self, bronze: DataFrame, part: str, ranges: Collection[int] | None = None) -> None:
        refined = silver.refine_clean(bronze) if self.clean else silver.refine(bronze)
        self.silver.write(refined.select(*SILVER_COLUMNS).withColumn(RANGE, period_range()), part, ranges)
        if self.clean:
            self.quarantine.write(silver.quarantine(bronze).withColumn(RANGE, period_range()), part, ranges)

    def _fact_rows(self, silver_rows: DataFrame) -> DataFrame:
        """Fact rows of silver rows, with their range; summed per key combination where the fact is merged."""
        if self.merged:
            keys = [spec.business_key for spec in DIMENSIONS.values()]
            silver_rows = (
                silver_rows.groupBy(*keys, RANGE)
                .agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"))
                .withColumn("rev_per_unit", rev_per_unit())
            )
        return facts.resolve_keys(silver_rows, self.dimensions(), keep=(RANGE,))

    def _add(self, arrival: str) -> None:
        """Add an arrival's bronze rows to the other layers; doing so again changes nothing."""
        self._refine(self.bronze.read(part=arrival), arrival)
        rows = self.silver.read(part=arrival)
        if rows is None:
            return
        dims.load_dimensions(self.gold, rows, {spec.name: spec for spec in DIMENSIONS.values()})
        added = self._fact_rows(rows)
        if not self.merged:
            self.fact_table.write(added, arrival)
            return
        touched = [row[0] for row in rows.select(RANGE).distinct().collect()]
        target = self.fact_table.read(touched)
        if target is not None:
            added = merge_replace(target, added, facts.FACT_KEYS)
        self.fact_table.write(added, ranges=touched)

    def _refresh(self, ranges: list[int]) -> None:
        """Derive silver and the fact of whole ranges from bronze again."""
        bronze = self.bronze.read(ranges)
        if bronze is None:  # every sale of these periods was withdrawn
            for table in (self.silver, self.quarantine, self.fact_table):
                kept = table.read()
                if kept is not None:
                    table.write(kept.limit(0), ranges=ranges)
            return
        self._refine(bronze, "reloaded", ranges)
        rows = self.silver.read(ranges)
        dims.add_new_members(self.gold, rows, {spec.name: spec for spec in DIMENSIONS.values()})
        self.fact_table.write(self._fact_rows(rows), ranges=ranges)
