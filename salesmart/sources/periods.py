"""Tables kept by ranges of sales periods, so that a change rewrites only the ranges it touches.

Rows are written to a folder per range.  A small versioned table lists the
folders that make up the table now, and committing its next version switches
all ranges of a write at once.  Earlier folders stay, so a job that reads the
table while it is written finishes on what it started with.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.store import TableStore, path_exists, subfolders

RANGE = "period_range"
_FOLDERS = "parts array<struct<part: string, period_range: int, folder: string>>"


def period_range(date_id: str | Column = "date_id", span: int = 100) -> Column:
    """Number of the range of ``span`` periods that a period id such as DT00801 falls in; -1 for other text."""
    number = F.substring(F.trim(date_id), 3, 20).try_cast("int")
    return F.coalesce(F.floor((number - 1) / span).cast("int"), F.lit(-1))


class PeriodTable:
    """The table ``name`` of a store, kept by period range and, within a range, by part.

    A part is the share of one load.  Rows carry their range in the column
    ``period_range``.
    """

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.name = name

    def _folders(self) -> list[tuple[str, int, str]]:
        listed = self.store.read(f"{self.name}/listing")
        return [tuple(entry) for entry in listed.first().parts] if listed is not None else []

    def ranges(self) -> set[int]:
        return {found for _, found, _ in self._folders()}

    def read(self, ranges: Collection[int] | None = None, part: str | None = None) -> DataFrame | None:
        """All rows, or those of some ranges or of one part; None where there are none."""
        folders = [
            f"{folder}/{RANGE}={found}"
            for owner, found, folder in self._folders()
            if (ranges is None or found in ranges) and part in (None, owner)
        ]
        if not folders:
            return None
        return self.store.spark.read.option("basePath", self.store.location(self.name)).parquet(*folders).drop("written")

    def write(self, rows: DataFrame, part: str = "", ranges: Collection[int] | None = None) -> None:
        """Replace everything in ``ranges``, or without them what the table holds of ``part``, by ``rows``."""
        root = self.store.location(self.name)
        number = len([f for f in subfolders(self.store.spark, root) if f.startswith("written=")]) + 1
        folder = f"{root}/written={number:06d}"
        # one shuffle brings the rows of a range together; adaptive execution splits the large ranges
        rows.hint("rebalance", F.col(RANGE)).write.partitionBy(RANGE).parquet(folder)
        assert path_exists(self.store.spark, f"{folder}/_SUCCESS")
        kept = [
            entry for entry in self._folders() if (entry[0] != part if ranges is None else entry[1] not in ranges)
        ]
        prefix = f"{RANGE}="
        added = [
            (part, int(f.removeprefix(prefix)), folder)
            for f in subfolders(self.store.spark, folder)
            if f.startswith(prefix)
        ]
        self.store.write(f"{self.name}/listing", self.store.spark.createDataFrame([(kept + added,)], _FOLDERS).coalesce(1))
