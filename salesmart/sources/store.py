"""Versioned Parquet tables: replace a table safely, even while a job reads it.

Parquet has no MERGE and no atomic overwrite, and overwriting a path that the
plan still reads deletes the input before the job fails.  So every write goes
to a new version folder ``<root>/<name>/v000001``, ``v000002``, ... and the
newest version holding Spark's ``_SUCCESS`` marker is the table.  Nothing is
ever deleted: an interrupted write leaves an uncommitted folder that readers
skip, and a retry simply commits the next version.  Tables are also
registered in a catalog schema so they can be queried by name; after a new
session the store finds the newest committed version on storage again, so a
later run never mistakes an existing table for a first load.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d+)$")


def hadoop_path(spark: SparkSession, location: str):
    """(FileSystem, Path) of a location on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = hadoop_path(spark, location)
    return bool(fs.exists(path))


def subfolders(spark: SparkSession, location: str) -> list[str]:
    """Sorted names of the folders directly below ``location`` (none when it is missing)."""
    fs, path = hadoop_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory())


class TableStore:
    """Versioned tables below ``root``, optionally registered in catalog ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        if schema:
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{self.root}/_schemas/{schema}.db'"
            )

    # -- storage listing (Hadoop FileSystem, so any cluster file system works)
    def _exists(self, location: str) -> bool:
        return path_exists(self.spark, location)

    def _subfolders(self, location: str) -> list[str]:
        return subfolders(self.spark, location)

    # -- versions
    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        found = []
        for folder in self._subfolders(self.location(name)):
            m = _VERSION.match(folder)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def committed_versions(self, name: str) -> list[int]:
        """Versions whose write finished (Spark wrote ``_SUCCESS``)."""
        return [
            v
            for v in self._versions(name)
            if self._exists(f"{self.location(name)}/v{v:06d}/_SUCCESS")
        ]

    def current_version(self, name: str) -> int | None:
        """The newest committed version; older ones are not looked at."""
        for v in reversed(self._versions(name)):
            if self._exists(f"{self.location(name)}/v{v:06d}/_SUCCESS"):
                return v
        return None

    def current_location(self, name: str) -> str | None:
        version = self.current_version(name)
        return None if version is None else f"{self.location(name)}/v{version:06d}"

    def exists(self, name: str) -> bool:
        return self.current_location(name) is not None

    def children(self, prefix: str) -> list[str]:
        """Names of tables stored directly below ``prefix`` (e.g. the batches of bronze)."""
        return [f"{prefix}/{c}" for c in self._subfolders(self.location(prefix))]

    # -- read and write
    def read(self, name: str) -> DataFrame | None:
        """The newest committed version, or None when the table was never written."""
        current = self.current_location(name)
        if current is None:
            return None
        if self.schema and "/" not in name and not self._registered(name):
            self._register(name, current)
        return self.spark.read.parquet(current)

    def read_all(self, prefix: str) -> DataFrame | None:
        """The newest committed version of every table below ``prefix``, in one scan."""
        paths = [p for p in (self.current_location(c) for c in self.children(prefix)) if p]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def write(self, name: str, df: DataFrame) -> str:
        """Commit ``df`` as the next version of ``name`` and return its location."""
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 1
        target = f"{self.location(name)}/v{nxt:06d}"
        df.write.mode("errorifexists").parquet(target)
        self._register(name, target)
        return target

    def _registered(self, name: str) -> bool:
        return bool(self.spark.catalog.tableExists(f"{self.schema}.{name}"))

    def _register(self, name: str, location: str) -> None:
        if not self.schema or "/" in name:
            return
        qualified = f"`{self.schema}`.`{name}`"
        if self._registered(name):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")

    def table_name(self, name: str) -> str:
        """Catalog name of a registered table."""
        return f"{self.schema}.{name}" if self.schema else name
