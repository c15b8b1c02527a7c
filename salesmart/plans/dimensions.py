"""Type 1 dimensions with stable surrogate keys.

One :class:`~salesmart.model.DimensionSpec` drives all four dimensions.  A
member is a distinct non-NULL business key, compared exactly (spaces and case
count).  Its attribute is the value of its latest row (greatest period id,
then greatest value, NULL lowest), or derived from the key for the model
dimension.  New members get keys ``m + 1, m + 2, ...`` in code-point order of
the business key, where m is the greatest existing key; existing keys never
change and no member is ever deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import model_category
from salesmart.model import DimensionSpec
from salesmart.operators.prefix import positions
from salesmart.session import materialize
from salesmart.sources.store import TableStore


def classify_members(members: DataFrame, current: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Incoming members with their existing key (NULL when new) and status 'existing' or 'new'."""
    bk, key = spec.business_key, spec.surrogate_key
    return members.join(current.select(bk, key), bk, "left").withColumn(
        "status", F.when(F.col(key).isNotNull(), F.lit("existing")).otherwise(F.lit("new"))
    )


def publish_dimension(store: TableStore, spec: DimensionSpec, dimension: DataFrame) -> DataFrame:
    """Commit a new version of the dimension table and return it as stored."""
    store.write(spec.name, dimension.select(*spec.columns))
    return store.read(spec.name)


def stacked_members(rows: DataFrame, specs: dict[str, DimensionSpec]) -> DataFrame:
    """Members of several dimensions from one pass over ``rows``: (_dim, _key, _attr).

    Each row is exploded into one entry per dimension.  Only dimensions whose
    attribute comes from the latest row carry the period and the attribute;
    the others collapse to one entry per key.  A hash-based distinct drops
    repeated entries on the map side, and the survivor of each member
    (greatest period, then greatest attribute, NULL lowest) is then taken
    over what is left.  Derived attributes are computed from the key.

    Most entries of a large dimension differ, so the rows are dealt out first:
    a task then holds the entries of its partition, not those of a whole input file.
    """
    carried = [spec for spec in specs.values() if spec.attribute is not None and not spec.derived]
    needed = {spec.business_key: None for spec in specs.values()}
    needed |= {name: None for spec in carried for name in ("date_id", spec.attribute)}
    rows = rows.select(*needed).repartition(*needed)

    def entry(spec: DimensionSpec) -> F.Column:
        carries = spec in carried
        return F.struct(
            F.lit(spec.name).alias("_dim"),
            F.col(spec.business_key).cast("string").alias("_key"),
            (F.col("date_id") if carries else F.lit(None).cast("string")).alias("_order"),
            (F.col(spec.attribute).cast("string") if carries else F.lit(None).cast("string")).alias(
                "_attr"
            ),
        )

    members = (
        rows.select(F.explode(F.array(*[entry(spec) for spec in specs.values()])).alias("_e"))
        .select("_e.*")
        .where(F.col("_key").isNotNull())
        .distinct()
        .groupBy("_dim", "_key")
        .agg(F.max(F.struct("_order", "_attr")).alias("_latest"))
        .select("_dim", "_key", F.col("_latest._attr").alias("_attr"))
    )
    derived = [spec.name for spec in specs.values() if spec.derived]
    if derived:
        members = members.withColumn(
            "_attr", F.when(F.col("_dim").isin(derived), model_category("_key")).otherwise(F.col("_attr"))
        )
    return members


def key_members(
    members: DataFrame,
    currents: dict[str, DataFrame | None],
    specs: dict[str, DimensionSpec],
) -> dict[str, DataFrame]:
    """The new version of each dimension after a Type 1 upsert of ``members``.

    ``members`` holds (_dim, _key, _attr) rows, as :func:`stacked_members`
    returns them.  Known members take the incoming attribute, even when NULL
    or unchanged, and keep their key; other stored rows stay as they are; new
    members of every dimension are numbered by one distributed prefix count,
    above their own dimension's greatest key (0 when it has none).
    """
    kept: dict[str, DataFrame | None] = {}
    starts = {}
    fresh = []
    for spec in specs.values():
        bk, key, attr = spec.business_key, spec.surrogate_key, spec.attribute
        mine = members.where(F.col("_dim") == spec.name)
        current = currents.get(spec.name)
        if current is None:
            kept[spec.name] = None
            starts[spec.name] = F.lit(0).cast("long")
            fresh.append(mine)
            continue
        current = current.select(*spec.columns)
        starts[spec.name] = F.coalesce(current.agg(F.max(key)).scalar(), F.lit(0)).cast("long")
        if attr is None:
            kept[spec.name] = current
        else:
            incoming = mine.select(
                F.col("_key").alias("_in_key"), F.col("_attr").alias("_in_attr"), F.lit(True).alias("_seen")
            )
            kept[spec.name] = current.join(incoming, current[bk] == incoming["_in_key"], "left").select(
                F.col(bk),
                F.when(F.col("_seen"), F.col("_in_attr")).otherwise(F.col(attr)).alias(attr),
                F.col(key),
            )
        fresh.append(mine.join(current.select(F.col(bk).alias("_key")), "_key", "left_anti"))
    numbered = positions(
        reduce(DataFrame.unionByName, fresh), [F.col("_key")], "_position", partition_by=["_dim"]
    )
    tables = {}
    for spec in specs.values():
        bk, key, attr = spec.business_key, spec.surrogate_key, spec.attribute
        added = numbered.where(F.col("_dim") == spec.name).select(
            F.col("_key").alias(bk),
            *([F.col("_attr").alias(attr)] if attr else []),
            (starts[spec.name] + F.col("_position") + 1).cast("long").alias(key),
        )
        tables[spec.name] = added if kept[spec.name] is None else kept[spec.name].unionByName(added)
    return tables


def dimension_members(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per distinct non-NULL business key with its surviving attribute."""
    members = stacked_members(rows, {spec.name: spec})
    attrs = [F.col("_attr").alias(spec.attribute)] if spec.attribute else []
    return members.select(F.col("_key").alias(spec.business_key), *attrs)


def build_dimension(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """First load: every member of ``rows`` keyed 1, 2, 3, ... in business-key order."""
    specs = {spec.name: spec}
    members = materialize(stacked_members(rows, specs))
    return key_members(members, {spec.name: None}, specs)[spec.name].select(*spec.columns)


def upsert_dimension(current: DataFrame, rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Type 1 upsert of the members of ``rows`` into ``current``; returns the whole new dimension."""
    specs = {spec.name: spec}
    members = materialize(stacked_members(rows, specs))
    return key_members(members, {spec.name: current}, specs)[spec.name].select(*spec.columns)


def load_dimensions(
    store: TableStore, rows: DataFrame, specs: dict[str, DimensionSpec]
) -> dict[str, DataFrame]:
    """Create or upsert several dimensions from ``rows`` and return them as stored.

    One pass over the rows finds every dimension's members and one prefix
    count numbers the new ones.  Stored tables are found on storage, also
    after a new session, so an existing dimension is never renumbered.
    """
    members = materialize(stacked_members(rows, specs))
    currents = {name: store.read(name) for name in specs}
    tables = key_members(members, currents, specs)
    return {name: publish_dimension(store, spec, tables[name]) for name, spec in specs.items()}


def add_new_members(store: TableStore, rows: DataFrame, specs: dict[str, DimensionSpec]) -> None:
    """Add the members of ``rows`` that the stored dimensions lack; known members keep all their values."""
    currents = {name: store.read(name) for name in specs}
    stored = reduce(
        DataFrame.unionByName,
        [currents[name].select(F.lit(name).alias("_dim"), F.col(spec.business_key).alias("_key")) for name, spec in specs.items()],
    )
    members = materialize(stacked_members(rows, specs).join(stored, ["_dim", "_key"], "left_anti"))
    missing = {row[0] for row in members.select("_dim").distinct().collect()}
    if missing:
        changed = {name: spec for name, spec in specs.items() if name in missing}
        for name, table in key_members(members, currents, changed).items():
            publish_dimension(store, specs[name], table)


def load_dimension(store: TableStore, rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Create the dimension on first load, otherwise upsert into the stored one."""
    return load_dimensions(store, rows, {spec.name: spec})[spec.name]


def members_sql(spec: DimensionSpec, rows: str) -> str:
    """DuckDB reference text of the members of ``spec`` in the relation ``rows``."""
    bk, attr = spec.business_key, spec.attribute
    if attr is None:
        return f"SELECT DISTINCT {bk} FROM {rows} WHERE {bk} IS NOT NULL"
    if spec.derived:
        return (
            f"SELECT DISTINCT {bk}, split_part({bk}, '-', 1) AS {attr} "
            f"FROM {rows} WHERE {bk} IS NOT NULL"
        )
    return (
        f"SELECT {bk}, {attr} FROM (SELECT {bk}, {attr}, row_number() OVER ("
        f"PARTITION BY {bk} ORDER BY date_id DESC, {attr} DESC NULLS LAST) AS rn "
        f"FROM {rows} WHERE {bk} IS NOT NULL) WHERE rn = 1"
    )


def first_load_sql(spec: DimensionSpec) -> str:
    """DuckDB reference text of the first load of ``spec`` from silver (rows with a period id)."""
    bk, key, attr = spec.business_key, spec.surrogate_key, spec.attribute
    cols = f"{bk}, {attr}" if attr else bk
    silver = "(SELECT * FROM raw_sales WHERE date_id IS NOT NULL)"
    return (
        f"SELECT {cols}, CAST(row_number() OVER (ORDER BY {bk}) AS BIGINT) AS {key} "
        f"FROM ({members_sql(spec, silver)}) m"
    )


def upsert_sql(spec: DimensionSpec) -> str:
    """DuckDB reference text of a Type 1 upsert of the rows above the stored mark."""
    bk, key, attr = spec.business_key, spec.surrogate_key, spec.attribute
    inc = "(SELECT * FROM raw_sales WHERE date_id > (SELECT max(last_load) FROM load_mark))"
    members = members_sql(spec, inc)
    dim = spec.name
    if attr is None:
        kept = f"SELECT {bk}, {key} FROM {dim}"
        new_cols = bk
    else:
        kept = (
            f"SELECT d.{bk}, CASE WHEN m.{bk} IS NOT NULL THEN m.{attr} ELSE d.{attr} END "
            f"AS {attr}, d.{key} FROM {dim} d LEFT JOIN ({members}) m ON d.{bk} = m.{bk}"
        )
        new_cols = f"m.{bk}, m.{attr}"
    return (
        f"{kept} UNION ALL SELECT {new_cols}, CAST((SELECT coalesce(max({key}), 0) FROM {dim}) "
        f"+ row_number() OVER (ORDER BY m.{bk}) AS BIGINT) AS {key} FROM ({members}) m "
        f"WHERE m.{bk} NOT IN (SELECT {bk} FROM {dim})"
    )
