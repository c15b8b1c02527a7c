"""Audits of landed rows, the file manifest and the stored dimensions.

These checks read the raw landing rows as stored (no trimming unless stated)
and report skew, repeats, late rows, resent files, renames and the integrity
of the dimensions.  They are plain aggregates and anti/semi joins; the two
that need an order over all landings or all files (late rows, resent files)
use a distributed prefix scan and content fingerprints instead of windows or
pairwise comparisons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import sale_date, trim_spaces
from salesmart.model import DIMENSIONS
from salesmart.operators.prefix import prefix_aggregate
from salesmart.plans.incremental import increment_above_mark, stored_mark
from salesmart.session import materialize
from salesmart.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_sales")


# --- skew and profile --------------------------------------------------------


def branch_row_share(raw: DataFrame) -> DataFrame:
    """Rows per branch id as stored (NULL is its own row) and their share of all rows."""
    # One pass over the rows; the per-branch counts are small and give the total.
    counts = materialize(raw.groupBy("branch_id").agg(F.count(F.lit(1)).alias("row_count")))
    total = counts.agg(F.sum("row_count")).scalar()
    return counts.withColumn("share", F.col("row_count").cast("double") / total.cast("double"))


def branch_row_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_row_share(_raw(spark, tables_dir))


BRANCH_ROW_SHARE_SQL = """
SELECT branch_id, count(*) AS row_count,
       count(*)::DOUBLE / (SELECT count(*) FROM raw_sales) AS share
FROM raw_sales GROUP BY branch_id
"""

PROFILED_COLUMNS = [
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


def sales_column_profile(raw: DataFrame, columns: list[str] = PROFILED_COLUMNS) -> DataFrame:
    """Rows, NULLs, exact distinct values, minimum and maximum of each column.

    Each column is profiled by its own aggregate over a one-column scan, so
    every column is read once; minima and maxima use the column's own order
    and are then written as text.
    """
    parts = [
        raw.select(c).agg(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(c).isNull()).alias("nulls"),
            F.countDistinct(c).alias("distinct_values"),
            F.min(c).cast("string").alias("min_value"),
            F.max(c).cast("string").alias("max_value"),
        )
        for c in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def sales_column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_column_profile(_raw(spark, tables_dir))


SALES_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS VARCHAR) AS min_value, "
    f"CAST(max({c}) AS VARCHAR) AS max_value FROM raw_sales"
    for c in PROFILED_COLUMNS
)


def period_calendar_span(raw: DataFrame) -> DataFrame:
    """Calendar days each period id covers: first and last sale date, distinct days, rows."""
    dated = raw.where(F.col("date_id").isNotNull()).withColumn("_day", sale_date())
    return dated.groupBy("date_id").agg(
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        F.countDistinct("_day").alias("day_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def period_calendar_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_calendar_span(_raw(spark, tables_dir))


PERIOD_CALENDAR_SPAN_SQL = """
WITH d AS (
  SELECT date_id,
    CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1
          AND day <= CASE WHEN month = 2 THEN
                          CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0
                               THEN 29 ELSE 28 END
                        WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END
         THEN make_date(year, month, day) END AS sd
  FROM raw_sales WHERE date_id IS NOT NULL
)
SELECT date_id, min(sd) AS first_day, max(sd) AS last_day, count(DISTINCT sd) AS day_count,
       count(*) AS row_count
FROM d GROUP BY date_id
"""


# --- files -------------------------------------------------------------------


def relanded_rows_by_file(raw: DataFrame) -> DataFrame:
    """Files with a line stored more than once, and the number of surplus rows.

    One pass: rows are counted per file line, then per file.
    """
    return (
        raw.groupBy("file_name", "line_no")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("file_name")
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_lines"))
        .where(F.col("row_count") > F.col("distinct_lines"))
        .withColumn("surplus_rows", F.col("row_count") - F.col("distinct_lines"))
    )


def relanded_rows_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relanded_rows_by_file(_raw(spark, tables_dir))


RELANDED_ROWS_BY_FILE_SQL = """
SELECT file_name, count(*) AS row_count, count(DISTINCT line_no) AS distinct_lines,
       count(*) - count(DISTINCT line_no) AS surplus_rows
FROM raw_sales GROUP BY file_name HAVING count(*) > count(DISTINCT line_no)
"""


def file_row_reconciliation(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Manifest against landed rows: missing, unlisted, mismatched and re-landed files.

    The manifest entry of a file is its latest arrival (ties to the greatest
    file id).  Status is the first of missing, unlisted, mismatch, relanded
    that applies, else ok.
    """
    listed = manifest.groupBy("file_name").agg(
        F.max(F.struct("arrived_at", "file_id", "declared_rows")).alias("_entry")
    ).select("file_name", F.col("_entry.declared_rows").alias("declared_rows"), F.lit(True).alias("_listed"))
    # One pass: rows are first counted per (file, line, landing), and files are
    # then summarised from that.  Nearly all lines are distinct, so they are dealt
    # out by line first, and a task holds those of its partition only.
    landed = (
        raw.select("file_name", "line_no", "landed_at")
        .repartition("file_name", "line_no")
        .groupBy("file_name", "line_no", "landed_at")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("file_name")
        .agg(
            F.sum("_copies").alias("_rows"),
            F.countDistinct("line_no").alias("landed_rows"),
            F.countDistinct("landed_at").alias("landings"),
        )
        .withColumn("_landed", F.lit(True))
    )
    both = listed.join(landed, "file_name", "full_outer")
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("long")
    status = (
        F.when(F.col("_landed").isNull(), F.lit("missing"))
        .when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(
            F.col("declared_rows").isNull() | (F.col("declared_rows") != F.col("landed_rows")),
            F.lit("mismatch"),
        )
        .when(F.col("_rows") > F.col("landed_rows"), F.lit("relanded"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "file_name",
        "declared_rows",
        landed_rows.alias("landed_rows"),
        F.coalesce("landings", F.lit(0)).cast("long").alias("landings"),
        status.alias("status"),
    )


def file_row_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_row_reconciliation(_raw(spark, tables_dir), read_table(spark, tables_dir, "feed_files"))


FILE_ROW_RECONCILIATION_SQL = """
WITH m AS (
  SELECT file_name, arg_max(declared_rows, (arrived_at, file_id)) AS declared_rows
  FROM (SELECT file_name, declared_rows, arrived_at, file_id,
               row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) rn
        FROM feed_files) WHERE rn = 1 GROUP BY file_name
), l AS (
  SELECT file_name, count(*) AS n, count(DISTINCT line_no) AS landed_rows,
         count(DISTINCT landed_at) AS landings
  FROM raw_sales GROUP BY file_name
)
SELECT coalesce(m.file_name, l.file_name) AS file_name, m.declared_rows,
       coalesce(l.landed_rows, 0) AS landed_rows, coalesce(l.landings, 0) AS landings,
       CASE WHEN l.file_name IS NULL THEN 'missing'
            WHEN m.file_name IS NULL THEN 'unlisted'
            WHEN m.declared_rows IS NULL OR m.declared_rows <> l.landed_rows THEN 'mismatch'
            WHEN l.n > l.landed_rows THEN 'relanded'
            ELSE 'ok' END AS status
FROM m FULL OUTER JOIN l ON m.file_name = l.file_name
"""


def late_arriving_rows(raw: DataFrame) -> DataFrame:
    """Rows whose period lies below the greatest period landed strictly before them.

    The greatest period landed before each landing time is a running maximum
    over landings in time order, computed by the distributed prefix scan over
    the small per-landing table; rows then look it up by their landing time.
    """
    dated = raw.where(F.col("date_id").isNotNull())
    rows = dated.select("file_name", "line_no", "landed_at", "date_id").dropDuplicates(
        ["file_name", "line_no", "landed_at"]
    )
    periods = dated.select("landed_at", "date_id").distinct()  # so that few texts are sorted for the maximum
    per_landing = periods.groupBy("landed_at").agg(F.max("date_id").alias("_landing_max"))
    prior = prefix_aggregate(
        per_landing, ["landed_at"], "_landing_max", "prior_max", how="max", inclusive=False
    ).select("landed_at", "prior_max")
    return (
        rows.join(prior, "landed_at")
        .where(F.col("date_id") < F.col("prior_max"))
        .select("file_name", "line_no", "landed_at", "date_id", "prior_max")
    )


def late_arriving_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arriving_rows(_raw(spark, tables_dir))


LATE_ARRIVING_ROWS_SQL = """
WITH rows AS (
  SELECT DISTINCT file_name, line_no, landed_at, date_id FROM raw_sales WHERE date_id IS NOT NULL
), per_landing AS (
  SELECT landed_at, max(date_id) AS m FROM raw_sales WHERE date_id IS NOT NULL GROUP BY landed_at
), prior AS (
  SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS prior_max
  FROM per_landing
)
SELECT r.file_name, r.line_no, r.landed_at, r.date_id, p.prior_max
FROM rows r JOIN prior p USING (landed_at) WHERE r.date_id < p.prior_max
"""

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


def resent_file_duplicates(raw: DataFrame) -> DataFrame:
    """Files whose whole content repeats a file that arrived strictly earlier.

    A file's content is its set of distinct line tuples.  Files are grouped by
    a fingerprint (tuple count and two order-independent sums of 64-bit tuple
    hashes, NULL positions included), the earliest-arriving file of a group
    (ties to the least name) is the original, and each later file's tuples are
    then checked against the original's by an exact null-safe semi join, so a
    hash collision cannot produce a false match.  No pairs of files are formed.
    Only the two hashes of a tuple are shuffled to find repeats, not its values.
    """
    cols = CONTENT_COLUMNS
    flags = [F.col(c).isNull() for c in cols]
    tuples = (
        raw.select("file_name", F.xxhash64(*cols, *flags).alias("_h1"), F.xxhash64(F.lit("second"), *cols, *flags).alias("_h2"))
        .repartition("file_name", "_h1", "_h2")
        .distinct()
    )
    arrival = raw.groupBy("file_name").agg(F.min("landed_at").alias("_arrival"))
    fingerprints = (
        tuples.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_s1"),
            F.sum(F.col("_h2").cast("decimal(38,0)")).alias("_s2"),
        )
        .join(arrival, "file_name")
    )
    originals = fingerprints.groupBy("lines", "_s1", "_s2").agg(
        F.min(F.struct("_arrival", "file_name")).alias("_first")
    )
    candidates = (
        fingerprints.join(originals, ["lines", "_s1", "_s2"])
        .where(F.col("_arrival") > F.col("_first._arrival"))
        .select("file_name", F.col("_first.file_name").alias("copy_of"), "lines")
    )
    # Only the candidate copies and their originals are compared again; the
    # semi join on file names reaches below the distinct, so other files'
    # rows are dropped before that shuffle.
    involved = candidates.select("file_name").union(
        candidates.select(F.col("copy_of").alias("file_name"))
    )
    subset = raw.select("file_name", *cols).join(involved, "file_name", "left_semi").distinct()
    copy_tuples = subset.join(candidates.select("file_name", "copy_of"), "file_name")
    original_tuples = subset.select(F.col("file_name").alias("_orig"), *[F.col(c).alias(f"_o_{c}") for c in cols])
    cond = [copy_tuples["copy_of"] == original_tuples["_orig"]] + [
        copy_tuples[c].eqNullSafe(original_tuples[f"_o_{c}"]) for c in cols
    ]
    matched = (
        copy_tuples.join(original_tuples, cond, "left_semi")
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("_matched"))
    )
    return (
        candidates.join(matched, "file_name")
        .where(F.col("_matched") == F.col("lines"))
        .select("file_name", "copy_of", "lines")
    )


def resent_file_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_file_duplicates(_raw(spark, tables_dir))


RESENT_FILE_DUPLICATES_SQL = """
WITH t AS (
  SELECT DISTINCT file_name, line_no, branch_id, dealer_id, model_id, revenue, units_sold, date_id,
         day, month, year, branch_name, dealer_name, product_name FROM raw_sales
), n AS (SELECT file_name, count(*) AS lines FROM t GROUP BY file_name),
a AS (SELECT file_name, min(landed_at) AS arrival FROM raw_sales GROUP BY file_name),
pairs AS (
  SELECT x.file_name AS f, y.file_name AS g, count(*) AS common
  FROM t x JOIN t y ON x.file_name <> y.file_name
   AND x.line_no IS NOT DISTINCT FROM y.line_no AND x.branch_id IS NOT DISTINCT FROM y.branch_id
   AND x.dealer_id IS NOT DISTINCT FROM y.dealer_id AND x.model_id IS NOT DISTINCT FROM y.model_id
   AND x.revenue IS NOT DISTINCT FROM y.revenue AND x.units_sold IS NOT DISTINCT FROM y.units_sold
   AND x.date_id IS NOT DISTINCT FROM y.date_id AND x.day IS NOT DISTINCT FROM y.day
   AND x.month IS NOT DISTINCT FROM y.month AND x.year IS NOT DISTINCT FROM y.year
   AND x.branch_name IS NOT DISTINCT FROM y.branch_name
   AND x.dealer_name IS NOT DISTINCT FROM y.dealer_name
   AND x.product_name IS NOT DISTINCT FROM y.product_name
  GROUP BY 1, 2
), equal AS (
  SELECT p.f, p.g, nf.lines FROM pairs p JOIN n nf ON nf.file_name = p.f JOIN n ng ON ng.file_name = p.g
  WHERE p.common = nf.lines AND p.common = ng.lines
)
SELECT f AS file_name, arg_min(g, (ag.arrival, g)) AS copy_of, any_value(lines) AS lines
FROM equal JOIN a af ON af.file_name = f JOIN a ag ON ag.file_name = g
WHERE ag.arrival < af.arrival
GROUP BY f
"""


# --- names -------------------------------------------------------------------


def renamed_members(raw: DataFrame, business_key: str, name: str) -> DataFrame:
    """Members whose trimmed name changed over time, ignoring case.

    Reports the number of distinct lower-cased names, the latest trimmed name
    (greatest period id, NULL lowest, ties to the greatest name) and the first
    and last period ids.
    """
    rows = (
        raw.select(
            trim_spaces(business_key).alias(business_key),
            trim_spaces(name).alias("_name"),
            "date_id",
        )
        .where(
            F.col(business_key).isNotNull()
            & F.col("_name").isNotNull()
            & (F.col(business_key) != "")
            & (F.col("_name") != "")
        )
        .distinct()
    )
    # One pass: the distinct entries give survivors and spans per (member,
    # lower-cased name), which roll up per member.
    per_name = rows.groupBy(business_key, F.lower("_name").alias("_lower")).agg(
        F.max(F.struct("date_id", "_name")).alias("_latest"),
        F.min("date_id").alias("_first"),
        F.max("date_id").alias("_last"),
    )
    return (
        per_name.groupBy(business_key)
        .agg(
            F.count(F.lit(1)).alias("name_count"),
            F.max("_latest").alias("_latest"),
            F.min("_first").alias("first_date_id"),
            F.max("_last").alias("last_date_id"),
        )
        .where(F.col("name_count") > 1)
        .select(
            business_key,
            "name_count",
            F.col("_latest._name").alias("latest_name"),
            "first_date_id",
            "last_date_id",
        )
    )


def renamed_branches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renamed_members(_raw(spark, tables_dir), "branch_id", "branch_name")


def renamed_dealers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renamed_members(_raw(spark, tables_dir), "dealer_id", "dealer_name")


def renamed_members_sql(business_key: str, name: str) -> str:
    """DuckDB reference text of :func:`renamed_members`."""
    return f"""
WITH r AS (
  SELECT trim({business_key}, ' ') AS k, trim({name}, ' ') AS n, date_id FROM raw_sales
  WHERE {business_key} IS NOT NULL AND {name} IS NOT NULL
    AND trim({business_key}, ' ') <> '' AND trim({name}, ' ') <> ''
), c AS (SELECT k, count(DISTINCT lower(n)) AS name_count FROM r GROUP BY k HAVING count(DISTINCT lower(n)) > 1),
latest AS (
  SELECT k, n FROM (SELECT k, n, row_number() OVER (
    PARTITION BY k ORDER BY date_id DESC NULLS LAST, n DESC) AS rn FROM r) WHERE rn = 1
)
SELECT c.k AS {business_key}, c.name_count, latest.n AS latest_name,
       (SELECT min(date_id) FROM r WHERE r.k = c.k) AS first_date_id,
       (SELECT max(date_id) FROM r WHERE r.k = c.k) AS last_date_id
FROM c JOIN latest USING (k)
"""


RENAMED_BRANCHES_SQL = renamed_members_sql("branch_id", "branch_name")
RENAMED_DEALERS_SQL = renamed_members_sql("dealer_id", "dealer_name")


# --- dimensions --------------------------------------------------------------


def dimension_key_audit(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Row count, distinct and NULL business and surrogate keys, and the greatest key per dimension."""
    parts = []
    for spec in (DIMENSIONS[r] for r in ("branch", "dealer", "model", "date")):
        df = dimensions[spec.name]
        bk, key = spec.business_key, spec.surrogate_key
        parts.append(
            df.agg(
                F.lit(spec.name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.countDistinct(bk).alias("distinct_business_keys"),
                F.countDistinct(key).alias("distinct_keys"),
                F.count_if(F.col(bk).isNull()).alias("null_business_keys"),
                F.count_if(F.col(key).isNull()).alias("null_keys"),
                F.max(key).cast("long").alias("max_key"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def dimension_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension_key_audit(
        {
            name: read_table(spark, tables_dir, name)
            for name in ("dim_branch", "dim_dealer", "dim_model", "dim_date")
        }
    )


DIMENSION_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT {bk}) AS distinct_business_keys, "
    f"count(DISTINCT {k}) AS distinct_keys, count(*) - count({bk}) AS null_business_keys, "
    f"count(*) - count({k}) AS null_keys, max({k}) AS max_key FROM {t}"
    for t, bk, k in [
        ("dim_branch", "branch_id", "dim_branch_key"),
        ("dim_dealer", "dealer_id", "dim_dealer_key"),
        ("dim_model", "model_id", "dim_model_key"),
        ("dim_date", "date_id", "dim_date_key"),
    ]
)


def orphan_dimension_members(raw: DataFrame, dim_branch: DataFrame, dim_dealer: DataFrame) -> DataFrame:
    """Branch and dealer members whose business key no landed sale carries."""
    def orphans(dim: DataFrame, label: str, bk: str, key: str, name: str) -> DataFrame:
        seen = raw.select(bk).where(F.col(bk).isNotNull()).distinct()
        return dim.join(seen, bk, "left_anti").select(
            F.lit(label).alias("dimension"),
            F.col(bk).alias("business_key"),
            F.col(key).alias("surrogate_key"),
            F.col(name).alias("name"),
        )

    return orphans(dim_branch, "branch", "branch_id", "dim_branch_key", "branch_name").unionByName(
        orphans(dim_dealer, "dealer", "dealer_id", "dim_dealer_key", "dealer_name")
    )


def orphan_dimension_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_dimension_members(
        _raw(spark, tables_dir),
        read_table(spark, tables_dir, "dim_branch"),
        read_table(spark, tables_dir, "dim_dealer"),
    )


ORPHAN_DIMENSION_MEMBERS_SQL = """
SELECT 'branch' AS dimension, branch_id AS business_key, dim_branch_key AS surrogate_key,
       branch_name AS name
FROM dim_branch WHERE branch_id NOT IN (SELECT branch_id FROM raw_sales WHERE branch_id IS NOT NULL)
UNION ALL
SELECT 'dealer', dealer_id, dim_dealer_key, dealer_name
FROM dim_dealer WHERE dealer_id NOT IN (SELECT dealer_id FROM raw_sales WHERE dealer_id IS NOT NULL)
"""


def unknown_members_in_increment(increment: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: unknown business keys of the increment, rows carrying them, NULL-key rows.

    One pass over the increment counts the rows of each key per dimension; the
    distinct keys are then looked up in all dimensions at once.
    """
    roles = ("branch", "dealer", "model", "date")
    entries = increment.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(role).alias("dimension"),
                        F.col(DIMENSIONS[role].business_key).cast("string").alias("_key"),
                    )
                    for role in roles
                ]
            )
        ).alias("_e")
    ).select("_e.*").groupBy("dimension", "_key").agg(F.count(F.lit(1)).alias("_rows"))
    known = reduce(
        DataFrame.unionByName,
        [
            dimensions[DIMENSIONS[role].name]
            .select(F.lit(role).alias("dimension"), F.col(DIMENSIONS[role].business_key).alias("_key"))
            .distinct()
            for role in roles
        ],
    ).withColumn("_known", F.lit(True))
    unknown = F.col("_key").isNotNull() & F.col("_known").isNull()
    counted = (
        entries.join(known, ["dimension", "_key"], "left")
        .groupBy("dimension")
        .agg(
            F.count_if(unknown).alias("unknown_members"),
            F.sum(F.when(unknown, F.col("_rows"))).alias("affected_rows"),
            F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))).alias("null_key_rows"),
        )
    )
    every = increment.sparkSession.createDataFrame([(r,) for r in roles], "dimension string")
    return every.join(counted, "dimension", "left").select(
        "dimension",
        F.coalesce("unknown_members", F.lit(0)).cast("long").alias("unknown_members"),
        F.coalesce("affected_rows", F.lit(0)).cast("long").alias("affected_rows"),
        F.coalesce("null_key_rows", F.lit(0)).cast("long").alias("null_key_rows"),
    )


def unknown_members_in_increment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mark = stored_mark(read_table(spark, tables_dir, "load_mark"))
    increment = increment_above_mark(_raw(spark, tables_dir), mark)
    dims = {
        name: read_table(spark, tables_dir, name)
        for name in ("dim_branch", "dim_dealer", "dim_model", "dim_date")
    }
    return unknown_members_in_increment(increment, dims)


UNKNOWN_MEMBERS_IN_INCREMENT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{role}' AS dimension,
  count(DISTINCT {bk}) FILTER (WHERE {bk} IS NOT NULL AND {bk} NOT IN (SELECT {bk} FROM {t})) AS unknown_members,
  count(*) FILTER (WHERE {bk} IS NOT NULL AND {bk} NOT IN (SELECT {bk} FROM {t})) AS affected_rows,
  count(*) FILTER (WHERE {bk} IS NULL) AS null_key_rows
FROM raw_sales WHERE date_id > (SELECT max(last_load) FROM load_mark)"""
    for role, bk, t in [
        ("branch", "branch_id", "dim_branch"),
        ("dealer", "dealer_id", "dim_dealer"),
        ("model", "model_id", "dim_model"),
        ("date", "date_id", "dim_date"),
    ]
)


# --- name history ------------------------------------------------------------


def branch_name_history(raw: DataFrame) -> DataFrame:
    """Every name a branch id carried, with the first and last period it was used and its rows.

    Ids and names are trimmed of spaces; case is kept, so a change of case is
    a name of its own.  This is the history that a Type 1 dimension
    overwrites.
    """
    rows = raw.select(
        trim_spaces("branch_id").alias("branch_id"),
        trim_spaces("branch_name").alias("branch_name"),
        "date_id",
    ).where(
        F.col("branch_id").isNotNull()
        & (F.col("branch_id") != "")
        & F.col("branch_name").isNotNull()
        & F.col("date_id").isNotNull()
    )
    periods = rows.groupBy("branch_id", "branch_name", "date_id").agg(F.count(F.lit(1)).alias("row_count"))
    return periods.groupBy("branch_id", "branch_name").agg(
        F.min("date_id").alias("first_date_id"),
        F.max("date_id").alias("last_date_id"),
        F.sum("row_count").alias("row_count"),
    )


def branch_name_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_name_history(_raw(spark, tables_dir))


BRANCH_NAME_HISTORY_SQL = """
SELECT trim(branch_id, ' ') AS branch_id, trim(branch_name, ' ') AS branch_name,
       min(date_id) AS first_date_id, max(date_id) AS last_date_id, count(*) AS row_count
FROM raw_sales
WHERE branch_id IS NOT NULL AND trim(branch_id, ' ') <> '' AND branch_name IS NOT NULL
  AND date_id IS NOT NULL
GROUP BY 1, 2
"""
