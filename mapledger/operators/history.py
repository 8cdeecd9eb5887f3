"""Comparing the older and newer extract of each area.

OLD is an area's file with the earliest snapshot and NEW its latest.  No
comparison joins the two: rows carry their side, and one aggregation per
element or contributor, combined on each task first, sees both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.functions import as_long
from mapledger.operators.current import latest_files, oldest_and_newest_selector, oldest_files
from mapledger.operators.current_sql import sql_long
from mapledger.sources.tables import Extracts

KINDS = ["node", "way"]


def both_versions(ex: Extracts, keys: list[str]) -> DataFrame:
    """*keys, in_old, in_new, old_version, new_version per element found in an
    OLD or NEW file: whether each side holds it, and its greatest integer
    version there (NULL if none).  ``keys`` are among area, kind and id.

    Each element table is scanned once; one aggregation counts both sides."""
    sides = oldest_files(ex.files).select("file", "area", F.lit(True).alias("old")).unionByName(
        latest_files(ex.files).select("file", "area", F.lit(False).alias("old"))
    )
    cols = ["file", "id", as_long("version").alias("v")]
    rows = ex.nodes.select(F.lit("node").alias("kind"), *cols).unionByName(
        ex.ways.select(F.lit("way").alias("kind"), *cols)
    )
    old = F.col("old")
    return rows.join(sides, "file").groupBy(*keys).agg(
        F.max(old).alias("in_old"),
        F.max(~old).alias("in_new"),
        F.max(F.when(old, F.col("v"))).alias("old_version"),
        F.max(F.when(~old, F.col("v"))).alias("new_version"),
    )


def _newer() -> F.Column:
    nv, ov = F.col("new_version"), F.col("old_version")
    return nv.isNotNull() & (ov.isNull() | (nv > ov))


def _older() -> F.Column:
    nv, ov = F.col("new_version"), F.col("old_version")
    return ov.isNotNull() & (nv.isNull() | (nv < ov))


def snapshot_diff(ex: Extracts) -> DataFrame:
    """area, kind, num_created, num_deleted, num_modified, num_unchanged per
    area of ``extract_files`` and kind, zeros included."""
    both = both_versions(ex, ["area", "kind", "id"])
    in_old, in_new = F.col("in_old"), F.col("in_new")
    same = F.col("old_version").eqNullSafe(F.col("new_version"))
    counts = both.groupBy("area", "kind").agg(
        F.count_if(in_new & ~in_old).alias("num_created"),
        F.count_if(in_old & ~in_new).alias("num_deleted"),
        F.count_if(in_old & in_new & ~same).alias("num_modified"),
        F.count_if(in_old & in_new & same).alias("num_unchanged"),
    )
    grid = ex.files.select("area").distinct().select("area", F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind"))
    out = grid.join(counts, ["area", "kind"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "area",
        "kind",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ["num_created", "num_deleted", "num_modified", "num_unchanged"]],
    )


def upsert_actions(ex: Extracts) -> DataFrame:
    """kind, id, action, old_version, new_version for every element of the
    OLD and NEW files: insert, delete, update, stale or same.  Elements are
    keyed by kind and id across all areas."""
    both = both_versions(ex, ["kind", "id"])
    action = (
        F.when(~F.col("in_old"), F.lit("insert"))
        .when(~F.col("in_new"), F.lit("delete"))
        .when(_newer(), F.lit("update"))
        .when(_older(), F.lit("stale"))
        .otherwise(F.lit("same"))
    )
    return both.select("kind", "id", action.alias("action"), "old_version", "new_version")


def contributor_retention(ex: Extracts) -> DataFrame:
    """area, uid, status, num_rows: contributors found in only one of an
    area's OLD and NEW files.  ``left`` names the last editor of OLD rows with
    no row in NEW, ``joined`` one with rows in NEW only; num_rows counts the
    node and way rows naming that uid in the file where it appears.  Typed
    uids identify contributors; NULL (anonymous) is one contributor.

    Rows of the two files meet a two-row-per-area side table (metadata,
    broadcast by measured size); one aggregation per (area, uid) with partial
    aggregation then counts both sides, so only one row per task, area and
    uid crosses the shuffle.  The OLD and NEW files are selected in the
    scans (see :func:`file_selector`), so other snapshots are skipped.
    An area with one file has OLD equal to NEW and reports nobody."""
    sides = oldest_files(ex.files).select("file", "area", F.lit(True).alias("is_old")).unionByName(
        latest_files(ex.files).select("file", "area", F.lit(False).alias("is_old"))
    )
    picked = oldest_and_newest_selector(ex.files)
    cols = ["file", as_long("uid").alias("uid")]
    rows = picked(ex.nodes).select(*cols).unionByName(picked(ex.ways).select(*cols))
    rows = rows.join(sides, "file", "inner")
    per_uid = rows.groupBy("area", "uid").agg(
        F.count_if(F.col("is_old")).alias("old_rows"), F.count_if(~F.col("is_old")).alias("new_rows")
    )
    only_one = per_uid.where((F.col("old_rows") == 0) | (F.col("new_rows") == 0))
    left = F.col("new_rows") == 0
    return only_one.select(
        "area",
        "uid",
        F.when(left, F.lit("left")).otherwise(F.lit("joined")).alias("status"),
        F.when(left, F.col("old_rows")).otherwise(F.col("new_rows")).cast("bigint").alias("num_rows"),
    )


# Reference SQL (DuckDB) over the extract tables registered as views.

_OLD_NEW_SQL = f"""
WITH ranked AS (
  SELECT file, area,
         row_number() OVER (PARTITION BY area ORDER BY snapshot ASC, file ASC) AS first_rank,
         row_number() OVER (PARTITION BY area ORDER BY snapshot DESC, file DESC) AS last_rank
  FROM extract_files
), rows AS (
  SELECT 'node' AS kind, id, file, {sql_long('version')} AS v FROM extract_nodes
  UNION ALL SELECT 'way', id, file, {sql_long('version')} FROM extract_ways
), old AS (
  SELECT r.area, x.kind, x.id, max(x.v) AS version FROM rows x JOIN ranked r ON r.file = x.file AND r.first_rank = 1
  GROUP BY ALL
), new AS (
  SELECT r.area, x.kind, x.id, max(x.v) AS version FROM rows x JOIN ranked r ON r.file = x.file AND r.last_rank = 1
  GROUP BY ALL
)"""

SNAPSHOT_DIFF_SQL = (
    _OLD_NEW_SQL
    + """, both_sides AS (
  SELECT coalesce(o.area, n.area) AS area, coalesce(o.kind, n.kind) AS kind,
         o.id IS NOT NULL AS in_old, n.id IS NOT NULL AS in_new,
         o.version IS NOT DISTINCT FROM n.version AS same
  FROM old o FULL OUTER JOIN new n ON o.area = n.area AND o.kind = n.kind AND o.id = n.id
), grid AS (
  SELECT DISTINCT area, kind FROM extract_files, (VALUES ('node'), ('way')) k(kind)
)
SELECT g.area, g.kind,
  count(*) FILTER (WHERE in_new AND NOT in_old) AS num_created,
  count(*) FILTER (WHERE in_old AND NOT in_new) AS num_deleted,
  count(*) FILTER (WHERE in_old AND in_new AND NOT same) AS num_modified,
  count(*) FILTER (WHERE in_old AND in_new AND same) AS num_unchanged
FROM grid g LEFT JOIN both_sides b ON b.area = g.area AND b.kind = g.kind
GROUP BY g.area, g.kind"""
)

UPSERT_EXTRACT_SQL = (
    _OLD_NEW_SQL
    + """, o AS (SELECT kind, id, max(version) AS version FROM old GROUP BY kind, id),
n AS (SELECT kind, id, max(version) AS version FROM new GROUP BY kind, id)
SELECT coalesce(o.kind, n.kind) AS kind, coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'insert'
       WHEN n.id IS NULL THEN 'delete'
       WHEN n.version IS NOT NULL AND (o.version IS NULL OR n.version > o.version) THEN 'update'
       WHEN o.version IS NOT NULL AND (n.version IS NULL OR n.version < o.version) THEN 'stale'
       ELSE 'same' END AS action,
  o.version AS old_version, n.version AS new_version
FROM o FULL OUTER JOIN n ON o.kind = n.kind AND o.id = n.id"""
)

CONTRIBUTOR_RETENTION_SQL = f"""
WITH ranked AS (
  SELECT file, area,
         row_number() OVER (PARTITION BY area ORDER BY snapshot ASC, file ASC) AS first_rank,
         row_number() OVER (PARTITION BY area ORDER BY snapshot DESC, file DESC) AS last_rank
  FROM extract_files
), sides AS (
  SELECT file, area, true AS is_old FROM ranked WHERE first_rank = 1
  UNION ALL SELECT file, area, false FROM ranked WHERE last_rank = 1
), rows AS (
  SELECT file, {sql_long('uid')} AS uid FROM extract_nodes
  UNION ALL SELECT file, {sql_long('uid')} FROM extract_ways
), per_uid AS (
  SELECT s.area, r.uid, count(*) FILTER (WHERE s.is_old) AS old_rows, count(*) FILTER (WHERE NOT s.is_old) AS new_rows
  FROM rows r JOIN sides s ON s.file = r.file GROUP BY s.area, r.uid
)
SELECT area, uid, CASE WHEN new_rows = 0 THEN 'left' ELSE 'joined' END AS status,
       (CASE WHEN new_rows = 0 THEN old_rows ELSE new_rows END)::BIGINT AS num_rows
FROM per_uid WHERE old_rows = 0 OR new_rows = 0
"""
