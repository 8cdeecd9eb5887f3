"""Current elements: the newest extract of every area merged into one row per id.

Per area only the file with the greatest snapshot counts.  Among its rows (and
those of other areas' newest files) each id keeps one row: the greatest
integer version, NULL or non-integer lowest, then the greatest file name.
Rows still tied (an id written twice with different content in one file) are
settled by a hash of the row's scalar attributes, so every query sees the
same attributes of the current row whichever of them it carries; rows equal
in all of those are settled by their tag list, then their member list.  The
lists stay out of the hash so that queries about attributes never read them.
Elements present only in older files are gone.

Plan: ``extract_files`` (one row per file) is reduced to the names of the
newest files, and a semi join on file selects their rows.  The pick is
a single ``groupBy`` of ``max(struct)``, whose partial aggregation collapses
repeats on every task before the one shuffle by key; nodes and ways share
that shuffle, keyed by (kind, id).  Callers name the columns they need so
only those travel through the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.functions import as_long, clean_tags, length_or_zero, num_clean_tags
from mapledger.operators.current_sql import CURRENT_TABLES_SQL, sql_double, sql_long
from mapledger.operators.shaping import typed_node_columns, typed_way_columns
from mapledger.sources.tables import Extracts

NODE_PAYLOAD = ["lat", "lon", "user", "uid", "version", "changeset", "timestamp", "tag"]
# List columns, in the order they settle rows whose scalar attributes are equal.
LIST_COLUMNS = ["tag", "nd", "member"]
WAY_PAYLOAD = ["user", "uid", "version", "changeset", "timestamp", "nd", "tag"]


def latest_files(files: DataFrame) -> DataFrame:
    """The newest file of every area: file, area, snapshot.  Ties on snapshot
    go to the greatest file name."""
    best = files.groupBy("area").agg(F.max(F.struct("snapshot", "file")).alias("newest"))
    return best.select(F.col("newest.file").alias("file"), "area", F.col("newest.snapshot").alias("snapshot"))


def oldest_files(files: DataFrame) -> DataFrame:
    """The oldest file of every area: file, area, snapshot.  Ties go to the
    smallest file name."""
    best = files.groupBy("area").agg(F.min(F.struct("snapshot", "file")).alias("oldest"))
    return best.select(F.col("oldest.file").alias("file"), "area", F.col("oldest.snapshot").alias("snapshot"))


def pick_newest(rows: DataFrame, payload: Sequence[str], keys: Sequence[str] = ("id",)) -> DataFrame:
    """One row per key: greatest integer version, then greatest file, then
    the payload columns.  Output: *keys, file, *payload, as in ``rows``."""
    v = as_long("version")
    tie = [F.col("_row_hash")] if "_row_hash" in rows.columns else []
    lists = [c for c in LIST_COLUMNS if c in payload]
    ranked = F.struct(
        v.isNotNull().alias("_has_version"),
        v.alias("_version"),
        F.col("file"),
        *tie,
        *[F.col(c) for c in lists],
        *[F.col(c) for c in payload if c not in lists],
    )
    best = rows.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, F.col("_best.file").alias("file"), *[F.col(f"_best.{c}").alias(c) for c in payload])


def file_selector(picked: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Keeps the rows whose ``file`` is among ``picked`` (metadata with a
    ``file`` column, such as the newest file of every area).

    The names never reach the driver: rows meet the picked files in a left
    semi join, which Spark broadcasts or shuffles by their size."""
    files = picked.select("file").distinct()
    return lambda rows: rows.join(files, "file", "left_semi").select(*rows.columns)


def newest_selector(files: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Keeps rows of the newest file of every area."""
    return file_selector(latest_files(files))


def oldest_and_newest_selector(files: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Keeps rows of the oldest and the newest file of every area."""
    return file_selector(oldest_files(files).select("file").unionByName(latest_files(files).select("file")))


def with_row_hash(rows: DataFrame) -> DataFrame:
    """Add ``_row_hash``, a hash of the raw row's scalar columns (every column
    but the tag and member lists), taken in name order so that it does not
    depend on how a plan orders the columns."""
    return rows.withColumn("_row_hash", F.xxhash64(*sorted(c for c in rows.columns if c not in LIST_COLUMNS)))


def _rows_of_newest_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    return with_row_hash(newest_selector(files)(rows))


def current_node_rows(ex: Extracts, payload: Sequence[str] = NODE_PAYLOAD) -> DataFrame:
    """Raw (untyped) current node rows: id, file, *payload."""
    payload = list(dict.fromkeys(["version", *payload]))
    return pick_newest(_rows_of_newest_files(ex.nodes, ex.files), payload)


def current_way_rows(ex: Extracts, payload: Sequence[str] = WAY_PAYLOAD) -> DataFrame:
    """Raw (untyped) current way rows: id, file, *payload."""
    payload = list(dict.fromkeys(["version", *payload]))
    return pick_newest(_rows_of_newest_files(ex.ways, ex.files), payload)


def current_nodes(ex: Extracts, with_tags: bool = False) -> DataFrame:
    """Typed current nodes: id, file, lat, lon, user, uid, version, changeset,
    timestamp[, tag]."""
    raw = current_node_rows(ex, NODE_PAYLOAD if with_tags else NODE_PAYLOAD[:-1])
    cols = typed_node_columns()
    cols.insert(1, F.col("file"))
    if with_tags:
        cols.append(F.col("tag"))
    return raw.select(*cols)


def current_ways(ex: Extracts, with_tags: bool = False) -> DataFrame:
    """Typed current ways: id, file, user, uid, version (text), changeset,
    timestamp, nd[, tag].  The nd list is unchanged: order, repeats and NULLs."""
    raw = current_way_rows(ex, WAY_PAYLOAD if with_tags else WAY_PAYLOAD[:-1])
    cols = typed_way_columns()
    cols.insert(1, F.col("file"))
    cols.append(F.col("nd"))
    if with_tags:
        cols.append(F.col("tag"))
    return raw.select(*cols)


def current_elements(ex: Extracts, payload: Sequence[str]) -> DataFrame:
    """Current nodes and ways together, raw: kind, id, file, *payload.  The
    payload columns must exist on both kinds (user, uid, version, changeset,
    timestamp, tag).  Both kinds go through one shuffle keyed by (kind, id)."""
    cols = list(dict.fromkeys(["id", "file", "version", *payload]))
    newest = newest_selector(ex.files)
    nodes = with_row_hash(newest(ex.nodes)).select(F.lit("node").alias("kind"), *cols, "_row_hash")
    ways = with_row_hash(newest(ex.ways)).select(F.lit("way").alias("kind"), *cols, "_row_hash")
    picked = pick_newest(nodes.unionByName(ways), [c for c in cols if c not in ("id", "file")], keys=("kind", "id"))
    return picked.select("kind", "id", "file", *payload)


def all_contributors(ex: Extracts) -> DataFrame:
    """The last editor of every current node and way: uid (typed), user ('' when absent)."""
    return current_elements(ex, ["uid", "user"]).select(
        as_long("uid").alias("uid"), F.coalesce(F.col("user"), F.lit("")).alias("user")
    )


def current_tagged(ex: Extracts, extra: Sequence[str] = ()) -> DataFrame:
    """Current nodes and ways with their cleaned tag arrays: kind, id, file,
    tags (array of key, value, type; NULL when untagged), *extra raw columns."""
    payload = list(dict.fromkeys(["tag", *extra]))
    elems = current_elements(ex, payload)
    return elems.select("kind", "id", "file", clean_tags("tag").alias("tags"), *extra)


def all_tags(ex: Extracts) -> DataFrame:
    """Cleaned tags of current nodes and ways: kind, id, key, value, type."""
    return current_tagged(ex).select("kind", "id", F.inline("tags"))


def with_area(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add the area of each row's file (``extract_files`` is one row per file
    and is broadcast by its measured size)."""
    return df.join(files.select("file", "area"), "file", "inner")


# Reference SQL (DuckDB) over the extract tables registered as views.

CURRENT_NODES_SQL = (
    CURRENT_TABLES_SQL
    + f"""SELECT id, file, {sql_double('lat')} AS lat, {sql_double('lon')} AS lon, coalesce("user", '') AS "user",
  {sql_long('uid')} AS uid, {sql_long('version')} AS version, {sql_long('changeset')} AS changeset,
  coalesce("timestamp", '') AS "timestamp" FROM cur_nodes_raw"""
)

CURRENT_WAYS_SQL = (
    CURRENT_TABLES_SQL
    + f"""SELECT id, file, coalesce("user", '') AS "user", {sql_long('uid')} AS uid, coalesce(version, '') AS version,
  {sql_long('changeset')} AS changeset, coalesce("timestamp", '') AS "timestamp", nd FROM cur_ways_raw"""
)


def load_counts(ex: Extracts) -> DataFrame:
    """table_name, num_rows of the five map tables built from the current
    nodes and ways, counted on the element rows without building them."""
    nodes = current_node_rows(ex, ["tag"]).agg(
        F.count(F.lit(1)).alias("nodes"), F.sum(num_clean_tags("tag")).alias("nodes_tags")
    )
    ways = current_way_rows(ex, ["tag", "nd"]).agg(
        F.count(F.lit(1)).alias("ways"),
        F.sum(num_clean_tags("tag")).alias("ways_tags"),
        F.sum(length_or_zero("nd")).alias("ways_nodes"),
    )
    both = nodes.unionByName(ways, allowMissingColumns=True)
    names = ["nodes", "nodes_tags", "ways", "ways_tags", "ways_nodes"]
    row = both.agg(*[F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    return row.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("table_name"), F.col(n).alias("num_rows")) for n in names]))
    )


LOAD_COUNTS_SQL = (
    CURRENT_TABLES_SQL
    + """SELECT 'nodes' AS table_name, (SELECT count(*) FROM cur_nodes_raw) AS num_rows
UNION ALL SELECT 'nodes_tags', (SELECT count(*) FROM all_tags WHERE kind = 'node')
UNION ALL SELECT 'ways', (SELECT count(*) FROM cur_ways_raw)
UNION ALL SELECT 'ways_tags', (SELECT count(*) FROM all_tags WHERE kind = 'way')
UNION ALL SELECT 'ways_nodes', (SELECT coalesce(sum(len(nd)), 0)::BIGINT FROM cur_ways_raw)"""
)
