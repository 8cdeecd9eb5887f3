"""Shaping raw element rows into the typed map tables.

Every function here is narrow: projections, higher-order array functions and
generators (``inline``, ``posexplode``).  None shuffles, so a load of any size
runs as one pipelined stage per table, straight from the scan to the writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.operators.current_sql import sql_double, sql_key, sql_long, sql_rejected, sql_type
from mapledger.functions import (
    as_double,
    as_long,
    clean_tags,
    is_rejected,
    rejected_tags,
    tag_key,
    tag_type,
    text_or_empty,
)

NODE_TABLE_COLUMNS = ["id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp"]
WAY_TABLE_COLUMNS = ["id", "user", "uid", "version", "changeset", "timestamp"]


def typed_node_columns() -> list:
    """Typed node attributes: coordinates as doubles, counters as longs,
    user and timestamp as text ('' when absent)."""
    return [
        F.col("id").cast("bigint").alias("id"),
        as_double("lat").alias("lat"),
        as_double("lon").alias("lon"),
        text_or_empty("user").alias("user"),
        as_long("uid").alias("uid"),
        as_long("version").alias("version"),
        as_long("changeset").alias("changeset"),
        text_or_empty("timestamp").alias("timestamp"),
    ]


def typed_way_columns() -> list:
    """Typed way attributes; the way version stays text, as the load schema keeps it."""
    return [
        F.col("id").cast("bigint").alias("id"),
        text_or_empty("user").alias("user"),
        as_long("uid").alias("uid"),
        text_or_empty("version").alias("version"),
        as_long("changeset").alias("changeset"),
        text_or_empty("timestamp").alias("timestamp"),
    ]


def shape_nodes(nodes: DataFrame, keep_file: bool = True) -> DataFrame:
    """One typed row per raw node row: id, [file,] lat, lon, user, uid, version,
    changeset, timestamp.  Repeats are kept; tags are not part of the output."""
    cols = typed_node_columns()
    if keep_file:
        cols.insert(1, F.col("file"))
    return nodes.select(*cols)


def shape_ways(ways: DataFrame, keep_file: bool = True) -> DataFrame:
    """One typed row per raw way row: id, [file,] user, uid, version (text),
    changeset, timestamp."""
    cols = typed_way_columns()
    if keep_file:
        cols.insert(1, F.col("file"))
    return ways.select(*cols)


def element_tags(elements: DataFrame, keep_file: bool = True, kind: str | None = None) -> DataFrame:
    """One cleaned row per kept tag entry of each element row: [kind,] id, [file,]
    key, value, type.  Repeated rows and repeated keys are kept; untagged
    elements give no rows."""
    cols = []
    if kind is not None:
        cols.append(F.lit(kind).alias("kind"))
    cols.append(F.col("id"))
    if keep_file:
        cols.append(F.col("file"))
    return elements.select(*cols, F.inline(clean_tags("tag")))


def node_tags(nodes: DataFrame, keep_file: bool = True) -> DataFrame:
    """Cleaned node tags: id, file, key, value, type."""
    return element_tags(nodes, keep_file)


def way_tags(ways: DataFrame, keep_file: bool = True) -> DataFrame:
    """Cleaned way tags: id, file, key, value, type."""
    return element_tags(ways, keep_file)


def way_nodes(ways: DataFrame, keep_file: bool = True) -> DataFrame:
    """One row per entry of each way's ``nd`` list: id, [file,] node_id, position.

    The position is the 0-based index in the list and restarts for every way
    row; a NULL entry keeps its position with a NULL node_id.  A NULL or empty
    list gives no rows.
    """
    cols = [F.col("id")]
    if keep_file:
        cols.append(F.col("file"))
    exploded = ways.select(*cols, F.posexplode("nd").alias("position", "node_id"))
    return exploded.select(
        *[F.col(c) for c in (["id", "file"] if keep_file else ["id"])],
        F.col("node_id").cast("bigint").alias("node_id"),
        F.col("position").cast("bigint").alias("position"),
    )


def split_tag_keys(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Each distinct kept raw key with its split: raw_key, type, key.

    The distinct runs as a partial aggregation on every task before one
    shuffle of distinct keys, so a key used on a third of all tags costs one
    row per task.
    """
    keys = nodes.select(F.explode("tag.k").alias("raw_key")).unionByName(
        ways.select(F.explode("tag.k").alias("raw_key"))
    )
    kept = keys.where(~is_rejected(F.col("raw_key"))).distinct()
    return kept.select(
        "raw_key", tag_type(F.col("raw_key")).alias("type"), tag_key(F.col("raw_key")).alias("key")
    )


def reject_problem_keys(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Every tag entry that cleaning sets aside: kind, id, file, k, v.

    Entries whose key is NULL or starts with a problem character; repeats are
    kept, so these rows plus the cleaned tag rows equal all tag entries.
    """
    node_rejects = nodes.select(
        F.lit("node").alias("kind"), "id", "file", F.inline(rejected_tags("tag"))
    )
    way_rejects = ways.select(F.lit("way").alias("kind"), "id", "file", F.inline(rejected_tags("tag")))
    return node_rejects.unionByName(way_rejects).select("kind", "id", "file", "k", "v")


# Reference SQL (DuckDB) over the extract tables registered as views.

_NODE_TYPED = f"""id, file, {sql_double('lat')} AS lat, {sql_double('lon')} AS lon, coalesce("user", '') AS "user",
  {sql_long('uid')} AS uid, {sql_long('version')} AS version, {sql_long('changeset')} AS changeset,
  coalesce("timestamp", '') AS "timestamp\""""

_WAY_TYPED = f"""id, file, coalesce("user", '') AS "user", {sql_long('uid')} AS uid, coalesce(version, '') AS version,
  {sql_long('changeset')} AS changeset, coalesce("timestamp", '') AS "timestamp\""""

SHAPE_NODES_SQL = f"SELECT {_NODE_TYPED} FROM extract_nodes"

SHAPE_WAYS_SQL = f"SELECT {_WAY_TYPED} FROM extract_ways"


def _tags_sql(table: str) -> str:
    return f"""
WITH entries AS (
  SELECT id, file, struct_extract(tg, 'k') AS k, struct_extract(tg, 'v') AS v
  FROM (SELECT id, file, unnest(tag) AS tg FROM {table})
)
SELECT id, file, {sql_key('k')} AS key, coalesce(v, '') AS value, {sql_type('k')} AS type
FROM entries WHERE NOT {sql_rejected('k')}"""


NODE_TAGS_SQL = _tags_sql("extract_nodes")

WAY_TAGS_SQL = _tags_sql("extract_ways")

WAY_NODES_SQL = """
SELECT id, file, node_id, (pos - 1)::BIGINT AS position
FROM (SELECT id, file, unnest(nd) AS node_id, unnest(range(1, len(nd) + 1)) AS pos FROM extract_ways WHERE len(nd) > 0)
"""

SPLIT_TAG_KEYS_SQL = f"""
WITH keys AS (
  SELECT DISTINCT struct_extract(tg, 'k') AS raw_key
  FROM (SELECT unnest(tag) AS tg FROM extract_nodes UNION ALL SELECT unnest(tag) AS tg FROM extract_ways)
)
SELECT raw_key, {sql_type('raw_key')} AS type, {sql_key('raw_key')} AS key FROM keys WHERE NOT {sql_rejected('raw_key')}
"""

REJECT_PROBLEM_KEYS_SQL = f"""
WITH entries AS (
  SELECT 'node' AS kind, id, file, struct_extract(tg, 'k') AS k, struct_extract(tg, 'v') AS v
  FROM (SELECT id, file, unnest(tag) AS tg FROM extract_nodes)
  UNION ALL
  SELECT 'way' AS kind, id, file, struct_extract(tg, 'k') AS k, struct_extract(tg, 'v') AS v
  FROM (SELECT id, file, unnest(tag) AS tg FROM extract_ways)
)
SELECT kind, id, file, k, v FROM entries WHERE {sql_rejected('k')}
"""
