"""The five map tables on storage, and the jobs that load them.

A warehouse is a folder holding versions of the five tables (nodes,
nodes_tags, ways, ways_tags, ways_nodes).  A load writes a complete new
version, then appends one commit marker naming it; readers take the newest
committed version.  So a load either replaces all five tables or none: a
refused load (conflicting rows for one id) writes nothing, and a load that
dies half way leaves an uncommitted version that nobody reads.

Loads stage the deduplicated rows of the chosen file once and derive every
table from the staged copy with narrow steps, so the deduplicating shuffle
runs once and validation and tables see the same rows.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mapledger.functions import as_double, as_long, is_rejected, tag_key, tag_type
from mapledger.operators import shaping
from mapledger.operators.current_sql import sql_double, sql_long, sql_rejected
from mapledger.session import stored, unless_missing
from mapledger.sources import xml
from mapledger.sources.csv_records import read_csv
from mapledger.sources.tables import NODE_COLUMNS, WAY_COLUMNS, Extracts

TABLES = ["nodes", "nodes_tags", "ways", "ways_tags", "ways_nodes"]

TABLE_SCHEMAS = {
    "nodes": "id bigint, lat double, lon double, user string, uid bigint, version bigint, changeset bigint, timestamp string",
    "nodes_tags": "id bigint, key string, value string, type string",
    "ways": "id bigint, user string, uid bigint, version string, changeset bigint, timestamp string",
    "ways_tags": "id bigint, key string, value string, type string",
    "ways_nodes": "id bigint, node_id bigint, position bigint",
}

REPORT_SCHEMA = "table_name string, num_rows bigint"


def build_tables(nodes: DataFrame, ways: DataFrame, keep_file: bool = False) -> dict[str, DataFrame]:
    """The five typed tables from raw node and way rows (narrow steps only)."""
    return {
        "nodes": shaping.shape_nodes(nodes, keep_file),
        "nodes_tags": shaping.node_tags(nodes, keep_file),
        "ways": shaping.shape_ways(ways, keep_file),
        "ways_tags": shaping.way_tags(ways, keep_file),
        "ways_nodes": shaping.way_nodes(ways, keep_file),
    }


def conflicting_ids(rows: DataFrame) -> DataFrame:
    """id of ids held by two or more different rows (input already distinct)."""
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("id")


def is_refused(rows: DataFrame) -> bool:
    """Whether distinct rows of one kind break the key: two share an id, or one has none."""
    broken = conflicting_ids(rows).unionByName(rows.where("id IS NULL").select("id"))
    return not broken.isEmpty()


@dataclass(frozen=True)
class MapWarehouse:
    """Versioned five-table storage under ``root``."""

    spark: SparkSession
    root: str

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def current_version(self) -> str | None:
        """The newest committed version id, or None for an empty warehouse."""
        log = unless_missing(lambda: self.spark.read.schema("value string").text(self._commits))
        if log is None:
            return None
        newest = log.orderBy(F.col("value").desc()).limit(1).collect()
        return newest[0]["value"].split(" ", 1)[1] if newest else None

    def table(self, name: str) -> DataFrame:
        """The committed table, or an empty one of the right schema."""
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], TABLE_SCHEMAS[name])
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{self.root}/{version}/{name}")

    def report(self) -> DataFrame:
        """table_name, num_rows of the committed tables; 0 for empty ones."""
        parts = [
            self.table(name).agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(name).alias("table_name"), "num_rows")
            for name in TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def publish(self, tables: dict[str, DataFrame], beside: dict[str, DataFrame]) -> tuple[str, dict[str, int]]:
        """Write a complete version of every table and of the tables
        ``beside`` them, then commit it.  Returns
        the version and each table's row count, observed while it was
        written (counted once per partition, whatever tasks are retried), so
        nothing is read back to count it."""
        version = f"v-{uuid.uuid4().hex}"
        counts: dict[str, int] = {}
        for name in TABLES:
            written = Observation(f"{name}-{version}")
            tables[name].observe(written, F.count(F.lit(1)).alias("num_rows")).write.mode("errorifexists").parquet(
                f"{self.root}/{version}/{name}"
            )
            counts[name] = written.get["num_rows"]
        for name, df in beside.items():
            df.write.parquet(f"{self.root}/{version}/{name}")
        marker = f"{time.time_ns():020d} {version}"
        self.spark.createDataFrame([(marker,)], "value string").coalesce(1).write.mode("append").text(self._commits)
        return version, counts

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once under the staging folder and read it back."""
        path = f"{self.root}/_staging/{uuid.uuid4().hex}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def load_rows(nodes: DataFrame, ways: DataFrame, warehouse: MapWarehouse) -> DataFrame:
    """Load raw node and way rows (extract-table layout) into the warehouse,
    replacing what it held.

    Exact repeats count once.  If two different rows of one kind share an id,
    or a row has none, the load is refused: nothing is written and an empty report returns.
    Otherwise returns table_name, num_rows of the new tables.  Rejected tags
    are kept beside the version in ``rejected_tags``.
    """
    nodes = warehouse.stage("nodes", nodes.select(*NODE_COLUMNS).distinct())
    ways = warehouse.stage("ways", ways.select(*WAY_COLUMNS).distinct())
    if is_refused(nodes) or is_refused(ways):
        return warehouse.spark.createDataFrame([], REPORT_SCHEMA)
    rejected = shaping.reject_problem_keys(nodes, ways)
    _, counts = warehouse.publish(build_tables(nodes, ways), {"rejected_tags": rejected})
    return warehouse.spark.createDataFrame([(name, counts[name]) for name in TABLES], REPORT_SCHEMA)


def load_extract(ex: Extracts, file: str, warehouse: MapWarehouse) -> DataFrame:
    """Load one extract file into the warehouse (see :func:`load_rows`)."""
    return load_rows(ex.nodes.where(F.col("file") == file), ex.ways.where(F.col("file") == file), warehouse)


def first_file(ex: Extracts) -> str | None:
    """The first extract file name in name order."""
    row = ex.files.select(F.min("file").alias("f")).first()
    return row["f"] if row else None


def full_refresh(ex: Extracts, file_a: str, file_b: str, warehouse: MapWarehouse) -> DataFrame:
    """Load A, then B; returns the nodes table afterwards (B's nodes, or A's
    if B's load was refused)."""
    load_extract(ex, file_a, warehouse)
    load_extract(ex, file_b, warehouse)
    return warehouse.table("nodes")


def first_area_files(ex: Extracts) -> tuple[str, str]:
    """The two files of the first area in name order, older first."""
    area = ex.files.select(F.min("area").alias("a")).first()["a"]
    rows = ex.files.where(F.col("area") == area).orderBy("snapshot", "file").select("file").collect()
    return rows[0]["file"], rows[-1]["file"]


def warehouse_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, num_rows for a dict of tables, 0 for empty ones."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(name).alias("table_name"), "num_rows")
        for name in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def text_tables(nodes: DataFrame, ways: DataFrame, keep_file: bool = False) -> dict[str, DataFrame]:
    """The five tables with every value as written in the source, '' when
    absent (positions are written as decimal text).  With ``keep_file``
    every table also carries the extract ``file`` its rows come from."""

    def t(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)

    origin = [F.col("file")] if keep_file else []
    tag_cols = [*origin, F.col("id").cast("string").alias("id"), F.inline("tag")]

    def tags(df: DataFrame) -> DataFrame:
        entries = df.select(*tag_cols).where(~is_rejected(F.col("k")))
        cleaned = entries.select(
            *origin,
            "id",
            tag_key(F.col("k")).alias("key"),
            F.coalesce(F.col("v"), F.lit("")).alias("value"),
            tag_type(F.col("k")).alias("type"),
        )
        return cleaned

    node_cols = ["id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp"]
    way_cols = ["id", "user", "uid", "version", "changeset", "timestamp"]
    members = ways.select(*origin, F.col("id"), F.posexplode("nd").alias("position", "node_id"))
    return {
        "nodes": nodes.select(*origin, *[t(c) for c in node_cols]),
        "nodes_tags": tags(nodes),
        "ways": ways.select(*origin, *[t(c) for c in way_cols]),
        "ways_tags": tags(ways),
        "ways_nodes": members.select(*origin, t("id"), t("node_id"), t("position")),
    }


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_tables(tables: dict[str, DataFrame], folder: str, compression: str = "none") -> None:
    """One headed CSV folder per table, overwriting earlier output.  Columns
    go out in name order, so readers must bind them by header."""
    for name, df in tables.items():
        df.select(*sorted(df.columns)).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{folder}/{name}", compression=compression)


def read_csv_table(spark: SparkSession, folder: str, name: str, keep_file: bool = False) -> DataFrame:
    """A CSV table read as text and bound by header name; with ``keep_file``
    the ``file`` column comes first."""
    df = read_csv(spark, f"{folder}/{name}")
    columns = (["file"] if keep_file else []) + [c.split()[0] for c in TABLE_SCHEMAS[name].split(", ")]
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV table {name} lacks columns {missing}")
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def type_csv_nodes(df: DataFrame) -> DataFrame:
    """Typed nodes from their text columns, as a load types them."""
    return df.select(
        as_long("id").alias("id"),
        as_double("lat").alias("lat"),
        as_double("lon").alias("lon"),
        F.col("user"),
        as_long("uid").alias("uid"),
        as_long("version").alias("version"),
        as_long("changeset").alias("changeset"),
        F.col("timestamp"),
    )


def export_csv(ex: Extracts, file: str, folder: str) -> None:
    """Write the five tables of ``file`` (exact repeats once) as headed CSV
    folders under ``folder``, every value as text.  The tables of a file that a
    load would refuse have no rows."""
    nodes = ex.nodes.where(F.col("file") == file).select(*NODE_COLUMNS).distinct()
    ways = ex.ways.where(F.col("file") == file).select(*WAY_COLUMNS).distinct()
    if is_refused(nodes) or is_refused(ways):
        nodes, ways = nodes.limit(0), ways.limit(0)
    write_csv_tables(text_tables(nodes, ways), folder)


def export_all_csv(ex: Extracts, folder: str) -> None:
    """Write the five tables of every extract file (exact repeats once per
    file) as headed, compressed CSV folders under ``folder``, each row with its
    ``file``."""
    nodes = stored(ex.nodes.select(*NODE_COLUMNS).distinct(), "csv_export")
    ways = stored(ex.ways.select(*WAY_COLUMNS).distinct(), "csv_export")
    write_csv_tables(text_tables(nodes, ways, keep_file=True), folder, "gzip")


def read_csv_tables(spark: SparkSession, folder: str, keep_file: bool = False) -> dict[str, DataFrame]:
    """The five CSV tables under ``folder`` as text, bound by header name."""
    return {name: read_csv_table(spark, folder, name, keep_file) for name in TABLES}


def type_text_table(name: str, df: DataFrame) -> DataFrame:
    """A text table typed field by field to the schema of table ``name``:
    integers and decimals only when the text is a plain number, text kept.
    A ``file`` column, if present, stays in front."""
    typed = {"bigint": as_long, "double": as_double}
    cols = [F.col("file")] if "file" in df.columns else []
    for field in TABLE_SCHEMAS[name].split(", "):
        col, kind = field.split(" ")
        cols.append(typed[kind](col).alias(col) if kind in typed else F.col(col))
    return df.select(*cols)


def append_typed(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Append the five text tables, typed by column name, to typed Parquet
    tables under ``folder``; returns the tables as now stored."""
    spark = next(iter(tables.values())).sparkSession
    for name in TABLES:
        type_text_table(name, tables[name]).write.mode("append").parquet(f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in TABLES}


def csv_counts_per_file(ex: Extracts, tables: dict[str, DataFrame]) -> DataFrame:
    """file, table_name, num_rows for every file of ``extract_files`` and
    each of the five tables (carrying ``file``), zeros included."""
    parts = [tables[name].groupBy("file").agg(F.count(F.lit(1)).alias("num_rows")).select(
        "file", F.lit(name).alias("table_name"), "num_rows") for name in TABLES]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    grid = ex.files.select("file", F.explode(F.array(*[F.lit(n) for n in TABLES])).alias("table_name"))
    out = grid.join(counts, ["file", "table_name"], "left")
    return out.select("file", "table_name", F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"))


def csv_round_trip(ex: Extracts, file: str, folder: str) -> DataFrame:
    """Export the five tables of ``file`` as CSV under ``folder`` and read
    them back; returns the typed nodes read back."""
    export_csv(ex, file, folder)
    return type_csv_nodes(read_csv_table(ex.spark, folder, "nodes"))


def load_xml_extract(spark: SparkSession, path: str, file: str | None, warehouse: MapWarehouse) -> DataFrame:
    """Load the nodes and ways of one XML extract document into the warehouse:
    the document at ``path``, or ``file`` among those in the folder ``path``.
    Relations are not part of the five tables.  Returns the load report (see
    :func:`load_rows`)."""
    nodes, ways = (xml.read_elements(spark, path, kind, file) for kind in ("node", "way"))
    return load_rows(nodes, ways, warehouse)


# Reference SQL (DuckDB) over the extract tables registered as views.  The
# jobs' default file is the first by name; the full refresh loads the first
# area's files, older first.

_FILE_ROWS_SQL = f"""
WITH target AS (SELECT min(file) AS file FROM extract_files),
n AS (SELECT DISTINCT * FROM extract_nodes WHERE file = (SELECT file FROM target)),
w AS (SELECT DISTINCT * FROM extract_ways WHERE file = (SELECT file FROM target)),
refused AS (
  SELECT EXISTS (SELECT id FROM n GROUP BY id HAVING count(*) > 1)
      OR EXISTS (SELECT id FROM w GROUP BY id HAVING count(*) > 1) AS r
)"""

LOAD_EXTRACT_SQL = (
    _FILE_ROWS_SQL
    + f"""
, kept AS (
  SELECT kind, count(*) AS n FROM (
    SELECT 'node' AS kind, struct_extract(tg, 'k') AS k FROM (SELECT unnest(tag) AS tg FROM n)
    UNION ALL SELECT 'way', struct_extract(tg, 'k') FROM (SELECT unnest(tag) AS tg FROM w)
  ) WHERE NOT {sql_rejected('k')} GROUP BY kind
), report AS (
  SELECT 'nodes' AS table_name, (SELECT count(*) FROM n) AS num_rows
  UNION ALL SELECT 'nodes_tags', coalesce((SELECT n FROM kept WHERE kind = 'node'), 0)
  UNION ALL SELECT 'ways', (SELECT count(*) FROM w)
  UNION ALL SELECT 'ways_tags', coalesce((SELECT n FROM kept WHERE kind = 'way'), 0)
  UNION ALL SELECT 'ways_nodes', (SELECT coalesce(sum(len(nd)), 0)::BIGINT FROM w)
)
SELECT table_name, num_rows FROM report WHERE NOT (SELECT r FROM refused)"""
)

_TYPED_NODES = f"""SELECT DISTINCT id, {sql_double('lat')} AS lat, {sql_double('lon')} AS lon, coalesce("user", '') AS "user",
  {sql_long('uid')} AS uid, {sql_long('version')} AS version, {sql_long('changeset')} AS changeset,
  coalesce("timestamp", '') AS "timestamp" """

CSV_ROUND_TRIP_SQL = _FILE_ROWS_SQL + f"\n{_TYPED_NODES} FROM n WHERE NOT (SELECT r FROM refused)"

_ALL_FILE_ROWS_SQL = """
WITH n AS (SELECT DISTINCT * FROM extract_nodes),
w AS (SELECT DISTINCT * FROM extract_ways)"""

CSV_SINK_SQL = (
    _ALL_FILE_ROWS_SQL
    + f"""
, kept AS (
  SELECT file, kind, count(*) AS n FROM (
    SELECT file, 'node' AS kind, struct_extract(tg, 'k') AS k FROM (SELECT file, unnest(tag) AS tg FROM n)
    UNION ALL SELECT file, 'way', struct_extract(tg, 'k') FROM (SELECT file, unnest(tag) AS tg FROM w)
  ) WHERE NOT {sql_rejected('k')} GROUP BY file, kind
), counts AS (
  SELECT file, 'nodes' AS table_name, count(*) AS num_rows FROM n GROUP BY file
  UNION ALL SELECT file, 'nodes_tags', n FROM kept WHERE kind = 'node'
  UNION ALL SELECT file, 'ways', count(*) FROM w GROUP BY file
  UNION ALL SELECT file, 'ways_tags', n FROM kept WHERE kind = 'way'
  UNION ALL SELECT file, 'ways_nodes', sum(len(nd)) FROM w GROUP BY file
), tables AS (
  SELECT * FROM (VALUES ('nodes'), ('nodes_tags'), ('ways'), ('ways_tags'), ('ways_nodes')) t(table_name)
)
SELECT f.file, t.table_name, coalesce(c.num_rows, 0)::BIGINT AS num_rows
FROM extract_files f CROSS JOIN tables t LEFT JOIN counts c ON c.file = f.file AND c.table_name = t.table_name"""
)

CSV_SOURCE_SQL = (
    _ALL_FILE_ROWS_SQL
    + """
SELECT file, CAST(id AS VARCHAR) AS id, coalesce(lat, '') AS lat, coalesce(lon, '') AS lon, coalesce("user", '') AS "user",
       coalesce(uid, '') AS uid, coalesce(version, '') AS version, coalesce(changeset, '') AS changeset,
       coalesce("timestamp", '') AS "timestamp"
FROM n"""
)

TYPED_LOAD_SQL = (
    _ALL_FILE_ROWS_SQL
    + f"""
SELECT file, id, coalesce("user", '') AS "user", {sql_long('uid')} AS uid, coalesce(version, '') AS version,
       {sql_long('changeset')} AS changeset, coalesce("timestamp", '') AS "timestamp"
FROM w"""
)

FULL_REFRESH_SQL = f"""
WITH first_area AS (SELECT min(area) AS area FROM extract_files),
a AS (
  SELECT file FROM extract_files WHERE area = (SELECT area FROM first_area)
  ORDER BY snapshot ASC, file ASC LIMIT 1
), b AS (
  SELECT file FROM extract_files WHERE area = (SELECT area FROM first_area)
  ORDER BY snapshot DESC, file DESC LIMIT 1
), refused AS (
  SELECT file FROM (SELECT DISTINCT * FROM extract_nodes) GROUP BY file, id HAVING count(*) > 1
  UNION SELECT file FROM (SELECT DISTINCT * FROM extract_ways) GROUP BY file, id HAVING count(*) > 1
), loaded AS (
  SELECT CASE WHEN (SELECT file FROM b) NOT IN (SELECT file FROM refused) THEN (SELECT file FROM b)
              WHEN (SELECT file FROM a) NOT IN (SELECT file FROM refused) THEN (SELECT file FROM a) END AS file
)
{_TYPED_NODES} FROM extract_nodes WHERE file = (SELECT file FROM loaded)"""
