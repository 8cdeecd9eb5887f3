"""Structured Streaming jobs over element rows arriving as Parquet files.

Every job keeps its progress in a checkpoint folder on shared storage, so a
stopped job restarted with the same folders continues without losing or
repeating a row:

- ``stream_node_load`` appends typed rows through the file sink, whose
  commit log makes each micro-batch land exactly once.
- ``stream_latest_nodes`` keeps the newest row of every node id in Spark's
  state store (a streaming aggregation in update mode), so a micro-batch
  touches only the ids it carries.
- ``stream_contributions_per_user`` and ``stream_amenity_counts`` keep
  running counts there.

The last three write what each micro-batch changed to a folder of its own;
reading takes the newest row per key in one aggregation.

Runs use ``availableNow`` triggers: process what is there, then stop.  The
same plans run with a processing-time trigger for a continuous feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mapledger.functions import as_long
from mapledger.operators.current_sql import sql_key, sql_long, sql_rejected
from mapledger.operators.shaping import element_tags, shape_nodes
from mapledger.session import unless_missing


def read_element_stream(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a Parquet table given as a folder of part files or as a
    single file; the schema is taken from the table as it is now."""
    schema = spark.read.parquet(table_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(table_path).inputFiles()
    is_single_file = len(files) == 1 and files[0].rstrip("/").endswith(table_path.rstrip("/").split("/")[-1])
    if is_single_file:
        folder, name = table_path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(table_path)


def _run(query_start: Callable[[], object]) -> None:
    query = query_start()
    query.awaitTermination()


def changes_table(rows: DataFrame, root: str) -> DataFrame:
    """Run ``rows``, a keyed aggregation over a stream whose first column is the
    key, until the available input is processed; returns the newest row per key.

    Each micro-batch adds the rows it changed to ``root/table/batch=<id>``.  A
    batch that is repeated after a stop adds the same rows once more, which
    changes no result, since only one row of the latest batch counts per key.
    """
    spark = rows.sparkSession
    key, *values = rows.columns
    schema = StructType([*rows.schema, StructField("batch", LongType())])
    _run(
        lambda: rows.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch: changed.write.mode("append").parquet(f"{root}/table/batch={batch}"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    changes = unless_missing(lambda: spark.read.schema(schema).parquet(f"{root}/table"))
    if changes is None:
        return spark.createDataFrame([], rows.schema)
    newest = changes.groupBy(key).agg(F.max(F.struct("batch", *values)).alias("newest"))
    return newest.select(key, *(f"newest.{value}" for value in values))


def stream_node_load(
    spark: SparkSession, nodes_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append typed node rows from a stream of raw node rows to ``root/table``;
    returns the table once the available input is processed."""
    stream = shape_nodes(read_element_stream(spark, nodes_path, max_files_per_trigger))
    _run(
        lambda: stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .option("path", f"{root}/table")
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.parquet(f"{root}/table")


def newest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: greatest typed version (NULL lowest), then greatest
    file, then the remaining columns."""
    ranked = F.struct(
        F.col("version").isNotNull().alias("_has_version"),
        F.col("version"),
        F.col("file"),
        F.col("uid"),
        F.col("timestamp"),
    )
    best = rows.groupBy("id").agg(F.max(ranked).alias("b"))
    return best.select("id", "b.file", "b.version", "b.uid", "b.timestamp")


def stream_latest_nodes(
    spark: SparkSession, nodes_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain the newest row of every node id from a stream of raw node rows;
    returns the table: id, file, version, uid, timestamp."""
    stream = read_element_stream(spark, nodes_path, max_files_per_trigger).select(
        F.col("id"),
        F.col("file"),
        as_long("version").alias("version"),
        as_long("uid").alias("uid"),
        F.coalesce(F.col("timestamp"), F.lit("")).alias("timestamp"),
    )
    return changes_table(newest_per_id(stream), root)


def stream_contributions_per_user(
    spark: SparkSession, nodes_path: str, ways_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of node and way rows per typed uid (NULL one group):
    uid, num_rows."""
    nodes = read_element_stream(spark, nodes_path, max_files_per_trigger).select(as_long("uid").alias("uid"))
    ways = read_element_stream(spark, ways_path, max_files_per_trigger).select(as_long("uid").alias("uid"))
    counts = nodes.unionByName(ways).groupBy("uid").agg(F.count(F.lit(1)).alias("num_rows"))
    return changes_table(counts, root)


def stream_amenity_counts(
    spark: SparkSession, nodes_path: str, ways_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of cleaned amenity tags per value: value, num_tags."""
    node_tags = element_tags(read_element_stream(spark, nodes_path, max_files_per_trigger), keep_file=False)
    way_tags = element_tags(read_element_stream(spark, ways_path, max_files_per_trigger), keep_file=False)
    amenities = node_tags.unionByName(way_tags).where(F.col("key") == "amenity")
    counts = amenities.groupBy("value").agg(F.count(F.lit(1)).alias("num_tags"))
    return changes_table(counts, root)


# Reference SQL (DuckDB) for the final state, over the extract tables
# registered as views.

STREAM_LATEST_NODES_SQL = f"""
SELECT id, file, {sql_long('version')} AS version, {sql_long('uid')} AS uid, coalesce("timestamp", '') AS "timestamp"
FROM extract_nodes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql_long('version')} DESC NULLS LAST, file DESC) = 1
"""

STREAM_CONTRIBUTIONS_PER_USER_SQL = f"""
SELECT uid, count(*) AS num_rows FROM (
  SELECT {sql_long('uid')} AS uid FROM extract_nodes UNION ALL SELECT {sql_long('uid')} FROM extract_ways
) GROUP BY uid
"""

STREAM_AMENITY_COUNTS_SQL = f"""
WITH entries AS (
  SELECT struct_extract(tg, 'k') AS k, struct_extract(tg, 'v') AS v
  FROM (SELECT unnest(tag) AS tg FROM extract_nodes UNION ALL SELECT unnest(tag) AS tg FROM extract_ways)
)
SELECT coalesce(v, '') AS value, count(*) AS num_tags FROM entries
WHERE NOT {sql_rejected('k')} AND {sql_key('k')} = 'amenity' GROUP BY coalesce(v, '')
"""
