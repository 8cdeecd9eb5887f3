"""Load every extract side by side and report on each from the loaded tables.

The five map tables are written once, each row with its file, and registered as
temporary views, ``map_nodes`` and so on.  The report is SQL over these names, as
are any further questions about the loaded extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.operators import shaping
from mapledger.plans.warehouse import TABLES
from mapledger.session import stored
from mapledger.sources.tables import NODE_COLUMNS, WAY_COLUMNS, Extracts

VIEW_PREFIX = "map_"
#: Column of a loaded table: the table whose id it refers to.
FOREIGN_KEYS = {"nodes_tags.id": "nodes", "ways_tags.id": "ways", "ways_nodes.id": "ways", "ways_nodes.node_id": "nodes"}
LOW_CONTRIBUTIONS = 3
TOP = 10


def load_side_by_side(ex: Extracts, folder: str) -> DataFrame:
    """Write the five tables of all extracts below ``folder``, register them as
    views and return the refused files: file, num.

    Exact repeats count once.  A file in which different rows of one kind share
    an id is refused whole; ``num`` counts such ids.  Rejected tags are written
    beside the tables.
    """
    nodes = stored(ex.nodes.select(*NODE_COLUMNS).distinct(), "extract_reports")
    ways = stored(ex.ways.select(*WAY_COLUMNS).distinct(), "extract_reports")
    ids = nodes.select("file", F.lit("node").alias("kind"), "id").unionByName(ways.select("file", F.lit("way").alias("kind"), "id"))
    conflicts = ids.groupBy("file", "kind", "id").count().where("count > 1")
    refused = stored(conflicts.groupBy("file").agg(F.count(F.lit(1)).alias("num")), "extract_reports")

    nodes, ways = (rows.join(refused, "file", "left_anti") for rows in (nodes, ways))
    shaping.reject_problem_keys(nodes, ways).write.parquet(f"{folder}/rejected_tags")
    tables = [shaping.shape_nodes(nodes), shaping.node_tags(nodes), shaping.shape_ways(ways), shaping.way_tags(ways), shaping.way_nodes(ways)]
    for name, table in zip(TABLES, tables):
        table.write.parquet(f"{folder}/{name}")
        ex.spark.read.parquet(f"{folder}/{name}").createOrReplaceTempView(VIEW_PREFIX + name)
    return refused


def _orphans(column: str, parent: str) -> str:
    table, name = column.split(".")
    return f"""SELECT file, 'orphans' AS section, '{column}' AS label, sum(num) AS num
        FROM (SELECT file, {name} AS ref, count(*) AS num FROM map_{table} WHERE {name} IS NOT NULL GROUP BY ALL) child
        LEFT ANTI JOIN map_{parent} parent ON child.file = parent.file AND child.ref = parent.id GROUP BY file"""


#: Sections that list every label for every file, zeros included.
COUNTS = {
    **{("rows", t): f"SELECT file, 'rows' AS section, '{t}' AS label, count(*) AS num FROM map_{t} GROUP BY file" for t in TABLES},
    **{("orphans", c): _orphans(c, p) for c, p in FOREIGN_KEYS.items()},
    ("contributors", "all"): "SELECT file, 'contributors' AS section, 'all' AS label, count(*) AS num FROM edits GROUP BY file",
    ("contributors", "low"): f"SELECT file, 'contributors' AS section, 'low' AS label, count(*) AS num FROM edits WHERE num <= {LOW_CONTRIBUTIONS} GROUP BY file",
}

REPORT = f"""
WITH edits AS (
    SELECT file, uid, count(*) AS num FROM (SELECT file, uid FROM map_nodes UNION ALL SELECT file, uid FROM map_ways) GROUP BY file, uid
), tags AS (
    SELECT file, id, key, value FROM map_nodes_tags WHERE key IN ('amenity', 'cuisine')
    UNION ALL SELECT file, id, key, value FROM map_ways_tags WHERE key IN ('amenity', 'cuisine')
), amenities AS (
    SELECT file, value, count(*) AS num FROM tags WHERE key = 'amenity' GROUP BY file, value
), restaurants AS (
    SELECT file, id FROM tags WHERE key = 'amenity' AND value = 'restaurant'
)
{" UNION ALL ".join(COUNTS.values())}
UNION ALL SELECT file, 'top_contributors', coalesce(string(uid), ''), num FROM (
    SELECT *, row_number() OVER (PARTITION BY file ORDER BY num DESC, uid ASC NULLS FIRST) AS place FROM edits) WHERE place <= {TOP}
UNION ALL SELECT file, 'top_amenities', value, num FROM (
    SELECT *, row_number() OVER (PARTITION BY file ORDER BY num DESC, value) AS place FROM amenities) WHERE place <= {TOP}
UNION ALL SELECT file, 'cuisines', value, count(*) FROM tags LEFT SEMI JOIN restaurants USING (file, id)
    WHERE key = 'cuisine' GROUP BY file, value
"""


def extract_reports(ex: Extracts, folder: str) -> DataFrame:
    """file, section, label, num: what the loaded tables say about each extract.

    Sections: ``rows`` of each table, ``orphans`` of each foreign key,
    ``contributors`` (all, and those with few edits), ``top_contributors``,
    ``top_amenities`` and ``cuisines`` of restaurants.  A refused file has one
    row of section ``refused`` with the number of conflicting ids.
    """
    refused = load_side_by_side(ex, folder)
    found = ex.spark.sql(REPORT)
    labels = F.array(*(F.struct(F.lit(s).alias("section"), F.lit(v).alias("label"), F.lit(0).cast("bigint").alias("num")) for s, v in COUNTS))
    zeros = ex.files.select("file").join(refused, "file", "left_anti").select("file", F.inline(labels))
    report = found.unionByName(zeros).groupBy("file", "section", "label").agg(F.sum("num").alias("num"))
    return report.unionByName(refused.select("file", F.lit("refused").alias("section"), F.lit("").alias("label"), "num"))
