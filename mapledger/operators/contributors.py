"""Contributor analysis over current nodes and ways.

A contribution is one current element credited to its last editor's uid.
Anonymous elements (NULL uid, including unusable uid text) form one
contributor: every count here groups with ``groupBy`` (NULL is one group) and
never with ``count_distinct`` (which drops it).

Scale: the uid distribution is skewed (one bulk-import account edits about a
tenth of everything), which hash aggregation absorbs through its partial
aggregate on every task.  Top-n uses ``orderBy().limit()``, planned as a
per-task top-n followed by one merge (``TakeOrderedAndProject``), so no task
ever sorts the whole table.  Single-row summaries are combined by union and
aggregation, never by a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapledger.functions import as_double, as_long, edit_time, edit_year
from mapledger.operators.current import current_elements, current_node_rows, with_area
from mapledger.operators.current_sql import CURRENT_TABLES_SQL, sql_double, sql_long
from mapledger.sources.tables import Extracts


def contributions_per_user(contributors: DataFrame) -> DataFrame:
    """uid, num_contributions: elements per uid, NULL one group."""
    return contributors.groupBy("uid").agg(F.count(F.lit(1)).alias("num_contributions"))


def distinct_contributors(contributors: DataFrame) -> DataFrame:
    """num_contributors: distinct uids, NULL counting as one value."""
    return contributions_per_user(contributors).agg(F.count(F.lit(1)).alias("num_contributors"))


def contributor_names(contributors: DataFrame) -> DataFrame:
    """Distinct (uid, user) pairs, names compared byte for byte."""
    return contributors.select("uid", "user").distinct()


def top_contributor_ids(per_user: DataFrame, n: int = 10) -> DataFrame:
    """The n uids with most contributions, ties by uid ascending with NULL
    first: uid, num_contributions, rank."""
    order = [F.col("num_contributions").desc(), F.col("uid").asc_nulls_first()]
    top = per_user.orderBy(*order).limit(n)
    # The window sees at most n rows: the limit is planned before it.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_contributors(contributors: DataFrame, n: int = 10) -> DataFrame:
    """Every name of each top-n uid: uid, user, num_contributions.

    The limit applies before the names are joined, so a renamed top
    contributor gives two rows.  The top-n side holds at most n rows, so it is
    broadcast; the names are filtered to those uids before the distinct.
    """
    top = top_contributor_ids(contributions_per_user(contributors), n).select("uid", "num_contributions")
    names = contributors.alias("c").join(
        F.broadcast(top.alias("t")), F.col("c.uid").eqNullSafe(F.col("t.uid")), "inner"
    )
    return names.select(F.col("t.uid").alias("uid"), F.col("c.user").alias("user"), "num_contributions").distinct()


def low_contributors(contributors: DataFrame, m: int = 3) -> DataFrame:
    """num_of_low_contributors: groups with at most m contributions."""
    per_user = contributions_per_user(contributors)
    return per_user.agg(F.count_if(F.col("num_contributions") <= m).cast("bigint").alias("num_of_low_contributors"))


def contribution_histogram(contributors: DataFrame) -> DataFrame:
    """num_contributions, num_of_users: groups per exact contribution count."""
    per_user = contributions_per_user(contributors)
    return per_user.groupBy("num_contributions").agg(F.count(F.lit(1)).alias("num_of_users"))


def _share_sums(per_user: DataFrame, ns: Sequence[int]) -> DataFrame:
    """One row: top_<n> (sum of the top n counts) for each n, and total."""
    top = top_contributor_ids(per_user, max(ns))
    parts = [
        F.sum(F.when(F.col("rank") <= n, F.col("num_contributions"))).alias(f"top_{n}") for n in ns
    ]
    top_sums = top.agg(*parts, F.first(F.when(F.col("rank") == 1, F.col("uid")), ignorenulls=True).alias("top_uid"))
    totals = per_user.agg(F.sum("num_contributions").alias("total"))
    combined = top_sums.unionByName(totals, allowMissingColumns=True)
    return combined.agg(
        *[F.max(f"top_{n}").alias(f"top_{n}") for n in ns],
        F.max("top_uid").alias("top_uid"),
        F.max("total").alias("total"),
    )


def top_n_share(contributors: DataFrame, ns: Sequence[int] = (1, 10, 50)) -> DataFrame:
    """top_n, share: fraction of all contributions made by the top n uids;
    NULL when there are no elements."""
    sums = _share_sums(contributions_per_user(contributors), ns)
    stacked = sums.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).cast("bigint").alias("top_n"),
                        F.try_divide(F.coalesce(F.col(f"top_{n}"), F.lit(0)), F.col("total"))
                        .cast("double")
                        .alias("share"),
                    )
                    for n in ns
                ]
            )
        )
    )
    return stacked


def contributor_report(ex: Extracts) -> DataFrame:
    """One summary row: num_nodes, num_ways, num_contributors,
    num_of_low_contributors (m = 3), share_top_1, share_top_10, share_top_50,
    top_uid (NULL when the leader is the anonymous group or nothing exists)."""
    elems = current_elements(ex, ["uid"]).select("kind", as_long("uid").alias("uid"))
    per_user = elems.groupBy("uid").agg(
        F.count(F.lit(1)).alias("num_contributions"),
        F.count_if(F.col("kind") == "node").alias("n_nodes"),
        F.count_if(F.col("kind") == "way").alias("n_ways"),
    )
    summary = per_user.agg(
        F.coalesce(F.sum("n_nodes"), F.lit(0)).cast("bigint").alias("num_nodes"),
        F.coalesce(F.sum("n_ways"), F.lit(0)).cast("bigint").alias("num_ways"),
        F.count(F.lit(1)).alias("num_contributors"),
        F.count_if(F.col("num_contributions") <= 3).cast("bigint").alias("num_of_low_contributors"),
    )
    sums = _share_sums(per_user.select("uid", "num_contributions"), (1, 10, 50))
    combined = summary.unionByName(sums, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["num_nodes", "num_ways", "num_contributors", "num_of_low_contributors"]],
        *[F.max(f"top_{n}").alias(f"top_{n}") for n in (1, 10, 50)],
        F.max("total").alias("total"),
        F.max("top_uid").alias("top_uid"),
    )
    return combined.select(
        "num_nodes",
        "num_ways",
        "num_contributors",
        "num_of_low_contributors",
        *[
            F.try_divide(F.coalesce(F.col(f"top_{n}"), F.lit(0)), F.col("total")).cast("double").alias(f"share_top_{n}")
            for n in (1, 10, 50)
        ],
        F.col("top_uid").cast("bigint").alias("top_uid"),
    )


def user_renames(ex: Extracts) -> DataFrame:
    """uid, num_names, names: uids seen under two or more display names in any
    row of any element table.  Names are deduplicated per (uid, user) first,
    so only distinct names reach the per-uid collect."""
    cols = [as_long("uid").alias("uid"), F.col("user")]
    rows = ex.nodes.select(*cols).unionByName(ex.ways.select(*cols)).unionByName(ex.relations.select(*cols))
    pairs = rows.where(F.col("uid").isNotNull() & F.col("user").isNotNull()).distinct()
    per_uid = pairs.groupBy("uid").agg(
        F.count(F.lit(1)).alias("num_names"), F.sort_array(F.collect_list("user")).alias("names")
    )
    return per_uid.where(F.col("num_names") >= 2)


def contributions_by_year(ex: Extracts) -> DataFrame:
    """kind, year, num_elements, num_contributors per year of last edit.

    Two-level aggregation: (kind, year, uid) first, so the distinct count keeps
    the NULL uid as one value and rides on partial aggregation."""
    elems = current_elements(ex, ["uid", "timestamp"]).select(
        "kind", edit_year("timestamp").alias("year"), as_long("uid").alias("uid")
    )
    per_uid = elems.groupBy("kind", "year", "uid").agg(F.count(F.lit(1)).alias("n"))
    return per_uid.groupBy("kind", "year").agg(
        F.sum("n").cast("bigint").alias("num_elements"), F.count(F.lit(1)).alias("num_contributors")
    )


def contributor_activity_span(ex: Extracts) -> DataFrame:
    """uid, first_edit, last_edit, num_contributions over non-NULL uids."""
    elems = current_elements(ex, ["uid", "timestamp"]).select(
        as_long("uid").alias("uid"), edit_time("timestamp").alias("t")
    )
    return (
        elems.where(F.col("uid").isNotNull())
        .groupBy("uid")
        .agg(
            F.min("t").alias("first_edit"),
            F.max("t").alias("last_edit"),
            F.count(F.lit(1)).alias("num_contributions"),
        )
    )


def changeset_sizes(ex: Extracts) -> DataFrame:
    """changeset, num_nodes, num_ways, num_contributors per edit batch."""
    elems = current_elements(ex, ["uid", "changeset"]).select(
        "kind", as_long("changeset").alias("changeset"), as_long("uid").alias("uid")
    )
    per_uid = (
        elems.where(F.col("changeset").isNotNull())
        .groupBy("changeset", "uid")
        .agg(F.count_if(F.col("kind") == "node").alias("n"), F.count_if(F.col("kind") == "way").alias("w"))
    )
    return per_uid.groupBy("changeset").agg(
        F.sum("n").cast("bigint").alias("num_nodes"),
        F.sum("w").cast("bigint").alias("num_ways"),
        F.count(F.lit(1)).alias("num_contributors"),
    )


def changeset_extent(ex: Extracts) -> DataFrame:
    """changeset, num_nodes, num_areas, min_lat, max_lat, min_lon, max_lon:
    per edit batch, how many current nodes it last touched, in how many
    areas (by the node's current file) and the box around their usable
    coordinates.  A batch spanning many areas or a wide box is usually an
    import or an automated edit.

    Two-level aggregation, (changeset, area) then changeset, both with
    partial aggregation, so one huge batch costs a row per task and area."""
    nodes = with_area(current_node_rows(ex, ["lat", "lon", "changeset"]), ex.files).select(
        "area",
        as_long("changeset").alias("changeset"),
        as_double("lat").alias("lat"),
        as_double("lon").alias("lon"),
    )
    per_area = (
        nodes.where(F.col("changeset").isNotNull())
        .groupBy("changeset", "area")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("lat").alias("min_lat"),
            F.max("lat").alias("max_lat"),
            F.min("lon").alias("min_lon"),
            F.max("lon").alias("max_lon"),
        )
    )
    return per_area.groupBy("changeset").agg(
        F.sum("n").cast("bigint").alias("num_nodes"),
        F.count(F.lit(1)).alias("num_areas"),
        F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"),
        F.max("max_lon").alias("max_lon"),
    )

def top_contributor_per_area(ex: Extracts) -> DataFrame:
    """area, uid, num_contributions, share: each area's leading uid (ties by
    uid ascending, NULL first) and its share of the area's current elements.

    One aggregation per (area, uid), then one per area taking ``max`` of a
    struct ordered (count, NULL-first, smaller uid first); the bitwise
    complement reverses the uid order without overflow."""
    elems = with_area(current_elements(ex, ["uid"]), ex.files).select("area", as_long("uid").alias("uid"))
    per_uid = elems.groupBy("area", "uid").agg(F.count(F.lit(1)).alias("n"))
    ranked = F.struct(
        F.col("n"),
        F.col("uid").isNull().alias("is_anonymous"),
        F.bitwise_not(F.col("uid")).alias("uid_desc"),
        F.col("uid"),
    )
    per_area = per_uid.groupBy("area").agg(F.max(ranked).alias("best"), F.sum("n").alias("total"))
    return per_area.select(
        "area",
        F.col("best.uid").alias("uid"),
        F.col("best.n").alias("num_contributions"),
        (F.col("best.n") / F.col("total")).cast("double").alias("share"),
    )


# Reference SQL (DuckDB) over the extract tables registered as views.

NODE_COUNT_SQL = CURRENT_TABLES_SQL + "SELECT count(*) AS num_nodes FROM cur_nodes_raw"

WAY_COUNT_SQL = CURRENT_TABLES_SQL + "SELECT count(*) AS num_ways FROM cur_ways_raw"

ALL_CONTRIBUTORS_SQL = CURRENT_TABLES_SQL + 'SELECT uid, "user" FROM all_contributors'

DISTINCT_CONTRIBUTORS_SQL = CURRENT_TABLES_SQL + "SELECT count(*) AS num_contributors FROM contributions"

CONTRIBUTOR_NAMES_SQL = CURRENT_TABLES_SQL + 'SELECT DISTINCT uid, "user" FROM all_contributors'

CONTRIBUTIONS_PER_USER_SQL = CURRENT_TABLES_SQL + "SELECT uid, num_contributions FROM contributions"

TOP_CONTRIBUTOR_IDS_SQL = CURRENT_TABLES_SQL + "SELECT uid, num_contributions, rank FROM ranked_contributors WHERE rank <= 10"

TOP_CONTRIBUTORS_SQL = (
    CURRENT_TABLES_SQL
    + """SELECT DISTINCT r.uid, a."user", r.num_contributions
FROM ranked_contributors r JOIN all_contributors a ON a.uid IS NOT DISTINCT FROM r.uid
WHERE r.rank <= 10"""
)

LOW_CONTRIBUTORS_SQL = (
    CURRENT_TABLES_SQL
    + "SELECT count(*) FILTER (WHERE num_contributions <= 3) AS num_of_low_contributors FROM contributions"
)

CONTRIBUTION_HISTOGRAM_SQL = (
    CURRENT_TABLES_SQL
    + "SELECT num_contributions, count(*) AS num_of_users FROM contributions GROUP BY num_contributions"
)

TOP_N_SHARE_SQL = (
    CURRENT_TABLES_SQL
    + """SELECT n.top_n,
       CAST(coalesce((SELECT sum(num_contributions) FROM ranked_contributors WHERE rank <= n.top_n), 0) AS DOUBLE)
         / NULLIF((SELECT count(*) FROM all_contributors), 0) AS share
FROM (SELECT CAST(unnest([1, 10, 50]) AS BIGINT) AS top_n) n"""
)

CONTRIBUTOR_REPORT_SQL = (
    CURRENT_TABLES_SQL
    + """SELECT
  (SELECT count(*) FROM cur_nodes_raw) AS num_nodes,
  (SELECT count(*) FROM cur_ways_raw) AS num_ways,
  (SELECT count(*) FROM contributions) AS num_contributors,
  (SELECT count(*) FILTER (WHERE num_contributions <= 3) FROM contributions) AS num_of_low_contributors,
  CAST(coalesce((SELECT sum(num_contributions) FROM ranked_contributors WHERE rank <= 1), 0) AS DOUBLE)
    / NULLIF((SELECT count(*) FROM all_contributors), 0) AS share_top_1,
  CAST(coalesce((SELECT sum(num_contributions) FROM ranked_contributors WHERE rank <= 10), 0) AS DOUBLE)
    / NULLIF((SELECT count(*) FROM all_contributors), 0) AS share_top_10,
  CAST(coalesce((SELECT sum(num_contributions) FROM ranked_contributors WHERE rank <= 50), 0) AS DOUBLE)
    / NULLIF((SELECT count(*) FROM all_contributors), 0) AS share_top_50,
  (SELECT uid FROM ranked_contributors WHERE rank = 1) AS top_uid"""
)

USER_RENAMES_SQL = f"""
WITH rows AS (
  SELECT {sql_long('uid')} AS uid, "user" FROM extract_nodes
  UNION ALL SELECT {sql_long('uid')}, "user" FROM extract_ways
  UNION ALL SELECT {sql_long('uid')}, "user" FROM extract_relations
), pairs AS (
  SELECT DISTINCT uid, "user" FROM rows WHERE uid IS NOT NULL AND "user" IS NOT NULL
)
SELECT uid, count(*) AS num_names, list_sort(list("user")) AS names FROM pairs GROUP BY uid HAVING count(*) >= 2
"""

_DISTINCT_UID_COUNT = "(count(DISTINCT uid) + max(CASE WHEN uid IS NULL THEN 1 ELSE 0 END))"

CONTRIBUTIONS_BY_YEAR_SQL = (
    CURRENT_TABLES_SQL
    + f""", dated AS (
  SELECT kind, CASE WHEN regexp_matches("timestamp", '^[0-9]{{4}}-') THEN CAST(substr("timestamp", 1, 4) AS INTEGER) END AS year,
         {sql_long('uid')} AS uid
  FROM cur_elements
)
SELECT kind, year, count(*) AS num_elements, {_DISTINCT_UID_COUNT} AS num_contributors FROM dated GROUP BY kind, year"""
)

_EDIT_TIME_SQL = """(CASE
  WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ')
  WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END)"""

CONTRIBUTOR_ACTIVITY_SPAN_SQL = (
    CURRENT_TABLES_SQL
    + f""", timed AS (SELECT {sql_long('uid')} AS uid, {_EDIT_TIME_SQL} AS t FROM cur_elements)
SELECT uid, min(t) AS first_edit, max(t) AS last_edit, count(*) AS num_contributions
FROM timed WHERE uid IS NOT NULL GROUP BY uid"""
)

CHANGESET_SIZES_SQL = (
    CURRENT_TABLES_SQL
    + f""", batches AS (SELECT kind, {sql_long('changeset')} AS changeset, {sql_long('uid')} AS uid FROM cur_elements)
SELECT changeset, count(*) FILTER (WHERE kind = 'node') AS num_nodes, count(*) FILTER (WHERE kind = 'way') AS num_ways,
       {_DISTINCT_UID_COUNT} AS num_contributors
FROM batches WHERE changeset IS NOT NULL GROUP BY changeset"""
)

TOP_CONTRIBUTOR_PER_AREA_SQL = (
    CURRENT_TABLES_SQL
    + """, per_uid AS (
  SELECT f.area, a.uid, count(*) AS n FROM all_contributors a JOIN extract_files f ON f.file = a.file GROUP BY f.area, a.uid
), ranked AS (
  SELECT area, uid, n, sum(n) OVER (PARTITION BY area) AS total,
         row_number() OVER (PARTITION BY area ORDER BY n DESC, uid ASC NULLS FIRST) AS rk
  FROM per_uid
)
SELECT area, uid, n AS num_contributions, n::DOUBLE / total AS share FROM ranked WHERE rk = 1"""
)

CHANGESET_EXTENT_SQL = (
    CURRENT_TABLES_SQL
    + f""", placed AS (
  SELECT {sql_long('n.changeset')} AS changeset, l.area, {sql_double('n.lat')} AS lat, {sql_double('n.lon')} AS lon
  FROM cur_nodes_raw n JOIN latest_files l ON l.file = n.file
)
SELECT changeset, count(*) AS num_nodes, count(DISTINCT area) AS num_areas,
       min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM placed WHERE changeset IS NOT NULL GROUP BY changeset"""
)
