"""DuckDB SQL that restates the current-element rules, for testing the Spark jobs.

``CURRENT_TABLES_SQL`` is a ``WITH`` prefix over the extract tables registered
as views under their own names; each query's reference SQL appends its final
``SELECT``.  The typing expressions mirror :mod:`mapledger.functions`.
"""

from __future__ import annotations

INTEGER_RE = "[+-]?[0-9]+"
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
NAMESPACED_RE = r"[A-Za-z_]*:[A-Za-z0-9_]*\n?"


def sql_long(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{INTEGER_RE}') THEN TRY_CAST({c} AS BIGINT) END)"


def sql_double(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{DECIMAL_RE}') THEN TRY_CAST({c} AS DOUBLE) END)"


def sql_rejected(k: str) -> str:
    chars = "'=', '+', '&', '<', '>', ';', '''', '\"', '?', '%', '#', '$', '@', ',', '.', ' ', chr(9), chr(13), chr(10)"
    return f"({k} IS NULL OR substr({k}, 1, 1) IN ({chars}))"


def sql_key(k: str) -> str:
    return f"(CASE WHEN regexp_full_match({k}, '{NAMESPACED_RE}') THEN substr({k}, strpos({k}, ':') + 1) ELSE {k} END)"


def sql_type(k: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({k}, '{NAMESPACED_RE}') "
        f"THEN substr({k}, 1, strpos({k}, ':') - 1) ELSE 'regular' END)"
    )


def sql_newest_order() -> str:
    return f"{sql_long('version')} DESC NULLS LAST, file DESC"


CURRENT_TABLES_SQL = f"""
WITH latest_files AS (
  SELECT file, area FROM extract_files
  QUALIFY row_number() OVER (PARTITION BY area ORDER BY snapshot DESC, file DESC) = 1
),
cur_nodes_raw AS (
  SELECT * FROM extract_nodes WHERE file IN (SELECT file FROM latest_files)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql_newest_order()}) = 1
),
cur_ways_raw AS (
  SELECT * FROM extract_ways WHERE file IN (SELECT file FROM latest_files)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql_newest_order()}) = 1
),
cur_elements AS (
  SELECT 'node' AS kind, id, file, "user", uid, version, changeset, "timestamp", tag FROM cur_nodes_raw
  UNION ALL
  SELECT 'way' AS kind, id, file, "user", uid, version, changeset, "timestamp", tag FROM cur_ways_raw
),
all_contributors AS (
  SELECT kind, id, file, {sql_long('uid')} AS uid, coalesce("user", '') AS "user" FROM cur_elements
),
raw_tag_entries AS (
  SELECT kind, id, file, struct_extract(tg, 'k') AS k, struct_extract(tg, 'v') AS v
  FROM (SELECT kind, id, file, unnest(tag) AS tg FROM cur_elements)
),
all_tags AS (
  SELECT kind, id, file, {sql_key('k')} AS key, coalesce(v, '') AS value, {sql_type('k')} AS type
  FROM raw_tag_entries WHERE NOT {sql_rejected('k')}
),
contributions AS (
  SELECT uid, count(*) AS num_contributions FROM all_contributors GROUP BY uid
),
ranked_contributors AS (
  SELECT uid, num_contributions,
         row_number() OVER (ORDER BY num_contributions DESC, uid ASC NULLS FIRST) AS rank
  FROM contributions
)
"""
