"""One function per named query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the extract tables (``extract_files``,
``extract_nodes``, ``extract_ways``, ``extract_relations``).  Each job reads
them lazily and returns an unevaluated DataFrame, except jobs whose purpose
is to write tables: those run their writes and return a DataFrame over what
they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapledger.operators import areas, clusters
from mapledger.operators import contributors as contrib
from mapledger.operators import current as cur
from mapledger.operators import edits, geography, history, nearest, network, quality, relations, repeats, roads, shaping, sketches, tags
from mapledger.plans import incremental, reports, warehouse
from mapledger.session import run_dir, stable_dir
from mapledger.sources import geojson
from mapledger.sources.tables import NODES, WAYS, Extracts, table_path
from mapledger.streaming import loads


def _ex(spark: SparkSession, tables_dir: str) -> Extracts:
    return Extracts(spark, tables_dir)


# Shaping -------------------------------------------------------------------


def shape_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed node rows, one per raw node row."""
    return shaping.shape_nodes(_ex(spark, tables_dir).nodes)


def shape_ways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed way rows, one per raw way row."""
    return shaping.shape_ways(_ex(spark, tables_dir).ways)


def node_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned node tags: id, file, key, value, type."""
    return shaping.node_tags(_ex(spark, tables_dir).nodes)


def way_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned way tags: id, file, key, value, type."""
    return shaping.way_tags(_ex(spark, tables_dir).ways)


def way_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Way members with 0-based positions: id, file, node_id, position."""
    return shaping.way_nodes(_ex(spark, tables_dir).ways)


def split_tag_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct kept raw key and its split: raw_key, type, key."""
    ex = _ex(spark, tables_dir)
    return shaping.split_tag_keys(ex.nodes, ex.ways)


# Current elements -----------------------------------------------------------


def node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """num_nodes: the number of current nodes."""
    ex = _ex(spark, tables_dir)
    return cur.current_node_rows(ex, []).agg(F.count(F.lit(1)).alias("num_nodes"))


def way_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """num_ways: the number of current ways."""
    ex = _ex(spark, tables_dir)
    return cur.current_way_rows(ex, []).agg(F.count(F.lit(1)).alias("num_ways"))


def all_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uid, user of every current node and way."""
    return cur.all_contributors(_ex(spark, tables_dir))


def all_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kind, id, key, value, type of every cleaned tag of current elements."""
    return cur.all_tags(_ex(spark, tables_dir))


# Contributors ---------------------------------------------------------------


def distinct_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """num_contributors over current nodes and ways, anonymous as one."""
    return contrib.distinct_contributors(cur.all_contributors(_ex(spark, tables_dir)))


def contributor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (uid, user) pairs of current elements."""
    return contrib.contributor_names(cur.all_contributors(_ex(spark, tables_dir)))


def contributions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uid, num_contributions over current elements."""
    return contrib.contributions_per_user(cur.all_contributors(_ex(spark, tables_dir)))


def top_contributor_ids(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """uid, num_contributions, rank of the n leading uids."""
    per_user = contrib.contributions_per_user(cur.all_contributors(_ex(spark, tables_dir)))
    return contrib.top_contributor_ids(per_user, n)


def top_contributors(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """uid, user, num_contributions for every name of the n leading uids."""
    return contrib.top_contributors(cur.all_contributors(_ex(spark, tables_dir)), n)


def low_contributors(spark: SparkSession, tables_dir: str, m: int = 3) -> DataFrame:
    """num_of_low_contributors: uids with at most m current elements."""
    return contrib.low_contributors(cur.all_contributors(_ex(spark, tables_dir)), m)


def contribution_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """num_contributions, num_of_users."""
    return contrib.contribution_histogram(cur.all_contributors(_ex(spark, tables_dir)))


def top_n_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """top_n, share for n = 1, 10 and 50."""
    return contrib.top_n_share(cur.all_contributors(_ex(spark, tables_dir)))


def contributor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row of the contributor analysis."""
    return contrib.contributor_report(_ex(spark, tables_dir))


def user_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uid, num_names, names for uids seen under several names."""
    return contrib.user_renames(_ex(spark, tables_dir))


def contributions_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kind, year, num_elements, num_contributors."""
    return contrib.contributions_by_year(_ex(spark, tables_dir))


def contributor_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uid, first_edit, last_edit, num_contributions."""
    return contrib.contributor_activity_span(_ex(spark, tables_dir))


def changeset_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """changeset, num_nodes, num_ways, num_contributors."""
    return contrib.changeset_sizes(_ex(spark, tables_dir))


def changeset_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """changeset, num_nodes, num_areas and the box of each batch's nodes."""
    return contrib.changeset_extent(_ex(spark, tables_dir))


def top_contributor_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """area, uid, num_contributions, share."""
    return contrib.top_contributor_per_area(_ex(spark, tables_dir))


# Tags -----------------------------------------------------------------------


def tag_filter(spark: SparkSession, tables_dir: str, key: str = "amenity", value: str | None = "restaurant") -> DataFrame:
    """Current tags with this key and, if given, this value."""
    return tags.tag_filter(cur.all_tags(_ex(spark, tables_dir)), key, value)


def restaurant_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id of every amenity=restaurant tag of current elements."""
    return tags.restaurant_ids(_ex(spark, tables_dir))


def top_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """value, num_tags, rank: ten most common amenities, nodes and ways."""
    return tags.top_amenities(_ex(spark, tables_dir))


def top_way_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """value, num_tags, rank: ten most common amenities of ways."""
    return tags.top_way_amenities(_ex(spark, tables_dir))


def parking_way_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tags of current ways tagged amenity=parking."""
    return tags.parking_way_tags(_ex(spark, tables_dir))


def restaurant_cuisines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """value, num_tags of restaurant cuisines matched by id."""
    return tags.restaurant_cuisines(_ex(spark, tables_dir))


def restaurant_cuisines_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """value, num_tags of restaurant cuisines matched by kind and id."""
    return tags.restaurant_cuisines_by_kind(_ex(spark, tables_dir))


def key_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """key, num_tags."""
    return tags.key_frequency(_ex(spark, tables_dir))


def key_shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k, shape, num_tags."""
    return tags.key_shape_audit(_ex(spark, tables_dir))


def fixme_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kind, id, key, value of fixme tags."""
    return tags.fixme_tags(_ex(spark, tables_dir))


def top_values_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """key, value, num_tags, rank (five per key)."""
    return tags.top_values_per_key(_ex(spark, tables_dir))


def key_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """key_a, key_b, num_elements."""
    return tags.key_cooccurrence(_ex(spark, tables_dir))


def value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """key, normalized, num_variants, num_tags, variants."""
    return tags.value_variants(_ex(spark, tables_dir))


def cuisine_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """token, num_tags."""
    return tags.cuisine_tokens(_ex(spark, tables_dir))


def tags_per_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kind, num_tags, num_elements."""
    return tags.tags_per_element(_ex(spark, tables_dir))


def amenities_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """area, value, num_tags, num_elements."""
    return tags.amenities_per_area(_ex(spark, tables_dir))


def merge_synonymous_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """canonical_key, num_tags, num_keys, keys; spellings and known synonyms merged."""
    pairs = [(alias, key) for key, aliases in tags.KEY_SYNONYMS.items() for alias in aliases]
    return tags.merge_synonymous_keys(_ex(spark, tables_dir), spark.createDataFrame(pairs, "alias string, canonical string"))


def tag_value_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """key, num_tags and counts of integer, decimal, flag and text values."""
    return tags.tag_value_kinds(_ex(spark, tables_dir))


def long_tag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """key, num_tags, max_length, longest_kind, longest_id of overlong values."""
    return tags.long_tag_values(_ex(spark, tables_dir))


def key_prefix_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """prefix, num_keys, num_tags, num_multi_colon_keys of kept raw keys."""
    return tags.key_prefix_groups(_ex(spark, tables_dir))


def synonym_key_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """key_a, key_b, num_shared, overlap of keys that hold largely the same values."""
    return tags.synonym_key_candidates(_ex(spark, tables_dir))


# Quality ---------------------------------------------------------------------


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file, kind, id, num_rows, num_distinct of ids repeated within a file."""
    return quality.primary_key_check(_ex(spark, tables_dir))


def not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """table_name, column_name, num_nulls of the eight required columns."""
    return quality.not_null_check(_ex(spark, tables_dir))


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file, table_name, column_name, num_orphans of the four foreign keys."""
    return quality.foreign_key_check(_ex(spark, tables_dir))


def out_of_bounds_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file, id, lat, lon of node rows outside their file's bounds."""
    return quality.out_of_bounds_nodes(_ex(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kind, file, id, num_copies of rows written more than once."""
    return quality.duplicate_rows(_ex(spark, tables_dir))


def stale_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kind, id, file, version, older_version of late rows."""
    return quality.stale_rows(_ex(spark, tables_dir))


def way_shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node-list shape of every way row."""
    return quality.way_shape_audit(_ex(spark, tables_dir))


def extract_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element counts and coordinate extent per extract file."""
    return quality.extract_extent(_ex(spark, tables_dir))


def relation_member_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file, member_type, num_members, num_orphans of relation members."""
    return quality.relation_member_check(_ex(spark, tables_dir))


def area_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements held by the newest files of two or more areas, per area."""
    return quality.area_overlap(_ex(spark, tables_dir))


# Network and history -----------------------------------------------------------


def junction_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """node_id, num_ways of nodes shared by two or more current ways."""
    return network.junction_nodes(_ex(spark, tables_dir))


def way_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, component of every current way."""
    return network.way_connected_components(_ex(spark, tables_dir))


def relation_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, kind, ref, depth of everything in each relation, nested ones followed."""
    return relations.relation_contents(_ex(spark, tables_dir))


def way_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, length_m, num_unmeasured of every current way."""
    return geography.way_lengths(_ex(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Created, deleted, modified and unchanged elements per area and kind."""
    return history.snapshot_diff(_ex(spark, tables_dir))


def contributor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """area, uid, status, num_rows of contributors who left or joined."""
    return history.contributor_retention(_ex(spark, tables_dir))


# Sketches ----------------------------------------------------------------------


def approx_distinct_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """est_contributors over every node and way row."""
    return sketches.approx_distinct_contributors(_ex(spark, tables_dir))


def approx_top_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """value, est_tags of frequent amenity values."""
    return sketches.approx_top_amenities(_ex(spark, tables_dir))


def approx_contribution_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p, est_value for p = 0.5, 0.9, 0.99."""
    return sketches.approx_contribution_quantiles(_ex(spark, tables_dir))


# Tables written by the jobs -----------------------------------------------------


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{run_dir(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def current_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the current node table and returns it."""
    return _written(spark, cur.current_nodes(_ex(spark, tables_dir)), "current_nodes")


def current_ways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the current way table and returns it."""
    return _written(spark, cur.current_ways(_ex(spark, tables_dir)), "current_ways")


def nearest_parking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kind, id, parking_kind, parking_id, distance_m of every restaurant."""
    return nearest.nearest_parking(_ex(spark, tables_dir))


def distance_to_crossing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """node_id, distance_m: how far every node of a road is from a pedestrian crossing."""
    return roads.distance_to_crossing(_ex(spark, tables_dir))


def road_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the stretches of road between junctions, and their ends, and returns the stretches."""
    return roads.road_network(_ex(spark, tables_dir), run_dir(spark, "road_network"))


def places_inside_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """area_id, area_amenity, amenity, num_places: what lies inside each amenity mapped as an area."""
    return areas.places_inside_areas(_ex(spark, tables_dir))


def relation_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """relation_id, first_way_id, num_ways, num_open_ends of the outlines of areas mapped as relations."""
    return areas.relation_outlines(_ex(spark, tables_dir))


def places_mapped_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of amenities that are probably one, with their distance and the similarity of their names."""
    return repeats.places_mapped_twice(_ex(spark, tables_dir))


def amenity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The amenities of town centres, each with the group it belongs to."""
    return clusters.amenity_clusters(_ex(spark, tables_dir))


def geojson_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes everything tagged as GeoJSON features, one per line, and returns them as read back."""
    return geojson.geojson_export(_ex(spark, tables_dir), run_dir(spark, "geojson_export"))


def edit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uid, started, ended, num_edits: sessions without a pause of over an hour."""
    return edits.edit_sessions(_ex(spark, tables_dir))


def way_shape_when_edited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current way's nodes as they were when the way was last edited."""
    return edits.way_shape_when_edited(_ex(spark, tables_dir))


def places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the table of all amenities with address and position and returns it."""
    return _written(spark, geography.places(_ex(spark, tables_dir)), "places")


def grid_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one small extract per quarter-degree square and returns what each holds."""
    return geography.grid_extracts(_ex(spark, tables_dir), run_dir(spark, "grid_extracts"))


def reject_problem_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes rejected tag entries to a quarantine table and returns it."""
    ex = _ex(spark, tables_dir)
    return _written(spark, shaping.reject_problem_keys(ex.nodes, ex.ways), "rejected_tags")


def quarantine_bad_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes unusable attributes to a quarantine table and returns it; the
    loads type those fields as NULL and keep the rows."""
    return _written(spark, quality.quarantine_bad_attributes(_ex(spark, tables_dir)), "bad_attributes")


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """table_name, num_rows of the five tables of the current elements."""
    return cur.load_counts(_ex(spark, tables_dir))


def load_extract(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Loads one extract file (default: the first by name) into a new
    warehouse and returns the load report."""
    ex = _ex(spark, tables_dir)
    target = file or warehouse.first_file(ex)
    return warehouse.load_extract(ex, target, warehouse.MapWarehouse(spark, run_dir(spark, "load_extract")))


def extract_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every extract side by side and reports on each from the loaded tables."""
    return reports.extract_reports(_ex(spark, tables_dir), run_dir(spark, "extract_reports"))


def full_refresh(spark: SparkSession, tables_dir: str, file_a: str | None = None, file_b: str | None = None) -> DataFrame:
    """Loads A then B (default: the first area's files, older first) and
    returns the nodes table."""
    ex = _ex(spark, tables_dir)
    if file_a is None or file_b is None:
        file_a, file_b = warehouse.first_area_files(ex)
    return warehouse.full_refresh(ex, file_a, file_b, warehouse.MapWarehouse(spark, run_dir(spark, "full_refresh")))


def csv_round_trip(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Exports one file's five tables as CSV, reads them back typed and
    returns the nodes."""
    ex = _ex(spark, tables_dir)
    target = file or warehouse.first_file(ex)
    folder = stable_dir(spark, "csv_round_trip", f"{tables_dir}|{target}")
    return warehouse.csv_round_trip(ex, target, folder)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the five tables of every extract file as headed CSV (each row
    with its file) and returns file, table_name, num_rows as read back."""
    ex = _ex(spark, tables_dir)
    folder = run_dir(spark, "csv_sink")
    warehouse.export_all_csv(ex, folder)
    return warehouse.csv_counts_per_file(ex, warehouse.read_csv_tables(spark, folder, keep_file=True))


def csv_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports every file's tables as CSV and reads the nodes back as text,
    columns bound by header name: file, then the eight node columns."""
    ex = _ex(spark, tables_dir)
    folder = run_dir(spark, "csv_source")
    warehouse.export_all_csv(ex, folder)
    return warehouse.read_csv_table(spark, folder, "nodes", keep_file=True)


def typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports every file's tables as CSV, reads them back as text, appends
    them typed by column name to typed tables and returns the ways table."""
    ex = _ex(spark, tables_dir)
    folder = run_dir(spark, "typed_load")
    warehouse.export_all_csv(ex, f"{folder}/csv")
    tables = warehouse.append_typed(warehouse.read_csv_tables(spark, f"{folder}/csv", keep_file=True), f"{folder}/typed")
    return tables["ways"]


def resumable_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every extract file into cumulative tables, resuming where an
    earlier run over the same folder stopped."""
    ex = _ex(spark, tables_dir)
    return incremental.resumable_load(ex, stable_dir(spark, "resumable_load", tables_dir))


def upsert_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges each area's newer extract into tables of the older ones and
    returns every element's action."""
    return incremental.upsert_extract(_ex(spark, tables_dir), run_dir(spark, "upsert_extract"))


# Streams -------------------------------------------------------------------------

STREAM_STATE_FORMAT = "3"


def _stream_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    return stable_dir(spark, name, f"{STREAM_STATE_FORMAT}|{tables_dir}")


def stream_node_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams node rows into a typed node table that survives restarts."""
    return loads.stream_node_load(
        spark, table_path(tables_dir, NODES), _stream_dir(spark, "stream_node_load", tables_dir)
    )


def stream_latest_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams node rows into a table holding the newest row per id."""
    return loads.stream_latest_nodes(
        spark, table_path(tables_dir, NODES), _stream_dir(spark, "stream_latest_nodes", tables_dir)
    )


def stream_contributions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of node and way rows per uid."""
    return loads.stream_contributions_per_user(
        spark,
        table_path(tables_dir, NODES),
        table_path(tables_dir, WAYS),
        _stream_dir(spark, "stream_contributions_per_user", tables_dir),
    )


def stream_amenity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of amenity values over node and way rows."""
    return loads.stream_amenity_counts(
        spark,
        table_path(tables_dir, NODES),
        table_path(tables_dir, WAYS),
        _stream_dir(spark, "stream_amenity_counts", tables_dir),
    )
