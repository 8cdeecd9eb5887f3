"""Tag analysis over the cleaned tags of current nodes and ways.

Queries match the cleaned ``key`` and ignore ``type``, so ``disused:amenity``
counts as ``amenity``; values are compared byte for byte, neither trimmed,
case-folded nor split at ``;`` unless a query says so; counts are of tag rows.

Where a question is about elements (does this way carry amenity=parking?),
the test runs on the element's tag array with higher-order functions, so the
element's own tags are selected without a self-join.  Counting queries
aggregate with partial aggregation before their single shuffle, and top-k
per group uses a ranked window whose per-group limit Spark applies on every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapledger.functions import (
    ascii_lower,
    has_clean_tag,
    is_rejected,
    key_shape,
    num_clean_tags,
    simple_lower,
    trim_spaces,
)
from mapledger.operators.current import all_tags, current_elements, current_tagged, current_way_rows, with_area
from mapledger.operators.current_sql import CURRENT_TABLES_SQL, sql_rejected
from mapledger.operators.shaping import element_tags
from mapledger.session import stored
from mapledger.sources.tables import Extracts


def tag_filter(tags: DataFrame, key: str = "amenity", value: str | None = "restaurant") -> DataFrame:
    """Tags with this key (any type) and, when given, exactly this value."""
    cond = F.col("key") == F.lit(key)
    if value is not None:
        cond = cond & (F.col("value") == F.lit(value))
    return tags.where(cond)


def restaurant_ids(ex: Extracts, key: str = "amenity", value: str = "restaurant") -> DataFrame:
    """id of every matching tag entry of current nodes and ways; duplicates kept."""
    return tag_filter(all_tags(ex), key, value).select("id")


def top_values(tags: DataFrame, n: int = 10) -> DataFrame:
    """value, num_tags, rank: the n most common values, ties by value ascending."""
    counts = tags.groupBy("value").agg(F.count(F.lit(1)).alias("num_tags"))
    order = [F.col("num_tags").desc(), F.col("value").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_amenities(ex: Extracts, n: int = 10) -> DataFrame:
    """The n most common amenity values over current nodes and ways."""
    return top_values(tag_filter(all_tags(ex), "amenity", None), n)


def top_way_amenities(ex: Extracts, n: int = 10) -> DataFrame:
    """The n most common amenity values over current ways only."""
    ways = current_way_rows(ex, ["tag"])
    return top_values(tag_filter(element_tags(ways, keep_file=False), "amenity", None), n)


def parking_way_tags(ex: Extracts, key: str = "amenity", value: str = "parking") -> DataFrame:
    """id, key, value, type: every cleaned tag of each current way carrying
    key=value.  The qualifying test runs on the way's own tag array."""
    ways = current_way_rows(ex, ["tag"]).where(has_clean_tag("tag", key, value))
    return element_tags(ways, keep_file=False).select("id", "key", "value", "type")


def restaurant_cuisines(ex: Extracts) -> DataFrame:
    """value, num_tags: cuisine values of tags whose id (any kind) carries
    amenity=restaurant.  Nodes and ways share the id space here on purpose,
    as the original analysis did.  The restaurant side is reduced to distinct
    ids before the semi-join, and each cuisine tag counts once."""
    elems = current_tagged(ex)
    restaurants = elems.where(has_clean_tag_cleaned("tags", "amenity", "restaurant")).select("id").distinct()
    cuisines = (
        elems.where(F.exists("tags", lambda t: t["key"] == "cuisine"))
        .select("id", F.inline("tags"))
        .where(F.col("key") == "cuisine")
    )
    counted = cuisines.join(restaurants, "id", "left_semi")
    return counted.groupBy("value").agg(F.count(F.lit(1)).alias("num_tags"))


def restaurant_cuisines_by_kind(ex: Extracts) -> DataFrame:
    """value, num_tags: cuisine values of elements that are themselves tagged
    amenity=restaurant (same kind and id).  No join: the test runs on the
    element's own tags."""
    elems = current_tagged(ex).where(has_clean_tag_cleaned("tags", "amenity", "restaurant"))
    cuisines = elems.select(F.inline("tags")).where(F.col("key") == "cuisine")
    return cuisines.groupBy("value").agg(F.count(F.lit(1)).alias("num_tags"))


def has_clean_tag_cleaned(tags: str, key: str, value: str | None = None) -> F.Column:
    """``has_clean_tag`` for an already-cleaned (key, value, type) array."""

    def match(t):
        hit = t["key"] == F.lit(key)
        if value is not None:
            hit = hit & (t["value"] == F.lit(value))
        return F.coalesce(hit, F.lit(False))

    return F.coalesce(F.exists(tags, match), F.lit(False))


def key_frequency(ex: Extracts) -> DataFrame:
    """key, num_tags over cleaned tags (type ignored)."""
    return all_tags(ex).groupBy("key").agg(F.count(F.lit(1)).alias("num_tags"))


def key_shape_audit(ex: Extracts) -> DataFrame:
    """k, shape, num_tags for every distinct non-NULL raw key."""
    raw = current_elements(ex, ["tag"]).select(F.explode("tag.k").alias("k")).where(F.col("k").isNotNull())
    counts = raw.groupBy("k").agg(F.count(F.lit(1)).alias("num_tags"))
    return counts.select("k", key_shape(F.col("k")).alias("shape"), "num_tags")


def key_prefix_groups(ex: Extracts) -> DataFrame:
    """prefix, num_keys, num_tags, num_multi_colon_keys: the kept raw keys of
    current nodes and ways grouped by their text before the first colon (the
    whole key when it has none), so hundreds of keys read as a few families.
    Keys with two or more colons, which the namespaced split leaves whole,
    join the family of their first segment.

    Counted per raw key first (partial aggregation), then per prefix."""
    raw = current_elements(ex, ["tag"]).select(F.explode("tag.k").alias("k")).where(~is_rejected(F.col("k")))
    per_key = raw.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy(F.substring_index("k", ":", 1).alias("prefix")).agg(
        F.count(F.lit(1)).alias("num_keys"),
        F.sum("n").cast("bigint").alias("num_tags"),
        F.count_if(F.regexp_count(F.col("k"), F.lit(":")) >= 2).alias("num_multi_colon_keys"),
    )

def fixme_tags(ex: Extracts) -> DataFrame:
    """kind, id, key, value of tags whose key is 'fixme' in any ASCII case."""
    return all_tags(ex).where(ascii_lower("key") == "fixme").select("kind", "id", "key", "value")


def top_values_per_key(ex: Extracts, n: int = 5) -> DataFrame:
    """key, value, num_tags, rank: each key's n most frequent values, ties by
    value ascending.  The ranked window gets a per-task partial limit before
    its shuffle, so a key with millions of values ships n rows per task."""
    counts = all_tags(ex).groupBy("key", "value").agg(F.count(F.lit(1)).alias("num_tags"))
    w = Window.partitionBy("key").orderBy(F.col("num_tags").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= n)


def key_cooccurrence(ex: Extracts) -> DataFrame:
    """key_a, key_b, num_elements: elements carrying both keys, key_a < key_b.

    Pairs are built inside each element row from its own sorted distinct keys
    (no self-join or grouping of elements): each key is exploded with its
    position, then paired with the keys after it.  No row ever holds more
    than the element's own key list, so an element with thousands of keys
    streams its pairs instead of building them all in one array."""
    keys = current_tagged(ex).select(F.array_sort(F.array_distinct(F.col("tags.key"))).alias("keys"))
    firsts = keys.select("keys", F.posexplode("keys").alias("i", "key_a"))
    later = F.slice("keys", F.col("i") + 2, F.greatest(F.size("keys") - F.col("i") - 1, F.lit(0)))
    pairs = firsts.select("key_a", F.explode(later).alias("key_b"))
    return pairs.groupBy("key_a", "key_b").agg(F.count(F.lit(1)).alias("num_elements"))


def value_variants(ex: Extracts) -> DataFrame:
    """key, normalized, num_variants, num_tags, variants: values of one key
    that differ only in case or surrounding spaces."""
    tags = all_tags(ex).select("key", "value", simple_lower(trim_spaces("value")).alias("normalized"))
    per_value = tags.groupBy("key", "normalized", "value").agg(F.count(F.lit(1)).alias("n"))
    groups = per_value.groupBy("key", "normalized").agg(
        F.count(F.lit(1)).alias("num_variants"),
        F.sum("n").cast("bigint").alias("num_tags"),
        F.sort_array(F.collect_list("value")).alias("variants"),
    )
    return groups.where(F.col("num_variants") >= 2)


def synonym_key_candidates(ex: Extracts, min_shared: int = 10, min_overlap: float = 0.5) -> DataFrame:
    """key_a, key_b, num_shared, overlap: pairs of raw keys that hold largely
    the same values, whatever their case and outer spaces.

    ``overlap`` is the share of the smaller key's distinct values that the other
    key has too.  Values such as ``yes`` belong to very many keys, so keys do not
    meet on every value: a key that must share n of its values shares one of any
    all but n - 1 of them, so only its rarest ones look for a partner.  Each pair
    found this way is then counted exactly."""
    entries = current_elements(ex, ["tag"]).select(F.explode("tag").alias("t")).where(~is_rejected(F.col("t.k")))
    held = entries.select(F.col("t.k").alias("key"), simple_lower(trim_spaces(F.col("t.v"))).alias("value"))
    held = stored(held.where("value <> ''").distinct(), "synonym_key_candidates")
    sizes = held.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_shared)
    holders = held.groupBy("value").agg(F.count(F.lit(1)).alias("holders"))
    sized = stored(held.join(sizes, "key").join(holders, "value"), "synonym_key_candidates")

    rarest = Window.partitionBy("key").orderBy("holders", "value")
    needed = F.greatest(F.lit(min_shared), F.ceil(F.col("size") * min_overlap))
    seekers = sized.withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= F.col("size") - needed + 1)
    small, large = seekers.select("value", F.struct("size", "key").alias("small")), sized.select("value", F.struct("size", "key").alias("large"))
    pairs = small.join(large, "value").where("small < large").select("small", F.col("large.key").alias("other")).distinct()

    values = held.select(F.col("key").alias("other"), "value")
    shared = pairs.withColumn("key", F.col("small.key")).join(held, "key").join(values, ["other", "value"])
    counted = shared.groupBy("small", "other").agg(F.count(F.lit(1)).alias("num_shared")).withColumn("overlap", F.col("num_shared") / F.col("small.size"))
    ends = F.least("small.key", "other").alias("key_a"), F.greatest("small.key", "other").alias("key_b")
    return counted.where((F.col("num_shared") >= min_shared) & (F.col("overlap") >= min_overlap)).select(*ends, "num_shared", "overlap")


def cuisine_tokens(ex: Extracts, key: str = "cuisine") -> DataFrame:
    """token, num_tags: single cuisines after splitting at ';', trimming
    spaces and lower-casing; a tag counts once per distinct token."""
    tags = tag_filter(all_tags(ex), key, None)
    tokens = tags.select(
        F.array_distinct(
            F.filter(
                F.transform(F.split("value", ";", -1), lambda p: simple_lower(trim_spaces(p))),
                lambda p: p != "",
            )
        ).alias("tokens")
    )
    return tokens.select(F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("num_tags")
    )


def tags_per_element(ex: Extracts) -> DataFrame:
    """kind, num_tags, num_elements: distribution of cleaned tag counts,
    untagged elements included.  Counted on the tag arrays, no explode."""
    elems = current_elements(ex, ["tag"]).select("kind", num_clean_tags("tag").alias("num_tags"))
    return elems.groupBy("kind", "num_tags").agg(F.count(F.lit(1)).alias("num_elements"))


def amenities_per_area(ex: Extracts) -> DataFrame:
    """area, value, num_tags, num_elements of amenity tags per area of the
    element's current file."""
    elems = with_area(current_tagged(ex), ex.files)
    amen = elems.select("area", "kind", "id", F.inline("tags")).where(F.col("key") == "amenity")
    per_element = amen.groupBy("area", "value", "kind", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_element.groupBy("area", "value").agg(
        F.sum("n").cast("bigint").alias("num_tags"), F.count(F.lit(1)).alias("num_elements")
    )


# Values longer than this many characters overflow the common VARCHAR(255)
# text column of exports and spreadsheets; they are usually pasted notes.
LONG_VALUE_CHARS = 255


def long_tag_values(ex: Extracts, limit: int = LONG_VALUE_CHARS) -> DataFrame:
    """key, num_tags, max_length, longest_kind, longest_id: per cleaned key,
    the current tags whose value has more than ``limit`` characters, and the
    element carrying the longest one (ties by kind, then id).

    Long values are picked inside each element's tag array before anything
    is exploded, so only they reach the one aggregation by key."""
    long_only = F.filter("tags", lambda t: F.length(t["value"]) > limit)
    tags = current_tagged(ex).select("kind", "id", F.inline(long_only))
    sized = tags.select("kind", "id", "key", F.length("value").alias("len"))
    per_key = sized.groupBy("key").agg(
        F.count(F.lit(1)).alias("num_tags"),
        F.max("len").alias("max_length"),
        F.min(F.struct((-F.col("len")).alias("neg_len"), "kind", "id")).alias("longest"),
    )
    return per_key.select(
        "key",
        "num_tags",
        "max_length",
        F.col("longest.kind").alias("longest_kind"),
        F.col("longest.id").alias("longest_id"),
    )


# Value kinds, matched against the whole value: whole numbers, numbers with
# a decimal point, and the yes/no flags tags use for booleans. Anything else
# (including the empty value) is free text.
INTEGER_VALUE = r"[+-]?[0-9]+"
DECIMAL_VALUE = r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)"
FLAG_VALUES = ("yes", "no")
VALUE_KINDS = ("integer", "decimal", "flag", "text")


def value_kind(value: F.Column) -> F.Column:
    """integer, decimal, flag or text for a tag value."""
    return (
        F.when(value.rlike(f"^{INTEGER_VALUE}\\z"), "integer")
        .when(value.rlike(f"^{DECIMAL_VALUE}\\z"), "decimal")
        .when(value.isin(*FLAG_VALUES), "flag")
        .otherwise("text")
    )


def tag_value_kinds(ex: Extracts) -> DataFrame:
    """key, num_tags, num_integer, num_decimal, num_flag, num_text, num_kinds:
    per cleaned key of current nodes and ways, how many values are of each
    kind and how many kinds occur. Keys with more than one kind need a rule
    before their values can be typed (``12`` next to ``12.5`` or ``yes``).

    The kind is computed per tag inside the scan stage and the counts are
    combined map-side, so a key holding most tags still reaches the shuffle
    as one partial row per task."""
    kinds = current_tagged(ex).select(F.inline("tags")).select("key", value_kind(F.col("value")).alias("kind"))
    per_key = kinds.groupBy("key").agg(
        F.count(F.lit(1)).alias("num_tags"),
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"num_{k}") for k in VALUE_KINDS],
    )
    present = sum((F.col(f"num_{k}") > 0).cast("bigint") for k in VALUE_KINDS)
    return per_key.withColumn("num_kinds", present)


SEPARATORS = " -"


def canonical_key(key: F.Column) -> F.Column:
    """Synonym class of a cleaned key: trimmed, ASCII lower-cased, with spaces
    and hyphens read as underscores (``FIXME``, ``fixme``, ``Fix-Me`` ->
    ``fixme``/``fix_me``)."""
    return F.translate(ascii_lower(trim_spaces(key)), SEPARATORS, "__")


#: Names that mappers use for one key, by the name to count them under.
KEY_SYNONYMS = {
    "email": ["e_mail", "mail"],
    "housenumber": ["house_number", "street_number"],
    "phone": ["telephone", "phone_number", "tel"],
    "postcode": ["postal_code", "zip", "zip_code", "zipcode"],
    "street": ["street_name"],
    "website": ["homepage", "url", "web"],
}


def merge_synonymous_keys(ex: Extracts, synonyms: DataFrame | None = None) -> DataFrame:
    """canonical_key, num_tags, num_keys, keys over the cleaned tags of every
    node and way row.

    Keys that differ only in ASCII case, outer spaces or the separators space,
    hyphen and underscore are merged; an optional ``synonyms`` frame
    (alias, canonical) maps further keys, matched after that normalisation.
    Output lists each merged class with its tag count and its raw keys.
    """
    tags = element_tags(ex.nodes, keep_file=False).unionByName(element_tags(ex.ways, keep_file=False))
    per_key = tags.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_key.withColumn("canonical_key", canonical_key(F.col("key")))
    if synonyms is not None:
        table = synonyms.select(
            canonical_key(F.col("alias")).alias("canonical_key"), canonical_key(F.col("canonical")).alias("_to")
        ).distinct()
        keyed = keyed.join(table, "canonical_key", "left").select(
            "key", "n", F.coalesce(F.col("_to"), F.col("canonical_key")).alias("canonical_key")
        )
    return keyed.groupBy("canonical_key").agg(
        F.sum("n").cast("bigint").alias("num_tags"),
        F.count(F.lit(1)).alias("num_keys"),
        F.sort_array(F.collect_list("key")).alias("keys"),
    )


# Reference SQL (DuckDB) over the extract tables registered as views.

ALL_TAGS_SQL = CURRENT_TABLES_SQL + "SELECT kind, id, key, value, type FROM all_tags"

TAG_FILTER_SQL = (
    CURRENT_TABLES_SQL + "SELECT kind, id, key, value, type FROM all_tags WHERE key = 'amenity' AND value = 'restaurant'"
)

RESTAURANT_IDS_SQL = CURRENT_TABLES_SQL + "SELECT id FROM all_tags WHERE key = 'amenity' AND value = 'restaurant'"

TOP_AMENITIES_SQL = (
    CURRENT_TABLES_SQL
    + """SELECT value, num_tags, rank FROM (
  SELECT value, count(*) AS num_tags, row_number() OVER (ORDER BY count(*) DESC, value ASC) AS rank
  FROM all_tags WHERE key = 'amenity' GROUP BY value
) WHERE rank <= 10"""
)

TOP_WAY_AMENITIES_SQL = (
    CURRENT_TABLES_SQL
    + """SELECT value, num_tags, rank FROM (
  SELECT value, count(*) AS num_tags, row_number() OVER (ORDER BY count(*) DESC, value ASC) AS rank
  FROM all_tags WHERE key = 'amenity' AND kind = 'way' GROUP BY value
) WHERE rank <= 10"""
)

PARKING_WAY_TAGS_SQL = (
    CURRENT_TABLES_SQL
    + """SELECT id, key, value, type FROM all_tags
WHERE kind = 'way' AND id IN (SELECT id FROM all_tags WHERE kind = 'way' AND key = 'amenity' AND value = 'parking')"""
)

RESTAURANT_CUISINES_SQL = (
    CURRENT_TABLES_SQL
    + """SELECT value, count(*) AS num_tags FROM all_tags
WHERE key = 'cuisine' AND id IN (SELECT id FROM all_tags WHERE key = 'amenity' AND value = 'restaurant')
GROUP BY value"""
)

RESTAURANT_CUISINES_BY_KIND_SQL = (
    CURRENT_TABLES_SQL
    + """SELECT value, count(*) AS num_tags FROM all_tags c
WHERE key = 'cuisine' AND EXISTS (
  SELECT 1 FROM all_tags r WHERE r.kind = c.kind AND r.id = c.id AND r.key = 'amenity' AND r.value = 'restaurant')
GROUP BY value"""
)

KEY_FREQUENCY_SQL = CURRENT_TABLES_SQL + "SELECT key, count(*) AS num_tags FROM all_tags GROUP BY key"

KEY_SHAPE_AUDIT_SQL = (
    CURRENT_TABLES_SQL
    + f"""SELECT k,
  CASE WHEN regexp_full_match(k, '[A-Za-z_]*:[A-Za-z0-9_]*\\n?') THEN 'namespaced'
       WHEN {sql_rejected('k')} THEN 'problem'
       WHEN length(k) - length(replace(k, ':', '')) >= 2 THEN 'multi_colon'
       ELSE 'regular' END AS shape,
  count(*) AS num_tags
FROM raw_tag_entries WHERE k IS NOT NULL GROUP BY k"""
)

FIXME_TAGS_SQL = (
    CURRENT_TABLES_SQL
    + """SELECT kind, id, key, value FROM all_tags
WHERE translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'fixme'"""
)

TOP_VALUES_PER_KEY_SQL = (
    CURRENT_TABLES_SQL
    + """SELECT key, value, num_tags, rank FROM (
  SELECT key, value, count(*) AS num_tags,
         row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, value ASC) AS rank
  FROM all_tags GROUP BY key, value
) WHERE rank <= 5"""
)

KEY_COOCCURRENCE_SQL = (
    CURRENT_TABLES_SQL
    + """, element_keys AS (SELECT DISTINCT kind, id, key FROM all_tags)
SELECT a.key AS key_a, b.key AS key_b, count(*) AS num_elements
FROM element_keys a JOIN element_keys b ON a.kind = b.kind AND a.id = b.id AND a.key < b.key
GROUP BY a.key, b.key"""
)

VALUE_VARIANTS_SQL = (
    CURRENT_TABLES_SQL
    + """, normalized AS (SELECT key, value, lower(trim(value, ' ')) AS normalized FROM all_tags)
SELECT key, normalized, count(DISTINCT value) AS num_variants, count(*) AS num_tags,
       list_sort(list(DISTINCT value)) AS variants
FROM normalized GROUP BY key, normalized HAVING count(DISTINCT value) >= 2"""
)

CUISINE_TOKENS_SQL = (
    CURRENT_TABLES_SQL
    + """, cuisine AS (SELECT row_number() OVER () AS tag_no, value FROM all_tags WHERE key = 'cuisine'),
tokens AS (
  SELECT DISTINCT tag_no, lower(trim(piece, ' ')) AS token
  FROM (SELECT tag_no, unnest(string_split(value, ';')) AS piece FROM cuisine))
SELECT token, count(*) AS num_tags FROM tokens WHERE token <> '' GROUP BY token"""
)

TAGS_PER_ELEMENT_SQL = (
    CURRENT_TABLES_SQL
    + """, counts AS (
  SELECT e.kind, e.id, (SELECT count(*) FROM all_tags t WHERE t.kind = e.kind AND t.id = e.id) AS num_tags
  FROM cur_elements e)
SELECT kind, num_tags, count(*) AS num_elements FROM counts GROUP BY kind, num_tags"""
)

AMENITIES_PER_AREA_SQL = (
    CURRENT_TABLES_SQL
    + """SELECT f.area, t.value, count(*) AS num_tags, count(DISTINCT (t.kind, t.id)) AS num_elements
FROM all_tags t JOIN extract_files f ON f.file = t.file
WHERE t.key = 'amenity' GROUP BY f.area, t.value"""
)


LONG_TAG_VALUES_SQL = (
    CURRENT_TABLES_SQL
    + """, long_tags AS (SELECT kind, id, key, length(value) AS len FROM all_tags WHERE length(value) > 255)
SELECT key, count(*) AS num_tags, max(len) AS max_length,
       first(kind ORDER BY len DESC, kind ASC, id ASC) AS longest_kind,
       first(id ORDER BY len DESC, kind ASC, id ASC) AS longest_id
FROM long_tags GROUP BY key"""
)

TAG_VALUE_KINDS_SQL = (
    CURRENT_TABLES_SQL
    + f""", kinds AS (
  SELECT key, CASE WHEN regexp_full_match(value, '{INTEGER_VALUE}') THEN 'integer'
                   WHEN regexp_full_match(value, '{DECIMAL_VALUE}') THEN 'decimal'
                   WHEN value IN ('yes', 'no') THEN 'flag' ELSE 'text' END AS kind
  FROM all_tags)
SELECT key, count(*) AS num_tags,
  count(*) FILTER (WHERE kind = 'integer') AS num_integer, count(*) FILTER (WHERE kind = 'decimal') AS num_decimal,
  count(*) FILTER (WHERE kind = 'flag') AS num_flag, count(*) FILTER (WHERE kind = 'text') AS num_text,
  count(DISTINCT kind) AS num_kinds
FROM kinds GROUP BY key"""
)

KEY_PREFIX_GROUPS_SQL = (
    CURRENT_TABLES_SQL
    + f"""SELECT split_part(k, ':', 1) AS prefix, count(DISTINCT k) AS num_keys, count(*) AS num_tags,
  count(DISTINCT k) FILTER (WHERE length(k) - length(replace(k, ':', '')) >= 2) AS num_multi_colon_keys
FROM raw_tag_entries WHERE NOT {sql_rejected('k')} GROUP BY split_part(k, ':', 1)"""
)
