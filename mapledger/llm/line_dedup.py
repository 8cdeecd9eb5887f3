"""Drop lines that repeat across documents, whatever their variable fields hold.

Lines are sorted into a tree of fixed depth: by their number of tokens, then by
their leading tokens.  Within a leaf, a token that many lines have at the same
place is part of a template, and any other token there is a variable field; runs
of digits are variable everywhere.  Lines with the same template are one line to
the job, and templates that recur across documents are dropped from all of them.

Copies of a document repeat all its lines, which says nothing about the lines.
So texts that are near copies of each other are grouped first, and a template
counts the groups it is found in, however often each repeats it.  What only
copies repeat is left to the jobs that drop copies.

Near copies are found by sketches, the least hashes of a text's word pairs.
Texts that share one of their very least hashes meet, and each is compared with
the most common text it meets there, so a large group is never paired with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapledger.operators.components import connected_components
from mapledger.session import stored

DEPTH = 3
MIN_DOCUMENTS = 10
FIXED_SHARE = 0.7
#: Hashes in a sketch, those of them by which texts meet, and the share of word
#: pairs that near copies have in common.
SKETCH, MEETINGS = 32, 8
COPY_SIMILARITY = 0.5


def fixed_digits(text: Column) -> Column:
    """Lower case, and every run of digits as 0."""
    return F.regexp_replace(F.lower(text), "[0-9]+", "0")


def single_spaced(line: Column) -> Column:
    """The line with one space between tokens; most lines are written so."""
    line = F.trim(line)
    uneven = F.contains(line, F.lit("  ")) | F.contains(line, F.lit("\t")) | F.contains(line, F.lit("\r"))
    return F.when(uneven, F.regexp_replace(line, "[ \t\r]+", " ")).otherwise(line)


def leaf(line: Column, depth: int) -> Column:
    """The leaf of the tree that a single-spaced line leads to."""
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.xxhash64(spaces, fixed_digits(F.substring_index(line, " ", depth)))


def line_table(docs: DataFrame, depth: int) -> DataFrame:
    """One row per line that is not blank: doc_id, around (a hash of the whole
    text), written (the line), leaf."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda line: F.trim(line) != "")
    placed = F.transform(F.transform(lines, lambda line: F.struct(line.alias("written"), single_spaced(line).alias("even"))), lambda p: F.struct(p["written"].alias("written"), leaf(p["even"], depth).alias("leaf")))
    return docs.select("doc_id", F.xxhash64("text").alias("around"), F.inline(placed))


def busy_lines(docs: DataFrame, depth: int, min_documents: int) -> DataFrame:
    """doc_id, around, leaf, line (a hash of it as written) and form (its tokens)
    of the lines whose leaf is found in enough different texts to hold a
    recurring template; most lines of running text have a leaf of their own."""
    lines = line_table(docs, depth)
    places = lines.select("leaf", "around").distinct().groupBy("leaf").agg(F.count(F.lit(1)).alias("places"))
    # Written first, so that its size decides how it is joined.
    busy = stored(places.where(F.col("places") >= min_documents).select("leaf"), "line_dedup")
    lines = lines.join(busy, "leaf", "left_semi")
    return stored(lines.select("doc_id", "around", "leaf", F.xxhash64("written").alias("line"), fixed_digits(single_spaced(F.col("written"))).alias("form")), "line_dedup")


def near_copies(docs: DataFrame) -> DataFrame:
    """around, copied: for each text (by its hash) that is a near copy of another,
    the least hash of its group."""
    words = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("around"), F.split(F.lower(F.trim("text")), r"\s+").alias("words"))
    pairs = F.transform("words", lambda word, at: F.xxhash64(word, F.get("words", at + 1)))
    sketches = words.select("around", F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH).alias("sketch"))
    texts = stored(sketches.groupBy("around").agg(F.any_value("sketch").alias("sketch"), F.count(F.lit(1)).alias("times")), "line_dedup")

    met = texts.select("around", "times", F.explode(F.slice("sketch", 1, MEETINGS)).alias("hash"))
    common = met.groupBy("hash").agg(F.max(F.struct("times", "around")).alias("common"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    common = common.select("hash", F.col("common.around").alias("other")).join(texts.select(F.col("around").alias("other"), F.col("sketch").alias("others")), "other")
    # Written, so that a hash that very many texts share can be split in the join.
    pairs = met.join(stored(common, "line_dedup"), "hash").where("around <> other").select("around", "other", "others").join(texts, "around")
    least = F.slice(F.sort_array(F.array_union("sketch", "others")), 1, SKETCH)
    alike = F.size(F.array_intersect(F.array_intersect("sketch", "others"), least)) / F.size(least)
    return connected_components(pairs.where(alike >= COPY_SIMILARITY).select("around", "other")).toDF("around", "copied")


def recurring_forms(lines: DataFrame, copies: DataFrame, min_documents: int) -> DataFrame:
    """leaf, form: the lines whose template recurs across documents that are not
    near copies of each other."""
    forms = lines.select("leaf", "form", "around").distinct().join(copies, "around", "left")
    forms = stored(forms.select("leaf", "form", F.coalesce("copied", "around").alias("around")).distinct(), "line_dedup")
    distinct = forms.groupBy("leaf", "form").agg(F.count(F.lit(1)).alias("places"))
    placed = distinct.select("leaf", "form", "places", F.posexplode(F.split("form", " ")).alias("at", "token"))
    fixed = placed.groupBy("leaf", "at", "token").agg(F.sum("places").alias("support")).where(F.col("support") >= min_documents)
    # A template is known by its fixed tokens and their places.
    templates = placed.join(fixed, ["leaf", "at", "token"], "left").groupBy("leaf", "form").agg(
        F.bit_xor(F.when(F.col("support").isNotNull(), F.xxhash64("at", "token"))).alias("template"),
        (F.count("support") / F.count(F.lit(1))).alias("share"),
    )
    # Written, so that a form with very many surroundings can be split in the join.
    templates = stored(templates.where(F.col("share") >= FIXED_SHARE).select("leaf", "form", "template"), "line_dedup")
    found = forms.join(templates, ["leaf", "form"])
    spread = found.select("leaf", "template", "around").distinct().groupBy("leaf", "template").agg(F.count(F.lit(1)).alias("places"))
    recurring = spread.where(F.col("places") >= min_documents)
    return templates.join(recurring, ["leaf", "template"], "left_semi").select("leaf", "form")


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, depth: int = DEPTH) -> DataFrame:
    """``docs`` with all its rows and columns; ``text`` lacks the lines whose
    template recurs in at least ``min_documents`` documents that are not near
    copies of each other.

    Blank lines stay.  A text that loses all its lines is empty; a NULL text
    stays NULL.
    """
    lines = busy_lines(docs, depth, min_documents)
    dropped = lines.join(recurring_forms(lines, near_copies(docs), min_documents), ["leaf", "form"], "left_semi")
    dropped = dropped.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("lines"))
    joined = docs.select(F.struct("*").alias("doc")).join(dropped, F.col("doc.doc_id").eqNullSafe(F.col("id")), "left")
    kept = F.filter(F.split("doc.text", "\n", -1), lambda line: ~F.array_contains("lines", F.xxhash64(line)))
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
