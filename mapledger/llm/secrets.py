"""Find secrets in texts, and link the weak parts of a credential.

Three kinds are reported wherever they stand: values assigned to a name such as
``password``, access identifiers, and long hexadecimal runs.  Other parts mean
little alone: a user name, a short pass phrase, the address of a service, and an
assigned value or access identifier too short to be sure of.  Such a weak part is reported only when a part that completes it lies within
``SCOPE`` characters, found by joining the parts of a text on the intervals they
lie in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapledger.session import stored

#: Characters between two parts that still belong to one credential.
SCOPE = 200

NAME = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
ASSIGN = rf"""(?i){NAME}\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind: pattern, least length, role in a credential.  The length of an assignment is that of its value.
STRONG = {
    "assign": (ASSIGN, 12, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 18, "identifier"),
    "hex": (r"[0-9a-f]{16,}", 16, "secret"),
}
WEAK = {
    "user": (r"""(?i)\b(?:user|username|user_id|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""", "identifier"),
    "phrase": (r"""(?i)\b(?:pwd|pass|passphrase|auth|credential)["']?\x20*[:=]\x20*["']?[^\s"']+""", "secret"),
    "endpoint": (r"""(?i)\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", "endpoint"),
    # Values may hold any character here, but do not begin with the next name.
    "weak_assign": (rf"""(?i){NAME}\x20*+["']?+(?!{NAME})[^\s"'][^\s"',;&]*""", "secret"),
    "weak_access": (r"AKIA[A-Z0-9]{1,13}(?![A-Z0-9])", "identifier"),
}
#: Weak parts that count only where no strong part of the named kind stands.
BELOW = {"weak_assign": "assign", "weak_access": "access"}
#: Which roles complete a weak part.
COMPLEMENTS = {"identifier": ["secret"], "secret": ["identifier", "endpoint"], "endpoint": ["secret"]}
KINDS = [*STRONG, *WEAK]

#: Matches whose positions are added up together.
GROUP = 256
PART = "array<struct<start:int,end:int,rank:int,role:string>>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """array<struct<start, end, found>>: the leftmost matches that do not
    overlap, in code points, ``end`` exclusive.

    The texts between matches and the matches themselves alternate, so their
    lengths add up to the positions.  They are added up in groups, as every step
    copies what its group has so far.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = once(found, lambda found: F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("found")))
    groups = once(pairs, lambda pairs: F.transform(F.sequence(F.lit(0), F.floor(F.size(pairs) / GROUP).cast("int")), lambda k: F.slice(pairs, k * GROUP + 1, GROUP)))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["found"])
        item = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(item)).alias("out"))

    def place(groups: Column) -> Column:
        width = lambda group: F.aggregate(group, F.lit(0), lambda total, pair: total + pair["gap"] + F.length(pair["found"]))
        begins = F.aggregate(groups, F.array(F.lit(0)), lambda begins, group: F.concat(begins, F.array(F.element_at(begins, -1) + width(group))))
        none = F.array().cast("array<struct<start:int,end:int,found:string>>")
        placed = lambda group, at: F.aggregate(group, F.struct(at.alias("at"), none.alias("out")), step, lambda state: state["out"])
        return F.flatten(F.zip_with(groups, F.slice(begins, 1, F.size(groups)), placed))

    return once(groups, place)


def parts(text: Column, kind: str) -> Column:
    """The parts of one kind, those too short left out."""
    if kind in WEAK:
        pattern, role = WEAK[kind]
        kept = matches(text, pattern)
    else:
        pattern, least, role = STRONG[kind]
        value = (lambda m: F.regexp_extract(m["found"], pattern, 2)) if kind == "assign" else (lambda m: m["found"])
        kept = F.filter(matches(text, pattern), lambda m: F.length(value(m)) >= least)
    fields = lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(role).alias("role"))
    return F.when(text.rlike(pattern), F.transform(kept, fields)).otherwise(F.array().cast(PART))


def overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def linked(rows: DataFrame, scope: int = SCOPE) -> DataFrame:
    """row, linked: of each row's ``weak`` parts, those that a part of ``strong``
    or ``weak`` completes within ``scope`` characters."""
    cell = lambda at: F.floor(at / (2 * scope)).cast("int")
    weak = rows.select("row", F.explode("weak").alias("part")).select("row", "part", F.explode(F.sequence(cell(F.col("part.start") - scope), cell(F.col("part.end") + scope))).alias("cell"))
    near = rows.where(F.size("weak") > 0).select("row", F.explode(F.concat("strong", "weak")).alias("other"))
    near = near.select("row", "other", F.explode(F.sequence(cell(F.col("other.start")), cell(F.col("other.end")))).alias("cell"))
    completes = F.lit(False)
    for role, others in COMPLEMENTS.items():
        completes = completes | ((F.col("part.role") == role) & F.col("other.role").isin(others))
    close = (F.col("other.start") <= F.col("part.end") + scope) & (F.col("other.end") >= F.col("part.start") - scope)
    # An identifier that is itself the assigned value does not complete it.
    access = F.lit(KINDS.index("weak_access"))
    itself = ((F.col("part.rank") == access) | (F.col("other.rank") == access)) & overlap(F.col("part"), F.col("other"))
    return weak.join(near, ["row", "cell"]).where(completes & close & ~itself).groupBy("row").agg(F.collect_set("part").alias("linked"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs``: doc_id, strong, linked.

    Both are arrays of (start, end, kind) by start, then kind; positions count
    code points and ``end`` is exclusive.  ``strong`` holds the parts reported
    wherever they stand, ``linked`` the weak parts that another part completes.
    A NULL text is empty and has neither.  No rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.concat(*(parts(text, kind) for kind in STRONG)).alias("strong"),
        F.concat(*(parts(text, kind) for kind in WEAK)).alias("weak"),
    )
    ranks = F.create_map(*(F.lit(KINDS.index(kind)) for pair in BELOW.items() for kind in pair))
    covered = lambda part: F.exists("strong", lambda s: s["rank"].eqNullSafe(F.try_element_at(ranks, part["rank"])) & overlap(s, part))
    rows = rows.withColumn("weak", F.filter("weak", lambda part: ~covered(part)))
    rows = stored(rows, "secrets")
    named = lambda column: F.transform(
        F.array_sort(F.transform(F.coalesce(column, F.array().cast(PART)), lambda p: F.struct(p["start"].alias("start"), p["rank"].alias("rank"), p["end"].alias("end")))),
        lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), F.element_at(F.array(*map(F.lit, KINDS)), p["rank"] + 1).alias("kind")),
    )
    return rows.join(linked(rows, scope), "row", "left").select("doc_id", named(F.col("strong")).alias("strong"), named(F.col("linked")).alias("linked"))
