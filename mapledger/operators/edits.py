"""When contributors edited, and what the map looked like to them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapledger.functions import as_double, as_long, edit_time
from mapledger.operators.current import current_way_rows
from mapledger.sources.tables import Extracts

#: The longest pause within a session.  Sessions are put together from clock
#: hours, within which no pause can be longer.
PAUSE = timedelta(hours=1)


def edit_sessions(ex: Extracts) -> DataFrame:
    """uid, started, ended, num_edits: the times during which a contributor never
    paused for more than an hour.

    An edit is a contributor, element and edit time, in however many rows and
    files it is found.  Edits are first counted by the hour, so that even the
    busiest contributor is a short list when sessions are told apart.  Rows
    without a readable uid or time are left out.
    """
    rows = None
    for kind, table in (("node", ex.nodes), ("way", ex.ways), ("relation", ex.relations)):
        own = table.select(as_long("uid").alias("uid"), F.lit(kind).alias("kind"), "id", edit_time("timestamp").alias("at"))
        rows = own if rows is None else rows.unionByName(own)
    edits = rows.where("uid IS NOT NULL AND at IS NOT NULL").distinct()
    hours = edits.groupBy("uid", F.to_date("at").alias("day"), F.hour("at").alias("hour"))
    hours = hours.agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("edits"))
    own = Window.partitionBy("uid").orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(own) + F.lit(PAUSE), F.lit(True))
    sessions = hours.withColumn("starts", starts).withColumn("session", F.count_if("starts").over(own))
    return sessions.groupBy("uid", "session").agg(F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("edits").alias("num_edits")).drop("session")


def way_shape_when_edited(ex: Extracts) -> DataFrame:
    """id, position, node_id, edited, version, lat, lon: every entry of every
    current way's list with the node as it was when the way was last edited.

    That is the node's latest state in any file that is not younger than the way's
    edit; of states of the same time the one with the greatest version, then the
    greatest file name.  The last four are NULL where no state is old enough or
    the way's time cannot be read.
    """
    # In this order the greatest state is the latest.
    state = F.struct(edit_time("timestamp").alias("edited"), F.coalesce(as_long("version"), F.lit(-(2**63))).alias("order"), "file", as_long("version").alias("version"), as_double("lat").alias("lat"), as_double("lon").alias("lon"))
    states = ex.nodes.select(F.col("id").alias("node_id"), state.alias("state")).where("state.edited IS NOT NULL").groupBy("node_id").agg(F.collect_set("state").alias("states"))
    ways = current_way_rows(ex, ["nd", "timestamp"]).select("id", edit_time("timestamp").alias("saved"), F.posexplode("nd").alias("position", "node_id"))
    known = F.array_max(F.filter("states", lambda s: s["edited"] <= F.col("saved")))
    found = ways.join(states, "node_id", "left").select("id", F.col("position").cast("bigint").alias("position"), "node_id", known.alias("state"))
    return found.select("id", "position", "node_id", *(f"state.{c}" for c in ("edited", "version", "lat", "lon")))

