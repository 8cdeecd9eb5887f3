"""Approximate answers in one bounded-memory pass.

- Distinct contributors: HyperLogLog++ (``approx_count_distinct``), whose
  registers merge independently of row order and partitioning.
- Frequent amenity values: a sketch that keeps count of a fixed number of
  values per task (``approx_top_k``), whose counts are off by a bounded share of
  all rows.
- Contribution quantiles: Greenwald-Khanna (``percentile_approx``), whose rank
  error is at most n / accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.functions import as_long
from mapledger.operators.contributors import contributions_per_user
from mapledger.operators.current import all_contributors
from mapledger.operators.shaping import element_tags
from mapledger.sources.tables import Extracts


def approx_distinct_contributors(ex: Extracts, rsd: float = 0.01) -> DataFrame:
    """est_contributors over every node and way row; NULL uid is one value."""
    uids = ex.nodes.select(as_long("uid").alias("uid")).unionByName(ex.ways.select(as_long("uid").alias("uid")))
    return uids.agg(
        (
            F.approx_count_distinct("uid", rsd)
            + F.coalesce(F.max(F.col("uid").isNull().cast("int")), F.lit(0))
        )
        .cast("bigint")
        .alias("est_contributors")
    )


#: Values that a frequency sketch keeps count of; with so many its counts are
#: off by less than a thousandth of all rows.
TRACKED = 10_000


def frequent_values(values: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """value, est_tags for values of a one-column frame ``value``.

    Every value with a true share of at least ``support`` appears, none below
    ``support - error`` does, and each estimate is within ``error`` of the
    true share.  NULL is no value."""
    least = support - error / 2
    top = F.expr(f"approx_top_k(value, {math.ceil(1 / least)}, {TRACKED})")
    found = values.agg(F.count("value").alias("total"), top.alias("top")).select("total", F.inline("top"))
    return found.where(F.col("count") >= least * F.col("total")).select(F.col("item").alias("value"), F.col("count").alias("est_tags"))


def approx_top_amenities(ex: Extracts) -> DataFrame:
    """value, est_tags of frequent amenity values over every node and way row."""
    tags = element_tags(ex.nodes, keep_file=False).unionByName(element_tags(ex.ways, keep_file=False))
    return frequent_values(tags.where(F.col("key") == "amenity").select("value"))


def approx_contribution_quantiles(
    ex: Extracts, ps: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """p, est_value: approximate quantiles of contributions per contributor."""
    per_user = contributions_per_user(all_contributors(ex))
    q = per_user.agg(F.percentile_approx("num_contributions", list(ps), accuracy).alias("q"))
    return q.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(p).cast("double").alias("p"), F.col("q")[i].cast("bigint").alias("est_value"))
                    for i, p in enumerate(ps)
                ]
            )
        )
    )
