"""Groups of diagnostic trouble codes that repeatedly occur together.

Two codes are linked when both occur on the same vehicle and day on at least
``min_support`` distinct vehicle-days; groups are the connected components of
the links.

Pair supports come from a self-join of the *distinct* (vin, day, code) rows on
(vin, day), immediately reduced by a partial aggregation in the same stage, so
only per-task pair counts are shuffled. The number of pairs a vehicle-day
contributes is bounded by the square of the distinct codes it reported, which
is limited by the code vocabulary, not by the number of readings; a vehicle
that sends many readings spreads over its days.

Groups come from the shared component search, which runs until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.components import connected_components


def code_links(fleet: DataFrame, min_support: int = 3) -> DataFrame:
    """(code_a, code_b, support) for code_a < code_b with support >= ``min_support``."""
    occ = fleet.where(F.col("dtc_code").isNotNull()).select("vin", "event_date", "dtc_code").distinct()
    a = occ.select("vin", "event_date", F.col("dtc_code").alias("code_a"))
    b = occ.select("vin", "event_date", F.col("dtc_code").alias("code_b"))
    pairs = a.join(b, ["vin", "event_date"]).where(F.col("code_a") < F.col("code_b"))
    return (
        pairs.groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= min_support)
    )


def dtc_cooccurrence_groups(fleet: DataFrame, min_support: int = 3) -> DataFrame:
    """One row per code: its group's least code and the group's size."""
    codes = fleet.where(F.col("dtc_code").isNotNull()).select(F.col("dtc_code").alias("node")).distinct()
    links = code_links(fleet, min_support).select(F.col("code_a").alias("src"), F.col("code_b").alias("dst"))
    grouped = connected_components(links)
    labels = codes.join(grouped, "node", "left").select(
        "node", F.coalesce("component", "node").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("dtc_code"), F.col("label").alias("group_code"), F.col("group_size").cast("bigint")
    )
