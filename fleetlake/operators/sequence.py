"""Ordered, per-key running maxima that do not put a hot key in one task.

A plain ``Window.partitionBy(vin).orderBy(ts)`` sends every reading of a
vehicle to one task; a fleet test car that sends a tenth of all readings
would then make one task read a tenth of the data. Here the window is
partitioned by (key, time bucket) instead, and what earlier buckets
contribute is carried in from a small per-(key, bucket) table whose own
window has one row per bucket. Both steps are exact.

The running maximum covers lags ("latest earlier time"), last-known values
(as a max over a struct led by the time) and as-of joins (union the two
sides and take the running max of the struct that is set only on one side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import checkpointed

DEFAULT_BUCKET_SECONDS = 3600


def running_max(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    value: Column,
    out_col: str,
    inclusive: bool,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out_col``: the max of ``value`` over rows of the same ``keys`` whose
    ``time_col`` is earlier than (or, if ``inclusive``, at most) the row's time.

    NULL values are ignored; the result is NULL when no such row has a value.
    """
    micros = F.unix_micros(F.col(time_col))
    bucket_us = bucket_seconds * 1_000_000
    staged = df.withColumns(
        {
            "_t_us": micros,
            "_bucket": F.floor(micros / F.lit(bucket_us)),
            "_val": value,
        }
    )
    upper = 0 if inclusive else -1
    # Read twice below: stored, so that what leads to these rows runs once.
    staged = checkpointed(staged)
    within = Window.partitionBy(*keys, "_bucket").orderBy("_t_us").rangeBetween(Window.unboundedPreceding, upper)
    per_bucket = staged.groupBy(*keys, "_bucket").agg(F.max("_val").alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.max("_bucket_max").over(earlier)).select(
        *[F.col(k).alias(f"_ck_{k}") for k in keys], F.col("_bucket").alias("_ck_bucket"), "_carry"
    )
    staged = staged.withColumn("_within", F.max("_val").over(within))
    cond = [staged[k].eqNullSafe(carry[f"_ck_{k}"]) for k in keys] + [staged["_bucket"] == carry["_ck_bucket"]]
    joined = staged.join(carry, cond, "left")
    return joined.withColumn(out_col, F.greatest(F.col("_within"), F.col("_carry"))).drop(
        "_t_us", "_bucket", "_val", "_within", "_carry", "_ck_bucket", *[f"_ck_{k}" for k in keys]
    )
