"""How full workshops are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400_000_000
_HOUR = 3_600_000_000


def dealer_workshop_occupancy(visits: DataFrame, end: str) -> DataFrame:
    """Per dealer and UTC date: visits present, the most at one moment, and their hours.

    A visit is present from its open time until just before its close time, or
    before ``end`` while it has none. Arrivals and departures of the same moment
    are netted first, so a visit that follows another does not add to it.
    """
    opens, closes = F.unix_micros("service_open_timestamp"), F.unix_micros(F.coalesce("service_close_timestamp", F.lit(end).cast("timestamp")))
    present = visits.where(~F.col("service_status").eqNullSafe("CANCELLED")).select("dealer_id", opens.alias("opens"), closes.alias("closes"))
    days = F.sequence(F.floor(F.col("opens") / _DAY), F.floor((F.col("closes") - 1) / _DAY))
    stays = present.where("opens < closes").withColumn("day", F.explode(days))
    stays = stays.select(
        "dealer_id", "day", F.greatest("opens", F.col("day") * _DAY).alias("opens"), F.least("closes", (F.col("day") + 1) * _DAY).alias("closes")
    )
    arrival = F.struct(F.col("opens").alias("moment"), F.lit(1).alias("change"), (F.col("closes") - F.col("opens")).alias("time"))
    departure = F.struct(F.col("closes").alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("time"))
    moments = (
        stays.select("dealer_id", "day", F.inline(F.array(arrival, departure)))
        .groupBy("dealer_id", "day", "moment")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("arrivals"), F.sum("time").alias("time"))
    )
    so_far = Window.partitionBy("dealer_id", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    return (
        moments.withColumn("present", F.sum("change").over(so_far))
        .groupBy("dealer_id", F.date_from_unix_date(F.col("day").cast("int")).alias("workshop_date"))
        .agg(
            F.sum("arrivals").alias("visit_count"), F.max("present").alias("peak_count"), (F.sum("time") / _HOUR).alias("occupied_hours")
        )
    )
