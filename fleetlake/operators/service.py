"""Service visit state, registry history and dealer analyses across business dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import utc_date
from fleetlake.operators.cleaning import VEHICLE_ATTRIBUTES, kept_service_events, kept_vehicles
from fleetlake.operators.ranking import top_k_per_group

VISIT_STATE_COLUMNS = [
    "service_id", "vin", "dealer_id", "service_open_timestamp", "service_close_timestamp", "service_type",
    "warranty_flag", "labor_hours", "parts_cost", "service_duration_hours", "service_status",
]


def kept_visits_all_dates(raw_visits: DataFrame) -> DataFrame:
    """Each business date's clean visits (one kept copy per service_id and date)."""
    return kept_service_events(raw_visits)


def merge_visit_state(kept_visits: DataFrame) -> DataFrame:
    """Upsert dated visit records into one row per service_id.

    A later business date replaces the earlier record entirely. Expressed as an
    aggregation (max over a struct led by the date), which is idempotent:
    replaying a date gives the same state.
    """
    latest = F.max(F.struct(F.col("business_date").alias("_bd"), *[F.col(c) for c in VISIT_STATE_COLUMNS[1:]]))
    state = kept_visits.groupBy("service_id").agg(
        latest.alias("_s"), F.min("business_date").alias("first_business_date")
    )
    return state.select(
        "service_id",
        *[F.col(f"_s.{c}").alias(c) for c in VISIT_STATE_COLUMNS[1:]],
        "first_business_date",
        F.col("_s._bd").alias("last_business_date"),
    )


def merged_visit_state(state: DataFrame | None, raw_visits: DataFrame) -> DataFrame:
    """``state`` after the visits of further business dates; merging a date again changes nothing."""
    new = merge_visit_state(kept_visits_all_dates(raw_visits))
    if state is None:
        return new
    latest = F.max(F.struct("last_business_date", *VISIT_STATE_COLUMNS[1:])).alias("_s")
    merged = state.unionByName(new).groupBy("service_id").agg(latest, F.min("first_business_date").alias("_first"))
    return merged.select("service_id", "_s.*", "_first").withColumnRenamed("_first", "first_business_date").select(*new.columns)


def service_visit_current_state(raw_visits: DataFrame) -> DataFrame:
    return merge_visit_state(kept_visits_all_dates(raw_visits))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def vehicle_registry_history(raw_vehicles: DataFrame) -> DataFrame:
    """A dated version history (valid_from, valid_to) of each vehicle's attributes.

    One kept record per vin and business date; consecutive records with equal
    attributes form one version. The window is per vin over its business dates
    only, so its size is bounded by the number of dates, not of readings.
    """
    return _registry_versions(kept_vehicles(raw_vehicles))


def merged_registry_history(history: DataFrame | None, raw_vehicles: DataFrame) -> DataFrame:
    """``history`` after the records of later business dates, closing the versions they replace.

    Every stored version counts as a record of the date it begins on, so merging
    a date again changes nothing. Dates must first arrive in order.
    """
    kept = kept_vehicles(raw_vehicles).select("vin", "business_date", *VEHICLE_ATTRIBUTES)
    if history is not None:
        begun = F.date_format("valid_from", "yyyy-MM-dd").alias("business_date")
        kept = kept.unionByName(history.select("vin", begun, *VEHICLE_ATTRIBUTES)).distinct()
    return _registry_versions(kept)


def _registry_versions(kept: DataFrame) -> DataFrame:
    w = Window.partitionBy("vin").orderBy("business_date")
    prev = F.struct(*[F.lag(c).over(w).alias(c) for c in VEHICLE_ATTRIBUTES])
    cur = F.struct(*[F.col(c) for c in VEHICLE_ATTRIBUTES])
    changed = F.when(F.row_number().over(w) == 1, F.lit(1)).when(~_same(prev, cur), F.lit(1)).otherwise(F.lit(0))
    staged = kept.select("vin", "business_date", *VEHICLE_ATTRIBUTES, changed.alias("_new"))
    staged = staged.withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = staged.groupBy("vin", "_version").agg(
        F.min("business_date").alias("_from"),
        F.min_by(F.struct(*[F.col(c) for c in VEHICLE_ATTRIBUTES]), F.col("business_date")).alias("_a"),
    )
    wv = Window.partitionBy("vin").orderBy("_version")
    out = versions.select(
        "vin",
        *[F.col(f"_a.{c}").alias(c) for c in VEHICLE_ATTRIBUTES],
        F.to_date("_from").alias("valid_from"),
        F.to_date(F.lead("_from").over(wv)).alias("valid_to"),
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def dealer_visit_ranking(visit_state: DataFrame, dealers: DataFrame, k: int = 5) -> DataFrame:
    """Busiest ``k`` dealers per region by visits, with their warranty visits."""
    joined = visit_state.select("dealer_id", "warranty_flag").join(
        dealers.select("dealer_id", "dealer_name", "region"), "dealer_id", "left"
    )
    per = joined.groupBy("region", "dealer_id", "dealer_name").agg(
        F.count(F.lit(1)).alias("visit_count"), F.count_if(F.col("warranty_flag")).alias("warranty_visit_count")
    )
    ranked = top_k_per_group(
        per, ["region"], [F.col("visit_count").desc(), F.col("dealer_id").asc_nulls_last()], ["dealer_id"], k
    )
    return ranked.select("region", "dealer_id", "dealer_name", "visit_count", "warranty_visit_count", "rank")


def approx_service_duration_quantiles(visit_state: DataFrame, dealers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of visit duration per dealer tier and service type."""
    q = F.percentile_approx("service_duration_hours", [0.5, 0.9], accuracy)
    return (
        visit_state.where(F.col("service_duration_hours").isNotNull())
        .join(dealers.select("dealer_id", "dealer_tier"), "dealer_id", "left")
        .groupBy("dealer_tier", "service_type")
        .agg(F.count(F.lit(1)).alias("visit_count"), q.alias("_q"))
        .select("dealer_tier", "service_type", "visit_count", F.col("_q")[0].alias("median_hours"), F.col("_q")[1].alias("p90_hours"))
    )


OPEN_STATUSES = ["OPEN", "IN_PROGRESS"]


def open_visit_backlog(visit_state: DataFrame, dealers: DataFrame) -> DataFrame:
    """Visits still open or in progress in the latest state, per dealer, with their age.

    Age is measured at the end of the latest business date seen in the state
    (00:00 UTC of the next day), so the report is reproducible for a given feed.
    """
    as_of = visit_state.agg(F.max("last_business_date").alias("_last")).select(
        F.timestamp_micros(
            (F.unix_date(F.to_date("_last")).cast("bigint") + F.lit(1)) * F.lit(86_400_000_000)
        ).alias("as_of")
    )
    open_visits = visit_state.where(F.col("service_status").isin(OPEN_STATUSES))
    hours = (F.unix_micros(F.col("as_of")) - F.unix_micros("service_open_timestamp")) / F.lit(3_600_000_000.0)
    with_age = open_visits.withColumn("as_of", as_of.scalar())
    return (
        with_age.withColumn("_age_hours", hours)
        .join(dealers.select("dealer_id", "dealer_name", "region"), "dealer_id", "left")
        .groupBy("region", "dealer_id", "dealer_name")
        .agg(
            F.count(F.lit(1)).alias("open_visit_count"),
            F.count_if(F.col("service_status") == "IN_PROGRESS").alias("in_progress_count"),
            F.min("service_open_timestamp").alias("oldest_open_timestamp"),
            F.avg("_age_hours").alias("avg_age_hours"),
            F.max("_age_hours").alias("max_age_hours"),
            F.max("as_of").alias("as_of"),
        )
    )


def dealer_repeat_visits(visit_state: DataFrame, days: int = 30) -> DataFrame:
    """Closed visits after which the vehicle came back to the same dealer within ``days`` days.

    Time is cut into periods of ``days`` days, so a visit's window ends in the period
    after the one it starts in. Each period keeps its last opening and the first of the
    next one, which settle every window that starts in it: a visit meets one row.
    """
    pair, opened, closed_at = ["vin", "dealer_id"], F.col("service_open_timestamp"), F.col("service_close_timestamp")

    def period(at: Column) -> Column:
        return F.floor(F.unix_micros(at) / F.lit(days * 86_400_000_000))

    at_dealers = visit_state.where(F.col("dealer_id").isNotNull())
    openings = (
        at_dealers.groupBy(*pair, opened.alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*pair, period(F.col("at")).alias("period"))
        .agg(F.min("at").alias("first"), F.max(F.struct("at", "n")).alias("last"))
    )
    own = F.struct("period", F.lit(None).cast("timestamp").alias("next"), "last")
    before = F.struct((F.col("period") - 1).alias("period"), F.col("first").alias("next"), F.lit(None).alias("last"))
    around = (
        openings.select(*pair, F.inline(F.array(own, before)))
        .groupBy(*pair, "period")
        .agg(F.max("next").alias("next"), F.max("last").alias("last"))
    )
    closed = at_dealers.where((F.col("service_status") == "CLOSED") & closed_at.isNotNull()).select(
        "service_type", *pair, closed_at.alias("start"), period(closed_at).alias("period"),
        (closed_at + F.expr(f"INTERVAL '{24 * days}' HOUR")).alias("stop"), (opened == closed_at).cast("int").alias("itself"),
    )
    # The visit's own opening is in its window only if it closed at that very time.
    from_start = (F.col("last.at") > F.col("start")) | (
        (F.col("last.at") == F.col("start")) & (F.col("last.n") > F.col("itself"))
    )
    returned = F.coalesce(from_start, F.lit(False)) | F.coalesce(F.col("next") <= F.col("stop"), F.lit(False))
    return (
        closed.join(around, [*pair, "period"], "left")
        .withColumn("returned", returned)
        .groupBy("dealer_id", "service_type")
        .agg(
            F.count(F.lit(1)).alias("closed_visit_count"),
            F.count_if("returned").alias("returned_visit_count"),
            F.count_distinct(F.when(F.col("returned"), F.col("vin"))).alias("returned_vehicle_count"),
        )
    )


def warranty_claim_audit(visit_state: DataFrame, vehicles: DataFrame, warranty_months: int = 36) -> DataFrame:
    """Visits charged to warranty that opened outside the vehicle's warranty period.

    The period starts on warranty_start_date and ends ``warranty_months`` later;
    the end date itself is not covered.
    """
    day, start = F.col("service_date"), F.col("warranty_start_date")
    finding = (
        F.when(start.isNull(), "no_start_date")
        .when(day < start, "before_start")
        .when(day >= F.add_months(start, warranty_months), "after_end")
    )
    return (
        visit_state.where(F.col("warranty_flag"))
        .withColumn("service_date", utc_date("service_open_timestamp"))
        .join(vehicles.select("vin", "warranty_start_date"), "vin", "left")
        .withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
        .select("service_id", "vin", "dealer_id", "service_date", "warranty_start_date", "parts_cost", "finding")
    )
