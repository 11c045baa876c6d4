"""Quarantine, the per-run quality report and the reject-rate gate.

All three are small aggregations or projections of the tagged feeds from
``operators.cleaning``; the report is four one-row aggregates unpivoted to
sixteen rows, so nothing but those few counts ever reaches the driver.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.cleaning import (
    DUPLICATE,
    MALFORMED_RECORD,
    check_telemetry,
    for_date,
    record_json,
    tag_dealers,
    tag_service_events,
    tag_telemetry,
    tag_vehicles,
)
from fleetlake.schemas import DATA_QUALITY_REPORT, REJECTS
from fleetlake.session import RunContext

# Dataset names, in report order.
TELEMETRY = "telemetry"
SERVICE_EVENTS = "service_events"
VEHICLES = "vehicles"
DEALERS = "dealers"
DATASETS = (TELEMETRY, SERVICE_EVENTS, VEHICLES, DEALERS)

# Report metrics, in report order.
METRICS = ("input_rows", "valid_rows", "rejected_rows", "duplicate_rows")
DEFAULT_MAX_REJECT_RATE = 0.10


def tag_batch(
    telemetry: DataFrame, service_visits: DataFrame, vehicles: DataFrame, dealers: DataFrame, business_date: str,
    epoch_millis: bool = False,
) -> dict[str, DataFrame]:
    """Tag one business date's input records of the four vehicle feeds.

    The dealer list is not dated, so every run reads all of it.
    """
    return {
        TELEMETRY: tag_telemetry(for_date(telemetry, business_date), epoch_millis),
        SERVICE_EVENTS: tag_service_events(for_date(service_visits, business_date)),
        VEHICLES: tag_vehicles(for_date(vehicles, business_date)),
        DEALERS: tag_dealers(dealers),
    }


def rejects_of(tagged: DataFrame, dataset_name: str, ctx: RunContext) -> DataFrame:
    """Rejected records of one tagged feed as reject rows (raw text kept as JSON)."""
    return tagged.where(F.col("reject_reason").isNotNull()).select(
        F.lit(dataset_name).alias("dataset_name"),
        F.col("reject_reason"),
        record_json(tagged).alias("record_json"),
        F.lit(ctx.run_id).alias("pipeline_run_id"),
        F.lit(ctx.run_ts).cast("timestamp").alias("rejected_at"),
        F.lit(ctx.business_date).alias("business_date"),
    )


def quarantine_rejects(tagged: dict[str, DataFrame], ctx: RunContext) -> DataFrame:
    """Every rejected record of the run, in one table shared by all datasets."""
    frames = [rejects_of(tagged[name], name, ctx) for name in DATASETS if name in tagged]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def malformed_records(tagged: DataFrame, dataset_name: str) -> DataFrame:
    """Records that do not fit their file's header, with their text exactly as written."""
    return tagged.where(F.col("reject_reason") == F.lit(MALFORMED_RECORD)).select(
        F.lit(dataset_name).alias("dataset_name"),
        F.regexp_extract("_raw.source_file", r"([^/]+)$", 1).alias("source_file"),
        "reject_reason",
        "record_text",
    )


def rejects_table_rows(rejects: DataFrame) -> DataFrame:
    """Reject rows in the stored table's column order."""
    return rejects.select(*REJECTS.columns)


def dataset_counts(tagged: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset: input, rejected and duplicate record counts."""
    frames = []
    for name in DATASETS:
        if name not in tagged:
            continue
        frames.append(
            tagged[name].agg(
                F.lit(name).alias("dataset_name"),
                F.count(F.lit(1)).alias("input_rows"),
                F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"),
                F.count_if(F.col("reject_reason") == F.lit(DUPLICATE)).alias("duplicate_rows"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _within_limit(rejected, total, max_rate: float):
    # Exact decimal comparison, so that 10 rejects in 100 rows pass at 0.10.
    limit = F.lit(Decimal(str(max_rate))).cast("decimal(20,10)")
    return rejected.cast("decimal(38,0)") <= limit * total.cast("decimal(28,0)")


def data_quality_report(
    tagged: dict[str, DataFrame], ctx: RunContext, max_rate: float = DEFAULT_MAX_REJECT_RATE
) -> DataFrame:
    """Per dataset and metric, the run's row counts with a PASS, WARN or FAIL status."""
    counts = dataset_counts(tagged)
    status = (
        F.when(~_within_limit(F.col("rejected_rows"), F.col("input_rows"), max_rate), F.lit("FAIL"))
        .when((F.col("rejected_rows") > 0) | (F.col("input_rows") == 0), F.lit("WARN"))
        .otherwise(F.lit("PASS"))
    )
    wide = counts.select(
        "dataset_name",
        "input_rows",
        (F.col("input_rows") - F.col("rejected_rows")).alias("valid_rows"),
        "rejected_rows",
        "duplicate_rows",
        status.alias("status"),
    )
    long = wide.unpivot(["dataset_name", "status"], list(METRICS), "metric_name", "metric_value")
    return long.select(
        "dataset_name",
        "metric_name",
        F.col("metric_value").cast("bigint").alias("metric_value"),
        "status",
        F.lit(ctx.business_date).alias("business_date"),
        F.lit(ctx.run_id).alias("pipeline_run_id"),
        F.lit(ctx.run_ts).cast("timestamp").alias("reported_at"),
    ).select(*DATA_QUALITY_REPORT.columns)


def reject_rate_gate(report: DataFrame, max_rate: float = DEFAULT_MAX_REJECT_RATE) -> DataFrame:
    """Per dataset: input and rejected rows, the reject rate and whether it is within the limit."""
    wide = (
        report.groupBy("dataset_name")
        .agg(
            F.max(F.when(F.col("metric_name") == "input_rows", F.col("metric_value"))).alias("input_rows"),
            F.max(F.when(F.col("metric_name") == "rejected_rows", F.col("metric_value"))).alias("rejected_rows"),
        )
    )
    rate = F.when(F.col("input_rows") > 0, F.col("rejected_rows") / F.col("input_rows"))
    passed = (F.col("input_rows") == 0) | _within_limit(F.col("rejected_rows"), F.col("input_rows"), max_rate)
    return wide.select(
        "dataset_name",
        F.col("input_rows").cast("bigint"),
        F.col("rejected_rows").cast("bigint"),
        rate.cast("double").alias("reject_rate"),
        passed.alias("passed"),
    )


class RejectRateExceeded(RuntimeError):
    """Raised when a dataset's reject rate is above the run's limit."""


def enforce_gate(gate: DataFrame) -> None:
    """Raise when any dataset failed; collects only the (four) gate rows."""
    failed = [r["dataset_name"] for r in gate.where(~F.col("passed")).select("dataset_name").collect()]
    if failed:
        raise RejectRateExceeded(f"reject rate above the limit for: {', '.join(sorted(failed))}")


def reject_reason_breakdown(
    telemetry: DataFrame, service_visits: DataFrame, vehicles: DataFrame, dealers: DataFrame
) -> DataFrame:
    """Rejected records per business date, dataset and reason, for every telemetry batch date.

    The three dated feeds are tagged for all dates at once (their duplicate
    windows are partitioned by business date). The dealer list is read by every
    run, so its per-reason counts (at most one row per reason) are attached to
    each date as a scalar array rather than joined.
    """
    dated = [
        (TELEMETRY, tag_telemetry(telemetry)),
        (SERVICE_EVENTS, tag_service_events(service_visits)),
        (VEHICLES, tag_vehicles(vehicles)),
    ]
    dates = telemetry.select("business_date").distinct()
    parts = []
    for name, tagged in dated:
        parts.append(
            tagged.where(F.col("reject_reason").isNotNull())
            .join(dates, "business_date", "left_semi")
            .groupBy("business_date", "reject_reason")
            .agg(F.count(F.lit(1)).alias("reject_count"))
            .withColumn("dataset_name", F.lit(name))
        )
    dealer_counts = (
        tag_dealers(dealers)
        .where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("reject_count"))
        .select(F.collect_list(F.struct("reject_reason", "reject_count")).alias("r"))
        .scalar()
    )
    per_date_dealers = dates.select("business_date", F.inline(dealer_counts)).withColumn("dataset_name", F.lit(DEALERS))
    parts.append(per_date_dealers)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("business_date", "dataset_name", "reject_reason", F.col("reject_count").cast("bigint"))


def invalid_value_profile(telemetry: DataFrame) -> DataFrame:
    """Which raw values break which reading field, across all batches.

    For every present but unusable sensor number, severity word or market
    code of a reading rejected as ``invalid_value``: the field, the trimmed
    raw value, how many readings sent it, and the first and last batch date.
    Feed owners use it to fix senders; counts are aggregated before any
    value list is built, so a value sent a million times is one row.
    """
    from fleetlake.functions import clean_text, parse_finite_double, upper_text
    from fleetlake.operators.cleaning import COUNTRY_PATTERN, SEVERITY_LEVELS
    from fleetlake.schemas import SENSOR_COLUMNS

    tagged = check_telemetry(telemetry).where(F.col("reject_reason") == "invalid_value")
    checks = []
    for c in SENSOR_COLUMNS:
        text = clean_text(F.col(f"_raw.{c}"))
        checks.append(F.struct(F.lit(c).alias("field"), F.when(text.isNotNull() & parse_finite_double(text).isNull(), text).alias("value")))
    sev = upper_text(F.col("_raw.severity"))
    checks.append(F.struct(F.lit("severity").alias("field"), F.when(sev.isNotNull() & ~sev.isin(SEVERITY_LEVELS), clean_text(F.col("_raw.severity"))).alias("value")))
    ctry = upper_text(F.col("_raw.country"))
    checks.append(F.struct(F.lit("country").alias("field"), F.when(ctry.isNotNull() & ~ctry.rlike(COUNTRY_PATTERN), clean_text(F.col("_raw.country"))).alias("value")))
    exploded = tagged.select("business_date", F.inline(F.array(*checks))).where(F.col("value").isNotNull())
    return exploded.groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("business_date").alias("first_business_date"),
        F.max("business_date").alias("last_business_date"),
    )
