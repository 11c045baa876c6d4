"""Typing, validation and de-duplication of the raw feeds.

Each ``tag_*`` function returns every input record with its cleaned, typed
fields, a ``_raw`` struct of the record as received and ``reject_reason``:
the first rule the record breaks, ``duplicate`` for a valid record that is not
the kept copy of its key, or NULL for a clean record. Clean tables, the
quarantine and the quality report are all projections of that one tagged
DataFrame, so the row-conservation law (input = clean + rejected) holds by
construction.

Duplicates are resolved with a window partitioned by the business key (plus
the business date), ordered by the remaining cleaned columns with NULLs last.
The key includes the event time, so even a vehicle that sends a large share of
all readings spreads over many window partitions. Invalid records often share a
missing key: ``tag_*`` spreads them by a hash of the whole record, and the
``kept_*`` functions, which return clean records only, drop them before the
shuffle. ``check_*`` applies the rules alone, without looking for duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import (
    clean_text,
    hours_between,
    parse_decimal,
    parse_epoch_millis,
    parse_finite_double,
    parse_flag,
    parse_int,
    parse_iso_date,
    parse_utc_timestamp,
    parse_whole_number,
    upper_text,
    utc_date,
)
from fleetlake.schemas import (
    CLEAN_SALES,
    conform_to_schema,
    RAW_DEALER_COLUMNS,
    RAW_SALES_COLUMNS,
    RAW_SERVICE_COLUMNS,
    RAW_TELEMETRY_COLUMNS,
    RAW_VEHICLE_COLUMNS,
    SENSOR_COLUMNS,
    SERVICE_EVENTS_CLEAN,
    VEHICLE_TELEMETRY_CLEAN,
)
from fleetlake.session import RunContext

# Reject reasons, in the order they are checked.
MALFORMED_RECORD = "malformed_record"
MISSING_KEY = "missing_key"
INVALID_TIMESTAMP = "invalid_timestamp"
INVALID_VALUE = "invalid_value"
OUT_OF_RANGE = "out_of_range"
CLOSE_BEFORE_OPEN = "close_before_open"
DUPLICATE = "duplicate"

# Severity levels a reading may carry, after trimming and upper-casing.
SEVERITY_LEVELS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
# A market is a two-letter country code.
COUNTRY_PATTERN = r"^[A-Z]{2}\z"

TELEMETRY_KEY = ["vin", "event_timestamp", "dtc_code"]
TELEMETRY_ORDER = ["source_file", *SENSOR_COLUMNS, "severity", "country"]
SERVICE_ORDER = [
    "source_file", "vin", "dealer_id", "service_open_timestamp", "service_close_timestamp",
    "service_type", "warranty_flag", "labor_hours", "parts_cost", "service_status",
]
VEHICLE_ATTRIBUTES = [
    "model", "model_year", "powertrain", "production_plant", "warranty_start_date", "customer_region",
]
VEHICLE_ORDER = ["source_file", *VEHICLE_ATTRIBUTES]
DEALER_ORDER = ["dealer_name", "country", "region", "dealer_tier"]


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose condition is true, else NULL."""
    return F.coalesce(*[F.when(cond, F.lit(reason)) for reason, cond in rules])


def _present_but_invalid(text: Column, parsed: Column) -> Column:
    return text.isNotNull() & parsed.isNull()


def _received(df: DataFrame, columns: tuple[str, ...]) -> list[Column]:
    """The record as received; readers of files add ``record_text`` for records that do not fit their header."""
    raw = F.struct(*[F.col(c) for c in columns if c in df.columns]).alias("_raw")
    return [raw, *[F.col(c) for c in df.columns if c == "record_text"]]


def _with_reason(typed: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add ``reject_reason``: a record that does not fit its header breaks no other rule."""
    if "record_text" in typed.columns:
        rules = [(MALFORMED_RECORD, F.col("record_text").isNotNull()), *rules]
    return typed.withColumn("reject_reason", first_failure(rules))


def record_json(tagged: DataFrame) -> Column:
    """A tagged record as received: its fields, or the whole text where it has no fields."""
    fields = F.to_json("_raw", {"ignoreNullFields": "false"})
    if "record_text" not in tagged.columns:
        return fields
    return F.when(F.col("record_text").isNull(), fields).otherwise(F.to_json(F.struct("record_text")))


def _mark_duplicates(tagged: DataFrame, partition: list[str], order: list[Column]) -> DataFrame:
    """Turn valid records that are not the first of their key into ``duplicate``."""
    valid = F.col("reject_reason").isNull()
    invalid_record = F.when(~valid, F.xxhash64(*[c for c in ("_raw", "record_text") if c in tagged.columns]))
    w = Window.partitionBy(invalid_record, *partition).orderBy(*order)
    return tagged.withColumn(
        "reject_reason",
        F.when(valid & (F.row_number().over(w) > 1), F.lit(DUPLICATE)).otherwise(F.col("reject_reason")),
    )


def _nulls_last(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def _first_of_key(checked: DataFrame, partition: list[str], order: list[str], required: list[str]) -> DataFrame:
    """The valid records that ``_mark_duplicates`` would leave as they are.

    Only records without a ``required`` value are dropped before the shuffle: a filter on
    all rules would move below it and parse every value a second time. Valid records sort
    first, so the first one of a key is valid if any is.
    """
    valid = F.col("reject_reason").isNull()
    w = Window.partitionBy(*partition).orderBy(valid.desc(), *_nulls_last(order))
    present = checked.dropna(subset=required)
    # One shuffle on the business key serves this window and any later one across business dates.
    keyed = present.repartition(*[c for c in partition if c != "business_date"])
    return keyed.withColumn("_rn", F.row_number().over(w)).where((F.col("_rn") == 1) & valid).drop("_rn")


def check_telemetry(raw: DataFrame, epoch_millis: bool = False) -> DataFrame:
    """Type and validate raw readings; one row per input record.

    ``epoch_millis`` also accepts times of 13 digits, as milliseconds since 1970,
    to repair the batch of a sender that used them.
    """
    # As arrays: written out for each sensor, the parsing makes one method too long for the JVM to compile.
    texts = F.transform(F.array(*SENSOR_COLUMNS), clean_text)
    ts_text = clean_text("event_timestamp")
    ts = parse_utc_timestamp(ts_text)
    if epoch_millis:
        ts = F.coalesce(ts, parse_epoch_millis(ts_text))
    severity = upper_text("severity")
    country = upper_text("country")
    typed = raw.select(
        *_received(raw, RAW_TELEMETRY_COLUMNS),
        F.col("business_date"),
        F.col("source_file"),
        upper_text("vin").alias("vin"),
        ts.alias("event_timestamp"),
        ts_text.alias("_ts_text"),
        F.transform(texts, lambda t: F.struct(t.isNotNull().alias("sent"), parse_finite_double(t).alias("value"))).alias("_sensors"),
        upper_text("dtc_code").alias("dtc_code"),
        severity.alias("severity"),
        country.alias("country"),
    )
    typed = typed.withColumns({c: F.col("_sensors")[i]["value"] for i, c in enumerate(SENSOR_COLUMNS)})
    bad_number = F.exists("_sensors", lambda s: s["sent"] & s["value"].isNull())
    rules = [
        (MISSING_KEY, F.col("vin").isNull()),
        (INVALID_TIMESTAMP, F.col("event_timestamp").isNull()),
        (
            INVALID_VALUE,
            bad_number
            | (F.col("severity").isNotNull() & ~F.col("severity").isin(SEVERITY_LEVELS))
            | (F.col("country").isNotNull() & ~F.col("country").rlike(COUNTRY_PATTERN)),
        ),
        (OUT_OF_RANGE, F.col("odometer_km") < 0),
    ]
    checked = _with_reason(typed, rules).withColumn(
        "event_date", utc_date("event_timestamp")
    )
    return checked.drop("_ts_text", "_sensors")


def tag_telemetry(raw: DataFrame, epoch_millis: bool = False) -> DataFrame:
    """``check_telemetry`` with duplicates marked per business date."""
    checked = check_telemetry(raw, epoch_millis)
    return _mark_duplicates(checked, ["business_date", *TELEMETRY_KEY], _nulls_last(TELEMETRY_ORDER))


def kept_telemetry(raw: DataFrame) -> DataFrame:
    """Each business date's clean readings."""
    return _first_of_key(check_telemetry(raw), ["business_date", *TELEMETRY_KEY], TELEMETRY_ORDER, ["vin", "event_timestamp"])


def first_telemetry(raw: DataFrame) -> DataFrame:
    """Each reading's clean copy of the earliest business date, found in one pass over its copies."""
    return _first_of_key(
        check_telemetry(raw), TELEMETRY_KEY, ["business_date", *TELEMETRY_ORDER], ["vin", "event_timestamp"]
    )


def check_service_events(raw: DataFrame) -> DataFrame:
    """Type and validate raw service visit records; one row per input record."""
    open_text = clean_text("service_open_timestamp")
    close_text = clean_text("service_close_timestamp")
    flag_text = clean_text("warranty_flag")
    labor_text = clean_text("labor_hours")
    cost_text = clean_text("parts_cost")
    typed = raw.select(
        *_received(raw, RAW_SERVICE_COLUMNS),
        F.col("business_date"),
        F.col("source_file"),
        clean_text("service_id").alias("service_id"),
        upper_text("vin").alias("vin"),
        upper_text("dealer_id").alias("dealer_id"),
        open_text.alias("_open_text"),
        close_text.alias("_close_text"),
        parse_utc_timestamp(open_text).alias("service_open_timestamp"),
        parse_utc_timestamp(close_text).alias("service_close_timestamp"),
        upper_text("service_type").alias("service_type"),
        flag_text.alias("_flag_text"),
        parse_flag(flag_text).alias("warranty_flag"),
        labor_text.alias("_labor_text"),
        parse_finite_double(labor_text).alias("labor_hours"),
        cost_text.alias("_cost_text"),
        parse_decimal(cost_text, 12, 2).alias("parts_cost"),
        upper_text("service_status").alias("service_status"),
    )
    c = F.col
    rules = [
        (MISSING_KEY, c("service_id").isNull() | c("vin").isNull()),
        (
            INVALID_TIMESTAMP,
            c("service_open_timestamp").isNull() | _present_but_invalid(c("_close_text"), c("service_close_timestamp")),
        ),
        (
            INVALID_VALUE,
            _present_but_invalid(c("_flag_text"), c("warranty_flag"))
            | _present_but_invalid(c("_labor_text"), c("labor_hours"))
            | _present_but_invalid(c("_cost_text"), c("parts_cost")),
        ),
        (OUT_OF_RANGE, (c("labor_hours") < 0) | (parse_finite_double("_cost_text") < 0)),
        (CLOSE_BEFORE_OPEN, c("service_close_timestamp") < c("service_open_timestamp")),
    ]
    checked = (
        _with_reason(typed, rules)
        .withColumn("service_date", utc_date("service_open_timestamp"))
        .withColumn("service_duration_hours", hours_between("service_open_timestamp", "service_close_timestamp"))
    )
    return checked.drop("_open_text", "_close_text", "_flag_text", "_labor_text", "_cost_text")


def tag_service_events(raw: DataFrame) -> DataFrame:
    """``check_service_events`` with duplicates marked per business date."""
    return _mark_duplicates(check_service_events(raw), ["business_date", "service_id"], _nulls_last(SERVICE_ORDER))


def kept_service_events(raw: DataFrame) -> DataFrame:
    """Each business date's clean visits."""
    return _first_of_key(check_service_events(raw), ["business_date", "service_id"], SERVICE_ORDER, ["service_id"])


def check_vehicles(raw: DataFrame) -> DataFrame:
    """Type and validate raw registry records; one row per input record."""
    year_text = clean_text("model_year")
    date_text = clean_text("warranty_start_date")
    typed = raw.select(
        *_received(raw, RAW_VEHICLE_COLUMNS),
        F.col("business_date"),
        F.col("source_file"),
        upper_text("vin").alias("vin"),
        clean_text("model").alias("model"),
        year_text.alias("_year_text"),
        parse_int(year_text).alias("model_year"),
        upper_text("powertrain").alias("powertrain"),
        clean_text("production_plant").alias("production_plant"),
        date_text.alias("_date_text"),
        parse_iso_date(date_text).alias("warranty_start_date"),
        upper_text("customer_region").alias("customer_region"),
    )
    c = F.col
    rules = [
        (MISSING_KEY, c("vin").isNull()),
        (INVALID_TIMESTAMP, _present_but_invalid(c("_date_text"), c("warranty_start_date"))),
        (INVALID_VALUE, _present_but_invalid(c("_year_text"), c("model_year"))),
    ]
    return _with_reason(typed, rules).drop("_year_text", "_date_text")


def tag_vehicles(raw: DataFrame) -> DataFrame:
    """``check_vehicles`` with duplicates marked per business date."""
    return _mark_duplicates(check_vehicles(raw), ["business_date", "vin"], _nulls_last(VEHICLE_ORDER))


def kept_vehicles(raw: DataFrame) -> DataFrame:
    """Each business date's clean registry records."""
    return _first_of_key(check_vehicles(raw), ["business_date", "vin"], VEHICLE_ORDER, ["vin"])


def tag_dealers(raw: DataFrame) -> DataFrame:
    """Type and validate the raw dealer list; one kept record per dealer_id.

    When the list comes dated (one copy per batch, with ``business_date``),
    duplicates are resolved within each batch's copy.
    """
    dated = ["business_date"] if "business_date" in raw.columns else []
    typed = raw.select(
        *_received(raw, RAW_DEALER_COLUMNS),
        *[F.col(c) for c in dated],
        upper_text("dealer_id").alias("dealer_id"),
        clean_text("dealer_name").alias("dealer_name"),
        upper_text("country").alias("country"),
        upper_text("region").alias("region"),
        upper_text("dealer_tier").alias("dealer_tier"),
    )
    tagged = _with_reason(typed, [(MISSING_KEY, F.col("dealer_id").isNull())])
    return _mark_duplicates(tagged, [*dated, "dealer_id"], _nulls_last(DEALER_ORDER))


def tag_sales(raw: DataFrame) -> DataFrame:
    """Type and validate raw sales order lines; lines have no key, so none is a duplicate."""
    qty_text = clean_text("quantity")
    price_text = clean_text("unit_price")
    date_text = clean_text("order_date")
    quantity = parse_whole_number(qty_text)
    price = parse_finite_double(price_text)
    exact_price = parse_decimal(price_text, 30, 12)
    amount = F.coalesce(
        F.round(quantity.cast("decimal(10,0)") * exact_price, 2).cast("double"),
        F.round(quantity * price, 2),
    )
    typed = raw.select(
        *_received(raw, ("source_file", *RAW_SALES_COLUMNS)),
        clean_text("order_id").alias("order_id"),
        clean_text("customer_id").alias("customer_id"),
        clean_text("product_name").alias("product_name"),
        qty_text.alias("_qty_text"),
        quantity.alias("quantity"),
        price_text.alias("_price_text"),
        price.alias("unit_price"),
        amount.alias("total_amount"),
        parse_iso_date(date_text).alias("order_date"),
    )
    c = F.col
    rules = [
        (MISSING_KEY, c("order_id").isNull()),
        (INVALID_TIMESTAMP, c("order_date").isNull()),
        (
            INVALID_VALUE,
            _present_but_invalid(c("_qty_text"), c("quantity")) | _present_but_invalid(c("_price_text"), c("unit_price")),
        ),
        (OUT_OF_RANGE, c("quantity").isNull() | (c("quantity") <= 0) | c("unit_price").isNull() | (c("unit_price") < 0)),
    ]
    return _with_reason(typed, rules).drop("_qty_text", "_price_text")


# ---------------------------------------------------------------------------
# Clean tables
# ---------------------------------------------------------------------------


def filter_business_date(df: DataFrame, business_date: str) -> DataFrame:
    """The rows of one business date: a string equality that reaches the Parquet scan
    (and prunes partitions when the date is a folder key)."""
    return df.where(F.col("business_date") == F.lit(business_date))


for_date = filter_business_date


def stamp_lineage(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Add the run's lineage: archive name, run id, ingestion time and business date."""
    return df.withColumns(
        {
            "source_zip": F.lit(ctx.source_zip),
            "pipeline_run_id": F.lit(ctx.run_id),
            "ingested_at": F.lit(ctx.run_ts).cast("timestamp"),
            "business_date": F.lit(ctx.business_date),
        }
    )


def valid_readings(tagged: DataFrame) -> DataFrame:
    """Kept readings of a tagged telemetry frame, typed, without lineage."""
    return tagged.where(F.col("reject_reason").isNull()).select(
        "source_file", "vin", "event_timestamp", "event_date", *SENSOR_COLUMNS,
        "dtc_code", "severity", "business_date", "country",
    )


def clean_telemetry_from_tagged(tagged: DataFrame, ctx: RunContext) -> DataFrame:
    """Kept readings of a tagged batch with lineage, in the clean table's column order."""
    kept = tagged.where(F.col("reject_reason").isNull())
    return conform_to_schema(stamp_lineage(kept, ctx), VEHICLE_TELEMETRY_CLEAN)


def clean_telemetry(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Clean telemetry of one business date: typed, validated, one row per reading key."""
    return clean_telemetry_from_tagged(kept_telemetry(for_date(raw, ctx.business_date)), ctx)


def clean_service_events_from_tagged(tagged: DataFrame, ctx: RunContext) -> DataFrame:
    """Kept visits of a tagged batch with lineage, in the clean table's column order."""
    kept = tagged.where(F.col("reject_reason").isNull())
    return conform_to_schema(stamp_lineage(kept, ctx), SERVICE_EVENTS_CLEAN)


def clean_service_events(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Clean service visits of one business date: typed, validated, one row per service_id."""
    return clean_service_events_from_tagged(kept_service_events(for_date(raw, ctx.business_date)), ctx)


VEHICLE_COLUMNS = ["vin", *VEHICLE_ATTRIBUTES, "business_date", "source_file"]


def clean_vehicle_registry(raw: DataFrame, business_date: str) -> DataFrame:
    """Current vehicle attributes as of a business date: the latest valid record per vin.

    A later record replaces an earlier one entirely, NULLs included.
    """
    # The newest batch's first record in order is also the kept copy of that batch.
    checked = check_vehicles(raw.where(F.col("business_date") <= F.lit(business_date)))
    return latest_per_vin(checked.where(F.col("reject_reason").isNull())).select(*VEHICLE_COLUMNS)


def latest_per_vin(valid: DataFrame) -> DataFrame:
    """Keep one valid registry record per vin: newest batch, then smallest other columns."""
    w = Window.partitionBy("vin").orderBy(
        F.col("business_date").desc(), *[F.col(x).asc_nulls_last() for x in VEHICLE_ORDER]
    )
    return valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


DEALER_COLUMNS = ["dealer_id", "dealer_name", "country", "region", "dealer_tier"]


def clean_dealer_directory(raw: DataFrame) -> DataFrame:
    """One clean record per dealer_id."""
    return tag_dealers(raw).where(F.col("reject_reason").isNull()).select(*DEALER_COLUMNS)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Valid sales lines with their amount; repeated lines are all kept."""
    return tag_sales(raw).where(F.col("reject_reason").isNull()).select(*CLEAN_SALES.columns)


def sales_rejected_lines(raw: DataFrame) -> DataFrame:
    """Every sales line the cleaning drops, as sent, with the first rule it breaks."""
    return tag_sales(raw).where(F.col("reject_reason").isNotNull()).select(
        *[F.col(f"_raw.{c}").alias(c) for c in ("source_file", *RAW_SALES_COLUMNS)], "reject_reason"
    )
