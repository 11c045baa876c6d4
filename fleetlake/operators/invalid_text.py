"""Forms of unreadable text that senders deliver, so that one fault shows as one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import (
    clean_text,
    parse_decimal,
    parse_finite_double,
    parse_flag,
    parse_int,
    parse_iso_date,
    parse_utc_timestamp,
    upper_text,
)
from fleetlake.operators.cleaning import COUNTRY_PATTERN, SEVERITY_LEVELS
from fleetlake.operators.quality import SERVICE_EVENTS, TELEMETRY, VEHICLES
from fleetlake.schemas import SENSOR_COLUMNS


def text_pattern(text: Column) -> Column:
    """The text with every digit as '9' and every letter, of any script, as 'a'."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), r"\p{L}", "a")


def _unreadable(records: DataFrame, dataset: str, readable: dict[str, Column]) -> DataFrame:
    """One row per form of text in the fields for which ``readable`` is not true, counted in one scan."""
    fields = [
        F.struct(F.lit(name).alias("field_name"), F.when(~F.coalesce(fits, F.lit(False)), clean_text(name)).alias("value"))
        for name, fits in readable.items()
    ]
    return (
        records.select("business_date", F.regexp_replace("source_file", r"/[^/]*\z", "").alias("sender"), F.inline(F.array(*fields)))
        .where(F.col("value").isNotNull())
        .groupBy(F.lit(dataset).alias("dataset_name"), "sender", "field_name", text_pattern(F.col("value")).alias("pattern"))
        .agg(
            F.count(F.lit(1)).alias("value_count"),
            F.min("value").alias("example"),
            F.min("business_date").alias("first_business_date"),
            F.max("business_date").alias("last_business_date"),
        )
    )


def invalid_text_patterns(telemetry: DataFrame, service_visits: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count the unreadable values of each sender and field by their form.

    Each field is judged by itself, whatever else is wrong with its record, so a
    record counts in every field that fails. Missing and negative values are readable.
    """
    parsed = lambda parse, *names: {name: parse(clean_text(name)).isNotNull() for name in names}
    readings = {
        **parsed(parse_utc_timestamp, "event_timestamp"),
        **parsed(parse_finite_double, *SENSOR_COLUMNS),
        "severity": upper_text("severity").isin(SEVERITY_LEVELS),
        "country": upper_text("country").rlike(COUNTRY_PATTERN),
    }
    visits = {
        **parsed(parse_utc_timestamp, "service_open_timestamp", "service_close_timestamp"),
        **parsed(parse_flag, "warranty_flag"),
        **parsed(parse_finite_double, "labor_hours"),
        **parsed(lambda text: parse_decimal(text, 12, 2), "parts_cost"),
    }
    registry = {**parsed(parse_int, "model_year"), **parsed(parse_iso_date, "warranty_start_date")}
    feeds = [(telemetry, TELEMETRY, readings), (service_visits, SERVICE_EVENTS, visits), (vehicles, VEHICLES, registry)]
    return reduce(DataFrame.unionByName, [_unreadable(*feed) for feed in feeds])
