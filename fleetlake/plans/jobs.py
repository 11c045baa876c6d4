"""End-to-end jobs: the daily vehicle-health run, its backfill, publishing one date,
the sales run and catalog partition sync.

Every job is restartable: writes replace whole business-date (or order-date)
partitions, intermediate results are cut from their lineage with reliable
checkpoints in the cluster's shared checkpoint folder, and only a handful of
gate or reconciliation rows are ever collected to the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import cleaning, enrichment, partitions, quality, summaries
from fleetlake.operators.fingerprints import changed_groups
from fleetlake.plans import catalog
from fleetlake.schemas import (
    CLEAN_SALES,
    CURATED_TABLES,
    DAILY_VEHICLE_HEALTH_SUMMARY,
    DATA_QUALITY_REPORT,
    PUBLISHED_TABLES,
    RAW_DEALER_COLUMNS,
    RAW_SERVICE_COLUMNS,
    RAW_TELEMETRY_COLUMNS,
    RAW_VEHICLE_COLUMNS,
    REJECTS,
    SERVICE_EVENTS_CLEAN,
    SERVICE_KPI_SUMMARY,
    VEHICLE_HEALTH_ENRICHED,
    VEHICLE_TELEMETRY_CLEAN,
    TableSpec,
    conform_to_schema,
)
from fleetlake.session import RunContext, check_business_date, checkpointed, shared_dir, use_utc
from fleetlake.sources.archive import read_archive_table
from fleetlake.sources.partitioned import (
    TABLE_FIRST,
    path_exists,
    scan_partitioned_parquet,
    stage_date_slice,
    write_curated_parquet,
)
from fleetlake.sources.sales_csv import below, read_large_sales_csv, read_sales_csv, sales_records

DEFAULT_DATABASE = "vehicle_health"
_ARCHIVE_DATE = re.compile(r"vehicle_health_(\d{4})_(\d{2})_(\d{2})\.zip$")


def table_root(curated_root: str, spec: TableSpec) -> str:
    return f"{curated_root.rstrip('/')}/{spec.name}"


def _write(df: DataFrame, curated_root: str, spec: TableSpec, d: str, layout: str) -> None:
    root = table_root(curated_root, spec) if layout == TABLE_FIRST else curated_root
    write_curated_parquet(df, root, spec, d, layout)


def _read_back(spark: SparkSession, curated_root: str, spec: TableSpec, d: str, layout: str) -> DataFrame:
    if layout == TABLE_FIRST:
        rows = scan_partitioned_parquet(spark, table_root(curated_root, spec), spec)
        return rows.where(F.col("business_date") == F.lit(d))
    return stage_date_slice(spark, curated_root, spec, d)


def vehicles_as_of(today_vehicles: DataFrame, earlier_raw: DataFrame | None) -> DataFrame:
    """The registry as of the run's date: latest valid record per vin over earlier
    batches' raw records and today's tagged records."""
    today = today_vehicles.where(F.col("reject_reason").isNull()).select(*cleaning.VEHICLE_COLUMNS)
    if earlier_raw is not None:
        earlier = cleaning.kept_vehicles(earlier_raw)
        today = today.unionByName(earlier.select(*cleaning.VEHICLE_COLUMNS))
    return cleaning.latest_per_vin(today).select(*cleaning.VEHICLE_COLUMNS)


def archive_dataset(
    spark: SparkSession, archives: str | list[str], name: str, business_date: str | None = None
) -> DataFrame:
    """Raw text table of one vehicle feed, from that feed's archive members only."""
    columns = {
        quality.TELEMETRY: RAW_TELEMETRY_COLUMNS,
        quality.SERVICE_EVENTS: RAW_SERVICE_COLUMNS,
        quality.VEHICLES: RAW_VEHICLE_COLUMNS,
        # The dealer list is not dated, but each batch carries its own copy of it.
        quality.DEALERS: ("business_date", *RAW_DEALER_COLUMNS),
    }
    return read_archive_table(spark, archives, name, columns[name], business_date)


def run_vehicle_health(
    spark: SparkSession,
    archive_path: str,
    curated_root: str,
    ctx: RunContext,
    earlier_vehicles: DataFrame | None = None,
    max_rate: float = quality.DEFAULT_MAX_REJECT_RATE,
    register: bool = True,
    database: str = DEFAULT_DATABASE,
    layout: str = TABLE_FIRST,
    epoch_millis: bool = False,
) -> DataFrame:
    """Turn one business date's archive into curated, quality-checked tables.

    Steps: read the archive's CSV members as text; tag every record (typed
    fields and first broken rule); write rejects and the quality report; apply
    the reject-rate gate (raising ``RejectRateExceeded`` before any other
    write); write clean telemetry and visits, the enriched table and both
    summaries; register the seven tables unless ``register`` is false.
    ``earlier_vehicles`` holds raw registry records of earlier batches, so the
    vehicle dimension is the registry as of this date. A rerun replaces this
    date's partitions only. ``epoch_millis`` accepts readings whose time is in
    milliseconds since 1970. Returns the quality report.
    """
    use_utc(spark)
    shared_dir(spark)
    d = ctx.business_date
    raw = {name: archive_dataset(spark, archive_path, name, d) for name in quality.DATASETS}
    tagged = quality.tag_batch(
        raw[quality.TELEMETRY], raw[quality.SERVICE_EVENTS], raw[quality.VEHICLES], raw[quality.DEALERS], d,
        epoch_millis,
    )
    # Each tagged feed feeds rejects, the report and clean tables: cut lineage once.
    tagged = {name: df.checkpoint(eager=True) for name, df in tagged.items()}

    report = quality.data_quality_report(tagged, ctx, max_rate)
    _write(quality.rejects_table_rows(quality.quarantine_rejects(tagged, ctx)), curated_root, REJECTS, d, layout)
    _write(report, curated_root, DATA_QUALITY_REPORT, d, layout)
    quality.enforce_gate(quality.reject_rate_gate(report, max_rate))

    clean_telemetry = cleaning.clean_telemetry_from_tagged(tagged[quality.TELEMETRY], ctx)
    clean_visits = cleaning.clean_service_events_from_tagged(tagged[quality.SERVICE_EVENTS], ctx)
    _write(clean_telemetry, curated_root, VEHICLE_TELEMETRY_CLEAN, d, layout)
    _write(clean_visits, curated_root, SERVICE_EVENTS_CLEAN, d, layout)

    readings = _read_back(spark, curated_root, VEHICLE_TELEMETRY_CLEAN, d, layout)
    visits = _read_back(spark, curated_root, SERVICE_EVENTS_CLEAN, d, layout)
    vehicles = vehicles_as_of(tagged[quality.VEHICLES], earlier_vehicles)
    dealers = tagged[quality.DEALERS].where(F.col("reject_reason").isNull()).select(*cleaning.DEALER_COLUMNS)

    _write(enrichment.vehicle_health_enriched(readings, vehicles, visits, dealers), curated_root, VEHICLE_HEALTH_ENRICHED, d, layout)
    enriched = _read_back(spark, curated_root, VEHICLE_HEALTH_ENRICHED, d, layout)
    _write(summaries.daily_vehicle_health_summary(enriched), curated_root, DAILY_VEHICLE_HEALTH_SUMMARY, d, layout)
    _write(summaries.service_kpi_summary(visits, vehicles, dealers), curated_root, SERVICE_KPI_SUMMARY, d, layout)

    if register and layout == TABLE_FIRST:
        catalog.register_date(spark, curated_root, database, CURATED_TABLES, d)
    elif register:
        catalog.register_date_first(spark, curated_root, database, CURATED_TABLES, [d])
    return _read_back(spark, curated_root, DATA_QUALITY_REPORT, d, layout)


def reprocess_failed_batch(
    spark: SparkSession,
    archive_path: str,
    curated_root: str,
    ctx: RunContext,
    earlier_vehicles: DataFrame | None = None,
    max_rate: float = quality.DEFAULT_MAX_REJECT_RATE,
    layout: str = TABLE_FIRST,
) -> DataFrame:
    """Repeat a date that failed the gate because a sender wrote times as epoch milliseconds.

    Runs the daily job over all records of the date with these times accepted.
    If the date now passes, its curated tables are written; if it still fails,
    only its rejects and report are replaced. Returns the new report.
    """
    try:
        return run_vehicle_health(
            spark, archive_path, curated_root, ctx, earlier_vehicles, max_rate, register=False, layout=layout,
            epoch_millis=True,
        )
    except quality.RejectRateExceeded:
        return _read_back(spark, curated_root, DATA_QUALITY_REPORT, ctx.business_date, layout)


def archive_dates(spark: SparkSession, archive_dir: str) -> dict[str, str]:
    """Business date -> archive path for the vehicle_health_YYYY_MM_DD.zip files of a folder.

    Only file names are read (a metadata listing bounded by the number of dates).
    """
    paths = [r.path for r in spark.read.format("binaryFile").load(archive_dir).select("path").collect()]
    out = {}
    for p in paths:
        m = _ARCHIVE_DATE.search(p)
        if m:
            out["-".join(m.groups())] = p
    return out


class ReconciliationError(RuntimeError):
    """A published date's row count differs from its staged row count."""


def published_spec(spec: TableSpec) -> TableSpec:
    """Published tables are partitioned by business_date only; other keys become columns."""
    return spec.with_keys(("business_date",))


def stage_for_publish(spark: SparkSession, curated_root: str, spec: TableSpec, d: str, layout: str) -> DataFrame:
    """One date of a curated table, columns by name in published order."""
    return conform_to_schema(_read_back(spark, curated_root, spec, d, layout), spec)


def publish_business_date(
    spark: SparkSession,
    curated_root: str,
    published_root: str,
    database: str,
    business_date: str,
    layout: str = TABLE_FIRST,
) -> DataFrame:
    """Reload one date of the four published tables from the curated area and reconcile.

    Creates the published tables and the risk view when missing, writes the
    staged rows of the date beside those of each table and switches its
    partition to them, so that readers see all old rows or all new ones. Returns one reconciliation row per table. Raises when a delta is not 0.
    """
    use_utc(spark)
    d = check_business_date(business_date)
    catalog.ensure_database(spark, database)
    recon = []
    for spec in PUBLISHED_TABLES:
        pub = published_spec(spec)
        table = catalog.create_table(spark, database, pub, f"{published_root.rstrip('/')}/{spec.name}")
        stage = stage_for_publish(spark, curated_root, spec, d, layout).checkpoint(eager=True)
        catalog.switch_date(spark, stage, table, d)
        recon.append(catalog.reconcile_row_counts(stage, spark.table(table), spec.name, d))
    catalog.create_risk_view(spark, database)
    out = recon[0]
    for r in recon[1:]:
        out = out.unionByName(r)
    out = out.checkpoint(eager=True)
    bad = [r.table_name for r in out.where(F.col("row_count_delta") != 0).collect()]
    if bad:
        raise ReconciliationError(f"row counts differ after loading {d}: {', '.join(bad)}")
    return out


def publish_catch_up(spark: SparkSession, curated_root: str, published_root: str, database: str) -> DataFrame:
    """Bring every date of the published tables in line with the curated area.

    Only dates that are missing, doubled or changed are reloaded, each as
    ``publish_business_date`` does it; a published date without curated rows is
    emptied. Rows are compared by fingerprints per date, so neither table is
    shuffled. One row per table and date reloaded; a second run returns none.
    The dates to reload are collected: one small row per table and date.
    """
    use_utc(spark)
    shared_dir(spark)
    catalog.ensure_database(spark, database)
    reloaded = []
    for spec in PUBLISHED_TABLES:
        table = catalog.create_table(
            spark, database, published_spec(spec), f"{published_root.rstrip('/')}/{spec.name}"
        )
        curated = scan_partitioned_parquet(spark, table_root(curated_root, spec), spec)
        todo = changed_groups(spark.table(table).select(*spec.columns), curated, "business_date").collect()
        for r in todo:
            catalog.switch_date(spark, curated, table, r.business_date)
        dates = [r.business_date for r in todo]
        held = catalog.rows_per_date(spark, table).where(F.col("business_date").isin(dates)).collect() if dates else []
        after = {r.business_date: r.row_count for r in held}
        reloaded += [
            (spec.name, r.business_date, r.rows_before, r.rows_after, after.get(r.business_date, 0)) for r in todo
        ]
    catalog.create_risk_view(spark, database)
    bad = [f"{name} {d}" for name, d, _, staged, held in reloaded if staged != held]
    if bad:
        raise ReconciliationError(f"row counts differ after loading: {', '.join(bad)}")
    return spark.createDataFrame(
        reloaded,
        "table_name string, business_date string, rows_before bigint, staging_row_count bigint, iceberg_row_count bigint",
    )


# --- sales --------------------------------------------------------------------

SALES_VIEW_SQL = """
SELECT order_date,
       COUNT(DISTINCT order_id) AS order_count,
       CAST(SUM(quantity) AS BIGINT) AS units_sold,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(38,2))), 2) AS DOUBLE) AS total_revenue
FROM {table}
GROUP BY order_date
"""


def sales_rejects(tagged: DataFrame) -> DataFrame:
    """Dropped sales lines with their file, the first rule they break and the record as sent."""
    return tagged.where(F.col("reject_reason").isNotNull()).select(
        F.col("_raw.source_file").alias("source_file"), "reject_reason", cleaning.record_json(tagged).alias("record_json")
    )


def run_sales(
    spark: SparkSession, raw_path: str, clean_path: str, database: str, rejects_path: str | None = None
) -> DataFrame:
    """Turn raw sales CSV into the partitioned clean_sales table and return daily revenue.

    Only the order dates present in this input are replaced (dynamic partition
    overwrite), so a rerun over the same input gives the same table. Lines that
    are dropped, also those that do not fit their header, are written with their
    text and reason to ``rejects_path`` (``<clean_path>_rejects`` where not
    given), which holds the rejects of the latest run.
    """
    for name, value in (("raw path", raw_path), ("clean path", clean_path), ("database", database)):
        if not isinstance(value, str) or not value.strip():
            raise ValueError(f"{name} must be given")
    use_utc(spark)
    tagged = cleaning.tag_sales(sales_records(read_sales_csv(spark, raw_path)))
    sales_rejects(tagged).write.mode("overwrite").parquet(rejects_path or clean_path.rstrip("/") + "_rejects")
    clean = tagged.where(F.col("reject_reason").isNull()).select(*CLEAN_SALES.columns)
    (
        clean.hint("rebalance", "order_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_date")
        .parquet(clean_path)
    )
    catalog.ensure_database(spark, database)
    table = catalog.create_table(spark, database, CLEAN_SALES, clean_path)
    catalog.recover_partitions(spark, table)
    view = catalog.qualified(database, "sales_revenue_by_order_date")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {SALES_VIEW_SQL.format(table=table)}")
    return spark.table(view)


def malformed_records(spark: SparkSession, archives: str | list[str], sales_path: str) -> DataFrame:
    """Readings of the archives and sales lines that do not fit their header, with their full text."""
    readings = cleaning.check_telemetry(archive_dataset(spark, archives, quality.TELEMETRY))
    lines = cleaning.tag_sales(sales_records(read_sales_csv(spark, sales_path)))
    return quality.malformed_records(readings, quality.TELEMETRY).unionByName(quality.malformed_records(lines, "sales"))


SALES_LEDGER = "source_file string, input_rows bigint, clean_rows bigint, rejected_rows bigint, load_number int"


def _sales_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], SALES_LEDGER)
    return spark.read.schema(SALES_LEDGER).parquet(ledger_path)


def load_new_sales_files(spark: SparkSession, raw_root: str, clean_path: str, ledger_path: str) -> DataFrame:
    """Add the sales files that no earlier load took to the clean sales table.

    The clean table is partitioned by order_date and, below it, load_number, so
    a load never touches the lines of earlier ones. Its files enter the ledger
    after their lines are stored: a load that stops midway is repeated under the
    same number and replaces what it had written. Returns the ledger, one row
    per file. Only file names reach the driver.
    """
    use_utc(spark)
    shared_dir(spark)
    ledger = _sales_ledger(spark, ledger_path)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
        .load(raw_root).select("path", below(F.col("path"), raw_root).alias("source_file"))
    )
    new = files.join(ledger, "source_file", "left_anti").collect()
    if not new:
        return ledger
    number = (ledger.agg(F.max("load_number")).first()[0] or 0) + 1
    lines = read_sales_csv(spark, [r.path for r in new], root=raw_root)
    tagged = checkpointed(cleaning.tag_sales(sales_records(lines)))
    (
        tagged.where(F.col("reject_reason").isNull())
        .select(*CLEAN_SALES.columns, F.lit(number).alias("load_number"))
        .hint("rebalance", "order_date")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_date", "load_number").parquet(clean_path)
    )
    counts = tagged.groupBy(F.col("_raw.source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(F.col("reject_reason").isNull()).alias("clean_rows")
    )
    loaded = spark.createDataFrame([(r.source_file,) for r in new], "source_file string")
    (
        loaded.join(counts, "source_file", "left").fillna(0)  # a file may hold no lines
        .withColumns({"rejected_rows": F.col("input_rows") - F.col("clean_rows"), "load_number": F.lit(number)})
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_number").parquet(ledger_path)
    )
    return _sales_ledger(spark, ledger_path)


def export_lines(spark: SparkSession, export_path: str) -> DataFrame:
    """The valid lines of a full export, stored.

    Stored before the rejects are dropped: that filter would otherwise move below
    the parsing and split every record again for each field it looks at.
    """
    tagged = cleaning.tag_sales(sales_records(read_large_sales_csv(spark, export_path)))
    stored = checkpointed(tagged.select(*CLEAN_SALES.columns, "reject_reason"))
    return stored.where(F.col("reject_reason").isNull()).drop("reject_reason")


def sync_sales_export(spark: SparkSession, export_path: str, clean_path: str, database: str) -> DataFrame:
    """Bring the clean sales table in line with a full export, rewriting only order dates that differ.

    Lines are compared in all columns, repeats counted, order ignored. Returns
    one row per order date that differed, with its lines and revenue before and
    after; a second run returns none. The dates to rewrite are collected: one
    small row each.
    """
    use_utc(spark)
    wanted = export_lines(spark, export_path)
    catalog.ensure_database(spark, database)
    table = catalog.create_table(spark, database, CLEAN_SALES, clean_path)
    if path_exists(spark, clean_path):
        catalog.recover_partitions(spark, table)
    held = spark.table(table).select(*CLEAN_SALES.columns)
    changed = checkpointed(changed_groups(held, wanted, "order_date"))
    dates = [r.order_date for r in changed.collect()]
    before = checkpointed(_revenue(held, dates, "revenue_before"))
    if dates:
        catalog.replace_partitions(spark, wanted, table, "order_date", dates)
    revenue = before.join(_revenue(wanted, dates, "revenue_after"), "order_date", "full_outer")
    return changed.join(revenue, "order_date", "left").select(
        "order_date", F.col("rows_before").alias("lines_before"), F.col("rows_after").alias("lines_after"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in ("revenue_before", "revenue_after")),
    )


def _revenue(lines: DataFrame, dates: list, name: str) -> DataFrame:
    total = F.round(F.sum(F.col("total_amount").cast("decimal(38,2)")), 2).cast("double")
    return lines.where(F.col("order_date").isin(dates)).groupBy("order_date").agg(total.alias(name))


# --- catalog partition sync ---------------------------------------------------


def sync_partitions(spark: SparkSession, listing: DataFrame, catalog_path: str, bucket_uri: str) -> DataFrame:
    """Add to a partition catalog table the partitions present in storage but not registered.

    The catalog stores a full URI, ``bucket_uri`` followed by the listed prefix. Existing registrations are never removed or changed. The new partitions are
    fixed (checkpointed) before the catalog is appended to, and returned.
    """
    registered = spark.read.parquet(catalog_path)
    new = partitions.find_new_partitions(spark, listing, registered).checkpoint(eager=True)
    rows = new.select(
        "table_name",
        F.element_at("partition_values", 1).alias("partition_value_1"),
        F.when(F.size("partition_values") >= 2, F.element_at("partition_values", 2)).alias("partition_value_2"),
        F.concat(F.lit(bucket_uri.rstrip("/") + "/"), "location").alias("location"),
        F.current_timestamp().alias("registered_at"),
    )
    rows.select(*registered.columns).write.mode("append").parquet(catalog_path)
    return new
