"""Tables in Spark's session catalog: registration, partition recovery and date reloads.

Published tables are Parquet tables partitioned by ``business_date``. Replacing
one date is a single ``INSERT OVERWRITE ... PARTITION (business_date = d)``,
which is correct in both partition-overwrite modes (a plain overwrite without
the partition clause would either erase the whole table or keep stale rows).
Dates are validated before they reach SQL text, and identifiers are quoted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import summaries
from fleetlake.schemas import TableSpec
from fleetlake.session import check_business_date


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def _column_ddl(spec: TableSpec, keys: tuple[str, ...]) -> str:
    fields = [f for f in spec.schema.fields if f.name not in keys]
    key_types = {f.name: f.dataType.simpleString() for f in spec.schema.fields}
    cols = [f"{quote(f.name)} {f.dataType.simpleString()}" for f in fields]
    cols += [f"{quote(k)} {key_types.get(k, 'string')}" for k in keys]
    return ", ".join(cols)


def ensure_table(
    spark: SparkSession, database: str, spec: TableSpec, location: str, keys: tuple[str, ...] | None = None,
    replace_if_changed: bool = True,
) -> bool:
    """Create (or, when its columns changed, re-create) an external partitioned Parquet table.

    Dropping an external table keeps its files, so a changed definition is
    replaced without touching data. Returns True when the table was (re)created.
    """
    keys = spec.partition_keys if keys is None else keys
    name = qualified(database, spec.name)
    exists = spark.catalog.tableExists(f"{database}.{spec.name}")
    if exists and replace_if_changed:
        current = [(f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields]
        wanted = [(f.name, f.dataType.simpleString()) for f in spec.schema.fields if f.name not in keys]
        wanted += [(k, dict((f.name, f.dataType.simpleString()) for f in spec.schema.fields).get(k, "string")) for k in keys]
        if current != wanted:
            spark.sql(f"DROP TABLE {name}")
            exists = False
    if not exists:
        parts = f" PARTITIONED BY ({', '.join(quote(k) for k in keys)})" if keys else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({_column_ddl(spec, keys)}) USING parquet{parts} "
            f"LOCATION {_sql_string(location)}"
        )
    return not exists


def create_table(
    spark: SparkSession, database: str, spec: TableSpec, location: str, keys: tuple[str, ...] | None = None,
    replace_if_changed: bool = True,
) -> str:
    """``ensure_table``, returning the qualified table name."""
    ensure_table(spark, database, spec, location, keys, replace_if_changed)
    return qualified(database, spec.name)


def add_date_partitions(spark: SparkSession, table: str, spec: TableSpec, root: str, business_date: str) -> int:
    """Register the partitions of one business date found under a table-first ``root``.

    Only that date's folder is listed (a metadata call), not every partition of
    the table; partitions already registered are left alone. Returns the number
    of partition specs offered.
    """
    from urllib.parse import unquote

    from fleetlake.sources.partitioned import path_exists

    d = check_business_date(business_date)
    date_dir = f"{root.rstrip('/')}/business_date={d}"
    if not path_exists(spark, date_dir):
        return 0
    sub = [k for k in spec.partition_keys if k != "business_date"]
    specs = []
    if not sub:
        specs.append({"business_date": d})
    else:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(date_dir)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(sub[0] + "="):
                specs.append({"business_date": d, sub[0]: unquote(name.split("=", 1)[1])})
    for ps in specs:
        parts = ", ".join(f"{quote(k)} = {_sql_string(v)}" for k, v in ps.items())
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({parts})")
    spark.catalog.refreshTable(table)
    return len(specs)


def register_date(
    spark: SparkSession, root: str, database: str, specs: tuple[TableSpec, ...], business_date: str
) -> None:
    """Daily registration: make sure each table exists with its definition and add one date's partitions.

    A table that is new (or was redefined) recovers all partitions in storage
    once; otherwise only the date's folder is listed.
    """
    from fleetlake.sources.partitioned import path_exists

    ensure_database(spark, database)
    for spec in specs:
        location = f"{root.rstrip('/')}/{spec.name}"
        created = ensure_table(spark, database, spec, location)
        name = qualified(database, spec.name)
        if created and path_exists(spark, location):
            recover_partitions(spark, name)
        elif not created:
            add_date_partitions(spark, name, spec, location, business_date)


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Add partitions found in storage to the table and drop cached metadata. Only adds."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def rows_per_date(spark: SparkSession, table: str) -> DataFrame:
    """Rows visible through a table, per business date."""
    return spark.table(table).groupBy("business_date").agg(F.count(F.lit(1)).alias("row_count"))


def register_curated_tables(
    spark: SparkSession, root: str, database: str, specs: tuple[TableSpec, ...]
) -> DataFrame:
    """Make each dataset under ``root/<table>`` queryable by name, with every partition in storage.

    Repeatable: an unchanged table is left alone and only gains new partitions.
    Tables and partitions are registered when called; the returned per-table
    summary (table_name, partition_count of distinct partition tuples with rows,
    row_count), read back through the catalog, is lazy and scans the tables
    only if evaluated.
    """
    from fleetlake.sources.partitioned import path_exists

    ensure_database(spark, database)
    frames = []
    for spec in specs:
        location = f"{root.rstrip('/')}/{spec.name}"
        name = create_table(spark, database, spec, location)
        if path_exists(spark, location):  # a table never written yet has no partitions
            recover_partitions(spark, name)
        t = spark.table(name)
        frames.append(
            t.agg(
                F.lit(spec.name).alias("table_name"),
                F.count_distinct(F.struct(*[F.col(k) for k in spec.partition_keys])).alias("partition_count"),
                F.count(F.lit(1)).alias("row_count"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _date_first_partitions(spark: SparkSession, root: str, spec: TableSpec, business_date: str) -> list[str]:
    """PARTITION clauses, with locations, of one table's folders of a date in a date-first area."""
    from urllib.parse import unquote

    from fleetlake.sources.partitioned import date_first_dir, subfolders

    folder, date_key = date_first_dir(root, spec, business_date), f"business_date = {_sql_string(business_date)}"
    sub = [k for k in spec.partition_keys if k != "business_date"]
    if not sub:
        found = subfolders(spark, f"{root.rstrip('/')}/business_date={business_date}")
        return [f"PARTITION ({date_key}) LOCATION {_sql_string(path)}" for name, path in found if name == spec.name]
    return [
        f"PARTITION ({date_key}, {quote(sub[0])} = {_sql_string(unquote(name.split('=', 1)[1]))}) "
        f"LOCATION {_sql_string(path)}"
        for name, path in subfolders(spark, folder)
        if name.startswith(f"{sub[0]}=")
    ]


def register_date_first(
    spark: SparkSession, root: str, database: str, specs: tuple[TableSpec, ...], dates: list[str] | None = None
) -> DataFrame:
    """Make tables stored as ``root/business_date=<d>/<table>/`` queryable by name.

    Partition recovery expects the date folders below the table, so here each
    partition is added with its own location. Covers every date in storage, or
    ``dates``; partitions already registered and all stored files stay as they
    are. Returns rows per table and date, read back by name.
    """
    from fleetlake.sources.partitioned import list_dates

    ensure_database(spark, database)
    frames = []
    for spec in specs:
        name = create_table(spark, database, spec, root)
        for d in list_dates(spark, root) if dates is None else dates:
            found = _date_first_partitions(spark, root, spec, d)
            if found:
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(found)}")
        spark.catalog.refreshTable(name)
        frames.append(rows_per_date(spark, name).select(F.lit(spec.name).alias("table_name"), "business_date", "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _overwrite_partition(spark: SparkSession, table: str, rows: DataFrame, value: str, key: str = "business_date") -> None:
    target_cols = [c for c in spark.table(table).columns if c != key]
    view = f"_fleetlake_stage_{uuid.uuid4().hex}"
    rows.select(*target_cols).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({quote(key)} = {_sql_string(value)}) "
            f"SELECT {', '.join(quote(c) for c in target_cols)} FROM {quote(view)}"
        )
    finally:
        spark.catalog.dropTempView(view)


def replace_partitions(spark: SparkSession, rows: DataFrame, table: str, key: str, values: list) -> None:
    """Replace the partitions of ``table`` with the given values of ``key`` by those of ``rows``; others stay.

    Values without rows are emptied.
    """
    new = rows.where(F.col(key).isin(values)).select(*spark.table(table).columns)
    # By path: an insert into a table overwrites all partitions whatever the writer's options say.
    new.hint("rebalance", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(
        location_of(spark, table)
    )
    recover_partitions(spark, table)
    kept = {r[0] for r in new.select(key).distinct().collect()}
    for value in values:
        if value not in kept:
            _overwrite_partition(spark, table, spark.createDataFrame([], new.schema), str(value), key)


def append_date_slice(spark: SparkSession, stage: DataFrame, table: str, business_date: str) -> None:
    """Insert the stage's rows of one date into a date-partitioned table, matching columns by name.

    A missing table is created with the stage's columns.
    """
    rows = stage.where(F.col("business_date") == F.lit(check_business_date(business_date)))
    if spark.catalog.tableExists(table):
        rows.select(*spark.table(table).columns).write.insertInto(table)
    else:
        rows.write.partitionBy("business_date").format("parquet").saveAsTable(table)


def delete_date_slice(spark: SparkSession, table: str, business_date: str) -> None:
    """Remove one date's rows; other dates are untouched. Parquet tables have no DELETE,
    so the date's partition is overwritten with no rows."""
    empty = spark.createDataFrame([], spark.table(table).schema)
    _overwrite_partition(spark, table, empty, check_business_date(business_date))


def reload_date_slice(spark: SparkSession, stage: DataFrame, table: str, business_date: str) -> None:
    """Replace one date's rows with the stage's rows of that date (others in the stage are ignored).

    A rerun gives the same table; an empty stage empties the date.
    """
    d = check_business_date(business_date)
    _overwrite_partition(spark, table, stage.where(F.col("business_date") == F.lit(d)), d)


def location_of(spark: SparkSession, table: str, partition: str = "") -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table} {partition}").where("col_name = 'Location'")
    return rows.first().data_type.rstrip("/")


def write_unseen_date(spark: SparkSession, stage: DataFrame, table: str, business_date: str) -> str:
    """Write a date's new rows where no reader of ``table`` looks yet, and return the folder for ``show_date``.

    A date has two folders, of which its partition names one. The rows go to the
    other, over whatever a load that stopped midway left there. Readers that
    started before the switch keep the old folder until the load after next.
    """
    d = check_business_date(business_date)
    key = partition_clause({"business_date": d})
    exists = not spark.sql(f"SHOW PARTITIONS {table} {key}").isEmpty()
    shown = location_of(spark, table, key) if exists else ""
    folders = [f"{location_of(spark, table)}/_versions/{version}/business_date={d}" for version in ("a", "b")]
    folder = folders[shown == folders[0]]
    columns = [c for c in spark.table(table).columns if c != "business_date"]
    stage.where(F.col("business_date") == F.lit(d)).select(*columns).write.mode("overwrite").parquet(folder)
    return folder


def partition_clause(values: dict[str, str | None]) -> str:
    return f"PARTITION ({', '.join(f'{quote(k)} = ' + ('null' if v is None else _sql_string(str(v))) for k, v in values.items())})"


def show_partition(spark: SparkSession, table: str, partition: str, folder: str) -> None:
    """Let a partition consist of the files in ``folder``, from one moment to the next."""
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION {_sql_string(folder)}")


def show_date(spark: SparkSession, table: str, business_date: str, folder: str) -> None:
    """Let readers of ``table`` see the rows in ``folder`` as the date's only rows, from one moment to the next."""
    key = partition_clause({"business_date": check_business_date(business_date)})
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {key} LOCATION {_sql_string(folder)}")
    show_partition(spark, table, key, folder)
    spark.catalog.refreshTable(table)


def switch_date(spark: SparkSession, stage: DataFrame, table: str, business_date: str) -> None:
    """``reload_date_slice`` for readers that must never see a part: all new rows appear at once."""
    show_date(spark, table, business_date, write_unseen_date(spark, stage, table, business_date))


def count_date_rows(table_rows: DataFrame, table_name: str, business_date: str) -> DataFrame:
    """One row: the table's row count for a date (0 for an empty date)."""
    d = check_business_date(business_date)
    return table_rows.where(F.col("business_date") == F.lit(d)).agg(
        F.lit(table_name).alias("table_name"),
        F.lit(d).alias("business_date"),
        F.count(F.lit(1)).alias("iceberg_row_count"),
    )


def reconcile_row_counts(staging: DataFrame, target: DataFrame, table_name: str, business_date: str) -> DataFrame:
    """One row: a date's staging and published row counts and their difference (published minus staging).

    Both sides are counted in one aggregation over a tagged union, so no join
    of the two counts is needed.
    """
    d = check_business_date(business_date)
    side = F.col("_side")
    both = staging.where(F.col("business_date") == F.lit(d)).select(F.lit("s").alias("_side")).unionByName(
        target.where(F.col("business_date") == F.lit(d)).select(F.lit("t").alias("_side"))
    )
    counts = both.agg(
        F.count_if(side == "s").alias("staging_row_count"), F.count_if(side == "t").alias("iceberg_row_count")
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "staging_row_count",
        "iceberg_row_count",
        (F.col("iceberg_row_count") - F.col("staging_row_count")).alias("row_count_delta"),
    )


def quality_report_latest_first(report: DataFrame, business_date: str) -> DataFrame:
    """One date's published quality report, newest run first."""
    d = check_business_date(business_date)
    cols = ["dataset_name", "metric_name", "metric_value", "status", "business_date", "pipeline_run_id", "reported_at"]
    return report.where(F.col("business_date") == F.lit(d)).select(*cols).orderBy(
        F.col("reported_at").desc_nulls_last(), F.col("dataset_name").asc_nulls_last(), F.col("metric_name").asc_nulls_last()
    )


def create_risk_view(spark: SparkSession, database: str) -> None:
    summary = qualified(database, "daily_vehicle_health_summary")
    view = qualified(database, "vehicle_health_risk_story")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {summaries.risk_story_sql(summary)}")
