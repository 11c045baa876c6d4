"""Partitioned Parquet datasets in the two curated folder layouts.

* table-first: ``<root>/business_date=<d>/<key>=<v>/`` (the date is only in the path)
* date-first:  ``<root>/business_date=<d>/<table>/<key>=<v>/`` (the date is also in the files)

Reads always pass the declared schema, so partition values come back as text
exactly as written ('007' stays '007'), and glob only the declared key folders,
so stray folders next to the partitions are never read. Writes replace exactly
one business date's folder.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlake.schemas import TableSpec
from fleetlake.session import check_business_date

TABLE_FIRST = "table-first"
DATE_FIRST = "date-first"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Name and path of the folders directly under ``path`` (a metadata listing)."""
    fs, p = _fs_path(spark, path)
    found = fs.listStatus(p) if fs.exists(p) else []
    return sorted((s.getPath().getName(), s.getPath().toString()) for s in found if s.isDirectory())


def _read_schema(spec: TableSpec, keys: tuple[str, ...]) -> StructType:
    """File columns followed by the path keys, every key typed as text."""
    files = [f for f in spec.schema.fields if f.name not in keys]
    return StructType(files + [StructField(k, StringType()) for k in keys])


def _empty(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def scan_partitioned_parquet(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Read a table-first dataset under its declared schema.

    A root with no partitions gives an empty table with that schema; a root
    that does not exist is an error, so a mistyped path cannot pass for an
    empty table (and, fed to a reload, clear a date).
    """
    root = root.rstrip("/")
    if not path_exists(spark, root):
        raise FileNotFoundError(f"dataset root does not exist: {root}")
    keys = spec.partition_keys
    pattern = root + "".join(f"/{k}=*" for k in keys)
    try:
        df = spark.read.schema(_read_schema(spec, keys)).option("basePath", root).parquet(pattern)
        # Touch the file index now, so an empty match is reported here.
        df.schema
    except Exception as e:  # PATH_NOT_FOUND: no partition folder matched
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return _empty(spark, spec)
        raise
    return df.select(*spec.columns)


def date_first_dir(root: str, spec: TableSpec, business_date: str) -> str:
    return f"{root.rstrip('/')}/business_date={check_business_date(business_date)}/{spec.name}"


def stage_date_slice(spark: SparkSession, root: str, spec: TableSpec, business_date: str) -> DataFrame:
    """One business date of a date-first dataset, read from that date's folder only.

    The sub-partition keys (``model``, ``region``) become plain text columns; the
    date itself is read from inside the files. A date without a folder gives no rows.
    """
    path = date_first_dir(root, spec, business_date)
    sub_keys = tuple(k for k in spec.partition_keys if k != "business_date")
    if not path_exists(spark, path):
        return _empty(spark, spec)
    reader = spark.read.schema(_read_schema(spec, sub_keys))
    if sub_keys:
        pattern = path + "".join(f"/{k}=*" for k in sub_keys)
        try:
            df = reader.option("basePath", path).parquet(pattern)
            df.schema
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return _empty(spark, spec)
            raise
    else:
        df = reader.parquet(path)
    return df.select(*spec.columns)


def write_curated_parquet(
    df: DataFrame, root: str, spec: TableSpec, business_date: str, layout: str = TABLE_FIRST
) -> str:
    """Write one business date of a dataset, replacing that date's folder as a whole.

    Rows of other dates in ``df`` are ignored. The folder is overwritten in
    static mode, so sub-partitions the new rows lack disappear too; other dates
    are untouched. A ``rebalance`` hint on the keys lets adaptive execution
    split a hot partition value into several files instead of one huge task.
    Returns the folder written.
    """
    d = check_business_date(business_date)
    rows = df.where(F.col("business_date") == F.lit(d))
    sub_keys = [k for k in spec.partition_keys if k != "business_date"]
    if layout == TABLE_FIRST:
        target = f"{root.rstrip('/')}/business_date={d}"
        rows = rows.select(*[c for c in spec.columns if c != "business_date"])
    elif layout == DATE_FIRST:
        target = date_first_dir(root, spec, d)
        rows = rows.select(*spec.columns)
    else:
        raise ValueError(f"unknown layout {layout!r}")
    if sub_keys:
        rows = rows.hint("rebalance", *sub_keys)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if sub_keys:
        writer = writer.partitionBy(*sub_keys)
    writer.parquet(target)
    return target


def replace_dates(rows: DataFrame, root: str, spec: TableSpec, dates: list[str]) -> None:
    """Replace several business dates of a table-first dataset as wholes, reading ``rows`` once for all of them.

    ``rows`` must not be read from ``root``. Rows of other dates are ignored;
    partitions of ``dates`` that get no new rows are emptied.
    """
    spark, keys = rows.sparkSession, list(spec.partition_keys)
    new = rows.where(F.col("business_date").isin([check_business_date(d) for d in dates])).select(*spec.columns)
    (
        new.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys).parquet(root)
    )
    # A missing or blank key has a folder of its own.
    written = {tuple(v or "__HIVE_DEFAULT_PARTITION__" for v in r) for r in new.select(*keys).distinct().collect()}
    folders = [((), root.rstrip("/"))]
    for key in keys:
        folders = [
            ((*values, unquote(name.split("=", 1)[1])), path)
            for values, folder in folders for name, path in subfolders(spark, folder)
            if name.startswith(f"{key}=") and (values or name.split("=", 1)[1] in dates)
        ]
    nothing = spark.createDataFrame([], StructType([f for f in spec.schema.fields if f.name not in keys]))
    for values, path in folders:
        if values not in written:
            nothing.write.mode("overwrite").parquet(path)


def list_dates(spark: SparkSession, root: str) -> list[str]:
    """Business dates with a ``business_date=<d>`` folder under ``root`` (a metadata listing)."""
    names = [name for name, _ in subfolders(spark, root.rstrip("/"))]
    return [name.split("=", 1)[1] for name in names if name.startswith("business_date=")]


def read_curated(spark: SparkSession, root: str, spec: TableSpec, layout: str = TABLE_FIRST) -> DataFrame:
    """Read a whole curated dataset back in either layout."""
    if layout == TABLE_FIRST:
        return scan_partitioned_parquet(spark, root, spec)
    if not path_exists(spark, root.rstrip("/")):
        raise FileNotFoundError(f"dataset root does not exist: {root}")
    out = _empty(spark, spec)
    for d in list_dates(spark, root):
        out = out.unionByName(stage_date_slice(spark, root, spec, d))
    return out
