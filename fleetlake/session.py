"""Session helpers: the UTC clock, the shared work folder and run context."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def use_utc(spark: SparkSession) -> None:
    """All feed times are UTC; pin the session zone so dates and displays agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local session, whose executors
    are threads of this process, gets a private folder where the setting is
    absent; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="fleetlake-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, where it outlives a lost executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's tables."""
    base = shared_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored_by_column(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once and stored as Parquet in the shared folder: later steps read only the columns they need."""
    path = f"{new_work_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_business_date(d: str) -> str:
    """Validate a 'YYYY-MM-DD' business date before it reaches a path or filter."""
    if not isinstance(d, str) or not _DATE_RE.match(d):
        raise ValueError(f"business date must be 'YYYY-MM-DD', got {d!r}")
    dt.date.fromisoformat(d)
    return d


@dataclass(frozen=True)
class RunContext:
    """Fixed once per run: the business date, a run id and one timestamp."""

    business_date: str
    run_id: str
    run_ts: dt.datetime

    @staticmethod
    def create(business_date: str, run_id: str | None = None, run_ts: dt.datetime | None = None) -> "RunContext":
        check_business_date(business_date)
        if run_ts is None:
            run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        elif run_ts.tzinfo is None:
            run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
        if run_id is None:
            run_id = f"vehicle_health_{business_date}_{uuid.uuid4().hex[:8]}"
        return RunContext(business_date, run_id, run_ts)

    @property
    def source_zip(self) -> str:
        return archive_name(self.business_date)


def archive_name(business_date: str) -> str:
    """Archive base name of a business date: vehicle_health_YYYY_MM_DD.zip."""
    return "vehicle_health_" + check_business_date(business_date).replace("-", "_") + ".zip"
