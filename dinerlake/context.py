"""Run stamps and the shared folder that jobs materialize intermediate tables in."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Session settings a caller may use to pin the stamps of a run.
RUN_ID_CONF = "spark.dinerlake.run_id"
RUN_TS_CONF = "spark.dinerlake.run_ts"
# Where a local session without spark.checkpoint.dir keeps its own folder.
LOCAL_DIR_CONF = "spark.dinerlake.local_dir"


@dataclass(frozen=True)
class RunContext:
    """The id and timestamp stamped on every row a pipeline run writes.

    One timestamp serves the whole run, so every table of a refresh carries
    the same build time.
    """

    run_id: str
    run_ts: dt.datetime

    @property
    def run_date(self) -> dt.date:
        """The UTC calendar date of ``run_ts``."""
        return self.run_ts.astimezone(dt.timezone.utc).date()

    @staticmethod
    def now(run_id: str | None = None) -> RunContext:
        return RunContext(run_id or str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc))

    @staticmethod
    def from_session(spark: SparkSession) -> RunContext:
        """Stamps pinned in the session settings, else a fresh id and the current time."""
        run_id = spark.conf.get(RUN_ID_CONF, None)
        run_ts = spark.conf.get(RUN_TS_CONF, None)
        ts = (
            dt.datetime.fromisoformat(run_ts).astimezone(dt.timezone.utc)
            if run_ts
            else dt.datetime.now(dt.timezone.utc)
        )
        return RunContext(run_id or str(uuid.uuid4()), ts)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and materialized tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own, which is then used as its
    checkpoint folder too.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_DIR_CONF, None)
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    base = tempfile.mkdtemp(prefix="dinerlake-")
    spark.conf.set(LOCAL_DIR_CONF, base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/dinerlake/{name}-{uuid.uuid4().hex[:12]}"
