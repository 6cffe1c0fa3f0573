"""Run stamps, warehouse settings and the shared storage location."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# The ten yearly exports that make up a full load.
LOAD_YEARS: tuple[int, ...] = tuple(range(2015, 2025))

# Calendar span of the date dimension, both ends included.
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2040, 12, 31)


@dataclass(frozen=True)
class RunInfo:
    """One value that stamps every table written by a load.

    ``timestamp`` fills ``db_created_datetime``, ``user`` fills ``created_by`` and
    ``process_id`` identifies the load.  The modified columns stay NULL: a load
    only ever creates rows.
    """

    timestamp: dt.datetime
    user: str = "system"
    process_id: int = 1

    @staticmethod
    def now(user: str = "system") -> "RunInfo":
        stamp = dt.datetime.now().replace(microsecond=0)
        return RunInfo(stamp, user, os.getpid())


@dataclass(frozen=True)
class WarehouseSettings:
    """Parameters of a load: which years, where the city is, which run."""

    years: tuple[int, ...] = LOAD_YEARS
    open_years: tuple[int, ...] = LOAD_YEARS  # of the requests that become facts
    city: str = "Harborview"
    state: str = "ZZ"
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END
    run: RunInfo = field(default_factory=RunInfo.now)

    @property
    def first_open(self) -> dt.datetime:
        return dt.datetime(min(self.open_years), 1, 1)

    @property
    def end_open(self) -> dt.datetime:
        return dt.datetime(max(self.open_years) + 1, 1, 1)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables go there, so they survive the loss of an
    executor.  On a cluster the setting is required.  A local session without it
    (a laptop or a test) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="civicmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def shared_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables written by one job, under the checkpoint root."""
    base = checkpoint_root(spark)
    return f"{base.rstrip('/')}/civicmart/{name}-{uuid.uuid4().hex[:12]}"
