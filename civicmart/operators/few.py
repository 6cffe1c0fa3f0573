"""Joining a wide table with a small share of its keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.sources.store import stored

MOST_SENT = 3_000_000  # keys that are sent to every task, some 200 MB


def join_few(rows: DataFrame, few: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """``rows`` joined with ``few``, which is written and counted first.  If it has few rows,
    they go to every task and the wide rows stay where they are; otherwise both sides are
    shuffled."""
    return rows.join(sent_if_few(stored(few, "few-keys")), list(on), how)


def sent_if_few(table: DataFrame) -> DataFrame:
    """A stored table, marked to be sent to every task that joins it if it has few rows."""
    return F.broadcast(table) if table.count() <= MOST_SENT else table
