"""Parquet tables of one warehouse location.

Each table's columns and partitioning are kept in a small file beside it
(``_tables/<name>.json``).  So a table without rows can still be read, and
reading never has to open data files to learn their columns.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.config import shared_location


class TableStore:
    """Named Parquet tables under one root folder (``<root>/<name>``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _hadoop(self, name: str):
        """The Hadoop path of ``name`` and its file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        path, fs = self._hadoop(name)
        return bool(fs.exists(path))

    def state(self, name: str) -> tuple[int, int, int] | None:
        """Bytes, files and time of change of a table's folder or file, if it exists."""
        path, fs = self._hadoop(name)
        if not fs.exists(path):
            return None
        content = fs.getContentSummary(path)
        return content.getLength(), content.getFileCount(), fs.getFileStatus(path).getModificationTime()

    def _declaration(self, name: str) -> dict:
        path, fs = self._hadoop(f"_tables/{name}.json")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, name: str) -> DataFrame:
        schema = T.StructType.fromJson(self._declaration(name)["schema"])
        return self.spark.read.schema(schema).parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Replace the whole table, its columns and partitioning included."""
        declaration = {"schema": df.schema.jsonValue(), "partition_by": list(partition_by)}
        self.write_marker(f"_tables/{name}.json", json.dumps(declaration))
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(self.path(name))

    def complete(self, name: str) -> bool:
        """Whether the last write of the table ran to its end."""
        return self.exists(f"{name}/_SUCCESS")

    def create(self, name: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """A table with these columns and no rows."""
        self.overwrite(self.spark.createDataFrame([], schema), name, partition_by)

    def clear(self, name: str) -> None:
        """Remove all rows of a table; its columns and partitioning stay."""
        declared = self._declaration(name)
        self.create(name, T.StructType.fromJson(declared["schema"]), declared["partition_by"])

    def declare(self, name: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """A new table without rows.  Its columns may be required (not nullable) and have
        a default, text under ``default`` in their metadata; a table that exists stays."""
        if self.exists(f"_tables/{name}.json"):
            raise ValueError(f"table {name} exists already")
        self.create(name, schema, partition_by)
        # the frame written for the table has lost what only a declaration knows
        self.write_marker(f"_tables/{name}.json", json.dumps({"schema": schema.jsonValue(), "partition_by": list(partition_by)}))

    def declared_columns(self, name: str) -> T.StructType:
        return T.StructType.fromJson(self._declaration(name)["schema"])

    def insert(self, df: DataFrame, name: str) -> None:
        """Add the rows of ``df`` to a declared table.  A column that ``df`` lacks takes its
        default, or NULL."""
        declared = self.declared_columns(name)
        df.select(*[
            (F.col(c.name) if c.name in df.columns else F.lit(c.metadata.get("default"))).cast(c.dataType).alias(c.name)
            for c in declared
        ]).write.mode("append").partitionBy(*self._declaration(name)["partition_by"]).parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Add files to the table; existing files are untouched."""
        if not self.exists(f"_tables/{name}.json"):
            self.create(name, df.schema, partition_by)
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path(name))

    def replace_partition(self, df: DataFrame, name: str, column: str, value: int) -> None:
        """Make the rows of ``df`` with ``column = value`` that partition's only rows.

        Other partitions' files are not touched.  Without such rows the partition
        is empty afterwards.
        """
        if not self.exists(f"_tables/{name}.json"):
            self.create(name, df.schema, (column,))
        rows = df.where(F.col(column) == value).drop(column)
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/{column}={value}")

    def write_marker(self, name: str, text: str = "") -> None:
        """Write a small marker file (for example, a completed partition)."""
        path, fs = self._hadoop(name)
        out = fs.create(path, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def list_names(self, prefix: str) -> list[str]:
        """Child names of ``<root>/<prefix>`` (empty when it does not exist)."""
        path, fs = self._hadoop(prefix)
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps reuse
    it, and a lost executor never recomputes what led to it."""
    path = shared_location(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of a table that ``stored`` wrote, once nothing reads it any more."""
    folder, name = table.stored_at.rsplit("/", 1)
    path, fs = TableStore(table.sparkSession, folder)._hadoop(name)
    fs.delete(path, True)
