"""Yearly CSV exports as the city publishes them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What the reader puts for an empty field; text that no export holds.
NO_VALUE = "\u0001"

SHARE_BYTES = 32 << 20  # of a file that one task reads

# A line whose quoted values all end in it; quotes inside of unquoted values are plain text.
_FINISHED = re.compile(r'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+)?+(?:,|\Z))*+')
# What is open at the end of a share: nothing, a record from an earlier share, or one that began there.
_CLOSED, _EARLIER, _OWN = range(3)


def _breaks_off(line: str, inside: bool) -> bool:
    """Whether a quoted value goes on after ``line``, which may begin ``inside`` of one."""
    if '"' not in line:
        return inside
    return not _FINISHED.fullmatch('"' + line if inside else line)


def _share_ends(index: int, lines: Iterator[tuple[int, str]]) -> Iterator[tuple[int, bool, list[int]]]:
    """What is open at the end of a share if it begins outside of a quoted value, and if inside,
    and whether a file begins with it."""
    ends, first = [_CLOSED, _EARLIER], None
    for offset, line in lines:
        first = offset if first is None else first
        goes_on = {inside: _breaks_off(line, inside) for inside in {end != _CLOSED for end in ends}}
        ends = [_CLOSED if not goes_on[end != _CLOSED] else end or _OWN for end in ends]
    yield index, first == 0, ends


def _share_records(index: int, lines: Iterator[tuple[int, str]], began: int | None) -> Iterator[tuple]:
    """The records of a share without the header.  ``began`` is the share in which the record began
    that is open at its start.  Pieces of records that lie in several shares carry that share and their own."""
    held, header = [], False
    for offset, line in lines:
        header = header or offset == 0
        held.append(line)
        if _breaks_off(line, began is not None):
            began = index if began is None else began
            continue
        record = "\n".join(held)
        if began not in (None, index):
            yield record, began, index
        elif record not in ("", "\r") and not header:
            yield record, None, None
        held, header, began = [], False, None
    if held:
        yield "\n".join(held), began, index


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a header CSV as text, one per row, without the header.  Quoted values may hold line
    breaks.

    Tasks read shares of a file.  Whether a share begins inside of a quoted value depends on all
    shares before it, so a first pass finds how each one ends in either case.
    """
    lines = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": "\n", "mapreduce.input.fileinputformat.split.maxsize": str(SHARE_BYTES)},
    )
    began, starts = None, {}
    for index, new_file, ends in sorted(lines.mapPartitionsWithIndex(_share_ends).collect()):
        began = None if new_file else began
        starts[index] = began
        end = ends[began is not None]
        began = None if end == _CLOSED else index if end == _OWN else began
    rows = spark.createDataFrame(
        lines.mapPartitionsWithIndex(lambda index, share: _share_records(index, share, starts[index])),
        "record string, began int, share int", verifySchema=False,
    )
    records = rows.where("began IS NULL").select("record")
    if began is not None or any(b is not None for b in starts.values()):
        pieces = F.array_sort(F.collect_list(F.struct("share", "record")))
        records = records.union(rows.where("began IS NOT NULL").groupBy("began").agg(
            F.array_join(F.transform(pieces, lambda p: p["record"]), "\n").alias("record")
        ).select("record"))
    # where lines end in \r\n, so do those inside of values; they are read as \n
    plain = F.expr(r"replace(left(record, length(record) - 1), '\r\n', '\n')")
    return records.select(F.when(F.endswith("record", F.lit("\r")), plain).otherwise(F.col("record")).alias("record"))


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = False,
    escape: str = '"',
) -> DataFrame:
    """A header CSV, every column as text unless ``schema`` is given.  An empty field
    is NULL, a quoted empty field is empty text.

    With a schema, ``enforceSchema`` is off, so a file whose header names the
    columns in another order fails instead of silently binding by position.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
        .option("nullValue", NO_VALUE)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def csv_yearly_scan(
    spark: SparkSession,
    template: str,
    years: Iterable[int],
    columns: Iterable[str],
    multi_line: bool = False,
) -> tuple[DataFrame, list[int]]:
    """Read one file per year (``template`` holds ``{year}``) and union them by
    column name, adding ``export_year``.  Returns the union and the years whose
    file is missing; missing years are skipped rather than failing the load.

    Files are read one by one so that each header binds its own column order;
    columns absent from a file are NULL.  ``multi_line`` allows line breaks inside
    quoted values.
    """
    wanted = list(columns)
    frames: list[DataFrame] = []
    missing: list[int] = []
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for year in years:
        path = template.format(year=year)
        p = jvm_path(path)
        if not p.getFileSystem(conf).exists(p):
            missing.append(year)
            continue
        raw = csv_scan(spark, path, multi_line=multi_line)
        if multi_line:
            names = ", ".join(f"`{c.replace('`', '``')}` string" for c in raw.columns)
            options = {"multiLine": "true", "lineSep": "\n", "escape": '"', "nullValue": NO_VALUE}
            raw = csv_records(spark, path).select(F.from_csv("record", names, options).alias("r")).select("r.*")
        present = set(raw.columns)
        frames.append(
            raw.select(
                *[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in wanted],
                F.lit(year).cast("int").alias("export_year"),
            )
        )
    if not frames:
        schema = T.StructType(
            [T.StructField(c, T.StringType()) for c in wanted]
            + [T.StructField("export_year", T.IntegerType())]
        )
        return spark.createDataFrame([], schema), missing
    return reduce(lambda a, b: a.unionByName(b), frames), missing
