"""civicmart: a Spark warehouse and reporting library for municipal service requests.

Raw yearly case exports are cleaned into a typed stage table, modelled as a star
schema (date, time, location, request-detail and source dimensions, district
lookups and a request fact) and reported on: request volume, resolution time,
service-level compliance and each neighborhood's leading issues.  Every step is
a DataFrame plan that Spark optimises and runs; Parquet is the store and JDBC an
optional connector.

Layout:
    functions/  Column expressions (parsing, keys, exact rounding, street parsing).
    operators/  Reusable DataFrame operators (dense ids, first row per group,
                key lookup, pointer-jumping chains, hash sampling).
    sources/    Readers and writers: raw tables, CSV exports, Parquet tables, JDBC.
    plans/      Warehouse builders, reports, quality checks, incremental loads,
                approximate queries and models.
    streaming/  Structured Streaming jobs over export and update streams.
    jobs.py     One ``(spark, source_dir)`` entry point per job.
"""

from civicmart.config import RunInfo, WarehouseSettings

__all__ = ["RunInfo", "WarehouseSettings"]
