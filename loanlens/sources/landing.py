"""Scans of the landing tables and the ingest job that produces them.

A landing location is a folder holding one Parquet table per source, named
``<table>.parquet`` (a file or a folder of part files). Ingest resolves the
declared columns of a raw export by name, without regard to case: extra
source columns are ignored and a missing declared column fails at plan
time, before any data is read. Scans of landing tables then read with the
declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.expressions import run_stamp
from loanlens.plans.storage import TableStore, new_build_id
from loanlens.sources.schemas import LANDING_TABLES, LOADED_AT, landing_columns, landing_schema


class MissingColumnError(ValueError):
    """A declared source column is absent from the raw input."""


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def landing_path(spark: SparkSession, location: str, table: str) -> str:
    """Where a landing table's rows are: its newest published copy, else ``<table>.parquet``."""
    published = TableStore(spark, location).published_path(table)
    return published or table_path(location, table)


def scan_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Full scan of one landing table, with its declared columns and types.

    A table that lacks a declared column fails here, before any row is read.
    Nothing is filtered or cast; Catalyst prunes unused columns and pushes
    later filters into the Parquet reader.
    """
    if table not in LANDING_TABLES:
        raise ValueError(f"unknown landing table {table!r}")
    path = landing_path(spark, location, table)
    _resolve(spark.read.parquet(path), landing_columns(table), table)
    return spark.read.schema(landing_schema(table)).parquet(path)


def scan_all(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return {t: scan_source(spark, location, t) for t in LANDING_TABLES}


def _resolve(raw: DataFrame, wanted: list[str], table: str) -> list[Column]:
    """Match declared names to raw columns without regard to case."""
    by_lower = {c.lower(): c for c in raw.columns}
    out = []
    for name in wanted:
        found = by_lower.get(name.lower())
        if found is None:
            raise MissingColumnError(f"{table}: declared column {name} is missing")
        out.append(F.col(f"`{found}`").alias(name))
    return out


def conform_raw(raw: DataFrame, table: str, run_ts: Column | None = None) -> DataFrame:
    """Bring a raw source frame to its landing shape.

    Declared columns are matched without regard to case and cast to their
    declared types (integral text such as ``'2.0'`` is read through a decimal,
    so it is accepted and rounded). ``_loaded_at`` keeps its value where the
    source has one and is the run time elsewhere.
    """
    if table not in LANDING_TABLES:
        raise ValueError(f"unknown landing table {table!r}")
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for name, kind in LANDING_TABLES[table]:
        found = by_lower.get(name.lower())
        if found is None:
            raise MissingColumnError(f"{table}: declared column {name} is missing")
        c = F.col(f"`{found}`")
        source_type = dict(raw.dtypes)[found]
        if source_type != kind:
            if kind == "bigint" and source_type == "string":
                c = c.cast("decimal(38,0)").cast("bigint")
            else:
                c = c.cast(kind)
        cols.append(c.alias(name))
    stamp = run_stamp(run_ts)
    loaded = by_lower.get(LOADED_AT)
    if loaded is None:
        cols.append(stamp.alias(LOADED_AT))
    else:
        cols.append(F.coalesce(F.col(f"`{loaded}`").cast("timestamp"), stamp).alias(LOADED_AT))
    return raw.select(*cols)


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw export; CSV is read as text with a header and typed later."""
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return spark.read.format(fmt).load(path)


def ingest_csv(spark: SparkSession, path: str, table: str,
               run_ts: Column | None = None) -> DataFrame:
    """One raw CSV export (with a header) in its landing shape, not yet stored."""
    return conform_raw(read_raw(spark, path, "csv"), table, run_ts)


def ingest(spark: SparkSession, raw_location: str, landing_location: str,
           fmt: str = "parquet", run_ts: Column | None = None) -> DataFrame:
    """Land the four raw tables as Parquet, replacing earlier landing tables.

    Each table is written to a new folder and then published (see
    :class:`loanlens.plans.storage.TableStore`), so readers switch to the new
    rows only once they are complete and nothing earlier is deleted.

    Returns one row per table: rows read (a count of the raw input), rows
    written (read back from the written files) and the number of columns
    written.
    """
    store = TableStore(spark, landing_location)
    build_id = new_build_id()
    results = []
    for table in LANDING_TABLES:
        suffix = "csv" if fmt == "csv" else "parquet"
        raw = read_raw(spark, f"{raw_location.rstrip('/')}/{table}.{suffix}", fmt)
        landed = conform_raw(raw, table, run_ts)
        written = spark.read.parquet(store.write(landed, table, build_id))
        results.append((table, raw.count(), written.count(), len(written.columns)))
    return spark.createDataFrame(
        results, "table_name string, rows_read bigint, rows_written bigint, columns_written bigint")
