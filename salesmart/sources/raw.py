"""Scans of the raw landing tables.

Each raw table is a Parquet dataset named after the table under one folder
(``<location>/<name>.parquet``).  ``load_source`` compares the footer of every
stored file with the declared schema before any row is read, because Spark
reads a column that one file lacks as NULL.  The scan then uses the declared
schema, so Catalyst can prune columns and push filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from salesmart.sources.schemas import RAW_TABLES, REPORT_TABLES

FILES_PER_TASK = 100
SHOWN_FILES = 20


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def source_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def schema_problems(stored: T.StructType, declared: T.StructType) -> str:
    """What ``stored`` lacks of ``declared`` or holds with another type; empty if nothing."""
    types = {field.name: field.dataType for field in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in types:
            problems.append(f"missing column {field.name}")
        elif types[field.name] != field.dataType:
            problems.append(f"column {field.name} is {types[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    return "; ".join(problems)


def check_files(spark: SparkSession, files: list[str], declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` if any file's own schema departs from ``declared``.

    Tasks read the footers, many files each, and report only files at fault.
    Files in storage that Arrow cannot open are left to Spark's reader, one by one.
    """
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file in batch.column("file").to_pylist():
                try:
                    system, path = FileSystem.from_uri(file)
                    stored = from_arrow_schema(pq.read_schema(path, filesystem=system), prefer_timestamp_ntz=True)
                except (pa.ArrowException, OSError):
                    found.append((file, None))
                    continue
                if problems := schema_problems(stored, declared):
                    found.append((file, problems))
            yield pa.RecordBatch.from_pylist([{"file": f, "problems": p} for f, p in found],
                                             pa.schema([("file", pa.string()), ("problems", pa.string())]))

    tasks = -(-len(files) // FILES_PER_TASK)
    at_fault = []
    if len(files) > 1:
        listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(tasks)
        at_fault = listed.mapInArrow(read_footers, "file string, problems string").collect()
        files = [row["file"] for row in at_fault if row["problems"] is None]
    problems = [f"{row['file']}: {row['problems']}" for row in at_fault if row["problems"]]
    for file in files:
        if found := schema_problems(spark.read.parquet(unquote(file)).schema, declared):
            problems.append(f"{file}: {found}")
    if problems:
        more = f"\nand {len(problems) - SHOWN_FILES} more files" if len(problems) > SHOWN_FILES else ""
        raise SchemaMismatch("\n".join(sorted(problems)[:SHOWN_FILES]) + more)


def load_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read raw table ``name`` under ``location`` with its declared schema.

    Extra stored columns are ignored; a declared column that is missing or has
    another type in any file raises ``SchemaMismatch`` before any data is read.
    """
    known = RAW_TABLES | REPORT_TABLES
    if name not in known:
        raise KeyError(f"unknown raw table {name!r}; known: {sorted(known)}")
    df = spark.read.schema(known[name]).parquet(source_path(location, name))
    check_files(spark, df.inputFiles(), known[name])
    return df


class RawTables:
    """The raw sales tables as lazily read DataFrames.

    A table is listed, checked and opened when it is first asked for, so a
    result needs only the tables that it reads.  With ``until``, each holds
    only the rows modified up to then.
    """

    def __init__(self, spark: SparkSession, location: str, until: dt.datetime | None = None):
        self.spark, self.location, self.until = spark, location, until

    def open(self, name: str) -> DataFrame:
        rows = load_source(self.spark, name, self.location)
        return rows if self.until is None else rows.where(F.col("modified_date") <= F.lit(self.until))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "RawTables":
        """The raw tables under ``location`` as they are now, files that landed lately included."""
        return cls(spark, location)

    @cached_property
    def order_header(self) -> DataFrame:
        return self.open("sales_order_header")

    @cached_property
    def order_detail(self) -> DataFrame:
        return self.open("sales_order_detail")

    @cached_property
    def customer(self) -> DataFrame:
        return self.open("sales_customer")

    @cached_property
    def territory(self) -> DataFrame:
        return self.open("sales_territory")

    @cached_property
    def product(self) -> DataFrame:
        return self.open("product_master")

    @cached_property
    def subcategory(self) -> DataFrame:
        return self.open("product_subcategory")

    @cached_property
    def category(self) -> DataFrame:
        return self.open("product_category")

    @cached_property
    def salesperson(self) -> DataFrame:
        return self.open("sales_person")

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "sales_order_header": self.order_header,
            "sales_order_detail": self.order_detail,
            "sales_customer": self.customer,
            "sales_territory": self.territory,
            "product_master": self.product,
            "product_subcategory": self.subcategory,
            "product_category": self.category,
        }


def source_load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows read and rows lacking their identifying (first) column, per table.

    Each table is scanned once for both counts; the per-table one-row results
    are unioned, so the report costs one pass over every input.
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(key).isNull()).alias("null_key_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "null_key_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statement of what ``source_load_report`` returns for the raw folder.
RAW_SOURCE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {schema.fields[0].name} IS NULL) AS null_key_rows FROM {name}"
    for name, schema in RAW_TABLES.items())
