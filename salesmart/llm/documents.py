"""Shared pieces of the corpus operators: reading tables and mapping texts.

Corpus tables are Parquet files or folders named ``<table>.parquet`` in one
folder.  ``documents`` holds ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.session import checkpoint_dir

# Rows handled at once in a task; long texts make larger steps costly in memory.
ROWS = 1000
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def learnable(doc_id: str = "doc_id") -> Column:
    """True for the four fifths of documents whose labels may be learned from; false without an id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 != 0


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, which cuts its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


_worker = {"work": "", "release": []}


def release_with(clear: Callable[[], None]) -> None:
    """Calls ``clear`` when this Python worker turns to other work, to free memory kept between tasks."""
    _worker["release"].append(clear)


def start_work(name: str) -> None:
    if _worker["work"] != name:
        while _worker["release"]:
            _worker["release"].pop()()
        _worker["work"] = name


def map_arrow(df: DataFrame, keep: Iterable[str], added: str,
              work: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Columns ``keep`` of ``df`` plus those that ``work`` computes per batch.

    ``added`` names the new columns and their types; ``work`` returns one
    sequence for each.  A new column replaces a kept one of the same name.
    Kept columns pass through as Arrow arrays, so NULLs and types survive.
    """
    new = StructType.fromDDL(added)
    keep = [c for c in keep if c not in new.names]
    schema = StructType([df.schema[c] for c in keep] + new.fields)
    types = list(to_arrow_schema(new).types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_work(f"{work.__module__}.{work.__qualname__}")
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            made = [values if isinstance(values, pa.Array) else pa.array(values, type=kind)
                    for values, kind in zip(work(batch), types)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + made, schema.names)

    return df.mapInArrow(run, schema)


def change_documents(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with exactly the columns of ``docs``.

    Columns beyond those of ``documents`` are renamed meanwhile, so that they
    cannot clash with names that ``change`` uses itself.
    """
    other = {name: f"_other_{i}" for i, name in enumerate(docs.columns) if name not in COLUMNS}
    changed = change(docs.withColumnsRenamed(other))
    return changed.select([F.col(other.get(name, name)).alias(name) for name in docs.columns])


def texts(batch: pa.RecordBatch) -> list[str]:
    """The batch's texts, NULL as an empty text."""
    return [text or "" for text in batch.column("text").to_pylist()]
