"""Publishing results: temp views and versioned, atomically visible tables.

A Parquet overwrite is not atomic: a reader (or a rerun after a crash) can
see half-written files.  ``publish_table`` therefore never overwrites in
place.  Each write goes to a fresh version folder under
``<target>/<name>/``; Spark's commit protocol drops ``_SUCCESS`` there when
the job commits, and the version becomes current only when a ``_PUBLISHED``
marker is added afterwards.  Readers take the newest published version, so
they see either the old complete table or the new complete one, and the
leftovers of a stopped attempt (no marker) are ignored by every reader and
by reruns.  Old versions are kept; pruning them is a storage-retention
policy of the platform.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import checkpoint_dir

VERSION_PREFIX = "version-"
COMMITTED = "_SUCCESS"
PUBLISHED = "_PUBLISHED"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staging or intermediate result by name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def default_target(spark: SparkSession) -> str:
    """Where marts go when the caller names no folder: the ``salesmart.target``
    setting, else a ``marts`` folder beside the session's checkpoints."""
    configured = spark.conf.get("salesmart.target", None)
    if configured:
        return configured
    return checkpoint_dir(spark).rstrip("/") + "/marts"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())


def _touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def new_version_path(target: str, name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{target.rstrip('/')}/{name}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, target: str, name: str,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new, not yet published, version; return its folder."""
    path = new_version_path(target, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def mark_published(spark: SparkSession, version_path: str) -> None:
    """Make a committed version the current one for readers."""
    if not _exists(spark, f"{version_path}/{COMMITTED}"):
        raise RuntimeError(f"{version_path} was not committed; refusing to publish it")
    _touch(spark, f"{version_path}/{PUBLISHED}")


def current_version(spark: SparkSession, target: str, name: str) -> str | None:
    """Folder of the newest published version of ``name``, or None."""
    base = f"{target.rstrip('/')}/{name}"
    for child in reversed(_children(spark, base)):
        if child.startswith(VERSION_PREFIX) and _exists(spark, f"{base}/{child}/{PUBLISHED}"):
            return f"{base}/{child}"
    return None


def read_version(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_published(spark: SparkSession, target: str, name: str,
                   columns: list[str] | None = None) -> DataFrame | None:
    """The current version of ``name``, or None when nothing is published."""
    path = current_version(spark, target, name)
    return None if path is None else read_version(spark, path, columns)


def store_once(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder beside the session's checkpoints and read back,
    for steps that read it several times."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(df: DataFrame, target: str, name: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Replace table ``name`` under ``target`` in full and return the read-back.

    The read-back keeps ``df``'s column order and types (a partition column
    read from folder names is cast back to its written type).
    """
    spark = df.sparkSession
    path = write_version(df, target, name, partition_by)
    mark_published(spark, path)
    back = read_version(spark, path)
    return back.select(*[back[f.name].cast(f.dataType).alias(f.name) if f.name in (partition_by or []) else f.name
                         for f in df.schema.fields])
