"""Writing and reading the bronze, silver and gold tables of a lake folder.

Two publishing modes:

* ``replace``: the whole table is written to a new version folder
  ``<table>/_v/<run_id>``, read back and validated, and only then marked
  valid with a ``_VALID`` file.  Readers take the newest valid version, so a
  failed or interrupted run never exposes partial rows and the previous
  version stays readable until :func:`remove_unused` frees it.
* ``by_file``: the table is partitioned by a batch column (the source file)
  and written with dynamic partition overwrite, so a run replaces exactly
  the partitions of the files it loaded and leaves the others untouched;
  loading the same file twice gives the same rows once.

All paths go through the Hadoop file-system API, so any URI Spark can write
(HDFS, object stores, local) works the same way.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSIONS = "_v"
VALID = "_VALID"


# Folders that this process has written.  No other is ever removed.
_written: set[str] = set()


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random tag."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (never overwriting an existing one)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back; see :func:`remove`."""
    if exists(df.sparkSession, path):
        raise FileExistsError(path)
    _written.add(path)  # also if the write is stopped
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this process wrote it, and say whether it did."""
    if path not in _written:
        return False
    fs, p = _fs(spark, path)
    fs.delete(p, True)
    _written.discard(path)
    return True


def data_bytes(spark: SparkSession, path: str) -> int:
    """Size of all data files below a folder, of whatever version."""
    fs, p = _fs(spark, path)
    files, size = fs.listFiles(p, True), 0
    while files.hasNext():
        status = files.next()
        if status.getPath().getName().endswith(".parquet"):
            size += status.getLen()
    return size


@dataclass(frozen=True)
class Lake:
    """A lake folder: ``<root>/<layer>/<dataset>`` tables."""

    root: str

    def table(self, layer: str, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{dataset}"


class ValidationError(RuntimeError):
    """Staged rows failed validation; the previous version stays current."""


def publish_replace(df: DataFrame, table_path: str, run_id: str | None = None,
                    min_rows: int = 0, sort_by: list[str] | None = None) -> int:
    """Write ``df`` as a new version of a table and make it current once it
    reads back with at least ``min_rows`` rows.  Returns the row count.

    With ``sort_by`` the version is written as one globally ordered file set
    (used where row order is part of the result)."""
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    version = f"{table_path.rstrip('/')}/{VERSIONS}/{run_id}"
    n = stage(df.orderBy(*sort_by) if sort_by else df, version).count()
    if n < min_rows:
        raise ValidationError(f"{table_path}: {n} rows staged, at least {min_rows} required")
    touch(spark, f"{version}/{VALID}", str(n))
    return n


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Path of the newest validated version of a replaced table, or None."""
    base = f"{table_path.rstrip('/')}/{VERSIONS}"
    for run in reversed(list_dirs(spark, base)):
        if exists(spark, f"{base}/{run}/{VALID}"):
            return f"{base}/{run}"
    return None


def remove_unused(spark: SparkSession, table_path: str) -> int:
    """Remove the versions of a replaced table that are not current: superseded
    ones, and those of writes that failed or were stopped.  Returns how many.

    Only versions that this process wrote are removed, so writes of other
    sessions are safe; run it after a refresh, when no query still reads an
    older version.
    """
    base, current = f"{table_path.rstrip('/')}/{VERSIONS}", current_version(spark, table_path)
    return sum(remove(spark, f"{base}/{run}") for run in list_dirs(spark, base) if f"{base}/{run}" != current)


def publish_by_file(df: DataFrame, table_path: str, chunk_col: str | None = None,
                    chunk_rows: int = 1_000_000, partition_col: str = "file_id",
                    files: DataFrame | None = None) -> int:
    """Replace the partitions of the batches present in ``df``, and of those
    in ``files``, only.

    Every batch of ``files`` gets a placeholder, a row with none of the
    table's columns but the batch, so that its earlier rows go even if ``df``
    has none for it; :func:`read_by_file` leaves placeholders out.  Further
    columns of ``files`` are kept in the placeholder, and so are committed
    together with the batch's rows (see :func:`loaded_versions`).

    Rows are hash-partitioned on the batch column plus, with ``chunk_col``,
    the chunk ``chunk_col div chunk_rows``: a very large file is written by
    one task per chunk, a small file and its placeholder by one task, and each
    task writes few partition folders, so neither skew nor a flood of small
    files arises.
    The number of tasks is fixed: writing many small partitions takes long
    however few bytes they have, and adaptive execution would join them into
    one task.  Returns the rows written, counted while writing.
    """
    keys = [F.col(partition_col)]
    if chunk_col is not None:
        keys.append(F.coalesce(F.floor(F.col(chunk_col) / F.lit(chunk_rows)), F.lit(0)))
    written = Observation(f"written_{new_run_id()}")
    df = df.withColumn("_held", F.lit(True))
    if files is not None:
        df = df.unionByName(files.dropDuplicates([partition_col]), allowMissingColumns=True)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(tasks, *keys).observe(written, F.count("_held").alias("rows")).drop("_held")
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(table_path))
    return int(written.get["rows"])


VERSION = "struct<path: string, archive_bytes: bigint, modified_at: timestamp, ingested_at: timestamp>"


def file_versions(files: DataFrame, size: str = "archive_bytes") -> DataFrame:
    """Each file's id and, for its placeholder, the version now being loaded."""
    version = F.struct("path", F.col(size).alias("archive_bytes"), "modified_at",
                       F.current_timestamp().alias("ingested_at"))
    return files.select("file_id", version.cast(VERSION).alias("_version"))


def loaded_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """Versions of files whose rows a file-partitioned table holds.

    A version is part of the partition that it describes: it is listed as soon
    as the file's rows can be read, and never before.
    """
    if exists(spark, table_path):
        rows = spark.read.schema(f"_version {VERSION}").parquet(table_path)
    else:
        rows = spark.createDataFrame([], f"_version {VERSION}")
    return rows.where("_version IS NOT NULL").select("_version.*")


def holds_data(schema: StructType) -> str:
    """SQL condition that leaves out the placeholders of a file-partitioned table."""
    columns = ", ".join(f"CAST({name} AS STRING)" for name in schema.fieldNames() if name != "file_id")
    return f"coalesce({columns}) IS NOT NULL"


def read_by_file(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """Read a file-partitioned table with its declared schema (all partitions)."""
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames()).where(holds_data(schema))


def read_current(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame:
    """Read the current version of a replaced table."""
    v = current_version(spark, table_path)
    if v is None:
        raise FileNotFoundError(f"no valid version of {table_path}")
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(v)
