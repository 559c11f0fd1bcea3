"""Versioned tables: every publish writes a complete new version.

A version's rows lie in a folder of their own, ``v00000001-<attempt>``.  It
counts once the small file ``v00000001``, which names that folder, exists.
That file is created without overwriting, after the rows are complete: readers
see the newest complete version and never a half-written one, and of two
writers with the same number one fails.  Files are reached through the Hadoop
file system of the path, so the same code works on local disks, HDFS and
object stores that support exclusive creation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` exists)."""
    fs, p, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def _number(name: str) -> int | None:
    return int(name[1:]) if name.startswith(_PREFIX) and name[1:].isdigit() else None


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the published versions, ascending."""
    fs, p, _ = _fs(spark, table_dir)
    found = fs.listStatus(p) if fs.exists(p) else []
    return sorted(_number(s.getPath().getName()) for s in found
                  if _number(s.getPath().getName()) is not None and s.getLen() > 0)


def version_path(spark: SparkSession, table_dir: str, number: int) -> str:
    """The folder that holds the rows of a published version."""
    fs, p, _ = _fs(spark, f"{table_dir}/{_PREFIX}{number:08d}")
    file = fs.open(p)
    try:
        return f"{table_dir}/{bytes(file.readAllBytes()).decode()}"
    finally:
        file.close()


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    found = versions(spark, table_dir)
    return version_path(spark, table_dir, found[-1]) if found else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version in {table_dir}")
    return spark.read.parquet(path)


def next_version(spark: SparkSession, table_dir: str) -> int:
    return max((_number(n) or 0 for n in list_children(spark, table_dir)), default=0) + 1


def publish(df: DataFrame, table_dir: str, number: int | None = None) -> str:
    """Write ``df`` as the next version and return its path.

    ``number`` is the version to publish, by default the next one; a merge that
    starts from the current version passes ``next_version`` as of its start.
    If another writer has published that version in the meantime this fails,
    and the other's rows stay."""
    spark = df.sparkSession
    version, folder = _names(number or next_version(spark, table_dir))
    df.write.mode("errorifexists").parquet(f"{table_dir}/{folder}")
    _announce(spark, table_dir, version, folder)
    return f"{table_dir}/{folder}"


def _names(number: int) -> tuple[str, str]:
    version = f"{_PREFIX}{number:08d}"
    return version, f"{version}-{uuid.uuid4().hex[:16]}"


def _announce(spark: SparkSession, table_dir: str, version: str, folder: str) -> None:
    """Make the rows in ``folder`` the version; fails if it exists already."""
    fs, p, _ = _fs(spark, f"{table_dir}/{version}")
    file = fs.create(p, False)
    try:
        file.write(folder.encode())
    finally:
        file.close()


# --- several tables that change together ----------------------------------------------

Write = Callable[[str, DataFrame], DataFrame]


def publish_together(spark: SparkSession, root: str, build: Callable[[Write], None], number: int | None = None) -> None:
    """Publish several tables as one version, all or none.

    ``build`` is called with a function that writes a table under a name and
    returns it read back, so that a later table can be made from an earlier
    one.  Readers see the version once ``build`` is through; if it fails or the
    job is killed they keep the tables of the version before.
    """
    version, folder = _names(number or next_version(spark, root))

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{root}/{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{folder}/{name}")

    build(write)
    _announce(spark, root, version, folder)


def read_together(spark: SparkSession, root: str) -> Callable[[str], DataFrame] | None:
    """A function from a name to that table of the newest version, None before the
    first one.  All tables that it reads belong to the same version."""
    path = current_path(spark, root)
    return None if path is None else lambda name: spark.read.parquet(f"{path}/{name}")


# --- per-batch logs for streaming sinks ----------------------------------------------

MERGE = 32  # batches, or merged folders of the next smaller size, that are merged into one


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> str:
    """Append one micro-batch's rows to a batch log, idempotently, and return
    the folder that holds them.

    Every attempt writes a new folder ``batch_id=<n>/attempt=<uuid>``; readers
    take one committed attempt per batch, so a batch replayed after a restart
    adds nothing and nothing is ever deleted.  Every ``MERGE`` batches the ones
    before are copied into one folder, and ``MERGE`` such folders into one of the
    next size, so that readers open few folders however many batches there were.
    A batch can be replayed only until the next one begins; merged are those
    before the one that is being written."""
    size = MERGE
    while batch_id and batch_id % size == 0:
        _merge(df.sparkSession, log_dir, batch_id - size, batch_id, df.schema)
        size *= MERGE
    path = f"{log_dir}/batch_id={batch_id:012d}/attempt={uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _merge(spark: SparkSession, log_dir: str, start: int, end: int, schema) -> None:
    rows = _read_folders(spark, [f for f in _folders(spark, log_dir) if start <= f[0] < end], schema)
    if rows is not None:
        rows.write.mode("errorifexists").parquet(f"{log_dir}/merged={start:012d}-{end:012d}/attempt={uuid.uuid4().hex[:16]}")


def _folders(spark: SparkSession, log_dir: str) -> list[tuple[int, int, str]]:
    """Start, end and one committed attempt of the fewest folders that hold every
    batch.  Only these are looked into; the others are known by name."""
    spans = []
    for name in list_children(spark, log_dir):
        kind, _, numbers = name.partition("=")
        if kind == "merged":
            start, end = map(int, numbers.split("-"))
            spans.append((start, -end, name))
        elif kind == "batch_id":
            spans.append((int(numbers), -int(numbers) - 1, name))
    found, done = [], 0
    for start, end, name in sorted(spans):  # of those with the same start the longest first
        if start < done:
            continue
        for attempt in list_children(spark, f"{log_dir}/{name}"):
            path = f"{log_dir}/{name}/{attempt}"
            if attempt.startswith("attempt=") and is_complete(spark, path):
                found.append((start, -end, path))
                done = -end
                break
    return found


def committed_batches(spark: SparkSession, log_dir: str) -> list[str]:
    """The folders that together hold one committed attempt of every batch."""
    return [path for _, _, path in _folders(spark, log_dir)]


def _read_folders(spark: SparkSession, folders: list[tuple[int, int, str]], schema) -> DataFrame | None:
    """The rows of the folders with their ``batch_id``, which merged ones have stored."""
    if not folders:
        return None
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = StructType([*columns.fields, StructField("batch_id", LongType())])
    number = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=([0-9]+)/attempt=", 1)
    return spark.read.schema(schema).parquet(*[path for _, _, path in folders]) \
        .withColumn("batch_id", F.coalesce("batch_id", F.when(number != "", number).cast("bigint")))


def read_batches(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """All committed rows of a batch log with their ``batch_id``."""
    rows = _read_folders(spark, _folders(spark, log_dir), schema)
    return spark.createDataFrame([], f"{schema}, batch_id bigint") if rows is None else rows
