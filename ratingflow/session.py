"""Session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling (one business holds a large share of all reviews), and ANSI casts so
# malformed numbers fail instead of turning into nulls.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # streaming state (seen review ids, running sums) kept on local disk with
    # changelog checkpoints instead of in executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "ratingflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    when neither is set and Spark runs in local mode is a private temporary
    folder created and registered; on a cluster an unset folder is an error,
    because a machine-local path would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="ratingflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the shared folder (not created)."""
    return f"{shared_dir(spark)}/ratingflow/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, eager: bool = True):
    """Reliable checkpoint into the shared folder, for iterative jobs.

    The frame is cached while it is checkpointed: writing a checkpoint is a
    second job over the same data, which would otherwise recompute it.
    """
    shared_dir(df.sparkSession)
    if not eager:
        return df.checkpoint(eager=False)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


# Folders written since each ``stored_alone`` that is under way began.
_on_the_way: list[list[str]] = []


def stored_alone(build, name: str = "table"):
    """``stored`` for what ``build()`` returns, which then deletes the tables that
    were stored on the way to it.  Frames that read these are of no use afterwards."""
    _on_the_way.append([])
    try:
        result = build()
        path = _write(result, name)
    finally:
        made = _on_the_way.pop()
    spark = result.sparkSession
    for folder in made:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
    if _on_the_way:
        _on_the_way[-1].append(path)
    return spark.read.schema(result.schema).parquet(path)


def _write(df, name: str) -> str:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return path


def stored(df, name: str = "table"):
    """Write ``df`` as Parquet into the shared folder and read it back.

    Cuts the lineage like ``cut_lineage`` and survives lost executors, but
    keeps columns separate, so later steps read only what they use."""
    path = _write(df, name)
    if _on_the_way:
        _on_the_way[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed_table(df, column: str, buckets: int | None = None, name: str = "state"):
    """Write ``df`` into the shared folder as a table bucketed (and sorted) by
    ``column`` and return it read back.

    Two such tables with the same bucket count join on their bucket columns
    without a shuffle on either side, which is how iterative graph jobs keep
    the edge list in place while only per-node state moves each round.
    Writing the table also cuts the lineage.  Its catalog entry is dropped as
    soon as the frame is resolved; the files stay in the shared folder.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, name)
    table = f"ratingflow_{name.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    df.repartition(n, column).write.bucketBy(n, column).sortBy(column) \
        .option("path", path).saveAsTable(table)
    read = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return read
