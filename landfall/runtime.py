"""Session settings and the shared working folder.

Intermediate tables and job outputs that need a fresh location are written
under the cluster's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage so that every executor and a restarted
driver can read it. Only a local session without one gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def base_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        # The folder the cluster names; registering it lets checkpoint() use it.
        sc.setCheckpointDir(named)
        return (sc.getCheckpointDir() or named).rstrip("/")
    if sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="landfall-")
        sc.setCheckpointDir(base)
        return (sc.getCheckpointDir() or base).rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job's working tables")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the working folder."""
    return f"{base_dir(spark)}/landfall/{name}-{uuid.uuid4().hex[:12]}"


class WorkingTables:
    """Keeps account of the tables that ``materialize`` writes, so that they can be removed when no longer read."""

    _open: list[WorkingTables] = []

    def __init__(self) -> None:
        self.folders: list[str] = []

    def __enter__(self) -> WorkingTables:
        self._open.append(self)
        return self

    def __exit__(self, *_: object) -> None:
        self._open.remove(self)

    @classmethod
    def note(cls, folder: str) -> None:
        for tables in cls._open:
            tables.folders.append(folder)

    def read_by(self, df: DataFrame) -> bool:
        """Whether ``df`` still reads any of the tables."""
        names = [folder.rpartition("/")[2] for folder in self.folders]
        return bool(names) and any(name in file for file in df.inputFiles() for name in names)

    def remove(self, spark: SparkSession) -> None:
        while self.folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(self.folders.pop())
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and fixes the rows before a later step replaces
    the tables they were computed from. Files are written with zstd, as texts
    take a third less space that way than with Spark's default.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    WorkingTables.note(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, name: str, column: str) -> DataFrame:
    """Like ``materialize``, with the rows dealt into buckets by ``column``: joins and groups by it read them without a shuffle."""
    spark = df.sparkSession
    path, table = fresh_dir(spark, name), f"landfall_{uuid.uuid4().hex}"
    WorkingTables.note(path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").option("compression", "zstd").option("path", path).bucketBy(buckets, column).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only its name: the files stay with the other working tables
    return stored


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Settings the jobs are designed for: UTC session time, adaptive execution
    with skew-join splitting and partition coalescing."""
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
