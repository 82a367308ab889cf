"""Session helpers: the shared work folder and run-scoped zones.

Jobs write their zones (landing, raw, staging, final, archive) and cut lineage
under a shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session and only set here when
the session runs in local mode without one (tests, a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority included)."""
    fs, p = _hadoop_path(spark, path)
    return str(fs.makeQualified(p).toString())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir). When
    neither is set and the master is local, a fresh folder is made and set, so
    that tests and single-machine runs work; on a cluster an unset value is an
    error, because a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="refinery-ckpt-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as compressed Parquet and read again: as ``cut_lineage``, for large tables."""
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """As ``stored``, with the rows dealt to one bucket for each shuffle partition by ``key``.

    Joins on ``key`` then move the other table only, however often they are repeated.
    """
    spark = df.sparkSession
    name = f"table_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(buckets, key).write.option("compression", "zstd").option("path", f"{checkpoint_root(spark)}/{name}")
    rows.bucketBy(buckets, key).saveAsTable(name)
    found = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files stay, and ``found`` knows them
    return found


@dataclass
class Workspace:
    """Run-scoped folder holding a job's zones.

    ``zone(name)`` hands out a path below the run folder and remembers it, so
    that clean-up steps can prove a path was made by this run before removing it.
    """

    spark: SparkSession
    root: str
    created: set[str] = field(default_factory=set)

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None, prefix: str = "run") -> "Workspace":
        base = root or os.path.join(checkpoint_root(spark), "refinery-work")
        run_root = f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
        return cls(spark=spark, root=run_root)

    def zone(self, name: str) -> str:
        path = f"{self.root}/{name}"
        self.created.add(qualify(self.spark, path))
        return path

    def table(self, name: str) -> str:
        """A catalog name of this run's own, so that runs side by side don't replace each other's tables."""
        return f"{name}_{self.root.rsplit('-', 1)[-1]}"

    def published(self, name: str) -> str:
        """A path for data that stays: below the session's warehouse, not below the checkpoint folder."""
        root = self.spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return f"{root}/{self.root.rsplit('/', 1)[-1]}/{name}"

    def made_here(self, path: str) -> bool:
        return qualify(self.spark, path) in self.created

    def remove(self, path: str) -> None:
        """Delete a zone of this run; refuses anything this run did not make."""
        if not self.made_here(path):
            raise PermissionError(f"refusing to remove {path}: not created by this run")
        fs, p = _hadoop_path(self.spark, path)
        if fs.exists(p) and not fs.delete(p, True):
            raise OSError(f"could not remove {path}")


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Python workers get at most ``rows`` rows at a time from the jobs that run inside.

    Spark hands over ten thousand, of any length, and the executor and its
    workers hold such a batch of whole texts several times.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows if int(before) <= 0 else min(rows, int(before))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """SQL settings sized for an input of ``input_bytes`` on ``cores`` task slots.

    Shuffle partitions are sized so each holds about ``partition_bytes`` (at
    least two waves of tasks), scans split files at the same size, adaptive
    execution coalesces small partitions and splits skewed join partitions,
    and broadcasts stay limited to sides measured below 64 MB at run time.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set SQL settings on a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
