"""Structured Streaming over a folder that receives files.

* ``ingest_files``: each arriving CSV file is processed once (the file source
  records processed files in the checkpoint) and appended to a Parquet sink.
* ``dedup_stream``: distinct records across all files seen so far, with the
  seen-record state kept in the checkpoint across restarts.
* ``running_totals``: totals by key that late rows correct and repeated rows
  don't change.
* ``run_continuously``: micro-batch ETL through ``foreachBatch``; each batch
  is written to its own folder named by batch id with overwrite, so a retried
  batch replaces its own output and is never loaded twice.

``available_now=True`` processes what has arrived and stops (the restartable
equivalent of a polling sensor); otherwise a processing-time trigger keeps the
query running.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Standard CSV as sent by other systems: an empty unquoted field is NULL, a
# quoted empty field ("") is empty text, padding is kept.
ARRIVING_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
}


def read_arriving_csv(
    spark: SparkSession,
    src: str,
    schema: StructType | str,
    glob: str = "*.csv",
    file_col: str | None = "file_path",
    max_files_per_trigger: int | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Stream of the CSV files arriving in ``src`` (and its subfolders when ``recursive``)
    whose names match ``glob`` (case-sensitive)."""
    reader = spark.readStream.schema(schema).options(**ARRIVING_CSV).option("pathGlobFilter", glob)
    reader = reader.option("recursiveFileLookup", "true" if recursive else "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(src)
    return df.withColumn(file_col, F.col("_metadata.file_path")) if file_col else df


def stream_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Stream of a Parquet table: what it holds now, then what is added to its folder.

    ``path`` can also be a single file. A stream's plain path must be a folder, a
    pattern need not be, so the last letter is given as one.
    """
    path = path.rstrip("/")
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")


#: State on the executors' disks instead of their memory; each batch adds only its changes to the checkpoint.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Session settings that a query with state reads when it starts, and then keeps in its checkpoint."""
    wanted = DISK_STATE | ({"spark.sql.shuffle.partitions": str(partitions)} if partitions else {})
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _start(writer, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def ingest_files(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Append the (transformed) records of each arriving file to a Parquet sink."""
    out = transform(stream) if transform else stream
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink).outputMode("append")
    return _start(writer, available_now, interval)


def dedup_stream(
    stream: DataFrame,
    keys: Sequence[str],
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 seconds",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Emit each distinct record once across all arrived files, also across restarts.

    The seen-record state lies on the executors' disks and, by its changes, in the
    checkpoint, so it can outgrow memory. It is hash-partitioned by record into
    ``state_partitions`` state stores (the session's shuffle partitions when not
    given); the count is fixed by the first run of a checkpoint, so size it for
    the state expected. Without event time the state grows with the number of
    distinct records; with an event-time column, ``dropDuplicatesWithinWatermark``
    bounds it.
    """
    out = stream.select(*keys).dropDuplicates(list(keys))
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink).outputMode("append")
    with state_settings(stream.sparkSession, state_partitions):
        return _start(writer, available_now, interval)


def running_totals(
    stream: DataFrame,
    once: Sequence[str],
    keys: Sequence[str],
    measures: Mapping[str, Column],
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 seconds",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep aggregates by ``keys`` up to date; rows equal in ``once`` count once, however late they come again.

    Each batch writes the totals that it changed to a folder of its own, named by
    batch id, with overwrite: a batch that is run again replaces its output.
    ``read_totals`` gives the latest of each key. NULL is a key value like any other.
    """
    totals = stream.dropDuplicates(list(once)).groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("update").foreachBatch(load).option("checkpointLocation", checkpoint)
    with state_settings(stream.sparkSession, state_partitions):
        return _start(writer, available_now, interval)


def read_totals(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """The current total of every key in a sink of ``running_totals``."""
    written = spark.read.parquet(sink)
    measures = [c for c in written.columns if c not in (*keys, "batch_id")]
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*measures), "batch_id").alias("latest"))
    return latest.select(*keys, "latest.*")


def run_continuously(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Transform each micro-batch and write it exactly once, one batch at a time."""

    def load(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, interval)


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """All rows written by ``run_continuously`` (without the batch id)."""
    return spark.read.parquet(sink).drop("batch_id")


def relative_name(path_col: str, root: str) -> Column:
    """Path of a file relative to ``root`` (the part after the root folder)."""
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", root).rstrip("/")
    return F.regexp_replace(F.col(path_col), "^.*?" + re.escape(root_path) + "/", "")
