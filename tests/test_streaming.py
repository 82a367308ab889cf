"""Streams over files that arrive in parts, with restarts and batches that run again. All rows are made up for the tests."""

from __future__ import annotations

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from refinery.plans import live_sales
from refinery.sources.files import write_csv
from refinery.streaming.files import dedup_stream, ingest_files, read_arriving_csv, read_batches, run_continuously, stream_parquet

SALES = "Transaction_Id long, Date date, Product_Category string, Quantity int, Price_Per_unit int"


def forget_last_batch(checkpoint: str) -> None:
    """As after a stop between a batch's output and its commit: the next start runs the batch again."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda f: int(os.path.basename(f)))
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_daily_sales_over_late_and_resent_sales(spark, tmp_path):
    import datetime as dt

    day = lambda n: None if n is None else dt.date(2024, 1, n)
    waves = [
        [(1, day(1), "A", 2, 5), (2, day(1), None, 1, None), (1, day(1), "A", 2, 5)],
        [(3, day(2), "A", 1, 7), (1, day(1), "A", 2, 5), (4, day(None), "A", 3, 1)],
        [(5, day(1), "A", 1, 1), (3, day(2), "A", 1, 7), (6, day(1), None, None, 4)],
    ]
    landing, sink, checkpoint = (str(tmp_path / x) for x in ("landing", "sink", "checkpoint"))
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, SALES).write.mode("append").parquet(landing)
        for again in range(2):
            live_sales.follow_sales(stream_parquet(spark, landing), sink, checkpoint, state_partitions=3).awaitTermination()
            if again == 0:
                forget_last_batch(checkpoint)
        seen = {r[0]: r for w in waves[: i + 1] for r in w}
        want: dict = {}
        for _, d, c, q, p in seen.values():
            n, total = want.get((d, c), (0, None))
            want[d, c] = n + 1, total if None in (q, p) else (total or 0) + q * p
        assert {(r[0], r[1]): (r[2], r[3]) for r in live_sales.daily_sales(spark, sink).collect()} == want
    assert glob.glob(f"{checkpoint}/state/**/*.changelog", recursive=True)


def test_files_are_taken_once_and_records_kept_apart(spark, tmp_path):
    landing, sink, distinct = (str(tmp_path / x) for x in ("landing", "sink", "distinct"))
    waves = [[("a", "1"), ("a", "1"), (None, "2")], [("a", "1"), ("b\nc", "x,\"y\"")]]
    for i, wave in enumerate(waves):
        write_csv(spark.createDataFrame(wave, "name string, salary string").coalesce(1), f"{landing}/{i}")
        write_csv(spark.createDataFrame([("not taken", "0")], "name string, salary string").coalesce(1), f"{landing}/{i}", mode="append", compression="gzip")
        stream = lambda: read_arriving_csv(spark, landing, "name string, salary string", file_col=None)
        ingest_files(stream(), sink, f"{sink}-state").awaitTermination()
        dedup_stream(stream(), ["name", "salary"], distinct, f"{distinct}-state", state_partitions=2).awaitTermination()
    rows = [r for w in waves for r in w]
    assert Counter(map(tuple, spark.read.parquet(sink).collect())) == Counter(rows)
    assert Counter(map(tuple, spark.read.parquet(distinct).collect())) == Counter(set(rows))


def test_a_batch_that_runs_again_is_loaded_once(spark, tmp_path):
    landing, sink, checkpoint = (str(tmp_path / x) for x in ("landing", "sink", "checkpoint"))
    for i in range(3):
        spark.range(i * 10, i * 10 + 10).write.mode("append").parquet(landing)
        for again in range(2):
            run_continuously(stream_parquet(spark, landing), lambda b: b.withColumn("twice", F.col("id") * 2), sink, checkpoint).awaitTermination()
            if again == 0:
                forget_last_batch(checkpoint)
    assert sorted(map(tuple, read_batches(spark, sink).collect())) == [(i, 2 * i) for i in range(30)]
