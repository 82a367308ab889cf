"""Archive a Parquet zone, verify the copy, then purge zones of the same run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.rules import qcol
from refinery.session import Workspace, qualify


def _nested(a: str, b: str) -> bool:
    a, b = a.rstrip("/") + "/", b.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def content_digest(df: DataFrame) -> tuple[int, int]:
    """Number of rows and sum of their hashes: equal for equal rows in any order, from one pass."""
    row = F.xxhash64(*[F.struct(qcol(c).isNull(), qcol(c)) for c in df.columns])  # a hash alone skips NULLs
    n, total = df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)"))).first()
    return n, int(total or 0)


def verify_copy(source: DataFrame, copied: DataFrame) -> None:
    """Raises unless both have the same columns, types and rows."""
    want, got = content_digest(source), content_digest(copied)
    if want != got or copied.schema != source.schema:
        raise RuntimeError(f"archive verification failed: {want[0]} source rows, {got[0]} archived, or their content differs")


def archive(ws: Workspace, src: str, dst: str, purge: Sequence[str] = ()) -> DataFrame:
    """Copy the Parquet data at ``src`` to ``dst`` and return the archived rows.

    Equal or nested ``src``/``dst`` are rejected before anything is written.
    An archive that exists already is never written over. The copy's rows are
    checked against the source, by a digest in which their order plays no part, before any
    purge; the purge removes only the named paths, and only those this run
    created. Any failure raises and nothing is removed.
    """
    spark = ws.spark
    q_src, q_dst = qualify(spark, src), qualify(spark, dst)
    if _nested(q_src, q_dst):
        raise ValueError(f"archive path {dst} overlaps source {src}")
    for p in purge:
        if _nested(qualify(spark, p), q_dst):
            raise ValueError(f"purge path {p} overlaps archive {dst}")
        if not ws.made_here(p):
            raise PermissionError(f"refusing to purge {p}: not created by this run")

    source = spark.read.parquet(src)
    source.write.mode("errorifexists").parquet(dst)
    copied = spark.read.parquet(dst)
    verify_copy(source, copied)
    for p in purge:
        ws.remove(p)
    return copied
