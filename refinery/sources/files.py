"""File sources and sinks: CSV, text and Parquet.

Two CSV dialects are used. Files for other readers (``write_csv``) keep
padding and write NULL as an empty field. Zones that these jobs write and read
back themselves (``ZONE_CSV_*``) must round-trip exactly and be read by many
tasks a file. So they mark NULL as ``\\N``, and in text they write a backslash as
``\\s`` and line breaks as ``\\n`` and ``\\r``: every record is one line, and no text
looks like the mark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from refinery.operators.rules import qcol

# Header CSV that keeps padding; NULL is an empty field.
EXACT_CSV_WRITE = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "emptyValue": '""',
}
EXACT_CSV_READ = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
}
# Lossless round trip for zones written and read by the same job.
ZONE_CSV_WRITE = {**EXACT_CSV_WRITE, "nullValue": "\\N"}
ZONE_CSV_READ = {**EXACT_CSV_READ, "multiLine": "false", "nullValue": "\\N"}
#: Characters of a text and how a zone writes them; backslashes first.
_ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def _replaced(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    texts = {f.name: qcol(f.name) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    for a, b in pairs:
        texts = {name: F.replace(c, F.lit(a), F.lit(b)) for name, c in texts.items()}
    return df.withColumns(texts) if texts else df


def to_lines(df: DataFrame) -> DataFrame:
    """``df`` with texts that hold no line break, as CSV zones store them."""
    return _replaced(df, _ESCAPES)


def from_lines(df: DataFrame) -> DataFrame:
    """The inverse of ``to_lines``."""
    return _replaced(df, [(b, a) for a, b in reversed(_ESCAPES)])


def read_zone_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What ``write_csv(..., zone=True)`` wrote; large files are split over tasks."""
    return from_lines(spark.read.options(**ZONE_CSV_READ).schema(schema).csv(path))


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    infer: bool = False,
    glob: str | None = None,
    with_file: str | None = None,
    **options,
) -> DataFrame:
    """Read CSV with a header.

    Without ``schema`` and ``infer`` every column is text. A DDL ``schema`` is
    bound by position (the header line is skipped, not used for names).
    ``infer=True`` costs an extra pass over the data; prefer a declared schema.
    ``glob`` keeps only matching file names; ``with_file`` adds the source
    file path as a column.
    """
    reader = spark.read.options(**{**EXACT_CSV_READ, **options})
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if with_file:
        df = df.withColumn(with_file, F.col("_metadata.file_path"))
    return df


def read_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (), zone: bool = False, **options
) -> None:
    """CSV with a header; ``mode`` is ``overwrite`` or ``errorifexists``.

    ``zone=True`` writes the lossless dialect read back by ``create_text_table``.
    """
    w = (to_lines(df) if zone else df).write.mode(mode).options(**{**(ZONE_CSV_WRITE if zone else EXACT_CSV_WRITE), **options})
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_text(df: DataFrame, path: str, cols: Sequence[str], sep: str = "\t", mode: str = "overwrite") -> None:
    """One line per row: the columns as text joined by ``sep``."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("value")
    df.select(line).write.mode(mode).text(path)
