"""CSV files held as text (one row per landed file): records, shape and fields.

A landed file's content is split into records with one regular expression: a
record is a run of unquoted characters other than line breaks and of quoted
fields (which may hold commas, doubled quotes and line breaks). LF and CR LF
end records (a lone CR does not); lines of only blanks are skipped. Each record is then parsed
with Spark's own CSV field parser (``from_csv``), so everything stays a
built-in expression evaluated where the file's row lives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.columns import normalized_name
from refinery.operators.rules import qcol

QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'
RECORD = f'(?:[^"\\r\\n]++|\\r(?!\\n)|{QUOTED_FIELD})++'
BLANK = "^[ \\t]*$"
FIELD_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def records(content) -> Column:
    """Non-blank CSV records of a file's text, in file order (none for NULL text)."""
    c = qcol(content) if isinstance(content, str) else content
    found = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(RECORD), 0)
    return F.filter(found, lambda r: ~r.rlike(BLANK))


def field_count(record: Column) -> Column:
    """Number of fields of a record (commas outside quoted fields, plus one)."""
    return F.size(F.split(F.regexp_replace(record, QUOTED_FIELD, ""), ",", -1))


def fields(record: Column) -> Column:
    """Texts of a record's fields, without enclosing quotes (a doubled quote within them is one)."""
    found = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f'((?:[^",]++|{QUOTED_FIELD})*+),'), 1)
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(f.rlike('(?s)^".*"$'), inner(f)).otherwise(f))


def header_of(record: Column) -> Column:
    """Column names of a header record: trimmed, lower-cased, spaces as underscores."""
    return F.transform(fields(record), lambda h: F.regexp_replace(F.lower(F.trim(h)), " ", "_"))


def named_records(files: DataFrame, path_col: str = "file_path", content_col: str = "content") -> DataFrame:
    """(file_path, header, pos, record): every record with its place in the file and the file's column names.

    The header itself is the record at place 0; empty files give no rows.
    """
    split = files.select(qcol(path_col).alias("file_path"), records(content_col).alias("records"))
    return split.where(F.size("records") > 0).select(
        "file_path", header_of(F.element_at("records", 1)).alias("header"), F.posexplode("records").alias("pos", "record"))


def field(name: str) -> Column:
    """The field of a ``named_records`` row under a column name; NULL where the file or the record hasn't it."""
    return F.get(fields(F.col("record")), F.array_position("header", name).cast("int") - 1)


def csv_shape(files: DataFrame, path_col: str = "file_path", content_col: str = "content") -> DataFrame:
    """Per file: data records after the header, header width and whether it is empty."""
    recs = records(content_col)
    n = F.size(recs)
    return files.select(
        qcol(path_col).alias("file_path"),
        F.greatest(n - 1, F.lit(0)).cast("bigint").alias("records"),
        F.when(n > 0, field_count(F.element_at(recs, 1))).otherwise(F.lit(0)).cast("int").alias("header_columns"),
        (n == 0).alias("is_empty"),
    )


def header_names(files: DataFrame, path_col: str = "file_path", content_col: str = "content") -> DataFrame:
    """Per non-empty file: its header fields trimmed, lower-cased, spaces as underscores."""
    names = header_of(F.element_at(records(content_col), 1))
    return files.where(F.size(records(content_col)) > 0).select(qcol(path_col).alias("file_path"), names.alias("header"))


def parse_records(
    files: DataFrame,
    columns: Sequence[str],
    content_col: str = "content",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per data record of every file, fields bound by position as text.

    Empty and header-only files give no rows; empty fields are NULL.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    exploded = files.select(*[qcol(k) for k in keep], F.posexplode(records(content_col)).alias("pos", "record"))
    parsed = exploded.where(F.col("pos") > 0).select(
        *[qcol(k) for k in keep], F.from_csv(F.col("record"), schema, FIELD_OPTIONS).alias("r")
    )
    return parsed.select(*[qcol(k) for k in keep], *[F.nullif(F.col("r")[c], F.lit("")).alias(c) for c in columns])


def snake_columns(names: Sequence[str]) -> list[str]:
    return [normalized_name(n, snake=True) for n in names]
