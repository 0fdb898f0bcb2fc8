"""Delimited text rows: one line per row, fields in column order, a separator and a null marker.

Writing rejects rows whose text fields hold the separator, a line feed or a carriage return
(they could not be read back) and reports them instead. Reading splits each line with the
fixed schema, converts every field with a ``try_`` conversion and sends lines that do not fit
(wrong field count, unparsable values, missing required values, a wrong day) to quarantine with
a reason, never into the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymart.functions.dates import MICROSECOND_TEXT, instant_to_utc_text, is_day_key, utc_text_to_instant

TAB = "\t"
NULL_MARKER = "\\N"
TIMESTAMP_TEXT = MICROSECOND_TEXT


@dataclass(frozen=True)
class TextFormat:
    separator: str = TAB
    null_marker: str = NULL_MARKER
    timestamp_pattern: str = TIMESTAMP_TEXT
    #: With ``escaped``, tabs, line feeds, carriage returns and backslashes in texts are written as ``\t``,
    #: ``\n``, ``\r`` and ``\\``. Every row can then be written, and a text ``\N`` is told from null.
    escaped: bool = False


_ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def escape_text(text: Column) -> Column:
    """``text`` without separators and line breaks; see ``TextFormat.escaped``."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape_text(text: Column) -> Column:
    """The text that ``escape_text`` was given."""
    def restore(part: Column) -> Column:
        for plain, written in _ESCAPES:
            part = F.replace(part, F.lit(written), F.lit(plain))
        return part

    # Between escaped backslashes, every backslash left over starts another escape.
    parts = F.transform(F.split(text, r"\\\\", -1), restore)
    return F.when(text.contains("\\"), F.array_join(parts, "\\")).otherwise(text)


def _field_text(col: Column, dtype: T.DataType, fmt: TextFormat) -> Column:
    if isinstance(dtype, T.TimestampType):
        return instant_to_utc_text(col, fmt.timestamp_pattern)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if fmt.escaped and isinstance(dtype, T.StringType):
        return escape_text(col)
    return col.cast("string")


def _parse_field(text: Column, dtype: T.DataType, fmt: TextFormat) -> Column:
    if isinstance(dtype, T.StringType):
        return unescape_text(text) if fmt.escaped else text
    if isinstance(dtype, T.DecimalType):
        # A cast alone would round what does not fit the column, such as 10.005 to 10.01. A number that reads
        # the same after the cast was not rounded; only others need the slow comparison.
        number = text.try_cast(dtype)
        exact = text.try_cast(T.DecimalType(38, 38 - dtype.precision + dtype.scale))
        return F.when((number.cast("string") == text) | (exact == number), number)
    if isinstance(dtype, T.TimestampType):
        return utc_text_to_instant(text, fmt.timestamp_pattern)
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    return text.try_cast(dtype)


def unsafe_text(df: DataFrame, fmt: TextFormat = TextFormat()) -> Column:
    """True for rows with a text field holding the separator, a line feed or a carriage return."""
    bad = F.lit(False)
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            c = F.col(f.name)
            hit = c.contains(fmt.separator) | c.contains("\n") | c.contains("\r")
            bad = bad | F.coalesce(hit, F.lit(False))
    return bad


def to_lines(df: DataFrame, fmt: TextFormat = TextFormat()) -> DataFrame:
    """One ``value`` text line per row (no safety check; see ``write_delimited``)."""
    fields = [
        F.coalesce(_field_text(F.col(f.name), f.dataType, fmt), F.lit(fmt.null_marker))
        for f in df.schema.fields
    ]
    return df.select(F.concat_ws(fmt.separator, *fields).alias("value"))


def write_delimited(
    df: DataFrame,
    path: str,
    rejects_path: str,
    fmt: TextFormat = TextFormat(),
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as delimited text lines to ``path``; rows that cannot be written safely go,
    unchanged, as Parquet to ``rejects_path``. Returns the rejected rows as read back."""
    flagged = df.withColumn("_unsafe", unsafe_text(df, fmt))
    to_lines(flagged.where(~F.col("_unsafe")).drop("_unsafe"), fmt).write.mode(mode).text(path)
    flagged.where(F.col("_unsafe")).drop("_unsafe").write.mode(mode).parquet(rejects_path)
    return df.sparkSession.read.schema(df.schema).parquet(rejects_path)


def parse_lines(
    lines: DataFrame,
    schema: T.StructType,
    fmt: TextFormat = TextFormat(),
    required: Sequence[str] = (),
    day: str | None = None,
    day_column: str = "dt",
) -> DataFrame:
    """Parse ``value`` lines into ``schema`` columns plus ``_reason`` (null for a good line)."""
    parts = F.split(F.col("value"), _regex_quote(fmt.separator), -1)
    n = len(schema.fields)
    piece = [F.try_element_at(parts, F.lit(i + 1)) for i in range(n)]
    texts = [F.when(piece[i] != fmt.null_marker, piece[i]).alias(f"_t{i}") for i in range(n)]
    staged = lines.select("value", F.size(parts).alias("_nf"), *texts)
    parsed = staged.select(
        "value",
        "_nf",
        *[F.col(f"_t{i}") for i in range(n)],
        *[
            _parse_field(F.col(f"_t{i}"), f.dataType, fmt).alias(f.name)
            for i, f in enumerate(schema.fields)
        ],
    )
    reason = F.when(F.col("_nf") != n, F.lit("field count"))
    for i, f in enumerate(schema.fields):
        if f.name in required:
            reason = reason.when(F.col(f.name).isNull(), F.lit(f"missing {f.name}"))
        reason = reason.when(
            F.col(f"_t{i}").isNotNull() & F.col(f.name).isNull(), F.lit(f"bad {f.name}")
        )
    if day_column in schema.names:
        key = F.col(day_column)
        reason = reason.when(key.isNotNull() & ~is_day_key(key), F.lit(f"bad {day_column}"))
    if day is not None:
        reason = reason.when(F.col(day_column) != day, F.lit(f"{day_column} is not {day}"))
    # Spark would move a filter on the reason down to the lines and parse each line again for every check
    # in it. It doesn't move filters on a column made by ``explode``.
    return parsed.select("value", *schema.names, F.explode(F.array(reason)).alias("_reason"))


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: TextFormat = TextFormat(),
    required: Sequence[str] = (),
    day: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read delimited lines from ``path``: (good rows with ``schema``, quarantined lines with
    ``value`` and ``reason``)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    parsed = parse_lines(lines, schema, fmt, required, day)
    good = parsed.where(F.col("_reason").isNull()).select(*schema.names)
    bad = parsed.where(F.col("_reason").isNotNull()).select(
        "value", F.col("_reason").alias("reason")
    )
    return good, bad
