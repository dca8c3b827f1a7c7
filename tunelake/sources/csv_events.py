"""Headed event CSV files, read by column position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.functions import to_number
from tunelake.schemas import EVENT_CSV_COLUMNS, LOG_STAGE_COLUMNS
from tunelake.sources.lines import input_files

EVENT_CSV_PREFIX = "landing/event_data/"

_STAGED = {raw: (staged, t) for raw, staged, t in LOG_STAGE_COLUMNS}
_TEXT_SCHEMA = ", ".join(f"c{i} string" for i in range(len(EVENT_CSV_COLUMNS)))
# Standard CSV quoting: fields may be double-quoted and a doubled quote is one quote.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def _typed(text_cols: list) -> list:
    out = []
    for raw, col in zip(EVENT_CSV_COLUMNS, text_cols):
        staged, t = _STAGED[raw]
        out.append((col if isinstance(t, T.StringType) else to_number(col, t)).alias(staged))
    return out


def _ordered(df: DataFrame) -> DataFrame:
    """Staged column order, with ``user_agent`` (absent from the CSV layout) as null."""
    cols = []
    for _, staged, t in LOG_STAGE_COLUMNS:
        cols.append(F.col(staged) if staged in df.columns else F.lit(None).cast(t).alias(staged))
    return df.select(*cols)


def parse_event_csv_lines(lines: DataFrame, prefix: str = EVENT_CSV_PREFIX) -> DataFrame:
    """Rows of every event CSV file, the first line of each file being its header.

    Fields are not trimmed, an empty field is null, a trailing carriage return is dropped
    and a field that does not convert to its column type is null.
    """
    f = input_files(lines, prefix, [".csv", ".CSV"]).where(F.col("line_no") > 1)
    body = F.regexp_replace("line", "\r$", "")
    rec = f.select(F.from_csv(body, _TEXT_SCHEMA, CSV_OPTIONS).alias("r"))
    return _ordered(rec.select(*_typed([F.col(f"r.c{i}") for i in range(len(EVENT_CSV_COLUMNS))])))


def read_event_csv(spark: SparkSession, root: str) -> DataFrame:
    """The same rows from a folder of CSV files, with Spark's CSV reader (one header per file)."""
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_CSV_COLUMNS])
    df = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{csv,CSV}")
        .options(**CSV_OPTIONS)
        .csv(root)
    )
    return _ordered(df.select(*_typed([F.col(c) for c in EVENT_CSV_COLUMNS])))
