"""Loading the landing log one run date at a time, idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.schemas import STAGED_LOG
from tunelake.sinks import replace_partitions
from tunelake.sources.json_records import LOG_PREFIX, stage_log_lines

_FILE_DATE = r"(\d{4})/(\d{2})/(\d{4}-\d{2}-\d{2})[^/]*\.json$"


def day_files(lines: DataFrame, run_date: str | None, prefix: str = LOG_PREFIX) -> DataFrame:
    """Lines of the log files of one date (``YYYY/MM/YYYY-MM-DD*.json``), or of all dates."""
    p = F.col("path")
    dated = lines.where(p.startswith(prefix) & p.rlike(_FILE_DATE))
    dated = dated.withColumn("run_date", F.to_date(F.regexp_extract(p, _FILE_DATE, 3)))
    if run_date is None:
        return dated
    y, m, _ = run_date.split("-")
    return dated.where(p.startswith(f"{prefix}{y}/{m}/{run_date}") & (F.col("run_date") == F.lit(run_date).cast("date")))


def load_log_day(lines: DataFrame, target: str, run_date: str | None) -> None:
    """Stage the run date's files and overwrite only that date's partition of ``target``.

    Loading the same date again, or dates in any order, leaves the union of the
    single-date results; a date whose files are gone ends up empty.  Without a date every file
    is loaded under its own date.
    """
    staged = stage_log_lines(day_files(lines, run_date), keep=("run_date",))
    out = staged.select(*[f.name for f in STAGED_LOG.fields], "run_date")
    replace_partitions(out, target, ["run_date"], [[run_date]] if run_date else [])
