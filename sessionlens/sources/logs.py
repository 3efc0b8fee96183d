"""Access-log line sources: scanning, file discovery and carrier routing."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.joins import bounded_broadcast
from sessionlens.functions.timecols import ymd_date

# A line is blank when it holds nothing but these characters.
NON_BLANK = r"[^ \t\r\n]"


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read access-log files (plain or gzip, paths or globs) as ``(file_name, line)``.

    Spark decompresses gzip transparently.  A gzip file is not splittable, so a
    day of few large files should be repartitioned by the caller before heavy
    per-line work; Parquet copies of the logs split freely.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    return log_scan(raw.select(source_file_name().alias("file_name"), F.col("value").alias("line")))


def source_file_name() -> Column:
    """The name of the file that a row comes from; Spark gives it with %-escapes."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def log_scan(lines: DataFrame) -> DataFrame:
    """Keep every ``(file_name, line)`` whose line has a non-blank character.

    Lines are kept byte for byte and repeated lines stay repeated.
    """
    return lines.select("file_name", "line").where(F.col("line").rlike(NON_BLANK))


def file_iso(file_name) -> F.Column:
    """Lower-cased letters before the first ``-`` of a log file name."""
    iso = F.regexp_extract(file_name, r"^([A-Za-z]+)-", 1)
    return F.when(iso != "", F.lower(iso))


def period_bounds(period: str | None) -> tuple[dt.date, dt.date] | None:
    """First and last day of a ``YYYYMMDD`` or ``YYYYMM`` period."""
    if period is None:
        return None
    period = str(period)
    if len(period) == 8 and period.isdigit():
        day = dt.date(int(period[:4]), int(period[4:6]), int(period[6:]))
        return day, day
    if len(period) == 6 and period.isdigit():
        year, month = int(period[:4]), int(period[4:])
        return dt.date(year, month, 1), dt.date(year, month, calendar.monthrange(year, month)[1])
    raise ValueError(f"period must be YYYYMMDD or YYYYMM, not {period!r}")


def discover_logs(lines: DataFrame, iso: str | None = None, period: str | None = None) -> DataFrame:
    """Select log lines by the country and day their file name carries.

    A file matches when it starts with letters and a ``-`` (the country),
    contains ``access`` after that, and carries ``access.log-YYYYMMDD`` (the
    day).  The day is the file's day, so late lines written into the next
    day's file belong to that next day.  Files without a country or a valid
    day are skipped.
    """
    name = F.col("file_name")
    # Filters run before the columns that they use are kept, so each of these is one short expression.
    day = F.regexp_replace(name, r"(?s)^.*?access\.log-([0-9]{4})([0-9]{2})([0-9]{2}).*$", "$1-$2-$3").try_cast("date")
    out = (
        lines.where(name.rlike(r"^[A-Za-z]+-.*access"))
        .withColumns({"iso": F.lower(F.regexp_extract(name, r"^([A-Za-z]+)-", 1)), "log_date": day})
        .where(F.col("log_date").isNotNull())
    )
    if iso is not None:
        out = out.where(F.col("iso") == iso.strip().lower())
    bounds = period_bounds(period)
    if bounds is not None:
        out = out.where(F.col("log_date").between(F.lit(bounds[0]), F.lit(bounds[1])))
    return out.select("file_name", "line", "iso", "log_date")


def log_globs(root: str, iso: str = "*", days: list[str] | None = None) -> list[str]:
    """Path globs of one country's log files for some days, for raw folders."""
    days = days or ["*"]
    return [f"{root.rstrip('/')}/{iso}*access*{d}*" for d in days]


def attach_carrier(discovered: DataFrame, carriers: DataFrame) -> DataFrame:
    """Route discovered lines to their country's carrier; others are dropped.

    ``carriers`` is a cleaned dimension with one row per iso, which bounds it
    by the number of countries; it is broadcast after that bound is checked.
    """
    dim = bounded_broadcast(carriers.select("iso", "carrier_id"), max_rows=10_000)
    return discovered.join(dim, "iso", "inner").select(
        "file_name", "line", "iso", "carrier_id", "log_date")
