"""Zone-free wall-clock arithmetic on ``timestamp_ntz`` columns.

Log clocks are written as local wall-clock text and the offset is ignored, so
all conversions here avoid the session time zone: subtracting two
``timestamp_ntz`` values gives a day-time interval, which casts to whole
seconds, and adding an interval to the epoch goes back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """The wall clock 1970-01-01 00:00:00 as a ``timestamp_ntz`` literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall clock (truncated)."""
    return (ts - epoch_ntz()).cast("bigint")


def from_epoch_seconds(epoch: Column) -> Column:
    """The wall clock ``epoch`` whole seconds after 1970-01-01 00:00:00; null outside years 1 to 9999."""
    return epoch_ntz() + F.expr("INTERVAL '1' SECOND") * F.when(has_wall_clock(epoch), epoch)


def has_wall_clock(epoch: Column) -> Column:
    """Whether ``epoch`` whole seconds after 1970-01-01 fall in years 1 to 9999; null stays null."""
    return epoch.between(-62_135_596_800, 253_402_300_799)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return (later - earlier).cast("bigint")


def ymd_date(digits: Column) -> Column:
    """An 8-digit ``YYYYMMDD`` text as a date; null when it names no day."""
    ts = F.try_make_timestamp_ntz(
        F.substring(digits, 1, 4).try_cast("int"),
        F.substring(digits, 5, 2).try_cast("int"),
        F.substring(digits, 7, 2).try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(digits.rlike("^[0-9]{8}$"), ts.cast("date"))
