"""Access-log grammar: parse lines into requests, quarantine the rest.

A line reads::

    ip - - [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD path HTTP/x.y" status bytes "referrer" "agent" suffix

and the suffix names the subscriber in one of three dialects, tried in
order: a carrier subscriber id (one word), Wi-Fi (``- gateway "cookie"``,
optionally followed by one more token), or anonymous (``-``).

The whole grammar is one anchored regular expression.  Each line is matched
once: ``regexp_replace`` rewrites a matching line into its captured fields
separated by NUL characters and ``split`` turns that into an array, so the
regex engine runs a single time per line however many fields are used.
Field patterns exclude NUL, so a rewritten line always differs from a line
that did not match; lines that contain NUL themselves are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.constants import MONTHS, UNKNOWN_USER

_SEP = "\x00"

# Fields before the suffix: ip, clock, request, status, bytes, referrer, agent.
_HEAD = (
    r'^([^\s\x00]+)[^\[\x00]*'
    r'\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\] '
    r'"(\w+)\s+([^"\x00]*?)\s*(?i:HTTP)/([1-5]\.[0-9])" '
    r'([0-9]{3}) ([0-9]+) '
    r'"([^"\x00]*)" "([^"\x00]*)"'
)
# Suffix dialects: carrier id | Wi-Fi gateway and cookie (+ one token) | anonymous.
_SUFFIX = r' (?:(\w+)|- (\w+) "([^"\x00]*)"(?: [^\s\x00]+)?|-)[ \t\r]*$'
LOG_PATTERN = _HEAD + _SUFFIX

# Capture positions in the split record (position 0 is the empty lead).
_FIELDS = ("ip", "day", "mon", "year", "hh", "mi", "ss", "utc_offset", "method", "path",
           "version", "status", "bytes", "referrer", "user_agent", "carrier_id", "gateway",
           "cookie")
_REPLACEMENT = _SEP + _SEP.join(f"${i}" for i in range(1, len(_FIELDS) + 1))

_IPV4 = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"
_STRICT_METHODS = ("GET", "POST", "HEAD")


def _field(parts: Column, name: str) -> Column:
    return F.get(parts, _FIELDS.index(name) + 1)


def wifi_user(cookie: Column) -> Column:
    """The word after the first ``userid=`` of a Wi-Fi cookie ('' if none)."""
    return F.regexp_extract(cookie, r"(?s)^.*?userid=(\w*)", 1)


def resolve_user(dialect: Column, carrier_id: Column, cookie: Column) -> Column:
    """Subscriber of a line: carrier id, else Wi-Fi userid, else the unknown user."""
    wifi = wifi_user(cookie)
    return (
        F.when(dialect == "carrier", carrier_id)
        .when((dialect == "wifi") & (wifi != ""), wifi)
        .otherwise(F.lit(UNKNOWN_USER))
    )


def _reject_reason(line: Column) -> Column:
    """Why a line that failed the grammar failed (evaluated only for those)."""
    return (
        F.when(line.rlike(_HEAD + r"[ \t\r]*$"), F.lit("no_suffix"))
        .when(line.rlike(_HEAD + " "), F.lit("bad_suffix"))
        .otherwise(F.lit("no_match"))
    )


def parse_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """All lines with their parsed fields and a ``reason`` (null if accepted).

    Accepted lines get ``user_id, ts, status, bytes, ip, user_agent, path,
    dialect, utc_offset, gateway, method, version``.  ``ts`` is the clock as
    written (the offset is reported, not applied); an impossible date or time
    rejects the line with reason ``bad_date``.

    Values that others build on are columns of their own, so each is worked out once
    per line.  A generator hands the fields on, so a later filter on ``reason`` cannot be
    pushed below it and re-run the regex.
    """
    line = F.col(line_col)
    parts = F.split(F.regexp_replace(line, LOG_PATTERN, _REPLACEMENT), _SEP, -1)
    p, matched, ts, nbytes, dialect, reason = (F.col(x) for x in ("_p", "_matched", "_ts", "_bytes", "_dialect", "_reason"))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(_field(p, "mon")))
    steps = {
        "_p": F.when(F.instr(line, _SEP) == 0, parts),
        "_matched": F.coalesce(F.size(p) == len(_FIELDS) + 1, F.lit(False)),
        # A second of 60 would be carried into the next minute.
        "_ts": F.when(matched & (_field(p, "ss") < "60"), F.try_make_timestamp_ntz(
            _field(p, "year").cast("int"), month.cast("int"), _field(p, "day").cast("int"),
            _field(p, "hh").cast("int"), _field(p, "mi").cast("int"), _field(p, "ss").cast("int"))),
        "_bytes": F.when(matched, _field(p, "bytes").try_cast("bigint")),
        "_dialect": F.when(matched, F.when(_field(p, "carrier_id") != "", F.lit("carrier"))
                           .when(_field(p, "gateway") != "", F.lit("wifi"))
                           .otherwise(F.lit("anonymous"))),
        "_reason": (F.when(~matched, _reject_reason(line))
                    .when(ts.isNull(), F.lit("bad_date"))
                    .when(nbytes.isNull(), F.lit("bad_number"))),
    }
    df = lines
    for name, value in steps.items():
        df = df.withColumn(name, value)
    user = resolve_user(dialect, _field(p, "carrier_id"), _field(p, "cookie"))
    fields = F.struct(
        ts.alias("ts"),
        F.when(matched, _field(p, "status").try_cast("int")).alias("status"),
        nbytes.alias("bytes"),
        F.when(matched, _field(p, "ip")).alias("ip"),
        F.when(matched, _field(p, "user_agent")).alias("user_agent"),
        F.when(matched, _field(p, "path")).alias("path"),
        dialect.alias("dialect"),
        F.when(matched, _field(p, "utc_offset")).alias("utc_offset"),
        F.when(matched, F.nullif(_field(p, "gateway"), F.lit(""))).alias("gateway"),
        F.when(matched, _field(p, "method")).alias("method"),
        F.when(matched, _field(p, "version")).alias("version"),
        reason.alias("reason"),
        F.when(reason.isNull(), user).alias("user_id"),
    )
    return df.select("*", F.inline(F.array(fields))).drop(*steps)


def strict_ok() -> Column:
    """Extra conditions of the strict local grammar on a parsed line."""
    return (
        F.col("ip").rlike(_IPV4)
        & F.upper(F.col("method")).isin(*_STRICT_METHODS)
        & (F.col("version") == "1.1")
        & (F.col("dialect") != "anonymous")
    )


_PARSE_EXTRA = ("reason", "gateway", "method", "version")


def parse_requests(lines: DataFrame, strict: bool = False, keep_line: bool = False) -> DataFrame:
    """Accepted lines as requests; the input's other columns pass through.

    ``strict`` applies the local grammar: dotted IPv4, GET/POST/HEAD,
    HTTP/1.1 and no anonymous dialect.
    """
    parsed = parse_log_lines(lines).where(F.col("reason").isNull())
    if strict:
        parsed = parsed.where(strict_ok())
    drop = list(_PARSE_EXTRA) + ([] if keep_line else ["line"])
    return parsed.drop(*drop)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines no dialect accepts, with a short ``reason`` code."""
    return parse_log_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line", "reason")


def resolve_subscriber(lines: DataFrame) -> DataFrame:
    """Accepted lines with their dialect, Wi-Fi gateway and resolved subscriber."""
    return parse_log_lines(lines).where(F.col("reason").isNull()).select(
        "file_name", "line", "dialect", "gateway", "user_id")


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Requests in the saved 7-field layout, time as text and as epoch seconds."""
    from sessionlens.functions.timecols import epoch_seconds
    return requests.select(
        "user_id",
        F.col("ts").cast("string").alias("ts_text"),
        epoch_seconds(F.col("ts")).alias("epoch_s"),
        "status", "bytes", "ip", "user_agent", "path",
    )


def log_quality_report(lines: DataFrame) -> DataFrame:
    """Per log file: lines read, blank, accepted by dialect, rejected, repeated.

    ``repeats`` is the number of rows minus the number of distinct line texts
    of the file.  Blank lines are counted, never parsed.  Distinct texts are
    counted by their 16-byte MD5 digest, so the distinct step shuffles
    digests rather than lines of up to kilobytes (a digest collision between
    different lines of one file is not a practical concern at 128 bits).
    """
    from sessionlens.sources.logs import NON_BLANK
    base = lines.select("file_name", F.col("line").alias("_text"))
    blank = ~F.col("_text").rlike(NON_BLANK)
    parsed = parse_log_lines(
        base.withColumn("_blank", blank).withColumn("line", F.when(~F.col("_blank"), F.col("_text"))))
    ok = F.col("reason").isNull() & ~F.col("_blank")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_blank")).alias("blank"),
        F.count_if(ok & (F.col("dialect") == "carrier")).alias("carrier"),
        F.count_if(ok & (F.col("dialect") == "wifi")).alias("wifi"),
        F.count_if(ok & (F.col("dialect") == "anonymous")).alias("anonymous"),
        F.count_if(~F.col("_blank") & F.col("reason").isNotNull()).alias("rejected"),
        (F.count(F.lit(1)) - F.count_distinct(F.unhex(F.md5("_text")))).alias("repeats"),
    )
