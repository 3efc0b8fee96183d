"""Load arriving access-log files into the typed request table, each file exactly once.

The job is a file stream that takes what is there and ends.  Spark's checkpoint is the ledger of
files taken in, and the table's own metadata lists only files of finished batches; so a rerun
after a stop midway repeats the unfinished batch and nothing else.  Files are chosen by name,
before they are opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.parsing import parse_log_lines
from sessionlens.sources.logs import NON_BLANK, attach_carrier, discover_logs, period_bounds, source_file_name

#: What the request table holds of a line; ``reason`` and ``line`` are set for rejected lines only.
INGESTED = ("file_name string, user_id string, ts timestamp_ntz, status int, bytes long, ip string, user_agent string, "
            "path string, reason string, line string, accepted boolean, carrier_id string, log_date date")
REQUEST_TABLE_COLUMNS = ("carrier_id", "log_date", "file_name", "user_id", "ts", "status", "bytes", "ip", "user_agent", "path")


def file_name_glob(countries: list[str], period: str | None = None) -> str:
    """A glob of the log file names of some countries and a day or month, in any letter case of the country."""
    if period is not None:
        period_bounds(period)  # rejects anything but a day or a month
    anyhow = ["".join(f"[{x}{x.upper()}]" for x in iso) for iso in sorted(countries)]
    return f"{{{','.join(anyhow)}}}-*access.log-{period or ''}*"


def ingest_log_files(spark: SparkSession, folder: str, carriers: DataFrame, root: str, iso: str | None = None,
                     period: str | None = None, files_per_batch: int = 1000) -> None:
    """Add the files of ``folder`` that the table below ``root`` doesn't have yet, and return when done.

    Takes files whose name gives a country with a carrier, restricted to ``iso`` and ``period``
    (YYYYMMDD or YYYYMM) if given; all others stay unread, and a later run may take them.  Lines end
    at line feeds only.  Rejected lines are kept apart with their reason; blank ones are dropped.
    ``carriers`` has one row per country (iso, carrier_id).  One run at a time may write to ``root``.
    """
    known = [x.iso for x in carriers.select("iso").distinct().limit(10_000).collect() if x.iso.isalpha() and x.iso.isascii()]
    wanted = [x for x in known if iso is None or x == iso.strip().lower()]
    if not wanted:
        return
    lines = (spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", file_name_glob(wanted, period))
             # Files count as new however old they are.
             .option("maxFileAge", "36500d").option("maxFilesPerTrigger", files_per_batch).load(folder)
             # As a generator's output, the name is decoded once per line and not again in each filter on it.
             .select(F.explode(F.array(source_file_name())).alias("file_name"), F.col("value").alias("line"))
             .where(F.col("line").rlike(NON_BLANK)))
    parsed = parse_log_lines(attach_carrier(discover_logs(lines), carriers))
    accepted = F.col("reason").isNull()
    held = parsed.withColumns({"accepted": accepted, "line": F.when(~accepted, F.col("line"))})
    (held.select(*[x.split()[0] for x in INGESTED.split(", ")])
     .writeStream.format("parquet").partitionBy("accepted", "carrier_id", "log_date").outputMode("append")
     .option("path", f"{root}/lines").option("checkpointLocation", f"{root}/ledger")
     .trigger(availableNow=True).start().awaitTermination())


def _ingested(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(INGESTED).parquet(f"{root}/lines")


def ingested_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request table: accepted lines of all files taken in so far."""
    return _ingested(spark, root).where("accepted").select(*REQUEST_TABLE_COLUMNS)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of all files taken in so far, with their reason."""
    return _ingested(spark, root).where("not accepted").select("carrier_id", "log_date", "file_name", "line", "reason")
