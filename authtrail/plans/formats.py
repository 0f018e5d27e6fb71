"""Ingest of logs that mix formats: classic syslog lines, ISO-stamped ones and firewall blocks.

Every line is tried as a classic syslog line first, and only those that don't
fit meet the other patterns. Events and unknown lines are written in one pass,
as partitions of one table, so together they always hold every line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.functions.syslog import PACK_MARK, classify_event, extract_source_ip, pack_syslog, parse_timestamp, strip_line, unpack_syslog
from authtrail.session import settings

# Year of syslog stamps; ISO stamps carry their own.
YEAR = 2026
QUARANTINE = "quarantine"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
EVENT_COLUMNS = (
    "line_id", "source_file", "line_no", "format", "timestamp", "host", "process", "pid", "message", "source_ip", "event_type",
)
STORED_SCHEMA = (
    "line_id BIGINT, source_file STRING, line_no BIGINT, timestamp TIMESTAMP, host STRING, process STRING, pid STRING, "
    "message STRING, source_ip STRING, event_type STRING, value STRING, format STRING"
)

# Date and time, a fraction of a second or none, and Z or an offset.
ISO_STAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})"
# As a classic line, with another stamp. Groups: stamp, host, process, pid, message.
ISO_PATTERN = rf"(?Ud)^({ISO_STAMP})\s(\S+)\s(\S+)\[(\d+)\]:\s(.+)(?s:.*)"
# A classic stamp, the host and a kernel message. Groups: stamp, host, process, message.
FIREWALL_PATTERN = r"(?Ud)^(\w+\s+\d+\s[\d:]+)\s(\S+)\s(kernel):\s(.+)(?s:.*)"
FIREWALL_MARK = "[UFW BLOCK]"
# The text right after the first " SRC=".
BLOCKED_IP_PATTERN = r"(?U) SRC=(\S*)"


def parse_iso_timestamp(stamp: Column) -> Column:
    """The instant of an ISO stamp, cut to microseconds; null when impossible."""
    return stamp.try_cast("timestamp")


def blocked_ip(message: Column) -> Column:
    return F.nullif(F.regexp_extract(message, BLOCKED_IP_PATTERN, 1), F.lit(""))


def mixed_events(lines: DataFrame, year: int = YEAR) -> DataFrame:
    """Every line with its format and, unless that is ``quarantine``, its event; ``value`` is kept for those only.

    The formats are syslog, iso and firewall, in this order: the first that fits counts. Impossible times are null.
    """
    line, packed = F.col("_line"), F.col("_packed")
    known = packed.startswith(PACK_MARK) & ~line.startswith(PACK_MARK)
    firewall = F.regexp_replace(line, FIREWALL_PATTERN, PACK_MARK + "- $2 $3 $1|$4")
    tried = lines.withColumn("_line", strip_line("value")).withColumn("_packed", pack_syslog("_line"))
    tried = tried.withColumn("_iso", F.when(~known, F.regexp_replace(line, ISO_PATTERN, PACK_MARK + "$4 $2 $3 $1|$5")))
    tried = tried.withColumn("_wall", F.when(~known & (F.col("_iso") == line) & line.contains(FIREWALL_MARK), firewall))
    records = tried.select(
        "line_id",
        "source_file",
        "line_no",
        "value",
        unpack_syslog("_packed", "_line").alias("syslog"),
        unpack_syslog("_iso", "_line").alias("iso"),
        unpack_syslog("_wall", "_line").alias("firewall"),
    )
    # The mark must be in the message itself, which ends at a line feed.
    blocked = F.col("firewall.message").contains(FIREWALL_MARK)
    name = F.when(F.col("syslog").isNotNull(), "syslog").when(F.col("iso").isNotNull(), "iso").when(blocked, "firewall")
    found = records.withColumn("format", name.otherwise(QUARANTINE))
    record = F.coalesce("syslog", "iso", F.when(blocked, F.col("firewall")))
    found = found.withColumn("r", record)
    is_firewall = F.col("format") == "firewall"
    stamp, message = F.col("r.timestamp"), F.col("r.message")
    return found.select(
        "line_id",
        "source_file",
        "line_no",
        F.when(F.col("format") == "iso", parse_iso_timestamp(stamp)).otherwise(parse_timestamp(stamp, year)).alias("timestamp"),
        F.col("r.host").alias("host"),
        F.col("r.process").alias("process"),
        F.when(~is_firewall, F.col("r.pid")).alias("pid"),
        message.alias("message"),
        F.when(is_firewall, blocked_ip(message)).otherwise(extract_source_ip(message)).alias("source_ip"),
        F.when(is_firewall, "firewall_block").when(F.col("r").isNotNull(), classify_event(message)).alias("event_type"),
        F.when(F.col("format") == QUARANTINE, F.col("value")).alias("value"),
        "format",
    )


def ingest_mixed_formats(lines: DataFrame, path: str, year: int = YEAR) -> DataFrame:
    """Store the events of all lines and the lines of no known format at ``path``; return the events.

    Fails when no line fits a format, before anything is written. A rerun replaces the stored table.
    """
    found = mixed_events(lines, year)
    if found.where(F.col("format") != QUARANTINE).isEmpty():
        raise ValueError("no log line fits a known format; nothing was written")
    # A task keeps a file open for each of the four formats; else it would sort its whole input by format first.
    with settings(lines.sparkSession, {OPEN_FILES: "4"}):
        found.write.partitionBy("format").mode("overwrite").parquet(path)
    return stored_events(lines.sparkSession, path)


def stored_events(spark: SparkSession, path: str) -> DataFrame:
    """The events that ``ingest_mixed_formats`` stored; lines of no known format aren't read."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("format") != QUARANTINE).select(*EVENT_COLUMNS)


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """The stored lines of no known format, unchanged."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("format") == QUARANTINE)
    return stored.select("line_id", "source_file", "line_no", "value")
