"""Attack patterns that no single address or count shows: shared targets and logins after failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.config import DEFAULT
from authtrail.functions.syslog import extract_username
from authtrail.session import cut_lineage


def distributed_account_attacks(ev: DataFrame, min_failed: int = DEFAULT.min_failed) -> DataFrame:
    """Accounts that many quiet addresses attack on one day.

    An address is quiet on a day with fewer than ``min_failed`` failed logins
    in all. Returned are the accounts and days on which quiet addresses
    together reach that number. Events without an address, time or account
    name count nowhere.
    """
    attempts = ev.where(F.col("event_type") == "failed_login").select(
        extract_username("message").alias("username"), F.to_date("timestamp").alias("day"), "source_ip", "host"
    )
    # Counted first: a busy address is few rows from here on.
    counted = attempts.dropna().groupBy("source_ip", "day", "username", "host").agg(F.count(F.lit(1)).alias("attempts"))
    counted = cut_lineage(counted, "account-attempts")
    quiet = counted.groupBy("source_ip", "day").agg(F.sum("attempts").alias("_all")).where(F.col("_all") < min_failed)
    together = counted.join(quiet, ["source_ip", "day"]).groupBy("username", "day").agg(
        F.sum("attempts").alias("attempts"),
        F.count_distinct("source_ip").alias("source_ips"),
        F.count_distinct("host").alias("hosts"),
    )
    return together.where(F.col("attempts") >= min_failed)


def logins_after_failures(ev: DataFrame, min_failed: int = DEFAULT.min_failed) -> DataFrame:
    """Successful logins that end a run of at least ``min_failed`` failed ones from the same address.

    A run holds the failures since the address's previous successful login.
    Events are dealt out in ranges of address and time, so a busy address
    spreads over many tasks: each range numbers its runs, and the logins in
    earlier ranges are added to the numbers.
    """
    login = F.col("event_type") == "successful_login"
    used = ev.where(login | (F.col("event_type") == "failed_login")).where(
        F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull()
    )
    used = used.select(
        "line_id", "timestamp", "host", "source_ip", extract_username("message").alias("username"), login.alias("login")
    )
    dealt = used.repartitionByRange("source_ip", "timestamp", "line_id").withColumn("_range", F.spark_partition_id())
    dealt = cut_lineage(dealt, "login-attempts")

    def before(logins, window):
        return F.coalesce(F.sum(logins).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    ranges = dealt.groupBy("source_ip", "_range").agg(F.count_if("login").alias("_logins"))
    ranges = ranges.select(
        "source_ip", "_range", before(F.col("_logins"), Window.partitionBy("source_ip").orderBy("_range")).alias("_before")
    )
    in_range = Window.partitionBy("source_ip", "_range").orderBy("timestamp", "line_id")
    numbered = dealt.withColumn("_run", before(F.col("login").cast("int"), in_range)).join(ranges, ["source_ip", "_range"])
    numbered = numbered.withColumn("_run", F.col("_run") + F.col("_before"))
    runs = numbered.where(~F.col("login")).groupBy("source_ip", "_run").agg(
        F.count(F.lit(1)).alias("failed_before"),
        F.min("timestamp").alias("failing_since"),
        F.count_distinct("username").alias("users_tried"),
    )
    ended = numbered.where("login").join(runs.where(F.col("failed_before") >= min_failed), ["source_ip", "_run"])
    return ended.select(
        "line_id", "timestamp", "host", "source_ip", "username", "failed_before", "failing_since", "users_tried"
    )


def account_country_jumps(ev: DataFrame, countries: DataFrame, hours: float = 2) -> DataFrame:
    """Successful logins to an account that was last used from another country at most ``hours`` before.

    ``countries`` has the country of each source_ip; logins without one are
    left out. Time is cut into parts of that length, and every login is seen
    in its own part and the next. The login before it then is in the same group
    if it is recent enough, and a busy account is spread over many groups.
    """
    seconds = int(hours * 3600)
    logins = ev.where(F.col("event_type") == "successful_login").select(
        "line_id", "timestamp", "host", extract_username("message").alias("username"), "source_ip"
    )
    logins = logins.dropna(subset=["timestamp", "username", "source_ip"]).join(countries.select("source_ip", "country"), "source_ip")
    part = F.floor(F.unix_seconds("timestamp") / seconds)
    seen = F.array(*[F.struct((part + i).alias("_part"), F.lit(i == 0).alias("_own")) for i in (0, 1)])
    in_order = Window.partitionBy("username", "_part").orderBy("timestamp", "line_id")
    columns = ("timestamp", "source_ip", "country")
    before = {f"previous_{c}": F.lag(c).over(in_order) for c in columns}
    found = logins.select("*", F.inline(seen)).withColumns(before)
    elapsed = F.unix_seconds("timestamp") - F.unix_seconds("previous_timestamp")
    jumps = found.where(F.col("_own") & (F.col("country") != F.col("previous_country")) & (elapsed <= seconds))
    return jumps.select("line_id", "timestamp", "host", "username", "source_ip", "country", *before)
