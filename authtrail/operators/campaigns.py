"""Attack campaigns: addresses that try the same uncommon account names on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.functions.syslog import extract_username
from authtrail.operators.components import connected_components
from authtrail.plans.ingest_sql import EVENTS_CTE
from authtrail.session import cut_lineage

# An account name that more addresses try on one day is common and links none of them.
MAX_ADDRESSES = 5

# Reference SQL (DuckDB dialect) for attack_campaigns with the standard limit.
CAMPAIGNS_SQL = f"""WITH RECURSIVE {EVENTS_CTE},
tried AS (
  SELECT DISTINCT username, CAST(timestamp AS DATE) AS day, source_ip FROM events
  WHERE event_type = 'failed_login' AND username IS NOT NULL AND timestamp IS NOT NULL AND source_ip IS NOT NULL
),
uncommon AS (SELECT username, day FROM tried GROUP BY ALL HAVING count(*) BETWEEN 2 AND {MAX_ADDRESSES}),
links AS (
  SELECT DISTINCT a.source_ip AS a, b.source_ip AS b
  FROM uncommon JOIN tried a USING (username, day) JOIN tried b USING (username, day)
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
named AS (SELECT a AS source_ip, min(b) AS campaign, count(*) AS source_ips FROM reached GROUP BY a)
SELECT source_ip, campaign, CAST(source_ips AS BIGINT) AS source_ips FROM named"""


def attack_campaigns(ev: DataFrame, max_addresses: int = MAX_ADDRESSES) -> DataFrame:
    """The campaign of every address that shares a target with another: source_ip, campaign and source_ips.

    An account name with failed logins from 2 to ``max_addresses`` addresses on
    one day links these. Linked addresses, directly or through others and over
    any days, form a campaign, named after its smallest address. Events without
    an address, time or account name link nothing.

    An account and day is first reduced to its number of addresses and the
    smallest of them, so a name that everyone tries stays one row. The others
    are linked to that smallest one, which joins the same addresses as all
    pairs would, with fewer links.
    """
    failed = ev.where(F.col("event_type") == "failed_login")
    tried = failed.select(extract_username("message").alias("username"), F.to_date("timestamp").alias("day"), "source_ip")
    tried = cut_lineage(tried.dropna().distinct(), "tried-accounts")
    uncommon = (
        tried.groupBy("username", "day")
        .agg(F.count(F.lit(1)).alias("addresses"), F.min("source_ip").alias("a"))
        .where(F.col("addresses").between(2, max_addresses))
    )
    links = tried.join(uncommon, ["username", "day"]).where("source_ip <> a").select("a", F.col("source_ip").alias("b"))
    members = connected_components(links)
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("source_ips"))
    return members.join(sizes, "label").select(F.col("node").alias("source_ip"), F.col("label").alias("campaign"), "source_ips")
