"""Addresses by network: the longest prefix of a list that holds each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions.ipv4 import ipv4_to_long
from authtrail.session import cut_lineage


def network_start(number: Column, length: Column) -> Column:
    """The first address of the network of that prefix length that holds ``number``."""
    return number - F.pmod(number, F.call_function("shiftleft", F.lit(1).cast("bigint"), 32 - length))


def network_text(start: Column, length: Column) -> Column:
    octets = [F.pmod(F.shiftright(start, 24 - 8 * i), F.lit(256)).cast("string") for i in range(4)]
    return F.concat(F.concat_ws(".", *octets), F.lit("/"), length.cast("string"))


def attacks_by_network(profiles: DataFrame, networks: DataFrame) -> DataFrame:
    """Sums of address profiles per network, each address counted for the most specific network that holds it.

    ``profiles`` has source_ip, failed_count, invalid_user_count and rule; ``networks`` has one column, network, with
    texts like ``10.4.0.0/14``. Networks may overlap and repeat. Addresses in none, and texts that are no valid
    address, belong to the null network.

    An address is looked up by its prefix of every length in the list, at most 33, so networks aren't compared with
    addresses one by one.
    """
    # Numbers are columns of their own, so that their texts are taken apart once.
    parts = networks.distinct().withColumn("parts", F.split("network", "/"))
    listed = parts.select(ipv4_to_long(F.get("parts", F.lit(0))).alias("number"), F.get("parts", F.lit(1)).cast("int").alias("length"))
    listed = listed.select(network_start(F.col("number"), F.col("length")).alias("start"), "length").distinct()
    listed = cut_lineage(listed, "networks")
    lengths = sorted(r[0] for r in listed.select("length").distinct().collect())
    columns = ["source_ip", "failed_count", "invalid_user_count", "rule"]
    tried = profiles.select(*columns, ipv4_to_long("source_ip").alias("number"))
    tried = tried.withColumn("length", F.explode(F.array(*map(F.lit, lengths)) if lengths else F.array(F.lit(None).cast("int"))))
    tried = tried.withColumn("start", network_start(F.col("number"), F.col("length")))
    held = tried.join(listed.withColumn("listed", F.col("length")), ["start", "length"], "left")
    best = held.groupBy(*columns, "number").agg(F.max("listed").alias("length"))
    named = best.withColumn("start", network_start(F.col("number"), F.col("length")))
    named = named.withColumn("network", network_text(F.col("start"), F.col("length")))
    return named.groupBy("network").agg(
        F.count("*").alias("source_ips"),
        F.sum("failed_count").alias("failed_count"),
        F.sum("invalid_user_count").alias("invalid_user_count"),
        F.count_if("rule").alias("rule_violators"),
    )
