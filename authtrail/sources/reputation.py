"""Address-reputation feed: raw service responses and the newest one per address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A response with the digest of its text behind it, and one field of its data.
RESPONSE_SCHEMA = "struct<response: struct<data: struct<{field}>>, digest: string>"


def _data_field(field: str, field_type: str, body: str, http_status: str) -> Column:
    """A field of a response's data; null unless status 200 and a body that is one whole JSON value.

    A parser stops after the first value of a text, and so would accept one with
    anything behind it. The body is therefore read as a field of an object that
    ends with the body's digest: only a body that is a whole value leaves that
    field readable, and no body can hold its own digest.
    """
    digest = F.sha2(F.col(body), 256)
    text = F.concat(F.lit('{"response":'), F.col(body), F.lit(',"digest":"'), digest, F.lit('"}'))
    parsed = F.from_json(text, RESPONSE_SCHEMA.format(field=f"{field}: {field_type}"))
    return F.when((F.col(http_status) == 200) & (parsed["digest"] == digest), parsed["response"]["data"][field])


def abuse_score(body: str = "body", http_status: str = "http_status"):
    """Abuse score of a valid response with a whole-number score, else null; quoted and fractional ones don't count."""
    return _data_field("abuseConfidenceScore", "int", body, http_status).cast("int")


def latest_countries(feed: DataFrame) -> DataFrame:
    """The country of every address by its newest valid response that names one."""
    code = _data_field("countryCode", "variant", "body", "http_status")
    # A number or an object is no country.
    named = feed.select("source_ip", "fetched_at", "fetch_id", code.alias("code")).where(F.schema_of_variant("code") == "STRING")
    named = named.withColumn("country", F.try_variant_get("code", "$", "string")).where("country <> ''")
    return named.groupBy("source_ip").agg(F.max_by("country", F.struct("fetched_at", "fetch_id")).alias("country"))


def reputation_score(feed: DataFrame) -> DataFrame:
    """One row per response with its abuse score."""
    return feed.select("fetch_id", "source_ip", "fetched_at", abuse_score().alias("abuse_score"))


def latest_reputation(feed: DataFrame) -> DataFrame:
    """Newest response per address (latest fetched_at, then larger fetch_id).

    The newest response wins even when it failed. A grouped maximum over a
    struct, reduced map-side, so addresses with many responses cost no more
    than others. Scores are read before the grouping, which moves no bodies.
    """
    newest = F.max(F.struct("fetched_at", "fetch_id", "http_status", "abuse_score")).alias("r")
    return (
        feed.withColumn("abuse_score", abuse_score())
        .groupBy("source_ip")
        .agg(newest)
        .select(
            "source_ip",
            F.col("r.fetch_id").alias("fetch_id"),
            F.col("r.fetched_at").alias("fetched_at"),
            F.col("r.http_status").alias("http_status"),
            F.col("r.abuse_score").alias("abuse_score"),
        )
    )
