"""Abuse scores from raw reputation responses (all responses here are made up for the test)."""

from __future__ import annotations

from datetime import datetime

from authtrail.operators import report as rep
from authtrail.sources import reputation as repu

SCHEMA = "fetch_id BIGINT, source_ip STRING, fetched_at TIMESTAMP, http_status INT, body STRING"
T0, T1 = datetime(2026, 2, 1), datetime(2026, 3, 1)


def test_scores(spark):
    rows = [
        (1, "a", T0, 200, '{"data": {"ipAddress": "a", "abuseConfidenceScore": 87}}'),
        (2, "b", T0, 200, '{"data": {"abuseConfidenceScore": 0}}'),
        (3, "c", T0, 200, "{}"),
        (4, "d", T0, 200, '{"data": {"abuseConfidenceScore": null}}'),
        (5, "e", T0, 200, '{"data": {"abuseConfidenceScore": 5'),
        (6, "f", T0, 503, "<html>Service Unavailable</html>"),
        (7, "g", T0, 429, '{"errors": [{"detail": "quota"}], "data": {"abuseConfidenceScore": 9}}'),
        (8, "h", T0, 503, None),
    ]
    got = {r.fetch_id: r.abuse_score for r in repu.reputation_score(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: 87, 2: 0, 3: None, 4: None, 5: None, 6: None, 7: None, 8: None}


def test_only_whole_json_values_have_scores(spark):
    score = '{"data":{"abuseConfidenceScore":50}}'
    broken = [
        score + "] <html>", score + "}", score + " 1", score + ',"digest":"x"}', score + ',"digest":"', "[" + score, score[:-1], score + score, "", " ",
    ]
    valid = [f" {score}\n", '{"data":{"abuseConfidenceScore":50},"digest":"x","response":1}', '{"other":"}],","data":{"abuseConfidenceScore":50}}']
    rows = [(i, "a", T0, 200, body) for i, body in enumerate(broken + valid)]
    got = {r.fetch_id: r.abuse_score for r in repu.reputation_score(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: 50 if i >= len(broken) else None for i in range(len(rows))}


def test_newest_response_wins_even_when_it_failed(spark):
    rows = [
        (1, "a", T0, 200, '{"data": {"abuseConfidenceScore": 40}}'),
        (2, "a", T1, 503, None),
        (3, "b", T0, 200, '{"data": {"abuseConfidenceScore": 10}}'),
        (4, "b", T0, 200, '{"data": {"abuseConfidenceScore": 20}}'),
    ]
    got = {r.source_ip: (r.fetch_id, r.abuse_score) for r in repu.latest_reputation(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"a": (2, None), "b": (4, 20)}


def test_enrichment_text(spark):
    anomalies = spark.createDataFrame(
        [(1, "a", "50.0%", 3, 1), (2, "b", "40.0%", 2, 0), (3, "c", "10.0%", 1, 0)],
        "position INT, source_ip STRING, score STRING, failed BIGINT, invalid BIGINT",
    )
    latest = spark.createDataFrame([("a", 0), ("b", None)], "source_ip STRING, abuse_score INT")
    got = {r.source_ip: r.abuse_score for r in rep.enrich_reputation(anomalies, latest).collect()}
    assert got == {"a": "0", "b": "-", "c": "-"}
    assert {r.abuse_score for r in rep.enrich_reputation(anomalies, None).collect()} == {"-"}
