"""The Spark jobs against the reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from authtrail import jobs
from authtrail.operators import features_sql as fq
from authtrail.operators.campaigns import CAMPAIGNS_SQL
from authtrail.operators.templates import TEMPLATES_SQL
from authtrail.plans import detect_sql as dq
from authtrail.plans import ingest_sql as iq
from authtrail.sources import reputation_sql as rq

CASES = [
    ("read_log_lines", iq.STRIPPED_LINES_SQL),
    ("parse_syslog", iq.PARSED_LINES_SQL),
    ("rejected_lines", iq.REJECTED_LINES_SQL),
    ("parse_timestamp", iq.LINE_TIMES_SQL),
    ("extract_source_ip", iq.SOURCE_ADDRESSES_SQL),
    ("classify_event", iq.EVENT_TYPES_SQL),
    ("extract_username", iq.USERNAMES_SQL),
    ("normalize_events", iq.EVENTS_SQL),
    ("ingest_events_table", iq.EVENTS_TABLE_SQL),
    ("ingest_mixed_formats", iq.MIXED_EVENTS_SQL),
    ("stream_ip_features_windowed", iq.DAILY_FEATURES_SQL),
    ("events_with_ip", iq.EVENTS_WITH_ADDRESS_SQL),
    ("events_without_ip", iq.EVENTS_WITHOUT_ADDRESS_SQL),
    ("dedupe_redelivered_lines", iq.FIRST_DELIVERIES_SQL),
    ("parse_quality_by_file", iq.PARSE_QUALITY_SQL),
    ("unknown_log_hosts", iq.UNKNOWN_HOSTS_SQL),
    ("host_event_counts", iq.HOST_DAILY_COUNTS_SQL),
    ("ip_features", fq.ADDRESS_FEATURES_SQL),
    ("ip_features_by_file", fq.ADDRESS_FILE_FEATURES_SQL),
    ("ip_features_by_host", fq.ADDRESS_HOST_FEATURES_SQL),
    ("ip_event_counts", fq.ADDRESS_EVENT_COUNTS_SQL),
    ("ip_unique_users", fq.ADDRESS_UNIQUE_USERS_SQL),
    ("ip_attempt_rate", fq.ADDRESS_ATTEMPT_RATE_SQL),
    ("ip_failed_ratio", fq.ADDRESS_FAILED_RATIO_SQL),
    ("ip_first_last_seen", fq.ADDRESS_FIRST_LAST_SEEN_SQL),
    ("rule_flags", fq.ADDRESS_RULES_SQL),
    ("rule_violators", fq.RULE_VIOLATORS_SQL),
    ("classify_internal_ip", fq.ADDRESS_CLASSES_SQL),
    ("malformed_source_ips", fq.MALFORMED_ADDRESSES_SQL),
    ("cross_file_slow_attackers", fq.SLOW_ATTACKERS_SQL),
    ("flagged_ip_history", fq.RULE_HISTORY_SQL),
    ("top_targeted_usernames", fq.TOP_USERNAMES_SQL),
    ("feature_scaler_stats", fq.SCALER_STATS_SQL),
    ("reputation_score", rq.RESPONSE_SCORES_SQL),
    ("reputation_at_event_time", rq.EVENT_TIME_RESPONSES_SQL),
    ("latest_reputation", rq.NEWEST_RESPONSES_SQL),
    ("account_country_jumps", rq.COUNTRY_JUMPS_SQL),
    ("attack_campaigns", CAMPAIGNS_SQL),
    ("unclassified_message_templates", TEMPLATES_SQL),
]

# Jobs that read a stored model version; the odd folder's versions lack some weights, so these
# run on the smallest regular folder.
MODEL_CASES = [
    ("standardize_features", dq.Z_SCORES_SQL),
    ("reconstruction_error", dq.RECONSTRUCTION_ERRORS_SQL),
    ("anomaly_score", dq.ANOMALY_SCORES_SQL),
    ("percentile_cutoff", dq.SCORE_CUTOFFS_SQL),
    ("anomaly_verdict", dq.ADDRESS_VERDICTS_SQL),
    ("verdict_breakdown", dq.VERDICT_BRANCHES_SQL),
    ("annotate_events", dq.ANNOTATED_EVENTS_SQL),
    ("detect_with_frozen_weights", dq.ANNOTATED_EVENTS_SQL),
    ("flagged_events", dq.FLAGGED_EVENTS_SQL),
    ("flagged_ips", dq.FLAGGED_ADDRESSES_SQL),
    ("flagged_ip_count", dq.FLAGGED_COUNT_SQL),
    ("incident_summary", dq.INCIDENT_SUMMARY_SQL),
    ("incident_digest", dq.INCIDENT_DIGEST_SQL),
    ("anomaly_table", dq.ANOMALY_TABLE_SQL),
    ("enrich_reputation", dq.ENRICHED_ANOMALIES_SQL),
    ("anomaly_json_export", dq.ENRICHED_ANOMALIES_SQL),
    ("detect_with_saved_model", dq.SAVED_MODEL_VERDICTS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("syslog_lines", "ip_reputation", "monitored_hosts", "detector_params"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con


@pytest.fixture(scope="module")
def duck(odd_dir):
    return _duck(odd_dir)


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return _duck(small_dir)


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, odd_dir, duck, name, sql):
    got = getattr(jobs, name)(spark, odd_dir)
    expected = duck.execute(sql).fetchall()
    assert _rows(got.collect()) == _rows(expected)


@pytest.mark.parametrize("name, sql", MODEL_CASES, ids=[c[0] for c in MODEL_CASES])
def test_model_job_equals_reference_sql(spark, small_dir, duck_small, name, sql):
    got = getattr(jobs, name)(spark, small_dir)
    expected = duck_small.execute(sql).fetchall()
    assert _rows(got.collect()) == _rows(expected)


def test_incomplete_model_is_refused(spark, odd_dir):
    with pytest.raises(ValueError):
        jobs.reconstruction_error(spark, odd_dir)
