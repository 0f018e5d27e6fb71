"""Reference SQL (DuckDB dialect) stating what the reputation jobs return; compared in the tests."""

from __future__ import annotations

from authtrail.plans.ingest_sql import EVENTS_CTE, FIRST_DELIVERIES_SQL

_SCORE_PATH = "'$.data.abuseConfidenceScore'"
# A whole-number score of a status-200 response that is valid JSON; otherwise null.
_SCORE = (
    f"CASE WHEN http_status = 200 AND try(json_type(json_extract(body, {_SCORE_PATH}))) IN ('UBIGINT', 'BIGINT') "
    f"THEN CAST(json_extract_string(body, {_SCORE_PATH}) AS INTEGER) END"
)

RESPONSE_SCORES_SQL = f"SELECT fetch_id, source_ip, fetched_at, {_SCORE} AS abuse_score FROM ip_reputation"

NEWEST_RESPONSES_SQL = f"""SELECT source_ip, fetch_id, fetched_at, http_status, {_SCORE} AS abuse_score FROM (
  SELECT *, row_number() OVER (PARTITION BY source_ip ORDER BY fetched_at DESC, fetch_id DESC) AS k
  FROM ip_reputation
) WHERE k = 1"""

# The response of an address with the latest time up to each event's; syslog stamps are read as of 2026.
EVENT_TIME_RESPONSES_SQL = f"""WITH {EVENTS_CTE.replace("make_timestamp(1900", "make_timestamp(2026")},
responses AS (SELECT fetch_id, source_ip, fetched_at::TIMESTAMP AS fetched_at, {_SCORE} AS abuse_score FROM ip_reputation)
SELECT e.line_id, e.timestamp, e.source_ip, e.event_type, r.fetch_id, r.fetched_at, r.abuse_score
FROM events e LEFT JOIN responses r ON r.source_ip = e.source_ip AND r.fetched_at <= e.timestamp
WHERE e.source_ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.line_id ORDER BY r.fetched_at DESC NULLS LAST, r.fetch_id DESC) = 1"""

# Successful logins whose account was used from another country up to two hours before.
COUNTRY_JUMPS_SQL = f"""WITH {EVENTS_CTE.replace("FROM syslog_lines", f"FROM ({FIRST_DELIVERIES_SQL})")},
countries AS (
  SELECT source_ip, fetched_at, fetch_id, try(json_extract_string(body, '$.data.countryCode')) AS country FROM ip_reputation
  WHERE http_status = 200 AND try(json_type(json_extract(body, '$.data.countryCode'))) = 'VARCHAR' AND country <> ''
  QUALIFY row_number() OVER (PARTITION BY source_ip ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
logins AS (
  SELECT line_id, timestamp, host, username, source_ip, country, lag(timestamp) OVER w AS previous_timestamp,
         lag(source_ip) OVER w AS previous_source_ip, lag(country) OVER w AS previous_country
  FROM events JOIN countries USING (source_ip)
  WHERE event_type = 'successful_login' AND timestamp IS NOT NULL AND username IS NOT NULL
  WINDOW w AS (PARTITION BY username ORDER BY timestamp, line_id)
)
SELECT * FROM logins WHERE previous_country <> country AND timestamp - previous_timestamp <= INTERVAL 2 HOUR"""
