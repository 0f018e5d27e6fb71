"""Reference SQL (DuckDB dialect) stating what the per-address and rule jobs return.

Built on the events of ``authtrail.plans.ingest_sql``; compared with the Spark
jobs in the tests.
"""

from __future__ import annotations

from authtrail.plans.ingest_sql import EVENTS_CTE

_OCTET = "(0|[1-9][0-9]{0,2})"
_SHAPE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"

# Private and reserved IPv4 networks counted as internal, as (first, last) addresses.
_INTERNAL = [
    ("0.0.0.0", "0.255.255.255"),
    ("10.0.0.0", "10.255.255.255"),
    ("127.0.0.0", "127.255.255.255"),
    ("169.254.0.0", "169.254.255.255"),
    ("172.16.0.0", "172.31.255.255"),
    ("192.0.0.0", "192.0.0.255"),
    ("192.0.2.0", "192.0.2.255"),
    ("192.168.0.0", "192.168.255.255"),
    ("198.18.0.0", "198.19.255.255"),
    ("198.51.100.0", "198.51.100.255"),
    ("203.0.113.0", "203.0.113.255"),
    ("240.0.0.0", "255.255.255.255"),
]
# Addresses inside those networks that are still external.
_EXCEPTIONS = ["192.0.0.9", "192.0.0.10"]


def _num(text: str) -> int:
    a, b, c, d = (int(x) for x in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def _octet(i: int) -> str:
    return f"TRY_CAST(split_part(source_ip, '.', {i}) AS BIGINT)"


_VALID = (
    f"coalesce(regexp_matches(source_ip, '{_SHAPE}') AND "
    + " AND ".join(f"{_octet(i)} <= 255" for i in range(1, 5))
    + ", false)"
)
_NUMBER = f"({_octet(1)} * 16777216 + {_octet(2)} * 65536 + {_octet(3)} * 256 + {_octet(4)})"
_INSIDE = " OR ".join(f"{_NUMBER} BETWEEN {_num(a)} AND {_num(b)}" for a, b in _INTERNAL)
_EXCLUDED = f"{_NUMBER} IN ({', '.join(str(_num(x)) for x in _EXCEPTIONS)})"
INTERNAL_EXPR = f"coalesce({_VALID} AND ({_INSIDE}) AND NOT {_EXCLUDED}, false)"


def features_cte(keys: str) -> str:
    return f"""{EVENTS_CTE},
agg AS (
  SELECT {keys},
         count(*) FILTER (WHERE event_type = 'failed_login') AS f,
         count(*) FILTER (WHERE event_type = 'successful_login') AS s,
         count(*) FILTER (WHERE event_type = 'invalid_user') AS i,
         count(DISTINCT username) AS u,
         count(*) AS n,
         min(epoch(timestamp)) AS lo, max(epoch(timestamp)) AS hi
  FROM events WHERE source_ip IS NOT NULL GROUP BY {keys}
),
features AS (
  SELECT {keys}, CAST(f AS BIGINT) AS failed_count, CAST(s AS BIGINT) AS success_count,
         CAST(i AS BIGINT) AS invalid_user_count, CAST(u AS BIGINT) AS unique_users_tried,
         CASE WHEN hi IS NULL THEN CAST('NaN' AS DOUBLE)
              ELSE n / greatest((hi - lo) / 60.0, 1.0) END AS attempt_rate,
         f / CAST(greatest(f + s + i, 1) AS DOUBLE) AS failed_ratio,
         CAST(n AS BIGINT) AS events, (hi - lo) / 60.0 AS span_minutes
  FROM agg
)"""


FEATURE_COLUMNS = (
    "failed_count, success_count, invalid_user_count, unique_users_tried, attempt_rate, failed_ratio"
)
_RULES = (
    "failed_count >= 8 AS rule_failed, invalid_user_count >= 3 AS rule_invalid, "
    "failed_ratio >= 0.9 AS rule_ratio"
)
ANY_RULE = "(failed_count >= 8 OR invalid_user_count >= 3 OR failed_ratio >= 0.9)"

ADDRESS_FEATURES_SQL = f"WITH {features_cte('source_ip')} SELECT source_ip, {FEATURE_COLUMNS} FROM features"

ADDRESS_FILE_FEATURES_SQL = (
    f"WITH {features_cte('source_file, source_ip')} SELECT source_file, source_ip, {FEATURE_COLUMNS} FROM features"
)

ADDRESS_HOST_FEATURES_SQL = (
    f"WITH {features_cte('host, source_ip')} SELECT host, source_ip, {FEATURE_COLUMNS} FROM features"
)

ADDRESS_EVENT_COUNTS_SQL = (
    f"WITH {features_cte('source_ip')} "
    "SELECT source_ip, failed_count, success_count, invalid_user_count FROM features"
)

ADDRESS_UNIQUE_USERS_SQL = f"WITH {features_cte('source_ip')} SELECT source_ip, unique_users_tried FROM features"

ADDRESS_ATTEMPT_RATE_SQL = (
    f"WITH {features_cte('source_ip')} SELECT source_ip, events, span_minutes, attempt_rate FROM features"
)

ADDRESS_FAILED_RATIO_SQL = f"WITH {features_cte('source_ip')} SELECT source_ip, failed_ratio FROM features"

ADDRESS_FIRST_LAST_SEEN_SQL = f"""WITH {EVENTS_CTE}
SELECT source_ip, min(timestamp) AS first_seen, max(timestamp) AS last_seen, CAST(count(*) AS BIGINT) AS events
FROM events WHERE source_ip IS NOT NULL GROUP BY source_ip"""

ADDRESS_RULES_SQL = (
    f"WITH {features_cte('source_ip')} SELECT source_ip, {_RULES}, {ANY_RULE} AS rule FROM features"
)

RULE_VIOLATORS_SQL = (
    f"WITH {features_cte('source_ip')} "
    f"SELECT source_ip, failed_count, invalid_user_count, failed_ratio, {_RULES} FROM features WHERE {ANY_RULE}"
)

ADDRESS_CLASSES_SQL = f"""WITH {EVENTS_CTE}
SELECT source_ip, {_VALID} AS is_valid, {INTERNAL_EXPR} AS is_internal
FROM (SELECT DISTINCT source_ip FROM events WHERE source_ip IS NOT NULL)"""

MALFORMED_ADDRESSES_SQL = f"""WITH {EVENTS_CTE}
SELECT source_ip, CAST(count(*) AS BIGINT) AS events FROM events
WHERE source_ip IS NOT NULL GROUP BY source_ip HAVING NOT {_VALID}"""

SLOW_ATTACKERS_SQL = f"""WITH {features_cte('source_file, source_ip')},
per_ip AS (
  SELECT source_ip, CAST(count(DISTINCT source_file) AS BIGINT) AS files, bool_or({ANY_RULE}) AS fired
  FROM features GROUP BY source_ip
),
pooled AS (
  SELECT source_ip, sum(f) AS f, sum(s) AS s, sum(i) AS i FROM agg GROUP BY source_ip
)
SELECT p.source_ip, r.files, CAST(p.f AS BIGINT) AS failed_count, CAST(p.i AS BIGINT) AS invalid_user_count,
       p.f / CAST(greatest(p.f + p.s + p.i, 1) AS DOUBLE) AS failed_ratio
FROM pooled p JOIN per_ip r USING (source_ip)
WHERE (p.f >= 8 OR p.i >= 3 OR p.f / CAST(greatest(p.f + p.s + p.i, 1) AS DOUBLE) >= 0.9) AND NOT r.fired"""

RULE_HISTORY_SQL = f"""WITH {features_cte('source_file, source_ip')},
fired AS (
  SELECT source_ip, source_file,
         TRY_STRPTIME(regexp_extract(source_file, 'auth\\.log-([0-9]{{8}})', 1), '%Y%m%d')::DATE AS week,
         regexp_extract(source_file, '^(.*)/auth\\.log-', 1) AS host_dir
  FROM features WHERE {ANY_RULE}
)
SELECT source_ip, CAST(count(DISTINCT source_file) AS BIGINT) AS files_flagged, min(week) AS first_week,
       max(week) AS last_week, CAST(count(DISTINCT host_dir) AS BIGINT) AS hosts_flagged
FROM fired GROUP BY source_ip"""

TOP_USERNAMES_SQL = f"""WITH {EVENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, encode(username)) AS INTEGER) AS rank,
       username, attempts, source_ips
FROM (
  SELECT username, CAST(count(*) AS BIGINT) AS attempts, CAST(count(DISTINCT source_ip) AS BIGINT) AS source_ips
  FROM events
  WHERE source_ip IS NOT NULL AND event_type = 'failed_login' AND username IS NOT NULL
  GROUP BY username
)
ORDER BY attempts DESC, encode(username) LIMIT 20"""

SCALER_STATS_SQL = f"""WITH {features_cte('source_ip')},
stats AS (
  SELECT unnest(['failed_count', 'success_count', 'invalid_user_count', 'unique_users_tried',
                 'attempt_rate', 'failed_ratio']) AS feature,
         unnest([0, 1, 2, 3, 4, 5]) AS position,
         unnest([avg(failed_count), avg(success_count), avg(invalid_user_count), avg(unique_users_tried),
                 avg(attempt_rate) FILTER (WHERE NOT isnan(attempt_rate)), avg(failed_ratio)]) AS mean,
         unnest([stddev_pop(failed_count), stddev_pop(success_count), stddev_pop(invalid_user_count),
                 stddev_pop(unique_users_tried),
                 stddev_pop(attempt_rate) FILTER (WHERE NOT isnan(attempt_rate)), stddev_pop(failed_ratio)]) AS std
  FROM features
)
SELECT feature, CAST(position AS INTEGER) AS position, coalesce(mean, CAST('NaN' AS DOUBLE)) AS mean,
       coalesce(std, CAST('NaN' AS DOUBLE)) AS std
FROM stats"""
