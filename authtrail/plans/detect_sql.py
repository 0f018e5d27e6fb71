"""Reference SQL (DuckDB dialect) for scoring and judging addresses with stored weights.

The network runs as joins of the per-address z-scores with the weight rows of
``detector_params``, one join and aggregation per layer; compared with the
Spark jobs in the tests.
"""

from __future__ import annotations

from authtrail.operators.features_sql import ANY_RULE, INTERNAL_EXPR, features_cte

FROZEN_VERSION = "ae-2026w05"
SAVED_VERSION = "ae-2026w09"
_FEATURES = ["failed_count", "success_count", "invalid_user_count", "unique_users_tried", "attempt_rate", "failed_ratio"]
_LONG = " UNION ALL ".join(
    f"SELECT source_ip, {k} AS k, CAST({f} AS DOUBLE) AS x FROM features" for k, f in enumerate(_FEATURES)
)


# Rules and internal status of every address.
_JUDGED = f"""judged AS (
  SELECT source_ip, failed_count, success_count, invalid_user_count, {ANY_RULE} AS rule, {INTERNAL_EXPR} AS is_internal
  FROM features
)"""


def _layers(version: str) -> str:
    def layer(n: int, src: str, relu: bool) -> str:
        act = "greatest(a + b.value, 0.0)" if relu else "a + b.value"
        return f"""h{n}_sum AS (
  SELECT {src}.source_ip, w.out_index AS k, sum(w.value * {src}.z) AS a
  FROM {src} JOIN params w ON w.kind = 'weight' AND w.layer = {n} AND w.in_index = {src}.k
  GROUP BY ALL
),
h{n} AS (
  SELECT h.source_ip, h.k, {act} AS z
  FROM h{n}_sum h JOIN params b ON b.kind = 'bias' AND b.layer = {n} AND b.out_index = h.k
)"""

    return f"""params AS (SELECT * FROM detector_params WHERE model_version = '{version}'),
{layer(0, 'z', True)},
{layer(1, 'h0', False)},
{layer(2, 'h1', True)},
{layer(3, 'h2', False)},
errors AS (
  SELECT o.source_ip, avg((o.z - z.z) * (o.z - z.z)) AS error
  FROM h3 o JOIN z ON z.source_ip = o.source_ip AND z.k = o.k GROUP BY o.source_ip
)"""


def _scored(version: str) -> str:
    """CTEs up to ``scored``: per address error, raw_score, anomaly_score, rule and internal status."""
    return f"""{features_cte('source_ip')},
long AS ({_LONG}),
stats AS (
  SELECT k, avg(x) FILTER (WHERE NOT isnan(x)) AS mu, stddev_pop(x) FILTER (WHERE NOT isnan(x)) AS sd,
         min(x) FILTER (WHERE NOT isnan(x)) AS mn, max(x) FILTER (WHERE NOT isnan(x)) AS mx
  FROM long GROUP BY k
),
z AS (
  SELECT l.source_ip, l.k,
         CASE WHEN isnan(l.x) OR s.mu IS NULL THEN CAST('NaN' AS DOUBLE)
              WHEN s.mn = s.mx THEN 0.0 ELSE (l.x - s.mu) / s.sd END AS z
  FROM long l JOIN stats s USING (k)
),
{_layers(version)},
error_range AS (
  SELECT min(error) FILTER (WHERE NOT isnan(error)) AS lo, max(error) FILTER (WHERE NOT isnan(error)) AS hi,
         bool_or(isnan(error)) AS any_nan
  FROM errors
),
raw AS (
  SELECT e.source_ip, e.error,
         CASE WHEN r.any_nan OR r.lo IS NULL OR NOT r.hi > r.lo THEN 0.0 ELSE (e.error - r.lo) / (r.hi - r.lo) END
           AS raw_score
  FROM errors e CROSS JOIN error_range r
),
{_JUDGED},
scored AS (
  SELECT raw.source_ip, raw.error, raw.raw_score, round_even(raw.raw_score * 10000, 0) / 10000 AS anomaly_score,
         j.rule, j.is_internal, j.failed_count, j.success_count, j.invalid_user_count
  FROM raw JOIN judged j USING (source_ip)
)"""


def _verdicts(version: str, p: float) -> str:
    return f"""{_scored(version)},
cutoff AS (SELECT quantile_cont(raw_score, {p / 100.0}) AS cutoff FROM scored),
verdicts AS (
  SELECT s.*, c.cutoff,
         CASE WHEN s.is_internal THEN s.rule
              ELSE s.anomaly_score > c.cutoff OR (s.rule AND s.anomaly_score > 0.2) END AS is_anomaly
  FROM scored s CROSS JOIN cutoff c
)"""


RECONSTRUCTION_ERRORS_SQL = f"WITH {_scored(FROZEN_VERSION)} SELECT source_ip, error FROM scored"

ANOMALY_SCORES_SQL = f"WITH {_scored(FROZEN_VERSION)} SELECT source_ip, raw_score, anomaly_score FROM scored"

SCORE_CUTOFFS_SQL = f"""WITH {_scored(FROZEN_VERSION)}
SELECT 60 AS p, quantile_cont(raw_score, 0.6) AS cutoff FROM scored
UNION ALL SELECT 90 AS p, quantile_cont(raw_score, 0.9) AS cutoff FROM scored"""

Z_SCORES_SQL = f"""WITH {_scored(FROZEN_VERSION)}
SELECT source_ip, {', '.join(f"max(z) FILTER (WHERE k = {k}) AS z_{f}" for k, f in enumerate(_FEATURES))}
FROM z GROUP BY source_ip"""


def _verdict_rows(p: int) -> str:
    return f"""SELECT source_ip, CAST({p} AS INTEGER) AS p, is_internal, rule, anomaly_score, cutoff, is_anomaly
FROM (WITH {_verdicts(FROZEN_VERSION, p)} SELECT * FROM verdicts)"""


ADDRESS_VERDICTS_SQL = f"{_verdict_rows(60)} UNION ALL {_verdict_rows(90)}"

VERDICT_BRANCHES_SQL = f"""SELECT p, branch, CAST(count(*) AS BIGINT) AS ips, any_value(is_anomaly) AS flagged FROM (
  SELECT p, is_anomaly,
         CASE WHEN is_internal AND rule THEN 'internal_rule'
              WHEN is_internal AND anomaly_score > cutoff THEN 'internal_above_no_rule'
              WHEN is_internal THEN 'internal_no_rule'
              WHEN anomaly_score > cutoff AND rule THEN 'external_above_rule'
              WHEN anomaly_score > cutoff THEN 'external_above_no_rule'
              WHEN rule AND anomaly_score > 0.2 THEN 'external_rule_floor'
              WHEN rule THEN 'external_rule_low'
              ELSE 'external_quiet' END AS branch
  FROM ({ADDRESS_VERDICTS_SQL})
) GROUP BY p, branch"""

_EVENT_COLUMNS = "e.line_id, e.timestamp, e.host, e.process, e.pid, e.message, e.source_ip, e.event_type"

ANNOTATED_EVENTS_SQL = f"""WITH {_verdicts(FROZEN_VERSION, 60)}
SELECT {_EVENT_COLUMNS}, v.anomaly_score, v.is_anomaly FROM events e LEFT JOIN verdicts v USING (source_ip)"""

FLAGGED_EVENTS_SQL = f"SELECT * FROM ({ANNOTATED_EVENTS_SQL}) WHERE is_anomaly"

FLAGGED_ADDRESSES_SQL = f"""SELECT source_ip, line_id, timestamp, anomaly_score,
       CAST(row_number() OVER (ORDER BY timestamp IS NULL, timestamp, host, process, pid, message, line_id, source_ip)
            AS INTEGER) AS position
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_ip
                               ORDER BY timestamp IS NULL, timestamp, host, process, pid, message, line_id) AS k
  FROM ({FLAGGED_EVENTS_SQL})
) WHERE k = 1"""

FLAGGED_COUNT_SQL = f"SELECT CAST(count(DISTINCT source_ip) AS BIGINT) AS flagged_ips FROM ({FLAGGED_EVENTS_SQL})"

INCIDENT_SUMMARY_SQL = f"""SELECT source_ip,
       CAST(count(*) FILTER (WHERE event_type = 'failed_login') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE event_type = 'invalid_user') AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE event_type = 'successful_login') AS BIGINT) AS successful,
       max(anomaly_score) AS score
FROM ({FLAGGED_EVENTS_SQL}) GROUP BY source_ip"""

INCIDENT_DIGEST_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY score DESC, source_ip) AS INTEGER) AS rank,
       source_ip, failed, invalid, successful, score
FROM ({INCIDENT_SUMMARY_SQL}) ORDER BY score DESC, source_ip LIMIT 50"""

_COUNTS = f"""(WITH {features_cte('source_ip')} SELECT source_ip, failed_count, invalid_user_count FROM features)"""

ANOMALY_TABLE_SQL = f"""SELECT f.position, f.source_ip, printf('%.1f', f.anomaly_score * 100) || '%' AS score,
       c.failed_count AS failed, c.invalid_user_count AS invalid
FROM ({FLAGGED_ADDRESSES_SQL}) f JOIN {_COUNTS} c USING (source_ip)"""

_NEWEST = """(SELECT source_ip,
        CASE WHEN http_status = 200
              AND try(json_type(json_extract(body, '$.data.abuseConfidenceScore'))) IN ('UBIGINT', 'BIGINT')
             THEN json_extract_string(body, '$.data.abuseConfidenceScore') END AS abuse
  FROM (SELECT *, row_number() OVER (PARTITION BY source_ip ORDER BY fetched_at DESC, fetch_id DESC) AS k
        FROM ip_reputation) WHERE k = 1)"""

ENRICHED_ANOMALIES_SQL = f"""SELECT a.position, a.source_ip, a.score, a.failed, a.invalid,
       coalesce(CAST(CAST(r.abuse AS INTEGER) AS VARCHAR), '-') AS abuse_score
FROM ({ANOMALY_TABLE_SQL}) a LEFT JOIN {_NEWEST} r USING (source_ip)"""

_SAVED = f"""{features_cte('source_ip')},
long AS ({_LONG}),
saved AS (
  SELECT in_index AS k, max(value) FILTER (WHERE kind = 'feature_mean') AS mu,
         max(value) FILTER (WHERE kind = 'feature_std') AS sd
  FROM detector_params WHERE model_version = '{SAVED_VERSION}' AND kind IN ('feature_mean', 'feature_std')
  GROUP BY in_index
),
z AS (
  SELECT l.source_ip, l.k,
         CASE WHEN isnan(l.x) THEN CAST('NaN' AS DOUBLE) WHEN s.sd = 0 THEN 0.0 ELSE (l.x - s.mu) / s.sd END AS z
  FROM long l JOIN saved s USING (k)
),
{_layers(SAVED_VERSION)},
consts AS (
  SELECT max(value) FILTER (WHERE kind = 'error_min') AS lo, max(value) FILTER (WHERE kind = 'error_max') AS hi,
         max(value) FILTER (WHERE kind = 'cutoff') AS cutoff
  FROM detector_params WHERE model_version = '{SAVED_VERSION}'
)"""

SAVED_MODEL_VERDICTS_SQL = f"""WITH {_SAVED},
{_JUDGED},
scored AS (
  SELECT e.source_ip,
         CASE WHEN NOT isnan(e.error) THEN round_even((e.error - c.lo) / (c.hi - c.lo) * 10000, 0) / 10000 END
           AS anomaly_score,
         c.cutoff
  FROM errors e CROSS JOIN consts c
)
SELECT s.source_ip, '{SAVED_VERSION}' AS model_version, s.anomaly_score,
       CASE WHEN j.is_internal OR s.anomaly_score IS NULL THEN j.rule
            ELSE s.anomaly_score > s.cutoff OR (j.rule AND s.anomaly_score > 0.2) END AS is_anomaly
FROM scored s JOIN judged j USING (source_ip)"""
