"""Reference SQL (DuckDB dialect) stating what the ingest jobs return.

Each constant is a complete query over the table ``syslog_lines`` (and, for
one of them, ``monitored_hosts``) and is compared with the Spark job in the
tests. DuckDB's regular expressions have ASCII ``\\w``, ``\\d`` and ``\\s``, so
the Unicode classes of the line pattern are spelled out: word characters are
letters, letter numbers, marks, decimal digits and connector punctuation;
white space is the Unicode White_Space set.
"""

from __future__ import annotations

from authtrail.functions.syslog import WHITESPACE

# Unicode White_Space as a character class body (see authtrail.functions.syslog.WHITESPACE).
_WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_S = f"[{_WS}]"
WHITE_SPACE_RE = _S
_NS = f"[^{_WS}]"
_W = r"[\p{L}\p{Nl}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}\x{200C}\x{200D}]"
_D = r"\p{Nd}"

# The syslog line pattern: "Mon  D HH:MM:SS host process[pid]: message", anchored at the start.
LINE_RE = rf"^({_W}+{_S}+{_D}+{_S}[{_D}:]+){_S}({_NS}+){_S}({_NS}+)\[({_D}+)\]:{_S}([^\n]+)"
# Source address: digits and dots after the first "from" and one white-space character.
IP_RE = rf"from{_S}([{_D}.]+)"
# Account name: between "for " (optionally "for invalid user ") and " from".
USER_RE = rf"for (?:invalid user )?({_NS}+) from"
TIME_SHAPE_RE = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"

_TRIM_CHARS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_MONTHS = "['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec']"


def _time(text: str, year: int = 1900) -> str:
    c = f"regexp_replace({text}, '{_S}+', ' ', 'g')"
    part = f"split_part({c}, ' ', 3)"
    return (
        f"CASE WHEN regexp_matches({c}, '{TIME_SHAPE_RE}') THEN try(make_timestamp({year}, "
        f"list_position({_MONTHS}, lower(split_part({c}, ' ', 1))), "
        f"CAST(split_part({c}, ' ', 2) AS INTEGER), "
        f"CAST(split_part({part}, ':', 1) AS INTEGER), "
        f"CAST(split_part({part}, ':', 2) AS INTEGER), "
        f"CAST(split_part({part}, ':', 3) AS DOUBLE))) END"
    )


LINES_CTE = f"""lines AS (
  SELECT line_id, source_file, line_no, received_at, value, trim(value, {_TRIM_CHARS}) AS line
  FROM syslog_lines
)"""

PARSED_CTE = f"""{LINES_CTE},
parsed AS (
  SELECT line_id, source_file, line_no,
         regexp_extract(line, '{LINE_RE}', 1) AS timestamp,
         regexp_extract(line, '{LINE_RE}', 2) AS host,
         regexp_extract(line, '{LINE_RE}', 3) AS process,
         regexp_extract(line, '{LINE_RE}', 4) AS pid,
         regexp_extract(line, '{LINE_RE}', 5) AS message
  FROM lines
  WHERE regexp_matches(line, '{LINE_RE}')
)"""

EVENTS_CTE = f"""{PARSED_CTE},
events AS (
  SELECT line_id, source_file, line_no, {_time("timestamp")} AS timestamp, host, process, pid, message,
         NULLIF(regexp_extract(message, '{IP_RE}', 1), '') AS source_ip,
         CASE WHEN strpos(message, 'Disconnected from') > 0 THEN 'disconnected'
              WHEN strpos(message, 'Invalid user') > 0 THEN 'invalid_user'
              WHEN strpos(message, 'Accepted password for') > 0
                OR strpos(message, 'Accepted publickey for') > 0 THEN 'successful_login'
              WHEN strpos(message, 'Failed password for') > 0 THEN 'failed_login'
              ELSE 'other' END AS event_type,
         NULLIF(regexp_extract(message, '{USER_RE}', 1), '') AS username
  FROM parsed
)"""

EVENT_COLUMNS = "line_id, timestamp, host, process, pid, message, source_ip, event_type"

STRIPPED_LINES_SQL = f"WITH {LINES_CTE} SELECT line_id, source_file, line_no, line FROM lines"

PARSED_LINES_SQL = f"WITH {PARSED_CTE} SELECT line_id, timestamp, host, process, pid, message FROM parsed"

REJECTED_LINES_SQL = f"""WITH {PARSED_CTE}
SELECT l.line_id, l.source_file, l.line_no, l.value FROM lines l ANTI JOIN parsed p USING (line_id)"""

LINE_TIMES_SQL = f"WITH {EVENTS_CTE} SELECT line_id, timestamp FROM events"

SOURCE_ADDRESSES_SQL = f"WITH {EVENTS_CTE} SELECT line_id, source_ip FROM events"

EVENT_TYPES_SQL = f"WITH {EVENTS_CTE} SELECT line_id, event_type FROM events"

USERNAMES_SQL = f"WITH {EVENTS_CTE} SELECT line_id, username FROM events"

EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT {EVENT_COLUMNS} FROM events"

EVENTS_TABLE_SQL = f"""WITH {EVENTS_CTE}
SELECT line_id, source_file, line_no, timestamp, host, process, pid, message, source_ip, event_type FROM events"""

EVENTS_WITH_ADDRESS_SQL = f"WITH {EVENTS_CTE} SELECT {EVENT_COLUMNS} FROM events WHERE source_ip IS NOT NULL"

EVENTS_WITHOUT_ADDRESS_SQL = f"""WITH {EVENTS_CTE}
SELECT event_type, CAST(count(*) AS BIGINT) AS events FROM events WHERE source_ip IS NULL GROUP BY event_type"""

FIRST_DELIVERIES_SQL = """SELECT source_file, line_no, line_id, received_at, value FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at, line_id) AS k
  FROM syslog_lines
) WHERE k = 1"""

PARSE_QUALITY_SQL = f"""WITH {EVENTS_CTE},
per_file AS (SELECT source_file, CAST(count(*) AS BIGINT) AS lines FROM syslog_lines GROUP BY source_file),
parsed_file AS (
  SELECT source_file, count(*) AS parsed, count(*) FILTER (WHERE timestamp IS NULL) AS null_time,
         count(*) FILTER (WHERE source_ip IS NULL) AS no_ip
  FROM events GROUP BY source_file
)
SELECT f.source_file, f.lines, CAST(coalesce(p.parsed, 0) AS BIGINT) AS parsed,
       CAST(f.lines - coalesce(p.parsed, 0) AS BIGINT) AS rejected,
       CAST(coalesce(p.null_time, 0) AS BIGINT) AS null_time, CAST(coalesce(p.no_ip, 0) AS BIGINT) AS no_ip
FROM per_file f LEFT JOIN parsed_file p USING (source_file)"""

UNKNOWN_HOSTS_SQL = f"""WITH {PARSED_CTE},
seen AS (SELECT host AS hostname, count(*) AS lines FROM parsed GROUP BY host)
SELECT hostname, 'not_in_inventory' AS status, CAST(lines AS BIGINT) AS lines
FROM seen WHERE hostname NOT IN (SELECT hostname FROM monitored_hosts)
UNION ALL
SELECT hostname, 'silent' AS status, CAST(0 AS BIGINT) AS lines
FROM (SELECT DISTINCT hostname FROM monitored_hosts) WHERE hostname NOT IN (SELECT hostname FROM seen)"""

HOST_DAILY_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT host, CAST(timestamp AS DATE) AS day, event_type, CAST(count(*) AS BIGINT) AS events
FROM events GROUP BY ALL"""

# An ISO stamp instead of the classic one; a classic stamp before a kernel message that holds a firewall's mark.
ISO_STAMP_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})"
ISO_RE = rf"^({ISO_STAMP_RE}){_S}({_NS}+){_S}({_NS}+)\[({_D}+)\]:{_S}([^\n]+)"
FIREWALL_RE = rf"^({_W}+{_S}+{_D}+{_S}[{_D}:]+){_S}({_NS}+){_S}(kernel):{_S}([^\n]*\[UFW BLOCK\][^\n]*)"

MIXED_EVENTS_SQL = f"""WITH {LINES_CTE},
known AS (
  SELECT line_id, source_file, line_no, 'syslog' AS format, {_time(f"regexp_extract(line, '{LINE_RE}', 1)", 2026)} AS timestamp,
         regexp_extract(line, '{LINE_RE}', ['stamp', 'host', 'process', 'pid', 'message']) AS r
  FROM lines WHERE regexp_matches(line, '{LINE_RE}')
  UNION ALL
  SELECT line_id, source_file, line_no, 'iso', try_cast(regexp_extract(line, '{ISO_RE}', 1) AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
         regexp_extract(line, '{ISO_RE}', ['stamp', 'host', 'process', 'pid', 'message'])
  FROM lines WHERE regexp_matches(line, '{ISO_RE}')
)
SELECT line_id, source_file, line_no, format, timestamp, r.host, r.process, r.pid, r.message,
       NULLIF(regexp_extract(r.message, '{IP_RE}', 1), '') AS source_ip,
       CASE WHEN strpos(r.message, 'Disconnected from') > 0 THEN 'disconnected'
            WHEN strpos(r.message, 'Invalid user') > 0 THEN 'invalid_user'
            WHEN strpos(r.message, 'Accepted password for') > 0
              OR strpos(r.message, 'Accepted publickey for') > 0 THEN 'successful_login'
            WHEN strpos(r.message, 'Failed password for') > 0 THEN 'failed_login'
            ELSE 'other' END AS event_type
FROM known
UNION ALL
SELECT line_id, source_file, line_no, 'firewall', {_time(f"regexp_extract(line, '{FIREWALL_RE}', 1)", 2026)},
       regexp_extract(line, '{FIREWALL_RE}', 2), 'kernel', NULL, regexp_extract(line, '{FIREWALL_RE}', 4),
       NULLIF(regexp_extract(regexp_extract(line, '{FIREWALL_RE}', 4), ' SRC=({_NS}*)', 1), ''), 'firewall_block'
FROM lines WHERE regexp_matches(line, '{FIREWALL_RE}') AND NOT regexp_matches(line, '{LINE_RE}')"""

DAILY_FEATURES_SQL = f"""WITH {EVENTS_CTE}
SELECT source_ip, CAST(timestamp AS DATE) AS day,
       count(*) FILTER (WHERE event_type = 'failed_login') AS failed_count,
       count(*) FILTER (WHERE event_type = 'successful_login') AS success_count,
       count(*) FILTER (WHERE event_type = 'invalid_user') AS invalid_user_count,
       count(DISTINCT username) AS unique_users_tried,
       count(*) / greatest(epoch(max(timestamp) - min(timestamp)) / 60, 1) AS attempt_rate,
       count(*) FILTER (WHERE event_type = 'failed_login') / greatest(
         count(*) FILTER (WHERE event_type IN ('failed_login', 'successful_login', 'invalid_user')), 1) AS failed_ratio
FROM events WHERE source_ip IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL"""
