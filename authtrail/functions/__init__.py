"""Column expressions for syslog text and IPv4 addresses."""

from authtrail.functions.ipv4 import is_internal_ipv4, is_valid_ipv4, ipv4_to_long
from authtrail.functions.syslog import (
    classify_event,
    extract_source_ip,
    extract_username,
    matches_syslog,
    parse_timestamp,
    strip_line,
    syslog_field,
)

__all__ = [
    "classify_event",
    "extract_source_ip",
    "extract_username",
    "ipv4_to_long",
    "is_internal_ipv4",
    "is_valid_ipv4",
    "matches_syslog",
    "parse_timestamp",
    "strip_line",
    "syslog_field",
]
