"""IPv4 checks as column expressions.

Source addresses come out of log text unchecked, so validity and the
internal/external split are computed here from the text alone: a strict
dotted-quad test, then one 32-bit integer compared against fixed ranges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four decimal octets, ASCII digits, no leading zero except "0" itself.
_OCTET = r"(0|[1-9][0-9]{0,2})"
VALID_SHAPE_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"

# Private and reserved IPv4 networks that count as internal (Python 3.13's
# ipaddress "is_private" list), as (network, prefix length).
INTERNAL_NETWORKS = (
    ("0.0.0.0", 8),
    ("10.0.0.0", 8),
    ("127.0.0.0", 8),
    ("169.254.0.0", 16),
    ("172.16.0.0", 12),
    ("192.0.0.0", 24),
    ("192.0.2.0", 24),
    ("192.168.0.0", 16),
    ("198.18.0.0", 15),
    ("198.51.100.0", 24),
    ("203.0.113.0", 24),
    ("240.0.0.0", 4),
)
# Addresses inside those networks that are still external.
INTERNAL_EXCEPTIONS = ("192.0.0.9", "192.0.0.10")


def address_to_int(text: str) -> int:
    a, b, c, d = (int(x) for x in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _octets(ip: Column) -> list[Column]:
    parts = F.split(ip, r"\.")
    return [F.get(parts, i).try_cast("int") for i in range(4)]


def is_valid_ipv4(ip: str | Column) -> Column:
    """True for a well-formed dotted-quad IPv4 text; false otherwise, never null."""
    ip = _col(ip)
    shape = ip.rlike(VALID_SHAPE_PATTERN)
    in_range = None
    for o in _octets(ip):
        cond = o <= 255
        in_range = cond if in_range is None else (in_range & cond)
    return F.coalesce(shape & in_range, F.lit(False))


def ipv4_to_long(ip: str | Column) -> Column:
    """The address as an unsigned 32-bit number in a BIGINT; null when invalid."""
    ip = _col(ip)
    a, b, c, d = (o.cast("bigint") for o in _octets(ip))
    number = a * 16777216 + b * 65536 + c * 256 + d
    return F.when(is_valid_ipv4(ip), number)


def is_internal_ipv4(ip: str | Column) -> Column:
    """True for a valid address in a private or reserved network; false otherwise."""
    number = ipv4_to_long(ip)
    inside = None
    for network, prefix in INTERNAL_NETWORKS:
        low = address_to_int(network)
        high = low + (1 << (32 - prefix)) - 1
        cond = number.between(low, high)
        inside = cond if inside is None else (inside | cond)
    excluded = number.isin([address_to_int(x) for x in INTERNAL_EXCEPTIONS])
    return F.coalesce(inside & ~excluded, F.lit(False))
