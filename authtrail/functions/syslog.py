"""Column expressions that read OpenSSH syslog text.

Every function here returns a ``Column`` built from Spark's own string and
date functions, so ingest runs inside whole-stage code generation with no
Python in the hot path. Patterns are Java regular expressions; ``(?U)`` makes
``\\w``, ``\\d`` and ``\\s`` Unicode-aware, and ``(?d)`` makes ``\\n`` the only
line terminator, so ``.`` matches carriage returns and U+2028 too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, the set that (?U)\s matches: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# U+2000..U+200A (en quad .. hair space), line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A syslog line: "Mon  D HH:MM:SS host process[pid]: message", anchored at the start.
LINE_PATTERN = r"(?Ud)^(\w+\s+\d+\s[\d:]+)\s(\S+)\s(\S+)\[(\d+)\]:\s(.+)"
# LINE_PATTERN plus the rest of the text, so a rewrite of the match covers the whole line.
PACK_PATTERN = LINE_PATTERN + "(?s:.*)"
# Marks a line rewritten by syslog_record; it is not a word character, so no fitting line starts with it.
PACK_MARK = "\u0001"
# Groups of LINE_PATTERN, in order.
LINE_FIELDS = ("timestamp", "host", "process", "pid", "message")
# Source address: the digits and dots after the first "from" and one whitespace.
SOURCE_IP_PATTERN = r"(?U)from\s([\d.]+)"
# Account name tried: between "for" (optionally "for invalid user") and "from".
USERNAME_PATTERN = r"(?U)for (?:invalid user )?(\S+) from"
# Shape of a syslog time once whitespace runs are collapsed: month, day, h:m:s.
TIME_SHAPE_PATTERN = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"

# Event types by substring, highest priority first; anything else is "other".
EVENT_RULES = (
    ("disconnected", ("Disconnected from",)),
    ("invalid_user", ("Invalid user",)),
    ("successful_login", ("Accepted password for", "Accepted publickey for")),
    ("failed_login", ("Failed password for",)),
)
OTHER_EVENT = "other"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(value: str | Column) -> Column:
    """The line without leading and trailing Unicode whitespace.

    A character-set trim, linear in the line length, rather than a regular
    expression that would retry a trailing match at every position.
    """
    return F.btrim(_col(value), F.lit(WHITESPACE))


def pack_syslog(line: str | Column) -> Column:
    """A stripped line rewritten as ``MARK pid host process timestamp|message`` by one
    regular-expression pass; a line that does not fit comes back unchanged.

    pid, host and process hold no whitespace, so single spaces separate them;
    the timestamp (word, space and digit characters and colons) holds no
    ``|``, so the first ``|`` ends it and the message keeps any later ones.
    Compute it once per line as its own column and read the fields from it
    with ``unpack_syslog``.
    """
    return F.regexp_replace(_col(line), PACK_PATTERN, PACK_MARK + "$4 $2 $3 $1|$5")


def unpack_syslog(packed: str | Column, line: str | Column) -> Column:
    """The five fields of a ``pack_syslog`` result as a struct; null when the line did not fit.

    A line that does not fit was left unchanged, so it starts with the marker
    only if it already did; no fitting line can, the marker not being a word
    character.
    """
    packed, line = _col(packed), _col(line)
    fits = packed.startswith(PACK_MARK) & ~line.startswith(PACK_MARK)
    head = F.split(packed.substr(F.lit(len(PACK_MARK) + 1), F.length(packed)), " ", 4)
    tail = F.split(F.get(head, 3), r"\|", 2)
    return F.when(
        fits,
        F.struct(
            F.get(tail, 0).alias("timestamp"),
            F.get(head, 1).alias("host"),
            F.get(head, 2).alias("process"),
            F.get(head, 0).alias("pid"),
            F.get(tail, 1).alias("message"),
        ),
    )


def syslog_record(line: str | Column) -> Column:
    """The five syslog fields of a stripped line as a struct; null when it does not fit."""
    return unpack_syslog(pack_syslog(line), line)


def matches_syslog(line: str | Column) -> Column:
    """True when a stripped line has the five syslog fields."""
    return syslog_record(line).isNotNull()


def syslog_field(line: str | Column, name: str) -> Column:
    """One field of a syslog line; null where ``matches_syslog`` does not hold."""
    return syslog_record(line)[name]


def parse_timestamp(text: str | Column, year: int = 1900) -> Column:
    """Year-less syslog time as a UTC timestamp in ``year``; null when impossible.

    Whitespace runs count as one space, the month name ignores case, and day,
    hour, minute and second take one or two digits. Dates that do not exist in
    ``year`` (Feb 29 outside leap years, hour 25, second 60) give null.
    """
    collapsed = F.regexp_replace(_col(text), r"(?U)\s+", " ")
    parsed = F.try_to_timestamp(
        F.concat(F.lit(f"{int(year):04d} "), collapsed), F.lit("yyyy MMM d H:m:s")
    )
    return F.when(collapsed.rlike(TIME_SHAPE_PATTERN), parsed)


def extract_source_ip(message: str | Column) -> Column:
    """Text of the source address after the first ``from``; null without one."""
    return F.nullif(F.regexp_extract(_col(message), SOURCE_IP_PATTERN, 1), F.lit(""))


def extract_username(message: str | Column) -> Column:
    """Account name tried in the message; null when none is named."""
    return F.nullif(F.regexp_extract(_col(message), USERNAME_PATTERN, 1), F.lit(""))


def classify_event(message: str | Column) -> Column:
    """One of five event types by case-sensitive substring, first rule wins."""
    m = _col(message)
    expr = None
    for event_type, needles in EVENT_RULES:
        cond = None
        for needle in needles:
            hit = m.contains(needle)
            cond = hit if cond is None else (cond | hit)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(event_type)) if expr is None else expr.when(cond, F.lit(event_type))
    return expr.otherwise(F.lit(OTHER_EVENT))
