"""Address validity and the internal/external split, against Python's ipaddress."""

from __future__ import annotations

import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from authtrail.functions.ipv4 import is_internal_ipv4, is_valid_ipv4

FIXED = {
    "172.31.255.255": (True, True),
    "127.0.0.1": (True, True),
    "203.0.113.77": (True, True),
    "192.0.0.8": (True, True),
    "172.32.0.0": (True, False),
    "100.64.0.1": (True, False),
    "192.0.0.9": (True, False),
    "224.0.0.1": (True, False),
    "010.0.0.1": (False, False),
    "10.0.0.256": (False, False),
    "10.0.0.5.": (False, False),
    "2001": (False, False),
    "": (False, False),
    "1..2.3": (False, False),
}


def _judge(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ip STRING")
    rows = df.select("ip", is_valid_ipv4("ip").alias("v"), is_internal_ipv4("ip").alias("i")).collect()
    return {r.ip: (r.v, r.i) for r in rows}


def test_fixed_cases(spark):
    assert _judge(spark, list(FIXED)) == FIXED


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**32 - 1), min_size=200, max_size=200))
def test_internal_agrees_with_stdlib(spark, numbers):
    # Mostly addresses near the private and reserved ranges, plus uniform ones.
    anchors = [0x0A000000, 0x7F000000, 0xA9FE0000, 0xAC100000, 0xC0000000, 0xC0000200, 0xC0A80000,
               0xC6120000, 0xC6336400, 0xCB007100, 0xF0000000, 0x64400000]
    texts = [str(ipaddress.IPv4Address(n)) for n in numbers]
    texts += [str(ipaddress.IPv4Address((a + (n % 70000)) % 2**32)) for a, n in zip(anchors * 20, numbers)]
    got = _judge(spark, texts)
    for t in texts:
        assert got[t] == (True, ipaddress.IPv4Address(t).is_private), t


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.", min_size=1, max_size=16), min_size=100, max_size=100))
def test_validity_agrees_with_strict_parse(spark, texts):
    def strict(t):
        try:
            ipaddress.IPv4Address(t)
            return True
        except ValueError:
            return False

    got = _judge(spark, texts)
    for t in set(texts):
        assert got[t][0] == strict(t), t


def test_null_is_invalid(spark):
    row = spark.range(1).select(is_valid_ipv4(F.lit(None).cast("string")).alias("v")).first()
    assert row.v is False
