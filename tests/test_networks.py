"""Longest-prefix matches, compared with Python's ipaddress."""

from __future__ import annotations

import random
from collections import defaultdict
from ipaddress import ip_address, ip_network

from authtrail.operators.networks import attacks_by_network


def test_equals_ipaddress(spark):
    draw = random.Random(5)
    addresses = {f"{draw.choice([10, 11, 200])}.{draw.randrange(4)}.{draw.randrange(4)}.{draw.randrange(256)}" for _ in range(400)}
    rows = [(a, draw.randrange(20), draw.randrange(5), draw.random() < 0.5) for a in sorted(addresses) + ["2001", "10.0.0.01", "1.2.3.4.5", "255.255.255.255"]]
    networks = {str(ip_network(f"{draw.choice(rows[:400])[0]}/{draw.randrange(8, 33)}", strict=False)) for _ in range(60)} | {"10.0.0.0/9"}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for address, failed, invalid, rule in rows:
        try:
            holding = [n for n in networks if ip_address(address) in ip_network(n)]
        except ValueError:
            holding = []
        total = expected[max(holding, key=lambda n: ip_network(n).prefixlen, default=None)]
        for i, n in enumerate((1, failed, invalid, rule)):
            total[i] += n
    profiles = spark.createDataFrame(rows, "source_ip STRING, failed_count BIGINT, invalid_user_count BIGINT, rule BOOLEAN")
    listed = [(n,) for n in [*networks, "10.0.0.0/9"]]
    found = attacks_by_network(profiles, spark.createDataFrame(listed, "network STRING")).collect()
    assert {r.network: list(r)[1:] for r in found} == expected
    everything = spark.createDataFrame([("0.0.0.0/0",)], "network STRING")
    assert {r.network: r.source_ips for r in attacks_by_network(profiles, everything).collect()} == {"0.0.0.0/0": len(addresses) + 1, None: 3}
    assert [(r.network, r.source_ips) for r in attacks_by_network(profiles, everything.where("false")).collect()] == [(None, len(rows))]
