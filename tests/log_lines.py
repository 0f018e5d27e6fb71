"""Builders of small line tables for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from authtrail.streaming.jobs import LINE_SCHEMA


def make_lines(spark: SparkSession, values: list[str], source_file: str = "/logs/h1/auth.log-20260202",
               first_id: int = 1) -> DataFrame:
    """A line table holding ``values`` in order, one file, arriving a second apart."""
    start = datetime(2026, 2, 2)
    rows = [
        (first_id + i, source_file, i + 1, start + timedelta(seconds=i), v) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def header(day: str = "May  3", time: str = "10:00:00", host: str = "gw", proc: str = "sshd[7]") -> str:
    return f"{day} {time} {host} {proc}: "
