"""Raw log lines, from a collector's table or from text files.

Both paths give the same columns: ``line_id, source_file, line_no, value``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from authtrail.functions.syslog import strip_line

LINE_COLUMNS = ("line_id", "source_file", "line_no", "value")
MAX_BROADCAST_SPLITS = 200_000


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_syslog_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collector's line table: line_id, source_file, line_no, received_at, value."""
    return spread(read_table(spark, base_dir, "syslog_lines"))


def spread(df: DataFrame) -> DataFrame:
    """Use every core on an input that arrives in fewer splits than cores.

    Parsing costs far more per line than reading, so a table stored as one
    unsplittable block would otherwise be parsed by one task. Large inputs
    already have more splits than cores and are left as they are, with no
    shuffle added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_text_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Lines of plain or gzip text files, or folders of them.

    ``source_file`` is the file's path and ``line_no`` its 1-based position in
    the file. Positions are computed without moving a file into one task: each
    input split is counted, the counts become per-split offsets, and each line
    adds its position inside the split. ``line_id`` is unique and stable for the
    same input.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(list(paths))
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    splits = raw.groupBy("source_file", "block_start").agg(
        F.count(F.lit(1)).alias("split_lines"), F.min("row_id").alias("first_row_id")
    )
    in_file = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.select(
        "source_file",
        "block_start",
        "first_row_id",
        F.coalesce(F.sum("split_lines").over(in_file), F.lit(0)).alias("lines_before"),
    )
    # One row per input split: broadcast it only while that count stays small.
    if splits.count() <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    return raw.join(splits, ["source_file", "block_start"]).select(
        F.col("row_id").alias("line_id"),
        "source_file",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "value",
    )


def read_log_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with surrounding Unicode whitespace removed, as ``line``."""
    return lines.select("line_id", "source_file", "line_no", strip_line("value").alias("line"))


def dedupe_redelivered_lines(lines: DataFrame) -> DataFrame:
    """One delivery per (source_file, line_no): the earliest, ties by smallest line_id.

    A grouped minimum over a struct, so the collector's hot files are reduced
    map-side before the shuffle instead of being ranked in one task.
    """
    first = F.min(F.struct("received_at", "line_id", "value")).alias("first")
    return lines.groupBy("source_file", "line_no").agg(first).select(
        "source_file",
        "line_no",
        F.col("first.line_id").alias("line_id"),
        F.col("first.received_at").alias("received_at"),
        F.col("first.value").alias("value"),
    )
