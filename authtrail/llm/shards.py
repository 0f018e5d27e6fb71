"""Cut a document table into contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtrail.session import cut_lineage

# Bytes counted for every document on top of its text (length field and id).
ROW_OVERHEAD = 16


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (none if null) plus the fixed overhead of a row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def balanced_shards(documents: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard and the place in it of every document, in order of the id.

    Documents are put in order by range partitioning. Each partition's byte
    total gives the offset at which it starts, so a running sum inside the
    partition becomes the global one; the global sum is cut at ``n_shards``
    equal targets. A shard's bytes differ from the target by less than the
    largest document. Returns the id, size, text_crc32, shard and slot (0, 1, ...
    inside the shard); texts are not shuffled.

    - A null text counts as no bytes and has the checksum of an empty one.
    - Documents with a null id come first; rows with equal ids are ordered by
      checksum and size and each keep a slot of their own.
    - With fewer documents than shards some shards stay empty; an empty table gives no rows.
    """
    order = [id_col, "text_crc32", "size"]
    sizes = documents.select(
        F.col(id_col),
        document_bytes(F.col(text_col)).alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    ranged = sizes.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    # Stored once, so that a partition keeps its number if tasks are run again.
    parts = cut_lineage(ranged, "shard-sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the only rows that are ordered globally.
    totals = parts.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count(F.lit(1)).alias("part_rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy(*order)
    up_to = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    placed = (
        parts.join(F.broadcast(offsets), "part")
        .withColumn("start", F.col("bytes_before") + up_to - F.col("size"))
        .withColumn("shard", F.expr(f"start * {int(n_shards)} div total").cast("int"))
        .withColumn("position", F.col("rows_before") + F.row_number().over(inside) - 1)
    )
    starts = placed.groupBy("shard").agg(F.min("position").alias("first_position"))
    return placed.join(F.broadcast(starts), "shard").select(
        id_col, "size", "text_crc32", "shard", (F.col("position") - F.col("first_position")).alias("slot")
    )
