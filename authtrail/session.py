"""Where jobs keep checkpoints and working tables.

On a cluster the shared folder is whatever ``spark.checkpoint.dir`` names; the
library only reads it. Without that setting a cluster uses a folder in the
warehouse, and a local session (a laptop, a test) a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"
# Whether Spark deletes the shuffle files of a query as soon as the query has ended.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# How much text goes to a Python worker at once.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Applications whose Python workers have been sent this package.
_SHIPPED: set[str] = set()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new private one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not configured:
        # Executors of a cluster share the warehouse, never the driver's temporary folder.
        local = sc.master.startswith("local") and not sc.master.startswith("local-cluster")
        shared = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_authtrail_work")
        configured = tempfile.mkdtemp(prefix="authtrail-ckpt-") if local else shared
        spark.conf.set(_CONF_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on.

    Syslog times carry no zone and are read as UTC, so the session time zone
    is UTC; the checkpoint folder is resolved once. Python workers get small
    batches, so that long texts don't fill their memory, unless the session
    sets another size.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")
    checkpoint_dir(spark)
    ship_package(spark)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for what runs or is started inside; the earlier ones come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application.

    Scoring and training run NumPy code of this package inside tasks; the
    workers import it from a zip that Spark distributes, as with
    ``--py-files``, so no install on the executors is needed.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    zpath = os.path.join(tempfile.mkdtemp(prefix="authtrail-pkg-"), "authtrail.zip")
    with zipfile.ZipFile(zpath, "w") as z:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(zpath)
    _SHIPPED.add(sc.applicationId)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder for one output."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "work", f"{name}-{uuid.uuid4().hex[:12]}")


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored copy.

    Shuffle files behind the table go once it is written, since nothing reads
    them again.
    """
    spark = df.sparkSession
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return the stored copy.

    Later jobs read the written copy, so a lost executor costs a re-read, not
    a recomputation of everything before this point. Writing a table is one
    pass over the data, where an RDD checkpoint would compute it twice (once
    to count, once to save).
    """
    return _store(df, work_path(df.sparkSession, name))


class WorkTables:
    """Stored intermediate tables that are deleted when their ``with`` block ends.

    For tables that no result of the block reads: a result is stored with
    ``cut_lineage``, or with the tables of an outer block, before this one ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> "WorkTables":
        return self

    def store(self, df: DataFrame, name: str = "stage") -> DataFrame:
        path = work_path(self._spark, name)
        self._paths.append(path)
        return _store(df, path)

    def __exit__(self, *_) -> None:
        conf = self._spark._jsc.hadoopConfiguration()
        while self._paths:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop())
            path.getFileSystem(conf).delete(path, True)
