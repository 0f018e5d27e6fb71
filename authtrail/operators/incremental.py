"""A per-address feature table kept up to date from stored partial results.

Every commit stores what one set of lines adds: per address the three type
counts, the event count and the first and last event second, plus the distinct
(address, username) pairs, from which the exact distinct-user count follows.
The published table adds the partial results up, so a commit costs no more
than its own lines. A commit is one record, written after its data: a job that
stops earlier leaves the store as it was, and its work is redone.

``refresh`` follows a table of lines. It remembers how many and which lines of
every arrival day are in the store, and reads days again that have changed
since. ``merge`` takes the numbered batches of a stream.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from authtrail.functions.syslog import extract_username
from authtrail.operators.features import _secs, count_columns, finish_features

STATE_SCHEMA = (
    "source_ip STRING, failed_count BIGINT, success_count BIGINT, invalid_user_count BIGINT, "
    "_events BIGINT, _lo DOUBLE, _hi DOUBLE"
)
PAIR_SCHEMA = "source_ip STRING, username STRING"
# ``parts`` are the arrival days or stream batches in a version; batches have no line count.
COMMIT_SCHEMA = (
    "version STRING, parts ARRAY<STRUCT<part: BIGINT, lines: BIGINT, digest: BIGINT>>, replaces ARRAY<STRING>"
)
DAY_SECONDS = 86_400
# Stands for the arrival day of lines without an arrival time.
NO_DAY = -1
# Stream batches whose partial results are stored singly before they are added up.
COMPACT_FROM = 50


def batch_state(ev: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mergeable per-address partials and distinct (address, user) pairs of one batch."""
    counts = ev.groupBy("source_ip").agg(
        *count_columns(),
        F.count(F.lit(1)).alias("_events"),
        F.min(_secs()).alias("_lo"),
        F.max(_secs()).alias("_hi"),
    )
    pairs = (
        ev.select("source_ip", extract_username("message").alias("username"))
        .where(F.col("username").isNotNull())
        .distinct()
    )
    return counts, pairs


def merge_states(partials: DataFrame) -> DataFrame:
    """Add partial states up, address by address."""
    return partials.groupBy("source_ip").agg(
        F.sum("failed_count").alias("failed_count"),
        F.sum("success_count").alias("success_count"),
        F.sum("invalid_user_count").alias("invalid_user_count"),
        F.sum("_events").alias("_events"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )


def publish(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """The six-feature table of a state: distinct users counted from the pair set."""
    users = pairs.groupBy("source_ip").agg(F.count(F.lit(1)).alias("unique_users_tried"))
    joined = state.join(users, "source_ip", "left").withColumn(
        "unique_users_tried", F.coalesce(F.col("unique_users_tried"), F.lit(0))
    )
    return finish_features(joined, ["source_ip"])


def arrival_day() -> Column:
    """Days from 1970 to a line's arrival; NO_DAY without an arrival time."""
    return F.coalesce(F.floor(F.unix_seconds("received_at") / DAY_SECONDS).cast("bigint"), F.lit(NO_DAY))


def arrival_days(lines: DataFrame) -> DataFrame:
    """Per arrival day (``part``) the number of lines and a digest of their ids, in any order."""
    line_hash = F.xxhash64("line_id")
    # Short hashes are summed, so that the sum can't overflow.
    digest = F.bit_xor(line_hash).bitwiseXOR(F.sum(F.shiftrightunsigned(line_hash, 40)))
    return lines.groupBy(arrival_day().alias("part")).agg(F.count(F.lit(1)).alias("lines"), digest.alias("digest"))


def lines_of_days(lines: DataFrame, days: list[int]) -> DataFrame:
    """The lines that arrived on ``days``; other parts of the table are skipped by arrival time."""
    chosen = lines.where(arrival_day().isin(days))
    if not days or NO_DAY in days:
        return chosen
    first, last = (F.timestamp_seconds(F.lit(d * DAY_SECONDS)) for d in (min(days), max(days) + 1))
    return chosen.where((F.col("received_at") >= first) & (F.col("received_at") < last))


class FeatureStore:
    """The stored per-address state in folder ``root`` (on shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self._path("commits"))
        except Exception as exc:  # no commit yet: the folder does not exist
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def live_commits(self) -> list[Row]:
        """The commits whose versions make up the table: those that no later commit replaces."""
        commits = self._commits()
        replaced = commits.select(F.explode("replaces").alias("version"))
        return commits.join(replaced, "version", "left_anti").collect()

    def _commit(self, state: DataFrame, pairs: DataFrame, parts: list[tuple], replaces: list[str]) -> None:
        version = uuid.uuid4().hex
        state.write.parquet(self._path("versions", version, "state"))
        pairs.write.parquet(self._path("versions", version, "pairs"))
        record = self.spark.createDataFrame([(version, parts, replaces)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._path("commits"))

    def current(self, commits: list[Row] | None = None) -> tuple[DataFrame, DataFrame]:
        """The state and pair set of ``commits`` (by default all live ones; empty before the first)."""
        versions = [c.version for c in (self.live_commits() if commits is None else commits)]
        if not versions:
            return self.spark.createDataFrame([], STATE_SCHEMA), self.spark.createDataFrame([], PAIR_SCHEMA)
        states, pairs = ([self._path("versions", v, kind) for v in versions] for kind in ("state", "pairs"))
        return (
            merge_states(self.spark.read.schema(STATE_SCHEMA).parquet(*states)),
            self.spark.read.schema(PAIR_SCHEMA).parquet(*pairs).distinct(),
        )

    def refresh(self, lines: DataFrame, to_events: Callable[[DataFrame], DataFrame], batch_days: int = 7) -> int:
        """Bring the store in line with the table ``lines``; returns how many commits that took.

        New arrival days are taken ``batch_days`` at a time. If lines were added
        to or removed from a day in the store, the days committed with it are
        read again and replace what they had added.
        """
        found = {r.part: (r.lines, r.digest) for r in arrival_days(lines).collect()}
        live = self.live_commits()
        batches = [
            ([p.part for p in c.parts if p.part in found], [c.version])
            for c in live
            if any(found.get(p.part) != (p.lines, p.digest) for p in c.parts)
        ]
        new = sorted(found.keys() - {p.part for c in live for p in c.parts})
        while new:
            days = [d for d in new if d < new[0] + batch_days]
            batches.append((days, []))
            new = new[len(days) :]
        for days, replaces in batches:
            state, pairs = batch_state(to_events(lines_of_days(lines, days)))
            self._commit(state, pairs, [(d, *found[d]) for d in days], replaces)
        return len(batches)

    def merge(self, batch_id: int, ev: DataFrame) -> bool:
        """Add one stream batch of events (with an address); False when it was added before."""
        if not self._commits().where(F.exists("parts", lambda p: p["part"] == batch_id)).isEmpty():
            return False
        self._commit(*batch_state(ev), [(int(batch_id), None, None)], [])
        if len(self.live_commits()) >= COMPACT_FROM:
            self.compact()
        return True

    def compact(self) -> None:
        """Store the sum of all partial results as one version; the table stays the same."""
        live = self.live_commits()
        days = [tuple(p) for c in live for p in c.parts if p.lines is not None]
        self._commit(*self.current(live), days, [c.version for c in live])

    def table(self) -> DataFrame:
        """The published per-address feature table of the committed state."""
        state, pairs = self.current()
        return publish(state, pairs)
