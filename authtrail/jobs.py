"""Runnable jobs: each reads a data folder and returns one result table.

Every job takes ``(spark, data_dir, **options)``. ``data_dir`` holds the
Parquet tables ``syslog_lines``, ``ip_reputation``, ``monitored_hosts`` and
``detector_params``; options default to the detector's standard settings.
Jobs that store or write something take the target folder as an option and,
when it is not given, use a fresh folder under the session's checkpoint
directory (``spark.checkpoint.dir``), which on a cluster is shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authtrail.config import DEFAULT, FEATURES, DetectorConfig
from authtrail.functions import syslog as sx
from authtrail.operators import as_of
from authtrail.operators import attacks as atk
from authtrail.operators import campaigns as camp
from authtrail.operators import features as feat
from authtrail.operators import incremental as inc
from authtrail.operators import networks as net
from authtrail.operators import newcomers as nc
from authtrail.operators import report as rep
from authtrail.operators import rules as rl
from authtrail.operators import templates as tpl
from authtrail.operators import verdict as vd
from authtrail.operators.quantiles import approx_percentiles, exact_percentiles
from authtrail.operators.score_history import ScoreHistory
from authtrail.operators.scaling import fit_scaler, scaler_table, standardize
from authtrail.plans import detect as dt
from authtrail.plans import formats as fm
from authtrail.plans import ingest as ig
from authtrail.session import cut_lineage, prepare, work_path
from authtrail.sources import lines as src
from authtrail.sources import params as prm
from authtrail.sources import reputation as repu
from authtrail import streaming as st
from authtrail.streaming import daily as std
from authtrail.streaming import jobs as stj

FROZEN_VERSION = "ae-2026w05"
SAVED_VERSION = "ae-2026w09"
VERDICT_PERCENTILES = (60, 90)


# ---------------------------------------------------------------- inputs


def _lines(spark: SparkSession, data_dir: str | None, log_paths: str | Sequence[str] | None = None) -> DataFrame:
    """The line table of the data folder, or the lines of text files where ``log_paths`` names some."""
    prepare(spark)
    return src.read_syslog_lines(spark, data_dir) if log_paths is None else src.read_text_lines(spark, log_paths)


def _events(spark: SparkSession, data_dir: str, year: int, keep: tuple[str, ...] = ()) -> DataFrame:
    return ig.events(_lines(spark, data_dir), year, keep)


def _params(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_table(spark, data_dir, "detector_params")


def _model(spark: SparkSession, data_dir: str, version: str | prm.SavedModel) -> prm.SavedModel:
    """A model as given, or the version with that label in the data folder's parameter table."""
    return version if isinstance(version, prm.SavedModel) else prm.read_model(_params(spark, data_dir), version)


def load_detector_model(spark: SparkSession, table_dir: str, version: str) -> prm.SavedModel:
    """A version saved in ``table_dir``; every job that takes a version label takes it too."""
    stored = prm.stored_versions(spark, table_dir)
    if stored is None:
        raise ValueError(f"no model version is stored in {table_dir}")
    return prm.read_model(stored, version)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_table(spark, data_dir, "ip_reputation")


def _store(spark: SparkSession, df: DataFrame, name: str, output: str | None) -> DataFrame:
    """Write ``df`` as Parquet (replacing any earlier run) and return the stored rows."""
    path = output or work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- ingest


def read_log_lines(
    spark: SparkSession, data_dir: str | None = None, log_paths: str | Sequence[str] | None = None
) -> DataFrame:
    """Every collected line, whitespace-stripped, blank and repeated ones included.

    ``log_paths`` reads plain or gzip text files, or folders of them, instead of the line table.
    """
    return src.read_log_lines(_lines(spark, data_dir, log_paths))


def parse_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.parse_syslog(_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.rejected_lines(_lines(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    rec = ig.parse_syslog(_lines(spark, data_dir))
    return rec.select("line_id", sx.parse_timestamp("timestamp", year).alias("timestamp"))


def extract_source_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = ig.parse_syslog(_lines(spark, data_dir))
    return rec.select("line_id", sx.extract_source_ip("message").alias("source_ip"))


def classify_event(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = ig.parse_syslog(_lines(spark, data_dir))
    return rec.select("line_id", sx.classify_event("message").alias("event_type"))


def extract_username(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = ig.parse_syslog(_lines(spark, data_dir))
    return rec.select("line_id", sx.extract_username("message").alias("username"))


def normalize_events(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return _events(spark, data_dir, year)


def ingest_events_table(
    spark: SparkSession,
    data_dir: str | None = None,
    year: int = DEFAULT.year,
    output: str | None = None,
    log_paths: str | Sequence[str] | None = None,
) -> DataFrame:
    """Raw lines (or text files) to a stored events table; fails when no line parses."""
    return ig.ingest_events_table(_lines(spark, data_dir, log_paths), output or work_path(spark, "events"), year)


def ingest_mixed_formats(
    spark: SparkSession,
    data_dir: str | None = None,
    year: int = fm.YEAR,
    output: str | None = None,
    log_paths: str | Sequence[str] | None = None,
) -> DataFrame:
    """Classic syslog lines, ISO-stamped ones and firewall blocks to one stored events table.

    Lines of no known format are stored beside the events; ``quarantined_lines`` of the stored path reads them.
    """
    return fm.ingest_mixed_formats(_lines(spark, data_dir, log_paths), output or work_path(spark, "mixed-events"), year)


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of no known format that ``ingest_mixed_formats`` stored at ``path``, unchanged."""
    return fm.quarantined_lines(spark, path)


def dedupe_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.dedupe_redelivered_lines(_lines(spark, data_dir))


def parse_quality_by_file(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return ig.parse_quality_by_file(_lines(spark, data_dir), year)


def events_with_ip(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return ig.events_with_ip(_events(spark, data_dir, year))


def events_without_ip(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return ig.events_without_ip(_events(spark, data_dir, year))


def unknown_log_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = ig.parse_syslog(_lines(spark, data_dir))
    return ig.unknown_log_hosts(rec, src.read_table(spark, data_dir, "monitored_hosts"))


def unclassified_message_templates(
    spark: SparkSession, data_dir: str, max_words: int = tpl.MAX_WORDS, year: int = DEFAULT.year
) -> DataFrame:
    """Recurring templates of the messages that have no event type yet."""
    return tpl.unclassified_message_templates(_events(spark, data_dir, year), max_words)


def host_event_counts(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return feat.host_event_counts(_events(spark, data_dir, year))


# ---------------------------------------------------------------- per-address profiles


def _with_ip(spark: SparkSession, data_dir: str, year: int, keep: tuple[str, ...] = ()) -> DataFrame:
    return ig.events_with_ip(_events(spark, data_dir, year, keep))


def classify_internal_ip(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return feat.classify_internal_ip(_with_ip(spark, data_dir, year))


def malformed_source_ips(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return feat.malformed_source_ips(_with_ip(spark, data_dir, year))


def ip_event_counts(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return feat.ip_event_counts(_with_ip(spark, data_dir, year))


def ip_unique_users(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return feat.ip_unique_users(_with_ip(spark, data_dir, year))


def ip_unique_users_approx(
    spark: SparkSession, data_dir: str, year: int = DEFAULT.year, relative_sd: float = 0.02
) -> DataFrame:
    return feat.ip_unique_users_approx(_with_ip(spark, data_dir, year), relative_sd)


def ip_attempt_rate(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return feat.ip_attempt_rate(_with_ip(spark, data_dir, year))


def ip_failed_ratio(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return feat.ip_failed_ratio(_with_ip(spark, data_dir, year))


def ip_features(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return feat.ip_features(_with_ip(spark, data_dir, year))


def ip_first_last_seen(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return feat.ip_first_last_seen(_with_ip(spark, data_dir, year))


def ip_features_by_file(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    ev = _with_ip(spark, data_dir, year, keep=("source_file",))
    return feat.ip_features(ev, keys=("source_file", "source_ip"))


def ip_features_by_host(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return feat.ip_features(_with_ip(spark, data_dir, year), keys=("host", "source_ip"))


def top_targeted_usernames(
    spark: SparkSession, data_dir: str, year: int = DEFAULT.year, k: int = 20
) -> DataFrame:
    return feat.top_targeted_usernames(_with_ip(spark, data_dir, year), k)


def incremental_ip_features(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT.year,
    store_dir: str | None = None,
    batch_days: int = 14,
) -> DataFrame:
    """Bring a stored feature state up to date with the lines, and publish its table.

    Arrival days that the store doesn't hold yet are merged ``batch_days`` at
    a time, and days whose lines have changed are read again. A rerun after a
    stop goes on after the last commit.
    """
    lines = _lines(spark, data_dir)
    store = inc.FeatureStore(spark, store_dir or work_path(spark, "feature-store"))
    store.refresh(lines, lambda batch: ig.events_with_ip(ig.events(batch, year)), batch_days)
    return store.table()


# ---------------------------------------------------------------- rules


def rule_flags(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return rl.rule_flags(ip_features(spark, data_dir, year))


def attacks_by_network(spark: SparkSession, data_dir: str, networks: DataFrame, year: int = DEFAULT.year) -> DataFrame:
    """Attacks summed up per network of a list (a table with the column ``network``, such as ``10.4.0.0/14``)."""
    profiles = feat.ip_features(_with_ip(spark, data_dir, year)).withColumn("rule", rl.any_rule())
    return net.attacks_by_network(profiles, networks)


def rule_violators(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return rl.rule_violators(ip_features(spark, data_dir, year))


def cross_file_slow_attackers(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return rl.cross_file_slow_attackers(ip_features_by_file(spark, data_dir, year))


def flagged_ip_history(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return rl.flagged_ip_history(ip_features_by_file(spark, data_dir, year))


def address_first_seen_alerts(
    spark: SparkSession, data_dir: str, year: int = DEFAULT.year, cfg: DetectorConfig = DEFAULT
) -> DataFrame:
    """Addresses whose every event lies in the newest week's log files, with their first event."""
    ev = _with_ip(spark, data_dir, year, keep=("source_file", "line_no"))
    return nc.first_seen_in_newest_week(ev, _lines(spark, data_dir), cfg)


def _first_deliveries(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Events of the lines without repeated deliveries."""
    return ig.events(src.dedupe_redelivered_lines(_lines(spark, data_dir)), year)


def distributed_account_attacks(
    spark: SparkSession, data_dir: str, year: int = DEFAULT.year, min_failed: int = DEFAULT.min_failed
) -> DataFrame:
    """Accounts attacked on one day by many addresses that each stay below the failed-login rule."""
    return atk.distributed_account_attacks(_first_deliveries(spark, data_dir, year), min_failed)


def attack_campaigns(
    spark: SparkSession, data_dir: str, max_addresses: int = camp.MAX_ADDRESSES, year: int = DEFAULT.year
) -> DataFrame:
    """Addresses that share uncommon target accounts, directly or through others, grouped into campaigns."""
    return camp.attack_campaigns(_events(spark, data_dir, year), max_addresses)


def logins_after_failures(
    spark: SparkSession, data_dir: str, year: int = DEFAULT.year, min_failed: int = DEFAULT.min_failed
) -> DataFrame:
    """Likely break-ins: successful logins that end a long run of failed ones from the same address."""
    return atk.logins_after_failures(_first_deliveries(spark, data_dir, year), min_failed)


def account_country_jumps(spark: SparkSession, data_dir: str, hours: float = 2, year: int = DEFAULT.year) -> DataFrame:
    """Likely stolen accounts: logins from two countries within a few hours."""
    return atk.account_country_jumps(_first_deliveries(spark, data_dir, year), repu.latest_countries(_feed(spark, data_dir)), hours)


# ---------------------------------------------------------------- scaling and model


def feature_scaler_stats(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    return scaler_table(spark, fit_scaler(ip_features(spark, data_dir, year)))


def standardize_features(spark: SparkSession, data_dir: str, year: int = DEFAULT.year) -> DataFrame:
    f = cut_lineage(ip_features(spark, data_dir, year), "features")
    return standardize(f, fit_scaler(f))


def _addresses(spark: SparkSession, data_dir: str, year: int, cfg: DetectorConfig) -> tuple[DataFrame, DataFrame]:
    ev = _events(spark, data_dir, year)
    return ev, dt.address_table(ev, cfg)


def _frozen_scores(
    spark: SparkSession, data_dir: str, version: str, year: int, cfg: DetectorConfig = DEFAULT
) -> tuple[DataFrame, DataFrame, dt.Scored]:
    """Events, address table and scores under the weights of a stored version.

    Only weights and biases come from the version; the scaler, error range and
    cutoff come from the current addresses.
    """
    ev, addresses = _addresses(spark, data_dir, year, cfg)
    net = _model(spark, data_dir, version).network
    return ev, addresses, dt.fit_and_score(addresses, cfg, network=net)


def train_autoencoder_job(
    spark: SparkSession, data_dir: str, year: int = DEFAULT.year, cfg: DetectorConfig = DEFAULT
) -> DataFrame:
    """Train on all standardized addresses; one row per step with the loss before it."""
    ev, addresses = _addresses(spark, data_dir, year, cfg)
    scaler = fit_scaler(addresses)
    z = dt.standardized(addresses, scaler, cfg)
    result = dt.train(z, cfg)
    rows = [(i + 1, float(loss), int(result.rows)) for i, loss in enumerate(result.losses)]
    return spark.createDataFrame(rows, "step INT, loss DOUBLE, rows BIGINT")


def reconstruction_error(
    spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION, year: int = DEFAULT.year
) -> DataFrame:
    _, _, scored = _frozen_scores(spark, data_dir, version, year)
    return scored.table.select("source_ip", "error")


def anomaly_score(
    spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION, year: int = DEFAULT.year
) -> DataFrame:
    _, _, scored = _frozen_scores(spark, data_dir, version, year)
    return scored.table.select("source_ip", "raw_score", "anomaly_score")


def percentile_cutoff(
    spark: SparkSession,
    data_dir: str,
    version: str = FROZEN_VERSION,
    ps: Sequence[float] = VERDICT_PERCENTILES,
    year: int = DEFAULT.year,
) -> DataFrame:
    _, _, scored = _frozen_scores(spark, data_dir, version, year)
    return vd.percentile_table(spark, dt.cutoffs(scored, ps))


def percentile_cutoff_approx(
    spark: SparkSession,
    data_dir: str,
    version: str = FROZEN_VERSION,
    ps: Sequence[float] = VERDICT_PERCENTILES,
    year: int = DEFAULT.year,
) -> DataFrame:
    _, _, scored = _frozen_scores(spark, data_dir, version, year)
    return vd.percentile_table(spark, approx_percentiles(scored.table, "raw_score", ps))


def anomaly_verdict(
    spark: SparkSession,
    data_dir: str,
    version: str = FROZEN_VERSION,
    ps: Sequence[float] = VERDICT_PERCENTILES,
    year: int = DEFAULT.year,
) -> DataFrame:
    _, _, scored = _frozen_scores(spark, data_dir, version, year)
    return vd.anomaly_verdicts(scored.table, dt.cutoffs(scored, ps))


def verdict_breakdown(
    spark: SparkSession,
    data_dir: str,
    version: str = FROZEN_VERSION,
    ps: Sequence[float] = VERDICT_PERCENTILES,
    year: int = DEFAULT.year,
) -> DataFrame:
    return vd.verdict_breakdown(anomaly_verdict(spark, data_dir, version, ps, year))


def cutoff_sweep(
    spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION, year: int = DEFAULT.year
) -> DataFrame:
    _, _, scored = _frozen_scores(spark, data_dir, version, year)
    return vd.cutoff_sweep(spark, scored.table, dt.cutoffs(scored, range(1, 100)))


def verdicts_against_reputation(
    spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION, bad_from: int = 50, year: int = DEFAULT.year
) -> DataFrame:
    """Hits, misses and false alarms at every percentile, with the reputation feed as the judge."""
    _, _, scored = _frozen_scores(spark, data_dir, version, year)
    latest = repu.latest_reputation(_feed(spark, data_dir))
    return vd.verdicts_against_reputation(scored.table, latest, dt.cutoffs(scored, range(1, 100)), bad_from)


# ---------------------------------------------------------------- detection and annotation


def _frozen_verdicts(
    spark: SparkSession, data_dir: str, version: str, p: float, year: int, cfg: DetectorConfig = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    ev, _, scored = _frozen_scores(spark, data_dir, version, year, cfg)
    return ev, dt.verdicts(scored, p, cfg)


def annotate_events(
    spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION, p: float = 60, year: int = DEFAULT.year
) -> DataFrame:
    ev, verdicts = _frozen_verdicts(spark, data_dir, version, p, year)
    return dt.annotate_events(ev, verdicts)


def detect_with_frozen_weights(
    spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION, p: float = 60, year: int = DEFAULT.year
) -> DataFrame:
    return annotate_events(spark, data_dir, version, p, year)


def flagged_events(
    spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION, p: float = 60, year: int = DEFAULT.year
) -> DataFrame:
    return dt.flagged_events(annotate_events(spark, data_dir, version, p, year))


def flagged_ips(
    spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION, p: float = 60, year: int = DEFAULT.year
) -> DataFrame:
    ev, verdicts = _frozen_verdicts(spark, data_dir, version, p, year)
    return dt.flagged_ips_from_addresses(ev, verdicts)


def flagged_ip_count(
    spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION, p: float = 60, year: int = DEFAULT.year
) -> DataFrame:
    _, verdicts = _frozen_verdicts(spark, data_dir, version, p, year)
    return dt.flagged_ip_count_from_addresses(verdicts)


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    p: float = 60,
    year: int = DEFAULT.year,
    cfg: DetectorConfig = DEFAULT,
    output: str | None = None,
    verdict_output: str | None = None,
) -> DataFrame:
    """Train a fresh model, judge every address and store the annotated events.

    ``output`` is the folder of the annotated events, ``verdict_output`` that of the per-address verdicts.
    """
    ev, addresses = _addresses(spark, data_dir, year, cfg)
    verdicts = dt.verdicts(dt.fit_and_score(addresses, cfg), p, cfg, output=verdict_output)
    return _store(spark, dt.annotate_events(ev, verdicts, cfg), "annotated-events", output)


def detect_with_saved_model(
    spark: SparkSession, data_dir: str, version: str = SAVED_VERSION, year: int = DEFAULT.year
) -> DataFrame:
    _, addresses = _addresses(spark, data_dir, year, DEFAULT)
    verdicts = dt.saved_model_verdicts(addresses, _model(spark, data_dir, version))
    return verdicts.select("source_ip", "model_version", "anomaly_score", "is_anomaly")


def detect_with_baseline_model(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    version: str = "ae-baseline",
    p: float = 60,
    year: int = DEFAULT.year,
    cfg: DetectorConfig = DEFAULT,
    table_dir: str | None = None,
) -> DataFrame:
    """Judge the addresses of new log files with a model trained on the older ones.

    New are files dated ``since`` or later, by default those of the newest date;
    undated files are old. The model is saved in ``table_dir`` and judges as read
    back from there. Fails if no older address can be trained on.
    """
    lines = _lines(spark, data_dir)
    if since is None:
        since = nc.newest_file_week(lines).first().week
    ev = ig.events(lines, year, keep=("source_file",))
    is_new = F.coalesce(rl.file_week(F.col("source_file")) >= F.lit(since).cast("date"), F.lit(False))
    old = dt.address_table(ev.where(~is_new), cfg).where(~F.isnan("attempt_rate"))
    if old.isEmpty():
        raise ValueError("no address in the older logs to train on")
    target = table_dir or work_path(spark, "detector-params")
    _append_version(spark, None, dt.fit_and_score(old, cfg), version, p, cfg, target, None)
    model = load_detector_model(spark, target, version)
    verdicts = dt.saved_model_verdicts(dt.address_profiles(ev.where(is_new), cfg), model, cfg)
    return verdicts.select("source_ip", "is_internal", "rule", "anomaly_score", "cutoff", "is_anomaly")


def weekly_verdict_history(
    spark: SparkSession,
    data_dir: str,
    version: str = SAVED_VERSION,
    year: int = DEFAULT.year,
    store_dir: str | None = None,
) -> DataFrame:
    """The verdict on every address in every week of log files, and in how many weeks it was flagged so far.

    Verdicts are stored in ``store_dir`` by week; a run replaces the weeks it
    judges and leaves others as they are. Files without a date form one week
    before all others.
    """
    ev = _events(spark, data_dir, year, keep=("source_file",)).withColumn("week", rl.file_week(F.col("source_file")))
    profiles = dt.address_profiles(ev, keys=("week", "source_ip"))
    judged = dt.saved_model_verdicts(profiles, _model(spark, data_dir, version), keep=("week",))
    store = store_dir or work_path(spark, "weekly-verdicts")
    judged.select("week", "source_ip", "anomaly_score", "is_anomaly").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("week").parquet(store)
    stored = spark.read.schema("source_ip STRING, anomaly_score DOUBLE, is_anomaly BOOLEAN, week DATE").parquet(store)
    so_far = Window.partitionBy("source_ip").orderBy(F.asc_nulls_first("week")).rowsBetween(Window.unboundedPreceding, 0)
    flagged = F.sum(F.col("is_anomaly").cast("bigint")).over(so_far)
    return stored.select("week", "source_ip", "anomaly_score", "is_anomaly", flagged.alias("weeks_flagged"))


def rolling_score_cutoffs(
    spark: SparkSession,
    data_dir: str,
    version: str = SAVED_VERSION,
    ps: Sequence[int] = VERDICT_PERCENTILES,
    window_days: int = 28,
    year: int = DEFAULT.year,
    store_dir: str | None = None,
) -> DataFrame:
    """Percentile cutoffs of the daily scores of the latest ``window_days`` days, for every day with events.

    Daily summaries are kept in ``store_dir``, apart for each model version; a
    run reads only lines that arrived or changed since the last one, and those
    that share an event day with them.
    """
    model = _model(spark, data_dir, version)

    def daily_scores(lines: DataFrame, days: list[date] | None) -> DataFrame:
        ev = ig.events(lines, year, keep=("received_at",)).where(F.col("timestamp").isNotNull()).withColumn("day", F.to_date("timestamp"))
        ev = ev if days is None else ev.where(F.col("day").isin(days))
        arrivals = F.collect_set(inc.arrival_day()).alias("arrivals")
        profiles = dt.address_profiles(ev, keys=("day", "source_ip"), extra=[arrivals])
        return dt.saved_model_verdicts(profiles, model, keep=("day", "arrivals"))

    history = ScoreHistory(spark, f"{store_dir or work_path(spark, 'score-history')}/{model.version}")
    history.refresh(_lines(spark, data_dir), daily_scores)
    return history.cutoffs(ps, window_days)


def save_detector_model(
    spark: SparkSession,
    data_dir: str,
    version: str = "ae-retrained",
    p: float = 60,
    year: int = DEFAULT.year,
    cfg: DetectorConfig = DEFAULT,
    table_dir: str | None = None,
    saved_at: datetime | None = None,
) -> DataFrame:
    """Train on the current addresses and append the model as a new version.

    The version is appended to the parameter table in ``table_dir``; its
    param ids continue after the largest id of the input parameter table.
    """
    _, addresses = _addresses(spark, data_dir, year, cfg)
    scored = dt.fit_and_score(addresses, cfg)
    return _append_version(spark, data_dir, scored, version, p, cfg, table_dir, saved_at)


def fine_tune_saved_model(
    spark: SparkSession,
    data_dir: str,
    base_version: str = SAVED_VERSION,
    version: str = "ae-fine-tuned",
    p: float = 60,
    steps: int | None = None,
    year: int = DEFAULT.year,
    cfg: DetectorConfig = DEFAULT,
    table_dir: str | None = None,
    saved_at: datetime | None = None,
) -> DataFrame:
    """Continue training a stored version on these logs and append the result.

    The stored scaler is kept, so the tuned network reads features on the
    same scale it was trained on; the error range and cutoff are measured
    afresh on these addresses.
    """
    _, addresses = _addresses(spark, data_dir, year, cfg)
    base = _model(spark, data_dir, base_version)
    scored = dt.fine_tune_and_score(addresses, base, cfg, steps)
    return _append_version(spark, data_dir, scored, version, p, cfg, table_dir, saved_at)


def _append_version(
    spark: SparkSession,
    data_dir: str | None,
    scored: dt.Scored,
    version: str,
    p: float,
    cfg: DetectorConfig,
    table_dir: str | None,
    saved_at: datetime | None,
) -> DataFrame:
    model = dt.to_saved_model(scored, version, p)
    target = table_dir or work_path(spark, "detector-params")
    # Ids continue from both the given parameters and those stored in the target table.
    tables = [prm.stored_versions(spark, target), _params(spark, data_dir) if data_dir else None]
    first_id = max((t.agg(F.max("param_id")).first()[0] or 0 for t in tables if t is not None), default=0) + 1
    stamp = saved_at or datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    rows = prm.model_rows(spark, model, stamp, first_id)
    return prm.append_version(rows, target, version)


# ---------------------------------------------------------------- incident outputs


def _incidents(
    spark: SparkSession, data_dir: str, version: str, p: float, year: int
) -> tuple[DataFrame, DataFrame]:
    """Per-address verdicts and the anomaly table (first-seen order) of a frozen run."""
    ev, verdicts = _frozen_verdicts(spark, data_dir, version, p, year)
    return verdicts, rep.anomaly_table(dt.flagged_ips_from_addresses(ev, verdicts), verdicts)


def anomaly_table(
    spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION, p: float = 60, year: int = DEFAULT.year
) -> DataFrame:
    return _incidents(spark, data_dir, version, p, year)[1]


def reputation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return repu.reputation_score(_feed(spark, data_dir))


def latest_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return repu.latest_reputation(_feed(spark, data_dir))


def reputation_at_event_time(spark: SparkSession, data_dir: str, year: int = fm.YEAR) -> DataFrame:
    """Every event with what the reputation feed said about its address at that moment.

    The feed carries real years, so syslog stamps need the right ``year``.
    """
    return as_of.reputation_at_event_time(_events(spark, data_dir, year), _feed(spark, data_dir))


def enrich_reputation(
    spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION, p: float = 60, year: int = DEFAULT.year
) -> DataFrame:
    _, anomalies = _incidents(spark, data_dir, version, p, year)
    return rep.enrich_reputation(anomalies, repu.latest_reputation(_feed(spark, data_dir)))


def incident_summary(
    spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION, p: float = 60, year: int = DEFAULT.year
) -> DataFrame:
    _, verdicts = _frozen_verdicts(spark, data_dir, version, p, year)
    return rep.incident_summary_from_addresses(verdicts)


def incident_digest(
    spark: SparkSession,
    data_dir: str,
    version: str = FROZEN_VERSION,
    p: float = 60,
    k: int = 50,
    year: int = DEFAULT.year,
) -> DataFrame:
    return rep.incident_digest(incident_summary(spark, data_dir, version, p, year), k)


def incident_report(
    spark: SparkSession,
    data_dir: str,
    version: str = FROZEN_VERSION,
    p: float = 60,
    log_name: str | None = None,
    generated_at: datetime | None = None,
    summary_text: str = "",
    enrich: bool = False,
    year: int = DEFAULT.year,
    output: str | None = None,
) -> DataFrame:
    """Build the Markdown report, write it as one text file and return its lines."""
    verdicts, anomalies = _incidents(spark, data_dir, version, p, year)
    if enrich:
        anomalies = rep.enrich_reputation(anomalies, repu.latest_reputation(_feed(spark, data_dir)))
    return _write_report(spark, data_dir, verdicts, anomalies, log_name, generated_at, summary_text, enrich, output)


def _write_report(spark, data_dir, verdicts, anomalies, log_name, generated_at, summary_text, enrich, output):
    flagged = dt.flagged_ip_count_from_addresses(verdicts).first()[0]
    stamp = generated_at or datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    name = log_name or src.table_path(data_dir, "syslog_lines")
    lines = rep.report_lines(spark, anomalies, flagged, name, stamp, summary_text, enrich)
    lines = cut_lineage(lines)
    rep.write_report(lines, output or work_path(spark, "incident-report"))
    return lines


def anomaly_json_export(
    spark: SparkSession,
    data_dir: str,
    version: str = FROZEN_VERSION,
    p: float = 60,
    year: int = DEFAULT.year,
    output: str | None = None,
) -> DataFrame:
    """Write the enriched anomaly table as JSON records and return its rows."""
    enriched = enrich_reputation(spark, data_dir, version, p, year)
    path = output or work_path(spark, "anomalies-json")
    rep.write_json_records(enriched, path)
    return enriched


def analyze_auth_log(
    spark: SparkSession,
    data_dir: str | None = None,
    p: float = 60,
    enrich: bool = False,
    year: int = DEFAULT.year,
    cfg: DetectorConfig = DEFAULT,
    output_dir: str | None = None,
    log_name: str | None = None,
    generated_at: datetime | None = None,
    digest_k: int = 50,
    log_paths: str | Sequence[str] | None = None,
) -> DataFrame:
    """The whole command: ingest, train, judge, then table, digest and report.

    Stores the events, the per-address verdicts and the annotated events,
    writes the incident digest and the Markdown report under ``output_dir``,
    and returns the (optionally enriched) anomaly table. ``log_paths`` names text
    files or folders to read instead of the line table; only ``enrich`` needs
    the data folder then.
    """
    if not 1 <= p <= 99:
        raise ValueError("percentile must lie between 1 and 99")
    base = output_dir or work_path(spark, "analysis")
    ev = ig.ingest_events_table(_lines(spark, data_dir, log_paths), f"{base}/events", year)
    addresses = dt.address_table(ev, cfg)
    verdicts = dt.verdicts(dt.fit_and_score(addresses, cfg), p, cfg, output=f"{base}/verdicts")
    dt.annotate_events(ev, verdicts, cfg).write.mode("overwrite").parquet(f"{base}/annotated_events")
    anomalies = rep.anomaly_table(dt.flagged_ips_from_addresses(ev, verdicts, cfg), verdicts)
    latest = repu.latest_reputation(_feed(spark, data_dir)) if enrich else None
    enriched = rep.enrich_reputation(anomalies, latest)
    enriched = _store(spark, enriched, "anomalies", f"{base}/anomalies")
    digest = rep.incident_digest(rep.incident_summary_from_addresses(verdicts), digest_k)
    digest = _store(spark, digest, "digest", f"{base}/incident_digest")
    if log_name is None and log_paths is not None:
        log_name = log_paths if isinstance(log_paths, str) else ", ".join(log_paths)
    _write_report(
        spark, data_dir, verdicts, enriched, log_name, generated_at, rep.digest_text(digest), enrich,
        f"{base}/report",
    )
    return enriched


# ---------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, name: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = work_path(spark, name)
    return sink or f"{base}/out", checkpoint or f"{base}/checkpoint"


def _line_source(spark: SparkSession, data_dir: str) -> str:
    return src.table_path(data_dir, "syslog_lines")


def stream_ingest_events(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT.year,
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the line table into an events table until the input is used up; return it."""
    sink, checkpoint = _stream_dirs(spark, "stream-events", sink, checkpoint)
    lines = st.line_stream(spark, _line_source(spark, data_dir), max_files_per_trigger)
    st.run_to_end(st.start_event_ingest(lines, sink, checkpoint, year, available_now=True))
    return spark.read.parquet(sink)


def stream_ip_features(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT.year,
    store_dir: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the lines into the per-address feature state; return the published table."""
    store_dir, checkpoint = _stream_dirs(spark, "stream-features", store_dir, checkpoint)
    lines = st.line_stream(spark, _line_source(spark, data_dir), max_files_per_trigger)
    st.run_to_end(st.start_feature_state(lines, store_dir, checkpoint, year, available_now=True))
    return inc.FeatureStore(spark, store_dir).table()


def stream_ip_features_windowed(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT.year,
    late_hours: int = 96,
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the lines into the profile of every address and event day; return the profiles, open days included."""
    sink, checkpoint = _stream_dirs(spark, "stream-daily-features", sink, checkpoint)
    lines = st.line_stream(spark, _line_source(spark, data_dir), max_files_per_trigger)
    st.run_to_end(std.start_daily_features(lines, sink, checkpoint, year, late_hours, available_now=True))
    return std.read_daily_features(spark, sink)


def stream_window_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT.year,
    window: str = "1 hour",
    delay: str = "2 hours",
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly rule alerts over the stream, plus the windows still open at its end."""
    sink, checkpoint = _stream_dirs(spark, "stream-window-alerts", sink, checkpoint)
    lines = st.line_stream(spark, _line_source(spark, data_dir), max_files_per_trigger)
    st.run_to_end(
        st.start_window_rule_alerts(lines, sink, checkpoint, year, window, delay, available_now=True)
    )
    emitted = spark.read.schema(stj.ALERT_SCHEMA).parquet(sink)
    return emitted.unionByName(stj.open_window_alerts(spark, checkpoint))


def stream_session_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT.year,
    gap: str = "30 minutes",
    delay: str = "2 hours",
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rule alerts per burst of activity over the stream, plus bursts still open at its end."""
    sink, checkpoint = _stream_dirs(spark, "stream-session-alerts", sink, checkpoint)
    lines = st.line_stream(spark, _line_source(spark, data_dir), max_files_per_trigger)
    st.run_to_end(
        st.start_session_rule_alerts(lines, sink, checkpoint, year, gap, delay, available_now=True)
    )
    emitted = spark.read.schema(stj.SESSION_ALERT_SCHEMA).parquet(sink)
    return emitted.unionByName(stj.open_session_alerts(spark, checkpoint))


def stream_saved_model_alerts(
    spark: SparkSession,
    data_dir: str,
    version: str = SAVED_VERSION,
    year: int = DEFAULT.year,
    window: str = "1 hour",
    delay: str = "2 hours",
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly per-address profiles of the stream scored by a saved model; the alerts so far."""
    sink, checkpoint = _stream_dirs(spark, "stream-model-alerts", sink, checkpoint)
    model = _model(spark, data_dir, version)
    lines = st.line_stream(spark, _line_source(spark, data_dir), max_files_per_trigger)
    st.run_to_end(st.start_saved_model_alerts(lines, model, sink, checkpoint, year, window, delay, available_now=True))
    return stj.read_model_alerts(spark, sink)


__all__ = [name for name in dir() if not name.startswith("_")]
