"""Shared targets, logins after failures, baseline models and weekly verdicts, on log lines made up for the tests."""

from __future__ import annotations

import pytest

from authtrail import jobs
from authtrail.config import DetectorConfig
from authtrail.operators import attacks
from authtrail.operators.scaling import fit_scaler
from authtrail.plans import detect as dt
from authtrail.plans import ingest as ig
from log_lines import header, make_lines


def _line(minute: int, what: str, user: str, ip: str, day: str = "May  3", host: str = "gw") -> str:
    return header(day, f"10:{minute:02d}:00", host) + f"{what} password for {user} from {ip} port 1 ssh2"


def test_accounts_attacked_by_quiet_addresses(spark):
    quiet = [_line(i, "Failed", "root", f"8.8.4.{i % 4}", host=f"h{i % 2}") for i in range(8)]
    loud = [_line(i, "Failed", "ops", "9.9.9.9") for i in range(8)] + [_line(9, "Failed", "ops", "8.8.4.1", "May  4")]
    rows = attacks.distributed_account_attacks(ig.events(make_lines(spark, quiet + loud))).collect()
    assert [(r.username, str(r.day), r.attempts, r.source_ips, r.hosts) for r in rows] == [("root", "1900-05-03", 8, 4, 2)]


def test_logins_that_end_a_run_of_failures(spark):
    plan = ["F"] * 3 + ["A"] + ["F"] * 2 + ["A", "A"] + ["F"] * 4
    values = [_line(i, "Failed" if k == "F" else "Accepted", f"u{i % 2}", "8.8.8.8") for i, k in enumerate(plan)]
    values += [_line(i, "Failed", "x", "7.7.7.7") for i in range(5)]
    ev = ig.events(make_lines(spark, values))
    # A busy address is spread over several ranges.
    found = {n: attacks.logins_after_failures(ev, n).orderBy("line_id").collect() for n in (2, 3)}
    assert [(r.line_id, r.failed_before, r.users_tried, r.failing_since.minute) for r in found[2]] == [(4, 3, 2, 0), (7, 2, 2, 4)]
    assert [r.line_id for r in found[3]] == [4]


def test_training_rows_are_spread_over_partitions(spark, small_dir):
    cfg = DetectorConfig(rows_per_partition=10)
    addresses = dt.address_table(ig.events(jobs._lines(spark, small_dir)), cfg)
    z = dt.standardized(addresses, fit_scaler(addresses), cfg)
    sizes = z.rdd.glom().map(len).collect()
    assert len(sizes) == -(-addresses.count() // 10) and max(sizes) <= 20


def test_baseline_model_judges_newer_logs(spark, small_dir, tmp_path):
    rows = jobs.detect_with_baseline_model(spark, small_dir, table_dir=str(tmp_path / "params")).collect()
    model = jobs.load_detector_model(spark, str(tmp_path / "params"), "ae-baseline")
    assert rows and 0 <= model.cutoff <= 1
    for r in rows:
        by_score = r.anomaly_score is not None and (r.anomaly_score > r.cutoff or (r.rule and r.anomaly_score > 0.2))
        assert r.cutoff == model.cutoff
        assert r.is_anomaly == (r.rule if r.is_internal or r.anomaly_score is None else by_score)
    # A saved version serves every job that takes a version label.
    assert jobs.detect_with_saved_model(spark, small_dir, version=model).count() > 0


def test_weeks_are_judged_once(spark, small_dir, tmp_path):
    store = str(tmp_path / "weeks")
    first = sorted(map(str, jobs.weekly_verdict_history(spark, small_dir, store_dir=store).collect()))
    again = jobs.weekly_verdict_history(spark, small_dir, store_dir=store).collect()
    assert sorted(map(str, again)) == first
    keys = [(r.week, r.source_ip) for r in again]
    assert keys and len(keys) == len(set(keys))
    flagged = [r for r in again if r.source_ip == max(again, key=lambda x: x.weeks_flagged).source_ip]
    assert max(r.weeks_flagged for r in flagged) == sum(r.is_anomaly for r in flagged)


def test_whole_job_on_a_text_log(spark, tmp_path):
    log = tmp_path / "auth.log"
    attack = [_line(i, "Failed", f"u{i}", "10.0.0.9") for i in range(9)]
    log.write_text("\n".join(attack + [_line(20 + i, "Accepted", "ops", f"8.8.4.{i}") for i in range(4)]) + "\n")
    found = jobs.analyze_auth_log(spark, log_paths=str(log), output_dir=str(tmp_path / "out")).collect()
    assert [(r.failed, r.abuse_score) for r in found if r.source_ip == "10.0.0.9"] == [(9, "-")]
    assert spark.read.parquet(str(tmp_path / "out" / "verdicts")).count() == 5
    assert {p.name for p in (tmp_path / "out").iterdir()} >= {"events", "annotated_events", "incident_digest", "report"}
    log.write_text("nothing here\n")
    with pytest.raises(ValueError, match="could be parsed"):
        jobs.analyze_auth_log(spark, log_paths=str(log), output_dir=str(tmp_path / "none"))
