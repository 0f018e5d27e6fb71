"""Saving model versions and reading reputation bodies strictly, on inputs made up for the tests."""

from __future__ import annotations

import pytest

from authtrail import jobs
from authtrail.sources.params import stored_versions
from authtrail.sources.reputation import latest_reputation


def test_saved_versions_have_unique_ids_and_labels(spark, small_dir, tmp_path):
    table = str(tmp_path / "params")
    assert stored_versions(spark, table) is None
    first = jobs.save_detector_model(spark, small_dir, version="a", table_dir=table).count()
    second = jobs.save_detector_model(spark, small_dir, version="b", table_dir=table).count()
    ids = [r.param_id for r in stored_versions(spark, table).select("param_id").collect()]
    assert len(ids) == len(set(ids)) == first + second
    with pytest.raises(ValueError, match="already stored"):
        jobs.save_detector_model(spark, small_dir, version="b", table_dir=table)


@pytest.mark.parametrize(
    ("body", "score"),
    [
        ('{"data": {"abuseConfidenceScore": 50}}', 50),
        ('{"data": {"abuseConfidenceScore": 50}} <html>', None),
        ('{"data": {"abuseConfidenceScore": 50}}, {"data": {}}', None),
        ('{"data": {"abuseConfidenceScore": "50"}}', None),
        ('{"data": {"abuseConf', None),
        ("{}", None),
        ("", None),
        (None, None),
    ],
)
def test_only_whole_json_bodies_have_a_score(spark, body, score):
    schema = "fetch_id BIGINT, source_ip STRING, fetched_at TIMESTAMP, http_status INT, body STRING"
    feed = spark.createDataFrame([(1, "a", None, 200, body)], schema)
    assert latest_reputation(feed).first().abuse_score == score
