"""Structured Streaming jobs over log lines as they arrive.

Lines are read with Spark's file stream source (a folder that collectors
keep adding Parquet files to, or one table file), so progress is recorded in
the query's checkpoint and a restarted query resumes exactly where it
stopped. Each job returns the running ``StreamingQuery``; ``run_to_end``
drives one over everything present now (an ``availableNow`` trigger).
"""

from authtrail.streaming.jobs import (
    LINE_SCHEMA,
    line_stream,
    run_to_end,
    start_event_ingest,
    start_feature_state,
    start_saved_model_alerts,
    start_session_rule_alerts,
    start_window_rule_alerts,
)

__all__ = [
    "LINE_SCHEMA",
    "line_stream",
    "run_to_end",
    "start_event_ingest",
    "start_feature_state",
    "start_saved_model_alerts",
    "start_session_rule_alerts",
    "start_window_rule_alerts",
]
