"""Templates of messages: the words that recur, with the parts that vary left open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions.syslog import OTHER_EVENT
from authtrail.plans.ingest_sql import EVENTS_CTE, WHITE_SPACE_RE
from authtrail.session import cut_lineage

# Stands for a word that varies.
OPEN = "<*>"
# A place in a message where more different words occur is open.
MAX_WORDS = 10

# Reference SQL (DuckDB dialect) for unclassified_message_templates with the standard limit.
TEMPLATES_SQL = f"""WITH {EVENTS_CTE},
told AS (
  SELECT line_id, process, host, list_filter(string_split_regex(message, '{WHITE_SPACE_RE}+'), lambda w: w <> '') AS words
  FROM events WHERE event_type = 'other'
),
masked AS (
  SELECT *, len(words) AS n,
         list_transform(words, lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '{OPEN}' ELSE w END) AS shown
  FROM told
),
grouped AS (SELECT *, coalesce(shown[1], '') AS first_word FROM masked),
places AS (SELECT process, n, first_word, unnest(range(1, n + 1)) AS place, unnest(words) AS word FROM grouped),
varied AS (SELECT process, n, first_word, place FROM places GROUP BY ALL HAVING count(DISTINCT word) > {MAX_WORDS}),
opened AS (SELECT process, n, first_word, list(place) AS places FROM varied GROUP BY ALL),
told_as AS (
  SELECT process, host, line_id, array_to_string(list_transform(range(1, n + 1),
         lambda i: CASE WHEN list_contains(places, i) THEN '{OPEN}' ELSE shown[i] END), ' ') AS template
  FROM grouped LEFT JOIN opened USING (process, n, first_word)
)
SELECT process, template, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT host) AS BIGINT) AS hosts,
       min(line_id) AS example_line_id
FROM told_as GROUP BY process, template"""


def _shown(words: Column) -> Column:
    return F.transform(words, lambda w: F.when(w.rlike("[0-9]"), OPEN).otherwise(w))


def unclassified_message_templates(ev: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """The templates of all messages of no known event type, per process.

    Words with a digit are open. Messages of one process with the same number
    of words and the same first word are compared place by place: where more
    than ``max_words`` different words occur, the place is open in all of them.
    Returns process, template, events, hosts and example_line_id.

    Different words are counted by sketches, which are exact up to several times
    ``max_words`` and far above it for more. So a place with billions of
    different words costs each task one small buffer.
    """
    words = F.filter(F.split("message", r"(?U)\s+"), lambda w: w != "")
    told = ev.where(F.col("event_type") == OTHER_EVENT).select("line_id", "process", "host", words.alias("words"))
    told = cut_lineage(told, "unclassified-messages").withColumn("shown", _shown(F.col("words")))
    group = ("process", "n", "first_word")
    told = told.withColumns({"n": F.size("words"), "first_word": F.coalesce(F.get("shown", F.lit(0)), F.lit(""))})
    different = F.theta_sketch_estimate(F.theta_sketch_agg("word", max(8, (8 * max_words).bit_length())))
    opened = (
        told.select(*group, F.posexplode("words").alias("place", "word"))
        .groupBy(*group, "place")
        .agg(different.alias("different"))
        .where(F.col("different") > max_words)
        .groupBy(*group)
        .agg(F.collect_set("place").alias("places"))
    )
    # Equal messages are one row from here on.
    counted = told.groupBy(*group, "shown", "host").agg(F.count(F.lit(1)).alias("events"), F.min("line_id").alias("line_id"))
    template = F.transform("shown", lambda w, i: F.when(F.array_contains("places", i), OPEN).otherwise(w))
    return (
        counted.join(opened, list(group), "left")
        .groupBy("process", F.array_join(template, " ").alias("template"))
        .agg(F.sum("events").alias("events"), F.count_distinct("host").alias("hosts"), F.min("line_id").alias("example_line_id"))
    )
