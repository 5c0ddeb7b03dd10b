"""Loading and cleaning jobs: raw feed to typed attempts, log validation,
upserts of the feed into the log, validation splits and stored summaries.

Jobs that store results write versioned tables (see
:mod:`quizlens.sources.store`) under the session's shared storage folder, or
under ``out_root`` when given, and return the stored version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.functions.columns import order_struct, seconds_between
from quizlens.operators import feed, stats
from quizlens.sources.monthly import MonthlyLog
from quizlens.sources.store import default_table_path, finished_versions, read_latest, store, written_once
from quizlens.sources.tables import FEED_SCHEMA, read_table
from quizlens.session import new_job_folder, table_path

TYPED_COLUMNS = ["feed_id", "received_at", "user_id", "item_id", "test_id", "answer", "ts", "tag"]
LATE_AFTER_SECONDS = 24 * 3600


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw feed read with its declared text schema (no inference)."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(base_dir, "attempt_feed"))


def parse_attempt_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed record with typed columns and a validity flag."""
    return feed.parse_feed(read_feed(spark, base_dir)).select(*TYPED_COLUMNS, "valid")


def kept_feed_attempts(raw: DataFrame) -> DataFrame:
    """Valid, de-duplicated attempts of a raw feed (smallest ``feed_id`` per attempt)."""
    parsed = feed.parse_feed(raw).filter(F.col("valid")).select(*TYPED_COLUMNS)
    return feed.dedupe_attempts(parsed)


def _out(spark: SparkSession, out_root: str | None, name: str) -> str:
    return f"{out_root}/{name}" if out_root else default_table_path(spark, name)


def ingest_attempt_feed(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Batch load: parse, quarantine invalid records, drop resent copies, write the typed table.

    Writes ``feed_attempts`` (typed, kept attempts), ``feed_quarantine``
    (invalid records with a reason) and ``feed_ingest_report`` (counts read,
    kept, quarantined and de-duplicated); returns the stored typed table.
    """
    parsed = feed.parse_feed(read_feed(spark, base_dir))
    quarantine = store(spark, parsed.filter(~F.col("valid")).select(*TYPED_COLUMNS, "reason"),
                       "feed_quarantine", _out(spark, out_root, "feed_quarantine"))
    kept = store(spark, feed.dedupe_attempts(parsed.filter(F.col("valid")).select(*TYPED_COLUMNS)),
                 "feed_attempts", _out(spark, out_root, "feed_attempts"))
    report = (parsed.agg(F.count(F.lit(1)).alias("n_read"),
                         F.sum(F.col("valid").cast("long")).alias("n_valid"))
              .crossJoin(quarantine.agg(F.count(F.lit(1)).alias("n_quarantined")))
              .crossJoin(kept.agg(F.count(F.lit(1)).alias("n_kept")))
              .select("n_read", "n_kept", "n_quarantined",
                      (F.col("n_valid") - F.col("n_kept")).alias("n_deduplicated")))
    store(spark, report, "feed_ingest_report", _out(spark, out_root, "feed_ingest_report"))
    return kept


def clean_attempt_log(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate the log, quarantine malformed rows, drop repeated attempts, write the clean log."""
    checked = feed.validate_log(read_table(spark, base_dir, "attempts"))
    columns = ["row_id", "user_id", "item_id", "test_id", "answer", "ts", "tag"]
    quarantine = store(spark, checked.filter(~F.col("valid")).select(*columns, "reason"),
                       "log_quarantine", _out(spark, out_root, "log_quarantine"))
    valid = checked.filter(F.col("valid")).select(*columns)
    clean = store(spark, feed.dedupe_attempts(valid, id_col="row_id"), "clean_log",
                  _out(spark, out_root, "clean_log"))
    report = (valid.agg(F.count(F.lit(1)).alias("n_valid"))
              .crossJoin(quarantine.agg(F.count(F.lit(1)).alias("n_quarantined")))
              .crossJoin(clean.agg(F.count(F.lit(1)).alias("n_kept")))
              .select("n_kept", "n_quarantined", (F.col("n_valid") - F.col("n_kept")).alias("n_deduplicated")))
    store(spark, report, "clean_log_report", _out(spark, out_root, "clean_log_report"))
    return clean.select(*columns)


def merge_feed_into_log(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Upsert the loaded feed into the stored log and return the log's new version.

    The first load under ``out_root`` starts from ``attempts``, each further
    one from the newest stored version, so feeds add up.  Copies of an
    attempt are dropped within one feed; one that a later feed sends again
    counts as a new correction.  Without ``out_root`` every call starts anew.
    """
    root = out_root or new_job_folder(spark, "merge_feed_into_log")
    parsed = feed.parse_feed(read_feed(spark, base_dir))
    store(spark, parsed.filter(~F.col("valid")).select(*TYPED_COLUMNS, "reason"),
          "merge_quarantine", f"{root}/merge_quarantine")
    kept = feed.dedupe_attempts(parsed.filter(F.col("valid")).select(*TYPED_COLUMNS))
    path = f"{root}/merged_log"
    log = read_latest(spark, path) if finished_versions(spark, path) else read_table(spark, base_dir, "attempts")
    return store(spark, feed.merge_into_log(log, kept), "merged_log", path).drop("revision")


def merge_feed_by_month(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge the feed into a log stored in monthly parts, one load per month of arrival, oldest first.

    Returns what each load changed in which part.  With the same ``out_root``
    a second run finds its loads done and changes nothing.
    """
    log = MonthlyLog(spark, out_root or new_job_folder(spark, "merge_feed_by_month"))
    log.start(read_table(spark, base_dir, "attempts"))
    arrived = F.trunc(F.to_date("received_at"), "month")
    kept = written_once(kept_feed_attempts(read_feed(spark, base_dir)).withColumn("load_month", arrived), "kept_feed")
    # One row per month.
    for month in sorted(r["load_month"] for r in kept.select("load_month").distinct().collect()):
        log.merge(kept.where(F.col("load_month") == F.lit(month)).drop("load_month"), month)
    return log.account()


def feed_late_rows(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Kept feed attempts that arrived more than a day after they happened, as their own table."""
    kept = kept_feed_attempts(read_feed(spark, base_dir))
    late = late_rows(kept)
    return store(spark, late, "feed_late_rows", _out(spark, out_root, "feed_late_rows"))


def late_rows(kept: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Attempts whose arrival is more than ``late_after_seconds`` after their time."""
    lateness = seconds_between(F.col("ts"), F.col("received_at"))
    return (kept.withColumn("lateness_seconds", lateness)
            .filter(F.col("lateness_seconds") > late_after_seconds)
            .select("feed_id", "user_id", "item_id", "ts", "received_at", "lateness_seconds"))


def holdout_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hide each learner's last answer as -1, keeping the truth in ``label`` (validation split)."""
    log = read_table(spark, base_dir, "attempts")
    last = (log.filter(F.col("ts").isNotNull())
            .groupBy("user_id").agg(F.max(order_struct()).alias("_last"))
            .select(F.col("_last.row_id").alias("_last_row")))
    flagged = log.join(last, log["row_id"] == last["_last_row"], "left")
    hidden = F.col("_last_row").isNotNull()
    return flagged.select(
        "row_id", "user_id", "item_id", "test_id",
        F.when(hidden, F.lit(-1)).otherwise(F.col("answer")).alias("answer"),
        F.when(hidden, F.col("answer")).alias("label"),
        "ts", "tag")


def entity_summary_tables(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write learner, item, sheet and tag summaries as tables; return them stacked."""
    log = read_table(spark, base_dir, "attempts")
    parts = []
    for entity, key in stats.ENTITY_KEYS.items():
        part = stats.entity_stats(log, key).select(
            F.lit(entity).alias("entity"), F.col(key).cast("string").alias("entity_key"), "n_attempts", "answer_rate")
        parts.append(store(spark, part, f"{entity}_summary", _out(spark, out_root, f"{entity}_summary")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select("entity", "entity_key", "n_attempts", "answer_rate")


_PARSED = r"""
WITH t AS (
  SELECT feed_id, received_at,
    nullif(regexp_replace(user_code, '^[ \t]+|[ \t]+$', '', 'g'), '') AS u,
    nullif(regexp_replace(item_code, '^[ \t]+|[ \t]+$', '', 'g'), '') AS i,
    nullif(regexp_replace(test_code, '^[ \t]+|[ \t]+$', '', 'g'), '') AS s,
    nullif(regexp_replace(answer_code, '^[ \t]+|[ \t]+$', '', 'g'), '') AS a,
    nullif(regexp_replace(event_time, '^[ \t]+|[ \t]+$', '', 'g'), '') AS e,
    nullif(regexp_replace(tag_code, '^[ \t]+|[ \t]+$', '', 'g'), '') AS g
  FROM attempt_feed),
p AS (
  SELECT feed_id, received_at,
    CASE WHEN regexp_full_match(u, '[0-9]{1,18}') THEN u::BIGINT END AS user_id,
    i AS item_id, s AS test_id,
    CASE WHEN a IN ('0', '1') THEN a::INT END AS answer,
    CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(e, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(g, '[0-9]{1,9}') THEN g::INT END AS tag,
    g IS NULL AS tag_blank
  FROM t),
v AS (
  SELECT *, user_id IS NOT NULL AND answer IS NOT NULL AND ts IS NOT NULL
        AND coalesce(regexp_full_match(item_id, 'A[0-9]{9}'), false)
        AND coalesce(regexp_full_match(test_id, 'A[0-9]{9}'), false)
        AND (tag IS NOT NULL OR tag_blank) AS valid
  FROM p)
"""

PARSE_ATTEMPT_FEED_SQL = _PARSED + """
SELECT feed_id, received_at, user_id, item_id, test_id, answer, ts::TIMESTAMP AS ts, tag, valid FROM v
"""

INGEST_ATTEMPT_FEED_SQL = _PARSED + """
SELECT min(feed_id) AS feed_id, arg_min(received_at, feed_id) AS received_at,
       user_id, item_id, test_id, answer, ts::TIMESTAMP AS ts, tag
FROM v WHERE valid GROUP BY user_id, item_id, test_id, answer, ts, tag
"""

FEED_LATE_ROWS_SQL = _PARSED + """
, k AS (SELECT min(feed_id) AS feed_id, arg_min(received_at, feed_id) AS received_at,
               user_id, item_id, ts::TIMESTAMP AS ts
        FROM v WHERE valid GROUP BY user_id, item_id, test_id, answer, ts, tag)
SELECT feed_id, user_id, item_id, ts, received_at,
       (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM k WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 86400
"""

CLEAN_ATTEMPT_LOG_SQL = r"""
WITH t AS (
  SELECT row_id, user_id, regexp_replace(item_id, '^[ \t]+|[ \t]+$', '', 'g') AS item_id,
         regexp_replace(test_id, '^[ \t]+|[ \t]+$', '', 'g') AS test_id, answer, ts, tag
  FROM attempts),
v AS (SELECT * FROM t WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND test_id IS NOT NULL
        AND answer IN (0, 1) AND ts IS NOT NULL
        AND regexp_full_match(item_id, 'A[0-9]{9}') AND regexp_full_match(test_id, 'A[0-9]{9}'))
SELECT min(row_id) AS row_id, user_id, item_id, test_id, answer, ts, tag
FROM v GROUP BY user_id, item_id, test_id, answer, ts, tag
"""

HOLDOUT_LAST_SQL = """
WITH last AS (SELECT arg_max(row_id, (ts, row_id)) AS r FROM attempts WHERE ts IS NOT NULL GROUP BY user_id)
SELECT row_id, user_id, item_id, test_id,
       CASE WHEN row_id IN (SELECT r FROM last) THEN -1 ELSE answer END AS answer,
       CASE WHEN row_id IN (SELECT r FROM last) THEN answer END AS label, ts, tag
FROM attempts
"""

ENTITY_SUMMARY_TABLES_SQL = """
WITH lab AS (SELECT * FROM attempts WHERE answer IS DISTINCT FROM -1)
SELECT 'user' AS entity, CAST(user_id AS VARCHAR) AS entity_key, count(*)::BIGINT AS n_attempts,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
  FROM lab WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL SELECT 'item', item_id, count(*)::BIGINT, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)
  FROM lab WHERE item_id IS NOT NULL GROUP BY item_id
UNION ALL SELECT 'test', test_id, count(*)::BIGINT, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)
  FROM lab WHERE test_id IS NOT NULL GROUP BY test_id
UNION ALL SELECT 'tag', CAST(tag AS VARCHAR), count(*)::BIGINT, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)
  FROM lab WHERE tag IS NOT NULL GROUP BY tag
"""

MERGE_FEED_INTO_LOG_SQL = _PARSED + """
, k AS (SELECT min(feed_id) AS feed_id, arg_min(received_at, feed_id) AS received_at,
               user_id, item_id, test_id, answer, ts::TIMESTAMP AS ts, tag
        FROM v WHERE valid GROUP BY user_id, item_id, test_id, answer, ts, tag),
l AS (SELECT user_id, item_id, test_id, ts, arg_max_null(answer, (received_at, feed_id)) AS answer,
             arg_max_null(tag, (received_at, feed_id)) AS tag, min(feed_id) AS first_feed
      FROM k GROUP BY user_id, item_id, test_id, ts),
m AS (SELECT coalesce(max(row_id), -1) AS mx FROM attempts)
SELECT a.row_id, a.user_id, a.item_id, a.test_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.answer ELSE a.answer END AS answer, a.ts, a.tag,
       CASE WHEN l.user_id IS NOT NULL THEN 'updated' ELSE 'log' END AS source
FROM attempts a LEFT JOIN l
  ON a.user_id = l.user_id AND a.item_id = l.item_id AND a.test_id = l.test_id AND a.ts = l.ts
UNION ALL
SELECT m.mx + 1 + l.first_feed, l.user_id, l.item_id, l.test_id, l.answer, l.ts, l.tag, 'feed'
FROM l, m
WHERE NOT EXISTS (SELECT 1 FROM attempts a WHERE a.user_id = l.user_id AND a.item_id = l.item_id
                  AND a.test_id = l.test_id AND a.ts = l.ts)
"""
