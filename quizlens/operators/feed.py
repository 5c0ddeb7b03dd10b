"""Raw attempt feed: parsing, validation, de-duplication and merging into the log.

Feed records arrive as text.  Parsing trims spaces and tabs, turns empty
text into NULL and converts each field only when it is exactly well formed;
anything else becomes NULL and makes the record invalid, with a reason.
Identical attempts (same learner, item, sheet, answer, time and tag) are one
attempt, kept as the copy with the smallest ``feed_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.functions.columns import code_is_wellformed, trim_blanks

# Columns that identify one attempt; NULLs compare equal for de-duplication.
ATTEMPT_COLUMNS = ["user_id", "item_id", "test_id", "answer", "ts", "tag"]
# Columns that identify one attempt when merging into the log.
MERGE_KEY = ["user_id", "item_id", "test_id", "ts"]
# Arrival of the feed row that last changed a log row.
REVISION_TYPE = "struct<received_at:timestamp_ntz,feed_id:bigint>"

TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _clean_text(col: str) -> Column:
    trimmed = trim_blanks(F.col(col))
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed)


def parse_timestamp_text(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (or with 'T') naming a real calendar time, else NULL.

    The shape is checked with one pattern; the strict cast then rejects
    impossible dates and times (February 30, hour 24, second 60).
    """
    return F.when(text.rlike(TS_PATTERN), text.try_cast("timestamp_ntz"))


def parse_feed(raw: DataFrame) -> DataFrame:
    """Typed attempt columns from the text feed, plus ``valid`` and ``reason``.

    One output row per feed row.  ``reason`` names the first failed check
    and is NULL for valid rows.
    """
    user_text = _clean_text("user_code")
    answer_text = _clean_text("answer_code")
    tag_text = _clean_text("tag_code")
    parsed = raw.select(
        "feed_id", "received_at",
        F.when(user_text.rlike(r"^[0-9]{1,18}\z"), user_text.cast("bigint")).alias("user_id"),
        _clean_text("item_code").alias("item_id"),
        _clean_text("test_code").alias("test_id"),
        F.when(answer_text.isin("0", "1"), answer_text.cast("int")).alias("answer"),
        parse_timestamp_text(_clean_text("event_time")).alias("ts"),
        F.when(tag_text.rlike(r"^[0-9]{1,9}\z"), tag_text.cast("int")).alias("tag"),
        tag_text.isNull().alias("_tag_blank"),
    )
    reason = (F.when(F.col("user_id").isNull(), F.lit("bad user_code"))
              .when(F.col("answer").isNull(), F.lit("bad answer_code"))
              .when(F.col("ts").isNull(), F.lit("bad event_time"))
              .when(~F.coalesce(code_is_wellformed(F.col("item_id")), F.lit(False)), F.lit("bad item_code"))
              .when(~F.coalesce(code_is_wellformed(F.col("test_id")), F.lit(False)), F.lit("bad test_code"))
              .when(F.col("tag").isNull() & ~F.col("_tag_blank"), F.lit("bad tag_code")))
    return (parsed.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .drop("_tag_blank"))


def dedupe_attempts(rows: DataFrame, *, id_col: str = "feed_id",
                    columns: list[str] = ATTEMPT_COLUMNS) -> DataFrame:
    """One row per distinct attempt: the copy with the smallest ``id_col``.

    A ``min`` aggregation over the attempt columns (map-side combined), so
    copies far apart in the input meet in one shuffle.
    """
    others = [c for c in rows.columns if c not in columns and c != id_col]
    best = rows.groupBy(*columns).agg(F.min(F.struct(id_col, *others)).alias("_keep"))
    return best.select(F.col(f"_keep.{id_col}").alias(id_col), *columns,
                       *[F.col(f"_keep.{c}").alias(c) for c in others])


def latest_per_key(feed_rows: DataFrame, key: list[str] = MERGE_KEY) -> DataFrame:
    """The newest feed row per merge key: latest ``received_at``, ties by larger ``feed_id``.

    Rows with a NULL key part are dropped: they can never match.
    """
    rows = feed_rows
    for k in key:
        rows = rows.filter(F.col(k).isNotNull())
    best = rows.groupBy(*key).agg(
        F.max(F.struct("received_at", "feed_id", "answer", "tag")).alias("_latest"),
        F.min("feed_id").alias("first_feed_id"))
    return best.select(*key, "first_feed_id", F.col("_latest.feed_id").alias("feed_id"),
                       F.col("_latest.received_at").alias("received_at"),
                       F.col("_latest.answer").alias("answer"), F.col("_latest.tag").alias("tag"))


def merge_into_log(log: DataFrame, feed_rows: DataFrame, *, row_id_base: DataFrame | None = None,
                   with_before: bool = False) -> DataFrame:
    """Upsert de-duplicated feed rows into the log by (user, item, sheet, time).

    Matching log rows (every copy) take the answer of the newest matching
    feed row and become ``source = 'updated'`` (rows that came from the feed
    keep ``'feed'``).  Keys without a log row are appended with
    ``source = 'feed'`` and ``row_id = max log row_id + 1 + first feed_id``
    of the key, which is unique and stays the same when later feed rows
    update the key.

    The result can be the log of the next merge.  Its ``revision`` tells
    which feed row last changed a row, and an older one never undoes that:
    loading a feed again changes nothing, also after newer feeds.

    ``with_before`` adds ``before``, the answer and tag of a log row before the merge (null for new rows).

    One full outer join on the key does both parts: matched pairs are
    updates, log-only rows stay, feed-only keys are inserts.  A key with a
    NULL part never equals anything, so such log rows stay as they are.
    """
    if "source" not in log.columns:
        log = log.withColumn("source", F.lit("log"))
    if "revision" not in log.columns:
        log = log.withColumn("revision", F.lit(None).cast(REVISION_TYPE))
    latest = latest_per_key(feed_rows)
    upd = latest.select(*[F.col(k).alias(f"_f_{k}") for k in MERGE_KEY],
                        F.col("answer").alias("_f_answer"), F.col("tag").alias("_f_tag"),
                        F.col("first_feed_id").alias("_f_first"),
                        F.struct("received_at", "feed_id").alias("_f_revision"))
    cond = None
    for k in MERGE_KEY:
        part = F.col(k) == F.col(f"_f_{k}")
        cond = part if cond is None else cond & part
    base = row_id_base if row_id_base is not None else log.agg(
        F.coalesce(F.max(F.when(F.col("source") != "feed", F.col("row_id"))), F.lit(-1)).alias("_max_row"))
    # One row: the largest row_id that did not come from a feed.
    joined = log.join(upd, cond, "full_outer").crossJoin(F.broadcast(base))
    # A feed-only key has no log columns; a matched log row has a non-NULL key.
    from_feed = F.col("_f_first").isNotNull() & F.col("user_id").isNull()
    matched = (F.col("_f_first").isNotNull() & F.col("user_id").isNotNull()
               & (F.col("revision").isNull() | (F.col("_f_revision") > F.col("revision"))))
    return joined.select(
        F.when(from_feed, F.col("_max_row") + 1 + F.col("_f_first")).otherwise(F.col("row_id")).alias("row_id"),
        *[F.when(from_feed, F.col(f"_f_{k}")).otherwise(F.col(k)).alias(k) for k in ("user_id", "item_id", "test_id")],
        F.when(from_feed | matched, F.col("_f_answer")).otherwise(F.col("answer")).alias("answer"),
        F.when(from_feed, F.col("_f_ts")).otherwise(F.col("ts")).alias("ts"),
        F.when(from_feed | (matched & (F.col("source") == "feed")), F.col("_f_tag")).otherwise(F.col("tag")).alias("tag"),
        F.when(from_feed, F.lit("feed"))
         .when(matched & (F.col("source") != "feed"), F.lit("updated"))
         .otherwise(F.col("source")).alias("source"),
        F.when(from_feed | matched, F.col("_f_revision")).otherwise(F.col("revision")).alias("revision"),
        *([F.when(~from_feed, F.struct("answer", "tag")).alias("before")] if with_before else []),
    )


def validate_log(log: DataFrame) -> DataFrame:
    """Trim ids of a stored log and flag rows with ``valid`` and a ``reason``."""
    trimmed = (log.withColumn("item_id", trim_blanks(F.col("item_id")))
               .withColumn("test_id", trim_blanks(F.col("test_id"))))
    reason = (F.when(F.col("user_id").isNull(), F.lit("missing user_id"))
              .when(F.col("item_id").isNull(), F.lit("missing item_id"))
              .when(F.col("test_id").isNull(), F.lit("missing test_id"))
              .when(F.col("answer").isNull(), F.lit("missing answer"))
              .when(F.col("ts").isNull(), F.lit("missing ts"))
              .when(~F.col("answer").isin(0, 1), F.lit("answer not 0 or 1"))
              .when(~code_is_wellformed(F.col("item_id")), F.lit("malformed item_id"))
              .when(~code_is_wellformed(F.col("test_id")), F.lit("malformed test_id")))
    return trimmed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
