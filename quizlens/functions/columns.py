"""Expressions used across operators.

Conventions of the log:

* ``answer`` is 1 (correct), 0 (wrong), -1 (hidden, to predict) or NULL.
* Rates divide by *all* rows of a group, so a NULL answer counts as wrong.
* A learner's history is ordered by ``ts`` ascending with NULL times last,
  then by ``row_id`` (input order), which makes the order total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def correct_flag(answer: str = "answer") -> Column:
    """1 for a correct answer, 0 for anything else (wrong, NULL, hidden)."""
    return F.when(F.col(answer) == 1, F.lit(1)).otherwise(F.lit(0))


def answered_flag(answer: str = "answer") -> Column:
    """1 when the answer is known (0 or 1), else 0."""
    return F.when(F.col(answer).isin(0, 1), F.lit(1)).otherwise(F.lit(0))


def answer_rate(answer: str = "answer") -> Column:
    """Aggregate: correct rows over all rows of the group (NULL answers are wrong)."""
    return F.sum(correct_flag(answer)).cast("double") / F.count(F.lit(1))


def drop_hidden(df: DataFrame, answer: str = "answer") -> DataFrame:
    """Remove rows whose answer is hidden (-1); rows with a NULL answer stay."""
    return df.filter(~F.col(answer).eqNullSafe(-1))


def user_order(ts: str = "ts", row_id: str = "row_id") -> list[Column]:
    """Sort order of a learner's history: time (NULL last), then input order."""
    return [F.col(ts).asc_nulls_last(), F.col(row_id).asc()]


def order_struct(ts: str = "ts", row_id: str = "row_id") -> Column:
    """A struct that compares like :func:`user_order`, for ``min``/``max`` aggregates."""
    return F.struct(
        F.col(ts).isNull().alias("ts_missing"),
        F.coalesce(F.col(ts), F.lit(EPOCH).cast("timestamp_ntz")).alias("ts_value"),
        F.col(row_id).alias("row_id"),
    )


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, read as written.

    Built from the calendar date and the time of day, which involve no time
    zone, so the result is the same whatever the session time zone (a cast
    to an instant would shift times around daylight-saving changes).
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (F.hour(col) * 60 + F.minute(col)).cast("long")
    second_micros = (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("long")
    return days * F.lit(86_400_000_000) + minutes * F.lit(60_000_000) + second_micros


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ, with no zone involved."""
    return F.floor(wall_clock_micros(ts) / F.lit(1_000_000)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, to the microsecond, as DOUBLE (wall-clock difference)."""
    return (wall_clock_micros(end) - wall_clock_micros(start)).cast("double") / F.lit(1_000_000.0)


def code_is_wellformed(code: Column) -> Column:
    """True when an item or sheet code is 'A' followed by exactly nine ASCII digits."""
    return code.rlike(r"^A[0-9]{9}\z")


def trim_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs only."""
    return F.trim(text, F.lit(" \t"))
