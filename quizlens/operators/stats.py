"""Aggregations over the log: profiles, per-entity answer rates, summaries.

All are hash aggregations with a map-side partial stage, so a hot key (one
learner with a large share of the log) is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens.functions.columns import answer_rate, correct_flag, drop_hidden
from quizlens.operators.quantiles import exact_quantiles

# Entity name -> key column of the log.
ENTITY_KEYS = {"user": "user_id", "item": "item_id", "test": "test_id", "tag": "tag"}


def entity_stats(log: DataFrame, key: str | Sequence[str], *, answer: str = "answer",
                 with_correct: bool = False) -> DataFrame:
    """Attempts and answer rate per key.

    Hidden (-1) rows and rows with a NULL key are dropped.  ``n_attempts``
    counts rows (repeats and NULL answers included); ``answer_rate`` is
    correct rows over ``n_attempts``, so a NULL answer counts as wrong.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = drop_hidden(log, answer)
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_attempts")]
    if with_correct:
        aggs.append(F.sum(correct_flag(answer)).cast("long").alias("n_correct"))
    aggs.append(answer_rate(answer).alias("answer_rate"))
    return rows.groupBy(*keys).agg(*aggs)


def user_stats(log: DataFrame) -> DataFrame:
    """Attempts and answer rate per learner."""
    return entity_stats(log, "user_id")


def item_stats(log: DataFrame) -> DataFrame:
    """Attempts and answer rate per question (ids compared as exact strings)."""
    return entity_stats(log, "item_id")


def sheet_stats(log: DataFrame) -> DataFrame:
    """Attempts and answer rate per test sheet."""
    return entity_stats(log, "test_id")


def tag_stats(log: DataFrame) -> DataFrame:
    """Attempts and answer rate per knowledge tag."""
    return entity_stats(log, "tag")


def user_tag_stats(log: DataFrame) -> DataFrame:
    """Attempts, correct answers and rate per (learner, tag): skill mastery."""
    return entity_stats(log, ["user_id", "tag"], with_correct=True)


def stacked_entity_stats(log: DataFrame, entities: Mapping[str, str] = ENTITY_KEYS) -> DataFrame:
    """Per-entity summaries stacked into one table keyed by (entity, entity_key).

    ``entity_key`` is the key as text.  One scan of the log feeds all
    entities: each row is expanded once per entity before the aggregation.
    """
    rows = drop_hidden(log)
    expanded = rows.select(
        correct_flag().alias("_correct"),
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("entity"), F.col(col).cast("string").alias("entity_key"))
            for name, col in entities.items()
        ])).alias("_e"),
    ).select("_e.entity", "_e.entity_key", "_correct").filter(F.col("entity_key").isNotNull())
    return expanded.groupBy("entity", "entity_key").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        (F.sum("_correct").cast("double") / F.count(F.lit(1))).alias("answer_rate"),
    )


def dataset_profile(log: DataFrame) -> DataFrame:
    """Row count, exact distinct learners / items / sheets / tags, overall rate in percent."""
    labelled = ~F.col("answer").eqNullSafe(-1)
    return log.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_distinct("test_id").alias("n_tests"),
        F.count_distinct("tag").alias("n_tags"),
        (F.lit(100.0) * F.sum(F.when(F.col("answer") == 1, 1).otherwise(0))
         / F.nullif(F.sum(F.when(labelled, 1).otherwise(0)), F.lit(0))).alias("rate_percent"),
    )


def approx_dataset_profile(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`dataset_profile` with HyperLogLog++ distinct estimates (relative error ``rsd``)."""
    labelled = ~F.col("answer").eqNullSafe(-1)
    return log.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users"),
        F.approx_count_distinct("item_id", rsd).cast("long").alias("n_items"),
        F.approx_count_distinct("test_id", rsd).cast("long").alias("n_tests"),
        F.approx_count_distinct("tag", rsd).cast("long").alias("n_tags"),
        (F.lit(100.0) * F.sum(F.when(F.col("answer") == 1, 1).otherwise(0))
         / F.nullif(F.sum(F.when(labelled, 1).otherwise(0)), F.lit(0))).alias("rate_percent"),
    )


def describe_stats(stats: DataFrame, measures: Sequence[str], *,
                   groups: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each measure.

    ``stats`` is unpivoted to (groups, measure, value) so one aggregation and
    one quantile pass cover every measure.
    """
    groups = list(groups)
    long = stats.select(*groups, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("_m")).select(*groups, "_m.measure", "_m.value")
    keys = [*groups, "measure"]
    moments = long.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(long, "value", [0.25, 0.5, 0.75], groups=keys, out="_q")
    return (moments.join(quarts, keys, "left")
            .select(*keys, "n", "mean", "std", "min",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q75"), "max"))


def describe_entity_stats(log: DataFrame) -> DataFrame:
    """Summary statistics of attempts and rates across learners, items, sheets and tags."""
    stacked = stacked_entity_stats(log)
    return describe_stats(stacked, ["n_attempts", "answer_rate"], groups=["entity"])


def value_counts(df: DataFrame, col: str, *, count_col: str = "n_rows") -> DataFrame:
    """Frequency of each non-null value with its rank (most frequent first, ties by value)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    # Feature columns are categories: their distinct values fit one task.
    rank_window = Window.orderBy(F.col(count_col).desc(), F.col(col).asc())
    return counts.withColumn("rank", F.row_number().over(rank_window).cast("int"))


def rate_by_feature(features: DataFrame, keys: Sequence[str], *,
                    value_type: str = "int") -> DataFrame:
    """Mean answer per value of each feature column, as (feature, value, n_rows, mean_answer).

    Hidden rows are dropped; NULL answers are skipped in the mean (not wrong).
    One scan expands each row once per feature.
    """
    rows = drop_hidden(features)
    expanded = rows.select("answer", F.explode(F.array(*[
        F.struct(F.lit(k).alias("feature"), F.col(k).cast(value_type).alias("value")) for k in keys
    ])).alias("_f")).select("_f.feature", "_f.value", "answer").filter(F.col("value").isNotNull())
    return expanded.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("answer").cast("double")).alias("mean_answer"),
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, SQL NULLs and their share (NaN and blanks are not NULL)."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_n"), *[
            F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"_null_{i}")
            for i, c in enumerate(df.columns)
        ])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("_n").cast("long").alias("n_rows"),
                     F.coalesce(F.col(f"_null_{i}"), F.lit(0)).cast("long").alias("n_null"))
            for i, c in enumerate(df.columns)
        ])).alias("_c")).select("_c.*")
        parts.append(stacked)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumn(
        "null_rate", F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows")))


def item_id_prefixes(log: DataFrame) -> DataFrame:
    """Distinct first characters of ``item_id`` with their row counts."""
    return (log.filter(F.col("item_id").isNotNull())
            .groupBy(F.substring("item_id", 1, 1).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def sheet_id_middles(log: DataFrame) -> DataFrame:
    """Distinct characters 5-7 of ``test_id`` with their row counts."""
    return (log.filter(F.col("test_id").isNotNull())
            .groupBy(F.substring("test_id", 5, 3).alias("middle"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def id_consistency(log: DataFrame) -> DataFrame:
    """Rows whose item code (chars 2-7) equals the sheet code's chars 2-4 plus 8-end."""
    item_part = F.substring("item_id", 2, 6)
    test_part = F.concat(F.substring("test_id", 2, 3), F.expr("substr(test_id, 8)"))
    consistent = (F.col("item_id").isNotNull() & F.col("test_id").isNotNull()
                  & (item_part == test_part))
    return log.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.when(consistent, 1).otherwise(0)), F.lit(0)).cast("long").alias("n_consistent"),
    )


def filter_above(df: DataFrame, col: str, threshold: float = 5) -> DataFrame:
    """Rows with ``col`` strictly above ``threshold`` (NULLs left out); pushed into the scan."""
    return df.filter(F.col(col) > threshold)


def distribution_shift(train: DataFrame, test: DataFrame) -> DataFrame:
    """How far the values of ``test`` are from those of ``train``: always one row per feature.

    Features are the codes, the tag, and weekday (Monday = 0), month and hour
    of ``ts``.  ``distance`` is half the sum of the differences between each
    value's share of both logs: 0 for equal and 1 for disjoint ones.  Nulls are
    left out, and a share of nothing is null.
    """
    features = {"item_id": F.col("item_id"), "test_id": F.col("test_id"), "tag": F.col("tag"), "wday": F.weekday("ts"), "month": F.month("ts"), "hour": F.hour("ts")}
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("feature"), value.cast("string").alias("value")) for name, value in features.items())))

    def long(log: DataFrame, is_train: int) -> DataFrame:
        return log.select(values.alias("own"), F.lit(is_train).alias("train"), F.coalesce(F.col("answer") == -1, F.lit(False)).cast("int").alias("hidden"))

    by_value = long(train, 1).unionByName(long(test, 0)).where("own.value IS NOT NULL").groupBy("own.feature", "own.value").agg(
        F.sum("train").alias("a"), F.sum(1 - F.col("train")).alias("b"), F.sum("hidden").alias("hidden"))
    sizes = by_value.groupBy("feature").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    unseen = (F.col("a") == 0).cast("int")
    # One row per feature: a small broadcast.
    found = by_value.join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        F.sum((F.col("a") > 0).cast("long")).alias("n_train_values"), F.sum((F.col("b") > 0).cast("long")).alias("n_test_values"),
        F.sum(unseen.cast("long")).alias("n_unseen_values"), F.try_divide(F.sum(F.col("b") * unseen), F.sum("b")).alias("unseen_share"),
        F.sum(F.col("hidden") * unseen).alias("n_unseen_hidden"),
        (F.sum(F.abs(F.try_divide("a", "all_a") - F.try_divide("b", "all_b"))) / 2).alias("distance"))
    every = train.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    return every.join(found, "feature", "left").fillna(0, ["n_train_values", "n_test_values", "n_unseen_values", "n_unseen_hidden"])
