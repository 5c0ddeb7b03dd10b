"""Skew-safe running sums and positions.

Spark's window functions sort each ``partitionBy`` group inside one task.  A
single shared account can hold a large share of a log, so a plain
``Window.partitionBy("user_id")`` would put that whole share in one task.
The operators here split every ordered sequence into pieces that are sorted
independently and then stitched together with small offset tables:

* :func:`ordered_prefix` cuts each learner's history into time chunks
  (an hour of ``ts`` by default; rows without a time are chunked by
  ``row_id``), runs the window inside each chunk, sums every chunk, and adds
  the running total of the earlier chunks.  Only the per-chunk totals are
  ordered per learner, and a learner has at most one chunk per hour.
* :func:`nested_prefix` gives such sums per learner and per learner and tag
  at once.  The totals of earlier chunks travel as rows of their own, so the
  log moves once and nothing is joined to it.
* :func:`bucketed_prefix` is the same idea over a whole table ordered by a
  unique numeric column: buckets come from a sample of the column's values,
  so they hold similar numbers of rows whatever the key skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlens.functions.columns import epoch_seconds, order_struct, user_order

# Chunk numbers for rows with a NULL time start here, after every real hour.
NULL_TIME_CHUNK_BASE = 1 << 50
DEFAULT_CHUNK_SECONDS = 3600
DEFAULT_NULL_CHUNK_ROWS = 1 << 20
LEAST_BUCKETS, MOST_BUCKETS = 64, 1000
VALUES_PER_BUCKET = 32          # sampled to find the bounds between buckets


def _time_chunk(ts: str, row_id: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS, null_chunk_rows: int = DEFAULT_NULL_CHUNK_ROWS) -> Column:
    """Number of the chunk that a row falls into; chunks sort like the rows in them."""
    return (F.when(F.col(ts).isNull(), F.lit(NULL_TIME_CHUNK_BASE) + F.floor(F.col(row_id) / F.lit(null_chunk_rows)))
            .otherwise(F.floor(epoch_seconds(ts) / F.lit(chunk_seconds)))
            .cast("long"))


def ordered_prefix(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    *,
    ts: str = "ts",
    row_id: str = "row_id",
    with_prev_ts: bool = False,
    previous: Sequence[str] = (),
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    null_chunk_rows: int = DEFAULT_NULL_CHUNK_ROWS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Running position and running sums of every row within ``keys``.

    Rows are ordered by ``ts`` ascending (NULL last), then ``row_id``.  The
    result has every input column plus ``seq`` (1-based position) and, for
    each ``name -> expression`` in ``sums``, the inclusive running sum under
    ``name``.  With ``with_prev_ts`` it also has ``prev_ts``: the time of the
    previous row in the order (NULL on the first row).  ``previous`` names
    columns whose value on that row is added in the same way, as ``prev_<name>``.

    ``source`` (default ``df``) is the table the chunk totals are taken from,
    when ``df`` is that table with extra columns already computed.
    """
    sums = dict(sums or {})
    keys = list(keys)
    chunk = _time_chunk(ts, row_id, chunk_seconds, null_chunk_rows)
    # A struct is never null and equals another one with the same null inside, so the offsets
    # join on plain equality: they come to the rows where the window has already gathered them.
    places = [f"_p_{k}" for k in keys]
    helpers = [chunk.alias("_chunk"), *[F.struct(F.col(k)).alias(place) for k, place in zip(keys, places)],
               *[expr.cast("long").alias(f"_v_{name}") for name, expr in sums.items()]]
    base = df.select("*", *helpers)

    local_window = Window.partitionBy("_chunk", *places).orderBy(*user_order(ts, row_id))
    running = local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols = [F.row_number().over(local_window).alias("_lseq")]
    local_cols += [F.sum(f"_v_{name}").over(running).alias(f"_l_{name}") for name in sums]
    if with_prev_ts:
        local_cols.append(F.lag(ts).over(local_window).alias("_lprev"))
    if previous:
        local_cols.append(F.lag(F.struct(*previous)).over(local_window).alias("_lrow"))
    local = base.select("*", *local_cols)

    totals_aggs = [F.count(F.lit(1)).alias("_cn")]
    totals_aggs += [F.sum(f"_v_{name}").alias(f"_cs_{name}") for name in sums]
    if with_prev_ts:
        totals_aggs.append(F.max(ts).alias("_cmax"))
    if previous:
        totals_aggs.append(F.max_by(F.struct(*previous), order_struct(ts, row_id)).alias("_crow"))
    summed = base if source is None else source.select("*", *helpers)
    totals = summed.groupBy(*places, "_chunk").agg(*totals_aggs)

    chunk_window = Window.partitionBy(*places).orderBy("_chunk")
    earlier = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_cn").over(earlier), F.lit(0)).alias("_on")]
    offset_cols += [F.coalesce(F.sum(f"_cs_{name}").over(earlier), F.lit(0)).alias(f"_o_{name}")
                    for name in sums]
    if with_prev_ts:
        offset_cols.append(F.lag("_cmax").over(chunk_window).alias("_oprev"))
    if previous:
        offset_cols.append(F.lag("_crow").over(chunk_window).alias("_orow"))
    offsets = totals.select(*[F.col(place).alias(f"_k{place}") for place in places],
                            F.col("_chunk").alias("_k_chunk"), *offset_cols)

    cond = F.col("_chunk") == F.col("_k_chunk")
    for place in places:
        cond = cond & (F.col(place) == F.col(f"_k{place}"))
    joined = local.join(offsets, cond, "inner")

    out_cols = [F.col(f"_p_{c}")[c].alias(c) if c in keys else F.col(c) for c in df.columns]
    out_cols.append((F.col("_on") + F.col("_lseq")).cast("long").alias("seq"))
    out_cols += [(F.col(f"_o_{name}") + F.col(f"_l_{name}")).cast("long").alias(name) for name in sums]
    if with_prev_ts:
        out_cols.append(F.when(F.col("_lseq") == 1, F.col("_oprev")).otherwise(F.col("_lprev")).alias("prev_ts"))
    for name in previous:
        out_cols.append(F.when(F.col("_lseq") == 1, F.col("_orow")[name]).otherwise(F.col("_lrow")[name]).alias(f"prev_{name}"))
    return joined.select(*out_cols)


def nested_prefix(df: DataFrame, keys: Sequence[str], part: str, sums: Mapping[str, Column], *, ts: str = "ts", row_id: str = "row_id") -> DataFrame:
    """Sums over the rows before each row, within ``keys`` and within ``keys`` and ``part``.

    The order is that of :func:`ordered_prefix`.  The result has every input
    column, ``prev_ts`` and, for each ``name -> expression`` in ``sums``,
    ``before_<name>`` and ``before_<name>_in_part``.
    """
    keys, values = list(keys), [f"_v_{name}" for name in sums]
    base = df.select("*", _time_chunk(ts, row_id).alias("_chunk"), *(expr.cast("long").alias(v) for v, expr in zip(values, sums.values())))
    totals = base.groupBy(*keys, part, "_chunk").agg(F.max(ts).alias(ts), *(F.sum(v).alias(v) for v in values))

    # What earlier chunks add up to comes before the rows of a chunk: first for each part, then for all.
    def carried(rows: DataFrame, within: list[str], kind: int) -> DataFrame:
        chunks = Window.partitionBy(*within).orderBy("_chunk")
        earlier = chunks.rowsBetween(Window.unboundedPreceding, -1)
        return rows.select(*within, "_chunk", F.lit(kind).alias("_kind"), F.row_number().over(chunks).alias("_nth"), F.lag(ts).over(chunks).alias(ts),
                           *(F.sum(v).over(earlier).alias(v) for v in values)).where("_nth > 1").drop("_nth")

    whole = totals.groupBy(*keys, "_chunk").agg(F.max(ts).alias(ts), *(F.sum(v).alias(v) for v in values))
    rows = base.withColumn("_kind", F.lit(2))
    for totals_before in (carried(totals, [*keys, part], 0), carried(whole, keys, 1)):
        rows = rows.unionByName(totals_before, allowMissingColumns=True)

    def before(within: list[str], other_kind: int, end: str) -> list[Column]:
        earlier = Window.partitionBy("_chunk", *within).orderBy("_kind", *user_order(ts, row_id)).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(F.when(F.col("_kind") != other_kind, F.col(v))).over(earlier), F.lit(0)).alias(f"before_{name}{end}") for v, name in zip(values, sums)]

    order = Window.partitionBy("_chunk", *keys).orderBy("_kind", *user_order(ts, row_id))
    # The rows of a part lie where those of its keys do, so the second window only sorts them again.
    summed = rows.select("*", F.lag(ts).over(order).alias("prev_ts"), *before(keys, 0, "")).select("*", *before([*keys, part], 1, "_in_part"))
    return summed.where("_kind = 2").drop("_chunk", "_kind", *values)


def _bounds_below(value: Column, n_buckets: int) -> Column:
    """How many of the sorted ``_bounds`` lie below ``value``, found by halving."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(n_buckets.bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("_bounds", at + step - 1) < value, at + step).otherwise(at))


def bucket_bounds(df: DataFrame, order_col: str, n_buckets: int, *, groups: Sequence[str] = ()) -> DataFrame:
    """One row per group with ``_bounds``: sorted values of ``order_col`` that part it into ``n_buckets`` buckets.

    They come from a sample of some ``VALUES_PER_BUCKET * n_buckets`` values of the whole
    table, chosen by hash.  So the same values always give the same bounds, in
    whatever order they arrive: Spark may work the bounds out more than once in one
    job, and rows and totals must still agree on the buckets.  A small group has fewer of them.
    """
    # One row: a small broadcast.
    size = F.broadcast(df.agg(F.count(order_col).alias("_size")))
    one_in = F.greatest(F.floor(F.col("_size") / (VALUES_PER_BUCKET * n_buckets)), F.lit(1))
    chosen = F.when(F.pmod(F.xxhash64(*groups, order_col), one_in) == 0, F.col(order_col))
    sample = df.crossJoin(size).groupBy(*groups).agg(F.sort_array(F.collect_list(chosen)).alias("_sample"))
    steps = F.sequence(F.lit(1), F.lit(n_buckets - 1)) if n_buckets > 1 else F.array().cast("array<int>")
    return sample.select(*groups, F.transform(steps, lambda i: F.get("_sample", F.floor(i * F.size("_sample") / n_buckets).cast("int"))).alias("_bounds"))


def bucketed_prefix(
    df: DataFrame,
    order_col: str,
    weight_col: str,
    *,
    groups: Sequence[str] = (),
    out: str = "before",
    total: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Sum of ``weight_col`` over rows strictly before each row, by ``order_col``.

    ``order_col`` must be numeric and unique within ``groups``.  Rows are
    spread over ``n_buckets`` buckets per group (see :func:`bucket_bounds`);
    each bucket is ordered on its own and shifted by the total
    of the buckets before it, so no task sees more than about one bucket.
    By default there are as many buckets as shuffle partitions, from 64 to 1000.
    With ``total``, the group's total weight is added under that name.
    """
    groups = list(groups)
    if n_buckets is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = min(max(partitions, LEAST_BUCKETS), MOST_BUCKETS)
    bounds = bucket_bounds(df, order_col, n_buckets, groups=groups)
    if groups:
        with_bounds = df.join(bounds, groups, "inner")
    else:
        # One row with n_buckets - 1 values: a proven-small broadcast.
        with_bounds = df.crossJoin(F.broadcast(bounds))
    bucketed = with_bounds.select(
        *[F.col(c) for c in df.columns],
        _bounds_below(F.col(order_col), n_buckets).alias("_bucket"))

    totals = bucketed.groupBy(*groups, "_bucket").agg(F.sum(weight_col).alias("_btotal"))
    bucket_window = (Window.partitionBy(*groups).orderBy("_bucket")
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*groups, "_bucket",
                            F.coalesce(F.sum("_btotal").over(bucket_window), F.lit(0)).alias("_boffset"),
                            F.sum("_btotal").over(Window.partitionBy(*groups)).alias("_gtotal"))
    local_window = (Window.partitionBy(*groups, "_bucket").orderBy(order_col)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.select("*", F.sum(weight_col).over(local_window).alias("_local"))
    if groups:
        joined = local.join(offsets, [*groups, "_bucket"], "inner")
    else:
        # At most n_buckets rows.
        joined = local.join(F.broadcast(offsets), ["_bucket"], "inner")
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col("_boffset") + F.col("_local") - F.col(weight_col)).alias(out))
    if total:
        out_cols.append(F.col("_gtotal").alias(total))
    return joined.select(*out_cols)


def log_positions(log: DataFrame, *, user: str = "user_id", ts: str = "ts",
                  row_id: str = "row_id") -> DataFrame:
    """1-based ``position`` of every row in the order (user, ts NULL last, row_id).

    The position is the number of rows of smaller users (a bucketed prefix
    over the per-user counts) plus the row's place in its own history
    (a chunked prefix), so the whole log is never sorted in one task.
    """
    with_seq = ordered_prefix(log, [user], ts=ts, row_id=row_id)
    users = log.groupBy(user).agg(F.count(F.lit(1)).alias("_rows"))
    user_offsets = bucketed_prefix(users, user, "_rows", out="_user_before").select(user, "_user_before")
    positioned = with_seq.join(user_offsets, [user], "inner")
    return positioned.withColumn("position", (F.col("_user_before") + F.col("seq")).cast("long")) \
                     .drop("_user_before")


def dense_numbers(df: DataFrame, column: str, out: str) -> DataFrame:
    """The distinct non-null values of ``column``, numbered from 0 without gaps as ``out``.

    Values are dealt to buckets by hash and numbered within each; a table of at most
    ``MOST_BUCKETS`` rows shifts every bucket behind the ones before it.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(max(partitions, LEAST_BUCKETS), MOST_BUCKETS)
    values = df.where(F.col(column).isNotNull()).select(column).distinct().withColumn("_bucket", F.pmod(F.xxhash64(column), F.lit(buckets)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = values.groupBy("_bucket").count().select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    local = values.withColumn("_place", F.row_number().over(Window.partitionBy("_bucket").orderBy(column)))
    return local.join(F.broadcast(offsets), "_bucket").select(column, (F.col("_offset") + F.col("_place") - 1).cast("long").alias(out))
