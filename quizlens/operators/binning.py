"""Equal-width histograms, density histograms and integer count bins.

Histogram rules (the usual plotting-library convention):

* the range is the column's min ``a`` and max ``b``; a constant column spans
  ``a - 0.5`` to ``a + 0.5``;
* edges are ``e_i = a + i * ((b - a) / n)`` in double arithmetic;
* bin ``i`` holds ``e_(i-1) <= x < e_i`` and the last bin also holds ``b``;
* empty bins are kept.

The bin of a value is found from ``floor((x - a) / width)`` and then checked
against the neighbouring edges computed by the same formula, so the result
agrees with comparing against the edges one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(value: int | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(int(value))


def range_bounds(df: DataFrame, x: str, bins: int | Column, *,
                 groups: Sequence[str] = ()) -> DataFrame:
    """Per group: ``_a``, ``_b`` (widened when constant), ``_n`` bins, ``_w`` width, ``_mean``, ``_count``."""
    groups = list(groups)
    stats = (df.filter(F.col(x).isNotNull())
             .groupBy(*groups)
             .agg(F.min(F.col(x).cast("double")).alias("_min"),
                  F.max(F.col(x).cast("double")).alias("_max"),
                  F.avg(F.col(x).cast("double")).alias("_mean"),
                  F.count(F.lit(1)).alias("_count")))
    constant = F.col("_min") == F.col("_max")
    a = F.when(constant, F.col("_min") - 0.5).otherwise(F.col("_min"))
    b = F.when(constant, F.col("_max") + 0.5).otherwise(F.col("_max"))
    n = _as_col(bins).cast("int")
    return stats.select(*groups, "_mean", "_count", a.alias("_a"), b.alias("_b"), n.alias("_n"),
                        ((b - a) / n).alias("_w"))


def edge(i: Column) -> Column:
    """Edge ``e_i`` of a bounds row."""
    return F.col("_a") + i.cast("double") * F.col("_w")


def width_bin(x: Column) -> Column:
    """1-based equal-width bin of ``x`` against the bounds columns of the same row."""
    n = F.col("_n")
    k0 = F.least(F.greatest(F.floor((x - F.col("_a")) / F.col("_w")), F.lit(0)), n - 1)
    k1 = F.when(edge(k0) > x, k0 - 1).otherwise(k0)
    k2 = F.when((k1 + 1 <= n - 1) & (edge(k1 + 1) <= x), k1 + 1).otherwise(k1)
    return F.when(x.isNull(), F.lit(None)).otherwise(k2 + 1).cast("int")


def histogram(df: DataFrame, x: str, bins: int | Column, *, groups: Sequence[str] = (),
              count_col: str = "n", bounds: DataFrame | None = None,
              count_groups: Sequence[str] | None = None) -> DataFrame:
    """Counts per equal-width bin, one row per (groups, bin) with ``lo`` and ``hi``.

    ``bins`` is a number, or a column expression over ``groups`` (for a
    different bin count per group).  Pass ``bounds`` (from
    :func:`range_bounds`) to share one range across ``count_groups``; the
    result then has a row per (count group value, bin).  The column
    ``_mean`` of the bounds is carried as ``mean``.
    """
    groups = list(groups)
    if bounds is None:
        bounds = range_bounds(df, x, bins, groups=groups)
    count_groups = list(count_groups) if count_groups is not None else groups
    # One bounds row per group; callers keep the number of groups small.
    binned = (df.filter(F.col(x).isNotNull())
              .join(F.broadcast(bounds), groups, "inner") if groups
              else df.filter(F.col(x).isNotNull()).crossJoin(F.broadcast(bounds)))
    binned = binned.withColumn("bin", width_bin(F.col(x).cast("double")))
    counts = binned.groupBy(*count_groups, "bin").agg(F.count(F.lit(1)).alias(count_col))

    spine = bounds.select(*groups, "_a", "_w", "_n", "_mean",
                          F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("bin"))
    extra = [g for g in count_groups if g not in groups]
    if extra:
        members = df.select(*extra).distinct()
        spine = spine.crossJoin(members)
    spine = spine.select(*count_groups, *[g for g in groups if g not in count_groups], "bin",
                         edge(F.col("bin") - 1).alias("lo"), edge(F.col("bin")).alias("hi"),
                         F.col("_mean").alias("mean"))
    joined = spine.join(counts, [*count_groups, "bin"], "left")
    return joined.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long"))


def density_histogram(df: DataFrame, x: str, bins: int | Column, *,
                      groups: Sequence[str]) -> DataFrame:
    """Histogram per group on the group's own range, with ``density = n / (size * width)``."""
    bounds = range_bounds(df, x, bins, groups=groups)
    hist = histogram(df, x, bins, groups=groups, count_col="n_members", bounds=bounds)
    sizes = bounds.select(*groups, F.col("_count").alias("_size"))
    return (hist.join(F.broadcast(sizes), list(groups), "inner")
            .withColumn("density", F.col("n_members") / (F.col("_size") * (F.col("hi") - F.col("lo"))))
            .drop("_size", "mean"))


def integer_count_bins(points: DataFrame, x: str, y: str, bins: int = 300) -> DataFrame:
    """Cut integer values ``x`` at ``E_i = floor(i * R / bins)``, ``i = 0..bins-1``, ``R = max - min``.

    Bin ``i`` (1..bins-1) holds ``E_(i-1) < x <= E_i``; values past the last
    edge are dropped.  Each bin reports ``n_counts`` (points in it) and the
    unweighted mean of ``y``; empty bins are kept with a NULL mean.  When two
    edges are equal (``R < bins``) the job fails.
    """
    rng = points.agg((F.max(x) - F.min(x)).cast("long").alias("_r"))
    checked = rng.withColumn(
        "_r", F.when(F.col("_r") < bins, F.raise_error(F.lit(
            "count bin edges are not distinct: the count range is smaller than the bin count")))
        .otherwise(F.col("_r")).cast("long"))
    # x <= floor(i * R / bins)  <=>  i >= x * bins / R, so the bin is ceil(x * bins / R).
    binned = (points.crossJoin(F.broadcast(checked))
              .withColumn("bin", F.expr(f"(cast({x} AS BIGINT) * {bins} + _r - 1) div _r")))
    agg = (binned.filter((F.col("bin") >= 1) & (F.col("bin") <= bins - 1))
           .groupBy("bin").agg(F.count(F.lit(1)).alias("n_counts"), F.avg(y).alias("mean_rate")))
    spine = checked.select("_r", F.explode(F.sequence(F.lit(1), F.lit(bins - 1))).alias("bin"))
    spine = (spine
             .withColumn("lo", F.expr(f"(cast(bin - 1 AS BIGINT) * _r) div {bins}"))
             .withColumn("hi", F.expr(f"(cast(bin AS BIGINT) * _r) div {bins}"))
             .withColumn("mid", F.expr("(lo + hi) div 2"))
             .drop("_r"))
    return (spine.join(agg, ["bin"], "left")
            .select(F.col("bin").cast("int").alias("bin"), "lo", "hi", "mid",
                    F.coalesce(F.col("n_counts"), F.lit(0)).cast("long").alias("n_counts"),
                    "mean_rate"))


def auto_bounds(df: DataFrame, x: str) -> DataFrame:
    """Shared range and automatic bin count for ``x``: the smaller of the Sturges and
    Freedman-Diaconis widths, or Sturges when the interquartile range is 0."""
    from quizlens.operators.quantiles import exact_quantiles

    quart = exact_quantiles(df, x, [0.25, 0.75], out="_q")
    shared = (df.filter(F.col(x).isNotNull())
              .agg(F.min(F.col(x).cast("double")).alias("_lo"), F.max(F.col(x).cast("double")).alias("_hi"),
                   F.count(F.lit(1)).alias("_cnt"))
              .crossJoin(quart))
    span = F.col("_hi") - F.col("_lo")
    sturges = span / (F.log2(F.col("_cnt").cast("double")) + 1)
    iqr = F.col("_q")[1] - F.col("_q")[0]
    fd = 2.0 * iqr * F.pow(F.col("_cnt").cast("double"), -1.0 / 3.0)
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    k = F.when(span == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(span / width))).cast("int")
    a = F.when(span == 0, F.col("_lo") - 0.5).otherwise(F.col("_lo"))
    b = F.when(span == 0, F.col("_hi") + 0.5).otherwise(F.col("_hi"))
    return shared.select(a.alias("_a"), b.alias("_b"), k.alias("_n"), ((b - a) / k).alias("_w"),
                         F.lit(None).cast("double").alias("_mean"), F.col("_cnt").alias("_count"))


def grouped_histogram(df: DataFrame, x: str, hue: str, hue_values: Column, *,
                      bins: int | str = "auto", count_col: str = "n",
                      range_from: DataFrame | None = None) -> DataFrame:
    """Counts of ``x`` per ``hue`` value on one shared set of edges, empty bins included.

    ``bins`` is a number or ``"auto"`` (see :func:`auto_bounds`).  The result
    has a row for every value in ``hue_values`` (an array expression, for
    example ``F.sequence(F.lit(1), F.lit(10))``) and every bin.  The shared
    edges come from ``range_from`` when given (a cheaper table holding the
    same values of ``x``), else from ``df``.
    """
    source = range_from if range_from is not None else df
    bounds = auto_bounds(source, x) if bins == "auto" else range_bounds(source, x, int(bins))
    # One row of shared bounds.
    binned = (df.filter(F.col(x).isNotNull()).crossJoin(F.broadcast(bounds))
              .withColumn("bin", width_bin(F.col(x).cast("double"))))
    counts = binned.groupBy(hue, "bin").agg(F.count(F.lit(1)).alias(count_col))
    spine = (bounds.select("_a", "_w", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("bin"))
             .select("*", F.explode(hue_values).alias(hue))
             .select(hue, "bin", edge(F.col("bin") - 1).alias("lo"), edge(F.col("bin")).alias("hi")))
    return (spine.join(counts, [hue, "bin"], "left")
            .select(hue, "bin", "lo", "hi", F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col)))
