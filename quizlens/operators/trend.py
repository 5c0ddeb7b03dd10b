"""Correlation and least-squares trend lines over (x, y) points.

All statistics are single-pass aggregate functions (Spark's ``regr_*``
family and sample moments), so a fit over any number of points is one
partial/final aggregation.  Degenerate inputs give NULL rather than an
error: fewer than two points, or a constant x.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation(points: DataFrame, x: str, y: str, *, groups: Sequence[str] = ()) -> DataFrame:
    """Pearson r (sample covariance over the product of sample deviations) and n per group."""
    valid = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = valid.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    ok = (F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return (agg.withColumn("r", F.when(ok, F.col("_cov") / (F.col("_sx") * F.col("_sy"))))
            .drop("_cov", "_sx", "_sy"))


def linear_fit(points: DataFrame, x: str, y: str, *, groups: Sequence[str] = ()) -> DataFrame:
    """Unweighted least squares of y on x: n, slope, intercept, r2 per group.

    ``r2 = 1 - RSS / TSS``; it is 1 when y is constant and x is not.  All
    three are NULL for fewer than two points or a constant x.
    """
    valid = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = valid.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_avgx(y, x).alias("_mx"),
        F.regr_avgy(y, x).alias("_my"),
    )
    ok = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    slope = F.col("_sxy") / F.col("_sxx")
    return (agg
            .withColumn("slope", F.when(ok, slope))
            .withColumn("intercept", F.when(ok, F.col("_my") - slope * F.col("_mx")))
            .withColumn("r2", F.when(ok, F.when(F.col("_syy") <= 0, F.lit(1.0)).otherwise(
                F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy")))))
            .drop("_sxx", "_syy", "_sxy", "_mx", "_my"))


def confidence_band(points: DataFrame, x: str, y: str, *, groups: Sequence[str] = (),
                    grid: int = 100, z: float = 1.96) -> DataFrame:
    """Fitted values and a normal-approximation band on an evenly spaced x grid.

    ``se = s * sqrt(1/n + (x - mean_x)^2 / Sxx)`` with
    ``s = sqrt(RSS / (n - 2))``; the band is ``fit -/+ z * se``.  ``fit`` is
    NULL when Sxx = 0 or n < 2; ``se``, ``lo`` and ``hi`` also when n < 3.
    """
    groups = list(groups)
    valid = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = valid.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_avgx(y, x).alias("_mx"),
        F.regr_avgy(y, x).alias("_my"),
    )
    fit_ok = (F.col("_n") >= 2) & (F.col("_sxx") > 0)
    band_ok = (F.col("_n") >= 3) & (F.col("_sxx") > 0)
    slope = F.col("_sxy") / F.col("_sxx")
    rss = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    grid_x = F.col("_xmin") + F.col("j").cast("double") * (F.col("_xmax") - F.col("_xmin")) / F.lit(grid - 1)
    rows = agg.select("*", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("j"))
    rows = (rows.withColumn("x", grid_x)
            .withColumn("fit", F.when(fit_ok, F.col("_my") + slope * (F.col("x") - F.col("_mx"))))
            .withColumn("se", F.when(band_ok, F.sqrt(rss / (F.col("_n") - 2)) * F.sqrt(
                F.lit(1.0) / F.col("_n") + F.pow(F.col("x") - F.col("_mx"), 2) / F.col("_sxx"))))
            .withColumn("lo", F.col("fit") - z * F.col("se"))
            .withColumn("hi", F.col("fit") + z * F.col("se")))
    return rows.select(*groups, F.col("j").cast("int").alias("j"), "x", "fit", "se", "lo", "hi")
