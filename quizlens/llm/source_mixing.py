"""Mix sources to target weights by temperature, as a stream of budgeted blocks.

A source's weight is its token share raised to an exponent and normalised.
Exponent 1 keeps the corpus as it is, 0 gives all sources the same weight.
Bisection finds the exponent that meets a target entropy without repeating
any source more often than allowed.  Each source then passes in random order,
again and again until its budget is spent, and every block of the resulting
stream holds all sources in proportion to their weights.

Everything is a DataFrame expression; only sums per exponent reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlens.llm.common import stored

SEED = 17
BUCKET_TOKENS = 200_000     # part of a source that one task puts in order
SHELF_BUCKETS = 4096        # buckets whose sums one task adds up
BLOCK_TOKENS = 1_000_000    # budget of an output block
BISECTIONS = 25
BISECTIONS_PER_PASS = 5

# Thai to Myanmar, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3005-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# One character of these, up to four other letters, up to three digits, or a run of signs.
PIECE = rf"[{UNSPACED}]|[\p{{L}}\p{{M}}&&[^{UNSPACED}]]{{1,4}}|\p{{N}}{{1,3}}|[^\s\p{{Z}}\p{{L}}\p{{M}}\p{{N}}]+"


def piece_count(text: Column) -> Column:
    """Token-like pieces of a text in any script, a stand-in for tokens; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(PIECE)), F.lit(0)).cast("long")


def _measures(totals: DataFrame, exponents: list[float], all_tokens: int) -> dict[float, tuple[float, float, float]]:
    """For each exponent, the entropy of the weights and the largest and smallest weight per share."""
    each = totals.where("tokens > 0").select(
        F.explode(F.array(*map(F.lit, exponents))).alias("exponent"), (F.col("tokens") / all_tokens).alias("share"))
    raised = F.pow("share", F.col("exponent"))
    sums = each.groupBy("exponent").agg(F.sum(raised).alias("z"), F.sum(raised * F.log(raised)).alias("s"),
                                        F.max(raised / F.col("share")).alias("most"), F.min(raised / F.col("share")).alias("least"))
    return {r["exponent"]: (math.log(r["z"]) - r["s"] / r["z"], r["most"] / r["z"], r["least"] / r["z"])
            for r in sums.collect()}


def mixing_exponent(totals: DataFrame, all_tokens: int, budget_ratio: float | None, target_entropy: float,
                    max_passes: float) -> float:
    """The exponent whose weights reach ``target_entropy`` (nats), or come as near as ``max_passes`` allows.

    Entropy and repetition both fall as the exponent rises from 0 to 1.  Each
    pass over ``totals`` tries all points that the next few bisections could
    ask for.  A target beyond what equal weights reach gives 0, one below the
    corpus's own entropy gives 1.
    """
    def too_flat(measure) -> bool:
        entropy, most, least = measure
        return entropy > target_entropy or most * (budget_ratio or 1 / least) > max_passes

    low, high, points = 0.0, 1.0, 1 << BISECTIONS_PER_PASS
    if not too_flat(_measures(totals, [low], all_tokens)[low]):
        return low
    for _ in range(BISECTIONS // BISECTIONS_PER_PASS):
        grid = [low + (high - low) * i / points for i in range(points + 1)]
        found = _measures(totals, grid[1:-1], all_tokens)
        a, b = 0, points
        while b - a > 1:
            middle = (a + b) // 2
            a, b = (middle, b) if too_flat(found[grid[middle]]) else (a, middle)
        low, high = grid[a], grid[b]
    return high


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", tokens: Column | None = None,
                entropy_gain: float = 0.5, max_passes: float = 2.0, budget_ratio: float | None = 1.0,
                block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document and pass that the mixed stream contains.

    The target entropy lies ``entropy_gain`` of the way from the corpus's own
    to that of equal weights.  The budget is ``budget_ratio`` times the
    corpus's tokens; None stands for the least budget that lets every source
    pass once, so that no document is left out.  Returns ``id_col``, ``source``, ``n_tokens``, ``weight``
    of the source, ``copy`` (pass over the source, from 0), ``block`` and
    ``place`` (random order inside the block).

    A source's last pass stops before the document that would exceed its
    budget.  Null is a source like any other.  Documents without tokens cost
    nothing: each goes out once, with its source if that has tokens, else in
    block 0 at weight 0.  Rows that repeat an id are documents of their own.
    """
    count = piece_count(F.col("text")) if tokens is None else tokens
    own = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                             F.coalesce(count, F.lit(0)).cast("long").alias("tokens")), "mixing_tokens")
    totals = stored(own.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mixing_totals")
    whole = totals.agg(F.sum("tokens").alias("t"), F.sum((F.col("tokens") > 0).cast("int")).alias("n")).first()
    all_tokens, sources = whole["t"] or 0, whole["n"] or 0
    exponent, scale, budget = 1.0, 1.0, 0.0
    if all_tokens:
        own_entropy = _measures(totals, [1.0], all_tokens)[1.0][0]
        target = own_entropy + entropy_gain * (math.log(sources) - own_entropy)
        exponent = mixing_exponent(totals, all_tokens, budget_ratio, target, max_passes)
        scale = totals.where("tokens > 0").agg(F.sum(F.pow(F.col("tokens") / all_tokens, F.lit(exponent)))).first()[0]
        budget = all_tokens * (budget_ratio or 1 / _measures(totals, [exponent], all_tokens)[exponent][2])
    weight = F.when(F.col("source_tokens") > 0, F.pow(F.col("source_tokens") / float(max(1, all_tokens)), F.lit(exponent)) / scale).otherwise(0.0)
    weighted = (totals.withColumnRenamed("tokens", "source_tokens").withColumn("weight", weight)
                .withColumn("passes", F.when(F.col("source_tokens") > 0, F.col("weight") * budget / F.col("source_tokens")).otherwise(1.0))
                .withColumn("buckets", F.ceil(F.col("source_tokens") / BUCKET_TOKENS) + 1)
                .withColumnRenamed("source", "of"))
    passed = own.join(weighted, F.col("source").eqNullSafe(F.col("of"))).drop("of").select(
        "*", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes").cast("int") - 1, F.lit(0)))).alias("copy"))
    draw = F.xxhash64("id", "copy", F.lit(SEED))
    dealt = passed.where("copy = 0 OR tokens > 0").select("*", draw.alias("draw"), F.pmod(draw, F.col("buckets")).alias("bucket"))
    # A document's offset in its pass: the tokens of earlier buckets, then those before it in its own.
    bucket = ["source", "copy", "bucket"]
    sums = dealt.groupBy(*bucket).agg(F.sum("tokens").alias("sum")).withColumn("shelf", F.floor(F.col("bucket") / SHELF_BUCKETS))
    earlier = Window.partitionBy("source", "copy").orderBy("shelf").rowsBetween(Window.unboundedPreceding, -1)
    shelves = sums.groupBy("source", "copy", "shelf").agg(F.sum("sum").alias("all")).select(
        F.col("source").alias("of"), F.col("copy").alias("of_copy"), F.col("shelf").alias("of_shelf"), F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("shelf_start"))
    before = Window.partitionBy("source", "copy", "shelf").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("shelf_before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
              .join(shelves, F.col("source").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("of_copy")) & (F.col("shelf") == F.col("of_shelf")))
              .select(*(F.col(c).alias("at_" + c) for c in bucket), (F.col("shelf_start") + F.col("shelf_before")).alias("start")))
    inside = Window.partitionBy(*bucket).orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (dealt.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("at_source")) & (F.col("copy") == F.col("at_copy"))
                    & (F.col("bucket") == F.col("at_bucket")))
              .withColumn("offset", F.col("copy") * F.col("source_tokens") + F.col("start") + F.col("inside")))
    spent = F.col("passes") * F.col("source_tokens")
    blocks = max(1, math.ceil(budget / block_tokens))
    block = F.when(F.col("source_tokens") > 0, F.least(F.floor(F.col("offset") / spent * blocks), F.lit(blocks - 1))).otherwise(0)
    return placed.where((F.col("offset") + F.col("tokens") <= spent * (1 + 1e-12)) | (F.col("tokens") == 0)).select(
        F.col("id").alias(id_col), "source", F.col("tokens").alias("n_tokens"), "weight", "copy",
        block.cast("long").alias("block"), F.xxhash64("draw", F.lit(SEED)).alias("place"))
