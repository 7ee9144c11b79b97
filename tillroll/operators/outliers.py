"""Line sales outliers per department and category, by the interquartile rule.

The exact form first reduces the lines to a count per (category, sales
value), then takes frequency-weighted percentiles of that distribution and
counts the values outside the fences from it.  The approximate form builds
mergeable KLL quantile sketches in two levels (per block of input tasks, then
per category), so a hot category never funnels one sketch per input task
into a single reducer; the fences are broadcast back to the lines.  Fences
are one row per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sizing import checked_broadcast, materialized_broadcast
from tillroll.session import shared_dir

KEYS = ["department", "category"]

# KLL sketch size: k = 2000 keeps the normalized rank error near 0.15% at
# 99% confidence, well inside 1%, in about 50 KB per sketch.
KLL_K = 2000

# Rank error the approximate quartiles are held to: each lies within this
# share of the group's lines (at least one line) of its target rank.
RANK_ERROR_BOUND = 0.01

# Input tasks whose partial sketches one first-level reducer merges.  The
# second level then merges (input tasks / MERGE_FAN_IN) sketches per category.
MERGE_FAN_IN = 64


def _values(lines: DataFrame) -> DataFrame:
    return lines.where(
        F.col("department").isNotNull() & F.col("category").isNotNull() & F.col("sales_yen").isNotNull()
    ).select(*KEYS, F.col("sales_yen").cast("double").alias("v"))


def _count_outside(values: DataFrame, bounds: DataFrame, lo: str, hi: str) -> DataFrame:
    b = checked_broadcast(bounds)
    joined = values.join(b, KEYS, "inner")
    outside = (F.col("v") < F.col(lo)) | (F.col("v") > F.col(hi))
    return joined.groupBy(*KEYS).agg(F.sum(F.when(outside, 1).otherwise(0)).cast("bigint").alias("outliers"))


def value_counts(lines: DataFrame) -> DataFrame:
    """Lines per (department, category, sales value): the distribution the quartiles need.

    Grouping by the value as well spreads a hot category over many reducers,
    and the result is bounded by the distinct amounts per category, not by the
    number of lines.
    """
    return _values(lines).groupBy(*KEYS, "v").agg(F.count(F.lit(1)).alias("n"))


def check_outliers(lines: DataFrame) -> DataFrame:
    """Exact quartiles with linear interpolation between order statistics.

    `percentile` with a frequency column weighs each distinct value by its
    line count, which gives exactly the quartiles of the lines.  Outliers are
    counted from the same distribution, so the lines are scanned once.
    """
    shared_dir(lines.sparkSession)
    dist = value_counts(lines).checkpoint(eager=True)
    q = dist.groupBy(*KEYS).agg(
        F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.75)), F.col("n")).alias("_q"),
        F.sum("n").alias("lines"),
    )
    bounds = q.select(
        *KEYS,
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("q3"),
        "lines",
    ).withColumns(
        {
            "lower": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "upper": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    fences = materialized_broadcast(bounds.select(*KEYS, "lower", "upper"))
    outside = (F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))
    counts = dist.join(fences, KEYS, "inner").groupBy(*KEYS).agg(
        F.sum(F.when(outside, F.col("n")).otherwise(0)).cast("bigint").alias("outliers")
    )
    return bounds.join(counts, KEYS, "left").select(
        *KEYS, "q1", "q3", "lower", "upper", F.col("lines").cast("bigint"),
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )


def category_outliers_approx(lines: DataFrame, k: int = KLL_K, fan_in: int = MERGE_FAN_IN) -> DataFrame:
    """Quartiles from KLL sketches; each is an actual value of its group.

    Every input task sketches its rows per category; those partial sketches
    are merged per (category, block of `fan_in` input tasks) and then per
    category, a two-level tree instead of one reducer merging a sketch from
    every input task.  Sketches keep every value while a group is small, so
    small groups get exact order statistics.
    """
    values = _values(lines)
    block = F.floor(F.spark_partition_id() / F.lit(fan_in)).alias("_block")
    partial = values.groupBy(*KEYS, block).agg(
        F.kll_sketch_agg_double(F.col("v"), F.lit(k)).alias("_s"),
        F.count(F.lit(1)).alias("_n"),
    )
    q = partial.groupBy(*KEYS).agg(
        F.kll_merge_agg_double(F.col("_s")).alias("_s"),
        F.sum("_n").alias("lines"),
    )
    quartiles = F.kll_sketch_get_quantile_double(F.col("_s"), F.array(F.lit(0.25), F.lit(0.75)))
    bounds = q.select(*KEYS, "lines", quartiles.alias("_q")).select(
        *KEYS, "lines", F.col("_q")[0].alias("q1_approx"), F.col("_q")[1].alias("q3_approx")
    )
    # Sketches are random: the quartiles returned must be those that the outliers are counted with.
    shared_dir(lines.sparkSession)
    bounds = bounds.checkpoint(eager=True)
    iqr = F.col("q3_approx") - F.col("q1_approx")
    limits = bounds.select(
        *KEYS,
        (F.col("q1_approx") - F.lit(1.5) * iqr).alias("_lo"),
        (F.col("q3_approx") + F.lit(1.5) * iqr).alias("_hi"),
    )
    counts = _count_outside(values, limits, "_lo", "_hi")
    return bounds.join(counts, KEYS, "left").select(
        *KEYS, F.col("lines").cast("bigint"), "q1_approx", "q3_approx",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )


def sketches_by_week(lines: DataFrame, k: int = KLL_K) -> DataFrame:
    """A quantile sketch of line sales per week, department and category; those of several weeks can be merged."""
    present = lines.where("department is not null and category is not null and sales_yen is not null")
    return present.groupBy("week_label", *KEYS).agg(
        F.kll_sketch_agg_double(F.col("sales_yen").cast("double"), F.lit(k)).alias("sketch"), F.count(F.lit(1)).alias("lines"))


def fences_of_weeks(sketches: DataFrame) -> DataFrame:
    """(department, category, lines, q1_approx, q3_approx, lower, upper) over all weeks in `sketches`.

    The quartiles lie within RANK_ERROR_BOUND of the exact ones.  A task merges one sketch per
    week, however many lines there are.
    """
    merged = sketches.groupBy(*KEYS).agg(F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("lines").alias("lines"))
    quartiles = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.25), F.lit(0.75)))
    found = merged.select(*KEYS, "lines", quartiles.alias("q")).select(
        *KEYS, "lines", F.col("q")[0].alias("q1_approx"), F.col("q")[1].alias("q3_approx"))
    margin = F.lit(1.5) * (F.col("q3_approx") - F.col("q1_approx"))
    return found.withColumns({"lower": F.col("q1_approx") - margin, "upper": F.col("q3_approx") + margin})
