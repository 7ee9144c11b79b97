"""Approximate quartiles stay within their rank-error bound of the exact ones."""

from pyspark.sql import functions as F

from tests.conftest import ODD, SF01
from tillroll.operators import outliers
from tillroll.session import read_table


def _check_ranks(lines, **kwargs):
    approx = outliers.category_outliers_approx(lines, **kwargs)
    values = outliers._values(lines)
    ranks = values.join(approx, outliers.KEYS).groupBy(*outliers.KEYS, "lines", "q1_approx", "q3_approx").agg(
        F.sum(F.when(F.col("v") < F.col("q1_approx"), 1).otherwise(0)).alias("below_q1"),
        F.sum(F.when(F.col("v") <= F.col("q1_approx"), 1).otherwise(0)).alias("upto_q1"),
        F.sum(F.when(F.col("v") < F.col("q3_approx"), 1).otherwise(0)).alias("below_q3"),
        F.sum(F.when(F.col("v") <= F.col("q3_approx"), 1).otherwise(0)).alias("upto_q3"),
    )
    rows = ranks.collect()
    assert rows
    for r in rows:
        slack = max(1.0, r.lines * outliers.RANK_ERROR_BOUND)
        assert r.below_q1 - slack <= 0.25 * r.lines <= r.upto_q1 + slack, r
        assert r.below_q3 - slack <= 0.75 * r.lines <= r.upto_q3 + slack, r


def _check_counts(spark, tables_dir):
    lines = read_table(spark, tables_dir, "pos_lines")
    approx = outliers.category_outliers_approx(lines)
    values = outliers._values(lines)
    iqr = F.col("q3_approx") - F.col("q1_approx")
    brute = values.join(approx, outliers.KEYS).groupBy(*outliers.KEYS, "outliers").agg(
        F.sum(F.when((F.col("v") < F.col("q1_approx") - 1.5 * iqr) | (F.col("v") > F.col("q3_approx") + 1.5 * iqr), 1)
              .otherwise(0)).alias("counted")
    )
    assert all(r.outliers == r.counted for r in brute.collect())


def test_approximate_quartiles_are_within_rank_error(spark):
    for folder in (SF01, ODD):
        _check_ranks(read_table(spark, folder, "pos_lines"))


def test_two_level_sketch_merge_keeps_the_rank_error(spark):
    # One input task per block, over more tasks than categories, so every
    # category's quartiles come from merging many first-level sketches.
    lines = read_table(spark, SF01, "pos_lines").repartition(24)
    approx = outliers.category_outliers_approx(lines, fan_in=1)
    values = outliers._values(lines)
    exact = values.groupBy(*outliers.KEYS).agg(F.count(F.lit(1)).alias("n"))
    assert approx.join(exact, outliers.KEYS).where(F.col("lines") != F.col("n")).count() == 0
    _check_ranks(lines, fan_in=1)


def test_approximate_outlier_counts_match_a_brute_force_count(spark):
    for folder in (SF01, ODD):
        _check_counts(spark, folder)
