"""Checks and repairs of single lines and store days before a report goes out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import REQUIRED_COLUMNS
from tillroll.functions.sizing import checked_broadcast
from tillroll.operators.enrich import attach_calendar
from tillroll.operators.quality import NEGATIVE_CHECKED


def _plain_name(name: str) -> Column:
    """A name without white space at its ends, full-width spaces included, and in lower case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def clean_lines(lines: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each line once, repaired from the masters, with `missing`: the required columns that are still null.

    Store names that differ from the master's in case or outer white space only
    become the master's.  Known products get the master's attributes, and every day
    gets the calendar's holiday.
    """
    exact = stores.select(F.col("store").alias("_exact")).distinct()
    near = stores.groupBy(_plain_name("store").alias("_plain")).agg(F.min("store").alias("_near"))
    attributes = ["department", "category", "product_name"]
    master = products.select(F.col("product_code").alias("_code"), *[F.col(c).alias(f"_{c}") for c in attributes])
    found = lines.distinct().join(checked_broadcast(exact), F.col("store") == F.col("_exact"), "left").join(
        checked_broadcast(near), _plain_name("store") == F.col("_plain"), "left").join(
            checked_broadcast(master), F.col("product_code") == F.col("_code"), "left")
    repaired = found.withColumn("store", F.coalesce("_exact", "_near", "store")).withColumns(
        {c: F.when(F.col("_code").isNotNull(), F.col(f"_{c}")).otherwise(F.col(c)) for c in attributes})
    dated = attach_calendar(repaired, calendar)
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS])
    return dated.select(*lines.columns, missing.alias("missing"))


def finding_lines(lines: DataFrame) -> DataFrame:
    """The lines behind the quality findings: one row per line and rule that it breaks.

    Duplicates are looked up by keys counted beforehand, so a key that countless
    lines share, such as one of nulls, is never gathered in one task.
    """
    key = ["transaction_id", "datetime", "product_code"]
    repeated = lines.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.count(F.lit(1)).alias("_copies")).where(
        "_copies > 1")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    rules = {"datetime_parse_failed": F.col("datetime").isNull()}
    rules |= {f"missing_{c}": F.col(c).isNull() for c in REQUIRED_COLUMNS}
    rules |= {f"negative_{c}": F.col(c) < 0 for c in NEGATIVE_CHECKED}
    rules |= {"cost_gt_sales": F.col("cost_yen") > F.col("sales_yen"), "possible_duplicates": F.col("_copies").isNotNull()}
    broken = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in rules.items()]))
    return lines.join(repeated, same, "left").select(
        F.explode(broken).alias("check"), "line_id", "source_file", "loaded_at", "datetime", "store", "transaction_id",
        "product_code", "qty", "sales_yen", "cost_yen", "discount_yen")


def store_day_check(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Every store's sales on every day beside its usual level: the median of the same weekday in the four weeks before.

    Days without lines have rows too, from the store's opening on.
    """
    first, last = lines.agg(F.to_date(F.min("datetime")), F.to_date(F.max("datetime"))).first()
    start = F.greatest("opened_on", F.lit(first).cast("date"))
    days = stores.withColumn("start", start).where(F.col("start") <= F.lit(last).cast("date")).select(
        "store_id", "store", F.explode(F.sequence("start", F.lit(last).cast("date"))).alias("date"))
    sold = lines.where(F.col("store").isNotNull() & F.col("datetime").isNotNull()).groupBy(
        "store", F.to_date("datetime").alias("date")).agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_yen").alias("sales"))
    every = days.join(sold, ["store", "date"], "left").fillna(0, ["lines", "sales"])
    earlier = [F.lag("sales", 7 * weeks).over(Window.partitionBy("store_id").orderBy("date")) for weeks in (1, 2, 3, 4)]
    known = every.withColumn("earlier", F.array_sort(F.array(*earlier)))
    usual = F.when(F.col("earlier")[3].isNotNull(), (F.col("earlier")[1] + F.col("earlier")[2]) / 2)
    return known.select("store_id", "store", "date", "lines", F.col("sales").cast("double").alias("sales_yen"),
                        usual.alias("usual_sales_yen"), F.when(usual != 0, F.col("sales") / usual).alias("sales_ratio"))
