"""What sells, to whom and together with what: products, categories, baskets and loyalty members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import week_label, week_start
from tillroll.session import shared_dir


def _totals() -> list[Column]:
    """Exact sales, profit and quantity; profit counts lines that have both sales and cost."""
    measures = {"sales": F.col("sales_yen"), "profit": F.col("sales_yen") - F.col("cost_yen"), "units": F.col("qty")}
    return [F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in measures.items()]


def product_sales_curve(lines: DataFrame, products: DataFrame) -> DataFrame:
    """All products by sales with their cumulative share, those never sold included.

    Lines are summed per product first, so the ranking sees one row per product.
    """
    sold = lines.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(*_totals())
    known = products.select("product_code", "department", "category", "product_name")
    every = known.join(sold, "product_code", "full").fillna(0, ["sales", "profit", "units"])
    order = Window.orderBy(F.desc("sales"), "product_code")
    so_far = F.sum("sales").over(order.rowsBetween(Window.unboundedPreceding, 0))
    whole = F.sum("sales").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return every.select(
        "product_code", "department", "category", "product_name", F.col("sales").cast("double").alias("sales_yen"),
        F.col("profit").cast("double").alias("gross_profit"), F.col("units").cast("double").alias("qty"),
        F.row_number().over(order).alias("position"), F.when(whole != 0, so_far / whole).alias("cumulative_share"))


def margin_change_drivers(lines: DataFrame) -> DataFrame:
    """How much of each week's change in gross margin comes from a category's own margin and from its share of sales.

    A week is compared with the calendar week before it, if both have lines.  The
    effects of all categories add up to the change of the whole margin.
    """
    pair = ["department", "category"]
    present = lines.where(F.col("datetime").isNotNull() & F.col("department").isNotNull() & F.col("category").isNotNull())
    sums = present.groupBy(week_start("datetime").alias("monday"), *pair).agg(*_totals()).drop("units")
    now = sums.withColumnsRenamed({"sales": "s1", "profit": "p1"}).withColumn("in1", F.lit(1))
    before = sums.withColumnsRenamed({"sales": "s0", "profit": "p0"}).withColumns(
        {"monday": F.date_add("monday", 7), "in0": F.lit(1)})
    week = Window.partitionBy("monday")
    both = now.join(before, ["monday", *pair], "full").fillna(0, ["s0", "p0", "s1", "p1"]).withColumns(
        {"all_" + c: F.sum(c).over(week) for c in ("s0", "p0", "s1", "p1", "in0", "in1")})

    def per(part: str, whole: str) -> Column:
        return F.when(F.col(whole) != 0, F.col(part) / F.col(whole))

    share = per("s1", "all_s1") - per("s0", "all_s0")
    usual = per("all_p0", "all_s0")
    one_sided = (F.col("s0") == 0) | (F.col("s1") == 0)
    comparable = (F.col("all_s0") != 0) & (F.col("all_s1") != 0)
    margin_effect = F.when(one_sided, 0.0).otherwise(per("s1", "all_s1") * (per("p1", "s1") - per("p0", "s0")))
    mix_effect = F.when(one_sided, per("p1", "all_s1") - per("p0", "all_s0") - share * usual).otherwise(
        share * (per("p0", "s0") - usual))
    return both.where("all_in0 > 0 AND all_in1 > 0").select(
        week_label("monday").alias("week_label"), *pair, F.col("s1").cast("double").alias("sales_yen"),
        F.col("s0").cast("double").alias("prev_sales_yen"), F.col("p1").cast("double").alias("gross_profit"),
        F.col("p0").cast("double").alias("prev_gross_profit"), F.when(comparable, margin_effect).alias("margin_effect"),
        F.when(comparable, mix_effect).alias("mix_effect"))


def basket_kpis(lines: DataFrame) -> DataFrame:
    """How many purchases each store had in a week and how large they were, and which of the two moved its sales.

    The effects compare with the same store's calendar week before and add up to the change
    in sales.  Lines are summed per receipt first, so counting receipts needs no second shuffle
    of the lines.
    """
    present = lines.where("datetime is not null and store is not null and transaction_id is not null")
    receipts = present.groupBy(week_start("datetime").alias("monday"), "store", "transaction_id").agg(
        F.sum("sales_yen").alias("sales"), F.sum("qty").alias("units"))
    weeks = receipts.groupBy("monday", "store").agg(
        F.count(F.lit(1)).alias("receipts"), F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("sales_yen"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("double").alias("qty")).withColumn(
        "sales_per_receipt", F.col("sales_yen") / F.col("receipts"))
    by_store = Window.partitionBy("store").orderBy("monday")
    follows = F.lag("monday").over(by_store) == F.date_sub("monday", 7)

    def before(column: str) -> Column:
        return F.when(follows, F.lag(column).over(by_store))

    return weeks.select(
        week_label("monday").alias("week_label"), "store", "receipts", "sales_yen", "qty", "sales_per_receipt",
        (F.col("qty") / F.col("receipts")).alias("units_per_receipt"),
        F.when(F.col("qty") != 0, F.col("sales_yen") / F.col("qty")).alias("sales_per_unit"),
        ((F.col("receipts") - before("receipts")) * before("sales_per_receipt")).alias("receipts_effect"),
        (F.col("receipts") * (F.col("sales_per_receipt") - before("sales_per_receipt"))).alias("basket_effect"))


def category_affinity(lines: DataFrame) -> DataFrame:
    """Pairs of categories with the baskets that hold both, and how far that is from chance (lift).

    Baskets with the same categories are counted together before any pair is made,
    so pairs come from the different combinations, not from every basket.
    """
    pair = ["department", "category"]
    bought = lines.where((F.col("qty") > 0) & F.col("transaction_id").isNotNull() & F.col("department").isNotNull()
                         & F.col("category").isNotNull())
    baskets = bought.groupBy("transaction_id").agg(F.sort_array(F.collect_set(F.struct(*pair))).alias("held"))
    shared_dir(lines.sparkSession)
    alike = baskets.groupBy("held").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = alike.agg(F.sum("n")).first()[0]
    single = alike.select("n", F.explode("held").alias("x")).groupBy("x").agg(F.sum("n").alias("baskets"))
    together = alike.select("n", "held", F.explode("held").alias("a")).select(
        "n", "a", F.explode(F.filter("held", lambda other: other > F.col("a"))).alias("b")).groupBy("a", "b").agg(
            F.sum("n").alias("baskets"))
    counted = together.join(single.select(F.col("x").alias("a"), F.col("baskets").alias("baskets_a")), "a").join(
        single.select(F.col("x").alias("b"), F.col("baskets").alias("baskets_b")), "b")
    lift = F.col("baskets").cast("double") * F.lit(total) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.select(*[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in pair],
                          "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def member_retention(lines: DataFrame) -> DataFrame:
    """Of the members who first bought in a week, how many came back in each later week."""
    weeks = lines.where(F.col("customer_id").isNotNull() & F.col("datetime").isNotNull()).groupBy("customer_id").agg(
        F.collect_set(week_start("datetime")).alias("weeks"))
    visits = weeks.select(F.array_min("weeks").alias("first"), F.explode("weeks").alias("week"))
    active = visits.groupBy("first", "week").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is one row per cohort.
    cohorts = active.groupBy("first").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "active"))).alias("active"), F.max("week").alias("last"))
    latest = F.max("last").over(Window.partitionBy())
    every = cohorts.withColumn("latest", latest).select("first", "active", F.explode(
        F.sequence("first", "latest", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    members, came = F.col("active")[F.col("first")], F.coalesce(F.col("active")[F.col("week")], F.lit(0))
    return every.select(
        week_label("first").alias("cohort_week"), (F.datediff("week", "first") / 7).cast("int").alias("weeks_since"),
        members.alias("members"), came.cast("long").alias("active_members"), (came / members).alias("retention"))
