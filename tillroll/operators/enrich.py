"""Enriching lines with dimensions, and turning register order lines into POS lines.

Dimensions (holiday calendar, product and store masters) are broadcast after
their row count is checked, so the fact side streams through a hash join with
no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.sizing import checked_broadcast


class DuplicateKeyError(ValueError):
    """Raised when a dimension repeats a key that must be unique."""


def assert_unique(dim: DataFrame, key: list[str], what: str) -> None:
    """Fails when `dim` repeats `key`; a repeated key would multiply fact rows."""
    dupes = dim.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise DuplicateKeyError(f"{what} repeats key {dict(zip(key, dupes[0][: len(key)]))}")


def attach_calendar(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Replaces each line's holiday flag and name with the calendar's for its date.

    A date missing from the sparse calendar is an ordinary day: flag 0, no
    name.  A calendar with a repeated date is rejected before joining.
    """
    assert_unique(calendar, ["date"], "holiday calendar")
    cal = calendar.select(
        F.col("date").alias("_cal_date"),
        F.col("is_holiday").cast("int").alias("_cal_flag"),
        F.col("holiday_name").alias("_cal_name"),
    )
    base = lines.drop("is_holiday", "holiday_name")
    if "date" not in base.columns:
        base = base.withColumn("date", F.to_date("datetime"))
    joined = base.join(checked_broadcast(cal), F.col("date") == F.col("_cal_date"), "left")
    return joined.withColumns(
        {"is_holiday": F.coalesce(F.col("_cal_flag"), F.lit(0)).cast("int"), "holiday_name": F.col("_cal_name")}
    ).drop("_cal_date", "_cal_flag", "_cal_name")


def attach_products(lines: DataFrame, products: DataFrame, attributes=("department", "category", "product_name")) -> DataFrame:
    """Left join on exact product code; unknown codes keep their line with nulls."""
    assert_unique(products, ["product_code"], "product master")
    dim = products.select("product_code", *attributes)
    base = lines.drop(*[a for a in attributes if a in lines.columns])
    return base.join(checked_broadcast(dim), "product_code", "left")


def attach_store_names(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Adds `store` (the master's name) by `store_id`."""
    assert_unique(stores, ["store_id"], "store master")
    return lines.join(checked_broadcast(stores.select("store_id", "store")), "store_id", "left")


def product_master(hierarchy: DataFrame) -> DataFrame:
    """A coded product dimension from a department/category hierarchy.

    Categories are taken by department then category order; category c yields
    `item_count` products numbered 1..n, none if that is below 1.  Codes run over the whole output as
    `P` + six digits (a seventh digit is kept, never cut).  The running offset
    is a window over the hierarchy, a table of one row per category.
    """
    order = Window.orderBy("department_order", "category_order", "department", "category").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cats = hierarchy.where("item_count >= 1").withColumn("_offset", F.coalesce(F.sum("item_count").over(order), F.lit(0)))
    items = cats.withColumn("item_no", F.explode(F.sequence(F.lit(1), F.col("item_count").cast("int"))))
    return items.select(
        F.format_string("P%06d", (F.col("_offset") + F.col("item_no")).cast("long")).alias("product_code"),
        "department",
        "category",
        F.concat(F.col("category"), F.lit("商品"), F.col("item_no").cast("string")).alias("product_name"),
        F.col("item_no").cast("int"),
    )


def price_columns() -> dict:
    """Unit price, discount, net sales and line cost of an order line.

    The unit price is the base price floored to ten yen; the discount is
    truncated toward zero; cost is sales less the margin, truncated.  Rates
    enter as IEEE doubles; integer parts stay exact.
    """
    base = F.col("base_price_yen")
    unit = base - F.pmod(base, F.lit(10))
    gross = unit * F.col("qty")
    discount = (gross.cast("double") * F.col("discount_rate")).cast("bigint")
    sales = gross - discount
    cost = (sales.cast("double") * (F.lit(1.0) - F.col("margin_rate"))).cast("bigint")
    return {"unit_price_yen": unit, "discount_yen": discount, "sales_yen": sales, "cost_yen": cost}


def price_lines(orders: DataFrame) -> DataFrame:
    cols = price_columns()
    return orders.select("order_line_id", *[cols[k].cast("bigint").alias(k) for k in
                                            ("unit_price_yen", "discount_yen", "sales_yen", "cost_yen")])


def transaction_key() -> F.Column:
    """`T<yyyyMMddHHmm>_<store_id>_<ordinal div 3, at least six digits>`."""
    return F.concat(
        F.lit("T"),
        F.translate(F.substring(F.col("ordered_at").cast("string"), 1, 16), "- :", ""),
        F.lit("_"),
        F.col("store_id").cast("string"),
        F.lit("_"),
        F.format_string("%06d", F.expr("ordinal div 3")),
    )


def with_transaction_key(orders: DataFrame) -> DataFrame:
    return orders.withColumn("transaction_id", transaction_key())


def price_order_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Unpriced register lines to POS lines: priced, keyed and with product attributes."""
    cols = price_columns()
    priced = orders.select(
        "order_line_id",
        F.col("ordered_at").alias("datetime"),
        "store_id",
        transaction_key().alias("transaction_id"),
        "product_code",
        "qty",
        cols["sales_yen"].cast("bigint").alias("sales_yen"),
        cols["cost_yen"].cast("bigint").alias("cost_yen"),
        cols["discount_yen"].cast("bigint").alias("discount_yen"),
    )
    enriched = attach_products(priced, products)
    return enriched.select(
        "order_line_id", "datetime", "store_id", "transaction_id", "product_code",
        "department", "category", "product_name", "qty", "sales_yen", "cost_yen", "discount_yen",
    )


def check_master_match(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Counts lines whose non-null product code or store name is not in its master.

    Both lookups are broadcast hash joins in one pass over the lines.  Matching
    is exact, so a trailing space or other case counts as unknown.
    """
    prod = products.select(F.col("product_code").alias("_pc"), F.lit(True).alias("_known_product")).distinct()
    sto = stores.select(F.col("store").alias("_st"), F.lit(True).alias("_known_store")).distinct()
    joined = (
        lines.select("product_code", "store")
        .join(checked_broadcast(prod), F.col("product_code") == F.col("_pc"), "left")
        .join(checked_broadcast(sto), F.col("store") == F.col("_st"), "left")
    )
    counts = joined.agg(
        F.sum(F.when(F.col("product_code").isNotNull() & F.col("_known_product").isNull(), 1).otherwise(0)).alias("p"),
        F.sum(F.when(F.col("store").isNotNull() & F.col("_known_store").isNull(), 1).otherwise(0)).alias("s"),
    )
    rows = F.array(
        F.struct(F.lit("WARN").alias("severity"), F.lit("unknown_product").alias("check"),
                 F.coalesce(F.col("p"), F.lit(0)).cast("bigint").alias("count")),
        F.struct(F.lit("WARN").alias("severity"), F.lit("unknown_store").alias("check"),
                 F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("count")),
    )
    return counts.select(F.inline(rows))


def store_name_drift(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Store names on lines that are not in the master, with the master name they fold to.

    Lines are first reduced to one row per distinct store name, so the joins
    run over a few hundred names, not over the lines.  A name that matches a
    master name only after trimming and case folding gets that name as
    `master_store`; one that matches nothing gets null.  A master whose names
    collide once folded is rejected, since the fold would be ambiguous.
    """
    folded = F.lower(F.trim(F.col("store")))
    master = stores.select(F.col("store").alias("_master"), F.lower(F.trim(F.col("store"))).alias("_folded"))
    assert_unique(master, ["_folded"], "store master (trimmed, case-folded)")
    names = lines.where(F.col("store").isNotNull()).groupBy("store").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sales_yen"), F.lit(0)).cast("double").alias("sales_yen")
    )
    exact = master.select(F.col("_master").alias("store"))
    unknown = names.join(checked_broadcast(exact), "store", "left_anti")
    matched = unknown.join(checked_broadcast(master), folded == F.col("_folded"), "left")
    return matched.select("store", F.col("_master").alias("master_store"), F.col("lines").cast("bigint"), "sales_yen")
