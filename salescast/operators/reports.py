"""Management reports: revenue with subtotals, baskets, customer retention and the parts of the daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions import month_key
from salescast.operators.orders import order_facts, order_tasks
from salescast.operators.sales import clean_label


def monthly_revenue(headers: DataFrame, lines: DataFrame, agents: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, quantity and list-price revenue per month by team and category, with subtotals.

    Lines are first summed per order and category, where an order's lines meet
    anyway, so the four levels of the report work on one row per order and
    category. Each level counts an order once.
    """
    catalogue = products.select("product_id", clean_label("category").alias("category"), "list_price")
    tasks = order_tasks(lines)
    amount = (lines.repartition(tasks, "order_id").groupBy("order_id", "product_id").agg(F.sum("quantity").alias("quantity"))
              .join(catalogue, "product_id", "left").groupBy("order_id", "category")
              .agg(F.sum("quantity").alias("quantity"), F.sum(F.col("quantity") * F.col("list_price")).alias("revenue")))
    orders = (order_facts(headers.repartition(tasks, "order_id")).where(F.col("order_date").isNotNull()).join(agents.select("agent_id", "team"), "agent_id", "left")
              .select("order_id", month_key("order_date").alias("year_month"), "team"))
    facts = amount.join(orders, "order_id")
    levels = F.array(*[F.struct(F.lit(name).alias("level"), team.alias("team"), category.alias("category")) for name, team, category in [
        ("team_category", F.col("team"), F.col("category")), ("team", F.col("team"), F.lit(None).cast("string")),
        ("category", F.lit(None).cast("string"), F.col("category")), ("month", F.lit(None).cast("string"), F.lit(None).cast("string"))]])
    # Per order first: the number of its rows at a level is the number of its categories at most.
    per_order = (facts.select("year_month", "order_id", "quantity", "revenue", F.explode(levels).alias("at")).select("*", "at.*")
                 .groupBy("year_month", "level", "team", "category", "order_id")
                 .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")))
    return per_order.groupBy("year_month", "level", "team", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).cast("double").alias("revenue"))


def bought_together(lines: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` products that most often share an order with it.

    An order's products are collected once and paired within the order; pairs
    are counted before the shuffle, so a best-selling product is spread over
    all tasks. Each pair is counted once and then read from both sides.
    """
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    single = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first = baskets.select("products", F.posexplode("products").alias("at", "a"))
    pairs = (first.select("a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_orders")))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                                          F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))).alias("p"),
                        "shared_orders").select("p.*", "shared_orders")
    order = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "other_product_id")
    top = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    total = baskets.agg(F.count(F.lit(1)).alias("all_orders"))
    other = single.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders"))
    share = F.col("shared_orders") / F.col("orders")
    return top.join(single, "product_id").join(other, "other_product_id").crossJoin(total).select(
        "product_id", "rank", "other_product_id", "shared_orders", share.alias("share"),
        (share * F.col("all_orders") / F.col("other_orders")).alias("lift"))


def customer_retention(headers: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month order again in later months."""
    month = F.trunc("order_date", "month")
    active = (order_facts(headers).where(F.col("order_date").isNotNull()).select("customer_id", month.alias("month"))
              .groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("orders")))
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    counted = active.join(cohorts, "customer_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counted.where(F.col("cohort") == F.col("month")).select("cohort", F.col("customers").alias("cohort_size"))
    return counted.join(sizes, "cohort").select(
        month_key("cohort").alias("cohort"), F.months_between("month", "cohort").cast("int").alias("months_since"),
        "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("share"))


def decomposed(series: DataFrame, reach: int = 182) -> DataFrame:
    """Split a daily series (``sale_date``, ``quantity``) into trend, month effect, weekday effect and error.

    The trend is the mean of the days up to ``reach`` calendar days away and is
    NULL near both ends. A series has one row per calendar day at most, so the
    window over all of it stays small at any data volume.
    """
    days = series.where(F.col("quantity").isNotNull()).select("sale_date", "quantity", F.unix_date("sale_date").alias("day"))
    whole = Window.partitionBy(F.lit(0))
    near = whole.orderBy("day").rangeBetween(-reach, reach)
    inside = (F.col("day") - reach >= F.min("day").over(whole)) & (F.col("day") + reach <= F.max("day").over(whole))
    days = days.withColumn("trend", F.when(inside, F.avg("quantity").over(near)))
    by_month = Window.partitionBy(F.month("sale_date"))
    days = days.withColumn("month_effect", F.avg(F.col("quantity") - F.col("trend")).over(by_month))
    rest = F.col("quantity") - F.col("trend") - F.col("month_effect")
    days = days.withColumn("weekday_effect", F.avg(rest).over(Window.partitionBy(F.weekday("sale_date"))))
    return days.select("sale_date", "quantity", "trend", "month_effect", "weekday_effect",
                       (rest - F.col("weekday_effect")).alias("error"))

