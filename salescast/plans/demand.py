"""Monthly demand of every catalogue product for the year after the cutoff, to plan stock."""

from __future__ import annotations

import posixpath

from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.ml import registry
from salescast.ml.classifier import MODEL_SEED, preparation_stages
from salescast.operators.orders import dated_lines
from salescast.operators.sales import clean_label
from salescast.session import shared_dir
from salescast.sources import store
from salescast.sources.tables import scan_table

MODEL_NAME = "product_demand"


def year_ahead_cases(products: DataFrame, monthly: DataFrame, years: list[int]) -> DataFrame:
    """One case per product, year and month with what was known when the year began.

    ``monthly`` holds product_id, year, month and quantity. ``level`` is the
    product's mean month of the year before; products without sales then take
    the mean of their category, or of all products. ``season`` is the same
    month's quantity a year before, relative to that level.
    """
    before = monthly.select("product_id", (F.col("year") + 1).alias("year"), "month", F.col("quantity").alias("year_before"))
    own = before.groupBy("product_id", "year").agg((F.sum("year_before") / 12).alias("own"))
    catalogue = (products.select("product_id", clean_label("category").alias("category"), F.explode(F.array(*map(F.lit, years))).alias("year"))
                 .join(own, ["product_id", "year"], "left").withColumn("own", F.when(F.col("own") > 0, F.col("own"))))
    alike, everything = Window.partitionBy("year", "category"), Window.partitionBy("year")
    level = F.coalesce("own", F.avg("own").over(alike), F.avg("own").over(everything), F.lit(1.0))
    cases = catalogue.withColumn("level", level).withColumn("known", F.col("own").isNotNull().cast("double")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return (cases.join(before, ["product_id", "year", "month"], "left").join(monthly, ["product_id", "year", "month"], "left")
            .select("product_id", "year", "month", "category", "level", "known",
                    F.coalesce(F.col("year_before") / F.col("level"), F.lit(1.0)).alias("season"),
                    F.coalesce("quantity", F.lit(0)).cast("bigint").alias("actual")))


def product_demand_forecast(spark: SparkSession, data_dir: str, cutoff_year: int = 2024, rounds: int = 30,
                            target: str | None = None) -> DataFrame:
    """Forecast each product's demand for every month of ``cutoff_year`` with one model for all products.

    The model learns from earlier years how a month compares with the
    product's level of the year before, by category and month; large products
    weigh more. Categories are learned from the training cases only.
    """
    root = target or posixpath.join(shared_dir(spark), "salescast")
    lines = dated_lines(scan_table(spark, data_dir, "order_headers", ["order_id", "order_date"]),
                        scan_table(spark, data_dir, "order_lines", ["order_id", "product_id", "quantity"]))
    monthly = store.materialize(
        lines.groupBy("product_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(F.sum("quantity").alias("quantity")),
        posixpath.join(root, "warehouse", "product_months"))
    first = monthly.where(F.col("year") < cutoff_year).agg(F.min("year")).first()[0]
    if first is None:
        return spark.createDataFrame([], "product_id bigint, year_month string, actual bigint, prediction double")
    products = scan_table(spark, data_dir, "products", ["product_id", "category"])
    # The first year has no year before it and serves only if there is no other.
    years = list(range(min(first + 1, cutoff_year - 1), cutoff_year))
    earlier = monthly.where(F.col("year") < cutoff_year)
    # A product teaches nothing about the years before its first sale.
    on_sale = earlier.groupBy("product_id").agg(F.min("year").alias("since"))
    known = year_ahead_cases(products, earlier, years).join(on_sale, "product_id").where(F.col("year") >= F.col("since"))
    stages, column = preparation_stages(["month", "season", "known", "level"], auto_prep=False, categories=["category"])
    boosted = GBTRegressor(featuresCol=column, labelCol="ratio", weightCol="level", maxIter=rounds, maxDepth=4, stepSize=0.2,
                           maxBins=1024, seed=MODEL_SEED)
    train = known.withColumn("ratio", F.col("actual") / F.col("level")).persist()
    model = Pipeline(stages=[*stages, boosted]).fit(train)
    train.unpersist()
    registry.save_model(model, posixpath.join(root, "models"), MODEL_NAME)
    ahead = model.transform(year_ahead_cases(products, monthly, [cutoff_year]))
    return store.materialize(ahead.select(
        "product_id", F.date_format(F.make_date("year", "month", F.lit(1)), "yyyy-MM").alias("year_month"), "actual",
        F.greatest(F.lit(0.0), F.col("prediction") * F.col("level")).alias("prediction")), posixpath.join(root, "warehouse", "product_demand"))
