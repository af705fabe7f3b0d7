"""Reports that join app views with the product catalog.

The catalog is one table for the whole data set and does not grow with the
logs, while the views do. Every report here aggregates the views down to
one row per product (or per product and user) first and joins the catalog
afterwards, so the join never sees the raw, skewed view rows. Spark
broadcasts the catalog side when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-plans the
join from the real sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.operators.events import product_views, views_with


def unknown_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Viewed product ids with no exactly equal catalog id, with their views."""
    return product_views(events).join(catalog.select("product_id"), "product_id", "left_anti")


def category_mismatch(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """(product, event category) pairs whose category differs from the
    catalog's once both are trimmed of spaces and lower-cased."""
    v = views_with(events, ["product_id", "category"], required=["product_id", "category"])
    pairs = v.groupBy("product_id", F.col("category").alias("event_category")).agg(F.count(F.lit(1)).alias("views"))
    cat = catalog.where(F.col("category").isNotNull()).select("product_id", F.col("category").alias("catalog_category"))
    joined = pairs.join(cat, "product_id")

    def norm(c: str):
        return F.lower(F.trim(F.col(c)))

    return joined.where(norm("event_category") != norm("catalog_category")).select(
        "product_id", "event_category", "catalog_category", "views"
    )


def catalog_category_views(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Views, distinct viewers and viewing time per catalog category.

    Views are first reduced to (product, user) partial sums; only those rows
    are joined to the catalog. Unknown products and products without a
    catalog category fall in the NULL category.
    """
    v = views_with(events, ["product_id", "user_id", "duration"], required=["product_id"])
    per_pair = v.groupBy("product_id", "user_id").agg(
        F.count(F.lit(1)).alias("views"), F.sum(F.col("duration").cast("bigint")).alias("duration_sum")
    )
    cat = catalog.select("product_id", "category")
    joined = per_pair.join(cat, "product_id", "left")
    return joined.groupBy("category").agg(
        F.sum("views").alias("views"),
        F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("duration_sum"), F.lit(0)).cast("bigint").alias("total_duration"),
    )
