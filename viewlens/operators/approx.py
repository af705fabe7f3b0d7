"""Estimates for cheap dashboards at scale: distinct counts, quantiles,
heavy hitters and sampled counts.

All of them are single aggregations whose per-group state is a fixed-size
sketch (HyperLogLog registers, a quantile summary), so a product or user
holding a large share of all rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.operators.events import distinct_views

# log2 of the number of registers of the distinct-count sketches: about 2% error.
# Small groups are kept as lists of hashed values, so their counts are exact and
# they take a few bytes.
SKETCH_SIZE = 12

# Accuracy of the quantile summaries: rank error at most n / 1,000, ten times
# inside a 1% rank bound, with a summary a tenth the size of 10,000's.
QUANTILE_ACCURACY = 1_000


def approx_devices_per_user(events: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct device strings per user (set of users is exact)."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("device_type").isNotNull())
    return rows.groupBy("user_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("device_type", size)).alias("device_count_est"))


def approx_users_per_product(events: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct viewers per product (set of products is exact)."""
    rows = events.where(F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("product_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", size)).alias("users_est"))


def approx_duration_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: exact view count and approximate p50, p90 and p99 of the
    duration, each a duration of that category."""
    v = distinct_views(events, ["category", "duration"]).where(
        F.col("category").isNotNull() & F.col("duration").isNotNull()
    )
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    agg = v.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "category",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def heavy_hitter_products(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all views, with their counts.

    Views are counted per product by a hash aggregation with a partial step
    (memory per task is bounded: Spark spills when the table outgrows it),
    and the total is a scalar subquery over the same counts, so no row or
    group passes through the driver. Counts are exact, which is within any
    error bound an estimate would have.
    """
    v = distinct_views(events, ["product_id"]).where(F.col("product_id").isNotNull())
    counts = v.groupBy("product_id").agg(F.count(F.lit(1)).alias("views_est"))
    total = counts.select(F.sum("views_est"))
    return counts.where(F.col("views_est") >= F.lit(support) * total.scalar())


def sample_fraction(key, fraction: float, seed: int):
    """True for a key that enters a Bernoulli sample with probability
    ``fraction``; decided by a seeded 64-bit hash of the key, so the same seed
    and input give the same sample however the data is partitioned."""
    unit = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return unit < F.lit(fraction)


def sampled_category_views(events: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Views per category estimated from a sample of events: sampled views
    divided by ``fraction``.

    The sample is taken on ``event_id`` before de-duplication, so every copy
    of a view is in or out together and the shuffle only carries the sample.
    """
    sampled = events.where(sample_fraction(F.col("event_id"), fraction, seed))
    v = distinct_views(sampled, ["category"]).where(F.col("category").isNotNull())
    return v.groupBy("category").agg((F.count(F.lit(1)) / F.lit(fraction)).alias("views_est"))
