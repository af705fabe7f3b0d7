"""Learned jobs over app views: behaviour segments and device-type imputation.

Both learn from per-user (or per user and day-part) aggregates that Spark
computes with ordinary grouped aggregations, so the work spreads over the
cluster; nothing is collected but a handful of accuracy figures.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions.devices import DEVICE_CLASSES, device_class
from viewlens.operators.approx import sample_fraction
from viewlens.operators.events import distinct_views
from viewlens.session import checkpoint_dir

SEGMENT_FEATURES = [
    "log_views",
    "log_total_duration",
    "log_mean_duration",
    *[f"share_{c}" for c in DEVICE_CLASSES],
    "device_types",
    "categories",
    "top_category_share",
]


def user_features(events: DataFrame) -> DataFrame:
    """Per-user behaviour features: activity, viewing time, device mix and
    category mix, from the de-duplicated views."""
    v = distinct_views(events, ["user_id", "duration", "device_type", "category"]).where(F.col("user_id").isNotNull())
    v = v.withColumn("device_class", device_class(F.col("device_type"))).withColumn(
        "cat", F.lower(F.trim(F.col("category")))
    )
    per_user = v.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(F.greatest(F.col("duration"), F.lit(0)).cast("bigint")).alias("total_duration"),
        *[F.count(F.when(F.col("device_class") == c, 1)).alias(f"n_{c}") for c in DEVICE_CLASSES],
        F.count_distinct("device_type").alias("device_types"),
        F.count_distinct("cat").alias("categories"),
    )
    per_cat = v.where(F.col("cat").isNotNull()).groupBy("user_id", "cat").agg(F.count(F.lit(1)).alias("n"))
    top_cat = per_cat.groupBy("user_id").agg(F.max("n").alias("top_n"))
    feats = per_user.join(top_cat, "user_id", "left")
    total = F.coalesce(F.col("total_duration"), F.lit(0))
    return feats.select(
        "user_id",
        "views",
        total.alias("total_duration"),
        F.log1p("views").alias("log_views"),
        F.log1p(total).alias("log_total_duration"),
        F.log1p(total / F.col("views")).alias("log_mean_duration"),
        *[(F.col(f"n_{c}") / F.col("views")).alias(f"share_{c}") for c in DEVICE_CLASSES],
        F.col("device_types").cast("double").alias("device_types"),
        F.col("categories").cast("double").alias("categories"),
        (F.coalesce(F.col("top_n"), F.lit(0)) / F.col("views")).alias("top_category_share"),
    )


def user_segments(events: DataFrame, k: int = 5, seed: int = 7, tol: float = 1e-4) -> DataFrame:
    """Users grouped into ``k`` behaviour segments by k-means on standardised
    features, iterating until the centres move less than ``tol``. Each round is one distributed aggregation over the
    per-user feature rows.

    Output: user_id, segment, views, total_duration and the features.
    """
    checkpoint_dir(events.sparkSession)
    # Every round and the result read the features, not the raw events.
    feats = user_features(events).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=2**31 - 1, tol=tol, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select("user_id", F.col("segment").cast("int").alias("segment"), "views",
                                         "total_duration", *SEGMENT_FEATURES)


# ---------------------------------------------------------- device imputation

# Share of labelled views held out for the final accuracy report, and the
# share of the rest held out to choose between the model and the baseline.
HOLDOUT = 0.1
VALIDATION = 1.0 / 9.0


def _day_part(ts: Column) -> Column:
    """Quarter of the day (0-3) of a view, -1 when the time is unknown."""
    return F.coalesce(F.floor(F.hour(ts) / 6).cast("int"), F.lit(-1))


def _mode_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Most frequent label per key group."""
    counts = df.groupBy(*keys, "device_type").agg(F.count(F.lit(1)).alias("n"))
    # Largest count wins; equal counts are settled by the label string, so the choice is fixed.
    best = F.max_by(F.col("device_type"), F.struct(F.col("n"), F.col("device_type")))
    return counts.groupBy(*keys).agg(best.alias("pred"))


def _global_mode(train: DataFrame) -> DataFrame:
    counts = train.groupBy("device_type").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.max_by("device_type", F.struct("n", F.col("device_type"))).alias("global_pred"))


def _fit(train: DataFrame, smoothing: float | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit the back-off model: (user, day-part) evidence added to the user's
    own label shares weighted by ``smoothing``; ``None`` gives the baseline,
    the user's most frequent label. Returns per-(user, part) predictions,
    per-user predictions and the global fallback (one row)."""
    labelled_users = train.where(F.col("user_id").isNotNull())
    user_pred = _mode_by(labelled_users, ["user_id"])
    global_pred = _global_mode(train)
    if smoothing is None:
        return None, user_pred, global_pred
    ud = labelled_users.groupBy("user_id", "device_type").agg(F.count(F.lit(1)).alias("n_ud"))
    nu = labelled_users.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_u"))
    upd = labelled_users.groupBy("user_id", "part", "device_type").agg(F.count(F.lit(1)).alias("n_upd"))
    # Every (user, part) query point scores each of the user's labels.
    grid = ud.join(nu, "user_id").withColumn("part", F.explode(F.array(*[F.lit(p) for p in range(-1, 4)])))
    scored = grid.join(upd, ["user_id", "part", "device_type"], "left").withColumn(
        "score", F.coalesce(F.col("n_upd"), F.lit(0)) + F.lit(smoothing) * F.col("n_ud") / F.col("n_u")
    )
    part_pred = scored.groupBy("user_id", "part").agg(
        F.max_by("device_type", F.struct("score", "n_ud", F.col("device_type"))).alias("part_pred")
    )
    return part_pred, user_pred, global_pred


def _predict(rows: DataFrame, fitted) -> DataFrame:
    part_pred, user_pred, global_pred = fitted
    out = rows.join(user_pred, "user_id", "left")
    if part_pred is not None:
        out = out.join(part_pred, ["user_id", "part"], "left")
        pred = F.coalesce(F.col("part_pred"), F.col("pred"))
    else:
        pred = F.col("pred")
    # The overall most frequent label is a one-row table, used as a scalar subquery.
    return out.withColumn("device_type_pred", F.coalesce(pred, global_pred.scalar()))


def _accuracy() -> Column:
    return F.avg((F.col("device_type_pred") == F.col("device_type")).cast("double"))


def device_type_imputation(events: DataFrame, seed: int = 42, smoothing: float = 5.0) -> tuple[DataFrame, DataFrame]:
    """Predict the device type of views sent without one.

    Returns ``(predictions, report)``: predictions are (event_id,
    device_type_pred) for every view with a NULL device and a known user;
    the report gives held-out accuracy (and which is served) of the back-off model and of the
    baseline (each user's most frequent label, else the overall most
    frequent label), both fitted on the labelled views outside the held-out
    tenth. The back-off model predicts only when it beats the baseline on a
    validation share of the training views.
    """
    checkpoint_dir(events.sparkSession)
    # The views feed seven fits and evaluations: checkpoint them once to the
    # shared folder so each reads the de-duplicated views, not the raw events.
    v = (
        distinct_views(events, ["user_id", "device_type", "ts"])
        .withColumn("part", _day_part(F.col("ts")))
        .checkpoint()
    )
    labelled = v.where(F.col("device_type").isNotNull())
    is_test = sample_fraction(F.col("event_id"), HOLDOUT, seed)
    rest = labelled.where(~is_test)
    test = labelled.where(is_test)
    is_val = sample_fraction(F.col("event_id"), VALIDATION, seed + 1)
    inner, val = rest.where(~is_val), rest.where(is_val)

    model_val = _predict(val, _fit(inner, smoothing)).agg(_accuracy().alias("a"))
    base_val = _predict(val, _fit(inner, None)).agg(_accuracy().alias("a"))
    use_model = (model_val.first()["a"] or 0.0) > (base_val.first()["a"] or 0.0)
    chosen = smoothing if use_model else None

    model_test = _predict(test, _fit(rest, smoothing)).agg(_accuracy().alias("accuracy"))
    base_test = _predict(test, _fit(rest, None)).agg(_accuracy().alias("accuracy"))
    report = model_test.select(F.lit("day_part_backoff").alias("model"), "accuracy", F.lit(use_model).alias("served")).unionByName(
        base_test.select(F.lit("baseline_user_mode").alias("model"), "accuracy", F.lit(not use_model).alias("served"))
    )

    unlabelled = v.where(F.col("device_type").isNull() & F.col("user_id").isNotNull())
    predictions = _predict(unlabelled, _fit(labelled, chosen)).select("event_id", "device_type_pred")
    return predictions, report
