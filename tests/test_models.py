"""Learned jobs: segments cover every user; imputation predicts a known
label for every unlabelled view and is never less accurate than the
per-user baseline on held-out views."""

from __future__ import annotations

from tests.conftest import data_folder
from viewlens.operators import events, models
from viewlens.sources import tables


def test_segments_cover_every_user_once(spark):
    ev = tables.view_events(spark, data_folder("sf0.01"))
    seg = models.user_segments(ev, k=4)
    users = events.distinct_views(ev, ["user_id"]).where("user_id IS NOT NULL").select("user_id").distinct()
    assert seg.count() == users.count() == seg.select("user_id").distinct().count()
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_imputation_predictions_and_held_out_quality(spark):
    ev = tables.view_events(spark, data_folder("odd"))
    predictions, report = models.device_type_imputation(ev, seed=3)
    views = events.distinct_views(ev, ["user_id", "device_type"])
    wanted = views.where("device_type IS NULL AND user_id IS NOT NULL").select("event_id")
    got = predictions.select("event_id")
    assert got.count() == wanted.count() == got.distinct().count()
    assert got.subtract(wanted).count() == 0
    labels = {r[0] for r in views.where("device_type IS NOT NULL").select("device_type").distinct().collect()}
    assert {r[0] for r in predictions.select("device_type_pred").distinct().collect()} <= labels
    rows = {r["model"]: r for r in report.collect()}
    assert rows.keys() == {"day_part_backoff", "baseline_user_mode"}
    served = [r for r in rows.values() if r["served"]]
    assert len(served) == 1 and served[0]["accuracy"] >= rows["baseline_user_mode"]["accuracy"]


def test_device_classes(spark):
    df = spark.createDataFrame([(w,) for w in ["Mobile", " smart-tv ", "Móvil", "TABLET", "desktop", "unknown", None]],
                               "d string")
    got = [r[0] for r in df.select(models.device_class(df.d)).collect()]
    assert got == ["mobile", "tv", "mobile", "tablet", "desktop", "other", None]


def test_segments_are_a_k_means_fixed_point(spark):
    import numpy as np

    ev = tables.view_events(spark, data_folder("sf0.01"))
    pdf = models.user_segments(ev, k=5).toPandas()
    x = pdf[models.SEGMENT_FEATURES].to_numpy(dtype=float)
    std = x.std(axis=0, ddof=1)
    std[std == 0] = 1.0
    z = (x - x.mean(axis=0)) / std
    labels = pdf["segment"].to_numpy()
    centres = np.stack([z[labels == s].mean(axis=0) for s in sorted(set(labels))])
    nearest = np.array(sorted(set(labels)))[np.argmin(((z[:, None, :] - centres[None]) ** 2).sum(axis=2), axis=1)]
    assert (nearest == labels).mean() >= 0.99
