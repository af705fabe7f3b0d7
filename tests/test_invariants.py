"""Laws that tie the reports and audits together on the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from viewlens.plans import event_queries as eq
from viewlens.plans import log_queries as lq
from viewlens.sources import tables


def _fates(spark, folder):
    return {(r["report"], r["fate"]): r["lines"] for r in lq.drop_reasons_per_report(spark, folder).collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_totals_match_kept_lines(spark, scale):
    folder = data_folder(scale)
    fates = _fates(spark, folder)
    views = lq.product_views_job(spark, folder).agg(F.sum("views")).first()[0]
    assert views == fates[("views_per_product", "kept")]
    kept_time = lq.user_time_job(spark, folder)
    rejected = lq.duration_rejects(spark, folder).count()
    assert rejected == fates[("total_time_per_user", "invalid_duration")]
    assert kept_time.count() > 0
    n_lines = tables.raw_log_lines(spark, folder).count()
    for report in ("views_per_product", "total_time_per_user", "devices_per_user"):
        assert sum(v for (r, _), v in fates.items() if r == report) == n_lines


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_laws(spark, scale):
    folder = data_folder(scale)
    ev = tables.view_events(spark, folder)
    distinct_events = ev.select("event_id").distinct().count()
    assert eq.device_category_matrix(spark, folder).agg(F.sum("views")).first()[0] == distinct_events
    with_duration = eq.duration_histogram(spark, folder).agg(F.sum("views")).first()[0]
    first_durations = ev.groupBy("event_id").agg(F.min_by("duration", "received_at").alias("d"))
    assert with_duration == first_durations.where("d IS NOT NULL").count()
    users = ev.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id").distinct().count()
    assert eq.new_users_per_day(spark, folder).agg(F.sum("new_users")).first()[0] == users
    shares = eq.device_share_per_day(spark, folder).groupBy("view_date").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in shares)
