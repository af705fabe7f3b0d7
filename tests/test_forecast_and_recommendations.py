"""Forecasts and recommendations: rows, rules, and quality next to their baselines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder, duck_for
from viewlens.operators import forecast
from viewlens.sources.tables import view_events

START = datetime(2026, 3, 2)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_forecast_beats_the_week_before(spark, scale):
    folder = data_folder(scale)
    rows, report = forecast.hourly_forecast(view_events(spark, folder))
    errors = {r.model: r.mean_abs_error for r in report.collect()}
    assert errors["forecast"] <= errors["same_hour_last_week"]
    got = sorted(rows.collect())
    counts = dict(duck_for(folder).execute("SELECT date_trunc('hour', ts), count(*) FROM (SELECT DISTINCT ON (event_id) * FROM view_events WHERE ts IS NOT NULL ORDER BY event_id, received_at) GROUP BY 1").fetchall())
    first = datetime.combine(max(counts).date(), datetime.min.time()) - timedelta(days=6)
    assert [r.hour_start for r in got] == [first + timedelta(hours=k) for k in range(336)]
    assert [r.views for r in got] == [counts.get(r.hour_start, 0) for r in got[:168]] + [None] * 168
    assert all(r.views_pred >= 0 for r in got)


def test_forecast_of_the_known_week_ignores_it(spark):
    """Made-up views: one each hour for four weeks, and a last week with five."""
    rows = [(k, START + timedelta(minutes=60 * (k if k < 672 else 672 + (k - 672) // 5))) for k in range(672 + 5 * 168)]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz").withColumn("received_at", F.col("ts"))
    got = sorted(forecast.hourly_forecast(events)[0].collect())
    assert {r.views_pred for r in got[:168]} == {1.0} and {r.views for r in got[:168]} == {5}
    assert all(1 < r.views_pred <= 5 for r in got[168:])
    assert [x.count() for x in forecast.hourly_forecast(events.limit(0))] == [0, 0]
