"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_folder
from viewlens.operators import approx, events
from viewlens.plans import event_queries as eq
from viewlens.sources import tables

SCALES = ["sf0.01", "odd"]


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("scale", SCALES)
def test_devices_per_user_estimate(spark, scale):
    folder = data_folder(scale)
    est = {r[0]: r[1] for r in eq.approx_devices_per_user(spark, folder).collect()}
    exact = {r[0]: r[1] for r in eq.user_devices_typed(spark, folder).collect()}
    assert set(est) == set(exact)
    close = sum(_within(est[k], exact[k], 0.05) for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(_within(est[k], exact[k], 0.15) for k in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_users_per_product_estimate(spark, scale):
    folder = data_folder(scale)
    ev = tables.view_events(spark, folder)
    est = {r[0]: r[1] for r in approx.approx_users_per_product(ev).collect()}
    rows = ev.where("product_id IS NOT NULL AND user_id IS NOT NULL")
    pairs = rows.select("product_id", "user_id").distinct()
    exact = {r[0]: r[1] for r in pairs.groupBy("product_id").count().collect()}
    assert set(est) == set(exact)
    assert sum(_within(est[k], exact[k], 0.05) for k in exact) >= 0.95 * len(exact)
    assert all(_within(est[k], exact[k], 0.15) for k in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_duration_quantiles_rank_error(spark, scale):
    folder = data_folder(scale)
    ev = tables.view_events(spark, folder)
    got = {r["category"]: r for r in approx.approx_duration_quantiles(ev).collect()}
    v = events.distinct_views(ev, ["category", "duration"]).where("category IS NOT NULL AND duration IS NOT NULL")
    by_cat = {}
    for r in v.collect():
        by_cat.setdefault(r["category"], []).append(r["duration"])
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            value = got[cat][col]
            lo = sum(1 for x in values if x < value) + 1
            hi = sum(1 for x in values if x <= value)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n + 1e-9, (cat, col, value, lo, hi, target)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_cover_every_product_over_one_percent(spark, scale):
    folder = data_folder(scale)
    ev = tables.view_events(spark, folder)
    exact = {r[0]: r[1] for r in events.product_views(ev).collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in approx.heavy_hitter_products(ev).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n
    assert got, "the skewed product should be reported"


def test_sample_is_repeatable_and_unbiased_enough(spark):
    folder = data_folder("sf0.1")
    ev = tables.view_events(spark, folder)
    a = {r[0]: r[1] for r in approx.sampled_category_views(ev, 0.1, 7).collect()}
    b = {r[0]: r[1] for r in approx.sampled_category_views(ev.repartition(3), 0.1, 7).collect()}
    assert a == b
    exact = {r["category"]: r["views"] for r in events.category_summary(ev).collect()}
    for cat, views in exact.items():
        if views >= 10_000:
            assert abs(a[cat] - views) <= 0.1 * views
