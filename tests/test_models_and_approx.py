"""Models, frequent sets and approximate queries, checked by brute force or bounds."""

from __future__ import annotations

import itertools
import math
import os
from collections import defaultdict

import pytest
from clickpulse.plans import activity as ac
from clickpulse.plans import brand_reports as br
from clickpulse.plans import messages as ms
from clickpulse.plans.messages import EVENT_MESSAGES_SQL
from clickpulse.sources.events import TYPED_EVENTS_SQL
from tests.conftest import duck_for


def test_frequent_sets_equal_brute_force(spark, small_dir):
    from tests.conftest import duck_for

    con = duck_for(small_dir)
    baskets = [
        frozenset(r[1])
        for r in con.sql(
            "WITH " + TYPED_EVENTS_SQL + """
            SELECT user_session, list(DISTINCT product_id) FROM typed
            WHERE user_session IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('cart', 'purchase')
            GROUP BY user_session"""
        ).fetchall()
    ]
    threshold = max(2, math.ceil(0.001 * len(baskets)))
    want = {}
    size = 1
    frontier = {frozenset([p]) for b in baskets for p in b}
    while frontier:
        counted = {s: sum(1 for b in baskets if s <= b) for s in frontier}
        kept = {s: n for s, n in counted.items() if n >= threshold}
        want.update(kept)
        size += 1
        items = sorted({p for s in kept for p in s})
        frontier = {frozenset(c) for c in itertools.combinations(items, size)
                    if all(frozenset(x) in kept for x in itertools.combinations(c, size - 1))}
    got = {frozenset(r["items"]): r["baskets"] for r in ac.frequent_product_sets(spark, small_dir).collect()}
    assert got == want
    assert all(r["size"] == len(r["items"]) and list(r["items"]) == sorted(r["items"])
               for r in ac.frequent_product_sets(spark, small_dir).collect())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_distinct_users_within_five_percent(spark, which):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    duck = duck_for(sf_dir)
    want = {
        (r[0], r[1]): r[2]
        for r in duck.sql(
            "WITH " + TYPED_EVENTS_SQL + """
            SELECT brand, event_type, COUNT(DISTINCT user_id) FROM typed
            WHERE brand IS NOT NULL AND user_id IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')
            GROUP BY ALL"""
        ).fetchall()
    }
    got = {(r["brand"], r["event_type"]): r["users"] for r in br.approx_distinct_users_per_brand(spark, sf_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def _rank_ok(value, sorted_values, q):
    n = len(sorted_values)
    exact = math.ceil(q * n)
    lo = sorted_values.index(value) + 1
    hi = n - sorted_values[::-1].index(value)
    tol = 0.01 * n
    return value in sorted_values and (lo - tol <= exact <= hi + tol)


def test_approx_price_quantiles_within_rank_bound(spark, sf_dir, duck):
    prices = defaultdict(list)
    for c, p in duck.sql(
        "WITH " + TYPED_EVENTS_SQL + """
        SELECT split_part(category_code, '.', 1), price FROM typed
        WHERE price IS NOT NULL AND category_code IS NOT NULL"""
    ).fetchall():
        prices[c].append(p)
    got = {r["category"]: r for r in ac.approx_price_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(prices)
    for c, values in prices.items():
        values.sort()
        r = got[c]
        assert r["rows"] == len(values)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            assert _rank_ok(r[name], values, q), (c, name)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_heavy_products_bounds(spark, which):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    duck = duck_for(sf_dir)
    counts = dict(
        duck.sql(
            "WITH " + TYPED_EVENTS_SQL + """
            SELECT product_id, COUNT(*) FROM typed WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    n = sum(counts.values())
    got = {r["product_id"]: r["views"] for r in ac.approx_heavy_products(spark, sf_dir).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(v - counts[p]) <= 0.001 * n for p, v in got.items())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_message_lag_stats(spark, which):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    duck = duck_for(sf_dir)
    lags = defaultdict(list)
    for h, lag in duck.sql(
        "WITH " + EVENT_MESSAGES_SQL + """
        SELECT date_trunc('hour', "timestamp"), (epoch_us("timestamp") - epoch_us(event_ts)) / 1e6
        FROM timed WHERE event_ts IS NOT NULL"""
    ).fetchall():
        lags[h.replace(tzinfo=None)].append(lag)
    got = {r["hour_start"]: r for r in ms.message_lag_stats(spark, sf_dir).collect()}
    assert set(got) == set(lags)
    for h, values in lags.items():
        values.sort()
        r = got[h]
        assert r["messages"] == len(values)
        assert r["late_messages"] == sum(v > 60 for v in values)
        assert math.isclose(r["max_lag"], values[-1], abs_tol=1e-6)
        assert _rank_ok(min(values, key=lambda v: abs(v - r["p50_lag"])), values, 0.5)
        assert _rank_ok(min(values, key=lambda v: abs(v - r["p99_lag"])), values, 0.99)
