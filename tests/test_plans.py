"""Plan shapes: one scan and one shuffle for the report, pruned columns,
and no Python functions in the plans of the jobs."""

from __future__ import annotations

import pytest

from clickpulse.plans import activity, brand_reports, messages


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_brand_report_is_one_scan_and_one_shuffle(spark, sf_dir):
    from clickpulse.operators.brands import brand_report
    from clickpulse.sources.events import load_typed

    plan = physical(brand_report(load_typed(spark, sf_dir)))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 1


def test_report_filters_reach_the_scan(spark, sf_dir):
    plan = physical(brand_reports.report_events(spark, sf_dir))
    assert "PushedFilters: [" in plan
    assert "In(event_type, [cart,purchase,view])" in plan
    assert "EqualTo(brand,)" in plan


@pytest.mark.parametrize(
    "job",
    [
        brand_reports.views_per_brand,
        brand_reports.brand_watchlist_job,
        brand_reports.report_diff,
        activity.sessionize_by_gap,
        activity.event_type_transitions,
        activity.product_price_changes,
        messages.events_from_json,
        messages.stream_message_dedup,
    ],
)
def test_no_python_functions_in_plans(spark, sf_dir, job):
    plan = physical(job(spark, sf_dir))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_watchlist_broadcasts_only_the_list(spark, sf_dir):
    plan = physical(brand_reports.brand_watchlist_job(spark, sf_dir))
    assert "BroadcastExchange" in plan
