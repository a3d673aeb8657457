"""Event log scans, quality report, dedup, archive and publishing."""

from __future__ import annotations

import json
import os

import pytest

from clickpulse.config import EVENT_COLUMNS
from clickpulse.plans import event_log as el
from clickpulse.sources.events import RAW_EVENT_SCAN_SQL, TYPED_EVENT_SCAN_SQL
from tests.conftest import assert_same, duck_for

CASES = [
    (el.typed_event_scan, TYPED_EVENT_SCAN_SQL),
    (el.raw_event_scan, RAW_EVENT_SCAN_SQL),
    (el.event_validation_report, el.EVENT_VALIDATION_REPORT_SQL),
    (el.event_dedup, el.EVENT_DEDUP_SQL),
    (el.event_archive_by_day, el.EVENT_ARCHIVE_BY_DAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), duck_for(odd_dir), sql)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_publish_round_trips_every_line_in_file_order(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = sorted(el.event_publish_job(spark, data_dir).collect(), key=lambda r: r["offset"])
    con = duck_for(data_dir)
    lines = con.sql(
        "SELECT * EXCLUDE (file_row_number) FROM read_parquet('"
        + os.path.join(data_dir, "shop_events.parquet")
        + "', file_row_number = true) ORDER BY file_row_number"
    ).fetchall()
    assert [r["offset"] for r in got] == list(range(len(lines)))
    for msg, line in zip(got, lines):
        assert msg["key"] is None
        decoded = json.loads(msg["value"])
        assert list(decoded) == list(EVENT_COLUMNS)
        assert tuple(decoded[c] for c in EVENT_COLUMNS) == tuple(line)


def test_second_publish_continues_offsets(spark, small_dir, tmp_path):
    from clickpulse.sources.events import read_event_log
    from clickpulse.sources.topics import FileTopic

    topic = FileTopic(spark, str(tmp_path / "topic"), "shop-events")
    log = read_event_log(spark, small_dir)
    el.publish_events(log, topic)
    el.publish_events(log, topic)
    offsets = sorted(r[0] for r in topic.read().select("offset").collect())
    n = log.count()
    assert offsets == list(range(2 * n))


def test_numbering_lines_moves_none_of_them(spark, small_dir):
    from clickpulse.sources.events import read_event_log, with_line_number
    from tests.test_plans import physical

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as if the log were large
    try:
        plan = physical(with_line_number(read_event_log(spark, small_dir), "line"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_equal_rows_are_counted_after_they_are_dealt_out(spark):
    from clickpulse.operators.quality import count_equal_rows
    from tests.test_plans import physical

    rows = spark.range(6000).selectExpr("if(id < 3000, null, cast(id % 2900 as string)) as a", "if(id % 2 = 0, 0.0d, -0.0d) as b")
    found = {r.a: r.occurrences for r in count_equal_rows(rows).collect()}
    assert len(found) == 2901 and found[None] == 3000 and sum(found.values()) == 6000
    plan = physical(count_equal_rows(spark.range(20_000).selectExpr("cast(id as string) as a", "1.5d as b")))
    above, below = plan.split("Exchange", 1)
    assert above.count("HashAggregate") == 2 and "Aggregate" not in below and "Exchange" not in below


def test_archived_events_are_dealt_out_before_repeats_are_dropped(spark):
    from tests.test_plans import physical

    events = spark.range(20_000).selectExpr("cast(id as string) as user_session", "1.5d as price", "timestamp_seconds(id) as event_ts")
    plan = physical(el.distinct_by_day(events))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_validation_report_deals_lines_out_before_counting_them(spark):
    from clickpulse.operators.quality import event_validation_report
    from tests.test_plans import physical

    log = spark.range(20_000).selectExpr(*(f"cast(id as string) as {c}" for c in EVENT_COLUMNS))
    assert "Aggregate" not in physical(event_validation_report(log)).split("Exchange")[-1]


def test_larger_logs_are_dealt_to_more_tasks(spark, monkeypatch):
    from clickpulse.operators import quality

    monkeypatch.setattr(quality, "BYTES_PER_TASK", 1 << 14)
    for rows in (2000, 8000):
        log = spark.range(rows).selectExpr(*(f"cast(id as string) as {c}" for c in EVENT_COLUMNS))
        assert quality.dedup_lines(log).rdd.getNumPartitions() >= 72 * rows >> 14
        assert {r.duplicate_rows for r in quality.event_validation_report(log.union(log)).collect()} == {rows}
