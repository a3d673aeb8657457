"""Jobs that take in files and messages as they arrive, on hand-written rows; stops and repeated offers included."""

from __future__ import annotations

import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.config import EVENT_COLUMNS
from clickpulse.plans import brand_reports, event_log, messages
from clickpulse.plans.daily_facts import DailyBrandFacts
from clickpulse.sources.events import TEXT_SCHEMA, land_csv, read_event_csv
from clickpulse.sources.store import VersionedTable
from clickpulse.sources.topics import FileTopic
from clickpulse.streaming.ingest import TopicIngest
from tests.conftest import assert_same


def events(spark, rows: list[tuple]):
    """Text events from (day, event_type, brand, price)."""
    full = [(f"2026-02-{day:02d} 10:00:00 UTC", kind, "1", "2", "a.b", brand, price, "3", "s") for day, kind, brand, price in rows]
    return spark.createDataFrame(full, TEXT_SCHEMA)


def test_each_file_counts_once_and_late_rows_correct_their_day(spark, tmp_path):
    landing, facts = str(tmp_path / "landing"), DailyBrandFacts(spark, str(tmp_path / "facts"))
    land = lambda rows: events(spark, rows).coalesce(1).write.mode("append").parquet(landing)
    found = lambda: {(r.day.day, r.brand): tuple(r)[2:] for r in facts.read().collect()}
    assert facts.read().count() == 0
    land([(1, "view", "b", "1.00"), (1, "purchase", "b", "2.50"), (2, "cart", "b", "1.00"), (2, "View", "b", "1"), (2, "view", "", "1")])
    facts.load(landing)
    first = {(1, "b"): (1, 0, 1, 2.5), (2, "b"): (0, 1, 0, 0.0)}
    assert found() == first
    untouched = {p.name: p.stat().st_mtime_ns for p in (tmp_path / "facts" / "facts" / "day=2026-02-02").iterdir()}
    facts.load(landing)
    land([(1, "view", "b", "n/a"), (1, "purchase", "b", ""), (3, "view", "c", "1")])
    DailyBrandFacts(spark, str(tmp_path / "facts")).load(landing)
    assert found() == first | {(1, "b"): (2, 0, 2, 2.5), (3, "c"): (1, 0, 0, 0.0)}
    assert {p.name: p.stat().st_mtime_ns for p in (tmp_path / "facts" / "facts" / "day=2026-02-02").iterdir()} == untouched


# Made-up messages (partition, offset, second, value); equal texts up to ten minutes apart are copies.
VIEW, CART = '{"event_type":"view","event_time":"2026-02-01 10:00:00 UTC"}', '{"event_type":"cart"}'
ARRIVED = [
    (0, 0, 0, VIEW), (0, 1, 5, VIEW), (1, 0, 6, VIEW), (0, 2, 10, "{bad"), (0, 3, 11, None), (0, 4, 11, "{}"),
    (0, 5, 605, VIEW), (0, 6, 1206, VIEW), (0, 7, 1207, CART), (0, 8, 86_400, CART), (0, 9, 86_401, CART),
]
OUTCOMES = {(0, "stored"): 4, (0, "copy"): 2, (0, "malformed"): 1, (0, "empty"): 1, (0, "no_event_type"): 1, (1, "stored"): 1, (1, "copy"): 1}


@pytest.mark.parametrize("sizes", [(11,), (2, 5, 4), (1,) * 11])
def test_every_message_has_one_outcome(spark, tmp_path, sizes):
    topic, at = FileTopic(spark, str(tmp_path / "topic"), "shop-events"), 0
    for size in sizes:
        rows = [(p, o, datetime.datetime.fromtimestamp(t, datetime.UTC), v) for p, o, t, v in ARRIVED[at : at + size]]
        frame = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value string")
        topic.append_frame(frame.withColumn("key", F.lit(None)), files=1)
        at += size
        if len(sizes) == 3:  # stops after each file
            TopicIngest(spark, str(tmp_path / "ingest")).run_available(topic.read_stream())
    job = TopicIngest(spark, str(tmp_path / "ingest"))
    found = job.run_available(topic.read_stream(max_files_per_trigger=1)).collect()
    assert {(r.arrival_day.day - 1, r.outcome): r.messages for r in found} == OUTCOMES
    stored = {(r.partition, r.offset): r.day for r in job.events().collect()}
    assert stored == dict.fromkeys([(0, 0), (1, 0), (0, 6)], datetime.date(2026, 2, 1)) | {(0, 7): None, (0, 8): None}
    assert {(r.offset, r.value, r.reason) for r in job.quarantine().collect()} == {
        (2, "{bad", "malformed"), (3, None, "empty"), (4, "{}", "no_event_type"),
    }


def test_ingest_matches_sql(spark, small_dir):
    from tests.conftest import duck_for

    assert_same(messages.topic_ingest_job(spark, small_dir), duck_for(small_dir), messages.TOPIC_INGEST_JOB_SQL)


CSV = 'event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n'


def test_blank_and_missing_csv_fields(spark, tmp_path):
    lines = ['t,view,1,2,a.b," Q ""x"", y",3,4,s', ",,,,,,,,", 't,cart,,"",c', "t"]
    (tmp_path / "log.csv").write_text(CSV + "\n".join(lines) + "\n")
    found = [tuple(r) for r in read_event_csv(spark, str(tmp_path / "log.csv")).collect()]
    assert found == [
        ("t", "view", "1", "2", "a.b", ' Q "x", y', "3", "4", "s"), ("",) * 9,
        ("t", "cart", "", "", "c", None, None, None, None), ("t", *(None,) * 8),
    ]


def test_csv_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    for file, n in (("a.csv", 700), ("b.csv", 1), ("c.csv", 300)):
        (tmp_path / file).write_text(CSV + "".join(f"{file},{k},,,,,,,\n" for k in range(n)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = land_csv(spark, str(tmp_path / "*.csv"), str(tmp_path / "landed")).orderBy("line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in lines] == list(range(1001))
    want = [(file, str(k)) for file, n in (("a.csv", 700), ("b.csv", 1), ("c.csv", 300)) for k in range(n)]
    assert [(r.event_time, r.event_type) for r in lines] == want


def test_landed_csv_is_written_once_and_numbered_where_it_lies(spark, tmp_path):
    (tmp_path / "log.csv").write_text(CSV + "t,view,1,2,a.b,x,3,4,s\n" * 3)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as if the log were large
    try:
        lines = land_csv(spark, str(tmp_path / "log.csv"), str(tmp_path / "landed"))
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r.line for r in lines.collect()) == [0, 1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(pq.read_metadata(file).num_rows for file in (tmp_path / "landed").rglob("*.parquet")) == 3


def test_csv_replay_counts_every_line(spark, tmp_path):
    (tmp_path / "log.csv").write_text(CSV + "t,view,1,2,a.b,x,3,4,s\nt,view,1,2,,x,3,4,s\nt,,1\nt,View,1,2,a,x,3,4,s\n")
    found = {(r.kind, r.key): r.event_count for r in event_log.replay_csv(spark, str(tmp_path / "log.csv")).collect()}
    assert found == {("type", "view"): 2, ("type", ""): 1, ("type", "View"): 1, ("category", "a"): 1}


def test_refreshed_report_replaces_the_stored_one(spark, tmp_path):
    store = str(tmp_path / "store")
    old = [("gone", "report", "view_count", datetime.datetime(2030, 1, 1), "5")]
    schema = "row_key string, family string, qualifier string, version timestamp, value string"
    VersionedTable(spark, f"{store}/report_cells").write(spark.createDataFrame(old, schema))
    row = ["2026-02-01 10:00:00 UTC", "", "1", "2", "a", "new", "3", "4", "s"]
    (tmp_path / "log.csv").write_text(CSV + "".join(",".join([row[0], kind, *row[2:]]) + "\n" for kind in ("view", "view", "cart", "purchase")))
    watchlist = spark.createDataFrame([(1, "gone"), (2, "new"), (3, "New")], "position int, brand string")
    for _ in range(2):
        brand_reports.refresh_stored_report(spark, str(tmp_path / "log.csv"), store)
        found = {tuple(r) for r in brand_reports.stored_watchlist(spark, watchlist, store).collect()}
        assert found == {(1, "gone", 0, 0, 0, False), (2, "new", 2, 1, 1, True), (3, "New", 0, 0, 0, False)}
    assert len(EVENT_COLUMNS) == len(row)


def test_ingest_holds_the_text_of_undecodable_messages_only(spark):
    rows = [(0, 0, '{"event_type": "view"}'), (0, 1, "no json"), (0, 2, None)]
    frame = spark.createDataFrame(rows, "partition int, offset bigint, value string").withColumn("timestamp", F.current_timestamp())
    found = {r.offset: (r.value, r.text_hash is None) for r in TopicIngest.classified(frame).collect()}
    assert found == {0: (None, False), 1: ("no json", True), 2: (None, True)}
