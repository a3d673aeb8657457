"""Live counters and event-time streams, run as real streams, against DuckDB SQL."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import live, stream_analytics as sa
from clickpulse.sources.store import list_dirs
from clickpulse.sources.tables import read_table
from clickpulse.sources.topics import FileTopic, stream_dump
from clickpulse.streaming import event_time as et
from clickpulse.streaming import sinks
from clickpulse.streaming.live_counters import LiveCounters
from tests.conftest import assert_same, duck_for

CASES = [
    (live.live_counters_job, live.LIVE_COUNTERS_SQL),
    (live.live_counters_replay, live.LIVE_HISTORY_SQL),
    (live.live_history_cells, live.LIVE_HISTORY_CELLS_SQL),
    (live.batch_top_categories, live.BATCH_TOP_CATEGORIES_SQL),
    (live.live_series_job, live.LIVE_SERIES_JOB_SQL),
    (live.live_dashboard_job, live.LIVE_DASHBOARD_JOB_SQL),
    (sa.event_time_window_counts, sa.EVENT_TIME_WINDOW_COUNTS_SQL),
    (sa.stream_sliding_brand_views, sa.STREAM_SLIDING_BRAND_VIEWS_SQL),
    (sa.stream_brand_running_report, sa.STREAM_BRAND_RUNNING_REPORT_SQL),
    (sa.stream_session_windows, sa.STREAM_SESSION_WINDOWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), duck_for(odd_dir), sql)


def test_distinct_users_within_five_percent(spark, sf_dir, duck):
    got = {r["hour_start"]: r["users"] for r in sa.stream_distinct_users_hourly(spark, sf_dir).collect()}
    want = {r[0].replace(tzinfo=None): r[1] for r in duck.sql(sa.STREAM_DISTINCT_USERS_EXACT_SQL).fetchall()}
    assert set(got) == set(want)
    for hour, exact in want.items():
        assert abs(got[hour] - exact) <= 0.05 * exact, (hour, got[hour], exact)


# Made-up messages of two partitions; the second is far behind and holds old, malformed and re-sent ones.
VIEW, CART = '{"event_type":"view","category_code":"a.b"}', '{"event_type":"cart"}'
MESSAGES = [
    (0, 0, 0.5, VIEW), (1, 0, 1.0, VIEW),
    (0, 1, 1.5, CART), (0, 2, 2.0, VIEW), (0, 3, 90_000.0, VIEW), (0, 4, 200_000.0, CART), (1, 1, 1.0, VIEW), (1, 2, 3.9, "{bad"), (1, 3, 3.9, '{"event_type":""}'), (1, 4, 90_001.0, VIEW),
]
BATCH_COUNTS = {
    (2, "type", "view"): 3, (2, "type", "cart"): 1, (2, "category", "a"): 3,
    (4, "type", "view"): 1, (4, "category", "a"): 1, (4, "type", ""): 1,
    (90_002, "type", "view"): 2, (90_002, "category", "a"): 2, (200_002, "type", "cart"): 1,
}


@pytest.fixture
def deal(spark, tmp_path):
    """A topic whose files hold the given numbers of MESSAGES, one after another."""

    def dealt(*sizes: int) -> FileTopic:
        topic, at = FileTopic(spark, str(tmp_path / f"topic{sizes}"), "shop-events"), 0
        for size in sizes:
            rows = [(p, o, datetime.datetime.fromtimestamp(t, datetime.UTC), v) for p, o, t, v in MESSAGES[at : at + size]]
            frame = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value string")
            topic.append_frame(frame.withColumn("key", F.lit(None)), files=1)
            at += size
        return topic

    return dealt


def seconds_of(job: LiveCounters) -> dict:
    rows = job.batch_counts().withColumn("at", F.unix_seconds("batch_time")).collect()
    return {(r["at"], r["kind"], r["key"]): r["event_count"] for r in rows}


def published(job: LiveCounters) -> dict:
    rows = job.counts_topic.read().withColumn("at", F.unix_seconds("timestamp")).collect()
    assert len(rows) == len({r["at"] for r in rows})
    return {r["at"]: r["value"] for r in rows}


@pytest.mark.parametrize("sizes", [(10,), (5, 5), (1,) * 10])
def test_counts_do_not_depend_on_the_batch_split(spark, tmp_path, deal, sizes):
    job = LiveCounters(spark, str(tmp_path / "job"))
    job.run_available(deal(*sizes).read_stream(max_files_per_trigger=1))
    assert seconds_of(job) == BATCH_COUNTS
    want = {2: '{"cart":1,"view":3}', 4: '{"":1,"view":1}', 90_002: '{"view":2}', 200_002: '{"cart":1}'}
    assert published(job) == want
    assert [tuple(r)[:2] for r in job.rejects().collect()] == [(1, 2)]


@pytest.mark.parametrize("stop", [2, 5, 9])
def test_a_stop_and_late_messages_change_no_count(spark, tmp_path, deal, stop):
    topic = deal(stop)
    job = LiveCounters(spark, str(tmp_path / "job"), show=False)
    job.run_available(topic.read_stream())
    first = published(job)
    job.compact()
    rest = deal(stop, 10 - stop)
    late = spark.read.parquet(f"{rest.root}/{rest.segments()[1]}")
    topic.append_frame(late, files=1)
    job.run_available(topic.read_stream())
    assert seconds_of(job) == BATCH_COUNTS
    after = published(job)
    assert {at: after[at] for at in first} == first and set(after) == {2, 4, 90_002, 200_002}
    job.run_available(topic.read_stream())
    assert seconds_of(job) == BATCH_COUNTS and published(job) == after


def test_continuous_run_waits_for_all_active_partitions(spark, tmp_path, deal):
    job = LiveCounters(spark, str(tmp_path / "job"), show=False)
    job.start(deal(2, 4, 2, 2).read_stream(max_files_per_trigger=1), {"availableNow": True}).awaitTermination()
    assert set(published(job)) == {2, 4}  # partition 1 has reached second 90,001, inside a batch
    assert seconds_of(job) == BATCH_COUNTS


def by_type(job: LiveCounters) -> dict:
    rows = job.history().withColumn("at", F.unix_seconds("batch_time")).collect()
    found: dict[int, dict] = {}
    for r in rows:
        found.setdefault(r["at"], {})[r["event_type"]] = r["event_count"]
    return found


def test_messages_wait_for_partitions_that_are_read_later(spark, tmp_path, monkeypatch):
    # Made-up messages: one a second in each of two partitions, of which the second is read three files later.
    topic, at = FileTopic(spark, str(tmp_path / "topic"), "shop-events"), lambda t: datetime.datetime.fromtimestamp(t, datetime.UTC)
    for k in range(13):
        parts = [(0, 4 * k) if k < 10 else None, (1, 4 * (k - 3)) if k >= 3 else None]
        rows = [(p, t + i, at(t + i + 0.5), VIEW) for p, t in filter(None, parts) for i in range(4)]
        frame = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value string")
        topic.append_frame(frame.withColumn("key", F.lit(None)), files=1)
    job = LiveCounters(spark, str(tmp_path / "job"), show=False, partitions=topic.partitions())
    listed = []
    monkeypatch.setattr(sinks, "list_dirs", lambda _, path: listed.append(path) or list_dirs(spark, path))
    job.start(topic.read_stream(max_files_per_trigger=1), {"availableNow": True}).awaitTermination()
    assert len(listed) <= 6  # only the first micro-batch looks for earlier ones
    history = by_type(job)
    assert set(history) == set(range(2, 42, 2)) and all(counts == {"view": 4} for counts in history.values())
    assert published(job) == {t: '{"view":4}' for t in range(2, 40, 2)}  # the last batch may still grow
    job.run_available(topic.read_stream())
    assert published(job) == {t: '{"view":4}' for t in range(2, 42, 2)}
    assert job.preview().where("kind = 'type'").count() == 20


def test_event_time_totals_keep_late_messages(spark, small_dir, tmp_path):
    dump = read_table(spark, small_dir, "event_messages")
    topic = FileTopic(spark, str(tmp_path / "topic"), "shop-events")
    for part in (1, 0, 2):  # out of order
        topic.append_frame(dump.where(F.col("offset") % 3 == part), files=1)
    made = et.window_type_counts(), et.sliding_brand_views(), et.hourly_distinct_users(), et.running_brand_report()
    for number, totals in enumerate(made):
        root = str(tmp_path / f"totals{number}")
        got = et.StreamTotals(spark, root, totals).run_available(topic.read_stream(max_files_per_trigger=1))
        want = totals.result(totals.partial(dump))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_dump_streams_from_a_file_or_a_folder(spark, small_dir, tmp_path):
    dump = read_table(spark, small_dir, "event_messages")
    dump.repartition(3).write.parquet(str(tmp_path / "event_messages.parquet"))
    for folder in (small_dir, str(tmp_path)):
        root = str(tmp_path / f"out{len(folder)}")
        stream = stream_dump(spark, folder, "event_messages", max_files_per_trigger=1)
        query = stream.writeStream.format("parquet").option("path", root).option("checkpointLocation", f"{root}-checkpoint")
        query.trigger(availableNow=True).start().awaitTermination()
        assert spark.read.parquet(root).count() == dump.count()


def test_brand_report_is_brought_up_to_date_after_each_batch(spark, tmp_path):
    message = lambda o, brand, kind: (0, o, datetime.datetime(2024, 1, 1), f'{{"brand":"{brand}","event_type":"{kind}"}}')
    batches = [[message(0, "a", "view"), message(1, "b", "cart")], [message(2, "a", "view"), message(3, "c", "view")]]
    job = et.StreamTotals(spark, str(tmp_path), et.running_brand_report(), merge_every=1)
    seen = []
    for epoch in (0, 1, 1):  # the second micro-batch is retried
        frame = spark.createDataFrame(batches[epoch], "partition int, offset bigint, timestamp timestamp, value string")
        job.add(frame, epoch)
        assert job.table.snapshot() == epoch and not job.table.epochs(epoch)
        seen.append({tuple(r) for r in job.read().collect()})
    assert seen[0] == {("a", 1, None, None), ("b", None, 1, None)}
    assert seen[1] == seen[2] == {("a", 2, None, None), ("b", None, 1, None), ("c", 1, None, None)}
