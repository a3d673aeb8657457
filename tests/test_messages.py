"""Topic decoding, live points and stream diagnostics against DuckDB SQL."""

from __future__ import annotations

import pytest

from clickpulse.plans import messages as ms
from tests.conftest import assert_same, duck_for

CASES = [
    (ms.events_from_json, ms.EVENTS_FROM_JSON_SQL),
    (ms.message_rejects, ms.MESSAGE_REJECTS_SQL),
    (ms.counts_from_json, ms.COUNTS_FROM_JSON_SQL),
    (ms.live_points_all, ms.LIVE_POINTS_ALL_SQL),
    (ms.counts_dedup_series, ms.COUNTS_DEDUP_SERIES_SQL),
    (ms.latest_live_points, ms.LIVE_SERIES_SQL),
    (ms.stream_late_events, ms.STREAM_LATE_EVENTS_SQL),
    (ms.stream_message_dedup, ms.STREAM_MESSAGE_DEDUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), duck_for(odd_dir), sql)


def test_rejects_and_decoded_cover_every_message(spark, sf_dir):
    total = spark.read.parquet(f"{sf_dir}/event_messages.parquet").count()
    decoded = ms.events_from_json(spark, sf_dir)
    rejects = ms.message_rejects(spark, sf_dir)
    keys = decoded.select("partition", "offset").union(rejects.select("partition", "offset"))
    assert keys.count() == total
    assert keys.distinct().count() == total
