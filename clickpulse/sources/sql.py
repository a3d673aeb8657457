"""The event log as a SQL view.

Analysts query it with ``spark.sql``; Catalyst plans the SQL like the
DataFrame operators, with the same pruning and partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_events(events: DataFrame, name: str = "events") -> DataFrame:
    """Expose typed events to SQL as the temporary view ``name``; returns the view."""
    events.createOrReplaceTempView(name)
    return events.sparkSession.table(name)
