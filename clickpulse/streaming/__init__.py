"""Structured Streaming jobs: live counters, the live series and event-time
aggregations over the event topic."""
