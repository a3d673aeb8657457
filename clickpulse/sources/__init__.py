"""Readers and writers at the edges of the jobs: event log, topics, stores."""
