"""End-to-end jobs: each takes a session and the folder holding the input
tables (``shop_events``, ``event_messages``, ``count_messages``,
``report_cells``, ``watchlist``), runs one job and returns its result."""
