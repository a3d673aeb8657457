"""DataFrame -> DataFrame operators over typed events, messages and reports."""
