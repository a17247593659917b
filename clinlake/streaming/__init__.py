"""Structured Streaming jobs: landed pages to Bronze, Bronze to current rows."""
