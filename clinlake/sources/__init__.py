"""Sources and sinks: landed search pages, Parquet tables, raw landing, the
paged search source and the run log."""
